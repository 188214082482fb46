"""The distance between distributions against comparing them at every value."""

from pairscore.operators.drift import distribution_distance

ROWS = "day string, feature string, value double"


def brute_force(mine, reference):
    if not mine or not reference:
        return None
    return max(abs(sum(x <= v for x in mine) / len(mine) - sum(x <= v for x in reference) / len(reference)) for v in {*mine, *reference})


def test_distance(spark):
    reference = {"f": [0.0, 0.25, 0.25, 0.5, 1.0, None], "g": [None], "h": [1.0, 2.0]}
    days = {("mon", "f"): [0.25, 0.3, 0.3], ("tue", "f"): [2.0], ("wed", "f"): [-1.0, None], ("thu", "f"): [None, None],
            ("mon", "g"): [1.0, 1.0], ("mon", "h"): [1.0, 2.0, 1.0, 2.0], ("tue", "h"): [1.5], ("mon", "new"): [1.0]}
    found = distribution_distance(
        spark.createDataFrame([(day, f, v) for (day, f), values in days.items() for v in values], ROWS),
        spark.createDataFrame([(f, v) for f, values in reference.items() for v in values], "feature string, value double"),
        "day", "feature", "value").collect()

    def known(values):
        return [v for v in values if v is not None]
    assert {(r["day"], r["feature"]): (r["n"], r["distance"]) for r in found} == {
        (day, f): (len(known(values)), brute_force(known(values), known(reference.get(f, [])))) for (day, f), values in days.items()}
