"""Source mixing and nearest neighbours on small made-up rows."""

import random

import numpy as np
import pytest

from pairscore.llm import mixing, nearest


def test_targets_share_what_small_sources_cannot_use():
    found = mixing.targets({"a": 10, "b": 1000, None: 1000}, weights=(3, 1, 2), share=1.5)
    assert found["a"] == 20 and sum(found.values()) == pytest.approx(1.5 * 2010)
    assert found[None] == pytest.approx(2995 * 2 / 3) and found["b"] == pytest.approx(2995 / 3)
    assert mixing.targets({}) == {} and mixing.targets({"a": 0}) == {"a": 0}


def test_mix_comes_near_its_targets_and_repeats(spark):
    rnd = random.Random(4)
    rows = [(i, "w " * rnd.randint(0, 30), rnd.choice(["a", "b", "b", None, "ü"]), 1) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None, "a", 1), (3, rows[3][1], rows[3][2], 1)], "doc_id long, text string, source string, size int")
    plan = mixing.mix_plan(docs).collect()
    assert len(plan) == len(rows) + 2 and all(r["taken"] <= 2 * r["size"] for r in plan)
    taken: dict[float, int] = {}
    for r in plan:
        taken[r["source_size"], r["target"]] = taken.get((r["source_size"], r["target"]), 0) + r["taken"]
    assert len(taken) == 4 and all(abs(n - target) <= 30 for (_, target), n in taken.items())
    again = mixing.mix_plan(docs.repartition(7)).collect()
    assert sorted(map(str, plan)) == sorted(map(str, again))
    mixed = mixing.mixed(docs, mixing.mix_plan(docs))
    assert mixed.columns == docs.columns
    assert mixing.mix_plan(docs.limit(0)).count() == 0


def test_nearest_equals_brute_force(spark):
    rnd = np.random.default_rng(5)
    vectors = rnd.normal(size=(300, 16)).astype(np.float32)
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [float("inf")] * 16), (None, [1.0] * 16), (1005, [])]
    table = spark.createDataFrame([*rows, *odd, rows[7]], "vec_id long, embedding array<float>")
    found = nearest.nearest(table, table.where("vec_id % 10 = 0"), k=12).collect()
    exact = vectors.astype(float) @ vectors.astype(float).T
    for q in range(0, 300, 10):
        order = [i for i in np.lexsort((np.arange(300), -exact[q].round(12))) if i != q][:12]
        mine = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["vec_id"] for r in mine] == order
        assert np.allclose([r["score"] for r in mine], exact[q][order])
    assert len(found) == 30 * 12
    few = nearest.nearest(table.where("vec_id < 3"), table.where("vec_id = 0"), k=12)
    assert few.count() == 2 and nearest.nearest(table.limit(0), table.limit(0)).count() == 0
