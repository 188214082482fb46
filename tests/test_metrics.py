"""Batch metrics and intervals against hand-computed values."""

import math

from pyspark.sql import functions as F

from pairscore.operators.metrics import batch_metrics, fisher_interval, reduce_batches


def test_batch_metrics_example(spark):
    rows = [("m", f"id{i}", float(p), float(y)) for i, (p, y) in enumerate(zip([0, 1, 3, 2, 4, 5], range(6)))]
    df = spark.createDataFrame(rows, "model string, id string, prediction double, label double")
    b = batch_metrics(df, ["model"], ["id"], 4)
    r = reduce_batches(b, ["model"]).first()
    assert abs(r["val_loss"] - 1 / 3) < 1e-12
    assert abs(r["val_pearson"] - 0.866667) < 1e-6
    assert r["undefined_batches"] == 0


def test_undefined_batches_are_left_out(spark):
    rows = [("m", "a", 1.0, 1.0), ("m", "b", 2.0, 2.0), ("m", "c", 3.0, 1.0)]
    df = spark.createDataFrame(rows, "model string, id string, prediction double, label double")
    r = reduce_batches(batch_metrics(df, ["model"], ["id"], 2), ["model"]).first()
    assert r["batches"] == 2 and r["undefined_batches"] == 1
    assert abs(r["val_pearson"] - 1.0) < 1e-12


def test_fisher_interval(spark):
    df = spark.createDataFrame([(0.5, 30), (1.0, 10), (0.3, 3), (None, 50)], "r double, n long")
    lo, hi = fisher_interval(F.col("r"), F.col("n"))
    got = df.select(lo.alias("lo"), hi.alias("hi")).collect()
    h = 1.959964 / math.sqrt(27)
    assert abs(got[0]["lo"] - math.tanh(math.atanh(0.5) - h)) < 1e-12
    assert abs(got[0]["hi"] - math.tanh(math.atanh(0.5) + h)) < 1e-12
    assert (got[1]["lo"], got[1]["hi"]) == (1.0, 1.0)
    assert got[2]["lo"] is None and got[3]["hi"] is None
