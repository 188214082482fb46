"""Approximate jobs within their stated error bounds, against exact counts."""

import re

from pyspark.sql import functions as F

from pairscore.operators.sketches import heavy_hitters
from pairscore.plans import data_quality, evaluation
from pairscore.plans.common import current_test_scores
from pairscore.sources.tables import read_table
from tests.conftest import data_dir

WORD = re.compile(r"[^ \t\r\n]+")


def test_heavy_hitters_with_small_summaries(spark):
    # A skewed stream of made-up items with far more distinct items than counters.
    items = ["hot"] * 3000 + ["warm"] * 800 + [f"cold{i}" for i in range(6000)]
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(6)
    got = {r["item"]: r["estimate"] for r in heavy_hitters(df, "item", 0.05, k=50).collect()}
    n = len(items)
    assert set(got) == {"hot", "warm"}
    assert 3000 - n / 51 <= got["hot"] <= 3000 and 800 - n / 51 <= got["warm"] <= 800


def test_approx_distinct_within_five_percent(spark):
    d = data_dir("sf0.01")
    got = {r["table_name"]: r["estimate"] for r in data_quality.approx_distinct_sentences(spark, d).collect()}
    for t in ("train_pairs", "dev_pairs", "test_pairs", "score_requests"):
        df = read_table(spark, d, t)
        exact = df.select(F.col("sentence_1").alias("s")).union(df.select("sentence_2")).dropna().distinct().count()
        assert abs(got[t] - exact) <= 0.05 * exact


def test_approx_quantiles_rank_error(spark):
    d = data_dir("sf0.01")
    cur = current_test_scores(spark, d).select("model", F.col("prediction").cast("double").alias("p")).toPandas()
    for r in evaluation.approx_prediction_quantiles(spark, d).collect():
        vals = cur[cur.model == r["model"]].p
        n = len(vals)
        assert abs((vals <= r["q"]).sum() - r["p"] * n) <= 0.01 * n + 1
