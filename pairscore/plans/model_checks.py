"""Is one model's lead real, and do its scores need correcting?"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.functions.stats import pearson
from pairscore.operators.ordinals import with_ordinals
from pairscore.plans.common import current_test_scores, model_names, scored_dev
from pairscore.plans.evaluation import common_dev_scores
from pairscore.sources.tables import stored

BLOCK_ROWS = 1024


def draws_in_block(first: int, rows: int, resamples: int, seed: int, block: int = BLOCK_ROWS) -> np.ndarray:
    """How many of each resample's ``rows`` draws fall into the block of rows that begins at ``first``.

    The draws are split between the two halves of the table, then of the half that holds the
    block, and so on. Each split is seeded by its place, so all blocks agree on it without
    talking to each other, and their counts add up to ``rows``.
    """
    low, high, count = 0, rows, np.full(resamples, rows)
    while high - low > block:
        middle = low + -(-(high - low) // block) // 2 * block
        left = np.random.default_rng([seed, low, high]).binomial(count, (middle - low) / (high - low))
        low, high, count = (low, middle, left) if first < middle else (middle, high, count - left)
    return count


def _resampled_sums(rows: int, resamples: int, seed: int, centres: list[float]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def sums(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("row_idx")
        first, k = int(block["row_idx"].iloc[0]), len(block)
        drawn = np.random.default_rng([seed, first]).multinomial(draws_in_block(first, rows, resamples, seed), np.full(k, 1 / k))
        values = np.stack(block["values"].to_numpy()) - centres
        label, scores = values[:, :1], values[:, 1:]
        moments = drawn @ np.hstack([values, values ** 2, scores * label])
        return pd.DataFrame({"resample": np.arange(resamples), **{f"s{i}": column for i, column in enumerate(moments.T)}})
    return sums


def model_lead_significance(spark: SparkSession, data_dir: str, resamples: int = 2000, seed: int = 42) -> DataFrame:
    """For every two models, the lead in dev Pearson and how it varies when the dev rows are drawn anew."""
    models = sorted((r["model"] for r in model_names(spark, data_dir).collect()), key=lambda m: m.encode())
    m = len(models)
    schema = "model_a string, model_b string, rows bigint, lead double, p_ahead double, lower double, upper double"
    if m < 2:
        return spark.createDataFrame([], schema)
    wide = stored(common_dev_scores(spark, data_dir).groupBy("id", "label").agg(
        *[F.max(F.when(F.col("model") == name, F.col("prediction"))).alias(f"p{i}") for i, name in enumerate(models)]), "common-rows")
    columns = ["label", *[f"p{i}" for i in range(m)]]
    whole = wide.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in columns],
                     *[pearson(f"p{i}", "label").alias(f"r{i}") for i in range(m)]).first()
    n, pairs = whole["n"], list(combinations(range(m), 2))
    leads = [None if whole[f"r{a}"] is None or whole[f"r{b}"] is None else whole[f"r{a}"] - whole[f"r{b}"] for a, b in pairs]
    found = spark.createDataFrame([(a, b, models[a], models[b], n, lead) for (a, b), lead in zip(pairs, leads)],
                                  "a int, b int, model_a string, model_b string, rows bigint, lead double")
    if n == 0:
        return found.selectExpr("model_a", "model_b", "rows", "lead", *[f"CAST(NULL AS double) AS {c}" for c in ("p_ahead", "lower", "upper")])

    blocks = with_ordinals(wide.select("id", F.array(*columns).alias("values")), ["id"]).drop("id")
    width = 2 * (m + 1) + m
    sums = blocks.groupBy(F.floor(F.col("row_idx") / BLOCK_ROWS)).applyInPandas(
        _resampled_sums(n, resamples, seed, [whole[f"mean_{c}"] for c in columns]),
        "resample int, " + ", ".join(f"s{i} double" for i in range(width)))
    mean = [F.col(f"m{i}") for i in range(width)]
    means = sums.groupBy("resample").agg(*[(F.sum(f"s{i}") / n).alias(f"m{i}") for i in range(width)])
    # A spread this small against the square is rounding: all draws hit rows of one value.
    spread = [F.when(mean[m + 1 + i] - mean[i] ** 2 > mean[m + 1 + i] * 1e-12, mean[m + 1 + i] - mean[i] ** 2) for i in range(m + 1)]
    r = [(mean[2 * m + 2 + i] - mean[0] * mean[i + 1]) / F.sqrt(spread[0] * spread[i + 1]) for i in range(m)]
    each = means.select(F.array(*r).alias("r")).select("r", F.explode(F.array(
        *[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])).alias("pair"))
    gaps = each.select("pair.*", (F.get("r", F.col("pair.a")) - F.get("r", F.col("pair.b"))).alias("gap")).where("gap IS NOT NULL")
    ahead = F.when(F.abs("gap") < 1e-12, 0.5).when(F.col("gap") > 0, 1.0).otherwise(0.0)
    spans = gaps.groupBy("a", "b").agg(F.avg(ahead).alias("p_ahead"), F.percentile("gap", F.lit(0.025)).alias("lower"),
                                       F.percentile("gap", F.lit(0.975)).alias("upper"))
    known = F.col("lead").isNotNull()
    return found.join(spans, ["a", "b"], "left").select(
        "model_a", "model_b", "rows", "lead", *[F.when(known, F.col(c)).alias(c) for c in ("p_ahead", "lower", "upper")])


def calibrate_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores corrected by each model's own never-falling curve from dev scores to labels.

    ``calibrated`` is NULL for a model without scored dev rows.
    """
    dev = stored(scored_dev(spark, data_dir).select("model", "label", "prediction"), "dev-scores")
    test = stored(current_test_scores(spark, data_dir).select("model", "id", F.col("prediction").cast("double").alias("prediction")), "test-scores")
    fitted = [r["model"] for r in dev.select("model").distinct().collect()]
    out = test.where(~F.col("model").isin(*fitted)).withColumn("calibrated", F.lit(None).cast("double"))
    curve = IsotonicRegression(featuresCol="prediction", labelCol="label", predictionCol="calibrated")
    for model in fitted:
        of_model = F.col("model") == model
        out = out.unionByName(curve.fit(dev.where(of_model)).transform(test.where(of_model)))
    return out
