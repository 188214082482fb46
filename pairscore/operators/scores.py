"""Model score tables: the current score per (model, id)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accepted_scores(scores: DataFrame) -> DataFrame:
    """Score rows with a usable prediction (not NULL, not NaN)."""
    p = F.col("prediction")
    return scores.filter(p.isNotNull() & ~F.isnan(p))


def current_scores(scores: DataFrame) -> DataFrame:
    """One row per (model, id): the accepted row with the latest ``scored_at``.

    ``versions`` counts the distinct accepted rows of the key. Exact repeated
    rows count once and the result does not depend on row or batch order, so
    applying the same score batch twice changes nothing. The aggregation is
    partial (map-side), so a frequently rescored key does not gather its
    rows into one place before reduction.
    """
    acc = accepted_scores(scores).select("model", "id", "prediction", "scored_at")
    return (acc.groupBy("model", "id")
            .agg(F.max_by("prediction", F.struct("scored_at", "prediction")).alias("prediction"),
                 F.max("scored_at").alias("scored_at"),
                 F.count_distinct("scored_at", "prediction").cast("int").alias("versions")))
