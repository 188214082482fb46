"""Agreement between scores and labels.

All metrics are grouped aggregations with map-side partial aggregation.
Batch metrics reproduce the training script's validation log: the scored
rows are ordered, cut into batches, measured per batch and reduced with
batch-size weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairscore.functions.stats import pearson
from pairscore.operators.batching import assign_batches


def group_metrics(df: DataFrame, by: Sequence[str], pred: str = "prediction", label: str = "label",
                  extra: Sequence[Column] = ()) -> DataFrame:
    """rows, l1 = mean |pred − label| and population Pearson per group."""
    p, y = F.col(pred), F.col(label)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(p - y)).alias("l1"),
        pearson(p, y).alias("pearson"),
        *extra)


def batch_metrics(df: DataFrame, by: Sequence[str], order_by: Sequence[str], batch_size: int = 16,
                  pred: str = "prediction", label: str = "label") -> DataFrame:
    """Per-batch rows, loss (mean absolute error) and Pearson (NULL when undefined)."""
    batched = assign_batches(df, order_by, batch_size, group_by=list(by))
    p, y = F.col(pred), F.col(label)
    return batched.groupBy(*by, "batch_id").agg(
        F.count(F.lit(1)).cast("int").alias("rows"),
        F.avg(F.abs(p - y)).alias("val_loss"),
        pearson(p, y).alias("val_pearson"))


def reduce_batches(batches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Batch-size-weighted means of the batch loss and of the defined batch Pearsons."""
    n, r = F.col("rows"), F.col("val_pearson")
    defined = r.isNotNull() & ~F.isnan(r)
    return batches.groupBy(*by).agg(
        F.count(F.lit(1)).alias("batches"),
        (F.sum(n * F.col("val_loss")) / F.sum(n)).alias("val_loss"),
        F.try_divide(F.sum(F.when(defined, n * r)), F.sum(F.when(defined, n))).alias("val_pearson"),
        F.count(F.when(~defined, 1)).alias("undefined_batches"))


def fisher_interval(r: Column, n: Column, z_crit: float = 1.959964) -> tuple[Column, Column]:
    """95% interval of a correlation by Fisher's z; NULL when r is NULL or n ≤ 3.

    When |r| = 1 both ends equal r.
    """
    ok = r.isNotNull() & (n > 3)
    exact = F.abs(r) >= 1
    h = F.lit(z_crit) / F.sqrt(n - 3)
    z = F.atanh(r)
    lower = F.when(ok & exact, r).when(ok, F.tanh(z - h))
    upper = F.when(ok & exact, r).when(ok, F.tanh(z + h))
    return lower, upper


def rank_by(df: DataFrame, value: str, descending: bool, out: str = "rank") -> DataFrame:
    """1 + number of rows with a strictly better value; NULL values rank last.

    Meant for small result tables (one row per model or per combination).
    """
    from pyspark.sql import Window
    o = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    return df.withColumn(out, F.rank().over(Window.orderBy(o)).cast("int"))
