"""Positions of rows in a global order without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task. Here the rows are range-partitioned on the ordering key, sorted
within each partition and numbered locally; per-partition counts (one row
per partition and group, a table that grows with partitions and groups,
not with rows) give each partition's offset. A hot group is split over
many range partitions like any other key range.

The laid-out table is checkpointed before it is numbered, so positions
stay fixed when a task is retried or a later stage is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairscore.session import checkpoint_root


def with_ordinals(df: DataFrame, order_by: Sequence[Column | str], group_by: Sequence[str] = (),
                  ordinal_col: str = "row_idx", count_col: str | None = None,
                  num_partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row within its group in ``order_by`` order.

    Ties in ``order_by`` are numbered in an arbitrary but fixed order; pass a
    unique key for a reproducible numbering. ``count_col`` optionally adds
    the size of the row's group.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    keys = [F.col(g) for g in group_by] + order
    pid = F.spark_partition_id().cast("long")
    laid = (df.repartitionByRange(n, *keys)
            .sortWithinPartitions(*keys)
            .withColumn("_part", pid)
            .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(pid, 33))
            .checkpoint(eager=True))
    stats = laid.groupBy("_part", *group_by).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # Each group spans a run of consecutive partitions, in key order.
    w = Window.partitionBy(*group_by).orderBy("_part") if group_by else Window.orderBy("_part")
    stats = stats.withColumn("_offset", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    stats = stats.withColumn("_offset", F.coalesce(F.col("_offset"), F.lit(0)))
    if count_col:
        total_w = Window.partitionBy(*group_by) if group_by else Window.partitionBy()
        stats = stats.withColumn(count_col, F.sum("_n").over(total_w))
    keep = ["_part", *group_by, "_first", "_offset"] + ([count_col] if count_col else [])
    out = laid.join(stats.select(*keep), ["_part", *group_by], "inner")
    out = out.withColumn(ordinal_col, (F.col("_offset") + F.col("_local") - F.col("_first")).cast("long"))
    return out.drop("_part", "_local", "_first", "_offset")
