"""Epoch shuffling and mini-batch layout.

An epoch's order is a seeded hash of the epoch and the row's content, so
any rerun on any partitioning gives the same permutation. Batches are
consecutive runs of ``batch_size`` rows of that order; the last batch keeps
the remainder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairscore.functions.hashing import seeded_hash
from pairscore.operators.ordinals import with_ordinals
from pairscore.session import checkpoint_root


def assign_batches(df: DataFrame, order_by: Sequence[Column | str], batch_size: int = 16,
                   group_by: Sequence[str] = ()) -> DataFrame:
    """Add ``row_idx``, ``batch_id`` = row_idx div batch_size and ``batch_rows``."""
    numbered = with_ordinals(df, order_by, group_by, count_col="_group_rows")
    batch = F.floor(F.col("row_idx") / batch_size).cast("long")
    rows = F.least(F.lit(batch_size).cast("long"), F.col("_group_rows") - batch * batch_size)
    return (numbered.withColumn("batch_id", batch)
            .withColumn("batch_rows", rows.cast("int"))
            .drop("_group_rows"))


def epoch_order_key(seed: int, epoch: Column | str | int, content: Sequence[str]) -> Column:
    ep = F.lit(epoch) if isinstance(epoch, int) else (F.col(epoch) if isinstance(epoch, str) else epoch)
    return seeded_hash(seed, ep, *content)


def shuffle_epochs(df: DataFrame, seed: int, epochs: Sequence[int],
                   content: Sequence[str] = ("id", "sentence_1", "sentence_2", "label")) -> DataFrame:
    """One copy of ``df`` per epoch with ``row_idx`` 0 … n−1 in a fresh order.

    The order key is a hash of (seed, epoch, content); the content columns
    themselves break hash ties, so the order is total and reproducible.
    """
    ep = F.explode(F.array(*[F.lit(int(e)) for e in epochs])).alias("epoch")
    stacked = df.select(ep, *df.columns).withColumn("_order", epoch_order_key(seed, "epoch", content))
    return with_ordinals(stacked, ["_order", *content], group_by=["epoch"]).drop("_order")


def epoch_batches(df: DataFrame, seed: int, epochs: Sequence[int], batch_size: int = 16,
                  content: Sequence[str] = ("id", "sentence_1", "sentence_2", "label"), numbered: bool = True) -> DataFrame:
    """Shuffled epochs cut into batches: adds epoch, row_idx, batch_id, batch_rows.

    With ``numbered=False`` the batches hold the same rows, but only epoch and batch_id are added. That spares
    nearly all sorting when there are few, large batches.
    """
    ep = F.explode(F.array(*[F.lit(int(e)) for e in epochs])).alias("epoch")
    stacked = df.select(ep, *df.columns).withColumn("_order", epoch_order_key(seed, "epoch", content))
    if numbered:
        return assign_batches(stacked, ["_order", *content], batch_size, group_by=["epoch"]).drop("_order")
    return _batches_by_range(stacked, ["_order", *content], batch_size).drop("_order")


def _batches_by_range(stacked: DataFrame, order_by: Sequence[str], batch_size: int) -> DataFrame:
    """Add ``batch_id`` by counting the rows in each of 4,096 ranges of ``_order``.

    A range that lies in one batch gives all its rows that batch; only rows of ranges where a batch begins are sorted.
    """
    checkpoint_root(stacked.sparkSession)
    keys = ["epoch", "_range"]
    stacked = stacked.withColumn("_range", F.shiftright("_order", 52).cast("int"))
    earlier = Window.partitionBy("epoch").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)

    def batch(row_idx: Column) -> Column:
        return F.floor(row_idx / batch_size).cast("long")
    ranges = stacked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    ranges = ranges.select(*keys, "_before", batch(F.col("_before")).alias("batch_id"),
                           batch(F.col("_before") + F.col("_n") - 1).alias("_last")).checkpoint()
    whole = stacked.join(F.broadcast(ranges.where("batch_id = _last").select(*keys, "batch_id")), keys)
    parted = stacked.join(F.broadcast(ranges.where("batch_id < _last").select(*keys, "_before")), keys)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) - 1
    parted = parted.withColumn("batch_id", batch(F.col("_before") + place)).drop("_before")
    return whole.unionByName(parted).drop("_range")


def write_batch_layout(batches: DataFrame, path: str, large: bool = False) -> None:
    """Store batches so a training step reads only its own rows.

    Files are partitioned by epoch and range-partitioned and sorted by
    batch_id inside each epoch, so a filter on one batch_id is pruned to one
    folder and, through Parquet min/max statistics, to the few row groups
    that hold the batch. One folder per batch would not scale: small batches
    of a large table would create millions of folders.

    With a few ``large`` batches every task writes its own rows in batch
    order, so no row is shuffled and no task holds a whole batch.
    """
    if large:
        batches.sortWithinPartitions("epoch", "batch_id").write.mode("errorifexists").parquet(path)
        return
    n = int(batches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (batches.repartitionByRange(n, "epoch", "batch_id")
     .sortWithinPartitions("epoch", "batch_id")
     .write.mode("errorifexists").partitionBy("epoch").parquet(path))
