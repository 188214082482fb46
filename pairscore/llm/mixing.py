"""Mixing sources to target weights by weighted fair queueing.

Each source's documents, in a shuffled order fixed by a seed, are served in turn; a
source that runs out starts again. A document's virtual finish time is the source's
tokens served so far divided by the source's target, so that all clocks reach 1 when
the total budget is spent. Sorting by that time interleaves the sources evenly.

Running totals need no window over a whole source: rows are range-partitioned by
source and shuffled order, summed within each partition, and offset by the partition
totals, of which there are few.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairscore.llm.common import WORD, stored

WEIGHTS = (3, 1, 2)


def word_count(text: Column | str) -> Column:
    """The number of words; 0 for NULL."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(column, F.lit(WORD)), F.lit(0)).cast("long")


def served_before(rows: DataFrame, group: str, order: list[str], size: str) -> DataFrame:
    """``rows`` with ``before``: the total ``size`` of the group's rows that come earlier in ``order``."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried, last = 0, None
        for batch in batches:
            for key, part in batch.groupby(group, sort=False, dropna=False):
                if key != last:
                    carried, last = 0, key
                total = part[size].cumsum()
                yield part.assign(before=carried + total - part[size])
                carried += int(total.iloc[-1])

    laid = (rows.repartitionByRange(n, group, *order).sortWithinPartitions(group, *order)
            .withColumn("part", F.spark_partition_id()))
    local = stored(laid.mapInPandas(summed, laid.withColumn("before", F.lit(0).cast("long")).schema), "running-totals")
    totals = local.groupBy(group, "part").agg(F.sum(size).alias("n"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    # At most one row for each partition and each source.
    return (local.join(F.broadcast(offsets), [group, "part"])
            .withColumn("before", F.col("before") + F.col("offset")).drop("part", "offset"))


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
            most_repeats: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources sorted by code point, the NULL source last, have the weights in turn and share
    ``share`` times all words by them. No target exceeds ``most_repeats`` times its source; what
    is cut off goes to the others by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-8", "surrogatepass")))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    budget, out, open_ = share * sum(sizes.values()), {}, set(order)
    while open_:
        total = sum(weight[s] for s in order if s in open_)
        full = {s for s in open_ if budget * weight[s] / total > most_repeats * sizes[s]}
        if not full:
            return out | {s: budget * weight[s] / total for s in open_}
        out |= {s: most_repeats * sizes[s] for s in full}
        budget -= sum(out[s] for s in full)
        open_ -= full
    return out


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most_repeats: int = 2,
             seed: int = 0) -> DataFrame:
    """``id_col, size, source_size, target, copies, taken, finish_time``, one row per document.

    ``copies`` is how often the mix takes the whole document, ``taken`` the words of these
    copies, ``finish_time`` when its first copy is served (0 to 1 within the budget). Half of a
    document's own words count towards its time, so that a source ends as often above as below
    its target. Documents without words are served once, at no cost.
    """
    rows = stored(docs.select(
        F.col(id_col), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
        F.xxhash64(F.lit(seed), id_col).alias("shuffled")), "sizes")
    # One row per source, not per document.
    sizes = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    wanted = targets(sizes, weights, share, most_repeats)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    spark = docs.sparkSession
    table = spark.createDataFrame([(i, s, sizes[s], float(wanted[s])) for i, s in enumerate(names)],
                                  "number int, name string, source_size long, target double")
    rows = rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    rows = served_before(rows, "number", ["shuffled", id_col, "size"], "size")
    time = [F.when(F.col("target") > 0, (F.col("before") + F.col("size") / 2 + k * F.col("source_size"))
                   / F.col("target")).otherwise(F.lit(float(k))) for k in range(most_repeats)]
    copies = sum((F.when(t <= 1, 1).otherwise(0) for t in time[1:]), F.when(time[0] <= 1, 1).otherwise(0))
    copies = F.when(F.col("size") == 0, 1).otherwise(copies)
    return rows.withColumn("copies", copies).select(
        id_col, "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"),
        time[0].alias("finish_time"))


def mixed(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents, with all their columns, as often as the plan takes them.

    Rows that repeat an id all follow the one of them that is served first.
    """
    times = (plan.groupBy(F.col(id_col).alias("_planned_id"))
             .agg(F.min_by("copies", F.struct("finish_time", "size")).alias("_copies")).where("_copies > 0"))
    return (docs.join(times, docs[id_col].eqNullSafe(times["_planned_id"]))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .select(*(docs[c] for c in docs.columns)))
