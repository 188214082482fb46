"""Mergeable frequency summaries.

``heavy_hitters`` keeps a Misra–Gries summary of at most ``k`` counters per
partition (Misra & Gries, 1982). Summed partition summaries undercount any
item by at most N / (k + 1) (Agarwal et al., 2012), so only k rows per
partition cross the shuffle, however many distinct items there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _misra_gries(k: int):
    """Per-partition summariser for ``mapInPandas``.

    Self-contained (imports and helpers inside) so that Python workers need
    nothing but the pickled function.
    """
    def summarise(batches):
        from collections import Counter

        import pandas as pd

        def reduce_to(counts, k):
            # Keep at most k counters: subtract the (k+1)-th largest count from all.
            if len(counts) <= k:
                return counts
            cut = sorted(counts.values(), reverse=True)[k]
            return Counter({w: c - cut for w, c in counts.items() if c > cut})

        counts: Counter = Counter()
        total = 0
        for pdf in batches:
            vc = pdf["item"].value_counts()
            total += int(vc.sum())
            counts.update(dict(zip(vc.index, vc.to_numpy().tolist())))
            if len(counts) > 4 * k:
                counts = reduce_to(counts, k)
        counts = reduce_to(counts, k)
        items = list(counts.items())
        yield pd.DataFrame({"item": [i for i, _ in items] + [None],
                            "count": [c for _, c in items] + [0],
                            "n": [0] * len(items) + [total]})
    return summarise


def heavy_hitters(items: DataFrame, col: str, support: float = 0.01, k: int = 2000) -> DataFrame:
    """Items making up at least ``support`` of all occurrences, with estimated counts.

    Each estimate is at most N/(k+1) below the true count and never above
    it. An item is reported when its estimate reaches support − N/(k+1)
    relative, so every item with true share ≥ support is reported and none
    below support − 2/(k+1).
    """
    summaries = items.select(F.col(col).cast("string").alias("item")).mapInPandas(
        _misra_gries(k), "item string, count long, n long")
    merged = summaries.groupBy("item").agg(F.sum("count").alias("estimate"), F.sum("n").alias("n"))
    total = merged.select(F.sum("n")).scalar()
    slack = 1.0 / (k + 1)
    return (merged.filter(F.col("item").isNotNull()
                          & (F.col("estimate") >= (support - slack) * total))
            .select(F.col("item").alias(col), F.col("estimate").cast("double").alias("estimate")))
