"""Lookup tables joined to large row sets: broadcast only with a measured bound.

A vocabulary or a vector table is joined to every word occurrence of the
text. When the table is small, broadcasting it keeps the occurrences in
the partitions that produced them, so the aggregation that follows folds
them on the map side and no occurrence is shuffled. The optimizer cannot
bound the size of a derived lookup table (a join of two tables, say), so
the size is measured here with one aggregate over the table; beyond the
bound the join is left to the planner, which shuffles both sides and lets
adaptive execution split partitions of frequent words.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup table shipped whole to every executor.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def measured_bytes(table: DataFrame, row_bytes: Column) -> int:
    """Sum of ``row_bytes`` over the table's rows (0 for an empty table)."""
    total = table.agg(F.sum(row_bytes)).first()[0]
    return int(total or 0)


def bounded_broadcast(table: DataFrame, row_bytes: Column,
                      limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``table`` hinted for broadcast when its measured size is within the limit, else unchanged."""
    if measured_bytes(table, row_bytes) <= limit_bytes:
        return F.broadcast(table)
    return table


def small_lookup(table: DataFrame, row_bytes: Column, element: str, missing: list | None = None,
                 limit_bytes: int = BROADCAST_LIMIT_BYTES) -> Callable[[Column], Column] | None:
    """A function from an array of words to the array of each word's values, or None if ``table`` is beyond the limit.

    ``table`` has a distinct word and its array of values (of type ``element``) in each row; a word that it lacks
    gets ``missing``. The words stay in their row, so nothing is exploded, shuffled or grouped.
    """
    if measured_bytes(table, row_bytes) > limit_bytes:
        return None
    found = table.toArrow()
    kind = found.schema.field(1).type
    values = pa.concat_arrays([*found.column(1).chunks, pa.array([missing or []], kind)])
    shared = table.sparkSession.sparkContext.broadcast((found.column(0).combine_chunks(), values))

    @F.arrow_udf(f"array<array<{element}>>")
    def look_up(words: pa.Array) -> pa.Array:
        known, values = shared.value
        place = pc.fill_null(pc.index_in(words.flatten().cast(known.type), value_set=known), len(known))
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values.take(place))
    return look_up
