"""Packing documents into training sequences as a cutting-stock problem.

A sequence is a stock roll, a piece of a document a cut. Only the histogram of piece lengths reaches
the driver, which has a bounded number of classes however many documents there are. A linear
program chooses how often to use each pattern (how many pieces of each class a sequence holds);
it begins with patterns of one class, and a knapsack over the classes' prices finds the next
pattern worth having until none is left. Whole numbers of patterns are used first, and what rounding
leaves over is packed largest first.

Then every piece gets its rank among all, ordered by class; the patterns turn each range of ranks
into one place in a run of sequences. Texts are read once, to encode them, and never move.

Documents are only cut if they are longer than a sequence.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairscore.llm.byte_bpe import encoding
from pairscore.llm.common import by_slices, shared_with_texts, stored
from pairscore.operators.ordinals import with_ordinals

LENGTH = 2048
#: Lengths are rounded up to a multiple of this for the linear program.
GRAIN = 16
#: The linear program stops within this part of its optimum.
GAP = 2e-4
END_ID = 1

Pattern = tuple[tuple[int, int], ...]  # classes and how many pieces of each


def pieces(spark: SparkSession, text: Column | str, definition: str, length: int = LENGTH, end_id: int = END_ID) -> Column:
    """The text's token ids and ``end_id``, cut every ``length`` ids: an array of ``start, length, ids_crc32``.

    NULL counts as an empty text, which has only ``end_id``.
    """
    shared = shared_with_texts(spark, definition)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))

    @F.arrow_udf("array<struct<start: long, length: long, ids_crc32: long>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoding(shared.value)

        def each(texts: pa.Array) -> pa.Array:
            out = []
            for text in texts.to_pylist():
                ids = np.append(encoder.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
                out.append([(at, min(length, len(ids) - at), zlib.crc32(ids[at:at + length].tobytes()))
                            for at in range(0, len(ids), length)])
            return pa.array(out, kind)
        for texts in batches:
            yield by_slices(texts, each)
    return cut.asNondeterministic()(F.make_valid_utf8(F.col(text) if isinstance(text, str) else text))


def best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The dearest choice of pieces that fits a sequence, by an unbounded knapsack.

    ``prices[i]`` is that of a piece of length ``i + 1``; a sequence is as long as there are prices.
    """
    room = len(prices)
    value, taken = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    backwards = prices[::-1].copy()
    for at in range(1, room + 1):
        offers = value[:at] + backwards[room - at:]  # a piece of length at, at - 1, ..., 1 put last
        best = int(offers.argmax())
        value[at], taken[at] = offers[best], at - best
    counts, at = np.zeros(room), room
    while at > 0:
        counts[taken[at] - 1] += 1
        at -= taken[at]
    return value[room], counts


def fractional_patterns(demand: np.ndarray, gap: float = GAP) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one in each column) and how often to use them, so that the least sequences hold ``demand``.

    The simplex method on the columns found so far; the basis always has one pattern for each class.
    """
    room, wanted = len(demand), np.flatnonzero(demand)
    most = room // (wanted + 1)
    columns, inverse, use = np.diag(most.astype(np.float64)), np.diag(1 / most), demand[wanted] / most
    for _ in range(50 * len(wanted)):  # enough in practice; stopping early costs some padding, nothing else
        prices = np.zeros(room)
        prices[wanted] = np.maximum(inverse.sum(axis=0), 0)
        worth, counts = best_pattern(prices)
        # All demand at these prices, divided by what a sequence can hold of it, is a lower bound.
        if 1 - 1 / worth <= gap:
            break
        entering = counts[wanted]  # of a class without demand, which has no price, nothing is packed
        step = inverse @ entering
        ratio = np.full(len(use), np.inf)
        np.divide(use, step, out=ratio, where=step > 1e-9)
        out = int(ratio.argmin())
        times = ratio[out]
        use = np.maximum(use - times * step, 0)
        use[out] = times
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        columns[:, out] = entering
    full = np.zeros((room, len(wanted)))
    full[wanted] = columns
    return full, use


def packed_largest_first(demand: np.ndarray) -> Counter[Pattern]:
    """Each piece, the largest first, goes where the least room stays."""
    room, open_ = len(demand), [[] for _ in range(len(demand) + 1)]
    waiting = np.zeros(room + 1, np.int64)
    for size in range(room, 0, -1):
        for _ in range(int(demand[size - 1])):
            fits = np.flatnonzero(waiting[size:])
            left = size + int(fits[0]) if len(fits) else room
            held = open_[left].pop() if len(fits) else []
            waiting[left] -= bool(len(fits))
            held.append(size)
            open_[left - size].append(held)
            waiting[left - size] += 1
    return Counter(tuple(sorted(Counter(held).items())) for bins in open_ for held in bins if held)


def whole_patterns(demand: np.ndarray) -> Counter[Pattern]:
    """How often to use each pattern so that exactly the pieces of ``demand`` are packed."""
    if not demand.any():
        return Counter()
    columns, use = fractional_patterns(demand)
    left, out = demand.astype(np.int64).copy(), Counter()
    for column, times in zip(columns.T.astype(np.int64), np.floor(use + 1e-6).astype(np.int64)):
        held = np.flatnonzero(column)
        times = min(int(times), int((left[held] // column[held]).min()))
        if times:
            left -= times * column
            out[tuple((int(i) + 1, int(column[i])) for i in held)] += times
    return out + packed_largest_first(left)


def places(patterns: Counter[Pattern]) -> pd.DataFrame:
    """``rank, sequence, slot``: from ``rank`` on, pieces in order of class go to this and the following sequences."""
    rows, first = [], 0
    for pattern, times in sorted(patterns.items()):
        slot = 0
        for size, count in pattern:
            for _ in range(count):
                rows.append((size, first, slot, times))
                slot += 1
        first += times
    found = pd.DataFrame(rows, columns=["size", "sequence", "slot", "times"]).sort_values(["size", "sequence", "slot"])
    return found.assign(rank=found["times"].cumsum() - found["times"])[["rank", "sequence", "slot"]]


def packed(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
           grain: int = GRAIN, end_id: int = END_ID) -> DataFrame:
    """``id_col, start, length, ids_crc32, doc_tokens, sequence_id, offset``, one row per piece of a document.

    ``definition`` is the JSON text of a byte-level ``tokenizers`` file. A document's tokens are its ids and
    ``end_id``; ``start`` counts those before the piece and ``offset`` those before it in its sequence.
    A NULL text is empty. Rows that repeat an id, or have none, are packed like any other.
    """
    if length % grain:
        raise ValueError(f"sequences of {length} aren't a multiple of the grain {grain}")
    spark = docs.sparkSession
    cut = pieces(spark, text_col, definition, length, end_id)
    rows = docs.select(F.col(id_col).alias("id"), cut.alias("pieces")).select(
        "id", F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["length"]).alias("doc_tokens"), F.inline("pieces"))
    rows = stored(rows.withColumn("size", F.ceil(F.col("length") / grain).cast("int")), "pieces")
    demand = np.zeros(length // grain, np.int64)
    for size, n in rows.groupBy("size").count().collect():  # one row for each class
        demand[size - 1] = n
    table = spark.sparkContext.broadcast(places(whole_patterns(demand)))

    @F.pandas_udf("sequence long, slot int")
    def place(ranks: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(table.value["rank"].to_numpy(), ranks.to_numpy(), side="right") - 1
        found = table.value.iloc[at]
        return pd.DataFrame({"sequence": found["sequence"].to_numpy() + ranks.to_numpy() - found["rank"].to_numpy(),
                             "slot": found["slot"].to_numpy()})

    # The hash deals documents of equal length to sequences at random.
    ranked = with_ordinals(rows, ["size", F.xxhash64("id", "start", "ids_crc32")], ordinal_col="rank")
    placed = ranked.withColumn("place", place("rank"))
    before = Window.partitionBy("place.sequence").orderBy("place.slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
                         F.col("place.sequence").alias("sequence_id"), F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
