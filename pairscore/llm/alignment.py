"""Which tokens of two tokenizers cover the same bytes, and which pairings are the usual ones.

Two tokens are linked where their bytes overlap. How often a pair of ids is linked in the whole corpus is
counted by external merging:

1. Each batch of documents becomes a set of runs, one for each part that the second tokenizer's ids
   are dealt to. A run lists the batch's pairs in order, side-major (by the second id, then the
   first), with their counts and the documents that hold them, and is compressed.
2. Runs of a part are merged through a heap, a bounded number at a time, until one is left. As all pairs
   of a second id come together, its highest count is known at once. A merged run has each
   pair once, so it never outgrows the product of the vocabularies, however long the corpus.
3. The first runs are read again beside their part's counts, and each gives its documents what their
   pairs contribute. Only compressed runs and sums cross the network, never texts or tokens.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import cache, reduce
from itertools import count, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.llm.byte_bpe import encoding, pieces
from pairscore.llm.common import shared_with_texts, stored

PARTS = 16
#: Runs merged, or given their counts, by one task at a time.
FAN_IN = 64
#: About so many bytes of text make a run.
RUN_BYTES = 1 << 23


def read_model(spark: SparkSession, path: str) -> bytes:
    """A ``sentencepiece`` model on the driver's disk or on any store that Spark reads."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    with open(path, "rb") as file:
        return file.read()


class Side:
    """One tokenizer's ids: the bytes of each, and its decimal form with each mark that may follow it."""

    def __init__(self, spelled: list[bytes]):
        self.spelled = pa.array(spelled, pa.large_binary())
        self.lengths = np.array([len(s) for s in spelled], np.int64)
        self.written = pa.array([b"%d%c" % (i, mark) for i in range(len(spelled)) for mark in b",|;"], pa.large_binary())

    def spells(self, ids: np.ndarray, data: bytes) -> bool:
        """Whether the ids' bytes are exactly ``data``."""
        return self.lengths[ids].sum() == len(data) and (
            not data or self.spelled.take(pa.array(ids)).buffers()[2].to_pybytes()[:len(data)] == data)


@cache
def _byte_side(definition: str) -> Side:
    ranks, special = pieces(definition)
    spelled = {i: piece for piece, i in ranks.items()} | {i: text.encode() for text, i in special.items()}
    return Side([spelled.get(i, b"") for i in range(max(spelled) + 1)])


@cache
def _piece_side(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, Side]:
    pieces_of = sentencepiece.SentencePieceProcessor(model_proto=model)
    return pieces_of, Side([bytes([int(p[3:5], 16)]) if pieces_of.is_byte(i) else p.replace("▁", " ").encode()
                            for i, p in ((i, pieces_of.id_to_piece(i)) for i in range(pieces_of.get_piece_size()))])


def _bounds(lengths: list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class Aligned:
    """The links of a batch of texts, text after text. Texts that a side can't spell have no tokens."""

    def __init__(self, texts: list[str | None], definition: str, model: bytes):
        encoder, a_side = encoding(definition), _byte_side(definition)
        processor, b_side = _piece_side(model)
        whole = [" " + t if t else "" for t in texts]
        a = [encoder.encode_to_numpy(w, disallowed_special=()) for w in whole]
        b = [np.array(ids, np.int64) for ids in processor.encode([t or "" for t in texts], num_threads=1)]
        for i, text in enumerate(whole):
            data = text.encode()
            if not (a_side.spells(a[i], data) and b_side.spells(b[i], data)):
                a[i], b[i] = a[i][:0], b[i][:0]
        self.a_at, self.b_at = _bounds([len(x) for x in a]), _bounds([len(x) for x in b])
        self.a, self.b = (np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for x in (a, b))
        a_end, b_end = np.cumsum(a_side.lengths[self.a]), np.cumsum(b_side.lengths[self.b])
        # Between two neighbouring ends lies exactly one link: the tokens that both cover this stretch.
        ends = np.union1d(a_end, b_end)
        self.link_a, self.link_b = np.searchsorted(a_end, ends), np.searchsorted(b_end, ends)
        a_cut, b_cut = np.isin(a_end, b_end, assume_unique=True), np.isin(b_end, a_end, assume_unique=True)
        self.groups = np.diff(np.concatenate([[0], np.cumsum(a_cut)])[self.a_at])
        self.text_of_link = np.searchsorted(self.a_at, self.link_a, side="right") - 1
        self.digests = self._digests(a_side, b_side, a_cut, b_cut)

    def _digests(self, a_side: Side, b_side: Side, a_cut: np.ndarray, b_cut: np.ndarray) -> list[str]:
        """sha256 of ``a1,a2|b1;a3|b2,b3``: each group's ids, the first side's before the second's."""
        a_group, b_group = np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut
        a_place = np.arange(len(self.a)) + np.searchsorted(b_group, a_group)
        b_place = np.arange(len(self.b)) + np.searchsorted(a_group, b_group, side="right")
        codes = np.empty(len(self.a) + len(self.b), np.int64)
        codes[a_place] = self.a * 3 + a_cut
        codes[b_place] = self.b * 3 + 2 * b_cut + len(a_side.written)
        written = pa.concat_arrays([a_side.written, b_side.written]).take(pa.array(codes))
        at, data = np.frombuffer(written.buffers()[1], np.int64), memoryview(written.buffers()[2] or b"")
        edges = at[self.a_at + self.b_at]
        return [hashlib.sha256(data[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(edges.tolist(), edges[1:].tolist())]


def _pack(*arrays: np.ndarray) -> bytes:
    """Whole numbers, each array in as few bytes as its largest needs."""
    small = [a.astype(np.min_scalar_type(int(a.max())) if len(a) else np.uint8) for a in arrays]
    head = np.array([[len(a), a.itemsize] for a in small], np.int64)
    return zstandard.ZstdCompressor(level=1).compress(head.tobytes() + b"".join(a.tobytes() for a in small))


def _unpack(data: bytes, n: int) -> list[np.ndarray]:
    data, at, out = zstandard.ZstdDecompressor().decompress(data), 16 * n, []
    for length, width in np.frombuffer(data[:16 * n], np.int64).reshape(-1, 2).tolist():
        out.append(np.frombuffer(data, f"<u{width}", length, at).astype(np.int64))
        at += length * width
    return out


class Pairs:
    """Pairs of ids as numbers that sort by part, then by second id, then by first id."""

    def __init__(self, n_a: int, n_b: int, parts: int = PARTS):
        self.n_a, self.parts, self.in_part = n_a, parts, -(-n_b // parts)

    def code(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return ((b % self.parts) * self.in_part + b // self.parts) * self.n_a + a

    def cuts(self, codes: np.ndarray) -> np.ndarray:
        return np.searchsorted(codes, np.arange(self.parts + 1) * self.in_part * self.n_a)


def _slices(texts: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    filled = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(texts)]
    return ((a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


def _runs(rows: pa.RecordBatch, run: int, found: Aligned, pairs: Pairs) -> pa.RecordBatch:
    """One row with the texts' own figures, and a run for each part."""
    codes = pairs.code(found.a[found.link_a], found.b[found.link_b])
    records, times = np.unique(codes * len(rows) + found.text_of_link, return_counts=True)
    codes, texts = np.divmod(records, len(rows))
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    own, totals = codes[first], np.add.reduceat(times, first) if len(first) else times
    holders = np.diff(first, append=len(codes))
    cuts = pairs.cuts(own)
    edges = np.append(first, len(codes))[cuts]
    out = [(run, -1, None, None, None)]
    out += [(run, part, len(rows), _pack(np.diff(own[x:y], prepend=0), totals[x:y]), _pack(holders[x:y], texts[s:e], times[s:e]))
            for part, (x, y, s, e) in enumerate(zip(cuts, cuts[1:], edges, edges[1:])) if y > x]
    figures = {"n_a": np.diff(found.a_at), "n_b": np.diff(found.b_at), "n_groups": found.groups,
               "n_links": np.bincount(found.text_of_link, minlength=len(rows)), "groups_sha256": found.digests}
    per_text = pa.StructArray.from_arrays([rows.column("id"), *map(pa.array, figures.values())], ["id", *figures])
    columns = [pa.array(column, kind) for column, kind in zip(zip(*out), (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))]
    lists = pa.ListArray.from_arrays(pa.array([0] + [len(rows)] * len(out), pa.int32()), per_text)
    return pa.RecordBatch.from_arrays([*columns, lists], ["run", "part", "n_texts", "pairs", "holders", "texts"])


def _merged(runs: list[bytes], n_a: int, last: bool) -> bytes:
    """Runs of a part as one, each pair with its total; the ``last`` merge also marks each second id's highest count."""
    def by_second(data: bytes, number: int):
        steps, totals = _unpack(data, 2)
        codes = np.cumsum(steps)
        first = np.flatnonzero(np.diff(codes // n_a, prepend=-1))
        for x, y in zip(first.tolist(), [*first[1:].tolist(), len(codes)]):
            yield int(codes[x]) // n_a, number, codes[x:y], totals[x:y]
    out = []
    streams = [by_second(data, i) for i, data in enumerate(runs)]
    for _, same in groupby(heapq.merge(*streams, key=lambda block: block[:2]), key=lambda block: block[0]):
        same = list(same)
        codes, at = np.unique(np.concatenate([block[2] for block in same]), return_inverse=True)
        totals = np.zeros(len(codes), np.int64)
        np.add.at(totals, at, np.concatenate([block[3] for block in same]))
        out.append((codes, totals, totals == totals.max()))
    codes, totals, highest = (np.concatenate(x) for x in zip(*out))
    return _pack(np.diff(codes, prepend=0), totals, *([highest] if last else []))


def _counts(runs: DataFrame, n_a: int, fan_in: int) -> DataFrame:
    """``part, counts``: the corpus-wide count of every pair, one row per part."""
    def merge(last: bool):
        def work(group: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"part": group["part"].iloc[:1], "turn": group["turn"].iloc[:1],
                                 "pairs": [_merged(group["pairs"].tolist(), n_a, last)]})
        return work

    # Runs are dealt to merges of about FAN_IN; the merged ones to fewer merges, until one is left.
    merges = -(-runs.select("run").distinct().count() // fan_in)
    rows = runs.select("part", "run", "pairs")
    while merges > 1:
        rows = stored(rows.withColumn("turn", F.pmod(F.xxhash64("run"), F.lit(merges))).groupBy("part", "turn").applyInPandas(
            merge(False), "part int, turn long, pairs binary"), "merged-runs").withColumnRenamed("turn", "run")
        merges = -(-merges // fan_in) if merges > fan_in else 1
    return stored(rows.withColumn("turn", F.lit(0).cast("long")).groupBy("part", "turn").applyInPandas(
        merge(True), "part int, turn long, pairs binary"), "pair-counts").select("part", F.col("pairs").alias("counts"))


def _given_back(runs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """For each run, the links with the highest count and the sum of counts that its pairs bring to each of its texts."""
    out = []
    if len(runs):
        steps, totals, highest = _unpack(counts["counts"].iloc[0], 3)
        known = np.cumsum(steps)
    for run in runs.itertuples():
        at = np.searchsorted(known, np.cumsum(_unpack(run.pairs, 2)[0]))
        holders, texts, times = _unpack(run.holders, 3)
        at, sums = np.repeat(at, holders), np.zeros((2, run.n_texts), np.int64)
        np.add.at(sums[0], texts, times * highest[at])
        np.add.at(sums[1], texts, times * totals[at])
        out.append((run.run, _pack(*sums)))
    return pd.DataFrame(out, columns=["run", "sums"])


def aligned(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text",
            parts: int = PARTS, fan_in: int = FAN_IN, run_bytes: int = RUN_BYTES) -> DataFrame:
    """``id_col, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``, one row per document.

    ``definition`` is the JSON text of a byte-level ``tokenizers`` file, which encodes the text after a space;
    ``model`` is a ``sentencepiece`` model, which adds that space itself. Groups end where tokens of both do. ``n_best``
    counts the links whose pair of ids is the commonest that the second id has in the corpus, ties
    included, and ``count_sum`` adds up all links' counts. Texts that are NULL or empty, or that either side
    spells differently, have no tokens: zeros and an empty digest. Special tokens in a text are plain
    text. Rows that repeat an id, or have none, are judged like any other.
    """
    spark = docs.sparkSession
    shared = shared_with_texts(spark, (definition, model))
    pairs = Pairs(len(_byte_side(definition).lengths), len(_piece_side(model)[1].lengths), parts)
    kind = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.make_valid_utf8(text_col).alias("text"))
    per_text = f"id: {kind.simpleString()}, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string"
    out = f"run long, part int, n_texts int, pairs binary, holders binary, texts array<struct<{per_text}>>"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for start, end in _slices(batch.column("text"), run_bytes):
                part = batch.slice(start, end - start)
                yield _runs(part, next(numbers), Aligned(part.column("text").to_pylist(), *shared.value), pairs)

    found = stored(rows.mapInArrow(work, out), "runs")
    runs = found.where("part >= 0")
    counts = _counts(runs, pairs.n_a, fan_in)
    # A part's counts go to each share of its runs.
    shares = max(1, -(-runs.select("run").distinct().count() // fan_in))
    share = F.pmod(F.xxhash64("run"), F.lit(shares)).cast("int").alias("share")
    given = (runs.select("part", share, "run", "n_texts", "pairs", "holders").groupBy("part", "share")
             .cogroup(counts.select("part", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), "counts")
                      .groupBy("part", "share")).applyInPandas(_given_back, "run long, sums binary"))

    def summed(group: pd.DataFrame) -> pd.DataFrame:
        best, total = reduce(np.add, (np.array(_unpack(s, 2)) for s in group["sums"]))
        return pd.DataFrame({"run": group["run"].iloc[0], "at": np.arange(len(best)), "n_best": best, "count_sum": total})

    sums = given.groupBy("run").applyInPandas(summed, "run long, at int, n_best long, count_sum long")
    texts = found.where("part < 0").select("run", F.posexplode("texts").alias("at", "of"))
    return texts.join(sums, ["run", "at"], "left").select(
        F.col("of.id").alias(id_col), "of.n_a", "of.n_b", "of.n_groups", "of.n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "of.groups_sha256")
