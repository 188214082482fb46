"""Removal of long repeated strings with a logarithmic family of suffix arrays.

The index is a list of levels, each a sorted array of suffixes. A new batch of documents gets an
array of its own, which is merge-joined with every level to find suffixes that start alike;
then levels of equal size merge, like the digits of a binary counter. So each suffix is
rewritten a logarithmic number of times, and a batch meets few levels however many came before.

The arrays are sparse: of the suffixes that start within a window, only the one with the smallest
hash of its first ``run`` bytes is kept, and the arrays are ordered by that hash. Equal windows keep
the same suffix, so every string of ``window`` bytes that occurs twice shows up as two
suffixes that start alike. The strings around them are then compared window by window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.llm.common import stored, text_bytes, whole_groups
from pairscore.llm.repeats import BYTE_TOKENS, covered, filed_windows, mixed, run_hashes, spans

WINDOW = 400
RUN = 64
BATCHES = 4
NO_ID = (1 << 63) - 1


class SuffixArrays:
    """Levels of suffixes (column ``key``), the largest first; sizes are powers of two, in batches."""

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Take in a batch (``key, n``) and return the keys that occur twice in it, or in it and before."""
        array = stored(suffixes.groupBy("key").agg(F.sum("n").alias("n")).sortWithinPartitions("key"), "suffix-array")
        found = [array.where("n > 1").select("key"), *(array.join(level, "key", "left_semi").select("key")
                                                       for _, level in self.levels)]
        size, merged = 1, [array.select("key")]
        while self.levels and self.levels[-1][0] == size:
            merged.append(self.levels.pop()[1])
            size *= 2
        level = merged[0] if size == 1 else stored(
            reduce(DataFrame.unionByName, merged).distinct().sortWithinPartitions("key"), "suffix-level")
        self.levels.append((size, level))
        return stored(reduce(DataFrame.unionByName, found).distinct(), "suffix-matches")


def _windows(text: bytes, window: int, run: int):
    return filed_windows(BYTE_TOKENS[np.frombuffer(text, np.uint8)], window, run)


def _suffixes(batches: Iterator[pd.DataFrame], window: int, run: int) -> Iterator[pd.DataFrame]:
    """``id, key, n``: how many of a document's kept suffixes start alike."""
    for batch in batches:
        found = [np.unique(np.concatenate([np.zeros(0, np.uint64), *(keys for keys, _, _ in _windows(text, window, run))]),
                           return_counts=True) for text in batch["text"]]
        yield pd.DataFrame({"id": np.repeat(batch["id"].to_numpy(np.int64), [len(keys) for keys, _ in found]),
                            "key": np.concatenate([keys for keys, _ in found]).view(np.int64),
                            "n": np.concatenate([n for _, n in found])})


def _fragments(batches: Iterator[pd.DataFrame], window: int, run: int) -> Iterator[pd.DataFrame]:
    """``key, id, digest, first, windows, copied, string``: the windows around a suffix.

    Of fragments that a batch holds more than once, all are ``copied`` and only one has its string; the
    others need no comparison and are dealt by document.
    """
    for batch in batches:
        rows = []
        for row in batch.itertuples():
            wanted = np.array(row.keys, np.int64).view(np.uint64)
            for keys, first, end in _windows(row.text, window, run):
                rows += [(int(keys[i].view(np.int64)), row.id, row.digest, int(first[i]), int(end[i] - first[i]),
                          row.text[first[i]:end[i] - 1 + window]) for i in np.flatnonzero(np.isin(keys, wanted))]
        out = pd.DataFrame(rows, columns=["key", "id", "digest", "first", "windows", "string"])
        times = Counter(out["string"])
        out["copied"] = [times[s] > 1 for s in out["string"]]
        more = out.duplicated("string")
        out.loc[more, "key"] = out.loc[more, "id"]
        out.loc[more, "string"] = None
        yield out


def _repeated(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """The spans of bytes whose windows occur more than once among the fragments of a suffix."""
    for rows in whole_groups(batches, ["key"]):
        found = [(r.id, r.digest, r.first, r.first + r.windows - 1 + window) for r in rows[rows["copied"]].itertuples()]
        rows = rows[rows["string"].notna()]
        hashes = [run_hashes(BYTE_TOKENS[np.frombuffer(s, np.uint8)], window) for s in rows["string"]]
        sizes = [len(h) for h in hashes]
        if hashes:
            # Windows of different suffixes are kept apart.
            all_ = np.concatenate(hashes) ^ np.repeat(mixed(rows["key"].to_numpy().view(np.uint64)), sizes)
            _, at, times = np.unique(all_, return_inverse=True, return_counts=True)
            again = np.split(times[at] > 1, np.cumsum(sizes)[:-1])
            found += [(r.id, r.digest, r.first + a, r.first + b) for r, flags in zip(rows.itertuples(), again)
                      if not r.copied and flags.any() for a, b in spans(flags, window)]
        yield pd.DataFrame(found, columns=["id", "digest", "start", "end"])


def _cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Texts without the bytes in any of their spans, and the number of stretches removed; NULL for NULL."""
    kept, counts = [], []
    for text, a, b in zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist()):
        gone = covered(len(text), a, b) if text is not None else None
        kept.append(None if text is None else np.frombuffer(text, np.uint8)[~gone].tobytes())
        counts.append(None if text is None else int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(counts, pa.int64())], ["kept", "n_spans"])


def without_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                             run: int = RUN, batches: int = BATCHES) -> DataFrame:
    """``id_col, n_bytes, n_removed, n_spans, kept``, one row per document.

    Every byte of the UTF-8 text that lies in a string of ``window`` bytes which also starts anywhere else, in
    the same document too, is removed; ``kept`` (binary) has the other bytes. All strings are judged on
    the texts as given, and none crosses from one document to another. A NULL text is empty.
    Documents come to the index in ``batches``, dealt by a hash of the id.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                       text_bytes(text_col).alias("text"))
    suffixes = stored(rows.select("id", "text").mapInPandas(lambda b: _suffixes(b, window, run), "id long, key long, n long"),
                      "suffixes")
    index, dealt = SuffixArrays(), F.pmod(F.xxhash64("id"), F.lit(batches))
    matches = reduce(DataFrame.unionByName, [index.add(suffixes.where(dealt == i)) for i in range(batches)]).distinct()
    starts = suffixes.join(matches, "key").groupBy("id").agg(F.collect_set("key").alias("keys"))

    # Rows may repeat an id, so a text is known by its id and digest.
    digest = F.xxhash64("text").alias("digest")
    fragments = rows.join(starts, "id").select("id", digest, "text", "keys").mapInPandas(
        lambda b: _fragments(b, window, run),
        "key long, id long, digest long, first long, windows int, copied boolean, string binary")
    found = stored(fragments.repartition("key").sortWithinPartitions("key").mapInPandas(
        lambda b: _repeated(b, window), "id long, digest long, start long, end long")
        .groupBy("id", "digest").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeated-strings")
    # Only texts that lose something go through Python.
    cut = F.arrow_udf(_cut, "struct<kept: binary, n_spans: long>")(F.when(F.col("spans").isNotNull(), F.col("text")), F.col("spans.start"), F.col("spans.end"))
    return rows.select("doc", "id", digest, "text").join(found, ["id", "digest"], "left").withColumn("cut", cut).select(
        F.col("doc").alias(id_col), F.octet_length("text").cast("long").alias("n_bytes"),
        (F.octet_length("text") - F.octet_length(F.coalesce("cut.kept", "text"))).cast("long").alias("n_removed"),
        F.coalesce("cut.n_spans", F.lit(0)).alias("n_spans"), F.coalesce("cut.kept", "text").alias("kept"))
