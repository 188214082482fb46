"""Near duplicates by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints sorted by Gray rank lie next to others that share most of their bits. Runs of
eight form a node that keeps the bits all its members share, runs of eight nodes
form the next level. Two nodes can only hold linked fingerprints if their shared bits differ in
few enough places, so whole groups are dropped at upper levels.

To spread the index over tasks, its top level is an equality that loses nothing: if two
fingerprints differ in at most d of 64 bits, they agree on all of at least one of d + 1 parts.
Every fingerprint goes to the index of each of its parts; an index with very many members is
split the same way once more on the remaining bits. Only distinct fingerprints are indexed, and
each index returns the tree of links that it needs to tie its members, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairscore.llm.common import stored, text_bytes, whole_groups
from pairscore.operators.components import components

SHINGLE_WORDS = 3
MAX_BITS = 3
FAN_OUT = 8
#: Members of one index beyond which it is split on further bits.
INDEX_MEMBERS = 200_000
PAIRS_AT_ONCE = 1 << 16
SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in over half of the shingles' hashes."""
    words = text.lower().split()  # on bytes: A-Z, and the six ASCII white-space characters
    if not words:
        return 0
    runs = zip(*(islice(words, i, None) for i in range(min(shingle_words, len(words)))))
    hashes = map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, runs))
    n, ones = max(len(words) - shingle_words + 1, 1), np.zeros(64, np.int64)
    for _ in range(0, n, SHINGLES_AT_ONCE):
        part = np.fromiter(islice(hashes, SHINGLES_AT_ONCE), np.uint64)
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The text's 64-bit fingerprint as a long; 0 for NULL and for text without words."""
    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], np.uint64).view(np.int64))
    return of_texts(text_bytes(text))


def _parts(bits: int, count: int) -> list[int]:
    """The set bits of ``bits`` dealt into ``count`` masks of neighbouring bits."""
    places = [i for i in range(64) if bits >> i & 1]
    cuts = [len(places) * i // count for i in range(count + 1)]
    return [sum(1 << i for i in places[a:b]) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _dealt(codes: DataFrame, masks: Column) -> DataFrame:
    return codes.withColumn("mask", F.explode(masks)).withColumn("shared", F.col("code").bitwiseAND(F.col("mask")))


def _gray_rank(code: Column) -> Column:
    """The position of a code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Tie ``a[i]`` to ``b[i]``; ``roots`` holds the smallest member of each one's group, before and after."""
    while len(a):
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        a, b = a[apart], b[apart]
        roots[high[apart]] = low[apart]
        while not np.array_equal(up := roots[roots], roots):
            roots[:] = up


def tied(codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For fingerprints in Gray order, the position of a member of the group that links of at most
    ``max_bits`` differing bits tie each to; the same one for the whole group."""
    roots = np.arange(len(codes))
    ones, zeros, starts = [codes], [~codes], [np.arange(len(codes))]
    while len(ones[-1]) > FAN_OUT:
        runs = np.arange(0, len(ones[-1]), FAN_OUT)
        ones.append(np.bitwise_and.reduceat(ones[-1], runs))
        zeros.append(np.bitwise_and.reduceat(zeros[-1], runs))
        starts.append(starts[-1][runs])
    waiting = [(len(ones) - 1, *np.triu_indices(len(ones[-1])))]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            waiting += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        apart = np.bitwise_count((ones[level][a] & zeros[level][b]) | (zeros[level][a] & ones[level][b]))
        near = apart <= max_bits
        if level and len(codes) > PAIRS_AT_ONCE ** 0.5:
            # Nodes whose members are all tied together already have nothing to add.
            first = np.minimum.reduceat(roots, starts[level])
            whole = first == np.maximum.reduceat(roots, starts[level])
            near &= ~(whole[a] & whole[b] & (first[a] == first[b]))
        a, b = a[near], b[near]
        if not level:
            _join_roots(roots, a, b)
        elif len(a):
            below = len(ones[level - 1])
            child = np.arange(FAN_OUT)
            left = (a[:, None, None] * FAN_OUT + child[:, None] + 0 * child).ravel()
            right = (b[:, None, None] * FAN_OUT + 0 * child[:, None] + child).ravel()
            real = (left < below) & (right < below) & (left <= right)
            waiting.append((level - 1, left[real], right[real]))
    return roots


def _tied_groups(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links within each index, a run of equal ``mask`` and ``shared``."""
    for rows in whole_groups(batches, ["mask", "shared"]):
        keys = rows[["mask", "shared"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        yield _links(rows["code"].to_numpy(), np.r_[starts, len(rows)], max_bits)


def _links(codes: np.ndarray, bounds: np.ndarray, max_bits: int) -> pd.DataFrame:
    codes, a, b = codes.view(np.uint64), [], []
    sizes = np.diff(bounds)
    # Indexes of a single node are compared all at once, by distance in the order.
    small = np.repeat(np.where(sizes <= FAN_OUT, bounds[1:], 0), sizes)
    for step in range(1, FAN_OUT):
        at = np.flatnonzero(np.arange(len(codes)) + step < small)
        at = at[np.bitwise_count(codes[at] ^ codes[at + step]) <= max_bits]
        a.append(codes[at])
        b.append(codes[at + step])
    for i in np.flatnonzero(sizes > FAN_OUT):
        members = codes[bounds[i]:bounds[i + 1]]
        roots = tied(members, max_bits)
        at = np.flatnonzero(roots != np.arange(len(members)))
        a.append(members[at])
        b.append(members[roots[at]])
    return pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})


def near_links(codes: DataFrame, max_bits: int = MAX_BITS, index_members: int = INDEX_MEMBERS) -> DataFrame:
    """``a, b``: links that tie all distinct fingerprints (column ``code``) with chains of at most
    ``max_bits`` differing bits from one to the next."""
    parts = _parts((1 << 64) - 1, max_bits + 1)
    dealt = _dealt(codes, F.array(*(F.lit(_signed(m)) for m in parts)))
    # At most one row for each index_members fingerprints and part, so it can be broadcast.
    large = dealt.groupBy("mask", "shared").count().where(F.col("count") > index_members).drop("count")
    finer = F.create_map(*(x for m in parts for x in (F.lit(_signed(m)), F.array(
        *(F.lit(_signed(m | further)) for further in _parts(~m & (1 << 64) - 1, max_bits + 1))))))
    marked = dealt.join(F.broadcast(large.withColumn("large", F.lit(True))), ["mask", "shared"], "left")
    masks = F.when(F.col("large"), finer[F.col("mask")]).otherwise(F.array("mask"))
    indexed = (_dealt(marked.select("code", masks.alias("masks")), F.col("masks")).drop("masks")
               .repartition("mask", "shared")
               .sortWithinPartitions("mask", "shared", _gray_rank(F.col("code"))).select("mask", "shared", "code"))
    return indexed.mapInPandas(lambda batches: _tied_groups(batches, max_bits), "a long, b long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS) -> DataFrame:
    """``id_col, fingerprint, component_id``, one row per document.

    Fingerprints (16 hexadecimal digits) link documents at ``max_bits`` or fewer differing bits;
    ``component_id`` is the smallest id that a document reaches over links, its own included.
    Documents without words have fingerprint 0 and are linked like any others. A NULL id is no
    component's id unless its members have no other.
    """
    prints = stored(docs.select(id_col, fingerprints(text_col, shingle_words).alias("code")), "fingerprints")
    codes = stored(prints.groupBy("code").agg(F.min(id_col).alias("least")), "distinct-fingerprints")
    roots = components(stored(near_links(codes.select("code"), max_bits), "fingerprint-links"))
    rooted = codes.join(roots.withColumnRenamed("node", "code"), "code", "left").withColumn(
        "root", F.coalesce("root", "code"))
    ids = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.join(ids, "root").select("code", "component_id"), "code").select(
        id_col, F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents, with all their columns, of which one of each component stays: the one
    with the smallest id. Rows that repeat an id share its fate."""
    found = near_copies(docs, id_col, text_col, shingle_words, max_bits)
    gone = found.where(~F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_gone_id")).distinct()
    return docs.join(gone, docs[id_col].eqNullSafe(gone["_gone_id"]), "left_anti")
