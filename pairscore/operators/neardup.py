"""Near-duplicate detection by MinHash locality-sensitive hashing.

Examples are first reduced to their distinct word sets, so exact copies are
hashed once. Each set gets ``bands × rows`` min-hashes of its words; sets
agreeing on all min-hashes of some band become
candidates, and every candidate's exact Jaccard index is computed before
it is reported. A set pair with Jaccard s is a candidate with probability
1 − (1 − s^rows)^bands: about 0.9996 at s = 0.8 with the defaults.
Requiring a whole band to match keeps buckets small: a single common word
does not put unrelated sets together.

Unrelated sets that still meet in a bucket grow with the square of the table.
They are told apart where they meet, by the sizes of the sets and 64 bits of
parity: each word flips one bit, so two sets differ in at least as many words
as their parities do in bits. This never drops a pair that qualifies, and only
the sets that remain are looked up with their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairscore.functions.text import words
from pairscore.sources.tables import stored


def _parity_and_bands(hashes: Column, bands: int, rows: int) -> Column:
    """From the hashes of a set's words (one at least): its parity, then the key of each band."""
    drawn = np.random.default_rng(42).integers(0, 1 << 63, (2, bands, rows), dtype=np.uint64)
    flips, factors = drawn[0], drawn[1] * np.uint64(2) + np.uint64(1)

    @F.arrow_udf("array<bigint>")
    def signed(sets: pa.Array) -> pa.Array:
        starts = np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy(zero_copy_only=False))[:-1]]).astype(np.int64)
        h = sets.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        out = np.empty((len(sets), bands + 1), np.uint64)
        out[:, 0] = np.bitwise_xor.reduceat(np.uint64(1) << (h >> np.uint64(58)), starts)
        for b in range(bands):
            key = np.full(len(sets), b, np.uint64)
            for flip, factor in zip(flips[b], factors[b]):
                key = (key ^ (key >> np.uint64(32))) * factors[0, 0] + np.minimum.reduceat((h ^ flip) * factor, starts)
            out[:, b + 1] = key
        ends = np.arange(len(sets) + 1, dtype=np.int32) * (bands + 1)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel().view(np.int64)))
    return signed(hashes)


def _candidates(sets: DataFrame, threshold: float, bands: int, rows: int) -> DataFrame:
    """``ka, kb``: keys of sets that share a band and may be as similar as ``threshold``."""
    signed = sets.select("k", F.size("ws").alias("n"), _parity_and_bands(F.transform("ws", lambda w: F.xxhash64(w)), bands, rows).alias("s"))
    buckets = signed.select("k", "n", F.get("s", F.lit(0)).alias("parity"), F.explode(F.slice("s", 2, bands)).alias("bucket"))
    a, b = buckets.alias("a"), buckets.alias("b")
    small, large = F.least("a.n", "b.n"), F.greatest("a.n", "b.n")
    # Sets this similar differ in at most this share of their words; the margin is for rounding.
    apart = (1 - threshold) / (1 + threshold) * (small + large) + 1e-6
    # Exploded rows are far more than the planner expects, so it must not broadcast them.
    return a.join(b.hint("merge"), (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.k") < F.col("b.k")) & (small >= threshold * large - 1e-6)
                  & (F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity"))) <= apart)) \
        .select(F.col("a.k").alias("ka"), F.col("b.k").alias("kb")).distinct()


def near_duplicates(examples: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs of examples with different ids whose word-set Jaccard ≥ threshold.

    Output: id_a < id_b (binary order) and the exact jaccard. The word set of
    an example is the union of the words of its two sentences.
    """
    ws = F.array_sort(F.array_distinct(F.concat(
        F.coalesce(words("sentence_1"), F.array().cast("array<string>")),
        F.coalesce(words("sentence_2"), F.array().cast("array<string>")))))
    # Buckets hold the short key k; should two sets share it, both are compared by their words.
    ex = stored(examples.select("id", ws.alias("ws")).filter(F.size("ws") > 0)
                .select("id", "ws", F.md5(F.array_join("ws", " ")).alias("set_key"), F.xxhash64("ws").alias("k")), "word-sets")
    cand = stored(_candidates(ex.select("k", "ws").distinct(), threshold, bands, rows), "near-duplicate-candidates")
    met = cand.select(F.explode(F.array("ka", "kb")).alias("k")).distinct()
    found = stored(ex.join(met, "k", "left_semi"), "near-duplicate-sets")
    sets = found.select("k", "set_key", "ws").dropDuplicates(["set_key"])
    sa = sets.select(F.col("k").alias("ka"), F.col("set_key").alias("sa"), F.col("ws").alias("wa"))
    sb = sets.select(F.col("k").alias("kb"), F.col("set_key").alias("sb"), F.col("ws").alias("wb"))
    jac = F.size(F.array_intersect("wa", "wb")) / F.size(F.array_union("wa", "wb"))
    similar = cand.join(sa, "ka").join(sb, "kb").select("sa", "sb", jac.alias("jaccard")) \
        .filter(F.col("jaccard") >= threshold)
    ida = found.select(F.col("set_key").alias("sa"), F.col("id").alias("x"))
    idb = found.select(F.col("set_key").alias("sb"), F.col("id").alias("y"))
    across = similar.join(ida, "sa").join(idb, "sb").select("x", "y", "jaccard")
    # Examples sharing one word set are exact copies of each other (Jaccard 1).
    l = ex.select("set_key", F.col("id").alias("x"))
    r = ex.select("set_key", F.col("id").alias("y"))
    within = l.join(r, "set_key").filter(F.col("x") < F.col("y")).select("x", "y", F.lit(1.0).alias("jaccard"))
    pairs = across.unionByName(within).filter(F.col("x") != F.col("y"))
    return pairs.select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "jaccard")
