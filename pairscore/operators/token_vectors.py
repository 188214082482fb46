"""Token vectors learnt from sentence pairs.

Where two sentences say much the same, a word that only one of them has often stands for a word that only
the other has. So every word gets a signature of random signs, and its vector is its own signature plus
the signatures of the words that it was exchanged for (random indexing). Words that replace each
other, or the same third word, come to lie close together.

The work is linear in the text: an example's words are summed once per sentence, not paired with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairscore.functions.text import words
from pairscore.operators.tokens import special_ids
from pairscore.sources.tables import stored

#: One dimension for each bit of a word's hash.
DIMENSIONS = 64


def _signature(word_hash: Column) -> Column:
    """+1 or -1 for each bit."""
    return F.transform(F.sequence(F.lit(0), F.lit(DIMENSIONS - 1)), lambda d: F.getbit(word_hash, d) * 2.0 - 1.0)


def _summed_signatures(some_words: Column) -> Column:
    """The sum of the words' signatures, from the number of set bits in each place."""
    hashes = F.transform(some_words, lambda w: F.xxhash64(w))
    return F.transform(F.sequence(F.lit(0), F.lit(DIMENSIONS - 1)), lambda d: F.aggregate(
        hashes, F.lit(0.0), lambda total, h: total + F.getbit(h, d) * 2.0 - 1.0))


def _exchanges(examples: DataFrame) -> DataFrame:
    """``word, n, s0 ...``: how often each word was exchanged, and the sum of the signatures it was exchanged for.

    An example counts by its label, and in all as much as the geometric mean of the numbers of words that only one
    sentence has. Counts are whole numbers, so their sums don't depend on the partitions.
    """
    w1, w2 = words("sentence_1"), words("sentence_2")
    sides = examples.select("label", F.array_except(w1, w2).alias("a"), F.array_except(w2, w1).alias("b"),
                            F.array_intersect(w1, w2).alias("both"))
    count = F.when((F.size("a") > 0) & (F.size("b") > 0), F.round(
        F.col("label") * (1 << 16) / F.sqrt(F.size("a").cast("double") * F.size("b")))).otherwise(0.0)
    each = sides.select(count.alias("count"), F.inline(F.array(
        F.struct(F.col("a").alias("words"), F.size("b").alias("others"), _summed_signatures(F.col("b")).alias("sums")),
        F.struct(F.col("b").alias("words"), F.size("a").alias("others"), _summed_signatures(F.col("a")).alias("sums")),
        F.struct(F.col("both").alias("words"), F.lit(0).alias("others"), F.array_repeat(F.lit(0.0), DIMENSIONS).alias("sums")))))
    return each.select("count", "others", "sums", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum(F.col("count") * F.col("others")).alias("n"),
        *[F.sum(F.col("count") * F.col("sums")[d]).alias(f"s{d}") for d in range(DIMENSIONS)])


def learn_token_vectors(examples: DataFrame, vocab: DataFrame) -> DataFrame:
    """``token_id, vector`` of every vocabulary word that occurs in an example, special tokens left out.

    ``examples`` has sentence_1, sentence_2 and a label that grows with their similarity; none of them may be NULL.
    A word that was never exchanged keeps its signature alone. Vectors hold finite numbers.
    """
    found = stored(_exchanges(examples), "exchanged-words")
    # Frequent words are exchanged for everything; what any word would get by chance is taken off.
    names = [f"s{d}" for d in range(DIMENSIONS)]
    totals = found.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("n", *names)]).first()
    excess = [F.col(c) - F.col("n") * (totals[c] / (totals["n"] or 1.0)) for c in names]
    tokens = vocab.where(~F.col("token_id").isin(*special_ids(vocab).values())).select("token_id", F.col("token").alias("word"))
    rows = found.join(tokens, "word").select("token_id", _signature(F.xxhash64("word")).alias("own"), F.array(*excess).alias("excess"))
    length = F.sqrt(F.aggregate("excess", F.lit(0.0), lambda total, x: total + x * x))
    unit = rows.withColumn("length", length / DIMENSIONS ** 0.5)
    return unit.select("token_id", F.zip_with(
        "own", "excess", lambda own, x: (own + F.when(F.col("length") > 0, x / F.col("length")).otherwise(0.0)).cast("float")).alias("vector"))
