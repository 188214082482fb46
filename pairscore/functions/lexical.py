"""Word-overlap features of a sentence pair.

With word sets A and B, bigram sets P and Q and word counts n1, n2
(repeats counted):

    word_jaccard   = |A ∩ B| / |A ∪ B|
    bigram_jaccard = |P ∩ Q| / |P ∪ Q|
    containment    = |A ∩ B| / min(|A|, |B|)
    length_ratio   = min(n1, n2) / max(n1, n2)

A zero denominator gives NULL. Every feature is symmetric in the two
sentences, and everything is a built-in array expression, so feature
computation stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairscore.functions.text import bigrams, words

FEATURE_NAMES = ("word_jaccard", "bigram_jaccard", "containment", "length_ratio")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den)


def overlap_counts(s1: Column | str, s2: Column | str) -> dict[str, Column]:
    """Intersection and union sizes of the word sets and bigram sets."""
    c1 = F.col(s1) if isinstance(s1, str) else s1
    c2 = F.col(s2) if isinstance(s2, str) else s2
    w1, w2 = words(c1), words(c2)
    a, b = F.array_distinct(w1), F.array_distinct(w2)
    p, q = F.array_distinct(bigrams(w1)), F.array_distinct(bigrams(w2))
    return {
        "n1": F.size(w1), "n2": F.size(w2),
        "a": F.size(a), "b": F.size(b),
        "inter": F.size(F.array_intersect(a, b)),
        "union": F.size(F.array_union(a, b)),
        "bi_inter": F.size(F.array_intersect(p, q)),
        "bi_union": F.size(F.array_union(p, q)),
    }


def lexical_features(s1: Column | str, s2: Column | str) -> dict[str, Column]:
    """n1, n2 and the four features as named columns."""
    c = overlap_counts(s1, s2)
    return {
        "n1": c["n1"].cast("int"),
        "n2": c["n2"].cast("int"),
        "word_jaccard": _ratio(c["inter"], c["union"]),
        "bigram_jaccard": _ratio(c["bi_inter"], c["bi_union"]),
        "containment": _ratio(c["inter"], F.least(c["a"], c["b"])),
        "length_ratio": _ratio(F.least(c["n1"], c["n2"]), F.greatest(c["n1"], c["n2"])),
    }


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def lexical_struct(s1: Column | str, s2: Column | str) -> Column:
    """The columns of ``lexical_features`` as one struct, several times faster to compute.

    Text is cut into words once for all features. Select the struct as a column of its own, then its fields.
    """
    def sets(w: Column) -> Column:
        return F.struct(F.size(w["w1"]).alias("n1"), F.size(w["w2"]).alias("n2"),
                        F.array_distinct(w["w1"]).alias("a"), F.array_distinct(w["w2"]).alias("b"),
                        F.array_distinct(bigrams(w["w1"])).alias("p"), F.array_distinct(bigrams(w["w2"])).alias("q"))

    def counts(s: Column) -> Column:
        return F.struct(s["n1"].alias("n1"), s["n2"].alias("n2"), F.size(s["a"]).alias("a"), F.size(s["b"]).alias("b"),
                        F.size(F.array_intersect(s["a"], s["b"])).alias("inter"), (F.size(s["p"]) + F.size(s["q"])).alias("bi"),
                        F.size(F.array_intersect(s["p"], s["q"])).alias("bi_inter"))

    def features(c: Column) -> Column:
        return F.struct(c["n1"].alias("n1"), c["n2"].alias("n2"),
                        _ratio(c["inter"], c["a"] + c["b"] - c["inter"]).alias("word_jaccard"),
                        _ratio(c["bi_inter"], c["bi"] - c["bi_inter"]).alias("bigram_jaccard"),
                        _ratio(c["inter"], F.least(c["a"], c["b"])).alias("containment"),
                        _ratio(F.least(c["n1"], c["n2"]), F.greatest(c["n1"], c["n2"])).alias("length_ratio"))
    return _bound(F.struct(words(s1).alias("w1"), words(s2).alias("w2")), lambda w: _bound(sets(w), lambda s: _bound(counts(s), features)))


def lexical_score(s1: Column | str, s2: Column | str) -> Column:
    """The fixed lexical scorer: 5 × word Jaccard, 0 when both word sets are empty."""
    c = overlap_counts(s1, s2)
    return F.when(c["union"] > 0, F.lit(5.0) * c["inter"] / c["union"]).otherwise(F.lit(0.0))


def lexical_score_parts(s1: Column | str, s2: Column | str) -> tuple[Column, Column]:
    """|A ∩ B| and |A ∪ B|, for exact rational rounding of the lexical score."""
    c = overlap_counts(s1, s2)
    return c["inter"], c["union"]
