"""Column expressions against plain-Python versions on hand-built rows."""

import math
import struct
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairscore.functions import text
from pairscore.functions.lexical import lexical_features, lexical_score
from pairscore.functions.stats import pearson, round_float_tenths, round_ratio_tenths
from pairscore.functions.text import normalized_text, words


def f32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


def test_round_float_tenths_matches_python_on_float32(spark):
    values = [0.25, 0.35, 0.45, 2.65, 2.75, -0.04, -0.05, 0.15, 4.95, -2.25, 1e-9, 7.0, -3.35]
    df = spark.createDataFrame([(v,) for v in values], "v float")
    got = [r[0] for r in df.select(round_float_tenths("v")).collect()]
    want = [round(f32(v), 1) + 0.0 for v in values]
    assert got == want
    assert got[:6] == [0.2, 0.3, 0.4, 2.7, 2.8, 0.0]
    assert all(math.copysign(1, g) > 0 for g in got if g == 0)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 400), st.integers(1, 400)), min_size=1, max_size=40))
def test_round_ratio_tenths_is_exact_half_even(spark, pairs):
    pairs = [(min(a, b), b) for a, b in pairs]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(round_ratio_tenths(F.col("a"), F.col("b"))).collect()]
    want = [round(Fraction(50 * a, b)) / 10 for a, b in pairs]
    assert got == want


def _py_words(s):
    import re
    return re.findall(r"[^ \t\r\n]+", s)


def _py_features(s1, s2):
    w1, w2 = _py_words(s1), _py_words(s2)
    a, b = set(w1), set(w2)
    p = {(x, y) for x, y in zip(w1, w1[1:])}
    q = {(x, y) for x, y in zip(w2, w2[1:])}
    def r(n, d):
        return n / d if d else None
    return (len(w1), len(w2), r(len(a & b), len(a | b)), r(len(p & q), len(p | q)),
            r(len(a & b), min(len(a), len(b))), r(min(len(w1), len(w2)), max(len(w1), len(w2))))


PAIRS = [
    ("a b c", "a b d"),
    ("  a\tb\r\nc  ", "c b a"),
    ("", ""),
    ("NA", "NA"),
    ("x", ""),
    ("Hello, World", "hello, world"),
    ("a a a b", "a b b"),
    ("한국어 문장 입니다", "한국어 문장"),
]


def test_lexical_features_match_python(spark):
    df = spark.createDataFrame(PAIRS, "s1 string, s2 string")
    f = lexical_features("s1", "s2")
    cols = ["n1", "n2", "word_jaccard", "bigram_jaccard", "containment", "length_ratio"]
    rows = df.select(*[f[c].alias(c) for c in cols]).collect()
    for (s1, s2), row in zip(PAIRS, rows):
        assert tuple(row) == _py_features(s1, s2), (s1, s2)
        swapped = _py_features(s2, s1)
        assert swapped[2:] == _py_features(s1, s2)[2:]


def test_lexical_score_zero_when_both_empty(spark):
    df = spark.createDataFrame([("", ""), ("a", "a"), ("a b", "a c")], "s1 string, s2 string")
    assert [r[0] for r in df.select(lexical_score("s1", "s2")).collect()] == [0.0, 5.0, 5.0 / 3]


def test_words_split_only_on_space_tab_cr_lf(spark):
    df = spark.createDataFrame([("a b c\td\re\nf  g",)], "s string")
    assert df.select(words("s")).first()[0] == ["a b", "c", "d", "e", "f", "g"]


def test_pearson_is_null_when_undefined(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (1, 2.0, 2.0), (2, 1.0, 1.0), (3, 1.0, 3.0), (3, 2.0, 1.0)],
                               "g int, x double, y double")
    got = {r["g"]: r["r"] for r in df.groupBy("g").agg(pearson("x", "y").alias("r")).collect()}
    assert got[1] is None and got[2] is None
    assert abs(got[3] - (-1.0)) < 1e-12


def test_normalize_text(spark):
    # Made-up text: decomposed Hangul, stray white space and line breaks.
    decomposed = "가 \t b\r\n\r\nc  "
    rows = [(decomposed,), ("NA",), (None,), ('"q", x',)]
    df = spark.createDataFrame(rows, "s string")
    once = df.select(normalized_text("s").alias("n"))
    twice = once.select(normalized_text("n").alias("n"))
    got = [r[0] for r in once.collect()]
    assert got == ["가 b c", "NA", None, '"q", x']
    assert [r[0] for r in twice.collect()] == got


def test_only_texts_that_may_change_are_composed_in_python(spark, monkeypatch):
    seen = F.pandas_udf(lambda texts: texts.map(lambda t: None if t is None else "sent"), "string").asNondeterministic()
    monkeypatch.setattr(text, "_nfc", seen)
    texts = ["café  au lait", "한국어 1", "é", "한", "á\n", None, ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r["n"] for r in rows.select("i", text.normalized_text("t").alias("n")).orderBy("i").collect()]
    assert found == ["café au lait", "한국어 1", "sent", "sent", "sent", None, ""]
