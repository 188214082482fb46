"""Words are looked up without leaving their row, and features cut a text into words once."""

from pairscore.operators import augment
from pairscore.functions.lexical import lexical_features, lexical_struct
from pairscore.operators.augment import augment_eda
from pairscore.operators.tokens import tokenize


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PAIRS = [("1", "a b a x", "b", 1.0), ("1", "a b a x", "b", 1.0), ("2", "", "x  a", 2.0), ("3", None, "a", 3.0)]
SCHEMA = "id string, sentence_1 string, sentence_2 string, label double"
EXPECTED = [
    ("a b c d e f g a b c d e f g h i j k l m a", "b a\tx"),
    ("t b c d e f g t b c d e f g h i j k l m a", "b t x"),
    ("a b c d e f g a b c d e u f g u h i j k l m a", "b a u x"),
    ("e b c d e f f a b c d a g g h i j k l m a", "b a x"),
    ("a b c e f g a b c e f g h i j k l a", "b a x"),
]


def test_tokenize_shuffles_nothing(spark):
    vocab = spark.createDataFrame([(0, "[CLS]"), (1, "[SEP]"), (2, "[PAD]"), (3, "[UNK]"), (5, "a"), (6, "b")], "token_id int, token string")
    found = tokenize(spark.createDataFrame(PAIRS, SCHEMA), vocab, ["id"])
    assert "Exchange" not in plan(found)
    assert sorted(map(tuple, found.collect())) == [
        ("1", [5, 6, 5, 3, 1, 6], 1, 4), ("1", [5, 6, 5, 3, 1, 6], 1, 4), ("2", [1, 3, 5], 1, 0), ("3", [1, 5], 0, 0)]


def test_augmenting_shuffles_nothing(spark):
    synonyms = spark.createDataFrame([("a", "s"), ("a", "t")], "word string, synonym string")
    found = augment_eda(spark.createDataFrame(PAIRS, SCHEMA), synonyms)
    assert "Exchange" not in plan(found)
    rows = found.collect()
    assert len(rows) == 5 * len(PAIRS)
    assert {w for r in rows if r["id"] == "1" for w in r["sentence_1"].split()} == {"a", "b", "x", "s", "t"}


def test_variants_do_not_depend_on_how_synonyms_are_found(spark, monkeypatch):
    """A synonym list too long to be held by every task gives the same variants, and they stay the same over releases."""
    synonyms = spark.createDataFrame([("a", "s"), ("a", "t"), ("b", "u"), ("b", None), ("c", None)], "word string, synonym string")
    pairs = spark.createDataFrame(PAIRS + [("4", "a b c d e f g a b c d e f g h i j k l m a", "b a\tx", 4.0), ("5", " ", "c", 5.0)], SCHEMA)

    def variants():
        return sorted(map(tuple, augment_eda(pairs, synonyms).collect()), key=str)
    here = variants()
    assert [r[2:4] for r in here if r[0] == "4"] == EXPECTED
    monkeypatch.setattr(augment, "small_lookup", lambda *_: None)
    assert variants() == here


def test_features_as_a_struct(spark):
    df = spark.createDataFrame(PAIRS + [("4", "a b c", "a b d", 4.0), ("5", " ", "", 5.0)], SCHEMA)
    apart = lexical_features("sentence_1", "sentence_2")
    together = df.select("id", lexical_struct("sentence_1", "sentence_2").alias("f")).select("id", *[f"f.{name}" for name in apart])
    assert plan(together).count("regexp_extract_all") == 2
    assert together.collect() == df.select("id", *[c.alias(name) for name, c in apart.items()]).collect()
