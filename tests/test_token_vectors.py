"""Learnt token vectors: which tokens get one, and whether words used alike lie close together."""

import re

import numpy as np
import pyarrow.parquet as pq

from pairscore.operators.token_vectors import learn_token_vectors

SPECIAL = ("[CLS]", "[PAD]", "[SEP]", "[UNK]", "[MASK]")
PAIRS = "sentence_1 string, sentence_2 string, label double"


def unit(vectors, ids):
    found = np.array([vectors[i] for i in ids], float)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def vocabulary(spark, *words):
    return spark.createDataFrame(list(enumerate([*SPECIAL, *words])), "token_id int, token string")


def test_words_exchanged_for_each_other(spark):
    pairs = [(f"old{k}", f"new{k}") for k in range(12)]
    rows = [(f"x{i} {old} y{i}", f"x{i} {new} y{i}", 5.0 - k % 3) for k, (old, new) in enumerate(pairs) for i in range(10)]
    vocab = vocabulary(spark, *(old for old, _ in pairs), *(new for _, new in pairs), "x1", "absent")
    made = spark.createDataFrame([*rows, ("[SEP] alone", "", 0.0), ("", "", 5.0)], PAIRS)
    vectors = {r["token_id"]: r["vector"] for r in learn_token_vectors(made, vocab).collect()}
    assert sorted(vectors) == list(range(5, 30))
    cosines = unit(vectors, range(5, 17)) @ unit(vectors, range(17, 29)).T
    assert (cosines.argmax(axis=1) == np.arange(12)).all() and np.diag(cosines).min() > 0.5
    assert set(np.abs(vectors[29])) == {1.0}  # never exchanged: the signature alone
    again = {r["token_id"]: r["vector"] for r in learn_token_vectors(made.repartition(7), vocab).collect()}
    assert again == vectors


def test_no_examples(spark):
    assert learn_token_vectors(spark.createDataFrame([], PAIRS), vocabulary(spark, "word")).count() == 0
