"""Token ids, padding, mean pooling, augmentation and near duplicates,
checked against brute-force Python over the same rows."""

import random
import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pairscore.operators import tokens as T
from pairscore.operators.augment import augment_eda
from pairscore.operators.neardup import _candidates, near_duplicates
from pairscore.plans.common import split_examples
from pairscore.sources.tables import read_table
from tests.conftest import data_dir

WORD = re.compile(r"[^ \t\r\n]+")


def test_pad_truncate_examples(spark):
    df = spark.createDataFrame([("a", [7, 8]), ("b", [7, 8, 2, 9, 10])], "id string, ids array<int>")
    out = {r["id"]: r for r in T.pad_truncate(df, "ids", 0, 2, 1, 6).collect()}
    assert out["a"]["input_ids"] == [0, 7, 8, 2, 1, 1] and out["a"]["attention_mask"] == [1, 1, 1, 1, 0, 0]
    assert out["b"]["input_ids"] == [0, 7, 8, 2, 9, 2] and out["b"]["truncated"]
    assert out["b"]["attention_mask"] == [1] * 6


def _tiny_vocab(spark):
    vocab = spark.createDataFrame(
        [(0, "[CLS]"), (1, "[PAD]"), (2, "[SEP]"), (3, "[UNK]"), (4, "[MASK]"), (5, "a"), (6, "b"), (7, "c")],
        "token_id int, token string")
    # "c" has no vector; "[UNK]" has one but is a special token and is skipped.
    vectors = spark.createDataFrame([(3, [9.0, 9.0]), (5, [1.0, 0.0]), (6, [0.0, 1.0])],
                                    "token_id int, vector array<float>")
    return vocab, vectors


def test_bounded_broadcast_measures_the_table(spark):
    from pyspark.sql import functions as F
    from pairscore.operators.lookup import bounded_broadcast, measured_bytes
    vocab, _ = _tiny_vocab(spark)
    size = F.octet_length("token") + F.lit(16)
    assert measured_bytes(vocab, size) == sum(len(t) + 16 for t in
                                              ["[CLS]", "[PAD]", "[SEP]", "[UNK]", "[MASK]", "a", "b", "c"])
    assert bounded_broadcast(vocab, size, limit_bytes=10) is vocab
    hinted = bounded_broadcast(vocab, size, limit_bytes=10_000)
    assert hinted is not vocab and sorted(hinted.collect()) == sorted(vocab.collect())


def test_augmentation_laws(spark):
    d = data_dir("sf0.01")
    ex = split_examples(spark, d, "train", keep_source=False)
    syn = read_table(spark, d, "synonyms")
    out = augment_eda(ex, syn).toPandas()
    again = augment_eda(ex.repartition(5), syn).toPandas()
    key = ["id", "aug_no", "sentence_1", "sentence_2", "label"]
    assert out.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))
    synonyms = syn.toPandas().groupby("word")["synonym"].apply(set).to_dict()
    originals = ex.toPandas()
    assert len(out[out.aug_no == 0]) == len(originals)
    assert sorted(out.aug_no.unique()) == [0, 1, 2, 3, 4]
    assert not out.id.str.contains("dev|test").any()
    orig = {(r.id, r.label): r for r in originals.itertuples()}
    for r in out[out.aug_no > 0].itertuples():
        o = orig[(r.id, r.label)]
        for new, old in ((r.sentence_1, o.sentence_1), (r.sentence_2, o.sentence_2)):
            ow, nw = WORD.findall(old), WORD.findall(new)
            allowed = set(ow) | set().union(*[synonyms.get(w, set()) for w in ow])
            assert set(nw) <= allowed
            if ow:
                assert nw
            k = max(1, int(0.1 * len(ow)))
            if r.aug_no == 1:
                assert len(nw) == len(ow) and sum(a != b for a, b in zip(ow, nw)) <= k
            if r.aug_no == 2:
                assert len(ow) <= len(nw) <= len(ow) + k
            if r.aug_no == 3:
                assert sorted(nw) == sorted(ow)


def test_near_duplicates_recall_and_exactness(spark):
    ex = split_examples(spark, data_dir("sf0.01"), "train", keep_source=False)
    rows = ex.select("id", "sentence_1", "sentence_2").toPandas()
    sets = [(r.id, frozenset(WORD.findall(r.sentence_1)) | frozenset(WORD.findall(r.sentence_2)))
            for r in rows.itertuples()]
    truth = {}
    for i in range(len(sets)):
        a_id, a = sets[i]
        if not a:
            continue
        for j in range(i + 1, len(sets)):
            b_id, b = sets[j]
            if a_id == b_id or not b:
                continue
            inter = len(a & b)
            if inter and inter / len(a | b) >= 0.8:
                key = (min(a_id, b_id), max(a_id, b_id))
                truth[key] = inter / len(a | b)
    got = near_duplicates(ex).collect()
    found = {(r["id_a"], r["id_b"]): r["jaccard"] for r in got}
    for k, v in found.items():
        assert k in truth and abs(truth[k] - v) < 1e-12
    assert len(set(found) & set(truth)) >= 0.95 * len(truth)


def test_near_duplicates_of_made_up_rows(spark):
    rows = [("a", "w1 w2 w3 w4 w5", "w6 w7 w8 w9 w10"), ("b", "w1 w2 w3 w4 w5", "w6 w7 w8 w9 w11"),
            ("c", "z1 z2", "z3"), ("d", "w1 w2 w3 w4 w5", "w6 w7 w8 w9 w10"), ("a", "w1 w2 w3 w4 w5", "w6 w7 w8 w9 w10 x")]
    df = spark.createDataFrame(rows, "id string, sentence_1 string, sentence_2 string")
    got = sorted((r["id_a"], r["id_b"], round(r["jaccard"], 6)) for r in near_duplicates(df).collect())
    expected = sorted([("a", "b", round(9 / 11, 6)), ("a", "d", 1.0), ("b", "d", round(9 / 11, 6)),
                       ("a", "b", round(9 / 12, 6)) if 9 / 12 >= 0.8 else None, ("a", "d", round(10 / 11, 6))]
                      , key=lambda x: x or ())
    expected = sorted(x for x in expected if x)
    assert got == expected


def test_only_similar_word_sets_are_compared(spark):
    """Sets drawn from few words often share a bucket; hardly any may be kept, and no similar pair may be lost."""
    draw = random.Random(1)
    sets = [set(draw.sample(range(60), 24)) for _ in range(1500)]
    sets += [s - {min(s)} | {100} for s in sets[:50]]
    rows = spark.createDataFrame([(i, [f"w{w}" for w in sorted(s)]) for i, s in enumerate(sets)], "k long, ws array<string>")
    found = {(r["ka"], r["kb"]) for r in _candidates(rows, 0.8, 20, 5).collect()}
    similar = {(i, j) for j in range(len(sets)) for i in range(j) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    assert similar and len(similar - found) <= 0.02 * len(similar)
    assert len(found) <= 2 * len(similar)
