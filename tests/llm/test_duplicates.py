"""Duplicate removal against brute force on small made-up texts, odd rows included."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pairscore.llm import exact_dedup, simhash, suffix_index, suffix_trees
from pairscore.llm.common import text_bytes
from pairscore.operators.components import components

SCHEMA = "doc_id long, text string, id string, key string"


def made_up_texts(seed: int, words: int = 60) -> list[str | None]:
    """Random words with shared passages, copies, edits, white space and empty texts."""
    rnd = random.Random(seed)
    vocabulary = [rnd.choice("abcdefgé") * rnd.randint(1, 3) + rnd.choice("xyz") for _ in range(40)]

    def text(n):
        return rnd.choice([" ", "\n", "\t "]).join(rnd.choice(vocabulary) for _ in range(n))
    passage = text(30)
    texts = [text(rnd.randint(1, words)) for _ in range(20)]
    texts += [f"{text(5)} {passage} {text(7)}" for _ in range(6)] + texts[:5] + [t + " end" for t in texts[:5]]
    return texts + ["", None, "   ", "same " * 80, "same " * 80, "same " * 50, "ab" * 400]


def table(spark, texts):
    """Extra columns carry names that the operators use inside."""
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_exact_copies(spark):
    texts = made_up_texts(1) + ["a" * 5000, "a" * 5000, "a" * 4999 + "b"]
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    found = {r["doc_id"]: r for r in exact_dedup.exact_copies(table(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        group = groups[t or ""]
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(group), len(group), i == max(group))


def test_exact_copies_with_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "b"), (None, "c"), (None, "c")], "doc_id long, text string")
    found = sorted((str(r["doc_id"]), r["group_size"], r["kept"]) for r in exact_dedup.exact_copies(docs).collect())
    assert found == sorted([("1", 2, True), ("1", 2, True), ("1", 2, True), ("None", 2, False), ("None", 2, True), ("None", 2, True)])
    left = exact_dedup.without_copies(docs)
    assert sorted(r["text"] for r in left.collect()) == ["a", "b", "c"]


def test_fingerprint_by_definition():
    for text in ("", "one", "One two", "a b c d e f g a b c", "É é x\x0by z"):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode()) == expected


def brute_components(codes: list[int], max_bits: int) -> list[int]:
    roots = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= max_bits:
                a, b = sorted((roots[i], roots[j]))
                roots = [a if r == b else r for r in roots]
    return roots


@pytest.mark.parametrize("index_members", [200_000, 20])
def test_near_links_tie_all_that_differ_in_few_bits(spark, index_members):
    rnd = random.Random(3)
    centre = rnd.getrandbits(64)
    codes = {0, (1 << 64) - 1, *(rnd.getrandbits(64) for _ in range(100))}
    # A crowd around one fingerprint, as edited copies make it, and a chain that moves away bit by bit.
    codes |= {centre ^ sum(1 << rnd.randrange(64) for _ in range(rnd.randint(0, 4))) & (1 << 64) - 1 for _ in range(300)}
    codes |= {centre ^ ((1 << bit) - 1) for bit in range(0, 64, 2)}
    codes = sorted(codes)
    signed = np.array(codes, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(c,) for c in signed], "code long"), 3, index_members)
    roots = {r["node"]: r["root"] for r in components(links).collect()}
    ours, expected = [roots.get(c, c) for c in signed], brute_components(codes, 3)
    assert len(set(zip(ours, expected))) == len(set(ours)) == len(set(expected))


def test_near_copies(spark):
    texts = made_up_texts(5)
    codes = [simhash.fingerprint((t or "").encode()) for t in texts]
    expected = brute_components(codes, 3)
    found = {r["doc_id"]: r for r in simhash.near_copies(table(spark, texts)).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == expected
    assert [found[i]["fingerprint"] for i in range(len(texts))] == [f"{c:016x}" for c in codes]
    assert simhash.without_near_copies(table(spark, texts)).count() == len(set(expected))


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components(links).collect()
    assert len(found) == 301 and len({r["root"] for r in found}) == 1


def test_repeated_passages(spark):
    texts, window = made_up_texts(7), 6
    # Many texts share three words and go on differently; some repeat themselves.
    rnd = random.Random(8)
    texts += [" ".join([*rnd.choices("pqrs", k=4), "one two three", *rnd.choices("pqrs", k=4)] * rnd.choice([1, 1, 3])) for _ in range(90)]
    frequent = suffix_trees._frequent_runs(table(spark, texts).select(text_bytes("text").alias("text")), window, 3)
    assert len(frequent)
    owners, expected = {}, []
    split = [(t or "").split() for t in texts]
    for i, words in enumerate(split):
        for j in range(len(words) - window + 1):
            owners.setdefault(tuple(words[j:j + window]), i)
    for i, words in enumerate(split):
        gone = {k for j in range(len(words) - window + 1) if owners[tuple(words[j:j + window])] < i for k in range(j, j + window)}
        expected.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    found = suffix_trees.without_repeated_passages(table(spark, texts), window=window, run=3)
    assert sorted((r[0], r[1], r[2], bytes(r[3]).decode()) for r in found.collect()) == expected


def test_repeated_strings(spark):
    texts, window = made_up_texts(9), 50
    data = [(t or "").encode() for t in texts]
    times: dict[bytes, int] = {}
    for b in data:
        for j in range(len(b) - window + 1):
            times[b[j:j + window]] = times.get(b[j:j + window], 0) + 1
    expected = []
    for i, b in enumerate(data):
        gone = {k for j in range(len(b) - window + 1) if times[b[j:j + window]] > 1 for k in range(j, j + window)}
        spans = sum(k - 1 not in gone for k in gone)
        expected.append((i, len(b), len(gone), spans, bytes(c for k, c in enumerate(b) if k not in gone)))
    found = suffix_index.without_repeated_strings(table(spark, texts), window=window, run=10)
    assert sorted((*r[:4], bytes(r[4])) for r in found.collect()) == expected


@pytest.mark.parametrize("operator", [exact_dedup.exact_copies, exact_dedup.without_copies, simhash.near_copies,
                                      suffix_trees.without_repeated_passages, suffix_index.without_repeated_strings])
def test_odd_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "a b c", None, None), (1, "a b c", None, None), (None, None, None, None), (None, "x " * 500, None, None)]
    found = operator(spark.createDataFrame(rows, SCHEMA)).count()
    assert found == (3 if operator is exact_dedup.without_copies else 4)
