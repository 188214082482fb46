"""Packing and clustering against their definitions on made-up rows."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pairscore.llm import clustering, packing

LENGTH = 64


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_every_token_lies_in_one_piece_and_sequences_are_full(spark, definition):
    rnd = random.Random(4)
    words = ["alpha", "beta", "<|endoftext|>", "καλό", "한국어", "\n\n", "  ", "'s", "1234", "\u0085", "x "]
    texts = [" ".join(rnd.choices(words, k=rnd.choice([1, 3, 9, 20, 60]))) for _ in range(300)] + ["", None, "same", "same", "w " * 900]
    docs = spark.createDataFrame([(i if i % 50 else None, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, pieces string, rank int").repartition(5)
    found = packing.packed(docs, definition, length=LENGTH, grain=4).collect()
    tokenizer = Tokenizer.from_str(definition)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    for i in (i for i in ids if i % 50):
        at = 0
        for row in sorted((r for r in found if r["doc_id"] == i), key=lambda r: r["start"]):
            piece = np.array(ids[i][at:at + row["length"]], "<u4")
            assert (row["start"], row["doc_tokens"], row["ids_crc32"]) == (at, len(ids[i]), zlib.crc32(piece.tobytes()))
            at += row["length"]
        assert at == len(ids[i])
    sequences = {}
    for row in found:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= LENGTH
    tokens = sum(map(len, ids.values()))
    assert tokens == sum(r["length"] for r in found)
    assert len(sequences) <= 1.06 * tokens / LENGTH + 1


def test_patterns_hold_exactly_the_demand_and_use_few_sequences():
    rnd = np.random.default_rng(1)
    for room, high in ((12, 4), (40, 300), (128, 50)):
        demand = rnd.integers(0, high, room)
        patterns = packing.whole_patterns(demand)
        held = np.zeros(room, int)
        for pattern, times in patterns.items():
            assert sum(size * n for size, n in pattern) <= room
            for size, n in pattern:
                held[size - 1] += n * times
        assert (held == demand).all()
        _, use = packing.fractional_patterns(demand)
        assert sum(patterns.values()) <= use.sum() + 3
    # Two fit where the largest first would leave gaps: 5 + 3 + 2 and 4 + 3 + 3.
    assert sum(packing.whole_patterns(np.array([0, 1, 3, 1, 1, 0, 0, 0, 0, 0])).values()) == 2
    assert not packing.whole_patterns(np.zeros(5, int))


def brute_clusters(rows, k, rounds, scale, seed):
    order = sorted(rows, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    whole = {i: [int(np.floor(scale * float(x))) for x in v] for i, v in rows}
    centroids = [whole[i] for i, _ in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        mine = {i: nearest(v)[1] for i, v in whole.items()}
        for j in range(len(centroids)):
            members = [whole[i] for i in mine if mine[i] == j]
            if members:
                centroids[j] = [sum(c) // len(members) for c in zip(*members)]
    found = {i: nearest(v) for i, v in whole.items()}
    return {i: (j, d, sum(e for e, c in found.values() if c == j), sum(e for e, _ in found.values()),
                hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest()) for i, (d, j) in found.items()}


@pytest.mark.parametrize("k, rounds, spread", [(7, 5, 1.0), (12, 3, 0.01), (1, 2, 1.0), (500, 1, 1.0), (3, 0, 1.0)])
def test_clusters(spark, k, rounds, spread):
    rnd = np.random.default_rng(k)
    centres = rnd.normal(size=(6, 4))
    vectors = [(centres[i % 6] + spread * rnd.normal(size=4) / 4).astype(np.float32).tolist() for i in range(180)]
    vectors += vectors[:10]  # equal vectors tie
    odd = [None, [1.0, 2.0], [float("nan"), 0.0, 0.0, 0.0], [float("inf"), 0.0, 0.0, 0.0], [None, 0.0, 0.0, 0.0], []]
    rows = [(i, v, 9, "x") for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int, id string").repartition(3)
    found = clustering.clusters(table, k, rounds, components=4, scale=8)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == brute_clusters(list(enumerate(vectors)), k, rounds, 8, 2)


def test_odd_tables(spark, definition):
    vectors = "vec_id long, embedding array<float>"
    assert clustering.clusters(spark.createDataFrame([], vectors)).count() == 0
    rows = [(None, [1.0] * 64), (None, [1.0] * 64), (3, [1.0] * 64), (3, [0.0] * 64), (4, None)]
    assert clustering.clusters(spark.createDataFrame(rows, vectors)).count() == 4
    assert packing.packed(spark.createDataFrame([], "doc_id long, text string"), definition).count() == 0
    with pytest.raises(Exception, match="too large"):
        clustering.clusters(spark.createDataFrame([(1, [1e30] * 64)], vectors)).count()
