"""Token links of two tokenizers against a version that compares every pair of tokens."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from pairscore.llm import alignment
from pairscore.llm.byte_bpe import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def files():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def brute(texts, definition, model):
    """Figures of each text by the definition alone."""
    first, letters = Tokenizer.from_str(definition), byte_letters()
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=model)
    links, out = [], []
    for text in texts:
        data = (" " + text).encode() if text else b""
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text).ids] if text else []
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in (second.encode(text) if text else [])]
        if b"".join(s for _, s in a) != data or b"".join(s for _, s in b) != data:
            a, b = [], []
        spans = []
        for side in (a, b):
            at, mine = 0, []
            for i, s in side:
                mine.append((i, at, at + len(s)))
                at += len(s)
            spans.append(mine)
        links.append([(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e])
        ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups, start = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in spans))
            start = end
        out.append([len(a), len(b), len(groups), len(links[-1]), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""])
    counts = Counter(pair for mine in links for pair in mine)
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    return [(*f[:4], sum(counts[p] == highest[p[1]] for p in mine), sum(counts[p] for p in mine), f[4]) for f, mine in zip(out, links)]


@pytest.mark.parametrize("fan_in, run_bytes", [(64, 1 << 23), (2, 300)])
def test_links(spark, files, fan_in, run_bytes):
    rnd = random.Random(2)
    words = ["the", "then", "unbelievable", "Zürich", "한국어", "日本", "🙂", "<|endoftext|>", "<s>", "<0x41>", "1234567", "\n", "\t", "", "it's", "x" * 40]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(1, 25))) for _ in range(60)]
    texts += ["", None, " ", "  two", "trail ", "▁", "a▁b", "the", "the", "\x00", "ﬁ"]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, run int, part string").repartition(4)
    found = alignment.aligned(docs, *files, parts=3, fan_in=fan_in, run_bytes=run_bytes)
    assert [tuple(r)[1:] for r in sorted(found.collect())] == brute(texts, *files)


def test_odd_tables(spark, files):
    schema = "doc_id long, text string"
    assert alignment.aligned(spark.createDataFrame([], schema), *files).count() == 0
    rows = alignment.aligned(spark.createDataFrame([(None, None), (None, "a"), (1, ""), (1, "a")], schema), *files).collect()
    assert sorted((r["n_links"], r["count_sum"]) for r in rows) == [(0, 0), (0, 0), (1, 2), (1, 2)]
