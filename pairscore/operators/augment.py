"""Easy data augmentation (Wei & Zou, 2019) of training pairs.

Each example keeps its original row (aug_no 0) and gains ``n_aug`` variants.
Variant j applies one operation to each sentence, cycling through
synonym replacement, random insertion, random swap and random deletion.
With n the sentence's word count, k = max(1, floor(alpha · n)) words are
replaced, inserted or swapped; deletion drops each distinct word with
probability alpha and never empties a sentence. Every random choice is a
hash of the seed, the example's content, the variant and the word (or its
position), so reruns give the same rows on any partitioning. Choices about
a word hash the word itself, so words the two sentences share change alike
and the pair keeps the overlap its copied label describes.

A small synonym list is looked up in place. A large one joins the words
through an equi-join, and the words are regrouped per example, a group
bounded by the example's length. All variants of an example are then made
in one step, in Arrow batches.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from struct import Struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pairscore.functions.text import words
from pairscore.operators.lookup import small_lookup
from pairscore.operators.tokens import distinct_with_copies, each_copy, tagged_words

OPERATIONS = ("synonym_replacement", "random_insertion", "random_swap", "random_deletion")
# Flipping the highest bit of unsigned numbers orders them as signed ones.
_SIGN = 1 << 63
_LOW_52 = (1 << 52) - 1
_FOUR_BYTES = Struct("<i").pack


def _hash(start: int, *numbers: int) -> int:
    """Unsigned 64-bit hash of the numbers, which continues the hash ``start``."""
    for number in numbers:
        start = xxh64_intdigest(_FOUR_BYTES(number), start)
    return start


def _below(number: int, n: int) -> int:
    """A place from 0 to n − 1 for an unsigned 64-bit number, read as a signed one."""
    return (number - (number >> 63 << 64)) % n


def _variant_words(found: list[str], syns: list[list[str]], other: list[str], op: int, start: int, sno: int, alpha: float) -> list[str]:
    """Words of one sentence's variant; ``start`` is the hash of the seed, the example and the variant.

    Choices that touch a word (which synonym replaces or is inserted for it,
    whether it is deleted) hash the word itself, not its position or
    sentence, so a word both sentences share changes the same way in both
    and the pair's word overlap, which the label describes, is kept.
    """
    n = len(found)
    k = max(1, math.floor(alpha * n))
    varied = list(found)
    if op <= 1:  # synonym replacement, random insertion
        rank, pick = _hash(start, 1), _hash(start, 2)
        # Words that the other sentence also has come first.
        chosen = sorted([(word not in other, xxh64_intdigest(word, rank) ^ _SIGN, i) for i, word in enumerate(found) if syns[i]])[:k]
        picked = [(i, syns[i][_below(xxh64_intdigest(found[i], pick), len(syns[i]))]) for _, _, i in chosen]
        if op == 0:
            for i, word in picked:
                varied[i] = word
            return varied
        place, tie = _hash(start, sno, 3), _hash(start, sno, 4)
        inserted = [(_below(_hash(place, i), n + 1), _hash(tie, i) ^ _SIGN, word) for i, word in picked]
        for i, _, word in sorted(inserted, reverse=True):
            varied.insert(i, word)
        return varied
    if op == 2:  # random swap, k times
        one, two = _hash(start, sno, 5), _hash(start, sno, 6)
        for i in range(1, k + 1):
            a, b = _below(_hash(one, i), n), _below(_hash(two, i), n)
            varied[a], varied[b] = varied[b], varied[a]
        return varied
    # random deletion of words (each distinct word with probability alpha), never emptying the sentence
    chance, least = _hash(start, 7), alpha * (1 << 52)
    kept = [word for word in found if xxh64_intdigest(word, chance) & _LOW_52 >= least]
    return kept or [min((_hash(start, sno, 8, i) ^ _SIGN, word) for i, word in enumerate(found))[1]]


def _lists(column: pa.Array) -> list:
    """The column's values as Python lists and texts."""
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    values = _lists(column.flatten())
    ends = np.cumsum(pc.list_value_length(column).to_numpy(zero_copy_only=False)).tolist()
    return [values[a:b] for a, b in zip([0, *ends], ends)]


def _variant_batch(columns: tuple[pa.Array, ...], alpha: float, n_aug: int, seed: int) -> pa.Array:
    """Each example's variants as an array of sentence pairs; NULL stands for a sentence without words.

    The columns are the example's key, the words of a sentence and each word's synonyms, and the same for the other sentence.
    """
    made = [], []
    start = xxh64_intdigest(seed.to_bytes(4 if -1 << 31 <= seed < 1 << 31 else 8, "little", signed=True), 42)
    for key, w1, s1, w2, s2 in zip(*map(_lists, columns)):
        example = xxh64_intdigest(key, start)
        for j in range(1, n_aug + 1):
            variant, op = _hash(example, j), (j - 1) % len(OPERATIONS)
            made[0].append(" ".join(_variant_words(w1, s1, w2, op, variant, 1, alpha)) if w1 else None)
            made[1].append(" ".join(_variant_words(w2, s2, w1, op, variant, 2, alpha)) if w2 else None)
    pairs = pa.StructArray.from_arrays([pa.array(texts, pa.string()) for texts in made], ["sentence_1", "sentence_2"])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(columns[0]) + 1) * n_aug, pa.int32()), pairs)


def augment_eda(examples: DataFrame, synonyms: DataFrame, alpha: float = 0.1, n_aug: int = 4,
                seed: int = 42) -> DataFrame:
    """Originals (aug_no 0) plus ``n_aug`` variants: id, aug_no, sentence_1, sentence_2, label."""
    syn = synonyms.groupBy("word").agg(F.array_sort(F.collect_set("synonym")).alias("syns"))
    syn_bytes = F.octet_length("word") + F.lit(16) + F.aggregate(
        "syns", F.lit(0), lambda acc, x: acc + F.octet_length(x) + F.lit(8))
    look_up = small_lookup(syn.where("word is not null"), syn_bytes, "string")
    toks = _tokens_in_place(examples, look_up) if look_up else _tokens_by_join(examples, syn)
    return _variants(toks, alpha, n_aug, seed)


def _example_key() -> Column:
    return F.md5(F.to_json(F.struct("id", "sentence_1", "sentence_2", "label"))).alias("_ek")


def _tokens_in_place(examples: DataFrame, look_up: Callable[[Column], Column]) -> DataFrame:
    """The examples with ``_ek``, both sentences' words, ``_w1`` and ``_w2``, and the words' synonyms, ``_s1`` and ``_s2``.

    No word leaves its row.
    """
    cut = [F.coalesce(words(f"sentence_{i}"), F.array().cast("array<string>")).alias(f"_w{i}") for i in (1, 2)]
    found = examples.select("id", "label", "sentence_1", "sentence_2", _example_key(), *cut)
    return found.select("*", look_up(F.col("_w1")).alias("_s1"), look_up(F.col("_w2")).alias("_s2"))


def _tokens_by_join(examples: DataFrame, syn: DataFrame) -> DataFrame:
    """The same for a synonym list too large to be held by every task."""
    keyed = distinct_with_copies(examples, ["id", "sentence_1", "sentence_2", "label"])
    # Each example's occurrences are collected again by its own values: one shuffle, no join back.
    occ = (keyed.select("*", F.explode_outer(tagged_words()).alias("_o"))
           .select(*keyed.columns, "_o.sno", "_o.pos", "_o.word")
           .join(syn, "word", "left"))
    entry = F.when(F.col("word").isNotNull(), F.struct("sno", "pos", "word", F.coalesce("syns", F.array().cast("array<string>")).alias("syns")))
    rows = occ.groupBy(*keyed.columns).agg(F.sort_array(F.collect_list(entry)).alias("_t")).select("*", _example_key(), each_copy())
    rows = rows.select("*", F.filter("_t", lambda e: e["sno"] == 1).alias("_t1"), F.filter("_t", lambda e: e["sno"] == 2).alias("_t2"))
    return rows.select("id", "label", "sentence_1", "sentence_2", "_ek", *[F.col(f"_t{i}.{field}").alias(f"_{field[0]}{i}")
                                                                         for i in (1, 2) for field in ("word", "syns")])


def _variants(toks: DataFrame, alpha: float, n_aug: int, seed: int) -> DataFrame:
    @F.arrow_udf("array<struct<sentence_1:string,sentence_2:string>>")
    def make(keys: pa.Array, words_1: pa.Array, syns_1: pa.Array, words_2: pa.Array, syns_2: pa.Array) -> pa.Array:
        return _variant_batch((keys, words_1, syns_1, words_2, syns_2), alpha, n_aug, seed)

    # The original (aug_no 0) and its variants come from one pass over the example.
    pairs = F.concat(F.array(F.struct("sentence_1", "sentence_2")), F.col("_v"))
    made = toks.select("id", "label", "sentence_1", "sentence_2", make("_ek", "_w1", "_s1", "_w2", "_s2").alias("_v"))
    return made.select("id", "label", "sentence_1", "sentence_2", F.posexplode(pairs).alias("aug_no", "_p")).select(
        "id", "aug_no", *[F.coalesce(f"_p.{s}", s).alias(s) for s in ("sentence_1", "sentence_2")], "label")
