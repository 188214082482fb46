"""Vocabulary ids, fixed-length sequences and vocabulary coverage.

Words are mapped to ids by an equi-join with the vocabulary, not by a map
shipped to every task: the vocabulary may be large, so it is broadcast only
when its measured size is within a bound (``lookup.bounded_broadcast``) and
joined with a shuffle otherwise. A pair's word rows are
regrouped by the pair's key; a group holds one pair's words, so its size is
bounded by the sentence lengths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairscore.functions.text import words
from pairscore.operators.lookup import bounded_broadcast, small_lookup

CLS, PAD, SEP, UNK = "[CLS]", "[PAD]", "[SEP]", "[UNK]"
SPECIAL_TOKENS = (CLS, PAD, SEP, UNK, "[MASK]")


def special_ids(vocab: DataFrame) -> dict[str, int]:
    """Ids of the special tokens: five values, fetched with one small aggregate."""
    row = vocab.filter(F.col("token").isin(*SPECIAL_TOKENS)).groupBy().agg(
        *[F.max(F.when(F.col("token") == t, F.col("token_id"))).alias(t) for t in SPECIAL_TOKENS]).first()
    missing = [t for t in (CLS, PAD, SEP, UNK) if row[t] is None]
    if missing:
        raise ValueError(f"vocabulary lacks special token(s) {missing}")
    return {t: row[t] for t in SPECIAL_TOKENS if row[t] is not None}


def distinct_with_copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct rows of these columns and ``_copies``, how often each occurs.

    Words exploded from such rows are collected again by the rows' own values. These don't
    change when a task is repeated, as generated row ids may, and as the rows are already dealt by them, collecting
    needs no further shuffle.
    """
    columns = list(dict.fromkeys(columns))
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))


def each_copy() -> Column:
    """Repeats a row ``_copies`` times; to be selected beside its other columns."""
    return F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))).alias("_copy")


def word_rows(df: DataFrame, key: Sequence[str], sentences: Sequence[str] = ("sentence_1", "sentence_2")) -> DataFrame:
    """One row per word occurrence: key columns, sno (1-based sentence), pos, word.

    Both sentences are exploded in one pass over ``df``. A sentence with no
    words (or NULL) yields no rows.
    """
    per_sentence = F.explode(F.array(*[F.struct(F.lit(i).alias("sno"), words(s).alias("w"))
                                       for i, s in enumerate(sentences, start=1)])).alias("_s")
    return (df.select(*key, per_sentence)
            .select(*key, F.col("_s.sno").alias("sno"), F.posexplode("_s.w").alias("pos", "word")))


def _position_tag(sno: int):
    """A two-argument lambda: ``transform`` passes each word and its index."""
    return lambda w, pos: F.struct(F.lit(sno).alias("sno"), pos.alias("pos"), w.alias("word"))


def tagged_words(sentences: Sequence[str] = ("sentence_1", "sentence_2")) -> Column:
    """Every word occurrence of the sentences as one array of (sno, pos, word) structs.

    ``sno`` is the 1-based sentence number and ``pos`` the 0-based word
    position; NULL or empty text contributes nothing. Exploding the array
    with ``explode_outer`` keeps rows that have no words.
    """
    empty = F.array().cast("array<string>")
    return F.concat(*[F.transform(F.coalesce(words(s), empty), _position_tag(i))
                      for i, s in enumerate(sentences, start=1)])


def tokenize(df: DataFrame, vocab: DataFrame, key: Sequence[str],
             sentences: Sequence[str] = ("sentence_1", "sentence_2")) -> DataFrame:
    """Key columns plus ``ids`` (sentence_1's ids, the [SEP] id, sentence_2's ids),
    ``n_unknown`` and ``n1`` (ids of sentence_1).

    One output row per row of ``df``. No opening, closing or padding ids
    are added and nothing is truncated. A small vocabulary is looked up in
    place. With a large one, each row's word occurrences are
    exploded (a NULL or empty text still leaves its row), mapped through the
    vocabulary join and collected again by the row's own values, so only the
    distinct rows are shuffled and nothing is joined back to the input. The
    sentences may be among the key columns.
    """
    sp = special_ids(vocab)
    unk, sep = sp[UNK], sp[SEP]
    by_word = vocab.where("token is not null").groupBy("token").agg(F.array_sort(F.collect_list(F.col("token_id").cast("int"))).alias("ids"))
    look_up = small_lookup(by_word, F.octet_length("token") + F.lit(4) * F.size("ids") + F.lit(16), "int", [unk])
    if look_up:
        one, two = (look_up(F.coalesce(words(s), F.array().cast("array<string>"))) for s in sentences)
        found = df.select(*key, one.alias("_1"), two.alias("_2")).select(*key, F.flatten("_1").alias("_1"), F.flatten("_2").alias("_2"))
        found = found.select(*key, F.concat("_1", F.array(F.lit(sep)), "_2").cast("array<int>").alias("ids"), F.size("_1").cast("int").alias("n1"))
        return found.select(*key, "ids", F.size(F.filter("ids", lambda x: x == unk)).cast("int").alias("n_unknown"), "n1")
    v = vocab.select(F.col("token").alias("_word"), F.col("token_id"))
    v = bounded_broadcast(v, F.octet_length("_word") + F.lit(16))
    distinct = distinct_with_copies(df, [*key, *sentences])
    rows = distinct.select("*", F.explode_outer(tagged_words(sentences)).alias("_o"))
    occ = rows.select(*distinct.columns, "_o.sno", "_o.pos", F.col("_o.word").alias("_word")).join(v, "_word", "left")
    entry = F.when(F.col("_word").isNotNull(),
                   F.struct("sno", "pos", F.coalesce("token_id", F.lit(unk)).alias("tid")))
    grouped = occ.groupBy(*distinct.columns).agg(F.array_sort(F.collect_list(entry)).alias("_t"))
    t = F.col("_t")
    first = F.transform(F.filter(t, lambda e: e["sno"] == 1), lambda e: e["tid"])
    second = F.transform(F.filter(t, lambda e: e["sno"] == 2), lambda e: e["tid"])
    ids = F.concat(first, F.array(F.lit(sep)), second)
    return grouped.select(
        *key, ids.cast("array<int>").alias("ids"),
        F.size(F.filter(ids, lambda x: x == unk)).cast("int").alias("n_unknown"),
        F.size(first).cast("int").alias("n1"), each_copy()).drop("_copy")


def pad_truncate(df: DataFrame, ids_col: str, cls_id: int, sep_id: int, pad_id: int,
                 max_length: int = 160) -> DataFrame:
    """``input_ids`` = CLS, the first min(n, max_length − 2) ids, SEP, then PAD.

    ``attention_mask`` is 1 before the padding and 0 on it; ``truncated`` is
    true when ids were cut. Cutting is from the right, so the end of the
    second sentence is lost first.
    """
    keep = max_length - 2
    n = F.size(F.col(ids_col))
    used = F.least(n, F.lit(keep))
    pad_n = F.lit(keep) - used
    input_ids = F.concat(F.array(F.lit(cls_id)), F.slice(F.col(ids_col), 1, used),
                         F.array(F.lit(sep_id)), F.array_repeat(F.lit(pad_id), pad_n))
    mask = F.concat(F.array_repeat(F.lit(1), used + 2), F.array_repeat(F.lit(0), pad_n))
    return (df.withColumn("input_ids", input_ids.cast("array<int>"))
            .withColumn("attention_mask", mask.cast("array<int>"))
            .withColumn("truncated", n > keep))


def vocab_coverage(df: DataFrame, vocab: DataFrame, by: Sequence[str],
                   sentences: Sequence[str] = ("sentence_1", "sentence_2")) -> DataFrame:
    """Word occurrences, unknown occurrences and distinct unknown words per group.

    Words are first counted per (group, word) with partial aggregation, so
    the vocabulary join sees each distinct word of a group once.
    """
    occ = df.select(*by, F.explode(F.flatten(F.array(*[F.coalesce(words(s), F.array().cast("array<string>"))
                                                      for s in sentences]))).alias("word"))
    counted = occ.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))
    known = vocab.select(F.col("token").alias("word")).distinct().withColumn("_known", F.lit(True))
    marked = counted.join(known, "word", "left")
    unknown = F.col("_known").isNull()
    agg = marked.groupBy(*by).agg(
        F.sum("n").alias("words"),
        F.sum(F.when(unknown, F.col("n")).otherwise(0)).alias("unknown"),
        F.count(F.when(unknown, 1)).alias("distinct_unknown"))
    return agg
