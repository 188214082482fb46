"""Language identification: known words first, character n-grams for the rest.

A word that the training texts hold is scored by its log frequency in each language. An
unseen word falls back to its character 4-grams, then to shorter ones, until some are
known. A text's score is the sum over its words, and its language the one with the
highest score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairscore.llm.common import by_slices, group_sizes, letter_words, sampled, shared_with_texts

LONGEST_GRAM = 4
UNKNOWN = "und"
#: About so many labelled documents are learned from, each language by its share; this bounds the model.
TRAINING_DOCS = 6_000
#: A language whose share is smaller is learned from so many documents, or from all that it has.
LEAST_DOCS = 1_000
#: Scores of unseen words are kept until there are so many.
KEPT_WORDS = 300_000


@dataclass
class LanguageModel:
    """Log frequencies by language of words and of n-grams (``^`` and ``$`` mark a word's ends)."""
    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]

    def unseen(self, word: str) -> np.ndarray:
        marked = f"^{word}$"
        for n in range(LONGEST_GRAM, 0, -1):
            known = [self.grams[g] for g in (marked[i:i + n] for i in range(len(marked) - n + 1)) if g in self.grams]
            if known:
                return np.mean(known, axis=0)
        return np.zeros(len(self.languages), np.float32)


def _frequencies(counts: DataFrame, key: str, languages: list[str], least: int) -> dict[str, np.ndarray]:
    rows = (counts.groupBy(key, "lang").agg(F.sum("n").alias("n")).groupBy(key)
            .agg(F.collect_list(F.struct("lang", "n")).alias("found"), F.sum("n").alias("n")).where(f"n >= {least}")
            .select(key, "found.lang", "found.n").toPandas())
    at = {name: i for i, name in enumerate(languages)}
    n = np.zeros((len(rows), len(languages)))
    for i, (names, found) in enumerate(zip(rows["lang"], rows["n"])):
        n[i, [at[name] for name in names]] = found
    logs = np.log((n + 0.5) / (n.sum(axis=0) + 0.5 * max(len(n), 1))).astype(np.float32)
    return dict(zip(rows[key], logs))


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        training_docs: int = TRAINING_DOCS, least_docs: int = LEAST_DOCS) -> LanguageModel:
    """Learn every language that a row with a text has, however rare it is."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna(
        subset=["text", "lang"])
    sizes = group_sizes(rows, "lang")
    rows = sampled(rows, "id", "lang", {name: max(training_docs / sum(sizes.values()), least_docs / n) for name, n in sizes.items()})
    words = (rows.select("lang", F.explode(F.split(F.lower(F.make_valid_utf8("text")), r"[^\p{L}]+")).alias("word"))
             .where("word != ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))).persist()
    languages = sorted(r[0] for r in words.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], {}, {})
    grams = words.select("lang", "n", F.explode(F.expr(
        f"flatten(transform(sequence(1, {LONGEST_GRAM}), k -> transform(sequence(1, greatest(length(word) + 3 - k, 1)),"
        " i -> substring(concat('^', word, '$'), i, k))))")).alias("gram"))
    try:
        return LanguageModel(languages, _frequencies(words, "word", languages, 3),
                             _frequencies(grams, "gram", languages, 2))
    finally:
        words.unpersist()


def language(spark, text: Column | str, model: LanguageModel) -> Column:
    """``struct<lang string, score double>``: the likeliest language and its probability (0 to 1).

    NULL, text without a letter, and any text if the model has learned no language, give
    ``und`` and 0.
    """
    shared = shared_with_texts(spark, model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m, unseen = shared.value, {}
        nothing = np.zeros(len(m.languages), np.float32)

        def verdicts(texts: pa.Array) -> pa.Array:
            words, at, offsets = letter_words(texts)
            if len(unseen) > KEPT_WORDS:
                unseen.clear()
            for word in words:
                if word and word not in m.words and word not in unseen:
                    unseen[word] = m.unseen(word)
            table = [(m.words[w] if w in m.words else unseen[w]) if w else nothing for w in words]
            return _verdicts(m.languages, np.array(table), np.array([w != "" for w in words]), at, offsets)
        for texts in batches:
            yield by_slices(texts, verdicts)
    return classify.asNondeterministic()(F.make_valid_utf8(F.col(text) if isinstance(text, str) else text))


def _verdicts(languages: list[str], table: np.ndarray, real: np.ndarray, at: np.ndarray,
              offsets: np.ndarray) -> pa.StructArray:
    names, scores = [], []
    for start, end in zip(offsets[:-1], offsets[1:]):
        mine = at[start:end]
        if not languages or not real[mine].any():
            names.append(UNKNOWN)
            scores.append(0.0)
            continue
        total = table[mine].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        names.append(languages[best])
        scores.append(float(1 / np.exp(total - total[best]).sum()))
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])
