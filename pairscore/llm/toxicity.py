"""Toxicity by two Kneser-Ney models, one of toxic and one of ordinary text.

The models run over the characters of words, so that an expression too rare to be known as
a whole is still judged by its stem. Both interpolate down to the same shared counts of
shortest contexts: what neither class has seen cancels out. A passage is judged by
the difference of its two log-likelihoods divided by its length, a document by its worst
passage, which a long clean remainder cannot dilute.

Every labelled document is counted. The counts are made in Spark, and the driver only gets the
distinct character n-grams, which soon stop growing, unlike the words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.llm.common import by_slices, group_sizes, letter_words, sampled, shared_with_texts

ORDER = 4
DISCOUNT = 0.75
PASSAGE_WORDS = 3
#: The curve from a difference to a probability is fitted to about so many documents of each class.
CURVE_DOCS = 2_000
#: Scores of words are kept until there are so many.
KEPT_WORDS = 300_000


def _marked(word: str) -> str:
    return "^" * (ORDER - 1) + word + "$"


class KneserNey:
    """Interpolated probabilities of a character after up to ``ORDER - 1`` others."""

    def __init__(self, grams: dict[str, int]):
        self.counts = [Counter() for _ in range(ORDER)] + [Counter(grams)]
        for n in range(ORDER - 1, 0, -1):
            # Shorter grams count the distinct characters before them, not how often they occur.
            self.counts[n].update(gram[1:] for gram in self.counts[n + 1])

    def interpolate(self, shared: Counter) -> None:
        total = sum(shared.values())
        self.chance = {gram: n / total for gram, n in shared.items()}
        self.backoff: dict[str, float] = {}
        for order in range(2, ORDER + 1):
            seen, kinds = Counter(), Counter()
            for gram, n in self.counts[order].items():
                seen[gram[:-1]] += n
                kinds[gram[:-1]] += 1
            self.backoff.update((context, DISCOUNT * kinds[context] / n) for context, n in seen.items())
            for gram, n in self.counts[order].items():
                context = gram[:-1]
                self.chance[gram] = (n - DISCOUNT) / seen[context] + self.backoff[context] * self.chance[gram[1:]]
        del self.counts

    def log(self, gram: str) -> float:
        skipped = 0.0
        while gram not in self.chance:
            if len(gram) == 1:
                return skipped  # a character that no text holds: the same for both classes
            skipped += math.log(self.backoff.get(gram[:-1], 1.0))
            gram = gram[1:]
        return skipped + math.log(self.chance[gram])


@dataclass
class ToxicityModel:
    toxic: KneserNey
    ordinary: KneserNey
    slope: float = 1.0
    middle: float = 0.0
    share: float = 0.5
    known: dict[str, float] = field(default_factory=dict)

    def word(self, word: str) -> float:
        """By how much the toxic model finds the word likelier, in log units."""
        marked = _marked(word)
        grams = (marked[end - ORDER:end] for end in range(ORDER, len(marked) + 1))
        return sum(self.toxic.log(gram) - self.ordinary.log(gram) for gram in grams)

    def worst_passages(self, texts: pa.Array) -> np.ndarray:
        """Each text's largest difference per word over a passage; NaN for a text without words."""
        words, at, offsets = letter_words(texts)
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        self.known.update((w, self.word(w)) for w in words if w and w not in self.known)
        by_word = np.array([self.known[w] if w else np.nan for w in words])
        out = np.full(len(texts), np.nan)
        for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
            mine = by_word[at[start:end]]
            mine = mine[~np.isnan(mine)]
            if len(mine):
                width = min(PASSAGE_WORDS, len(mine))
                sums = np.concatenate([[0.0], np.cumsum(mine)])
                out[i] = (sums[width:] - sums[:-width]).max() / width
        return out

    def score(self, texts: pa.Array) -> pa.Array:
        found = 1 / (1 + np.exp(np.clip(self.slope * (self.middle - self.worst_passages(texts)), -500, 500)))
        return pa.array(np.where(np.isnan(found), self.share, found))


def _logistic(x: np.ndarray, y: np.ndarray, times: np.ndarray) -> tuple[float, float]:
    """Slope and midpoint of a logistic curve, with a weak pull towards a flat one. Each point counts ``times`` times."""
    mean = np.average(x, weights=times)
    spread = math.sqrt(np.average((x - mean) ** 2, weights=times)) or 1.0
    z, weights = np.column_stack([(x - mean) / spread, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        pull = np.diag([0.01, 1e-6])
        weights -= np.linalg.solve((z.T * (times * p * (1 - p))) @ z + pull + 1e-9 * np.eye(2),
                                   z.T @ (times * (p - y)) + pull @ weights)
    slope = max(weights[0], 1e-6)
    return slope / spread, mean - weights[1] / slope * spread


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        curve_docs: int = CURVE_DOCS) -> ToxicityModel | None:
    """Learn from all rows with a text and a label of 0 or 1; None if either class has no row.

    Models of three quarters of the rows judge a sample of the rest, which sets the curve from the
    difference to a probability; then the models learn from all rows. The sample is drawn from each
    class by itself and weighted by what it stands for, so a rare class is neither missed nor overrated.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.make_valid_utf8(text_col).alias("text"),
                           F.col(label_col).alias("label")).where("text is not null and label in (0, 1)")
    rows = rows.withColumn("rest", F.pmod(F.xxhash64(F.lit("part"), "id"), F.lit(4)) == 0)
    words = (rows.select("label", "rest", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
             .where("word != ''").groupBy("label", "word").agg(F.count_if(~F.col("rest")).alias("most"),
                                                               F.count(F.lit(1)).alias("all")))
    # The same n-grams as those of _marked.
    grams = (words.select("label", "most", "all", F.explode(F.expr(
        f"transform(sequence(1, length(word) + 1), i -> substring(concat('{'^' * (ORDER - 1)}', word, '$'), i, {ORDER}))"
        )).alias("gram")).groupBy("label", "gram").agg(F.sum("most").alias("most"), F.sum("all").alias("all")).toPandas())
    if grams["label"].nunique() < 2:
        return None
    rest, part = rows.where("rest"), "most"
    sizes = group_sizes(rest, "label")
    if len(sizes) < 2 or grams.groupby("label")["most"].sum().min() == 0:  # only if a class has very few rows
        rest, part = rows, "all"
        sizes = group_sizes(rest, "label")
    rest = sampled(rest, "id", "label", {c: curve_docs / n for c, n in sizes.items()}).select("text", "label").toPandas()
    times = rest["label"].map(sizes) / rest.groupby("label")["label"].transform("size")
    judge = _models(grams, part)
    x, y, times = judge.worst_passages(pa.array(rest["text"], pa.string())), rest["label"].to_numpy(np.float64), times.to_numpy(np.float64)
    share, worded = float(np.average(y, weights=times)), ~np.isnan(x)
    slope, middle = _logistic(x[worded], y[worded], times[worded]) if worded.any() else (1.0, 0.0)
    del judge, rest  # the models take much of the driver's memory
    model = _models(grams, "all")
    model.slope, model.middle, model.share = slope, middle, share
    return model


def _models(grams: pd.DataFrame, part: str) -> ToxicityModel:
    ordinary, toxic = (KneserNey({g: n for g, n in zip(rows["gram"], rows[part]) if n})
                       for rows in (grams[grams["label"] == c] for c in (0, 1)))
    shared = ordinary.counts[1] + toxic.counts[1]
    for model in (ordinary, toxic):
        model.interpolate(shared)
    return ToxicityModel(toxic, ordinary)


def toxicity(spark: SparkSession, text: Column | str, model: ToxicityModel | None) -> Column:
    """The probability (0 to 1) that the text is toxic. Text without words gets the share of toxic
    documents; without a model every text gets 0."""
    if model is None:
        return F.lit(0.0)
    shared = shared_with_texts(spark, model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield by_slices(texts, shared.value.score)
    return score.asNondeterministic()(F.make_valid_utf8(F.col(text) if isinstance(text, str) else text))
