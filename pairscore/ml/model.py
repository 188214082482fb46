"""The pair-similarity model: a linear head over pair features.

Fine-tuning a pretrained transformer is single-machine GPU work; here the
same objective (mean absolute error) and optimiser (AdamW) train a linear
head over word-overlap features, optionally with the mean-pooled
token-vector cosine, as a Spark job. Lexical features do not recognise
paraphrases the way a transformer does; ``score_with_encoder`` scores with
a user-supplied network instead.

A saved model is a folder with three parts, all written by Spark so the
folder can live on any shared file system:

    weights/   Parquet: position, feature, weight
    settings/  text: one JSON line with features, word rules and training settings
    vocab/, token_vectors/   Parquet copies, only when the cosine feature is used
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.functions.lexical import FEATURE_NAMES, lexical_struct
from pairscore.functions.text import PAIR_SEPARATOR, WORD_PATTERN
from pairscore.operators.meanpool import mean_pool_cosine, pooled_in_place

BIAS = "bias"
MEANPOOL = "meanpool_cosine"
LEXICAL = (BIAS, *FEATURE_NAMES)


class IncompleteModelError(FileNotFoundError):
    """A model folder lacks its weights or its settings."""


def feature_columns(df: DataFrame, features, vocab: DataFrame | None = None,
                    vectors: DataFrame | None = None, key=("id",)) -> DataFrame:
    """Add one double column per feature (NULL counted as 0) and ``_x`` = the feature array."""
    out = df.withColumn("_lexical", lexical_struct("sentence_1", "sentence_2"))
    if MEANPOOL in features:
        if vocab is None or vectors is None:
            raise ValueError("the mean-pool feature needs the vocabulary and token vectors")
        pool = pooled_in_place(vocab, vectors)
        if pool:
            out = out.withColumn(MEANPOOL, pool("sentence_1", "sentence_2")["cosine"])
        else:
            cos = mean_pool_cosine(df.select(*key, "sentence_1", "sentence_2").dropDuplicates(list(key)),
                                   list(key), vocab, vectors)
            out = out.join(cos.select(*key, F.col("cosine").alias(MEANPOOL)), list(key), "left")
    cols = []
    for f in features:
        if f == BIAS:
            cols.append(F.lit(1.0))
        elif f == MEANPOOL:
            cols.append(F.coalesce(F.col(MEANPOOL), F.lit(0.0)))
        else:
            cols.append(F.coalesce(F.col("_lexical")[f], F.lit(0.0)))
    return out.withColumn("_x", F.array(*cols)).drop("_lexical")


def linear(weights, x: str = "_x"):
    """w · x as a column expression, the weights inlined as literals."""
    terms = [F.lit(float(w)) * F.element_at(F.col(x), i + 1) for i, w in enumerate(weights)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


@dataclass
class PairRegressor:
    features: tuple[str, ...]
    weights: tuple[float, ...]
    settings: dict = field(default_factory=dict)
    vocab: DataFrame | None = None
    vectors: DataFrame | None = None

    def transform(self, df: DataFrame, out: str = "prediction", key=("id",)) -> DataFrame:
        """Add the unbounded, unclipped score w · x."""
        feats = feature_columns(df, self.features, self.vocab, self.vectors, key)
        return feats.withColumn(out, linear(self.weights)).drop("_x", MEANPOOL)

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, f, float(w)) for i, (f, w) in enumerate(zip(self.features, self.weights))]
        spark.createDataFrame(rows, "position int, feature string, weight double") \
            .coalesce(1).write.mode("errorifexists").parquet(f"{path}/weights")
        if MEANPOOL in self.features:
            self.vocab.write.mode("errorifexists").parquet(f"{path}/vocab")
            self.vectors.write.mode("errorifexists").parquet(f"{path}/token_vectors")
        settings = {**self.settings, "features": list(self.features), "word_pattern": WORD_PATTERN,
                    "pair_separator": PAIR_SEPARATOR}
        spark.createDataFrame([(json.dumps(settings, sort_keys=True),)], "value string") \
            .coalesce(1).write.mode("errorifexists").text(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PairRegressor":
        try:
            settings_rows = spark.read.text(f"{path}/settings").collect()
            weight_rows = spark.read.parquet(f"{path}/weights").orderBy("position").collect()
        except Exception as e:
            raise IncompleteModelError(f"{path} is not a complete saved model: {e}") from e
        if len(settings_rows) != 1 or not weight_rows:
            raise IncompleteModelError(f"{path} lacks settings or weights")
        settings = json.loads(settings_rows[0]["value"])
        features = tuple(r["feature"] for r in weight_rows)
        if list(features) != settings.get("features"):
            raise IncompleteModelError(f"{path}: weights do not match the saved feature list")
        if settings.get("word_pattern") != WORD_PATTERN:
            raise ValueError(f"{path} was saved with other word rules")
        vocab = vectors = None
        if MEANPOOL in features:
            vocab = spark.read.parquet(f"{path}/vocab")
            vectors = spark.read.parquet(f"{path}/token_vectors")
        return cls(features, tuple(r["weight"] for r in weight_rows),
                   {k: v for k, v in settings.items() if k not in ("features",)}, vocab, vectors)
