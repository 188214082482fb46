"""Inputs shared by many jobs: examples, evaluable dev rows, current scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.operators.scores import current_scores
from pairscore.operators.validation import evaluable, examples, with_split
from pairscore.sources.pairs import bind_pairs
from pairscore.sources.tables import read_table

LABELLED = (("train", "train_pairs"), ("dev", "dev_pairs"))
ALL_SPLITS = (("train", "train_pairs"), ("dev", "dev_pairs"), ("test", "test_pairs"))


def raw_split(spark: SparkSession, data_dir: str, split: str, table: str, keep_source: bool = True) -> DataFrame:
    """A pair table as stored, typed and bound by name, with a split column."""
    return with_split(bind_pairs(read_table(spark, data_dir, table), keep_source=keep_source), split)


def raw_splits(spark: SparkSession, data_dir: str, splits=ALL_SPLITS, keep_source: bool = True) -> DataFrame:
    frames = [raw_split(spark, data_dir, s, t, keep_source) for s, t in splits]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def split_examples(spark: SparkSession, data_dir: str, split: str, keep_source: bool = True) -> DataFrame:
    """Examples (valid distinct rows) of one labelled split, with repeats and ambiguous_id."""
    # Rows that differ only in their source are distinct, whether or not the caller wants the source.
    found = examples(raw_split(spark, data_dir, split, dict(LABELLED)[split]))
    return found if keep_source else found.drop("source")


def labelled_examples(spark: SparkSession, data_dir: str, keep_source: bool = True) -> DataFrame:
    return split_examples(spark, data_dir, "train", keep_source).unionByName(
        split_examples(spark, data_dir, "dev", keep_source))


def evaluable_dev(spark: SparkSession, data_dir: str, keep_source: bool = False) -> DataFrame:
    """Evaluable dev rows: one per id, with its label (and source when asked)."""
    cols = ["id", "sentence_1", "sentence_2", "label"] + (["source"] if keep_source else [])
    return evaluable(split_examples(spark, data_dir, "dev", keep_source)).select(*cols)


def current_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_scores(read_table(spark, data_dir, "model_scores"))


def test_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_pairs").select("id").distinct()


def current_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current scores of ids that are test pairs (a semi-join keeps score rows only)."""
    return current_model_scores(spark, data_dir).join(test_ids(spark, data_dir), "id", "left_semi")


def model_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores").select("model").distinct()


def scored_dev(spark: SparkSession, data_dir: str, keep_source: bool = False, keep_text: bool = False) -> DataFrame:
    """Evaluable dev rows joined to each model's current score (widened to double)."""
    dev = evaluable_dev(spark, data_dir, keep_source)
    if not keep_text:
        dev = dev.drop("sentence_1", "sentence_2")
    cur = current_model_scores(spark, data_dir).select(
        "model", "id", F.col("prediction").cast("double").alias("prediction"))
    return cur.join(dev, "id", "inner")
