"""From raw documents to token ids: language filter, duplicate removal, source mix, tokenization.

Each stage takes the documents that the one before it kept. Stages are written as Parquet
below ``spark.checkpoint.dir``, so a lost executor never sends a run back to an earlier stage.
A new run starts from the beginning.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.llm import bpe, exact_dedup, language_id, mixing, simhash
from pairscore.llm.common import in_fold, stored
from pairscore.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; text without letters goes. A short text stays, however close the languages are."""
    model = language_id.fit(docs.where(~in_fold("doc_id", 3, 1)))
    found = docs.withColumn("_language", language_id.language(spark, "text", model))
    return found.where(F.col("_language.lang") != language_id.UNKNOWN).select(*docs.columns)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id."""
    return exact_dedup.without_copies(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return simhash.without_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them, which may be twice or not at all."""
    return mixing.mixed(docs, stored(mixing.mix_plan(docs), "mix-plan"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, source, n_tokens, ids`` for training."""
    definition = bpe.read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return docs.select("doc_id", "source", bpe.token_ids(spark, "text", definition).alias("ids")).select(
        "doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_equal_texts),
    ("near copies", one_of_near_copies),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of the folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
