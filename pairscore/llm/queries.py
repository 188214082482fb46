"""The corpus operators applied to a folder of tables.

Every function takes a session and the folder, reads whole tables, and returns one
row per document, page or neighbour with the operator's decisions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.llm import (alignment, bpe, clustering, exact_dedup, language_id, mixing, nearest, packing, simhash, suffix_index,
                           suffix_trees, toxicity, url_filter)
from pairscore.llm.common import in_fold, stored, with_ids
from pairscore.sources.tables import read_table

RULES = [url_filter.Rule("block", "net/"), url_filter.Rule("allow", "example.net/en/"),
         url_filter.Rule("block", "example.com/de/"), url_filter.Rule("allow", "org/fr/")]


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to crawl or keep, judged by their address alone."""
    return url_filter.judge(read_table(spark, data_dir, "pages"), RULES)


def simhash_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return simhash.near_copies(read_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 13 words that an earlier one holds."""
    found = suffix_trees.without_repeated_passages(read_table(spark, data_dir, "documents"), window=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; every fifth document's label is held out for evaluation."""
    docs, held_out = read_table(spark, data_dir, "documents"), in_fold("doc_id", 5, 0)
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.fit(stored(with_ids(docs.select("doc_id", "text"), labels, "doc_id"), "labelled"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(spark, "text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with equal texts, and the one of each group that stays."""
    return exact_dedup.exact_copies(read_table(spark, data_dir, "documents"))


def encode_and_decode(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts, and digests of each document's ids and of the text they decode to.

    ``tokenizer`` is a ``tokenizers`` file; by default word_bpe_49k.json in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    definition = bpe.read_tokenizer(spark, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = read_table(spark, data_dir, "documents").select("doc_id", bpe.round_trip(spark, "text", definition).alias("found"))
    return found.select(
        "doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("found.text", 256).alias("decoded_sha256"))


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the strings of 400 bytes that occur more than once."""
    found = suffix_index.without_repeated_strings(read_table(spark, data_dir, "documents"), window=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language; every third document's label is held out for evaluation."""
    docs, held_out = read_table(spark, data_dir, "documents"), in_fold("doc_id", 3, 1)
    found = language_id.language(spark, "text", language_id.fit(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all others."""
    rows = read_table(spark, data_dir, "embeddings")
    return nearest.nearest(rows, rows.where("vec_id % 20 = 0"), k=20)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a training mix takes, in the order of serving."""
    return mixing.mix_plan(read_table(spark, data_dir, "documents")).orderBy("finish_time", "doc_id")


def pack_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of a document goes in training sequences of 2,048 tokens.

    ``tokenizer`` is a byte-level ``tokenizers`` file; by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    definition = bpe.read_tokenizer(spark, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.packed(read_table(spark, data_dir, "documents"), definition)


def cluster_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's cluster among 40, and how tight the clusters are."""
    return clustering.clusters(read_table(spark, data_dir, "embeddings"))


def align_tokenizers(spark: SparkSession, data_dir: str, tokenizer: str | None = None, model: str | None = None) -> DataFrame:
    """How a byte-level tokenizer and a piece model cut each document, and how usual their pairings are.

    By default they are byte_bpe_50k.json and piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    return alignment.aligned(read_table(spark, data_dir, "documents"),
                             bpe.read_tokenizer(spark, tokenizer or os.path.join(folder, "byte_bpe_50k.json")),
                             alignment.read_model(spark, model or os.path.join(folder, "piece_bpe_32k.model")))
