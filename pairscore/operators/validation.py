"""Row validity, exact de-duplication and the clean pair table.

A labelled row is valid when both sentences are non-NULL and the label is
non-NULL, not NaN and within [0, 5]. Empty text and the text 'NA' are
valid. An unlabelled row needs only non-NULL sentences.

The *examples* of a split are its valid distinct rows (exact repeats once).
An id is *ambiguous* in a split when two or more distinct rows of that split
carry it, valid or not. *Evaluable* dev rows are dev examples whose id is
not ambiguous, so each evaluable id names one pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL_MIN, LABEL_MAX = 0.0, 5.0


def invalid_reason(labelled: bool = True):
    """NULL for a valid row, else the first failing rule."""
    null_sentence = F.col("sentence_1").isNull() | F.col("sentence_2").isNull()
    if not labelled:
        return F.when(null_sentence, F.lit("null_sentence"))
    label = F.col("label")
    return (F.when(null_sentence, F.lit("null_sentence"))
            .when(label.isNull(), F.lit("null_label"))
            .when(F.isnan(label), F.lit("nan_label"))
            .when((label < LABEL_MIN) | (label > LABEL_MAX), F.lit("label_out_of_range")))


def with_split(df: DataFrame, split: str) -> DataFrame:
    return df.select(F.lit(split).alias("split"), *df.columns)


def distinct_rows(df: DataFrame, count_col: str | None = None) -> DataFrame:
    """Exact distinct rows; optionally with the number of identical input rows.

    Grouping on every column gives map-side partial aggregation, so a group
    of copies holding much of the table is reduced before the shuffle.
    """
    if count_col is None:
        return df.distinct()
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).cast("int").alias(count_col))


def find_invalid(df: DataFrame, labelled: bool = True) -> DataFrame:
    """Distinct invalid rows with ``reason`` added."""
    return distinct_rows(df).withColumn("reason", invalid_reason(labelled)).filter(F.col("reason").isNotNull())


def examples(df: DataFrame, with_repeats: bool = True) -> DataFrame:
    """Valid distinct rows of one labelled split, with ``repeats`` and ``ambiguous_id``.

    ``df`` holds one split (a ``split`` column is kept as part of the row).
    Ambiguity is counted over all distinct rows of the split, valid or not,
    by a grouped count joined back on (split, id): unlike a window, the
    aggregation is partial and the join can be split by adaptive skew
    handling when one id is very frequent.
    """
    distinct = distinct_rows(df, "repeats" if with_repeats else None)
    id_keys = ["split", "id"] if "split" in df.columns else ["id"]
    per_id = distinct.groupBy(*id_keys).agg(F.count(F.lit(1)).alias("_rows_with_id"))
    valid = distinct.filter(invalid_reason(True).isNull())
    return (valid.join(per_id, id_keys, "left")
            .withColumn("ambiguous_id", F.col("_rows_with_id") > 1)
            .drop("_rows_with_id"))


def evaluable(dev_examples: DataFrame) -> DataFrame:
    """Dev examples whose id names exactly one pair."""
    return dev_examples.filter(~F.col("ambiguous_id"))


def clean_and_quarantine(df: DataFrame, labelled: bool) -> tuple[DataFrame, DataFrame]:
    """Split distinct rows into valid rows and quarantined rows with a reason.

    Together the two outputs account for every distinct input row.
    """
    distinct = distinct_rows(df).withColumn("reason", invalid_reason(labelled))
    clean = distinct.filter(F.col("reason").isNull()).drop("reason")
    bad = distinct.filter(F.col("reason").isNotNull())
    return clean, bad
