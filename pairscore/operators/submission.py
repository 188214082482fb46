"""Filling, checking and writing submission sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairscore.operators.ordinals import with_ordinals
from pairscore.sources import csv_sheet
from pairscore.sources.csv_records import PLACE, read_records


class SubmissionMismatchError(ValueError):
    """Template ids and score ids are not one to one."""


def id_mismatches(template: DataFrame, scores: DataFrame) -> dict[str, int]:
    """Counts of template ids without a score, scored ids not in the template, and
    ids repeated in either table. One aggregation over per-id counts."""
    t = template.groupBy("id").agg(F.count(F.lit(1)).alias("t"))
    s = scores.groupBy("id").agg(F.count(F.lit(1)).alias("s"))
    j = t.join(s, "id", "full_outer")
    row = j.agg(
        F.count(F.when(F.col("s").isNull(), 1)).alias("missing"),
        F.count(F.when(F.col("t").isNull(), 1)).alias("extra"),
        F.count(F.when(F.col("t") > 1, 1)).alias("repeated_in_template"),
        F.count(F.when(F.col("s") > 1, 1)).alias("repeated_in_scores")).first()
    return row.asDict()


def fill_by_id(template: DataFrame, scores: DataFrame, target: str = "target") -> DataFrame:
    """Replace the template's target with the score of its id, after checking that
    template and score ids match one to one. Raises SubmissionMismatchError."""
    problems = id_mismatches(template, scores)
    if any(problems.values()):
        raise SubmissionMismatchError(f"submission ids do not match the scores: {problems}")
    others = [c for c in template.columns if c != target]
    filled = template.select(*others).join(scores.select("id", F.col(target).alias("_t")), "id", "left")
    return filled.select(*[F.col(c) for c in template.columns if c != target] + [F.col("_t").alias(target)]) \
        .select(*template.columns)


def write_sheet(filled: DataFrame, path: str, order_col: str = "line_no", columns=("id", "target")) -> None:
    """One CSV sheet with a header, rows in ascending ``order_col``.

    A submission is one file by definition, so its rows pass through one
    writer task; the sheet is as large as the test set.
    """
    sheet = filled.repartitionByRange(1, order_col).sortWithinPartitions(order_col).select(*columns)
    csv_sheet.write_csv(sheet, path)


def read_sheet(spark: SparkSession, path: str, schema: str = "id string, target double") -> DataFrame:
    """Read a sheet back with each row's 1-based ``line``, the header not counted."""
    back = read_records(spark, path)
    fields = T._parse_datatype_string(schema).fields
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields], (F.col(f"{PLACE}.position") + 1).alias("line"))


def verify_sheet(spark: SparkSession, filled: DataFrame, path: str, order_col: str = "line_no") -> DataFrame:
    """Read the sheet back and fail unless line k equals the k-th template row."""
    back = read_sheet(spark, path)
    expected = with_ordinals(filled.select(order_col, "id", "target"), [order_col], ordinal_col="_pos") \
        .withColumn("line", F.col("_pos") + 1)
    j = expected.join(back.withColumnRenamed("id", "_id").withColumnRenamed("target", "_target"), "line", "full_outer")
    bad = j.filter(~(F.col("id").eqNullSafe(F.col("_id")) & F.col("target").eqNullSafe(F.col("_target")))).count()
    if bad:
        raise ValueError(f"the written sheet at {path} differs from the filled table in {bad} line(s)")
    return back.select("line", "id", "target")
