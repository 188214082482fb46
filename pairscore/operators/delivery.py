"""Idempotent appends of pair deliveries to a clean pair table.

A delivery is validated like any pair table; its valid distinct rows that
are not yet in the clean table are appended (with the delivery's number),
and its invalid rows that are not yet quarantined go to the quarantine.
Presence is decided by an anti-join on the whole row, so applying a
delivery twice, or two overlapping deliveries, never duplicates a row.
Each application is committed through a commit log: an interrupted
application leaves nothing visible and can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.operators import validation as V
from pairscore.sources.commit_log import CommitLog

ROW = ["id", "source", "sentence_1", "sentence_2", "label"]
CLEAN_SCHEMA = "id string, source string, sentence_1 string, sentence_2 string, label double, first_batch int"
QUARANTINE_SCHEMA = ("id string, source string, sentence_1 string, sentence_2 string, label double, "
                     "reason string, first_batch int")


class PairStore:
    """A clean pair table and its quarantine under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.clean_log = CommitLog(spark, f"{root}/clean")
        self.bad_log = CommitLog(spark, f"{root}/quarantine")

    def clean(self) -> DataFrame:
        return self.clean_log.read(CLEAN_SCHEMA).select(*CLEAN_SCHEMA_COLS)

    def quarantine(self) -> DataFrame:
        return self.bad_log.read(QUARANTINE_SCHEMA).select(*QUARANTINE_COLS)

    def append(self, delivery: DataFrame, batch_no: int) -> None:
        """Validate ``delivery`` (columns id, source, sentence_1, sentence_2, label) and merge it."""
        rows = V.distinct_rows(delivery.select(*ROW)).withColumn("reason", V.invalid_reason(True))
        good = rows.filter(F.col("reason").isNull()).drop("reason")
        bad = rows.filter(F.col("reason").isNotNull())
        # Valid rows have no NULL or NaN field, so plain equality identifies a row.
        new_good = good.join(self.clean().select(*ROW), ROW, "left_anti") \
            .withColumn("first_batch", F.lit(batch_no))
        known_bad = self.quarantine().select(*ROW)
        null_safe = [F.col(f"b.{c}").eqNullSafe(F.col(f"k.{c}")) for c in ROW]
        cond = null_safe[0]
        for c in null_safe[1:]:
            cond = cond & c
        new_bad = bad.alias("b").join(known_bad.alias("k"), cond, "left_anti") \
            .withColumn("first_batch", F.lit(batch_no))
        unit = f"{batch_no:06d}-{self.clean_log.new_attempt()}"
        self.bad_log.write(unit, new_bad)
        self.clean_log.write(unit, new_good)


CLEAN_SCHEMA_COLS = ["id", "source", "sentence_1", "sentence_2", "label", "first_batch"]
QUARANTINE_COLS = ["id", "source", "sentence_1", "sentence_2", "label", "reason", "first_batch"]
