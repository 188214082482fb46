"""Exactly-once output by attempt folders and commit records.

A unit of work (a micro-batch, a day) writes its output to a fresh attempt
folder and then a one-line commit record naming that attempt. Readers take,
for every committed unit, the attempt its smallest commit names, and ignore
uncommitted attempts. Nothing is ever overwritten or deleted: a unit redone
after a failure writes a new attempt, and units already committed are
skipped. All files are written by Spark, so the log works on any shared
file system.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> dict[str, str]:
        """unit → attempt of every committed unit."""
        try:
            log = (self.spark.read.option("recursiveFileLookup", "true")
                   .schema("unit string, attempt string").json(f"{self.root}/commits"))
            rows = log.groupBy("unit").agg(F.min("attempt").alias("attempt")).collect()
        except AnalysisException:
            return {}
        return {r["unit"]: r["attempt"] for r in rows}

    def has(self, unit: str) -> bool:
        """Whether the unit is committed, from its own commit record alone."""
        try:
            return not (self.spark.read.option("recursiveFileLookup", "true").schema("unit string, attempt string")
                        .json(f"{self.root}/commits/unit={unit}").isEmpty())
        except AnalysisException:
            return False

    def new_attempt(self) -> str:
        return uuid.uuid4().hex

    def data_path(self, unit: str, attempt: str) -> str:
        return f"{self.root}/data/unit={unit}/attempt={attempt}"

    def commit(self, unit: str, attempt: str) -> None:
        self.spark.createDataFrame([(unit, attempt)], "unit string, attempt string").coalesce(1) \
            .write.mode("errorifexists").json(f"{self.root}/commits/unit={unit}/attempt={attempt}")

    def write(self, unit: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        """Write one unit's output and commit it, unless the unit is already committed."""
        if self.has(unit):
            return
        attempt = self.new_attempt()
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.data_path(unit, attempt))
        self.commit(unit, attempt)

    def read(self, schema: str, with_unit: bool = False) -> DataFrame:
        """Union of the committed attempts (empty with ``schema`` when none).

        ``with_unit`` keeps the unit each row was committed under as a string.
        """
        paths = [self.data_path(u, a) for u, a in sorted(self.committed().items())]
        if not paths:
            empty = self.spark.createDataFrame([], schema)
            return empty.withColumn("unit", F.lit(None).cast("string")) if with_unit else empty
        out = (self.spark.read.schema(f"{schema}, unit string, attempt string")
               .option("basePath", f"{self.root}/data").parquet(*paths))
        # Numeric unit names are read back as numbers; restore their zero-padded form.
        unit = F.col("unit").cast("string")
        unit = F.when(unit.rlike("^[0-9]+$"), F.lpad(unit, 12, "0")).otherwise(unit)
        out = out.withColumn("unit", unit) if with_unit else out.drop("unit")
        return out.drop("attempt")
