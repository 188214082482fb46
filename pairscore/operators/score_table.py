"""The current scores of all models as a stored table that grows batch by batch.

Accepted score rows are kept once each, in buckets by model and id. A batch rewrites only the buckets
that it has something new for, into a new folder; a manifest for each version of the table says where each bucket
lies. Nothing is overwritten: readers of an earlier version aren't disturbed, and a batch that
stops half-way leaves the table as it was. As the table is a set of rows, neither the order
of batches nor their repetition matters.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.operators.scores import accepted_scores, current_scores
from pairscore.sources.tables import stored

SCHEMA = "model string, id string, prediction float, scored_at timestamp"
BUCKETS = 64


class ScoreTable:
    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        """The table below ``root``. ``buckets`` must be the same for its whole life."""
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def manifest(self) -> tuple[int, dict[int, str]]:
        """The newest version (0 if there is none) and the folder of each of its buckets."""
        try:
            rows = self.spark.read.schema("version int, bucket int, folder string").json(f"{self.root}/manifests/*")
            newest = rows.agg(F.max("version")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        return newest or 0, {r["bucket"]: r["folder"] for r in rows.where(F.col("version") == newest).collect()}

    def _read(self, folders: dict[int, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(*(f"{self.root}/{folder}/bucket={b}" for b, folder in sorted(folders.items())))

    def merge(self, batch: DataFrame) -> int:
        """Take in a batch of score rows and return how many of them were new. Rows without a usable prediction are rejected."""
        names = ["model", "id", "prediction", "scored_at"]
        bucket = F.pmod(F.xxhash64("model", "id"), F.lit(self.buckets)).cast("int").alias("bucket")
        rows = stored(accepted_scores(batch).select(bucket, *names).distinct(), "score-batch")
        version, folders = self.manifest()
        touched = {r["bucket"] for r in rows.select("bucket").distinct().collect()}
        old = self._read({b: f for b, f in folders.items() if b in touched}).select(bucket, *names)
        new = stored(rows.exceptAll(old), "new-scores")
        # One number for each bucket.
        changed = {r["bucket"]: r["count"] for r in new.groupBy("bucket").count().collect()}
        if not changed:
            return 0
        folder = f"data/{uuid.uuid4().hex}"
        merged = old.where(F.col("bucket").isin(*changed)).unionByName(new)
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        # Dealt by key, not by bucket, so that a large bucket is written by many tasks.
        merged.repartition(parts, "model", "id").write.partitionBy("bucket").parquet(f"{self.root}/{folder}")
        entries = [(version + 1, b, f) for b, f in sorted((folders | dict.fromkeys(changed, folder)).items())]
        # Fails if another writer has made this version in the meantime.
        self.spark.createDataFrame(entries, "version int, bucket int, folder string").coalesce(1).write.mode(
            "errorifexists").json(f"{self.root}/manifests/{version + 1:08d}")
        return sum(changed.values())

    def current(self) -> DataFrame:
        """``model, id, prediction, scored_at, versions``: the latest score of each key and how many it has had."""
        return current_scores(self._read(self.manifest()[1]))
