"""Spark session helpers and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "pairscore",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Timestamps are read and bucketed in UTC, adaptive execution re-plans
    joins and shuffles at run time, and skewed join partitions are split.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, commit logs and stream checkpoints
    below it, so it must be visible to every executor (HDFS, S3, NFS ...).
    A checkpoint folder set on the SparkContext is used when the setting is
    absent; a local-mode session without either gets a fresh folder on the
    local disk, which is shared by all its tasks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session: every task sees this machine's disk.
        import tempfile
        local = tempfile.mkdtemp(prefix="pairscore-")
        spark.sparkContext.setCheckpointDir(local)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by "
        "all executors before running pairscore jobs")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the shared checkpoint folder.

    With ``unique=True`` a fresh run id is appended, so concurrent or
    repeated runs never share output.
    """
    segments = ["pairscore", *parts]
    if unique:
        segments.append(uuid.uuid4().hex)
    return "/".join([checkpoint_root(spark), *segments])
