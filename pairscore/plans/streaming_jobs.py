"""The request stream jobs run over a data folder's ``score_requests`` table.

The table, one file or a folder of part files, is read as a stream source
(a bounded run with ``availableNow``); each run uses a fresh checkpoint folder below the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairscore.session import work_path
from pairscore.sources.tables import table_path
from pairscore.streaming import requests as S

#: Bounds a micro-batch, and with it the work that a restart repeats.
FILES_PER_BATCH = 1_000


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # A stream source takes a single file only through a pattern, which here fits just its name.
    return S.request_stream(spark, table_path(data_dir, "score_requests")[:-1] + "[t]", FILES_PER_BATCH)


def stream_dedup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request over the stream: first delivery, arrival span, deliveries."""
    return S.dedup_requests(spark, _stream(spark, data_dir), work_path(spark, "stream_dedup", unique=True))


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request scored exactly once as the stream arrives."""
    scores, _ = S.score_request_stream(spark, _stream(spark, data_dir), work_path(spark, "stream_score", unique=True))
    return scores


def stream_late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late (over an hour) and clock-skewed first deliveries routed to a side table."""
    return S.late_request_stream(spark, _stream(spark, data_dir), work_path(spark, "stream_late", unique=True))


def stream_request_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time requests per client in 10-minute event-time windows."""
    return S.request_volume(spark, _stream(spark, data_dir), work_path(spark, "stream_volume", unique=True))


def stream_client_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly request count and score statistics per client over on-time valid requests."""
    return S.client_score_stats(spark, _stream(spark, data_dir), work_path(spark, "stream_score_stats", unique=True))
