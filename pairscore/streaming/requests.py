"""Streaming jobs over pair requests.

Two patterns are used.

*Exactly-once per request* (scoring, late routing): a state-store
aggregation by request_id keeps the few values that the output needs of each
request's first delivery, no text among them, and marks the micro-batch in
which the request first appeared; ``foreachBatch`` writes the requests new in
the batch through a commit log keyed by batch id. A micro-batch replayed
after a restart finds its commit and is skipped, so the output holds every
request once.

*Merged when read* (dedup, event-time windows): each micro-batch writes its
part of the result through the commit log, and the parts are merged when the
result is read. Nothing is closed early, so a request dated far ahead, or a
file that comes after newer ones, takes nothing from any window.

The stream's progress and state live in a checkpoint folder; restarting
with the same folder resumes where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.functions.lexical import lexical_score
from pairscore.operators.requests import (LATE_AFTER_SECONDS, delay_seconds, first_deliveries,
                                          is_valid_request, score_requests)
from pairscore.sources.commit_log import CommitLog

REQUEST_SCHEMA = ("request_id bigint, client string, sentence_1 string, sentence_2 string, "
                  "event_time timestamp, arrived_at timestamp")


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet request files arriving in the folder ``source``, which may be a pattern, as a stream."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    handle = q.start()
    if available_now:
        handle.awaitTermination()
    return handle


# ---------------------------------------------------------------- exactly once per request

def first_delivery_updates(stream: DataFrame, kept: list[str]) -> DataFrame:
    """``request_id``, the columns ``kept`` of its first delivery and ``first_arrived_at``, in update mode.

    Besides these, the state keeps the timestamps of the first
    and of the latest micro-batch that carried the request
    (``current_timestamp()`` is the micro-batch's timestamp in a stream and
    is replayed unchanged after a restart). A request is new in a batch
    exactly when both are that batch's timestamp, so no earlier output has
    to be read to skip retries. The state is partitioned by request_id
    across the executors; it is not expired, because a first delivery may
    arrive arbitrarily late.
    """
    tagged = stream.withColumn("_batch_ts", F.current_timestamp())
    return (tagged.groupBy("request_id").agg(
                F.min_by(F.struct(*kept), F.col("arrived_at")).alias("_f"), F.min("arrived_at").alias("first_arrived_at"),
                F.min("_batch_ts").alias("_first_batch"), F.max("_batch_ts").alias("_last_batch"))
            .select("request_id", "_f.*", "first_arrived_at", "_first_batch", "_last_batch"))


class FirstDeliveryJob:
    """Emit each request's first delivery once, through ``emit`` into a commit log.

    ``emit(first)`` gets the requests new in a micro-batch, with the columns ``kept``, and
    returns the DataFrame to commit.
    """

    def __init__(self, spark: SparkSession, root: str, kept: list[str], emit, schema: str, partition_by=()):
        self.log = CommitLog(spark, f"{root}/output")
        self.kept = kept
        self.emit = emit
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.checkpoint = f"{root}/checkpoint"

    def _batch(self, updates: DataFrame, batch_id: int) -> None:
        fresh = updates.filter(F.col("_first_batch") == F.col("_last_batch")).drop("_first_batch", "_last_batch")
        self.log.write(f"{batch_id:012d}", self.emit(fresh), self.partition_by)

    def run(self, stream: DataFrame, available_now: bool = True):
        updates = first_delivery_updates(stream, self.kept)
        return _run(updates.writeStream.outputMode("update").foreachBatch(self._batch), self.checkpoint,
                    available_now)

    def result(self) -> DataFrame:
        return self.log.read(self.schema)


DEDUP_SCHEMA = ("request_id bigint, client string, sentence_1 string, sentence_2 string, event_time timestamp, "
                "first_arrived_at timestamp, last_arrived_at timestamp, deliveries int")


def dedup_requests(spark: SparkSession, stream: DataFrame, root: str, available_now: bool = True) -> DataFrame:
    """One row per request over the whole stream: first delivery, arrival span, deliveries.

    Each micro-batch writes its per-request partial (first delivery, first
    and last arrival, delivery count); partials are merged per request when
    read, so retries in later batches still count and nothing is emitted
    twice.
    """
    log = CommitLog(spark, f"{root}/output")

    def batch(df: DataFrame, batch_id: int) -> None:
        log.write(f"{batch_id:012d}", first_deliveries(df))

    _run(stream.writeStream.foreachBatch(batch), f"{root}/checkpoint", available_now)
    parts = log.read(DEDUP_SCHEMA)
    first = F.min_by(F.struct("client", "sentence_1", "sentence_2", "event_time"), F.col("first_arrived_at"))
    return (parts.groupBy("request_id").agg(
                first.alias("_f"), F.min("first_arrived_at").alias("first_arrived_at"),
                F.max("last_arrived_at").alias("last_arrived_at"),
                F.sum("deliveries").cast("int").alias("deliveries"))
            .select("request_id", "_f.client", "_f.sentence_1", "_f.sentence_2", "_f.event_time",
                    "first_arrived_at", "last_arrived_at", "deliveries"))


SCORED_SCHEMA = ("request_id bigint, client string, event_time timestamp, arrived_at timestamp, "
                 "score double, target double, kind string")


def score_request_stream(spark: SparkSession, stream: DataFrame, root: str,
                         available_now: bool = True) -> tuple[DataFrame, DataFrame]:
    """Score each request once; requests with a NULL sentence go to quarantine.

    Returns (scores, quarantine) as read from the committed output.
    """
    def emit(first: DataFrame) -> DataFrame:
        return first.select("request_id", "client", "event_time", F.col("first_arrived_at").alias("arrived_at"),
                            "score", "target", "kind")

    valid = is_valid_request()
    scored = score_requests(stream).select(
        "request_id", "client", "event_time", "arrived_at", F.when(valid, F.col("score")).alias("score"),
        F.when(valid, F.col("target")).alias("target"), F.when(valid, "scored").otherwise("quarantine").alias("kind"))
    job = FirstDeliveryJob(spark, root, ["client", "event_time", "score", "target", "kind"], emit, SCORED_SCHEMA,
                           partition_by=("kind",))
    job.run(scored, available_now)
    out = job.result()
    cols = ["request_id", "client", "event_time", "arrived_at", "score", "target"]
    return (out.filter(F.col("kind") == "scored").select(*cols),
            out.filter(F.col("kind") == "quarantine").select("request_id", "client", "event_time", "arrived_at"))


LATE_SCHEMA = ("request_id bigint, client string, event_time timestamp, arrived_at timestamp, "
               "delay_seconds double, kind string")


def late_request_stream(spark: SparkSession, stream: DataFrame, root: str, late_after: float = LATE_AFTER_SECONDS,
                        available_now: bool = True) -> DataFrame:
    """Side table of first deliveries that arrived late (delay > late_after) or early (delay < 0)."""
    def emit(first: DataFrame) -> DataFrame:
        d = delay_seconds("first_arrived_at")
        kind = F.when(d > late_after, F.lit("late")).when(d < 0, F.lit("early"))
        return (first.select("request_id", "client", "event_time", F.col("first_arrived_at").alias("arrived_at"),
                             d.alias("delay_seconds"), kind.alias("kind"))
                .filter(F.col("kind").isNotNull()))

    job = FirstDeliveryJob(spark, root, ["client", "event_time"], emit, LATE_SCHEMA)
    job.run(stream, available_now)
    return job.result().select("request_id", "client", "event_time", "arrived_at", "delay_seconds", "kind")


# ---------------------------------------------------------------- event-time windows

def windowed_requests(spark: SparkSession, stream: DataFrame, root: str, duration: str, measure: Column,
                      measure_type: str, available_now: bool = True, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """``client, window_start, window_end, measure``: one row per on-time request, with its event-time window.

    A request is on time when a delivery came at most ``late_after`` seconds after its event time.
    Micro-batches only filter and write small rows without text; retries are removed when the
    rows are read. After a bounded run all windows are there. While a stream goes on, only those
    whose allowance has passed by the latest arrival are; arrivals are the service's own
    clock, which no client can set ahead.
    """
    log = CommitLog(spark, f"{root}/on_time")
    on_time = stream.filter(delay_seconds() <= late_after).select(
        "request_id", "client", "event_time", "arrived_at", measure.alias("measure"))

    def batch(df: DataFrame, batch_id: int) -> None:
        log.write(f"{batch_id:012d}", df)

    _run(on_time.writeStream.foreachBatch(batch), f"{root}/checkpoint", available_now)
    rows = log.read(f"request_id bigint, client string, event_time timestamp, arrived_at timestamp, measure {measure_type}")
    found = (rows.groupBy("request_id").agg(F.min_by(F.struct("client", "event_time", "measure"), "arrived_at").alias("f"))
             .select("f.client", F.window("f.event_time", duration).alias("w"), "f.measure")
             .select("client", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "measure"))
    if available_now:
        return found
    latest = rows.agg(F.max(F.unix_micros("arrived_at"))).first()[0] or 0
    return found.filter(F.unix_micros("window_end") <= latest - late_after * 1_000_000)


def request_volume(spark: SparkSession, stream: DataFrame, root: str, available_now: bool = True) -> DataFrame:
    """On-time requests and invalid requests per client in 10-minute event-time windows."""
    rows = windowed_requests(spark, stream, root, "10 minutes", is_valid_request(), "boolean", available_now)
    return rows.groupBy("client", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("measure")).alias("invalid"))


def client_score_stats(spark: SparkSession, stream: DataFrame, root: str, available_now: bool = True) -> DataFrame:
    """Hourly count and lexical score statistics per client over on-time valid requests."""
    score = F.when(is_valid_request(), lexical_score("sentence_1", "sentence_2"))
    rows = windowed_requests(spark, stream, root, "1 hour", score, "double", available_now)
    return rows.filter(F.col("measure").isNotNull()).groupBy("client", "window_start").agg(
        F.count(F.lit(1)).alias("requests"), F.avg("measure").alias("mean_score"), F.max("measure").alias("max_score"),
        F.avg((F.col("measure") >= 2.5).cast("int")).alias("share_high"))
