"""Tables in the shapes that storage gives them, and sessions in other time zones."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from pairscore.functions.stats import round_tenths
from pairscore.plans import evaluation, streaming_jobs
from tests.conftest import data_dir

STREAMS = [streaming_jobs.stream_dedup_requests, streaming_jobs.stream_score_requests, streaming_jobs.stream_late_requests,
           streaming_jobs.stream_request_volume, streaming_jobs.stream_client_score_stats]


@pytest.fixture(scope="module")
def small(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/score_requests.parquet")


@pytest.fixture(scope="module")
def folder_of_parts(small, scratch):
    root = os.path.join(scratch, "parts")
    small.repartition(3).write.parquet(f"{root}/score_requests.parquet")
    return root


@pytest.mark.parametrize("job", STREAMS[:3])
def test_streams_read_a_folder_of_part_files(spark, folder_of_parts, job):
    assert job(spark, folder_of_parts).count() == job(spark, data_dir("sf0.001")).count() > 0


@pytest.mark.parametrize("job", STREAMS)
def test_streams_run_on_an_empty_table(spark, small, scratch, job):
    root = os.path.join(scratch, uuid.uuid4().hex)
    small.limit(0).write.parquet(f"{root}/score_requests.parquet")
    assert job(spark, root).count() == 0


def test_ensemble_rounds_doubles_and_lists_ids_without_all_scores(spark):
    assert spark.range(1).select(round_tenths(F.lit(2.25000012)), round_tenths(F.lit(2.25)), round_tenths(F.lit(-0.01))).first()[:] == (2.3, 2.2, 0.0)
    scores = spark.createDataFrame([("x", "a", 1.0), ("y", "a", 2.0), ("x", "b", 3.0)], "model string, id string, prediction double")
    ids = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    combined, missing = evaluation.ensemble_scores(scores, {"x": 1.0, "y": 1.0}, ids)
    assert [tuple(r) for r in combined.collect()] == [("a", 1.5, 1.5)]
    assert sorted((r[0], r[1]) for r in missing.collect()) == [("b", ["y"]), ("c", ["x", "y"])]
