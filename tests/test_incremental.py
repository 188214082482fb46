"""Idempotent merges, resumable daily scoring and restartable streams."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pairscore.operators.delivery import PairStore
from pairscore.operators.scores import current_scores
from pairscore.operators.score_table import ScoreTable
from pairscore.plans.sql import oracle_queries
from pairscore.session import work_path
from pairscore.streaming import requests as S
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir

SCORE_ROWS = [
    ("m", "a", 1.0, "2026-04-01 00:00:00"), ("m", "a", 2.0, "2026-04-03 00:00:00"),
    ("m", "a", 2.0, "2026-04-03 00:00:00"), ("m", "b", float("nan"), "2026-04-05 00:00:00"),
    ("m", "b", 3.0, "2026-04-02 00:00:00"), ("m", "c", None, "2026-04-02 00:00:00"),
    ("n", "a", 4.0, "2026-04-01 00:00:00"),
]


def _scores(spark, rows):
    return spark.createDataFrame(rows, "model string, id string, prediction float, scored_at string") \
        .withColumn("scored_at", F.to_timestamp("scored_at"))


def _as_set(df):
    return sorted(tuple(r) for r in df.select("model", "id", "prediction", "scored_at", "versions").collect())


@pytest.mark.parametrize("buckets", [1, 5])
def test_score_batches_in_any_order_and_repeated_give_one_table(spark, buckets):
    whole = _as_set(current_scores(_scores(spark, SCORE_ROWS)))
    assert {(r[0], r[1]): r[4] for r in whole} == {("m", "a"): 2, ("m", "b"): 1, ("n", "a"): 1}
    batches = [_scores(spark, rows) for rows in (SCORE_ROWS[:1], SCORE_ROWS[1:3], SCORE_ROWS[2:])]
    for order in ((0, 1, 2), (2, 1, 0, 1), (1, 2, 0, 0)):
        table = ScoreTable(spark, work_path(spark, "score_table", unique=True), buckets)
        new = [table.merge(batches[i]) for i in order]
        assert _as_set(table.current()) == whole and sum(new) == 4
        version, folders = table.manifest()
        assert version == sum(n > 0 for n in new)
        assert table.merge(batches[0]) == 0 and table.manifest() == (version, folders)


def test_a_batch_rewrites_only_its_buckets(spark):
    table = ScoreTable(spark, work_path(spark, "score_table", unique=True), 16)
    assert _as_set(table.current()) == [] and table.merge(_scores(spark, SCORE_ROWS[5:6])) == 0
    table.merge(_scores(spark, [("m", str(i), 1.0, "2026-04-01 00:00:00") for i in range(100)]))
    before = table.manifest()[1]
    table.merge(_scores(spark, [("m", "7", 2.0, "2026-03-01 00:00:00")]))
    after = table.manifest()[1]
    assert before.keys() == after.keys() and sum(before[b] != after[b] for b in before) == 1
    row = table.current().where("id = '7'").first()
    assert (row["prediction"], row["versions"]) == (1.0, 2)


def test_pair_store_appends_each_row_once(spark):
    rows = [("a", "s", "x", "y", 1.0), ("b", "s", "x", "z", 2.0), ("c", "s", None, "z", 2.0),
            ("d", "s", "p", "q", 9.0), ("a", "s", "x", "y", 1.0)]
    df = spark.createDataFrame(rows, "id string, source string, sentence_1 string, sentence_2 string, label double")
    store = PairStore(spark, work_path(spark, "store", unique=True))
    store.append(df.limit(3), 1)
    store.append(df, 2)
    store.append(df, 2)
    clean = sorted((r["id"], r["first_batch"]) for r in store.clean().collect())
    assert clean == [("a", 1), ("b", 1)]
    assert sorted((r["id"], r["reason"]) for r in store.quarantine().collect()) == \
        [("c", "null_sentence"), ("d", "label_out_of_range")]


def _expected(name, d):
    return rows_of_duck(duck(d), oracle_queries()[name])


def _split_source(spark, d, parts):
    """Copy score_requests into a fresh folder as several files, in arrival order."""
    table = pq.read_table(f"{d}/score_requests.parquet")
    n = table.num_rows
    src = work_path(spark, "stream_source", unique=True)
    os.makedirs(src)
    cuts = [n * i // parts for i in range(parts + 1)]
    files = []
    for i in range(parts):
        path = os.path.join(src, f"requests-{i:03d}.parquet")
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path + ".tmp")
        files.append(path)
    return src, files


def test_score_stream_restarts_without_loss_or_duplicates(spark):
    d = data_dir("sf0.01")
    src, files = _split_source(spark, d, 3)
    os.rename(files[0] + ".tmp", files[0])
    root = work_path(spark, "stream_restart", unique=True)
    first, _ = S.score_request_stream(spark, S.request_stream(spark, src, 1), root)
    assert first.count() > 0
    for f in files[1:]:
        os.rename(f + ".tmp", f)
    scores, quarantine = S.score_request_stream(spark, S.request_stream(spark, src, 1), root)
    cols, expected = _expected("stream_score_requests", d)
    assert_same_rows(rows_of_spark(scores, cols), expected, "restarted stream")
    assert scores.count() == scores.select("request_id").distinct().count()


def test_dedup_stream_over_several_batches(spark):
    d = data_dir("sf0.01")
    src, files = _split_source(spark, d, 4)
    for f in files:
        os.rename(f + ".tmp", f)
    root = work_path(spark, "stream_dedup_test", unique=True)
    out = S.dedup_requests(spark, S.request_stream(spark, src, 1), root)
    cols, expected = _expected("stream_dedup_requests", d)
    assert_same_rows(rows_of_spark(out, cols), expected, "dedup over batches")


def test_window_stream_over_several_batches(spark):
    d = data_dir("sf0.01")
    src, files = _split_source(spark, d, 4)
    for f in files:
        os.rename(f + ".tmp", f)
    root = work_path(spark, "stream_volume_test", unique=True)
    out = S.request_volume(spark, S.request_stream(spark, src, 1), root)
    cols, expected = _expected("stream_request_volume", d)
    assert_same_rows(rows_of_spark(out, cols), expected, "windows over batches")


def test_windows_keep_requests_around_one_dated_far_ahead(spark, scratch):
    """Made-up requests: one is dated a year ahead, an older file comes last, and one run stops in between."""
    source = os.path.join(scratch, "dated-ahead")
    at = "2026-05-0{} 10:0{}:00".format
    deliveries = [[(1, at(1, 1), at(1, 2)), (2, "2027-05-01 10:00:00", at(1, 3))],
                  [(3, at(3, 1), at(3, 1)), (1, at(1, 1), at(3, 2)), (4, at(1, 1), at(3, 3))],
                  [(5, at(2, 1), at(2, 2)), (5, at(2, 1), at(2, 4)), (6, at(1, 5), at(1, 6))]]
    root = work_path(spark, "dated_ahead", unique=True)
    for rows in deliveries:
        (spark.createDataFrame(rows, "request_id long, event_time string, arrived_at string").coalesce(1)
         .selectExpr("request_id", "'c' AS client", "'a b' AS sentence_1", "IF(request_id = 6, NULL, 'a') AS sentence_2",
                     "timestamp(event_time) AS event_time", "timestamp(arrived_at) AS arrived_at")
         .write.mode("append").parquet(source))
        found = S.request_volume(spark, S.request_stream(spark, source), root)
    counts = {str(r["window_start"]): (r["requests"], r["invalid"]) for r in found.collect()}
    assert counts == {"2026-05-01 10:00:00": (2, 1), "2026-05-02 10:00:00": (1, 0), "2026-05-03 10:00:00": (1, 0),
                      "2027-05-01 10:00:00": (1, 0)}


def test_stream_state_holds_no_text(spark, scratch):
    stream = S.request_stream(spark, os.path.join(scratch, "dated-ahead"))
    root = work_path(spark, "state_without_text", unique=True)
    scores, quarantine = S.score_request_stream(spark, stream, root)
    assert (scores.count(), quarantine.count()) == (5, 1)
    state = spark.read.format("statestore").load(f"{root}/checkpoint")
    assert state.count() == 6
    assert "sentence" not in state.schema.simpleString()
