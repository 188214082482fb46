"""Global ordinals, batches and epoch shuffles: exact positions, on any partitioning."""

import pytest
from pyspark.sql import functions as F

from pairscore.operators.batching import assign_batches, epoch_batches, shuffle_epochs, write_batch_layout
from pairscore.operators.ordinals import with_ordinals
from pairscore.plans import training_jobs
from tests.conftest import data_dir


def test_seventeen_rows_give_batches_of_sixteen_and_one(spark):
    df = spark.createDataFrame([(f"id{i:02d}",) for i in range(17)], "id string")
    rows = assign_batches(df, ["id"], 16).orderBy("row_idx").collect()
    assert [r["row_idx"] for r in rows] == list(range(17))
    assert [r["batch_id"] for r in rows] == [0] * 16 + [1]
    assert [r["batch_rows"] for r in rows] == [16] * 16 + [1]


def test_ordinals_within_groups_with_a_hot_group(spark):
    # One group holds most rows, as a very busy key would.
    data = [("hot", i) for i in range(3000)] + [(f"g{i % 7}", i) for i in range(200)]
    df = spark.createDataFrame(data, "g string, v long")
    for parts in (1, 7, 23):
        got = with_ordinals(df.repartition(parts), ["v"], ["g"], count_col="n").collect()
        expected = {}
        for g in {g for g, _ in data}:
            vs = sorted(v for gg, v in data if gg == g)
            for i, v in enumerate(vs):
                expected[(g, v)] = (i, len(vs))
        assert {(r["g"], r["v"]): (r["row_idx"], r["n"]) for r in got} == expected


def test_shuffle_is_a_permutation_and_independent_of_partitioning(spark):
    df = spark.createDataFrame([(f"id{i}", "a", "b", float(i % 5)) for i in range(500)],
                               "id string, sentence_1 string, sentence_2 string, label double")
    one = shuffle_epochs(df.coalesce(1), 42, [1, 2]).collect()
    many = shuffle_epochs(df.repartition(9), 42, [1, 2]).collect()
    key = lambda r: (r["epoch"], r["row_idx"])
    assert sorted((key(r), r["id"]) for r in one) == sorted((key(r), r["id"]) for r in many)
    for e in (1, 2):
        rows = [r for r in one if r["epoch"] == e]
        assert sorted(r["row_idx"] for r in rows) == list(range(500))
        assert sorted(r["id"] for r in rows) == sorted(f"id{i}" for i in range(500))
    order = {e: [r["id"] for r in sorted((r for r in one if r["epoch"] == e), key=key)] for e in (1, 2)}
    assert order[1] != order[2]


def test_epoch_batch_plan_covers_every_example_once(spark):
    d = data_dir("sf0.01")
    plan = training_jobs.epoch_batch_plan(spark, d).collect()
    n = training_jobs.split_examples(spark, d, "train", keep_source=False).count()
    batches = -(-n // 16)
    for e in (1, 2, 3):
        rows = sorted((r["batch_id"], r["rows"]) for r in plan if r["epoch"] == e)
        assert [b for b, _ in rows] == list(range(batches))
        assert all(k == 16 for _, k in rows[:-1]) and rows[-1][1] == n - 16 * (batches - 1)


def test_epoch_batches_keep_each_row_once(spark):
    df = spark.createDataFrame([(f"r{i}",) for i in range(100)], "id string")
    out = epoch_batches(df, 7, [1, 2], 16, content=("id",)).collect()
    for e in (1, 2):
        ids = [r["id"] for r in out if r["epoch"] == e]
        assert sorted(ids) == sorted(f"r{i}" for i in range(100))


@pytest.mark.parametrize("batch_size", [7, 900, 5000])
def test_large_batches_hold_the_same_rows_without_sorting_them_all(spark, scratch, batch_size):
    # Every third row has copies, which may be parted by the end of a batch.
    df = spark.createDataFrame([(f"r{i - i % 3}" if i % 2 else f"r{i}",) for i in range(3000)], "id string").repartition(5)
    numbered = epoch_batches(df, 7, [1, 2], batch_size, content=("id",)).select("epoch", "batch_id", "id")
    large = epoch_batches(df, 7, [1, 2], batch_size, content=("id",), numbered=False).select("epoch", "batch_id", "id")
    assert sorted(map(tuple, large.collect())) == sorted(map(tuple, numbered.collect()))
    path = f"{scratch}/large_{batch_size}"
    write_batch_layout(large, path, large=True)
    assert sorted(map(tuple, spark.read.parquet(path).select("epoch", "batch_id", "id").collect())) == sorted(map(tuple, numbered.collect()))


def test_training_deals_no_epoch_anew(spark, monkeypatch):
    """Training with a few large batches neither sorts nor shuffles the copies of the examples that its epochs hold."""
    plans = []
    monkeypatch.setattr(training_jobs, "write_batch_layout", lambda rows, *more: (
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString()), write_batch_layout(rows, *more)))
    training_jobs.train_similarity_model(spark, data_dir("sf0.001"))
    whole, parted = plans[0].split("Window")[0], plans[0].count("Window")
    assert parted == 1 and "RepartitionByExpression" not in plans[0] and "Sort" not in whole
