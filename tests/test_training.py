"""Training equals a NumPy AdamW loop, saved models score identically after
reload, and the trained model beats the median-label baseline on dev."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairscore.ml.model import LEXICAL, IncompleteModelError, PairRegressor, feature_columns
from pairscore.ml.small_batches import train_small_batches
from pairscore.ml.training import AdamW, fit_full_batch
from pairscore.plans import training_jobs
from pairscore.plans.common import evaluable_dev, split_examples
from pairscore.session import work_path
from tests.conftest import data_dir


def numpy_adamw(x, y, steps, lr=0.1, b1=0.9, b2=0.999, eps=1e-8, wd=0.01):
    w = np.zeros(x.shape[1]); m = np.zeros_like(w); v = np.zeros_like(w); hist = []
    for t in range(1, steps + 1):
        g = (np.sign(x @ w - y)[:, None] * x).mean(axis=0)
        w = w * (1 - lr * wd)
        m = b1 * m + (1 - b1) * g
        v = b2 * v + (1 - b2) * g * g
        w = w - lr * (m / (1 - b1 ** t)) / (np.sqrt(v / (1 - b2 ** t)) + eps)
        hist.append((np.abs(x @ w - y).mean(), w.copy()))
    return hist


def test_full_batch_fit_matches_numpy(spark):
    ex = split_examples(spark, data_dir("sf0.001"), "train", keep_source=False)
    feats = feature_columns(ex, LEXICAL).select("label", "_x").persist()
    pdf = feats.toPandas()
    x, y = np.array(pdf["_x"].tolist()), pdf["label"].to_numpy()
    w, hist = fit_full_batch(feats, len(LEXICAL), 40, AdamW(lr=0.1))
    ref = numpy_adamw(x, y, 40)
    for h, (l1, wr) in zip(hist, ref):
        assert abs(h["l1"] - l1) < 1e-6
        assert np.allclose(h["weights"], wr, atol=1e-6)


@pytest.mark.parametrize("stretch", [1 << 20, 200])
def test_small_batches_match_numpy(spark, stretch):
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(1003, 3)), rng.normal(size=1003)
    rows = spark.createDataFrame([(i, i // 16, float(b), a.tolist()) for i, (a, b) in enumerate(zip(x, y))],
                                 "row_idx long, batch_id long, label double, _x array<double>").repartition(5)
    found = train_small_batches(rows, [0.1, 0.2, 0.3], AdamW(lr=0.01), 16, stretch).orderBy("step").collect()
    w, m, v = np.array([0.1, 0.2, 0.3]), np.zeros(3), np.zeros(3)
    assert len(found) == 63
    for t, r in enumerate(found, 1):
        a, b = x[16 * t - 16:16 * t], y[16 * t - 16:16 * t]
        g = (np.sign(a @ w - b)[:, None] * a).mean(axis=0)
        assert (r["step"], r["rows"]) == (t, len(b)) and abs(r["train_loss"] - np.abs(a @ w - b).mean()) < 1e-12
        w, m, v = w * (1 - 0.01 * 0.01), 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - 0.01 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
        assert np.allclose(r["weights"], w, atol=1e-12)
    assert train_small_batches(rows.limit(0), [0.0], AdamW(), 16).count() == 0


def test_fine_tuning_visits_the_examples_in_their_order(spark):
    d = data_dir("sf0.01")
    ex = split_examples(spark, d, "train", keep_source=False)
    rows = feature_columns(ex, LEXICAL).toPandas()
    rows["order"] = [(hashlib.md5(f"42:1:{i}".encode()).hexdigest(), a.encode(), b.encode(), y) for i, a, b, y in
                     zip(rows["id"], rows["sentence_1"], rows["sentence_2"], rows["label"])]
    rows = rows.sort_values("order")
    x, y = np.array(rows["_x"].tolist()), rows["label"].to_numpy()
    found = training_jobs.fine_tune_regressor(spark, d).orderBy("step").collect()
    assert [r["rows"] for r in found] == [min(16, len(y) - i) for i in range(0, len(y), 16)]
    for i, r in enumerate(found[:-1]):
        w = np.array(r[3:])
        assert abs(found[i + 1]["train_loss"] - np.abs(x[16 * i + 16:16 * i + 32] @ w - y[16 * i + 16:16 * i + 32]).mean()) < 1e-9
    start = training_jobs.fit_regressor(spark, d).orderBy("step").collect()[-1]
    assert np.allclose(found[0][3:], start[2:], atol=2e-5)


def test_fit_regressor_rows(spark):
    rows = training_jobs.fit_regressor(spark, data_dir("sf0.001")).orderBy("step").collect()
    assert [r["step"] for r in rows] == list(range(1, 41))
    assert rows[-1]["l1"] < rows[0]["l1"]


def test_saved_model_scores_identically_in_a_new_session(spark):
    d = data_dir("sf0.001")
    model, _ = training_jobs.fit_linear(spark, d)
    path = work_path(spark, "test_model", unique=True)
    model.save(spark, path)
    loaded = PairRegressor.load(spark.newSession(), path)
    assert loaded.weights == model.weights and loaded.features == model.features
    dev = evaluable_dev(spark, d)
    a = {r["id"]: r["prediction"] for r in model.transform(dev).collect()}
    b = {r["id"]: r["prediction"] for r in training_jobs.model_persistence(spark, d).collect()}
    assert a.keys() == b.keys()
    c = {r["id"]: r["prediction"] for r in loaded.transform(dev).collect()}
    assert a == c


def test_incomplete_model_folder_is_rejected(spark):
    path = work_path(spark, "incomplete_model", unique=True)
    spark.createDataFrame([(0, "bias", 1.0)], "position int, feature string, weight double") \
        .write.parquet(f"{path}/weights")
    with pytest.raises(IncompleteModelError):
        PairRegressor.load(spark, path)
    with pytest.raises(IncompleteModelError):
        PairRegressor.load(spark, work_path(spark, "no_such_model", unique=True))


def test_trained_model_beats_median_baseline(spark):
    d = data_dir("sf0.01")
    rows = training_jobs.train_similarity_model(spark, d).orderBy("epoch").collect()
    train = split_examples(spark, d, "train", keep_source=False)
    med = train.select(F.percentile("label", 0.5)).first()[0]
    labels = [r["label"] for r in evaluable_dev(spark, d).collect()]
    lower_median = sorted(train.select("label").toPandas()["label"])[(train.count() - 1) // 2]
    baseline = np.mean([abs(y - lower_median) for y in labels])
    assert rows[-1]["val_loss"] <= 0.9 * baseline
    assert rows[-1]["val_pearson"] >= 0.5
    assert med is not None


def test_encoder_scores_every_test_pair(spark):
    d = data_dir("sf0.001")
    rows = training_jobs.score_with_encoder(spark, d).collect()
    n = spark.read.parquet(f"{d}/test_pairs.parquet").count()
    assert len(rows) == n and all(r["prediction"] is not None and 0 <= r["prediction"] <= 5 for r in rows)
