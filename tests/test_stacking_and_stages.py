"""Stacked weights, the training table and the pipeline stages against plain Python versions."""

import itertools
import statistics
import unicodedata

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline, PipelineModel

from pairscore.ml.stacking import best_mean, fit_weights
from pairscore.ml.stages import AbsoluteErrorRegression, PairFeatures
from pairscore.plans import data_quality, submissions, training_jobs
from pairscore.plans.common import evaluable_dev, split_examples
from pairscore.plans.evaluation import common_dev_scores
from pairscore.session import work_path
from tests.conftest import data_dir


def brute_weights(x, y):
    """The best weights over every choice of models that count."""
    best = None
    for r in range(1, x.shape[1] + 1):
        for chosen in map(list, itertools.combinations(range(x.shape[1]), r)):
            # With the last weight as what the others leave, this is ordinary least squares.
            last = x[:, chosen[-1]]
            part = np.linalg.lstsq(x[:, chosen[:-1]] - last[:, None], y - last, rcond=None)[0] if r > 1 else np.zeros(0)
            w = np.zeros(x.shape[1])
            w[chosen] = [*part, 1 - part.sum()]
            error = ((x @ w - y) ** 2).mean()
            if w.min() >= -1e-12 and (best is None or error < best[0] - 1e-12):
                best = error, w
    return best


def test_weights_equal_those_of_a_search(spark):
    rng = np.random.default_rng(5)
    for seed in range(8):
        y = rng.uniform(0, 5, 60)
        x = y[:, None] * rng.uniform(0.5, 1.2, 5) + rng.normal(size=(60, 5)) * rng.uniform(0.1, 2, 5) + rng.normal(size=5)
        error, w = brute_weights(x, y)
        assert np.allclose(best_mean(x.T @ x / 60, x.T @ y / 60), w, atol=1e-6)
    table = spark.createDataFrame([(*map(float, row), float(t)) for row, t in zip(x, y)], "a double, b double, c double, d double, e double, y double")
    found, squared = fit_weights(table, list("abcde"), "y")
    assert np.allclose(found, w, atol=1e-6) and abs(squared - error) < 1e-6
    assert fit_weights(table.limit(0), ["a", "b"], "y")[0].tolist() == [0.5, 0.5]
    twice = fit_weights(table.selectExpr("a", "a AS b", "y"), ["a", "b"], "y")[0]
    assert np.allclose(twice, 0.5, atol=1e-4)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stacked_submission(spark, sf):
    folder = data_dir(sf)
    found = submissions.stacked_submission(spark, folder).collect()
    lines = pq.read_table(f"{folder}/submission_template.parquet", columns=["line_no", "id"]).to_pylist()
    assert sorted((r["line_no"], r["id"]) for r in found) == sorted((r["line_no"], r["id"]) for r in lines)
    dev = common_dev_scores(spark, folder).toPandas().pivot(index=["id", "label"], columns="model", values="prediction")
    models, (_, w) = list(dev.columns), brute_weights(dev.to_numpy(), dev.reset_index()["label"].to_numpy())
    scores = submissions.current_test_scores(spark, folder).toPandas().pivot(index="id", columns="model", values="prediction").reindex(columns=models)
    for r in found:
        mine = scores.loc[r["id"]].to_numpy(float) if r["id"] in scores.index else np.full(len(w), np.nan)
        use = ~np.isnan(mine) & (w > 1e-6)
        if use.any():
            assert abs(r["prediction"] - (mine[use] * w[use]).sum() / w[use].sum()) < 1e-4 and r["target"] == round(r["prediction"], 1)
        else:
            assert r["prediction"] is None and r["target"] is not None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_training_set(spark, sf):
    def key(r):
        texts = [unicodedata.normalize("NFC", r[c]).translate({9: " ", 10: " ", 13: " "}) for c in ("sentence_1", "sentence_2")]
        return tuple(sorted((" ".join(w for w in t.split(" ") if w) for t in texts), key=str.encode))
    folder = data_dir(sf)
    rows = {n: pq.read_table(f"{folder}/{n}_pairs.parquet").to_pylist() for n in ("train", "dev", "test")}
    whole = {n: [r for r in t if r["sentence_1"] is not None and r["sentence_2"] is not None] for n, t in rows.items()}
    held = {key(r) for n in ("dev", "test") for r in whole[n]}
    groups = {}
    for r in {tuple(r.items()) for r in whole["train"] if r["label"] is not None and 0 <= r["label"] <= 5}:
        groups.setdefault(key(dict(r)), []).append(dict(r))
    expected = [(min((r["id"] for r in g), key=str.encode), *k, statistics.median(r["label"] for r in g), len(g))
                for k, g in groups.items() if k not in held]
    found = data_quality.build_training_set(spark, folder).collect()
    assert sorted((r[0], r[1], r[2], round(r[3], 9), r[4]) for r in found) == sorted((*e[:3], round(e[3], 9), e[4]) for e in expected)


def test_a_saved_pipeline_scores_like_the_job(spark):
    folder = data_dir("sf0.001")
    pipeline = Pipeline(stages=[PairFeatures(outputCol="x"), AbsoluteErrorRegression(featuresCol="x", predictionCol="score")])
    path = work_path(spark, "pipeline", unique=True)
    pipeline.save(f"{path}/pipeline")
    fitted = Pipeline.load(f"{path}/pipeline").fit(split_examples(spark, folder, "train"))
    fitted.save(f"{path}/model")
    dev = evaluable_dev(spark, folder)
    scores = {r["id"]: r["score"] for r in fitted.transform(dev).collect()}
    assert scores == {r["id"]: r["score"] for r in PipelineModel.load(f"{path}/model").transform(dev).collect()}
    model, _ = training_jobs.fit_linear(spark, folder)
    assert scores == pytest.approx({r["id"]: r["prediction"] for r in model.transform(dev).collect()}, abs=1e-6)
