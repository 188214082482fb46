"""Folds, bootstrap, calibration and rounding against brute force."""

import re
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest

from pairscore.functions.stats import round_exact_tenths
from pairscore.plans import cross_validation, model_checks, submissions
from pairscore.plans.common import scored_dev
from pairscore.plans.evaluation import common_dev_scores
from tests.conftest import data_dir


def test_groups_are_dealt_evenly():
    for sizes in ([(1, 7)], [(9, 1), (1, 3)], [(5, 3), (4, 4), (2, 11), (1, 1)]):
        filled = [0] * 5
        for size, extra in cross_validation.deal_groups(sizes):
            for f in range(5):
                filled[f] += size * (dict(sizes)[size] // 5 + (f in extra))
        assert sum(filled) == sum(s * n for s, n in sizes)
        assert max(filled) - min(filled) <= max(s for s, _ in sizes)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_folds_share_no_sentence(spark, folder):
    rows = cross_validation.leak_free_folds(spark, data_dir(folder)).collect()
    norm = lambda s: " ".join(p for p in re.split("[ \t\r\n]+", unicodedata.normalize("NFC", s)) if p)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in rows:
        a, b = find(norm(r.sentence_1)), find(norm(r.sentence_2))
        parent[max(a, b, key=str.encode)] = min(a, b, key=str.encode)
    size, folds = Counter(find(norm(r.sentence_1)) for r in rows), defaultdict(set)
    for r in rows:
        root = find(norm(r.sentence_1))
        assert (r.group_sentence, r.group_rows) == (root, size[root])
        folds[root].add(r.fold)
    assert all(len(f) == 1 for f in folds.values())
    filled = Counter(r.fold for r in rows)
    assert max(filled.values()) - min(filled.values()) <= max(size.values())


def test_draws_of_all_blocks_add_up():
    rows, block = 10_300, 1024
    counts = sum(model_checks.draws_in_block(first, rows, 50, 1, block) for first in range(0, rows, block))
    assert (counts == rows).all()
    last = model_checks.draws_in_block(10_240, rows, 4000, 1, block)
    assert abs(last.mean() - 60) < 1


def test_lead_matches_plain_bootstrap(spark):
    d = data_dir("sf0.01")
    got = {(r.model_a, r.model_b): r for r in model_checks.model_lead_significance(spark, d).collect()}
    wide = common_dev_scores(spark, d).toPandas().pivot(index=["id", "label"], columns="model", values="prediction").reset_index()
    rng, label = np.random.default_rng(7), wide["label"].to_numpy()
    draws = [rng.integers(0, len(wide), len(wide)) for _ in range(2000)]
    for (a, b), r in list(got.items())[:4]:
        x, y = wide[a].to_numpy(), wide[b].to_numpy()
        gaps = np.array([np.corrcoef(x[i], label[i])[0, 1] - np.corrcoef(y[i], label[i])[0, 1] for i in draws])
        low, high = np.quantile(gaps, [0.025, 0.975])
        assert r.rows == len(wide) and abs(r.p_ahead - (gaps > 0).mean()) < 0.05
        assert max(abs(r.lower - low), abs(r.upper - high)) < 0.15 * (high - low)


def test_calibration_is_the_best_rising_curve(spark):
    d = data_dir("odd")
    dev = scored_dev(spark, d).toPandas()
    got = model_checks.calibrate_test_scores(spark, d).toPandas()
    assert len(got) > 0
    for model, part in got.groupby("model"):
        means = dev[dev.model == model].groupby("prediction")["label"].agg(["sum", "count"]).sort_index()
        pools = []
        for x, (s, n) in zip(means.index, means.to_numpy()):
            pools.append([s, n, [x]])
            while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
                s2, n2, xs = pools.pop()
                pools[-1] = [pools[-1][0] + s2, pools[-1][1] + n2, pools[-1][2] + xs]
        curve = np.concatenate([[s / n] * len(xs) for s, n, xs in pools])
        assert np.allclose(part["calibrated"], np.interp(part["prediction"], means.index, curve), atol=1e-9)


def test_exact_rounding(spark):
    values = [0.35, 0.25, 0.75, 2.25000012, 1.15, 4.95, -0.25, -0.35, -0.04, 0.0, 3.0, 0.3, 0.15, 2.65, 4.449999999999999]
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v double")
    for v, t in df.select("v", round_exact_tenths("v")).collect():
        assert t == (None if v is None else float(Decimal(v).quantize(Decimal("0.1"), ROUND_HALF_EVEN))), v


def test_best_ensemble_fills_every_line(spark):
    d = data_dir("odd")
    rows = submissions.best_ensemble_submission(spark, d).collect()
    assert len(rows) == spark.read.parquet(f"{d}/submission_template.parquet").count()
    for r in rows:
        assert (r.prediction is None) == (r.models == 0) and r.target is not None
        if r.models:
            assert r.target == abs(float(Decimal(r.prediction).quantize(Decimal("0.1"), ROUND_HALF_EVEN))) * (-1 if r.target < 0 else 1)
