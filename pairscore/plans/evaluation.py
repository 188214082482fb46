"""Jobs that measure model scores against labels and against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairscore.functions.lexical import FEATURE_NAMES, lexical_features, lexical_score
from pairscore.functions.stats import pearson as pearson_agg
from pairscore.functions.stats import round_float_tenths, round_tenths
from pairscore.operators import metrics as M
from pairscore.operators.ordinals import with_ordinals
from pairscore.operators.score_table import ScoreTable
from pairscore.operators.scores import accepted_scores, current_scores
from pairscore.plans.common import (current_model_scores, current_test_scores, evaluable_dev,
                                    labelled_examples, model_names, raw_split, scored_dev, test_ids)
from pairscore.session import work_path
from pairscore.sources.tables import read_table

def label_band():
    """'low' below 1.5, 'mid' below 3.5, else 'high'."""
    return (F.when(F.col("label") < 1.5, F.lit("low"))
            .when(F.col("label") < 3.5, F.lit("mid"))
            .otherwise(F.lit("high")))


def upsert_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score rows merged into a new current-score table: latest accepted score per (model, id) with its version count."""
    table = ScoreTable(spark, work_path(spark, "model_scores", unique=True))
    table.merge(read_table(spark, data_dir, "model_scores"))
    return table.current()


def round_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current test scores rounded to one decimal, ties to even, never clipped."""
    cur = current_test_scores(spark, data_dir)
    return cur.select("model", "id", round_float_tenths("prediction").alias("target"))


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed lexical scores (5 × word Jaccard) of evaluable dev rows and all test pairs."""
    dev = evaluable_dev(spark, data_dir).select(F.lit("dev").alias("split"), "id", "sentence_1", "sentence_2")
    test = read_table(spark, data_dir, "test_pairs").select(
        F.lit("test").alias("split"), "id", "sentence_1", "sentence_2")
    both = dev.unionByName(test)
    return both.select("split", "id", lexical_score("sentence_1", "sentence_2").alias("prediction"))


def _per_model(spark: SparkSession, data_dir: str, metrics: DataFrame, fill: dict) -> DataFrame:
    """Every model of model_scores, with its metrics or the fill values."""
    return model_names(spark, data_dir).join(metrics, "model", "left").fillna(fill)


def l1_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of each model's current scores on evaluable dev rows."""
    m = scored_dev(spark, data_dir).groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("l1"))
    return _per_model(spark, data_dir, m, {"rows": 0}).select("model", "rows", "l1")


def pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-dev Pearson correlation of each model's unrounded current scores."""
    m = scored_dev(spark, data_dir).groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"), pearson_agg("prediction", "label").alias("pearson"))
    return _per_model(spark, data_dir, m, {"rows": 0}).select("model", "rows", "pearson")


def pearson_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-dev Pearson with a 95% Fisher-z interval."""
    p = pearson(spark, data_dir)
    lower, upper = M.fisher_interval(F.col("pearson"), F.col("rows"))
    return p.select("model", "rows", "pearson", lower.alias("lower"), upper.alias("upper"))


def batch_metric_log(spark: SparkSession, data_dir: str, batch_size: int = 16) -> DataFrame:
    """Per-model, per-batch validation loss and Pearson, batches of 16 in id order."""
    b = M.batch_metrics(scored_dev(spark, data_dir), ["model"], ["id"], batch_size)
    return b.select("model", "batch_id", "rows", "val_loss", "val_pearson")


def evaluate(spark: SparkSession, data_dir: str, batch_size: int = 16) -> DataFrame:
    """Batch-weighted validation loss and Pearson per model, as the training loop logs them,
    with the whole-set Pearson beside them."""
    scored = scored_dev(spark, data_dir)
    batches = M.batch_metrics(scored, ["model"], ["id"], batch_size)
    red = M.reduce_batches(batches, ["model"])
    whole = scored.groupBy("model").agg(pearson_agg("prediction", "label").alias("pearson"))
    return red.join(whole, "model").select(
        "model", "batches", "val_loss", "val_pearson", "undefined_batches", "pearson")


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model on a public half (even positions in id order) and a private half (odd)."""
    scored = with_ordinals(scored_dev(spark, data_dir), ["id"], ["model"])
    half = F.when(F.col("row_idx") % 2 == 0, F.lit("public")).otherwise(F.lit("private"))
    return M.group_metrics(scored.withColumn("half", half), ["model", "half"]).select(
        "model", "half", "rows", "pearson", "l1")


def common_dev_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored dev rows of the ids that every model has scored."""
    n_models = model_names(spark, data_dir).select(F.count(F.lit(1))).scalar()
    # An id holds at most one current score per model, so this window's groups
    # are bounded by the number of models; scored rows are computed once.
    models_per_id = F.count(F.lit(1)).over(Window.partitionBy("id"))
    return (scored_dev(spark, data_dir).withColumn("_k", models_per_id)
            .filter(F.col("_k") == n_models).drop("_k"))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """All models ranked by Pearson on the dev rows that every model has scored."""
    m = M.group_metrics(common_dev_scores(spark, data_dir), ["model"])
    m = _per_model(spark, data_dir, m, {"rows": 0})
    return M.rank_by(m, "pearson", descending=True).select("model", "rows", "l1", "pearson", "rank")


def error_analysis_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's dev error by source and label band (low < 1.5 ≤ mid < 3.5 ≤ high)."""
    scored = scored_dev(spark, data_dir, keep_source=True).withColumn("band", label_band())
    bias = F.avg(F.col("prediction") - F.col("label")).alias("bias")
    return M.group_metrics(scored, ["model", "source", "band"], extra=[bias]).select(
        "model", "source", "band", "rows", "l1", "bias", "pearson")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean prediction against mean label in whole-point label bins (5.0 in bin 4)."""
    scored = scored_dev(spark, data_dir)
    b = F.least(F.floor("label"), F.lit(4)).cast("int")
    return (scored.groupBy("model", b.alias("bin")).agg(
                F.count(F.lit(1)).alias("rows"),
                F.avg("label").alias("mean_label"),
                F.avg("prediction").alias("mean_prediction"))
            .withColumn("gap", F.col("mean_prediction") - F.col("mean_label")))


def worst_predictions(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k dev pairs with the largest absolute error per model.

    ``row_number() <= k`` over a per-model window is planned with a
    map-side group limit, so each task ships at most k rows per model.
    """
    scored = scored_dev(spark, data_dir, keep_text=True).withColumn(
        "abs_error", F.abs(F.col("prediction") - F.col("label")))
    w = Window.partitionBy("model").orderBy(F.col("abs_error").desc(), F.col("id").asc())
    return (scored.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("model", "rank", "id", "sentence_1", "sentence_2", "label", "prediction", "abs_error"))


def model_agreement_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and mean absolute difference between every two models on shared ids.

    The self-join is on id, and an id has at most one current score per
    model, so it yields at most (models²) rows per id, not all row pairs.
    """
    cur = current_model_scores(spark, data_dir).select(
        "model", "id", F.col("prediction").cast("double").alias("p"))
    a, b = cur.alias("a"), cur.alias("b")
    j = a.join(b, (F.col("a.id") == F.col("b.id")) & (F.col("a.model") != F.col("b.model")))
    return j.groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")).agg(
        F.count(F.lit(1)).alias("rows"),
        pearson_agg(F.col("a.p"), F.col("b.p")).alias("pearson"),
        F.avg(F.abs(F.col("a.p") - F.col("b.p"))).alias("mean_abs_diff"))


def suspect_labels(spark: SparkSession, data_dir: str, min_models: int = 3, gap: float = 2.0) -> DataFrame:
    """Dev examples whose label is at least 2 away from the mean of ≥ 3 models' scores."""
    scored = scored_dev(spark, data_dir)
    c = scored.groupBy("id", "label").agg(
        F.avg("prediction").alias("consensus"), F.count(F.lit(1)).cast("int").alias("models"))
    return (c.filter((F.col("models") >= min_models) & (F.abs(F.col("consensus") - F.col("label")) >= gap))
            .select("id", "label", "consensus", "models", (F.col("consensus") - F.col("label")).alias("gap")))


def model_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev and test ids a model has no current score for, and score rows for unknown ids.

    Each id carries the set of models with a current score; the missing
    models are the difference from the list of model names (a short list,
    one entry per model, fetched once), so no models × ids product is built.
    """
    raw = read_table(spark, data_dir, "model_scores")
    ids = (read_table(spark, data_dir, "dev_pairs").select(F.lit("dev").alias("split"), "id")
           .unionByName(read_table(spark, data_dir, "test_pairs").select(F.lit("test").alias("split"), "id"))
           .distinct())
    models = sorted(r["model"] for r in raw.select("model").distinct().collect())
    have = current_scores(raw).groupBy("id").agg(F.collect_set("model").alias("_have"))
    seen = raw.groupBy("id").agg(F.collect_set("model").alias("_seen"))
    all_models = F.array(*[F.lit(m) for m in models]) if models else F.array().cast("array<string>")
    per_id = ids.join(have, "id", "left").join(seen, "id", "left")
    lacking = F.array_except(all_models, F.coalesce("_have", F.array().cast("array<string>")))
    gaps = per_id.select("split", "id", F.explode(lacking).alias("model"),
                         F.coalesce("_seen", F.array().cast("array<string>")).alias("_seen"))
    reason = F.when(F.array_contains("_seen", F.col("model")), F.lit("invalid_only")).otherwise(F.lit("absent"))
    gaps = gaps.select("model", "split", "id", reason.alias("reason"))
    unknown = (raw.select("model", "id").distinct().join(ids.select("id"), "id", "left_anti")
               .select("model", F.lit(None).cast("string").alias("split"), "id", F.lit("unknown_id").alias("reason")))
    return gaps.unionByName(unknown)


def _lexical_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = labelled_examples(spark, data_dir, keep_source=True)
    return ex.withColumn("prediction", lexical_score("sentence_1", "sentence_2"))


def baseline_split_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples, L1 and Pearson of the fixed lexical score per labelled split."""
    return M.group_metrics(_lexical_examples(spark, data_dir), ["split"]).select("split", "rows", "l1", "pearson")


def per_source_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lexical baseline per split and source, with the mean label."""
    return M.group_metrics(_lexical_examples(spark, data_dir), ["split", "source"],
                           extra=[F.avg("label").alias("mean_label")]).select(
        "split", "source", "rows", "l1", "pearson", "mean_label")


def label_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson of each lexical feature with the label, per labelled split."""
    ex = labelled_examples(spark, data_dir, keep_source=False)
    feats = lexical_features("sentence_1", "sentence_2")
    wide = ex.select("split", "label", *[feats[f].alias(f) for f in FEATURE_NAMES])
    stack = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"))
                                for f in FEATURE_NAMES])).alias("kv")
    long = wide.select("split", "label", stack).select("split", "label", "kv.feature", "kv.value")
    long = long.filter(F.col("value").isNotNull())
    return long.groupBy("split", "feature").agg(
        F.count(F.lit(1)).alias("rows"),
        pearson_agg("value", "label").alias("pearson"),
        F.avg("value").alias("mean_feature"))


# Fixed ensemble weights by model; models not listed weigh 0.
ENSEMBLE_WEIGHTS = {"enc-small": 1.0, "enc-base": 2.0, "enc-large": 3.0}


def ensemble_scores(cur: DataFrame, weights: dict[str, float], ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Weighted mean per id over the weighted models, and those of ``ids`` that lack one of them.

    Returns (combined, missing) where combined has id, prediction, target
    and missing lists each incomplete id with the names of absent models.
    """
    w = F.create_map(*[x for m, v in weights.items() for x in (F.lit(m), F.lit(float(v)))])
    weighted = cur.filter(F.col("model").isin(*weights)).withColumn("_w", w[F.col("model")])
    per_id = weighted.groupBy("id").agg(
        (F.sum(F.col("_w") * F.col("prediction").cast("double")) / F.sum("_w")).alias("prediction"),
        F.collect_set("model").alias("_models"))
    need = F.array(*[F.lit(m) for m in weights])
    complete = F.size(F.array_except(need, F.col("_models"))) == 0
    combined = per_id.filter(complete).select(
        "id", "prediction", round_tenths("prediction").alias("target"))
    absent = F.array_except(need, F.coalesce("_models", F.array().cast("array<string>")))
    missing = (ids.join(per_id, "id", "left").select("id", F.array_sort(absent).alias("missing_models"))
               .filter(F.size("missing_models") > 0))
    return combined, missing


def ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean of enc-small (1), enc-base (2) and enc-large (3) per test id, rounded.

    Test ids that lack one of these scores are written with the absent models' names to
    ``ensemble/missing`` in the work folder.
    """
    combined, missing = ensemble_scores(current_test_scores(spark, data_dir), ENSEMBLE_WEIGHTS, test_ids(spark, data_dir))
    missing.write.parquet(work_path(spark, "ensemble", "missing", unique=True))
    return combined


# Models whose weights the grid varies, in the order of its weight columns.
GRID_MODELS = ("enc-small", "enc-base", "enc-large")


def ensemble_weight_grid(spark: SparkSession, data_dir: str, top: int = 4) -> DataFrame:
    """Every integer weighting (0…4 each, not all zero) of three models ranked by dev L1.

    The three scores are pivoted onto one row per dev id; each combination
    is then one column expression, so the whole grid is one pass and one
    aggregation over the dev rows.
    """
    models = GRID_MODELS
    scored = scored_dev(spark, data_dir).filter(F.col("model").isin(*models))
    wide = scored.groupBy("id", "label").pivot("model", list(models)).agg(F.first("prediction"))
    wide = wide.dropna(subset=list(models))
    grid = [(a, b, c) for a in range(top + 1) for b in range(top + 1) for c in range(top + 1) if a + b + c > 0]
    combos = F.explode(F.array(*[F.struct(F.lit(a).alias("w_small"), F.lit(b).alias("w_base"),
                                          F.lit(c).alias("w_large")) for a, b, c in grid])).alias("w")
    long = wide.select("id", "label", *models, combos).select("label", *models, "w.*")
    pred = ((F.col("w_small") * F.col("enc-small") + F.col("w_base") * F.col("enc-base")
             + F.col("w_large") * F.col("enc-large")) / (F.col("w_small") + F.col("w_base") + F.col("w_large")))
    m = M.group_metrics(long.withColumn("prediction", pred), ["w_small", "w_base", "w_large"])
    m = m.withColumn("_l1r", F.round("l1", 9))
    return M.rank_by(m, "_l1r", descending=False).select(
        "w_small", "w_base", "w_large", "rows", "l1", "pearson", "rank")


def approx_prediction_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy) of each model's current test scores."""
    ps = (0.1, 0.25, 0.5, 0.75, 0.9)
    cur = current_test_scores(spark, data_dir)
    q = cur.groupBy("model").agg(F.percentile_approx(F.col("prediction").cast("double"),
                                                     list(ps), accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("_q").alias("q"))
    return q.select("model", F.explode(pairs).alias("z")).select("model", F.col("z.p").alias("p"),
                                                                  F.col("z.q").alias("q"))


def model_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each model's scores moved between the first and the latest scoring of the same ids."""
    order = F.struct("scored_at", "prediction")
    rescored = accepted_scores(read_table(spark, data_dir, "model_scores")).groupBy("model", "id").agg(
        F.min_by("prediction", order).cast("double").alias("first"),
        F.max_by("prediction", order).cast("double").alias("latest"),
        (F.min("scored_at") < F.max("scored_at")).alias("_again")).filter("_again")
    change = F.col("latest") - F.col("first")
    moved = rescored.groupBy("model").agg(
        F.count(F.lit(1)).alias("rescored_ids"), F.avg("first").alias("mean_first"), F.avg("latest").alias("mean_latest"),
        F.avg(change).alias("mean_change"), F.avg(F.abs(change)).alias("mean_abs_change"),
        F.max(F.abs(change)).alias("max_abs_change"))
    return _per_model(spark, data_dir, moved, {"rescored_ids": 0})
