"""Jobs that fill, check, compare and write submission sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.functions.lexical import lexical_score_parts
from pairscore.functions.stats import round_exact_tenths, round_float_tenths, round_ratio_tenths
from pairscore.ml.model import PairRegressor
from pairscore.ml.stacking import fit_weights
from pairscore.operators.submission import fill_by_id, verify_sheet, write_sheet
from pairscore.plans.common import current_test_scores, model_names
from pairscore.plans.evaluation import GRID_MODELS, common_dev_scores, ensemble_weight_grid
from pairscore.plans.training_jobs import train_similarity
from pairscore.session import work_path
from pairscore.sources.tables import read_table, stored


def lexical_targets(df: DataFrame) -> DataFrame:
    """id and target = round(50·|A∩B| / |A∪B|) / 10 on the exact fraction, half to even."""
    inter, union = lexical_score_parts("sentence_1", "sentence_2")
    return df.select("id", round_ratio_tenths(inter, union).alias("target"))


def fill_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """The template with each id's rounded lexical score, in template order; fails on any id mismatch."""
    template = read_table(spark, data_dir, "submission_template")
    scores = lexical_targets(read_table(spark, data_dir, "test_pairs"))
    return fill_by_id(template, scores).select("line_no", "id", "target")


def _write_and_verify(spark: SparkSession, filled: DataFrame, name: str) -> DataFrame:
    path = work_path(spark, name, unique=True)
    write_sheet(filled, path)
    verify_sheet(spark, filled, path)
    return filled.select("line_no", "id", "target")


def lexical_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test pairs with the fixed lexical scorer, fill the template and write the sheet."""
    filled = fill_submission(spark, data_dir)
    return _write_and_verify(spark, filled, "lexical_submission")


def write_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the template as stored as one CSV sheet (id, target) and read it back."""
    template = read_table(spark, data_dir, "submission_template")
    path = work_path(spark, "write_submission", unique=True)
    write_sheet(template, path)
    return verify_sheet(spark, template, path)


def predict_submission(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Load a saved model, score every test pair, round, fill the template and write the sheet.

    Without ``model_dir`` the similarity model is trained and saved first.
    """
    if model_dir is None:
        out = work_path(spark, "predict_submission_model", unique=True)
        train_similarity(spark, data_dir, out)
        model_dir = f"{out}/model"
    model = PairRegressor.load(spark, model_dir)
    test = read_table(spark, data_dir, "test_pairs")
    scored = model.transform(test).select("id", round_float_tenths("prediction").alias("target"))
    filled = fill_by_id(read_table(spark, data_dir, "submission_template"), scored)
    return _write_and_verify(spark, filled, "predict_submission")


def submission_check(spark: SparkSession, data_dir: str, model: str = "enc-large") -> DataFrame:
    """Problems of the template filled with one model's rounded scores, one row per offending line."""
    template = read_table(spark, data_dir, "submission_template").select("line_no", "id")
    test = read_table(spark, data_dir, "test_pairs").select("id").distinct()
    scores = current_test_scores(spark, data_dir).filter(F.col("model") == model) \
        .select("id", round_float_tenths("prediction").alias("target"))
    filled = template.join(scores, "id", "left")
    t = F.col("target")
    tenths = t * 10
    problems = [
        ("missing_target", t.isNull() | F.isnan(t)),
        ("out_of_range", (t < 0) | (t > 5)),
        ("not_one_decimal", F.abs(tenths - F.round(tenths)) > 1e-6),
        ("unknown_id", F.col("_known").isNull()),
        ("duplicate_id", F.col("line_no") > F.col("_first_line")),
    ]
    first_line = template.groupBy("id").agg(F.min("line_no").alias("_first_line"))
    marked = (filled.join(test.withColumn("_known", F.lit(True)), "id", "left")
              .join(first_line, "id", "left"))
    # Every line is checked once: its problems become an array that is exploded.
    found = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in problems]),
                     lambda p: p.isNotNull())
    out = marked.select("line_no", "id", F.explode(found).alias("problem"))
    missing_ids = test.join(template, "id", "left_anti").select(
        F.lit(None).cast("long").alias("line_no"), "id", F.lit("missing_id").alias("problem"))
    return out.unionByName(missing_ids)


def submission_diff(spark: SparkSession, data_dir: str, model_a: str = "enc-base",
                    model_b: str = "enc-base-meanpool") -> DataFrame:
    """Test ids where two models' rounded scores differ or only one model has a score."""
    cur = current_test_scores(spark, data_dir)
    a = cur.filter(F.col("model") == model_a).select("id", round_float_tenths("prediction").alias("target_a"))
    b = cur.filter(F.col("model") == model_b).select("id", round_float_tenths("prediction").alias("target_b"))
    j = a.join(b, "id", "full_outer")
    differs = ~F.col("target_a").eqNullSafe(F.col("target_b"))
    return j.filter(differs).select("id", "target_a", "target_b",
                                    (F.col("target_b") - F.col("target_a")).alias("diff"))


def weighted_test_scores(spark: SparkSession, data_dir: str, weights: dict[str, float]) -> DataFrame:
    """``id, prediction, missing_models, models, target`` of every test pair.

    The prediction is the weighted mean of the current scores that the id has, and their number is ``models``. An id
    without any has the lexical scorer's target.
    """
    # One column per model and a fixed order of addition: the mean, and so its rounding, is the same in every run.
    wide = current_test_scores(spark, data_dir).filter(F.col("model").isin(*weights)).groupBy("id").agg(
        *[F.max(F.when(F.col("model") == m, F.col("prediction").cast("double"))).alias(f"m{i}") for i, m in enumerate(weights)])
    columns = [F.col(f"m{i}") for i in range(len(weights))]
    total = sum((F.coalesce(c * w, F.lit(0.0)) for c, w in zip(columns, weights.values())), F.lit(0.0))
    weight = sum((F.when(c.isNotNull(), w).otherwise(0.0) for c, w in zip(columns, weights.values())), F.lit(0.0))
    absent = F.filter(F.array(*[F.when(c.isNull(), F.lit(m)) for c, m in zip(columns, weights)]), lambda m: m.isNotNull())
    scored = (lexical_targets(read_table(spark, data_dir, "test_pairs")).withColumnRenamed("target", "_lexical")
              .join(wide, "id", "left")
              .select("id", "_lexical", F.try_divide(total, weight).alias("prediction"), absent.alias("missing_models")))
    return stored(scored.select(
        "id", "prediction", "missing_models", (F.lit(len(weights)) - F.size("missing_models")).alias("models"),
        F.coalesce(round_exact_tenths("prediction"), "_lexical").alias("target")), "ensemble-scores")


def stacked_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answer sheet from the models' weighted mean that comes closest to the dev labels.

    Besides the sheet, the work folder gets ``weights``: each model's weight and the mean squared dev error of the mean.
    """
    out = work_path(spark, "stacked_submission", unique=True)
    models = sorted(r["model"] for r in model_names(spark, data_dir).collect())
    if not models:
        raise ValueError("there are no models to combine")
    wide = common_dev_scores(spark, data_dir).groupBy("id", "label").agg(
        *[F.max(F.when(F.col("model") == m, F.col("prediction"))).alias(f"m{i}") for i, m in enumerate(models)])
    found, error = fit_weights(wide, [f"m{i}" for i in range(len(models))], "label")
    scored = weighted_test_scores(spark, data_dir, {m: float(w) for m, w in zip(models, found) if w > 0})
    filled = fill_by_id(read_table(spark, data_dir, "submission_template"), scored)
    write_sheet(filled, f"{out}/sheet")
    verify_sheet(spark, filled, f"{out}/sheet")
    spark.createDataFrame([(m, float(w), error) for m, w in zip(models, found)], "model string, weight double, dev_squared_error double") \
        .coalesce(1).write.parquet(f"{out}/weights")
    return filled.select("line_no", "id", "target").join(scored.select("id", "prediction"), "id").select("line_no", "id", "prediction", "target")


def best_ensemble_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answer sheet from the ensemble weights with the least dev error.

    A test id is scored by the weighted models that have a score for it, and by the lexical
    scorer if none has. Besides the sheet, the work folder gets ``weights`` (with their dev
    error) and ``missing`` (ids that lack a weighted model's score).
    """
    out = work_path(spark, "best_ensemble_submission", unique=True)
    best = (ensemble_weight_grid(spark, data_dir).filter("rank = 1")
            .orderBy(F.expr("w_small + w_base + w_large"), "w_small", "w_base").first())
    chosen = (best["w_small"], best["w_base"], best["w_large"]) if best else (1, 1, 1)
    weights = {m: float(w) for m, w in zip(GRID_MODELS, chosen) if w > 0}

    scored = weighted_test_scores(spark, data_dir, weights)
    filled = fill_by_id(read_table(spark, data_dir, "submission_template"), scored)
    write_sheet(filled, f"{out}/sheet")
    verify_sheet(spark, filled, f"{out}/sheet")
    spark.createDataFrame([(*chosen, best["l1"] if best else None)], "w_small int, w_base int, w_large int, dev_l1 double") \
        .coalesce(1).write.parquet(f"{out}/weights")
    scored.filter("models < %d" % len(weights)).select("id", "missing_models").write.parquet(f"{out}/missing")
    return filled.select("line_no", "id", "target").join(scored.select("id", "models", "prediction"), "id") \
        .select("line_no", "id", "models", "prediction", "target")
