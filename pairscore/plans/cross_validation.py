"""Folds that share no sentence, and scores by models that never saw the scored sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.functions.stats import pearson
from pairscore.functions.text import normalized_text
from pairscore.ml.model import LEXICAL, PairRegressor, feature_columns, linear
from pairscore.ml.training import AdamW, fit_together
from pairscore.operators.components import components
from pairscore.operators.ordinals import with_ordinals
from pairscore.plans.common import labelled_examples
from pairscore.session import work_path
from pairscore.sources.tables import stored

FOLDS = 5


def deal_groups(sizes: list[tuple[int, int]], folds: int = FOLDS) -> list[tuple[int, list[int]]]:
    """For each group size, the folds that take one group more than the others.

    ``sizes`` lists (group size, groups of that size). Groups of one size are dealt evenly, and
    those left over go to the smallest folds, the largest groups first, so that two folds never
    differ by more than the largest group.
    """
    filled, plan = [0] * folds, []
    for size, groups in sorted(sizes, reverse=True):
        extra = sorted(range(folds), key=lambda f: (filled[f], f))[:groups % folds]
        for f in extra:
            filled[f] += size
        plan.append((size, extra))
    return plan


def leak_free_folds(spark: SparkSession, data_dir: str, folds: int = FOLDS) -> DataFrame:
    """Labelled examples in folds such that examples tied by shared sentences stay together."""
    examples = labelled_examples(spark, data_dir).select("split", "id", "sentence_1", "sentence_2", "label")
    # Both sentences in one step, so that a task needs one Python worker, not two.
    rows = stored(examples.select("*", normalized_text("sentence_1").alias("_n1"), normalized_text("sentence_2").alias("_n2"))
                  .withColumn("_node", F.md5("_n1")), "fold-examples")
    roots = components(rows.select(F.col("_node").alias("a"), F.md5("_n2").alias("b")).distinct())
    rows = rows.join(roots.withColumnRenamed("node", "_node"), "_node", "left") \
        .withColumn("_group", F.coalesce("root", "_node")).drop("root", "_node")
    groups = stored(rows.groupBy("_group").agg(F.min(F.least("_n1", "_n2")).alias("group_sentence"),
                                               F.count(F.lit(1)).alias("group_rows")), "fold-groups")
    # n examples have fewer than sqrt(2n) different group sizes, so this list stays short.
    sizes = [tuple(r) for r in groups.groupBy("group_rows").count().collect()]
    plan = F.broadcast(spark.createDataFrame(deal_groups(sizes, folds), "group_rows bigint, _extra array<int>"))
    dealt = with_ordinals(groups, ["group_sentence"], ["group_rows"], ordinal_col="_pos").join(plan, "group_rows")
    fold = F.when(F.col("_pos") < F.size("_extra"), F.get("_extra", F.col("_pos").cast("int"))) \
        .otherwise(F.pmod(F.col("_pos") - F.size("_extra"), F.lit(folds)))
    return rows.join(dealt.select("_group", "group_sentence", "group_rows", fold.cast("int").alias("fold")), "_group") \
        .select("split", "id", "sentence_1", "sentence_2", "label", "group_sentence", "group_rows", "fold")


def cross_validate_regressor(spark: SparkSession, data_dir: str, folds: int = FOLDS, steps: int = 40) -> DataFrame:
    """Every labelled example scored by a model trained on the other folds.

    Writes the models (``model-0`` ...) and ``metrics`` (rows, L1 loss and Pearson per fold) to the work folder.
    """
    out = work_path(spark, "cross_validate_regressor", unique=True)
    rows = stored(leak_free_folds(spark, data_dir, folds).drop("group_sentence", "group_rows"), "folds")
    features = feature_columns(rows, LEXICAL).persist()
    opt = AdamW(lr=0.2, decay_to=0.05, total_steps=steps)
    try:
        history = fit_together(features, len(LEXICAL), steps, [opt] * folds, [F.col("fold") != f for f in range(folds)])
        for f, weights in enumerate(history):
            settings = {**opt.settings(), "steps": steps, "batch": "full", "left_out_fold": f}
            PairRegressor(LEXICAL, tuple(weights[-1]), settings).save(spark, f"{out}/model-{f}")
        own = F.coalesce(*[F.when(F.col("fold") == f, linear(weights[-1])) for f, weights in enumerate(history)])
        scored = stored(features.withColumn("prediction", own).drop("_x"), "cross-validated")
    finally:
        features.unpersist()
    scored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("l1"),
        pearson("prediction", "label").alias("pearson")).write.parquet(f"{out}/metrics")
    return scored
