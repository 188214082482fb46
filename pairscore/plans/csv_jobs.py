"""Jobs on CSV files: the whole experiment with answers matched by line, and a report of unusable records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.functions.stats import mean_abs_error, pearson, round_exact_tenths
from pairscore.ml.model import PairRegressor
from pairscore.operators.submission import SubmissionMismatchError, write_sheet
from pairscore.operators.validation import evaluable, examples, find_invalid, invalid_reason
from pairscore.plans.training_jobs import fit_linear
from pairscore.sources.csv_records import PLACE, read_records
from pairscore.sources.pairs import require_columns
from pairscore.sources.tables import stored


@dataclass(frozen=True)
class Columns:
    """The files' names for what the jobs need. Files may lack ``id`` and ``source``, and have other columns besides."""
    id: str = "id"
    source: str = "source"
    sentence_1: str = "sentence_1"
    sentence_2: str = "sentence_2"
    label: str = "label"
    target: str = "target"


def read_named_pairs(spark: SparkSession, path: str, columns: Columns, labelled: bool = True, pieces: bool = False) -> DataFrame:
    """``_place``, id, source, the two sentences and, if ``labelled``, the label of a CSV file with any column names.

    A label that is no number counts as missing.
    """
    found = read_records(spark, path, pieces)
    needed = [columns.sentence_1, columns.sentence_2] + [columns.label] * labelled
    require_columns(found, needed, path)
    optional = [(F.col(f"`{name}`") if name in found.columns else F.lit(None).cast("string")).alias(alias)
                for alias, name in (("id", columns.id), ("source", columns.source))]
    label = [F.col(f"`{columns.label}`").try_cast("double").alias("label")] * labelled
    return found.select(PLACE, *optional, F.col(f"`{columns.sentence_1}`").alias("sentence_1"),
                        F.col(f"`{columns.sentence_2}`").alias("sentence_2"), *label)


def run_csv_experiment(spark: SparkSession, train: str, dev: str, predict: str, template: str, out_dir: str,
                       columns: Columns = Columns()) -> DataFrame:
    """Train, evaluate, save, reload and predict on CSV files; returns ``line, prediction, target``.

    Line k of the answer sheet gets the rounded score of the k-th record of ``predict``; no id is used. If ``template``
    has more or fewer records than ``predict``, SubmissionMismatchError is raised before anything is written.
    ``out_dir`` gets the ``quarantine`` of unusable labelled rows, the ``model``, its dev ``metrics``, and the
    ``sheet``: the template's columns in its order, with ``columns.target`` filled in.
    """
    asked = read_named_pairs(spark, predict, columns, labelled=False)
    sheet = read_records(spark, template)
    require_columns(sheet, [columns.target], template)
    counts = asked.count(), sheet.count()
    if counts[0] != counts[1]:
        raise SubmissionMismatchError(f"{predict} has {counts[0]} records, but {template} has {counts[1]}")

    labelled = {name: read_named_pairs(spark, path, columns).drop(PLACE) for name, path in (("train", train), ("dev", dev))}
    bad = [find_invalid(rows).select(F.lit(name).alias("split"), "*") for name, rows in labelled.items()]
    bad[0].unionByName(bad[1]).write.parquet(f"{out_dir}/quarantine")
    fitted, _ = fit_linear(spark, examples=examples(labelled["train"]))
    fitted.save(spark, f"{out_dir}/model")
    model = PairRegressor.load(spark.newSession(), f"{out_dir}/model")
    model.transform(evaluable(examples(labelled["dev"]))).agg(
        F.count(F.lit(1)).alias("rows"), mean_abs_error("prediction", "label").alias("l1_loss"),
        pearson("prediction", "label").alias("pearson")).coalesce(1).write.parquet(f"{out_dir}/metrics")

    scores = stored(model.transform(asked).select(
        (F.col(f"{PLACE}.position") + 1).alias("line"), "prediction", round_exact_tenths("prediction").alias("target")), "csv-scores")
    kept = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(sheet.columns) if c not in (PLACE, columns.target)]
    filled = sheet.select((F.col(f"{PLACE}.position") + 1).alias("line"), *kept).join(scores, "line")
    names = [c for c in sheet.columns if c != PLACE]
    # The sheet's columns under their own names, beside the line that orders them.
    filled = filled.select(F.col("line").alias(PLACE), *(
        F.col("target" if c == columns.target else f"c{i}").alias(c) for i, c in enumerate(sheet.columns) if c != PLACE))
    write_sheet(filled, f"{out_dir}/sheet", PLACE, [f"`{c}`" for c in names])
    return scores


def report_csv_errors(spark: SparkSession, path: str, columns: Columns = Columns(), pieces: bool = False) -> DataFrame:
    """``first_line, last_line, id, reason`` of every record of a labelled CSV file that can't be used.

    Lines count from 1, the header included, and a record with line breaks in its text spans several.
    A record that is repeated is reported each time. With ``pieces``, ``path`` is a folder that holds the file in
    pieces, of which the first has the header.
    """
    rows = read_named_pairs(spark, path, columns, pieces=pieces).withColumn("reason", invalid_reason())
    return rows.where("reason is not null").select(f"{PLACE}.first_line", f"{PLACE}.last_line", "id", "reason")
