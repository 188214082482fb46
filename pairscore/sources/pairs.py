"""Typed pair tables: binding columns by name and loading splits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.sources.csv_records import read_csv
from pairscore.sources.tables import read_table

PAIR_COLUMNS = ("id", "sentence_1", "sentence_2")
LABEL = "label"


class MissingColumnError(ValueError):
    """A required column is absent from an input table."""


def require_columns(df: DataFrame, names, what: str = "table") -> None:
    """Fail when any of ``names`` is not a column of ``df`` (exact, case-sensitive)."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnError(f"{what} lacks column(s) {missing}; it has {df.columns}")


def bind_pairs(df: DataFrame, keep_source: bool = False, label_required: bool = False) -> DataFrame:
    """Project a raw table onto ``id, sentence_1, sentence_2, label``.

    Columns are bound by name, extra columns are dropped, a missing id or
    sentence column is an error and so is a missing label when
    ``label_required``. A table without a label column gets a typed NULL
    label. Text is passed through untouched; no row is dropped.
    """
    needed = list(PAIR_COLUMNS) + ([LABEL] if label_required else [])
    require_columns(df, needed, "pair table")
    cols = [F.col("id").cast("string").alias("id")]
    if keep_source:
        cols.append((F.col("source") if "source" in df.columns else F.lit(None)).cast("string").alias("source"))
    cols += [F.col("sentence_1").cast("string").alias("sentence_1"),
             F.col("sentence_2").cast("string").alias("sentence_2")]
    label = F.col(LABEL).cast("double") if LABEL in df.columns else F.lit(None).cast("double")
    cols.append(label.alias(LABEL))
    return df.select(*cols)


def read_pairs(spark: SparkSession, data_dir: str, table: str, keep_source: bool = False) -> DataFrame:
    """Read one pair table of a data folder into a typed pair table."""
    return bind_pairs(read_table(spark, data_dir, table), keep_source=keep_source)


# Which files each stage loads, as (split name, table name). Stage 'fit'
# trains and validates; other stages test and predict. The test split reads
# the validation table: by default a test run measures on the validation data.
STAGE_SPLITS: Mapping[str, tuple[tuple[str, str], ...]] = {
    "fit": (("train", "train_pairs"), ("dev", "dev_pairs")),
    "predict": (("test", "dev_pairs"), ("predict", "test_pairs")),
}


def load_splits(spark: SparkSession, data_dir: str, stage: str,
                tables: Mapping[str, tuple[tuple[str, str], ...]] = STAGE_SPLITS) -> DataFrame:
    """The splits a stage needs, stacked with ``stage`` and ``split`` columns.

    Every row of a loaded table appears once, repeats included. The predict
    split's labels are discarded (set NULL).
    """
    key = "fit" if stage == "fit" else "predict"
    frames = []
    for split, table in tables[key]:
        df = read_pairs(spark, data_dir, table)
        if split == "predict":
            df = df.withColumn(LABEL, F.lit(None).cast("double"))
        frames.append(df.select(F.lit(stage).alias("stage"), F.lit(split).alias("split"), *df.columns))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_pairs_csv(spark: SparkSession, path: str, keep_source: bool = False) -> DataFrame:
    """Read pair CSV files (header, pandas dialect) into a typed pair table.

    Columns bind by header name, text is kept exactly (quoted line breaks,
    commas and outer white space included, the text 'NA' stays text) and a
    missing id or sentence column is an error.
    """
    return bind_pairs(read_csv(spark, path), keep_source=keep_source)
