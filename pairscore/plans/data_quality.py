"""Jobs that read, validate, de-duplicate and audit the pair tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.functions.text import join_pair_text_col, normalized_text, word_count
from pairscore.operators import validation as V
from pairscore.operators.ordinals import with_ordinals
from pairscore.plans.common import ALL_SPLITS, LABELLED, labelled_examples, raw_split, raw_splits, split_examples
from pairscore.session import work_path
from pairscore.sources import csv_sheet
from pairscore.sources.csv_records import read_csv
from pairscore.sources.pairs import bind_pairs, load_splits as _load_splits, require_columns
from pairscore.sources.tables import read_table, stored


def find_invalid_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct labelled row that cannot be used, with the first failing rule."""
    rows = raw_splits(spark, data_dir, LABELLED)
    return V.find_invalid(rows).select("split", "id", "reason", "label")


def dedup_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The examples of train and dev with repeat counts and ambiguous-id flags."""
    return labelled_examples(spark, data_dir).select(
        "split", "id", "sentence_1", "sentence_2", "label", "repeats", "ambiguous_id")


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """rows, distinct rows, usable examples and distinct ids per split."""
    out = None
    for split, table in ALL_SPLITS:
        raw = raw_split(spark, data_dir, split, table)
        labelled = split != "test"
        per_row = V.distinct_rows(raw, "n").withColumn("valid", V.invalid_reason(labelled).isNull())
        agg = per_row.groupBy("split").agg(
            F.sum("n").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count(F.when(F.col("valid"), 1)).alias("examples"),
            F.count_distinct("id").alias("distinct_ids"))
        out = agg if out is None else out.unionByName(agg)
    return out


def _pair_key(df: DataFrame) -> DataFrame:
    """Normalised sentences as an unordered pair: sentence_a ≤ sentence_b (binary order).

    A row missing either sentence has no key (both NULL): ``least`` and
    ``greatest`` skip NULLs, which would otherwise key (NULL, x) as (x, x).
    """
    n1, n2 = normalized_text("sentence_1"), normalized_text("sentence_2")
    both = F.col("_n1").isNotNull() & F.col("_n2").isNotNull()
    return (df.withColumn("_n1", n1).withColumn("_n2", n2)
            .withColumn("sentence_a", F.when(both, F.least("_n1", "_n2")))
            .withColumn("sentence_b", F.when(both, F.greatest("_n1", "_n2"))))


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same normalised sentence pair (either order) labelled differently in train/dev."""
    ex = _pair_key(labelled_examples(spark, data_dir, keep_source=False))
    # Counts, label ranges and id sets are partial aggregates, so a key held
    # by many rows is reduced on the map side before the shuffle.
    return (ex.groupBy("sentence_a", "sentence_b").agg(
                F.count(F.lit(1)).alias("rows"),
                F.min("label").alias("min_label"),
                F.max("label").alias("max_label"),
                F.array_sort(F.collect_set("id")).alias("ids"))
            .filter(F.col("min_label") != F.col("max_label"))
            .withColumn("spread", F.col("max_label") - F.col("min_label"))
            .select("sentence_a", "sentence_b", "rows", "min_label", "max_label", "spread", "ids"))


def train_dev_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev examples and test rows whose normalised sentences form a training pair."""
    train = _pair_key(labelled_examples(spark, data_dir, keep_source=False).filter(F.col("split") == "train"))
    train_keys = train.groupBy("sentence_a", "sentence_b").agg(
        F.array_sort(F.collect_set("id")).alias("train_ids"),
        F.min("label").alias("train_label_min"),
        F.max("label").alias("train_label_max"),
        F.bool_or(F.col("_n1") == F.col("sentence_a")).alias("_a_first"),
        F.bool_or(F.col("_n1") == F.col("sentence_b")).alias("_b_first"))
    dev = labelled_examples(spark, data_dir, keep_source=False).filter(F.col("split") == "dev") \
        .select("split", "id", "sentence_1", "sentence_2")
    test = raw_split(spark, data_dir, "test", "test_pairs", keep_source=False) \
        .select("split", "id", "sentence_1", "sentence_2")
    probe = _pair_key(dev.unionByName(test))
    j = probe.join(train_keys, ["sentence_a", "sentence_b"], "inner")
    same = ((F.col("_n1") == F.col("sentence_a")) & F.col("_a_first")) | \
           ((F.col("_n1") == F.col("sentence_b")) & F.col("_b_first"))
    return j.select("split", "id", "train_ids", "train_label_min", "train_label_max",
                    same.alias("same_order"))


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per normalised training pair, in either order, with the median of its labels; pairs that dev or test hold are left out.

    The work folder gets the table (``pairs``), the unusable rows (``quarantine``) and the pairs left out (``held_out``).
    """
    out = work_path(spark, "build_training_set", unique=True)
    V.find_invalid(raw_split(spark, data_dir, "train", "train_pairs")).write.parquet(f"{out}/quarantine")
    key = ["sentence_a", "sentence_b"]
    pairs = _pair_key(split_examples(spark, data_dir, "train", keep_source=False)).groupBy(*key).agg(
        F.min("id").alias("id"), F.percentile("label", F.lit(0.5)).alias("label"), F.count(F.lit(1)).alias("examples"))
    others = raw_splits(spark, data_dir, [s for s in ALL_SPLITS if s[0] != "train"], keep_source=False)
    held = _pair_key(others.where("sentence_1 is not null and sentence_2 is not null")).select(*key, F.lit(True).alias("held")).distinct()
    found = stored(pairs.join(held, key, "left").select(
        "id", F.col("sentence_a").alias("sentence_1"), F.col("sentence_b").alias("sentence_2"), "label", "examples", "held"), "training-pairs")
    found.where("held").drop("held").write.parquet(f"{out}/held_out")
    found.where("held is null").drop("held").write.parquet(f"{out}/pairs")
    return spark.read.parquet(f"{out}/pairs")


def cross_split_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that name two or more different (sentence_1, sentence_2, label) contents."""
    rows = raw_splits(spark, data_dir, ALL_SPLITS, keep_source=False)
    content = F.struct("sentence_1", "sentence_2", "label")
    # Two-level aggregation: (id, content) first, then id.
    per_content = rows.groupBy("id", content.alias("content")).agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("split").alias("splits"))
    per_id = per_content.groupBy("id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("splits")))).alias("splits"),
        F.count(F.lit(1)).alias("contents"),
        F.sum("n").alias("rows"))
    return per_id.filter(F.col("contents") >= 2).select("id", "splits", "contents", "rows")


def _with_share(counts: DataFrame, within: str) -> DataFrame:
    """``share`` = rows / the sum of rows over the same ``within`` value.

    The totals come from the counts table (a few rows per split), so the
    input is read and de-duplicated once, not once more for the totals.
    """
    from pyspark.sql import Window
    total = F.sum("rows").over(Window.partitionBy(within))
    return counts.withColumn("share", F.col("rows") / total)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the examples per split in half-point bins; 5.0 falls in the 4.5 bin."""
    ex = labelled_examples(spark, data_dir, keep_source=False)
    bin_start = F.least(F.floor(F.col("label") / 0.5) * 0.5, F.lit(4.5))
    counts = ex.groupBy("split", bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("rows"))
    return _with_share(counts, "split")


def length_stats_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence lengths in words per split and source, with a nearest-rank median.

    The median comes from global positions within each (split, source)
    group, so even a very large group is split across tasks.
    """
    rows = raw_splits(spark, data_dir, ALL_SPLITS, keep_source=True).distinct()
    sent = rows.select("split", "source", F.explode(F.array("sentence_1", "sentence_2")).alias("s")) \
        .filter(F.col("s").isNotNull())
    sent = sent.select("split", "source", word_count("s").alias("w"), F.char_length("s").alias("c"))
    stats = sent.groupBy("split", "source").agg(
        F.count(F.lit(1)).alias("sentences"),
        F.avg("w").alias("mean_words"),
        F.max("w").cast("int").alias("max_words"),
        F.count(F.when(F.col("w") > 100, 1)).alias("over_100"),
        F.max("c").cast("int").alias("max_chars"))
    # Nearest-rank median of lengths: lengths are small integers, so count
    # sentences per (group, length) first and number the lengths, not sentences.
    per_len = sent.groupBy("split", "source", "w").agg(F.count(F.lit(1)).alias("k"))
    from pyspark.sql import Window
    cum = per_len.withColumn("_cum", F.sum("k").over(
        Window.partitionBy("split", "source").orderBy("w").rowsBetween(Window.unboundedPreceding, 0)))
    median = (cum.join(stats.select("split", "source", "sentences"), ["split", "source"])
              .filter(F.col("_cum") * 2 >= F.col("sentences"))
              .groupBy("split", "source").agg(F.min("w").cast("int").alias("p50_words")))
    return stats.join(median, ["split", "source"]).select(
        "split", "source", "sentences", "mean_words", "max_words", "p50_words", "over_100", "max_chars")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with both sentences normalised and a changed flag."""
    df = bind_pairs(read_table(spark, data_dir, "train_pairs"))
    n1, n2 = normalized_text("sentence_1"), normalized_text("sentence_2")
    out = df.select("id", "sentence_1", "sentence_2", n1.alias("_n1"), n2.alias("_n2"))
    changed = ~(F.col("sentence_1").eqNullSafe(F.col("_n1")) & F.col("sentence_2").eqNullSafe(F.col("_n2")))
    return out.select("id", F.col("_n1").alias("sentence_1"), F.col("_n2").alias("sentence_2"),
                      changed.alias("changed"))


def read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """train_pairs bound by column name into id, sentence_1, sentence_2, label."""
    return bind_pairs(read_table(spark, data_dir, "train_pairs"))


def load_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of both stages: fit (train, dev) and predict (test = dev file, predict)."""
    return _load_splits(spark, data_dir, "fit").unionByName(_load_splits(spark, data_dir, "predict"))


def drop_columns_from(df: DataFrame, columns=("id",)) -> DataFrame:
    """Remove the named columns; a name the table lacks is an error, not a no-op."""
    require_columns(df, columns, "table")
    return df.drop(*columns)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """dev_pairs without its id column."""
    return drop_columns_from(read_table(spark, data_dir, "dev_pairs"), ["id"])


def targets(df: DataFrame, label_col: str = "label") -> DataFrame:
    """``target`` = label as double, or NULL when the table has no label column.

    ``labelled`` depends only on whether the column exists.
    """
    has = label_col in df.columns
    tgt = F.col(label_col).cast("double") if has else F.lit(None).cast("double")
    return df.select("id", tgt.alias("target"), F.lit(has).alias("labelled"))


def extract_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    dev = targets(read_table(spark, data_dir, "dev_pairs"))
    test = targets(read_table(spark, data_dir, "test_pairs"))
    return V.with_split(dev, "dev").unionByName(V.with_split(test, "test"))


def join_pair_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sentence_1 + '[SEP]' + sentence_2`` for every test pair; NULL text is an error."""
    df = read_table(spark, data_dir, "test_pairs")
    text = join_pair_text_col("sentence_1", "sentence_2")
    checked = F.when(text.isNull(), F.raise_error(F.lit("a pair has a NULL sentence"))).otherwise(text)
    return df.select("id", checked.alias("text"))


def ingest_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Clean pair table and quarantine of all three splits.

    Writes ``clean`` partitioned by split and ``quarantine`` under
    ``out_dir`` (a fresh folder below the checkpoint folder by default) and
    returns both as read back.
    """
    out_dir = out_dir or work_path(spark, "ingest", unique=True)
    cleans, bads = [], []
    for split, table in ALL_SPLITS:
        raw = read_table(spark, data_dir, table)
        labelled = split != "test"
        typed = V.with_split(bind_pairs(raw, label_required=labelled), split)
        clean, bad = V.clean_and_quarantine(typed, labelled)
        cleans.append(clean)
        bads.append(bad.select("split", "id", "reason"))
    clean = cleans[0].unionByName(cleans[1]).unionByName(cleans[2])
    bad = bads[0].unionByName(bads[1]).unionByName(bads[2])
    clean.write.mode("errorifexists").partitionBy("split").parquet(f"{out_dir}/clean")
    bad.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    clean_back = spark.read.parquet(f"{out_dir}/clean").select("split", "id", "sentence_1", "sentence_2", "label")
    return clean_back, spark.read.parquet(f"{out_dir}/quarantine")


def ingest_pair_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all pair tables, quarantine bad rows and write the clean table by split."""
    clean, _ = ingest_tables(spark, data_dir)
    return clean


def csv_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV in the pair-file dialect and read it back by header name.

    Raises ValueError if any row read differs from the rows written.
    """
    csv_sheet.write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    both = df.withColumn("_times", F.lit(1)).unionByName(back.withColumn("_times", F.lit(-1)))
    changed = both.groupBy(*df.columns).agg(F.sum("_times").alias("_times")).where("_times != 0").count()
    if changed:
        raise ValueError(f"the CSV files at {path} differ from the table in {changed} distinct row(s)")
    return back


def csv_round_trip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """train_pairs and test_pairs written as CSV and read back unchanged."""
    base = work_path(spark, "csv_round_trip", unique=True)
    frames = []
    for name in ("train_pairs", "test_pairs"):
        df = bind_pairs(read_table(spark, data_dir, name), keep_source=True)
        df = df.select("id", "source", "sentence_1", "sentence_2", "label")
        back = csv_round_trip(spark, df, f"{base}/{name}")
        frames.append(back.select(F.lit(name).alias("table_name"), *back.columns))
    return frames[0].unionByName(frames[1])


def approx_distinct_sentences(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL sentences per table (1% standard error)."""
    out = None
    for name in ("train_pairs", "dev_pairs", "test_pairs", "score_requests"):
        df = read_table(spark, data_dir, name)
        s = df.select(F.explode(F.array("sentence_1", "sentence_2")).alias("s"))
        est = s.agg(F.approx_count_distinct("s", rsd).cast("double").alias("estimate")) \
            .select(F.lit(name).alias("table_name"), "estimate")
        out = est if out is None else out.unionByName(est)
    return out


def file_order(df: DataFrame, col: str = "_file_pos") -> DataFrame:
    """Capture each row's position in stored order, straight after the scan.

    Files are ordered by path and rows by their place in the file, taken
    from the scan's metadata before any shuffle, then numbered globally.
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row_in_file"))
    return with_ordinals(tagged, ["_file", "_row_in_file"], ordinal_col=col).drop("_file", "_row_in_file")


def source_mix_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of each source in every split (all rows, repeats included),
    to see whether training, dev and test data come from the same mix of sources."""
    rows = raw_splits(spark, data_dir, ALL_SPLITS, keep_source=True)
    counts = rows.groupBy("split", "source").agg(F.count(F.lit(1)).alias("rows"))
    return _with_share(counts, "split")
