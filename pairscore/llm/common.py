"""Steps shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.session import work_path

#: A word is a run of characters other than space, tab, LF, VT, FF and CR. On bytes
#: this is exactly what ``bytes.split()`` yields.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage, so that costly work isn't repeated by later jobs and a lost
    executor costs only the tasks that it ran.
    """
    spark = df.sparkSession
    path = work_path(spark, "llm", name, unique=True)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(text: Column | str) -> Column:
    """The text's UTF-8 bytes, empty for NULL."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id, as decimal text, leaves the remainder ``fold``. False for a NULL id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def with_ids(rows: DataFrame, table: DataFrame, id_col: str) -> DataFrame:
    """``rows`` joined to the columns of ``table`` by id, so that hardly any other row travels.

    A bitmap of hashed ids, 8 MB whatever the size of either table, drops most rows without a partner before
    the join. It is the same kind of join at every size.
    """
    bit = F.pmod(F.xxhash64(id_col), F.lit(1 << 26))
    bitmap = table.select(F.bitmap_bucket_number(bit).alias("_bucket"), F.bitmap_bit_position(bit).alias("_bit")).groupBy("_bucket").agg(
        F.bitmap_construct_agg("_bit").alias("_bits"))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = (rows.withColumn("_bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(bitmap), "_bucket")
              .where(F.floor(byte / F.pow(F.lit(2.0), at % 8)) % 2 == 1)
              .drop("_bucket", "_bits"))
    return likely.join(table.hint("merge"), id_col)


def group_sizes(rows: DataFrame, by: str) -> dict:
    """The number of rows for each value of ``by``, of which there must be few."""
    return {r[0]: r[1] for r in rows.groupBy(by).count().collect()}


def sampled(rows: DataFrame, id_col: str, by: str, parts: dict) -> DataFrame:
    """About that part of the rows which ``parts`` has for their value of ``by``, chosen by a hash of the id.

    All rows stay where the part is 1 or more.
    """
    cuts = [x for value, part in parts.items() if part < 1
            for x in (F.lit(value).cast(rows.schema[by].dataType), F.lit(int(part * (1 << 30))))]
    if not cuts:
        return rows
    cut = F.coalesce(F.try_element_at(F.create_map(*cuts), F.col(by)), F.lit(1 << 30))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1 << 30)) < cut)


def shared_with_texts(spark: SparkSession, value):
    """A broadcast of ``value`` for a task that reads texts in Python.

    Arrow batches of this session hold at most 2,000 rows from then on: with long texts, the
    usual 10,000 rows take much of a worker's memory.
    """
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= 2_000:
        spark.conf.set(rows, 2_000)
    return spark.sparkContext.broadcast(value)


def by_slices(values: pa.Array, work: Callable[[pa.Array], pa.Array], most: int = 1 << 21) -> pa.Array:
    """``work`` applied to about ``most`` bytes of text, or elements of lists, at a time, which bounds a task's memory."""
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    filled = np.cumsum(pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(values)]
    return pa.concat_arrays([work(values.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])])


def letter_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The texts' distinct runs of letters in lower case, the number of each run in turn, and
    where each text's runs begin (one entry more than texts). Empty runs occur and are ``""``."""
    lists = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL]+")
    words = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy()
    return words.dictionary.to_pylist(), words.indices.to_numpy(), offsets - offsets[0]


def whole_groups(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Sorted batches cut anew, so that rows equal in ``columns`` are never in two of them."""
    held, last = [], None
    for batch in batches:
        if batch.empty:
            continue
        keys = batch[columns].to_numpy()
        if held and (keys[0] != last).any():
            yield pd.concat(held, ignore_index=True)
            held = []
        changes = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        if len(changes):
            yield pd.concat([*held, batch.iloc[:changes[-1]]], ignore_index=True)
            held = []
        held.append(batch.iloc[changes[-1]:] if len(changes) else batch)
        last = keys[-1]
    if held:
        yield pd.concat(held, ignore_index=True)
