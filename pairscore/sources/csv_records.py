"""Reading CSV files of any size in parallel, with every record's place.

A quoted value may hold line breaks, so where a record starts depends on all quotes before it, and
Spark's own reader takes such a file in one task. Here the lines are read in parallel, twice:

1. Each split of a file counts its lines, its quotes, and its records for both cases: outside or
   inside quotes at its start. Running sums over the splits, one small row for each, settle the
   case and the numbers of the first line and record.
2. With these, each split cuts its lines into records. Only what lies across two batches of lines travels,
   to be joined.

The dialect is that of ``csv_sheet``. A line ends at a line feed, with or without a carriage return
before it; blank lines between records are skipped.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark reads a quoted empty field as its emptyValue and an unquoted one as
# NULL, but treats an emptyValue equal to nullValue as NULL too; a marker
# that no text contains keeps the two apart until it is turned back into "".
EMPTY_MARKER = "\u0001pairscore-empty\u0001"

READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": EMPTY_MARKER,
    "mode": "FAILFAST",
}

#: The column that places a record: its number among all (from 0), and its lines in its file (from 1).
PLACE = "_place"
_PLACE_FIELDS = ("position", "first_line", "last_line")


class UnfinishedQuoteError(ValueError):
    """A file ends inside a quoted value."""


def _scan(lines: pa.Array, inside: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether each line begins inside quotes, and whether each (and one after the last) belongs to no record."""
    quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)
    within = (np.concatenate([[0], np.cumsum(quotes)]) + inside) % 2
    blank = pc.is_in(lines, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)
    return within, blank & (within[:-1] == 0)


def _splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """Batches of lines cut where another split of a file begins."""
    for batch in batches:
        starts = batch.column("start").to_numpy()
        files = batch.column("file").dictionary_encode().indices.to_numpy()
        cuts = np.flatnonzero((np.diff(starts) != 0) | (np.diff(files) != 0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
            if b > a:
                yield (batch.column("file")[a].as_py(), int(starts[a])), batch.column("line").slice(a, b - a)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines, quotes (odd or even) and record starts of each split, for a start outside and inside quotes."""
    totals: dict[tuple[str, int], list[int]] = {}
    for key, lines in _splits(batches):
        n = totals.setdefault(key, [0, 0, 0, 0])
        for case in (0, 1):
            within, skipped = _scan(lines, (n[1] + case) % 2)
            n[2 + case] += int(np.count_nonzero((within[:-1] == 0) & ~skipped))
        n[0] += len(lines)
        n[1] = int(within[-1] + 1) % 2  # the last case began inside quotes
    if totals:
        rows = [(*key, *n) for key, n in totals.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["file", "start", "lines", "odd", "outside", "inside"])


def _records(batches: Iterator[pa.RecordBatch], known: dict[tuple[str, int], tuple[int, int, int, int]]) -> Iterator[pa.RecordBatch]:
    state: dict[tuple[str, int], tuple[int, int, int, int]] = {}
    for key, lines in _splits(batches):
        inside, line, record, file = state.get(key) or known[key]
        within, skipped = _scan(lines, inside)
        starts = (within[:-1] == 0) & ~skipped
        number = record + np.cumsum(starts) - 1
        kept = np.flatnonzero(~skipped)
        state[key] = int(within[-1]), line + len(lines), record + int(starts.sum()), file
        if not len(kept):
            continue
        texts = lines.take(pa.array(kept)).to_pylist()
        first = np.flatnonzero(np.diff(number[kept], prepend=number[kept[0]] - 1))
        last = np.append(first[1:], len(kept)) - 1
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(first), file)), pa.array(number[kept[first]]), pa.array(line + kept[first] + 1), pa.array(line + kept[last] + 1),
            pa.array(starts[kept[first]] & (within[kept[last] + 1] == 0)),
            pa.array([texts[a] if a == b else "\n".join(texts[a:b + 1]) for a, b in zip(first.tolist(), last.tolist())], pa.string())],
            ["file", "position", "first_line", "last_line", "whole", "record"])


def read_records(spark: SparkSession, path: str, pieces: bool = False) -> DataFrame:
    """``_place`` (``struct<position, first_line, last_line>``) and the file's columns as text, named by its header.

    ``path`` may be a folder of files with the same header; their records are numbered in order of file names.
    With ``pieces`` they are one file stored in pieces, cut between records: the first alone has the header,
    and lines are numbered throughout. An unquoted empty field is NULL, a quoted one an empty text.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"))
    counted = lines.mapInArrow(_counted, "file string, start long, lines long, odd long, outside long, inside long")
    # One row for each split of the input, which is a hundred megabytes or so.
    known, total, file, odd, line, files = {}, 0, None, 0, 0, 0
    for row in counted.orderBy("file", "start").collect():
        if row["file"] != file:
            if odd:
                raise UnfinishedQuoteError(f"{file} ends inside a quoted value")
            if not pieces or file is None:
                line, files = 0, files + 1
            file = row["file"]
        known[row["file"], row["start"]] = odd, line, total - files, files  # headers have no number of their own
        total += row["inside" if odd else "outside"]
        line, odd = line + row["lines"], (odd + row["odd"]) % 2
    if odd:
        raise UnfinishedQuoteError(f"{file} ends inside a quoted value")
    if not known:
        raise ValueError(f"{path} has no header")

    found = lines.mapInArrow(lambda b: _records(b, known), "file long, position long, first_line long, last_line long, whole boolean, record string")
    # A record in pieces is as large as one record, wherever the lines were cut.
    joined = found.where("not whole").groupBy("file", "position").agg(
        F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("first_line", "record"))), lambda p: p["record"]), "\n").alias("record"))
    records = found.where("whole").select(*_PLACE_FIELDS, "record").unionByName(joined.select(*_PLACE_FIELDS, "record"))
    # A carriage return at a record's end belongs to the line end; within a value it would be quoted.
    records = records.withColumn("record", F.regexp_replace("record", "\r\\z", ""))

    headers = [r["record"] for r in records.where("first_line = 1").select("record").distinct().take(2)]
    if len(headers) != 1:
        raise ValueError(f"the files at {path} have different headers")
    names = next(csv.reader(headers[0].split("\n")))
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    fields = records.where("first_line > 1").select(
        F.struct(*_PLACE_FIELDS).alias(PLACE), F.from_csv("record", schema, READ_OPTIONS).alias("fields"))
    return fields.select(PLACE, *(F.when(F.col(f"fields.c{i}") == EMPTY_MARKER, "").otherwise(F.col(f"fields.c{i}")).alias(name)
                                  for i, name in enumerate(names)))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The file's columns without their place, bound by header name.

    All are text, or those of ``schema``, cast to its types. A missing one is an error.
    """
    found = read_records(spark, path).drop(PLACE)
    if schema is None:
        return found
    missing = [f.name for f in schema.fields if f.name not in found.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks column(s) {missing}")
    return found.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
