"""The parallel CSV reader against Python's own, on texts with line breaks, quotes and commas made up for the test."""

import csv
import os
import pathlib
import random

import pytest

from pairscore.sources.csv_records import UnfinishedQuoteError, read_records
from pairscore.sources.csv_sheet import write_csv


def made_up_rows(n, seed=1):
    rnd = random.Random(seed)
    bits = ["a", "한국", ",", '"', "\n", "\r\n", "\r", " ", "\t", '""', "NA", "é", "\n\n", "x" * 30]
    return [[str(i), "".join(rnd.choices(bits, k=rnd.randint(0, 7))), "".join(rnd.choices(bits, k=3))] for i in range(n)]


def written(path, rows, end="\n", header=("id", "text", "more")):
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=end, quoting=csv.QUOTE_ALL).writerows([header])
        csv.writer(file, lineterminator=end, quoting=csv.QUOTE_NONNUMERIC).writerows(rows)


def lines_of(rows):
    """First and last line of each record after a header of one line; only line feeds end a line."""
    at, out = 2, []
    for row in rows:
        last = at + sum(v.count("\n") for v in row)
        out.append((at, last))
        at = last + 1
    return out


@pytest.fixture
def small_splits(spark):
    """Splits and batches so small that records lie across them."""
    settings = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "0",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_file_over_many_tasks(spark, scratch, small_splits, end):
    rows, path = made_up_rows(400), os.path.join(scratch, f"one-{len(end)}.csv")
    written(path, rows, end)
    found = read_records(spark, path)
    assert spark.read.text(path).rdd.getNumPartitions() > 5
    got = sorted((*r[0], *r[1:]) for r in found.collect())
    assert [list(r[3:]) for r in got] == rows
    assert [r[0] for r in got] == list(range(len(rows)))
    assert [r[1:3] for r in got] == lines_of(rows)


def test_files_of_a_folder_follow_each_other(spark, scratch, small_splits):
    folder = os.path.join(scratch, "parts")
    os.mkdir(folder)
    rows = made_up_rows(90, seed=2)
    for i in range(3):
        written(os.path.join(folder, f"part-{i}.csv"), rows[30 * i:30 * i + 30])
    got = sorted((*r[0], *r[1:]) for r in read_records(spark, folder).collect())
    assert [r[0] for r in got] == list(range(90)) and [list(r[3:]) for r in got] == rows
    written(os.path.join(folder, "part-3.csv"), rows[:2], header=("id", "text", "other"))
    with pytest.raises(ValueError, match="different headers"):
        read_records(spark, folder)


def test_empty_and_missing_values_blank_lines_and_open_quotes(spark, scratch):
    path = os.path.join(scratch, "odd.csv")
    with open(path, "w", newline="") as file:
        file.write('a,"b c"\n\n1,\n"",  x \n\r\n"2","y"')
    got = [(*r[0], *r[1:]) for r in read_records(spark, path).orderBy("_place").collect()]
    assert got == [(0, 3, 3, "1", None), (1, 4, 4, "", "  x "), (2, 6, 6, "2", "y")]
    assert read_records(spark, path).columns[1:] == ["a", "b c"]
    with open(path + "2", "w") as file:
        file.write('a\n"never closed\n1\n')
    with pytest.raises(UnfinishedQuoteError):
        read_records(spark, path + "2")
    with open(path + "3", "w") as file:
        file.write("a,b\n")
    assert read_records(spark, path + "3").count() == 0


def test_one_file_in_pieces(spark, scratch):
    """Pieces are numbered as the lines of one file, whose header stands in the first alone."""
    rows = [(f"{i:03d}", "two\nlines" if i % 3 else 'a "quote"') for i in range(200)]
    df = spark.createDataFrame(rows, "id string, text string")
    write_csv(df.repartitionByRange(5, "id").sortWithinPartitions("id"), f"{scratch}/pieces", pieces=True)
    write_csv(df.repartitionByRange(1, "id").sortWithinPartitions("id"), f"{scratch}/whole")
    found = [sorted(map(tuple, r.collect())) for r in (read_records(spark, f"{scratch}/pieces", pieces=True), read_records(spark, f"{scratch}/whole"))]
    assert found[0] == found[1] and len(found[0]) == 200
    assert len(list(pathlib.Path(f"{scratch}/pieces").glob("part-*"))) == 5
