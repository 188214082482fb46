"""CSV sheets and pair readers: exact round trips and errors on bad input."""

import pytest
from pyspark.sql import functions as F

from pairscore.operators.submission import SubmissionMismatchError, fill_by_id, read_sheet, write_sheet
from pairscore.plans import data_quality, submissions
from pairscore.session import work_path
from pairscore.sources import csv_records, csv_sheet
from pairscore.sources.pairs import MissingColumnError, bind_pairs, read_pairs_csv
from tests.conftest import data_dir

# Made-up rows with quoting hazards: commas, quotes, line breaks, outer
# white space, Korean text, the text NA, empty strings and NULLs.
TRICKY = [
    ("1", "a, b", 'he said "hi"', 1.5),
    ("2", "line\nbreak", "crlf\r\nbreak", 0.0),
    ("3", "  outer  ", "\tlead tab", None),
    ("4", "한국어 문장", "NA", float("nan")),
    ("5", "", None, 5.0),
    ("6", '""', "\"", -0.4),
]


def _same(a, b):
    def key(r):
        return tuple("nan" if isinstance(v, float) and v != v else v for v in r)
    return sorted(map(key, a), key=repr) == sorted(map(key, b), key=repr)


def test_csv_round_trip_of_tricky_rows(spark):
    df = spark.createDataFrame(TRICKY, "id string, sentence_1 string, sentence_2 string, label double")
    back = data_quality.csv_round_trip(spark, df, work_path(spark, "csv_test", unique=True))
    assert _same([tuple(r) for r in back.collect()], TRICKY)


def test_lines_are_quoted_as_in_the_dialect(spark):
    path = work_path(spark, "csv_lines", unique=True)
    df = spark.createDataFrame([(" a ", 1, "x y"), (None, 2, ""), ('"', 3, "a,b")], "text string, `n, n` int, more string")
    csv_sheet.write_csv(df.orderBy("n, n"), path, single_file=True)
    written = "\n".join(r[0] for r in spark.read.text(path, wholetext=True).collect())
    assert written == 'text,"n, n",more\n" a ",1,x y\n,2,""\n"""",3,"a,b"\n'


def test_a_changed_round_trip_is_an_error(spark, monkeypatch):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "text string")
    monkeypatch.setattr(data_quality, "read_csv", lambda *_: df.distinct())
    with pytest.raises(ValueError, match="1 distinct row"):
        data_quality.csv_round_trip(spark, df, work_path(spark, "csv_changed", unique=True))


def test_csv_round_trip_of_pair_tables(spark):
    d = data_dir("sf0.01")
    back = data_quality.csv_round_trip_pairs(spark, d)
    for name in ("train_pairs", "test_pairs"):
        src = bind_pairs(spark.read.parquet(f"{d}/{name}.parquet"), keep_source=True) \
            .select("id", "source", "sentence_1", "sentence_2", "label")
        got = back.filter(F.col("table_name") == name).drop("table_name")
        assert _same([tuple(r) for r in got.collect()], [tuple(r) for r in src.collect()])


def test_csv_columns_bind_by_name(spark):
    path = work_path(spark, "csv_order", unique=True)
    df = spark.createDataFrame([("x2", "extra", "x1", "7")], "sentence_2 string, other string, sentence_1 string, id string")
    csv_sheet.write_csv(df, path)
    back = bind_pairs(csv_records.read_csv(spark, path))
    assert back.first().asDict() == {"id": "7", "sentence_1": "x1", "sentence_2": "x2", "label": None}


def test_missing_columns_are_errors(spark):
    df = spark.createDataFrame([("a", "b")], "sentence_1 string, sentence_2 string")
    with pytest.raises(MissingColumnError):
        bind_pairs(df)
    with pytest.raises(MissingColumnError):
        data_quality.drop_columns_from(df, ["id"])
    with pytest.raises(MissingColumnError):
        data_quality.drop_columns_from(df, ["Sentence_1"])


def test_submission_id_mismatch_fails(spark):
    template = spark.createDataFrame([(1, "a", 0.0), (2, "b", 0.0), (3, "b", 0.0)], "line_no long, id string, target double")
    scores = spark.createDataFrame([("a", 1.0), ("c", 2.0)], "id string, target double")
    with pytest.raises(SubmissionMismatchError) as err:
        fill_by_id(template, scores)
    assert "'missing': 1" in str(err.value) and "'extra': 1" in str(err.value)
    assert "'repeated_in_template': 1" in str(err.value)


def test_sheet_reads_back_in_line_order(spark):
    d = data_dir("sf0.01")
    rows = submissions.write_submission(spark, d).orderBy("line").collect()
    template = spark.read.parquet(f"{d}/submission_template.parquet").orderBy("line_no").collect()
    assert [(r["id"], r["target"]) for r in rows] == [(t["id"], t["target"]) for t in template]
    assert [r["line"] for r in rows] == list(range(1, len(template) + 1))


def test_lexical_submission_sheet(spark):
    d = data_dir("sf0.01")
    filled = submissions.fill_submission(spark, d)
    path = work_path(spark, "sheet", unique=True)
    write_sheet(filled, path)
    with open(next(p for p in __import__("glob").glob(f"{path}/part-*"))) as f:
        assert f.readline().strip() == "id,target"
    back = read_sheet(spark, path).orderBy("line").collect()
    want = filled.orderBy("line_no").collect()
    assert [(r["id"], r["target"]) for r in back] == [(r["id"], r["target"]) for r in want]


def test_predicted_targets_are_multiples_of_a_tenth(spark):
    rows = submissions.predict_submission(spark, data_dir("sf0.001")).collect()
    assert rows and all(abs(r["target"] * 10 - round(r["target"] * 10)) < 1e-9 for r in rows)


def test_pair_csv_reader(spark):
    path = work_path(spark, "pair_csv", unique=True)
    df = spark.createDataFrame(TRICKY, "id string, sentence_1 string, sentence_2 string, label double")
    csv_sheet.write_csv(df.select("sentence_2", "label", "id", "sentence_1"), path)
    back = read_pairs_csv(spark, path)
    assert back.columns == ["id", "sentence_1", "sentence_2", "label"]
    assert _same([tuple(r) for r in back.collect()], TRICKY)
