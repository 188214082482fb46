"""The experiment on small CSV files with other column names, made up for the test."""

import csv
import os

import pytest

from pairscore.operators.submission import SubmissionMismatchError
from pairscore.plans.csv_jobs import Columns, report_csv_errors, run_csv_experiment
from pairscore.sources.pairs import MissingColumnError

COLUMNS = Columns(sentence_1="left", sentence_2="right", label="how alike", target="answer")


@pytest.fixture
def files(tmp_path):
    def write(name, header, rows):
        path = os.path.join(tmp_path, f"{name}.csv")
        with open(path, "w", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows([header, *rows])
        return path
    labelled = [[f"p{i}", "a b c", "a b c" if i % 2 else "x\ny", 5.0 if i % 2 else 0.0] for i in range(40)]
    broken = [["q1", "a", "b", "7"], ["q2", "a\n\nb", "b", ""], ["q3", "a", "b", "much"], ["q3", "a", "b", "nan"]]
    header = ["id", "left", "right", "how alike"]
    return {"train": write("train", header, labelled + broken), "dev": write("dev", header, labelled[:10]),
            "predict": write("predict", ["right", "left"], [["a b c", "a b c"], ["x", ""], ["", ""], ["a b", "a b"]]),
            "template": write("template", ["note", "answer"], [["third, first", 0], ["", 0], ["n", 0], ["n", 0]]),
            "short": write("short", ["answer"], [[0]])}


def test_answers_follow_the_lines(spark, files, tmp_path):
    out = str(tmp_path / "out")
    found = run_csv_experiment(spark, files["train"], files["dev"], files["predict"], files["template"], out, COLUMNS).orderBy("line").collect()
    assert [r["line"] for r in found] == [1, 2, 3, 4]
    assert found[0]["prediction"] == found[3]["prediction"] > found[1]["prediction"]
    sheet = next(os.path.join(out, "sheet", f) for f in os.listdir(os.path.join(out, "sheet")) if f.startswith("part-"))
    with open(sheet, newline="") as file:
        lines = list(csv.reader(file))
    assert lines == [["note", "answer"], *([note, str(r["target"])] for note, r in zip(["third, first", "", "n", "n"], found))]
    assert {r["id"] for r in spark.read.parquet(f"{out}/quarantine").collect()} == {"q1", "q2", "q3"}
    metrics = spark.read.parquet(f"{out}/metrics").first()
    assert metrics["rows"] == 10 and metrics["l1_loss"] < 2 and metrics["pearson"] > 0.99


def test_unequal_lines_and_missing_columns_write_nothing(spark, files, tmp_path):
    out = str(tmp_path / "out")
    with pytest.raises(SubmissionMismatchError, match="4 records.* has 1"):
        run_csv_experiment(spark, files["train"], files["dev"], files["predict"], files["short"], out, COLUMNS)
    with pytest.raises(MissingColumnError):
        run_csv_experiment(spark, files["train"], files["dev"], files["predict"], files["template"], out)
    assert not os.path.exists(out)


def test_unusable_records_are_reported_by_line(spark, files):
    # The 20 texts with a line break take two lines each, after the header.
    found = report_csv_errors(spark, files["train"], COLUMNS).orderBy("first_line").collect()
    assert [tuple(r) for r in found] == [(62, 62, "q1", "label_out_of_range"), (63, 65, "q2", "null_label"),
                                         (66, 66, "q3", "null_label"), (67, 67, "q3", "nan_label")]
