"""Writing CSV in the pair files' dialect.

The dialect is the one pandas writes by default: a header line, comma
separated, values quoted with double quotes when they hold a comma, a
quote, a line break or outer white space, a quote inside a value doubled,
NULL as an empty unquoted field and the empty string as ``""``. Spark's own
CSV writer leaves outer white space bare, so lines are built here and
written as text. ``csv_records`` reads the files.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _text(field: T.StructField) -> Column:
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        # Double.toString round-trips every double, NaN and infinities included.
        column = column.cast("double")
    return column.cast("string")


def _field(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(r'[",\r\n]|\A\s|\s\z|\A\z'), quoted).otherwise(text), F.lit(""))


def _quoted_name(name: str) -> str:
    return '"' + name.replace('"', '""') + '"' if name != name.strip() or set(name) & set('",\r\n') or not name else name


def write_csv(df: DataFrame, path: str, single_file: bool = False, pieces: bool = False) -> None:
    """Write ``df`` as CSV files with a header, rows in the order of the partitions.

    ``single_file`` funnels the rows through one task to produce one sheet;
    use it only for sheets of bounded size (a submission), never for tables
    that grow with the data. With ``pieces`` the files, in order of their
    names, make up one large file: only the first has the header.
    """
    header = ",".join(map(_quoted_name, df.columns))

    def headed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not pieces or TaskContext.get().partitionId() == 0:
            yield pa.RecordBatch.from_arrays([pa.array([header])], ["line"])
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0)], ["line"])

    line = F.concat_ws(",", *(_field(_text(f)) for f in df.schema.fields))
    if len(df.columns) == 1:
        line = F.when(line == "", '""').otherwise(line)  # a blank line is no record
    lines = df.select(line.alias("line"))
    if single_file:
        lines = lines.coalesce(1)
    lines.mapInArrow(headed, "line string").write.mode("errorifexists").text(path, lineSep="\n")
