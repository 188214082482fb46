"""Result comparison helpers: DuckDB over the same Parquet tables, and
order-insensitive comparison of row multisets with rounded floats."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("train_pairs", "dev_pairs", "test_pairs", "submission_template", "model_scores",
          "score_requests", "vocab", "token_vectors", "synonyms")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        r = round(f, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    return v


def rows_of_duck(con, sql: str, digits: int = 6):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(norm(v, digits) for v in r) for r in res.fetchall()]


def rows_of_spark(df, cols, digits: int = 6):
    return [tuple(norm(r[c], digits) for c in cols) for r in df.select(*cols).collect()]


def sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def assert_same_rows(actual, expected, label: str = ""):
    a = sorted(actual, key=sort_key)
    e = sorted(expected, key=sort_key)
    if a != e:
        missing = [r for r in e if r not in a][:5]
        extra = [r for r in a if r not in e][:5]
        raise AssertionError(f"{label}: {len(a)} rows vs {len(e)} expected\n"
                             f"expected but absent: {missing}\nunexpected: {extra}")
