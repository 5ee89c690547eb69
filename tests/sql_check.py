"""Run the SQL that states a result in DuckDB over a table folder and compare multisets."""

import math
import os
from collections import Counter

import duckdb

TABLES = ("ratings", "movies", "users", "people", "scores", "page_logs", "text_lines",
          "keyword_lines")


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(folder, sql):
    return [tuple(norm(x) for x in r) for r in duck(folder).execute(sql).fetchall()]


def assert_same_rows(df, folder, sql, ordered=False):
    got, want = spark_rows(df), duck_rows(folder, sql)
    if ordered:
        assert got == want
    else:
        assert Counter(got) == Counter(want), (len(got), len(want))
