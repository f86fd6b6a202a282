"""Compare a Spark result with DuckDB SQL run over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("train_leads", "test_leads", "lead_events", "model_scores", "submission_candidates")


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal, int)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def _sort_key(row):
    # Sort on values rounded coarsely, so float noise does not reorder rows.
    return repr(tuple(round(v, 4) if isinstance(v, float) else v for v in row))


def same(a, b, tol: float = 1e-7) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def diff_rows(spark_df, sql: str, data_dir: str, tol: float = 1e-7) -> tuple[list[str], list]:
    """Rows that differ between the Spark frame and the SQL, as (spark, duck) pairs."""
    cols, ref = duck_rows(sql, data_dir)
    assert cols == spark_df.columns, f"columns differ: {spark_df.columns} vs {cols}"
    got = sorted((tuple(normalize(x) for x in r) for r in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(normalize(x) for x in r) for r in ref), key=_sort_key)
    bad = []
    if len(got) != len(want):
        bad.append(("row count", len(got), len(want)))
    bad += [(a, b) for a, b in zip(got, want) if not all(same(x, y, tol) for x, y in zip(a, b))]
    return cols, bad
