"""Compare a Spark DataFrame with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("drop_folders", "report_files", "report_lines", "form_files", "form_rows",
          "ingest_ledger")


def data_dir(sf: str) -> str:
    """Folder of one scale factor below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, decimal.Decimal):
        return (2, round(float(v), 6))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    return (6, str(v))


def rows_of(records, cols):
    return sorted(tuple(_norm(r[c]) for c in cols) for r in records)


def compare(df, con, sql: str, float_tol: float = 1e-6):
    """Return (spark_rows, duck_rows) normalized and sorted; equal when the query matches."""
    cols = df.columns
    spark_rows = rows_of([r.asDict() for r in df.collect()], cols)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    duck_rows = rows_of([dict(zip(names, r)) for r in res.fetchall()], cols)
    return spark_rows, duck_rows


def assert_same(df, con, sql: str):
    s, d = compare(df, con, sql)
    if s != d:
        ss, dd = set(s), set(d)
        only_s = sorted(ss - dd)[:5]
        only_d = sorted(dd - ss)[:5]
        raise AssertionError(
            f"spark {len(s)} rows, reference {len(d)} rows\n"
            f"only in spark: {only_s}\nonly in reference: {only_d}")
