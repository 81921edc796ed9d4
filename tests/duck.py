"""Run reference SQL on DuckDB over the landed tables and compare with a DataFrame."""

from __future__ import annotations

import datetime
import decimal

import duckdb
import numpy as np
import pandas as pd

from bazaar.schemas import RAW_SCHEMAS


def duck_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for table in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con.sql(sql).to_arrow_table().to_pandas()


def _text(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, decimal.Decimal):
        return "0" if v == 0 else format(v.normalize(), "f")
    if isinstance(v, (float, np.floating)):
        return repr(round(float(v), 9))
    if isinstance(v, np.integer):
        return str(int(v))
    if isinstance(v, pd.Timestamp):
        return str(v.to_pydatetime())
    if isinstance(v, (datetime.datetime, datetime.date)):
        return str(v)
    return str(v)


def canonical(pdf: pd.DataFrame) -> list[tuple]:
    """Rows as sorted tuples of canonical text, so the comparison ignores order and types."""
    rows = [tuple(_text(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is not None, x or "") for x in r))


def assert_same_rows(df, sql: str, folder: str) -> None:
    got = df.toPandas()
    want = duck_frame(sql, folder)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = canonical(got), canonical(want)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
