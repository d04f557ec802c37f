"""Compare a job's DataFrame with the rows a DuckDB statement gives over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import math
import json
import os

import duckdb


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(v):
    """A hashable, engine-neutral form of a value: floats to 9 significant digits, lists and maps to tuples."""
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normal(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def value(v, is_json: bool):
    """``v`` in comparable form; JSON text is compared as its parsed value."""
    if is_json and v is not None:
        v = json.loads(v)
    return normal(v)


def spark_rows(df, json_cols: frozenset = frozenset()) -> tuple[list[str], collections.Counter]:
    cols = df.columns
    rows = collections.Counter(tuple(value(r[c], c in json_cols) for c in cols) for r in df.collect())
    return cols, rows


def sql_rows(con, sql: str, cols: list[str], json_cols: frozenset = frozenset()) -> collections.Counter:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    assert not missing, f"statement lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    return collections.Counter(tuple(value(r[i], c in json_cols) for i, c in zip(idx, cols)) for r in rel.fetchall())


def differences(expected: collections.Counter, actual: collections.Counter, limit: int = 5) -> str:
    only_e = list((expected - actual).elements())[:limit]
    only_a = list((actual - expected).elements())[:limit]
    return f"only in SQL: {only_e}\nonly in Spark: {only_a}"
