"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os
from collections import Counter

import duckdb


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, json_cols_value=False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if json_cols_value and isinstance(v, str):
        try:
            doc = json.loads(v)
        except ValueError:
            return v
        if isinstance(doc, dict) and json_cols_value == "drop_nulls":
            doc = {k: x for k, x in doc.items() if x is not None}
        return json.dumps(doc, sort_keys=True)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str, json_cols: tuple[str, ...] = (),
                missing_is_null: bool = False) -> int:
    """Compare as multisets; ``json_cols`` hold JSON compared parsed (a missing field
    equal to null when ``missing_is_null``)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(tables_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    mode = "drop_nulls" if missing_is_null else True
    flags = [mode if c in json_cols else False for c in s_cols]
    left = Counter(tuple(_norm(v, f) for v, f in zip(r, flags)) for r in s_rows)
    right = Counter(tuple(_norm(v, f) for v, f in zip(r, flags)) for r in d_rows)
    if left != right:
        only_s = list((left - right).items())[:5]
        only_d = list((right - left).items())[:5]
        raise AssertionError(f"rows differ: spark-only {only_s} duck-only {only_d}")
    return sum(left.values())
