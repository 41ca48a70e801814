"""Run a query and its reference SQL on the same tables and compare the rows as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("tariff_uploads", "tariff_files", "tariff_lines", "tariff_mapping", "catalogue_codes",
          "map_versions", "plan_links", "pack_versions", "pack_zones", "rate_entries",
          "rate_elements", "rate_params")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def sql_rows(folder: str, sql: str) -> tuple[list[str], list]:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df, folder: str, sql: str) -> str | None:
    """None when the query's rows equal the SQL's rows, else a short description."""
    cols, expected = sql_rows(folder, sql)
    got = [tuple(r) for r in df.collect()]
    if list(df.columns) != cols:
        return f"columns differ: {df.columns} vs {cols}"
    a, b = normalise(got), normalise(expected)
    if a == b:
        return None
    ca, cb = Counter(a), Counter(b)
    extra = list((ca - cb).elements())[:3]
    missing = list((cb - ca).elements())[:3]
    return f"{len(a)} rows vs {len(b)} expected; extra {extra}; missing {missing}"
