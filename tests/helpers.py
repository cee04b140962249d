"""Comparison helpers for tests."""

import math
import os
from collections import Counter

import duckdb

TABLES = ["page_snapshots", "address_book", "province_feed", "municipality_feed",
          "department_sheet", "search_requests", "shortlist_picks"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        import datetime

        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(folder, sql, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    out = Counter()
    for row in rel.fetchall():
        out[tuple(_norm(row[i]) for i in idx)] += 1
    return out
