"""Multiset comparison of Spark rows with DuckDB rows, tolerant of type representation."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def difference(spark_df, con, sql: str) -> str | None:
    """None when the DataFrame and the SQL result hold the same rows, else a short description."""
    rows = spark_df.collect()
    res = con.execute(sql)
    drows, dcols = res.fetchall(), [d[0] for d in res.description]
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in dcols]:
        return f"columns {spark_df.columns} vs {dcols}"
    a = Counter(tuple(norm(v) for v in r) for r in rows)
    b = Counter(tuple(norm(v) for v in r) for r in drows)
    if a == b:
        return None
    return (f"{sum(a.values())} vs {sum(b.values())} rows; spark only {list((a - b).elements())[:3]}; "
            f"sql only {list((b - a).elements())[:3]}")
