"""Order-independent comparison of result rows with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["videos", "annotations", "frame_vectors", "frame_text", "audio_chunks",
          "media_files", "model_weights", "model_classes"]


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the folder's tables, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    return cols, rel.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def norm(v):
    """Plain Python values: floats, tuples for arrays, sorted pairs for maps, naive UTC times."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return norm(v.item())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "" if math.isnan(v) else f"{round(v, 5):.5f}"))
        elif isinstance(v, tuple):
            out.append((2, ""))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, str(v)))
    return out


def close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, int) and isinstance(b, int):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_result, duck_result, rel: float = 1e-6, abs_: float = 1e-9) -> list[str]:
    """Differences between two (columns, rows) results; empty when they agree."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    problems = []
    if list(s_cols) != list(d_cols):
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: {len(s_rows)} vs {len(d_rows)}")
    s_sorted = sorted((tuple(norm(v) for v in r) for r in s_rows), key=_sort_key)
    d_sorted = sorted((tuple(norm(v) for v in r) for r in d_rows), key=_sort_key)
    for a, b in zip(s_sorted, d_sorted):
        if not all(close(x, y, rel, abs_) for x, y in zip(a, b)):
            problems.append(f"row differs:\n  spark {str(a)[:400]}\n  sql   {str(b)[:400]}")
            if len(problems) > 5:
                break
    return problems
