"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per Parquet table of ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", str(x)) for x in row)


def _close(a, b, rel=1e-6) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[i]) for i in range(len(cols))) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def diff(spark_df, con, sql: str, ordered: bool = False, drop: tuple = ()) -> str | None:
    """None when the results agree, else a short description of the first difference."""
    scols, srows = rows_of_spark(spark_df)
    dcols, drows = rows_of_duck(con, sql)
    keep = [c for c in scols if c not in drop]
    if [c for c in dcols if c not in drop] != keep:
        return f"columns differ: spark {scols} vs sql {dcols}"
    si = [scols.index(c) for c in keep]
    di = [dcols.index(c) for c in keep]
    srows = [tuple(r[i] for i in si) for r in srows]
    drows = [tuple(r[i] for i in di) for r in drows]
    if len(srows) != len(drows):
        return f"row counts differ: spark {len(srows)} vs sql {len(drows)}"
    if not ordered:
        srows, drows = sorted(srows, key=_key), sorted(drows, key=_key)
    for n, (a, b) in enumerate(zip(srows, drows)):
        if not all(_close(x, y) for x, y in zip(a, b)):
            return f"row {n} differs: spark {a} vs sql {b}"
    return None
