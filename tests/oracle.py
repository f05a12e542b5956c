"""Compare a Spark result with the result of reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import collections
import glob
import math
import os

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10] if len(v.isoformat()) >= 10 and type(v).__name__ == "date" else v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if type(v).__name__ == "Decimal":
        return float(f"{float(v):.9g}")
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def diff(spark_df, sql: str, data_dir: str, limit: int = 5):
    """Return (ok, message) comparing the two results as multisets of rows."""
    got_rows = [tuple(r) for r in spark_df.collect()]
    con = duck(data_dir)
    exp_rows = con.execute(sql).fetchall()
    got, exp = bag(got_rows), bag(exp_rows)
    if got == exp:
        return True, f"{len(got_rows)} rows match"
    missing = list((exp - got).items())[:limit]
    extra = list((got - exp).items())[:limit]
    return False, (f"spark {len(got_rows)} rows, duckdb {len(exp_rows)} rows\n"
                   f"missing from spark: {missing}\nextra in spark: {extra}")
