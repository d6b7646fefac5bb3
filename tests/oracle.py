"""Compare a Spark result with a DuckDB statement of the same result.

Rows are compared as multisets.  Doubles match within a relative tolerance,
lists and structs element by element, and maps as dictionaries.
"""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal

import duckdb

TABLES = (
    "crawl_lines",
    "video_docs",
    "video_meta",
    "video_stats",
    "weight_profiles",
    "share_bands",
    "centre_sets",
)


def duckdb_connection(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, datetime) and v.tzinfo:
        # Spark returns instants in local time without a zone
        return v.astimezone().replace(tzinfo=None)
    if isinstance(v, Decimal):
        return _norm(float(v), digits)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _dict_rows(con, sql):
    # DuckDB returns maps as dicts already; structs as dicts too.
    return duck_rows(con, sql)


def _struct_fix(v):
    if isinstance(v, dict) and v and all(isinstance(k, str) for k in v):
        return tuple(v.values())
    if isinstance(v, list):
        return [_struct_fix(x) for x in v]
    return v


def assert_same_rows(df, con, sql: str, digits: int = 9, maps: tuple[str, ...] = ()) -> None:
    """Assert the Spark DataFrame and the SQL return the same bag of rows."""
    cols, drows = duck_rows(con, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    map_idx = {i for i, c in enumerate(df.columns) if c in maps}
    srows = spark_rows(df)

    def prep(rows, is_duck):
        out = []
        for r in rows:
            vals = []
            for i, v in enumerate(r):
                if is_duck and i not in map_idx:
                    v = _struct_fix(v)
                vals.append(_norm(v, digits))
            out.append(tuple(vals))
        return Counter(out)

    a, b = prep(srows, False), prep(drows, True)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(srows)} duckdb {len(drows)}\n"
            f"only in spark: {only_spark}\nonly in duckdb: {only_duck}"
        )
