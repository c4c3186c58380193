"""Compare DataFrames with DuckDB results over the same tables."""

from __future__ import annotations

import datetime as dt
import math

from claimlens.sources.schemas import FURTHER_SOURCES, SOURCES


def duck_connection(folder: str):
    """A DuckDB connection with every source table registered as a view under its name."""
    import duckdb

    con = duckdb.connect()
    for name in SOURCES | FURTHER_SOURCES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0 or math.isinf(value):
            return value
        return float(f"{value:.{digits}g}")
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    if isinstance(value, bool):
        return int(value)
    return value


def normalized(rows, digits: int = 9):
    """Rows as a sorted list of tuples with floats rounded to ``digits`` significant digits."""
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, duck_result, digits: int = 9):
    """Compare a Spark DataFrame with a DuckDB result as multisets, columns by name."""
    duck_cols = [d[0] for d in duck_result.description]
    duck_rows = duck_result.fetchall()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in duck_cols]
    got = normalized([tuple(r) for r in spark_df.collect()], digits)
    want = normalized(duck_rows, digits)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    assert got == want
