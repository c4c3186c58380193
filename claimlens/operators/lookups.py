"""Size-checked broadcast of lookup tables.

A side is broadcast only after a count proves it is within a row bound; beyond the bound the
DataFrame is returned as it is and Spark plans a shuffled join (adaptive execution may still
convert it at runtime from measured sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound for broadcasting a lookup. Far above any code list (ISO 3166 has under 250
# countries; event-code lists have a few thousand rows), far below executor memory.
LOOKUP_MAX_ROWS = 1_000_000


def bounded_broadcast(
    df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS, bounded_by: DataFrame | None = None
) -> DataFrame:
    """``broadcast(df)`` if it holds at most ``max_rows`` rows, else ``df`` unchanged.

    ``bounded_by`` is a table that ``df`` is drawn from (a filter or semi-join of it). It is
    counted instead of ``df``, so the check scans one small source table rather than running
    the plan that derives ``df``.
    """
    probe = df if bounded_by is None else bounded_by
    return F.broadcast(df) if within_bound(probe, max_rows) else df


def within_bound(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows, reading at most one row past the bound."""
    return df.limit(max_rows + 1).count() <= max_rows
