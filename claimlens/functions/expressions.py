"""Column expressions shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_prefix(pattern: str) -> str:
    """The fixed text before the first wildcard of a SQL LIKE pattern."""
    match = re.match(r"[^%_\\]*", pattern)
    return match.group(0) if match else ""


def like_pattern(column: str | Column, pattern: str) -> Column:
    """Case-sensitive SQL ``LIKE`` on the stored text, for use as a filter (null never passes).

    The literal prefix is added as a separate ``startswith`` predicate, which is pushed into
    Parquet scans for row-group skipping while a ``LIKE`` with an inner wildcard is not.
    """
    col = F.col(column) if isinstance(column, str) else column
    cond = col.like(pattern)
    prefix = literal_prefix(pattern)
    if prefix and prefix != pattern:
        cond = col.startswith(prefix) & cond
    return cond


def not_equal_or_null_kept(column: str, value: str) -> Column:
    """``NOT (column <> value)`` with SQL's three-valued logic: a null row is kept.

    This is how a ``DELETE ... WHERE column <> value`` treats nulls.
    """
    return ~F.coalesce(F.col(column) != F.lit(value), F.lit(False))


def impact_score(impact: str | Column = "impact") -> Column:
    """Score of a legal-event impact code: '+' 1, blank 0, '-' -1, anything else null.

    Trailing blanks are removed first, so the one-blank neutral code and the empty string both
    score 0, as they would in a fixed-width character column.
    """
    col = F.col(impact) if isinstance(impact, str) else impact
    trimmed = F.rtrim(col)
    return (
        F.when(trimmed == "+", F.lit(1))
        .when(trimmed == "", F.lit(0))
        .when(trimmed == "-", F.lit(-1))
        .cast("int")
    )


def collapse_levels(column: str | Column, levels: Iterable[str], into: str) -> Column:
    """Fold the listed categories, and null, into one label."""
    col = F.col(column) if isinstance(column, str) else column
    return F.when(col.isNull() | col.isin(list(levels)), F.lit(into)).otherwise(col)


def significance_stars(p: str | Column = "p") -> Column:
    """'***' below 0.01, '**' below 0.05, '*' below 0.1, else empty."""
    col = F.col(p) if isinstance(p, str) else p
    return (
        F.when(col < 0.01, "***")
        .when(col < 0.05, "**")
        .when(col < 0.1, "*")
        .otherwise("")
    )


def days_since_epoch(column: str | Column) -> Column:
    """Days from 1970-01-01 as a double, for summarising dates numerically."""
    col = F.col(column) if isinstance(column, str) else column
    return F.unix_date(col).cast("double")
