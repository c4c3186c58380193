"""Generic column work used across the study: projection, filters, zero fill, casts, factors.

All of these are projections or filters, so they stay inside whole-stage code generation and
cost no shuffle. ``encode_factor`` needs the level list; it reads the distinct levels with one
small aggregation (bounded by ``max_levels``) unless the caller gives them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Select columns in the given order; a mapping also renames them (old -> new)."""
    if isinstance(mapping, Mapping):
        return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])
    return df.select(*mapping)


def predicate_filter(df: DataFrame, **conditions) -> DataFrame:
    """Rows meeting every condition, combined with AND.

    A condition is ``column=value`` (equality), ``column=(lo, hi)`` for a range with either end
    optional and both strict, ``column=[v1, v2]`` for list membership, or a Column. As in SQL,
    a null never meets a condition.
    """
    combined: Column | None = None
    for name, cond in conditions.items():
        col = F.col(name)
        if isinstance(cond, Column):
            test = cond
        elif isinstance(cond, tuple):
            lo, hi = cond
            test = F.lit(True)
            if lo is not None:
                test = test & (col > F.lit(lo))
            if hi is not None:
                test = test & (col < F.lit(hi))
        elif isinstance(cond, (list, set, frozenset)):
            test = col.isin(list(cond))
        else:
            test = col == F.lit(cond)
        combined = test if combined is None else combined & test
    return df if combined is None else df.filter(combined)


def zero_fill(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace nulls with 0 in the given numeric columns (all numeric columns by default)."""
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    targets = [c for c in (columns if columns is not None else numeric) if c in numeric]
    return df.fillna(0, subset=targets) if targets else df


def cast_columns(df: DataFrame, types: Mapping[str, str], lenient: bool = False) -> DataFrame:
    """Cast the named columns; with ``lenient`` a value that does not convert becomes null."""
    cast = (lambda c, t: F.col(c).try_cast(t)) if lenient else (lambda c, t: F.col(c).cast(t))
    return df.select(*[cast(c, types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def factor_levels(df: DataFrame, column: str, baseline: str | None = None, max_levels: int = 1000) -> list[str]:
    """Levels of a categorical column: the baseline first, then the others in ascending order.

    Reads the distinct non-null values with one aggregation; more than ``max_levels`` of them
    means the column is not categorical, which raises instead of collecting an unbounded list.
    """
    found = df.select(column).filter(F.col(column).isNotNull()).distinct().limit(max_levels + 1).collect()
    values = sorted(str(r[0]) for r in found)
    if len(values) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} levels")
    if baseline is not None:
        values = [baseline] + [v for v in values if v != baseline]
    return values


def encode_factor(
    df: DataFrame,
    column: str,
    baseline: str | None = None,
    levels: Sequence[str] | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Add one 0/1 column per non-baseline level, named ``<prefix><level>``.

    The first level is the baseline and gets no column. A null in ``column`` gives 0 in
    every indicator.
    """
    levels = list(levels) if levels is not None else factor_levels(df, column, baseline)
    prefix = column if prefix is None else prefix
    indicators = [
        F.coalesce((F.col(column) == F.lit(level)).cast("int"), F.lit(0)).alias(f"{prefix}{level}")
        for level in levels[1:]
    ]
    return df.select("*", *indicators)
