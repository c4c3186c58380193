"""Audits, extents, conditional counts and spot checks over the study's tables.

Several counts over one table are taken in one aggregation with ``count_if``; counts over
different tables are unioned as rows. Rows tied at an extreme are found with an equi
semi-join against the one-row aggregate, which Spark broadcasts, instead of an unpartitioned
window that would pull every row into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.config import DEFAULT


def stage_counts(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each named stage, one row per stage."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("stage"), "rows")
        for name, df in frames.items()
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def conditional_counts(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """One row with the number of rows meeting each named condition."""
    return df.agg(*[F.count_if(cond).cast("long").alias(name) for name, cond in conditions.items()])


def office_counts(grants: DataFrame, offices: Sequence[str], total_label: str = "ALL") -> DataFrame:
    """Rows per listed office (0 when none) and in total, from one pass."""
    aggs = [F.count_if(F.col("publn_auth") == F.lit(o)).alias(f"__o{i}") for i, o in enumerate(offices)]
    aggs.append(F.count(F.lit(1)).alias("__all"))
    counts = grants.agg(*aggs)
    rows = [F.struct(F.lit(o).alias("publn_auth"), F.col(f"__o{i}").cast("long").alias("grants"))
            for i, o in enumerate(offices)]
    rows.append(F.struct(F.lit(total_label).alias("publn_auth"), F.col("__all").cast("long").alias("grants")))
    return counts.select(F.inline(F.array(*rows)))


def distinct_numbers(cohort: DataFrame, after=DEFAULT.recent_after) -> DataFrame:
    """Distinct non-null publication numbers, overall and published strictly after a date."""
    late = F.when(F.col("publn_date") > F.lit(after), F.col("publn_nr"))
    return cohort.agg(
        F.count_distinct("publn_nr").cast("long").alias("numbers"),
        F.count_distinct(late).cast("long").alias("numbers_after"),
    )


def value_extent(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Least and greatest value of each column, in one row (``min_<c>``, ``max_<c>``)."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.agg(*aggs)


def rows_at_extreme(df: DataFrame, column: str, which: str) -> DataFrame:
    """All rows whose ``column`` equals its minimum (``which='min'``) or maximum."""
    agg = F.min(column) if which == "min" else F.max(column)
    extreme = df.agg(agg.alias("__extreme"))
    return df.join(F.broadcast(extreme), F.col(column) == F.col("__extreme"), "left_semi")


def first_grant_duplicates(all_office_grants: DataFrame, office: str = DEFAULT.cohort_office) -> DataFrame:
    """Applications with more than one first grant, and how many of those are at ``office``."""
    return (
        all_office_grants.groupBy("appln_id")
        .agg(
            F.count(F.lit(1)).alias("grants"),
            F.count_if(F.col("publn_auth") == F.lit(office)).cast("long").alias("us_grants"),
        )
        .filter(F.col("grants") > 1)
    )


def publication_search(publications: DataFrame, fragment: str) -> DataFrame:
    """Publications whose stored number contains ``fragment``; null numbers never match."""
    return publications.filter(F.coalesce(F.col("publn_nr").contains(fragment), F.lit(False)))


def key_lookup(df: DataFrame, key: str, values: Sequence) -> DataFrame:
    """Rows whose ``key`` is one of ``values``."""
    return df.filter(F.col(key).isin(list(values)))


def missing_values(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.filter(F.col(column).isNull())


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows of the given columns; null is kept as a value."""
    return df.select(*columns).distinct()


def sorted_listing(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending listing with nulls last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def preview_rows(df: DataFrame, order_by: Sequence[str], n: int = 6) -> DataFrame:
    """The first ``n`` rows under a total order, so the preview is repeatable."""
    return df.orderBy(*order_by).limit(n)
