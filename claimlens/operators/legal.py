"""Legal-status events of the cohort and the net legal-event score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.expressions import impact_score
from claimlens.operators.lookups import bounded_broadcast


def cohort_legal_events(legal_events: DataFrame, cohort: DataFrame) -> DataFrame:
    """Events of cohort applications; repeats and null or unknown codes kept."""
    return legal_events.join(cohort.select("appln_id"), "appln_id", "left_semi").select(
        legal_events.columns
    )


def used_legal_codes(legal_codes: DataFrame, events: DataFrame) -> DataFrame:
    """Code rows referred to by the events; a code listed twice gives both rows."""
    # A few codes hold most events; distinct ids are found before the shuffle.
    ids = events.select("lec_id").filter(F.col("lec_id").isNotNull()).distinct()
    return legal_codes.join(ids, "lec_id", "left_semi").select(legal_codes.columns)


def legal_event_details(
    cohort: DataFrame, events: DataFrame, codes: DataFrame, code_table: DataFrame | None = None
) -> DataFrame:
    """Cohort row x event x code, with the scored impact.

    Inner joins: events without a code row drop out and a code listed twice doubles its
    events. The code list is a bounded lookup and is broadcast after a size check; when
    ``codes`` is cut down from ``code_table``, the check counts that source table.
    """
    code_side = bounded_broadcast(codes.select("lec_id", "impact"), bounded_by=code_table)
    return (
        cohort.select("pat_publn_id", "appln_id")
        .join(events.select("appln_id", "lec_id"), "appln_id", "inner")
        .join(code_side, "lec_id", "inner")
        .select(
            "pat_publn_id",
            "appln_id",
            "lec_id",
            "impact",
            impact_score("impact").alias("impact_num"),
        )
    )


def legal_impact_sum(details: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Net score per application; by default one unscored event makes the sum null."""
    total = F.sum("impact_num")
    if not skip_nulls:
        total = F.when(F.count("impact_num") == F.count(F.lit(1)), total)
    return details.groupBy("appln_id").agg(total.cast("long").alias("legal_sum_impact"))


def legal_impact_values(details: DataFrame) -> DataFrame:
    """Distinct stored impact values with their score and number of detail rows."""
    return details.groupBy("impact").agg(
        F.first("impact_num", ignorenulls=True).cast("int").alias("impact_num"),
        F.count(F.lit(1)).alias("rows"),
    )


def duplicate_keys(df: DataFrame, keys: list[str] | str, name: str = "rows") -> DataFrame:
    """Non-null key values occurring on more than one row, with their row count."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    present = df
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    return (
        present.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(name))
        .filter(F.col(name) > 1)
    )
