"""Technology cohort: class match, inventions, first grants, office cohort and litigation flag.

Every step is a filter or a semi-join, so no step can add rows, and Catalyst can push the
filters into the Parquet scans. Membership tests use ``left_semi`` joins, never a ``distinct``
on the key list, so a key repeated on the small side costs nothing and adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.config import DEFAULT, StudyConfig
from claimlens.functions.expressions import like_pattern, not_equal_or_null_kept


def led_class_rows(classifications: DataFrame, pattern: str = DEFAULT.class_pattern) -> DataFrame:
    """Class rows whose symbol matches the technology pattern (case-sensitive LIKE)."""
    return classifications.filter(like_pattern("ipc_class_symbol", pattern))


def led_class_symbols(classifications: DataFrame, pattern: str = DEFAULT.class_pattern) -> DataFrame:
    """Distinct matching class symbols with the number of rows carrying each."""
    return (
        led_class_rows(classifications, pattern)
        .groupBy("ipc_class_symbol")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def led_application_classes(
    classifications: DataFrame, pattern: str = DEFAULT.class_pattern
) -> DataFrame:
    """All class rows, matching or not, of every application with a matching class."""
    hits = led_class_rows(classifications, pattern).select("appln_id")
    return classifications.join(hits, "appln_id", "left_semi")


def invention_cohort(
    applications: DataFrame,
    classifications: DataFrame,
    config: StudyConfig = DEFAULT,
) -> DataFrame:
    """Applications of the configured right type (patents of invention) with a matching class."""
    hits = led_class_rows(classifications, config.class_pattern).select("appln_id")
    return applications.filter(F.col("ipr_type") == config.ipr_type).join(hits, "appln_id", "left_semi")


def first_grant_publications(
    publications: DataFrame,
    inventions: DataFrame,
    offices: Sequence[str] | None = DEFAULT.triad_offices,
) -> DataFrame:
    """First-grant publications of the given applications; ``offices=None`` keeps every office."""
    grants = publications.filter(F.col("publn_first_grant") == 1)
    if offices is not None:
        grants = grants.filter(F.col("publn_auth").isin(list(offices)))
    return grants.join(inventions.select("appln_id"), "appln_id", "left_semi").select(
        publications.columns
    )


def keep_authority(publications: DataFrame, office: str = DEFAULT.cohort_office) -> DataFrame:
    """Drop rows of other offices, as ``DELETE WHERE publn_auth <> office`` would."""
    return publications.filter(not_equal_or_null_kept("publn_auth", office))


def office_cohort(
    publications: DataFrame,
    inventions: DataFrame,
    office: str = DEFAULT.cohort_office,
) -> DataFrame:
    """First grants of the inventions at one office: the cohort, one row per publication."""
    return first_grant_publications(publications, inventions, (office,))


def litigated_publications(cohort: DataFrame, litigation: DataFrame) -> DataFrame:
    """Cohort rows on the litigation list, once per list entry (an inner join on purpose)."""
    columns = [c for c in cohort.columns if c != "litigated"]
    return cohort.select(columns).join(litigation.select("appln_id"), "appln_id", "inner").select(
        columns
    )


def litigation_flag(cohort: DataFrame, litigation: DataFrame) -> DataFrame:
    """Add ``litigated``: 1 when the application is on the list, else 0. Never adds rows.

    Planned as an existence join, so repeated list entries neither fan out nor need a
    ``distinct`` first.
    """
    listed = litigation.select("appln_id").filter(F.col("appln_id").isNotNull())
    flag = F.coalesce(F.col("appln_id").isin(listed), F.lit(False)).cast("int")
    return cohort.withColumn("litigated", flag)


def flagged_cohort(sources, config: StudyConfig = DEFAULT) -> DataFrame:
    """The office cohort of the technology with its litigation flag."""
    inventions = invention_cohort(sources.applications, sources.classifications, config)
    cohort = office_cohort(sources.publications, inventions, config.cohort_office)
    return litigation_flag(cohort, sources.litigation)
