"""Tables behind the study's figures: the grant trend and the applicant-country map."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.config import DEFAULT
from claimlens.functions.breaks import RoundBreaks
from claimlens.session import ensure_checkpoint_dir


def yearly_grants(all_office_grants: DataFrame) -> DataFrame:
    """Non-null publication numbers per (year, office); a null office is a value."""
    return all_office_grants.groupBy(
        F.year("publn_date").cast("int").alias("year"), "publn_auth"
    ).agg(F.count("publn_nr").cast("long").alias("n"))


def yearly_trend_series(
    yearly: DataFrame,
    offices: Sequence[str] = DEFAULT.trend_offices,
    after: int = DEFAULT.trend_after_year,
    before: int = DEFAULT.trend_before_year,
) -> DataFrame:
    """The yearly series of the listed offices between two open year bounds."""
    return yearly.filter(
        F.col("publn_auth").isin(list(offices)) & (F.col("year") > after) & (F.col("year") < before)
    )


def country_map_classes(
    frequency: DataFrame, lookup: DataFrame, cells: int = 7, code: str = "person_ctry_code"
) -> DataFrame:
    """Frequencies of known country codes in round-number classes.

    The two extremes of the frequencies are the only numbers that reach the driver; the
    classes are then computed per row with literal break parameters.
    """
    ensure_checkpoint_dir(frequency.sparkSession)
    # One row per country, kept so that extremes and classes come from one pass over the cohort.
    known = frequency.join(lookup.select(F.col("iso2").alias(code)), code, "left_semi").checkpoint(eager=True)
    extent = known.agg(F.min("freq").alias("lo"), F.max("freq").alias("hi")).first()
    if extent is None or extent["lo"] is None:
        return known.select(
            code, "freq", F.lit(None).cast("double").alias("class_lower"),
            F.lit(None).cast("double").alias("class_upper"),
        )
    breaks = RoundBreaks.covering(float(extent["lo"]), float(extent["hi"]), cells)
    lower, upper = breaks.bounds("freq")
    return known.select(
        code, F.col("freq").cast("long"), lower.alias("class_lower"), upper.alias("class_upper")
    )


def litigation_by_filing_year(
    cohort: DataFrame, applications: DataFrame, sentinel=DEFAULT.sentinel_date
) -> DataFrame:
    """Cohort patents, litigated ones and the litigation rate per filing year.

    The table behind the choice of the period cut: litigation concentrates in some filing
    years, and recent patents have had little time to be litigated. A missing or sentinel
    filing date gives a null year. One aggregation with map-side partial sums.
    """
    dated = cohort.select("appln_id", "litigated").join(
        applications.select("appln_id", "appln_filing_date"), "appln_id", "left"
    )
    filed = F.col("appln_filing_date")
    year = F.when(filed != F.lit(sentinel), F.year(filed)).cast("int")
    return (
        dated.groupBy(year.alias("filing_year"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("patents"),
            F.count_if(F.col("litigated") == 1).cast("long").alias("litigated"),
        )
        .withColumn("litigation_rate", F.col("litigated") / F.col("patents"))
    )
