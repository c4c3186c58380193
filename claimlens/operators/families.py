"""Patent families: the documents of one invention counted as one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.config import DEFAULT


def invention_families(
    cohort: DataFrame, applications: DataFrame, publications: DataFrame, citations: DataFrame, litigation: DataFrame, max_days: int = DEFAULT.citation_window_days, sentinel=DEFAULT.sentinel_date
) -> DataFrame:
    """One row per family behind the cohort: its size, offices, litigation and citations between
    families.

    Citations are cut down to those that touch a cohort family before their other end is looked
    up, and become distinct pairs of families before they are counted.
    """
    family = F.col("docdb_family_id").alias("family")
    filed = F.when(F.col("appln_filing_date") != F.lit(sentinel), F.col("appln_filing_date"))
    members = applications.select("appln_id", family, "appln_auth", filed.alias("filed"))
    wanted = members.join(cohort.select("appln_id"), "appln_id", "left_semi").select("family").distinct()
    sued = litigation.select("appln_id").distinct().withColumn("sued", F.lit(1))
    rows = members.join(wanted, "family", "left_semi").join(sued, "appln_id", "left").groupBy("family").agg(
        F.count("*").alias("applications"), F.count_distinct("appln_auth").alias("offices"), F.coalesce(F.max("sued"), F.lit(0)).alias("litigated"), F.min("filed").alias("first_filing")
    )
    documents = publications.select("pat_publn_id", "appln_id").join(members.select("appln_id", "family"), "appln_id").select("pat_publn_id", "family")
    own = documents.join(wanted, "family", "left_semi")
    edges = citations.filter("cited_pat_publn_id <> 0").select(F.col("pat_publn_id").alias("citing"), F.col("cited_pat_publn_id").alias("cited"))

    def others(near: str, far: str) -> DataFrame:
        """Distinct (family, other) pairs of cohort families, at end ``near``, and families at ``far``."""
        here = own.select(F.col("pat_publn_id").alias(near), "family")
        there = documents.select(F.col("pat_publn_id").alias(far), F.col("family").alias("other"))
        return edges.join(here, near).select(far, "family").distinct().join(there, far).filter("family <> other").select("family", "other").distinct()

    cites = others("citing", "cited").groupBy("family").agg(F.count("*").alias("cites"))
    starts = members.groupBy("family").agg(F.min("filed").alias("start"))
    later = others("cited", "citing").join(starts.withColumnRenamed("family", "other"), "other").join(rows.select("family", "first_filing"), "family")
    cited_by = later.filter(F.datediff("start", "first_filing") < max_days).groupBy("family").agg(F.count("*").alias("cited_by"))
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("cites", "cited_by")]
    return rows.join(cites, "family", "left").join(cited_by, "family", "left").select(
        F.col("family").alias("docdb_family_id"), "applications", "offices", "litigated", "first_filing", *counts
    )
