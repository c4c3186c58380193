"""One complete record per publication, for a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.citations import citing_publication_counts
from claimlens.operators.cohort import litigation_flag


def linked_names(person_links: DataFrame, persons: DataFrame, order: str, name: str) -> DataFrame:
    """Per publication the names of its people in the role whose sequence number is ``order``."""
    once = person_links.filter(F.col(order) != 0).groupBy("pat_publn_id", "person_id").agg(F.min(order).alias("place"))
    people = once.join(persons.select("person_id", "person_name"), "person_id").groupBy("pat_publn_id")
    listed = people.agg(F.sort_array(F.collect_list(F.struct("place", "person_id", "person_name"))).alias("people"))
    return listed.select("pat_publn_id", F.col("people.person_name").alias(name))


def patent_dossiers(sources) -> DataFrame:
    """Every publication with its people, classes, citations and legal events.

    Each list is collected under its own key, publication or application, and joined once. What a
    publication itself lists is short; those that cite it can be very many and are only counted.
    """
    classes = sources.classifications.filter("ipc_class_symbol is not null").groupBy("appln_id").agg(F.sort_array(F.collect_set("ipc_class_symbol")).alias("classes"))
    events = sources.legal_events.groupBy("appln_id").agg(F.sort_array(F.collect_set(F.struct("prs_gazette_date", "prs_code"))).alias("events"))
    cites = sources.citations.filter("cited_pat_publn_id <> 0").groupBy("pat_publn_id").agg(F.sort_array(F.collect_set("cited_pat_publn_id")).alias("cites"))
    cited_by = citing_publication_counts(sources.citations).select(F.col("cited_pat_publn_id").alias("pat_publn_id"), F.col("citers").alias("cited_by"))
    joined = litigation_flag(sources.publications, sources.litigation).join(sources.applications.select("appln_id", "appln_filing_date"), "appln_id", "left")
    for part, key in (
        (classes, "appln_id"), (events, "appln_id"), (cites, "pat_publn_id"), (cited_by, "pat_publn_id"),
        (linked_names(sources.person_links, sources.persons, "applt_seq_nr", "applicants"), "pat_publn_id"),
        (linked_names(sources.person_links, sources.persons, "invt_seq_nr", "inventors"), "pat_publn_id"),
    ):
        joined = joined.join(part, key, "left")
    full = lambda column: F.coalesce(F.col(column), F.array().cast(joined.schema[column].dataType)).alias(column)
    return joined.select(
        "pat_publn_id", "appln_id", "publn_auth", "publn_nr", "publn_date", "appln_filing_date", full("applicants"), full("inventors"), full("classes"), full("cites"),
        F.coalesce("cited_by", F.lit(0)).cast("long").alias("cited_by"), full("events"), "litigated",
    )
