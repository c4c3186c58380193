"""People behind the cohort: links, persons, team counts and applicant countries.

A couple of dozen large applicants are linked from a large share of all publications, so
``person_id`` is a skewed key. Membership tests on it pre-aggregate the link side with a
``distinct`` (map-side combined) before the shuffle, and the one real join on it is an inner
join that adaptive execution can split when a partition is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cohort_person_links(person_links: DataFrame, cohort: DataFrame) -> DataFrame:
    """Applicant and inventor links of cohort publications, repeats and dangling ids kept."""
    return person_links.join(cohort.select("pat_publn_id"), "pat_publn_id", "left_semi").select(
        person_links.columns
    )


def linked_persons(persons: DataFrame, links: DataFrame) -> DataFrame:
    """Person records behind the given links, each once."""
    ids = links.select("person_id").distinct()
    return persons.join(ids, "person_id", "left_semi").select(persons.columns)


def team_counts(links: DataFrame) -> DataFrame:
    """``patentees`` and ``inventors`` per publication from one pass over the links.

    A link can be both an applicant and an inventor and then counts in both.
    """
    return links.groupBy("pat_publn_id").agg(
        F.count_if(F.col("applt_seq_nr") != 0).alias("patentees"),
        F.count_if(F.col("invt_seq_nr") != 0).alias("inventors"),
    )


def inventor_count(links: DataFrame) -> DataFrame:
    """``inventors``: inventor links per publication having any."""
    return (
        links.filter(F.col("invt_seq_nr") != 0)
        .groupBy("pat_publn_id")
        .agg(F.count(F.lit(1)).alias("inventors"))
    )


def patentee_count(links: DataFrame) -> DataFrame:
    """``patentees``: applicant links per publication having any."""
    return (
        links.filter(F.col("applt_seq_nr") != 0)
        .groupBy("pat_publn_id")
        .agg(F.count(F.lit(1)).alias("patentees"))
    )


def applicant_countries(links: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct (publication, applicant country) pairs; the blank code and null are values."""
    applicants = links.filter(F.col("applt_seq_nr") != 0).select("pat_publn_id", "person_id")
    return (
        applicants.join(persons.select("person_id", "person_ctry_code"), "person_id", "inner")
        .select("pat_publn_id", "person_ctry_code")
        .distinct()
    )


def applicant_country_count(countries: DataFrame) -> DataFrame:
    """``count_ctry``: non-null applicant countries per publication."""
    return countries.groupBy("pat_publn_id").agg(
        F.count("person_ctry_code").alias("count_ctry")
    )


def publication_people(person_links: DataFrame, persons: DataFrame, pat_publn_id: int) -> DataFrame:
    """People linked to one publication, with their roles, names and countries as stored."""
    links = person_links.filter(F.col("pat_publn_id") == F.lit(pat_publn_id)).select(
        "person_id", "applt_seq_nr", "invt_seq_nr"
    )
    return links.join(
        persons.select("person_id", "person_name", "person_ctry_code"), "person_id", "inner"
    ).select("person_id", "applt_seq_nr", "invt_seq_nr", "person_name", "person_ctry_code")


def applicant_sector_litigation(cohort: DataFrame, links: DataFrame, persons: DataFrame) -> DataFrame:
    """Cohort patents, litigated ones and the litigation rate per applicant sector.

    A patent counts once in every sector among its applicants (companies, individuals,
    universities, ...); a patent without a resolvable applicant counts under a null sector.
    The (publication, sector) pairs are deduplicated map-side before the cohort's flags are
    attached, so a large applicant linked from many patents adds one pair per patent.
    """
    applicants = links.filter(F.col("applt_seq_nr") != 0).select("pat_publn_id", "person_id")
    sectors = (
        applicants.join(persons.select("person_id", "psn_sector"), "person_id", "inner")
        .select("pat_publn_id", "psn_sector")
        .distinct()
    )
    flagged = cohort.select("pat_publn_id", "litigated").join(sectors, "pat_publn_id", "left")
    return (
        flagged.groupBy("psn_sector")
        .agg(
            F.count(F.lit(1)).cast("long").alias("patents"),
            F.count_if(F.col("litigated") == 1).cast("long").alias("litigated"),
        )
        .withColumn("litigation_rate", F.col("litigated") / F.col("patents"))
    )


def held_publications(person_links: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct (doc_std_name_id, pat_publn_id) pairs: who holds which publication.

    An applicant is everyone with one standardised name. Variants of a name merge here, before
    anything is counted, so a large applicant's many records add no rows later.
    """
    applicants = person_links.filter(F.col("applt_seq_nr") != 0).select("person_id", "pat_publn_id").distinct()
    return applicants.join(persons.select("person_id", "doc_std_name_id"), "person_id").select("doc_std_name_id", "pat_publn_id").distinct()


def applicant_names(persons: DataFrame) -> DataFrame:
    """Each standardised name with the spelling of its first person record."""
    first = F.min(F.struct("person_id", "person_name"))
    return persons.groupBy("doc_std_name_id").agg(first.alias("first")).select("doc_std_name_id", F.col("first.person_name").alias("name"))


def applicant_portfolios(cohort: DataFrame, forward_counts: DataFrame, held: DataFrame, names: DataFrame, sentinel) -> DataFrame:
    """The cohort patents of every applicant: how many, litigated, cited and from when to when."""
    patents = cohort.join(forward_counts, "pat_publn_id", "left").select(
        "pat_publn_id", "litigated", F.coalesce("fwd_cit", F.lit(0)).alias("fwd_cit"), F.when(F.col("publn_date") != F.lit(sentinel), F.col("publn_date")).alias("granted")
    )
    owned = held.join(patents, "pat_publn_id").groupBy("doc_std_name_id").agg(
        F.count("*").alias("patents"),
        F.count_if(F.col("litigated") == 1).alias("litigated"),
        F.avg("fwd_cit").alias("mean_fwd_cit"),
        F.min("granted").alias("first_grant"),
        F.max("granted").alias("last_grant"),
    )
    return owned.join(names, "doc_std_name_id").select(
        "doc_std_name_id", "name", "patents", "litigated", (F.col("litigated") / F.col("patents")).alias("litigation_rate"), "mean_fwd_cit", "first_grant", "last_grant"
    )


def applicant_citation_flows(links: DataFrame, held: DataFrame, names: DataFrame) -> DataFrame:
    """Citations from applicant to applicant, with the share they have of all that the cited one gets.

    ``links`` are distinct (pat_publn_id, cited_pat_publn_id) pairs. A link between publications of
    several applicants counts in full for each pair of them. Links are added up per cited
    publication before they are per pair, so large applicants cause no large groups of rows.
    """
    cited = links.join(held.select(F.col("doc_std_name_id").alias("cited_id"), F.col("pat_publn_id").alias("cited_pat_publn_id")), "cited_pat_publn_id")
    received = cited.groupBy("cited_id").agg(F.count("*").alias("received"))
    citing = held.select(F.col("doc_std_name_id").alias("citing_id"), "pat_publn_id")
    per_patent = cited.join(citing, "pat_publn_id").groupBy("citing_id", "cited_id", "cited_pat_publn_id").agg(F.count("*").alias("n"))
    flows = per_patent.groupBy("citing_id", "cited_id").agg(F.sum("n").alias("citations"), F.count("*").alias("patents"))
    named = lambda side: names.select(F.col("doc_std_name_id").alias(f"{side}_id"), F.col("name").alias(f"{side}_name"))
    return flows.join(received, "cited_id").join(named("citing"), "citing_id").join(named("cited"), "cited_id").select(
        "citing_id", "cited_id", "citing_name", "cited_name", "citations", "patents",
        (F.col("citing_id") == F.col("cited_id")).cast("int").alias("own"), (F.col("citations") / F.col("received")).alias("share"),
    )
