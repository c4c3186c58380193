"""Written stages of the study: extract, prepare, their restartable form and flag merging.

The extract stage cuts the large sources down to the cohort and writes the cut-down tables;
the prepare stage reads them back and writes the analysis table. Reading written stages back
cuts the lineage, so a lost executor recomputes at most one stage, and every later stage scans
small cohort-sized tables instead of the full sources.
"""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.config import DEFAULT, StudyConfig
from claimlens.operators import features as feat
from claimlens.operators import profiling
from claimlens.operators.citations import INDICATOR_COLUMNS
from claimlens.plans.study import Study
from claimlens.session import ensure_checkpoint_dir, fresh_folder, work_root
from claimlens.sources.editions import update_edition
from claimlens.sources.sinks import completed_attempt, write_stage, write_table, write_tables

log = logging.getLogger(__name__)

# Tables written by the extract stage with the intermediate each holds, in waves: a table is
# cut down against tables written in earlier waves, and the tables of one wave are written as
# concurrent jobs.
EXTRACT_WAVES = (
    (("cohort", "cohort"),),
    (
        ("all_office_first_grants", "all_office_grants"),
        ("backward_citations", "backward_edges"),
        ("forward_citations", "forward_edges"),
        ("person_links", "person_links"),
        ("legal_events", "legal_events"),
    ),
    (("persons", "persons"), ("legal_codes", "used_codes")),
)


# Intermediates that one pass over the citation table yields together.
_BOTH_DIRECTIONS = {"backward_edges", "forward_edges"}


def _report_duplicate_grants(duplicates: DataFrame) -> None:
    n = duplicates.count()
    if n:
        log.warning("%d applications have more than one first grant", n)


def extract_stage(study: Study, folder: str) -> Study:
    """Write the flagged cohort and its cut-down tables; return a study reading them back.

    The cohort is written first and the later tables are cut down against the written cohort,
    so the class match and grant selection run once.
    """
    written: dict[str, DataFrame] = {}
    current = study
    for wave in EXTRACT_WAVES:
        if _BOTH_DIRECTIONS <= {attr for _, attr in wave}:
            current = current.shared_citation_pass()
        jobs = {attr: (getattr(current, attr), f"{folder}/{table}") for table, attr in wave}
        written.update(write_tables(jobs))
        current = study.with_tables(**written)
    duplicates = write_table(
        profiling.first_grant_duplicates(written["all_office_grants"], study.config.cohort_office),
        f"{folder}/duplicate_first_grants",
    )
    _report_duplicate_grants(duplicates)
    return current


def prepare_stage(study: Study, folder: str) -> DataFrame:
    """Write the analysis table (continent level order in its metadata) and the audit of
    cohort rows lacking a filing date; return the analysis table read back."""
    missing = feat.missing_filing_dates(
        study.cohort, study.sources.applications, study.config.sentinel_date
    )
    written = write_tables({
        "missing": (missing, f"{folder}/missing_filing_dates"),
        "analysis": (study.analysis, f"{folder}/analysis"),
    })
    n_missing = written["missing"].count()
    if n_missing:
        log.warning("%d cohort rows lack a known filing date", n_missing)
    return written["analysis"]


def build_analysis(study: Study, folder: str) -> DataFrame:
    """Extract, then prepare, into one run folder."""
    return prepare_stage(extract_stage(study, f"{folder}/extract"), f"{folder}/prepare")


def update_analysis(study: Study, folder: str) -> DataFrame:
    """Bring the analysis table stored in ``folder`` up to the study's sources; return the patents
    whose rows are new or changed. Until all rows are written, readers get the table as it was.

    The cohort and its person links are written first, as team counts and applicant countries
    both need the links. Spark knows the size of a written table, so joins with a small cohort
    broadcast it and do not shuffle the source tables.
    """
    study = study.with_citation_columns(*INDICATOR_COLUMNS)
    work = fresh_folder(study.spark, "analysis-update")
    for name in ("cohort", "person_links"):
        study = study.with_tables(**{name: write_table(getattr(study, name), f"{work}/{name}")})
    return update_edition(study.analysis, folder, "pat_publn_id")


def source_state(spark: SparkSession, source_folder: str) -> str:
    """Changes whenever a source file is added, removed or written again.

    Only names, sizes and times are read, through Spark, so any store works.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{source_folder.rstrip('/')}/*.parquet")
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return "|".join(map(str, files.agg(F.count("*"), F.sum(state)).first()))


def run_key(source_folder: str, config: StudyConfig, state: str = "") -> str:
    """Stable name of a restartable run over one state of a source folder and configuration."""
    text = f"{source_folder.rstrip('/')}|{config!r}|{state}"
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def resumable_build(study: Study, run_folder: str, stop_after: str | None = None) -> DataFrame:
    """Extract and prepare as restartable stages; return the analysis table.

    A stage with a completion marker is read back, not recomputed. A stage without one (never
    started, or stopped while writing) is written again whole into a fresh attempt folder.
    ``stop_after`` ends the run after the wave holding the named stage, which is how a stopped
    run is simulated.
    """
    spark = study.spark
    written: dict[str, DataFrame] = {}
    current = study
    for wave in EXTRACT_WAVES + ((("analysis", "analysis"),),):
        missing = []
        for table, attr in wave:
            attempt = completed_attempt(spark, f"{run_folder}/{table}")
            if attempt is not None:
                written[attr] = spark.read.parquet(attempt)
            else:
                missing.append((table, attr))
        if _BOTH_DIRECTIONS <= {attr for _, attr in missing}:
            current = current.shared_citation_pass()
        pending = {attr: (getattr(current, attr), f"{run_folder}/{table}") for table, attr in missing}
        written.update(write_tables(pending, writer=write_stage))
        current = study.with_tables(**written)
        for table, attr in wave:
            if stop_after == table:
                return written[attr]
    return written["analysis"]


def resumable_run_folder(study: Study, source_folder: str) -> str:
    return f"{work_root(study.spark)}/resumable-{run_key(source_folder, study.config, source_state(study.spark, source_folder))}"


def merge_litigation_flags(study: Study, folder: str | None = None) -> DataFrame:
    """Store the cohort with every flag 0, then merge the litigation list into it in place.

    The stored table is a Parquet table in the session catalog. The merge computes the new
    flags, checkpoints them (a table cannot be overwritten while it is being read) and
    overwrites the table with ``insertInto``. Repeated entries set a flag once, entries outside
    the cohort change nothing, and merging the same list again leaves the table unchanged.
    """
    spark = study.spark
    folder = folder or fresh_folder(spark, "cohort-flags")
    name = f"cohort_flags_{uuid.uuid4().hex[:12]}"
    base = study.cohort.select("pat_publn_id", "appln_id", F.lit(0).cast("int").alias("litigated"))
    base.write.mode("errorifexists").option("path", folder).format("parquet").saveAsTable(name)
    merge_flags_into(spark.table(name), name, study.sources.litigation)
    return spark.table(name)


def merge_flags_into(table: DataFrame, table_name: str, litigation: DataFrame) -> None:
    """Set ``litigated`` to 1 in a stored flag table for applications on the list."""
    ensure_checkpoint_dir(table.sparkSession)
    listed = litigation.select("appln_id").filter(F.col("appln_id").isNotNull())
    flag = F.when(F.col("appln_id").isin(listed), F.lit(1)).otherwise(F.col("litigated")).cast("int")
    merged = table.select("pat_publn_id", "appln_id", flag.alias("litigated")).checkpoint(eager=True)
    merged.write.insertInto(table_name, overwrite=True)
