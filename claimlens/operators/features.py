"""The analysis table: one feature row per cohort patent, and the samples drawn from it.

Every indicator is aggregated to at most one row per key before it meets the cohort, so the
left joins can never fan out. Indicators keyed by ``pat_publn_id`` are joined first and those
keyed by ``appln_id`` after, so consecutive joins reuse the partitioning of the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.config import DEFAULT, StudyConfig

ANALYSIS_COLUMNS = (
    "appln_id",
    "pat_publn_id",
    "litigated",
    "appln_filing_date",
    "publn_date",
    "publn_claims",
    "fwd_cit",
    "bck_cit",
    "sci_cit",
    "ipc",
    "patentees",
    "inventors",
    "docdb_family_size",
    "legal_sum_impact",
    "continent",
)

# Indicator columns that are zero when the patent has no row in their source.
ZERO_FILLED = ("fwd_cit", "bck_cit", "sci_cit", "ipc", "patentees", "inventors", "legal_sum_impact")


def class_counts(application_classes: DataFrame) -> DataFrame:
    """``ipc``: non-null class symbols per application, not deduplicated."""
    return application_classes.groupBy("appln_id").agg(
        F.count("ipc_class_symbol").alias("ipc")
    )


def attach_filing_date(cohort: DataFrame, applications: DataFrame) -> DataFrame:
    """Add each publication's filing date and family size (null when no application row)."""
    return cohort.join(
        applications.select("appln_id", "appln_filing_date", "docdb_family_size"),
        "appln_id",
        "left",
    )


def family_size(cohort: DataFrame, applications: DataFrame) -> DataFrame:
    """Stored family size of each cohort publication whose application exists."""
    return cohort.select("pat_publn_id", "appln_id").join(
        applications.select("appln_id", "docdb_family_size"), "appln_id", "inner"
    ).select("pat_publn_id", "docdb_family_size")


def missing_filing_dates(
    cohort: DataFrame, applications: DataFrame, sentinel=DEFAULT.sentinel_date
) -> DataFrame:
    """Cohort rows whose application is missing or carries the unknown-date sentinel."""
    dated = cohort.select("pat_publn_id", "appln_id").join(
        applications.select("appln_id", "appln_filing_date"), "appln_id", "left"
    )
    return dated.filter(
        F.col("appln_filing_date").isNull() | (F.col("appln_filing_date") == F.lit(sentinel))
    ).select("pat_publn_id", "appln_id", "appln_filing_date")


def with_levels(df: DataFrame, column: str, levels) -> DataFrame:
    """Record a categorical column's level order in its field metadata."""
    return df.withColumn(column, F.col(column).alias(column, metadata={"levels": list(levels)}))


def level_order(df: DataFrame, column: str) -> list[str] | None:
    """Level order stored in a column's metadata, if any."""
    meta = df.schema[column].metadata or {}
    levels = meta.get("levels")
    return list(levels) if levels is not None else None


def assemble_features(
    cohort: DataFrame,
    applications: DataFrame,
    forward_counts: DataFrame,
    backward_counts: DataFrame,
    ipc_counts: DataFrame,
    team: DataFrame,
    legal_sums: DataFrame,
    continents: DataFrame,
    config: StudyConfig = DEFAULT,
) -> DataFrame:
    """Attach the indicators to the cohort, fill absent ones with 0 and name the continent.

    ``forward_counts`` has ``fwd_cit``; ``backward_counts`` has ``bck_cit`` and ``sci_cit``;
    ``team`` has ``patentees`` and ``inventors``; all keyed by ``pat_publn_id``. ``ipc_counts``
    and ``legal_sums`` are keyed by ``appln_id``.
    """
    base = cohort.select("appln_id", "pat_publn_id", "litigated", "publn_date", "publn_claims")
    by_publication = (
        base.join(forward_counts.select("pat_publn_id", "fwd_cit"), "pat_publn_id", "left")
        .join(backward_counts.select("pat_publn_id", "bck_cit", "sci_cit"), "pat_publn_id", "left")
        .join(team.select("pat_publn_id", "patentees", "inventors"), "pat_publn_id", "left")
        .join(continents.select("pat_publn_id", "continent"), "pat_publn_id", "left")
    )
    by_application = (
        by_publication.join(
            applications.select("appln_id", "appln_filing_date", "docdb_family_size"),
            "appln_id",
            "left",
        )
        .join(ipc_counts.select("appln_id", "ipc"), "appln_id", "left")
        .join(legal_sums.select("appln_id", "legal_sum_impact"), "appln_id", "left")
    )
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ZERO_FILLED}
    table = by_application.select(
        F.col("appln_id").cast("long"),
        F.col("pat_publn_id").cast("long"),
        F.col("litigated").cast("int"),
        F.col("appln_filing_date"),
        F.col("publn_date"),
        F.coalesce(F.col("publn_claims"), F.lit(0)).cast("int").alias("publn_claims"),
        zero["fwd_cit"].alias("fwd_cit"),
        zero["bck_cit"].alias("bck_cit"),
        zero["sci_cit"].alias("sci_cit"),
        zero["ipc"].alias("ipc"),
        zero["patentees"].alias("patentees"),
        zero["inventors"].alias("inventors"),
        F.coalesce(F.col("docdb_family_size"), F.lit(0)).cast("int").alias("docdb_family_size"),
        zero["legal_sum_impact"].alias("legal_sum_impact"),
        F.coalesce(F.col("continent"), F.lit(config.baseline_continent)).alias("continent"),
    )
    return with_levels(table, "continent", config.continent_levels)


def study_sample(analysis: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Patents filed after ``filed_after`` and published before ``published_before`` (strict)."""
    return analysis.filter(
        (F.col("appln_filing_date") > F.lit(config.filed_after))
        & (F.col("publn_date") < F.lit(config.published_before))
    )


def sample_labels(cut, date_column: str = "appln_filing_date"):
    """Array of the samples a row belongs to: pooled always, before or after unless on the cut."""
    d = F.col(date_column)
    return F.filter(
        F.array(
            F.when(d < F.lit(cut), F.lit("before")),
            F.when(d > F.lit(cut), F.lit("after")),
            F.lit("pooled"),
        ),
        lambda s: s.isNotNull(),
    )


def tag_samples(df: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """One row per row and sample it belongs to, with a leading ``sample`` column."""
    return df.select(F.explode(sample_labels(config.period_cut)).alias("sample"), *df.columns)


def period_sizes(sample: DataFrame, cut=DEFAULT.period_cut) -> DataFrame:
    """Row and litigated counts before, after, on the cut and pooled, from one pass."""
    d = F.col("appln_filing_date")
    lit1 = F.col("litigated") == 1
    parts = {
        "before": d < F.lit(cut),
        "after": d > F.lit(cut),
        "on_cut": d == F.lit(cut),
        "pooled": F.lit(True),
    }
    aggs = []
    for name, cond in parts.items():
        aggs.append(F.count_if(cond).alias(f"{name}_n"))
        aggs.append(F.count_if(cond & lit1).alias(f"{name}_lit"))
    counts = sample.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("sample"),
                F.col(f"{name}_n").cast("long").alias("n"),
                F.col(f"{name}_lit").cast("long").alias("litigated"),
            )
            for name in parts
        ]
    )
    return counts.select(F.inline(rows))


def model_design_rows(
    sample: DataFrame, config: StudyConfig = DEFAULT, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Outcome, the features as doubles and 0/1 indicators for the non-baseline continents.

    ``keep`` names extra leading columns to carry along, such as a sample label.
    """
    indicator_names = continent_indicator_columns(config)
    cols = [F.col(k) for k in keep]
    cols += [F.col("pat_publn_id"), F.col("litigated").cast("int").alias("litigated")]
    cols += [F.col(f).cast("double").alias(f) for f in config.features]
    cols += [
        (F.col("continent") == F.lit(level)).cast("int").alias(name)
        for level, name in indicator_names
    ]
    return sample.select(*cols)


def continent_indicator_columns(config: StudyConfig = DEFAULT) -> list[tuple[str, str]]:
    """(level, column name) of each non-baseline continent indicator."""
    names = []
    for level in config.continent_levels[1:]:
        short = "multi" if level == config.multi_label else level.lower()
        names.append((level, f"continent_{short}"))
    return names
