"""Runnable jobs of the study, each ``job(spark, source_folder, ...) -> DataFrame``.

``source_folder`` holds one Parquet dataset per source table. Jobs that write stages put them
in a fresh folder under the session's checkpoint directory (``spark.checkpoint.dir``), which on
a cluster must be a shared file system.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.config import DEFAULT, StudyConfig
from claimlens.operators import citations as cit
from claimlens.operators import descriptives as desc
from claimlens.operators import features as feat
from claimlens.operators import geography as geo
from claimlens.operators import legal
from claimlens.operators import parties
from claimlens.operators import profiling
from claimlens.operators import reports
from claimlens.plans import stages
from claimlens.plans.modelling import SAMPLES, LitigationModel, window_sensitivity
from claimlens.plans.study import Study
from claimlens.session import fresh_folder
from claimlens.sources.ingest import ingest_sources
from claimlens.sources.sinks import write_csv, write_table, write_tables
from claimlens.sources.tables import PatentSources

log = logging.getLogger(__name__)

def _study(spark: SparkSession, source_folder: str, config: StudyConfig = DEFAULT) -> Study:
    return Study.from_folder(spark, source_folder, config)


# -- Sources and written stages ------------------------------------------------------------


def ingest_patent_sources(spark: SparkSession, source_folder: str, out_folder: str | None = None) -> DataFrame:
    """Check, type and write the ten sources; per-table row, null-key and repeated-key counts."""
    out_folder = out_folder or fresh_folder(spark, "ingest")
    return ingest_sources(spark, source_folder, out_folder)


def extract_cohort(spark: SparkSession, source_folder: str, out_folder: str | None = None) -> DataFrame:
    """Write the flagged cohort and its cut-down tables; return the cohort as written."""
    out_folder = out_folder or fresh_folder(spark, "extract")
    return stages.extract_stage(_study(spark, source_folder), out_folder).cohort


def build_analysis_table(spark: SparkSession, source_folder: str, out_folder: str | None = None) -> DataFrame:
    """Extract and prepare; return the analysis table as written."""
    out_folder = out_folder or fresh_folder(spark, "analysis")
    return stages.build_analysis(_study(spark, source_folder), out_folder)


def resume_analysis_build(spark: SparkSession, source_folder: str, run_folder: str | None = None) -> DataFrame:
    """The analysis table through restartable stages; completed stages are read back."""
    study = _study(spark, source_folder)
    run_folder = run_folder or stages.resumable_run_folder(study, source_folder)
    return stages.resumable_build(study, run_folder)


def merge_litigation_flags(spark: SparkSession, source_folder: str) -> DataFrame:
    """The stored cohort flag table after merging the litigation list into it in place."""
    return stages.merge_litigation_flags(_study(spark, source_folder))


def litigation_study(spark: SparkSession, source_folder: str, out_folder: str | None = None) -> DataFrame:
    """Sources to the side-by-side logit table of the before, after and pooled samples.

    Writes the analysis table, the three samples and a fit diagnostics table; logs samples
    whose fit did not converge or separates.
    """
    out_folder = out_folder or fresh_folder(spark, "study")
    study = _study(spark, source_folder)
    analysis = stages.build_analysis(study, out_folder)
    sample = feat.study_sample(analysis, study.config)
    tagged = feat.tag_samples(sample, study.config)
    written = write_tables({
        s: (tagged.filter(F.col("sample") == s).drop("sample"), f"{out_folder}/samples/{s}")
        for s in SAMPLES
    })
    pooled = written["pooled"]
    model = LitigationModel(pooled, study.config)
    diagnostics = write_table(model.diagnostics(), f"{out_folder}/fit_diagnostics")
    for row in diagnostics.filter(~F.col("converged") | F.col("separated")).collect():
        log.warning("sample %s: converged=%s separated=%s", row["sample"], row["converged"], row["separated"])
    return model.coefficients()


def export_study_samples(spark: SparkSession, source_folder: str, out_folder: str | None = None) -> DataFrame:
    """Write before, after and pooled samples as header CSV folders; return the tagged rows."""
    out_folder = out_folder or fresh_folder(spark, "samples-csv")
    study = _study(spark, source_folder)
    tagged = feat.tag_samples(study.sample, study.config)
    stored = write_table(tagged, f"{out_folder}/tagged")
    write_tables(
        {s: (stored.filter(F.col("sample") == s).drop("sample"), f"{out_folder}/{s}") for s in SAMPLES},
        writer=write_csv,
    )
    return stored


# -- Cohort ----------------------------------------------------------------------------------


def led_class_rows(spark: SparkSession, source_folder: str, pattern: str = DEFAULT.class_pattern) -> DataFrame:
    return _study(spark, source_folder, StudyConfig(class_pattern=pattern)).class_rows


def led_class_symbols(spark: SparkSession, source_folder: str, pattern: str = DEFAULT.class_pattern) -> DataFrame:
    return _study(spark, source_folder, StudyConfig(class_pattern=pattern)).class_symbols


def led_inventions(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).inventions


def led_application_classes(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).application_classes


def triad_first_grants(spark: SparkSession, source_folder: str, offices=DEFAULT.triad_offices) -> DataFrame:
    return _study(spark, source_folder, StudyConfig(triad_offices=tuple(offices))).triad_grants


def all_office_first_grants(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).all_office_grants


def first_grants_by_office(spark: SparkSession, source_folder: str) -> DataFrame:
    study = _study(spark, source_folder)
    return profiling.office_counts(study.triad_grants, study.config.triad_offices)


def litigated_publications(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).litigated_publications


def distinct_cohort_numbers(spark: SparkSession, source_folder: str) -> DataFrame:
    study = _study(spark, source_folder)
    return profiling.distinct_numbers(study.cohort, study.config.recent_after)


def cohort_date_extent(spark: SparkSession, source_folder: str) -> DataFrame:
    """Publication date range of the cohort and year range of the litigation list, one pass."""
    study = _study(spark, source_folder)
    dates = study.cohort.select("publn_date", F.lit(None).cast("int").alias("publn_year"))
    years = study.sources.litigation.select(F.lit(None).cast("date").alias("publn_date"), "publn_year")
    return dates.unionByName(years).agg(
        F.min("publn_date").alias("min_publn_date"),
        F.max("publn_date").alias("max_publn_date"),
        F.min("publn_year").cast("int").alias("min_litigated_year"),
        F.max("publn_year").cast("int").alias("max_litigated_year"),
    )


def duplicate_first_grants(spark: SparkSession, source_folder: str) -> DataFrame:
    study = _study(spark, source_folder)
    return profiling.first_grant_duplicates(study.all_office_grants, study.config.cohort_office)


def cohort_missing_filing_dates(spark: SparkSession, source_folder: str) -> DataFrame:
    study = _study(spark, source_folder)
    return feat.missing_filing_dates(study.cohort, study.sources.applications, study.config.sentinel_date)


def publication_number_search(spark: SparkSession, source_folder: str, fragment: str = "5578839") -> DataFrame:
    sources = PatentSources.from_folder(spark, source_folder)
    return profiling.publication_search(sources.publications, fragment)


def cohort_family_size(spark: SparkSession, source_folder: str) -> DataFrame:
    study = _study(spark, source_folder)
    return feat.family_size(study.cohort, study.sources.applications)


# -- Citations ------------------------------------------------------------------------------


def backward_citation_edges(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).backward_edges


def forward_citation_edges(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).forward_edges


def dated_forward_citations(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).dated_forward


def forward_citation_lags(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).forward_lags


def sentinel_citing_dates(spark: SparkSession, source_folder: str) -> DataFrame:
    study = _study(spark, source_folder)
    sentinel = F.lit(study.config.sentinel_date)
    citing, cited = F.col("citing_appln_filing_date"), F.col("cited_appln_filing_date")
    return profiling.conditional_counts(
        study.dated_forward,
        {
            "total": F.lit(True),
            "dropped": citing == sentinel,
            "cited_only": (cited == sentinel) & (citing != sentinel),
        },
    )


def zero_cited_application_count(spark: SparkSession, source_folder: str) -> DataFrame:
    sources = PatentSources.from_folder(spark, source_folder)
    return profiling.conditional_counts(
        sources.citations,
        {
            "rows": F.lit(True),
            "zero_cited_appln": F.col("cited_appln_id") == 0,
            "npl_rows": F.col("cited_pat_publn_id") == 0,
        },
    )


def dangling_citation_audit(spark: SparkSession, source_folder: str) -> DataFrame:
    """Forward edges lost in dating, from one left-joined pass over the edges."""
    study = _study(spark, source_folder)
    pubs, apps = study.sources.publications, study.sources.applications
    citing = pubs.select(F.col("pat_publn_id").alias("__citing"), F.col("appln_id").alias("__citing_appln"))
    citing_apps = apps.select(F.col("appln_id").alias("__citing_appln"), F.lit(True).alias("__citing_ok"))
    cited = (
        study.cohort.select(F.col("pat_publn_id").alias("cited_pat_publn_id"), "appln_id")
        .join(apps.select("appln_id"), "appln_id", "inner")
        .select("cited_pat_publn_id", F.lit(True).alias("__cited_ok"))
    )
    resolved = (
        study.forward_edges.select(F.col("pat_publn_id").alias("__citing"), "cited_pat_publn_id")
        .join(citing, "__citing", "left")
        .join(citing_apps, "__citing_appln", "left")
        .join(cited, "cited_pat_publn_id", "left")
    )
    citing_ok = F.coalesce(F.col("__citing_ok"), F.lit(False))
    cited_ok = F.coalesce(F.col("__cited_ok"), F.lit(False))
    return resolved.agg(
        F.count(F.lit(1)).alias("edges"),
        F.count_if(citing_ok & cited_ok).alias("dated"),
        F.count_if(~citing_ok).alias("unresolved_citing"),
    ).select(
        "edges", "dated", (F.col("edges") - F.col("dated")).alias("lost"), "unresolved_citing"
    )


def forward_citation_counts(spark: SparkSession, source_folder: str, max_days: int = DEFAULT.citation_window_days) -> DataFrame:
    study = _study(spark, source_folder)
    return cit.forward_citation_count(study.forward_lags, max_days)


def forward_citations_by_window(spark: SparkSession, source_folder: str, windows=DEFAULT.sensitivity_windows) -> DataFrame:
    study = _study(spark, source_folder)
    return cit.forward_citations_by_window(study.cohort, study.forward_lags, windows)


def forward_citation_lag_distribution(spark: SparkSession, source_folder: str) -> DataFrame:
    """Yearly histogram of the cohort's forward-citation lags, with cumulative shares: how much
    of a patent's citations a five-year window captures."""
    study = _study(spark, source_folder)
    return cit.lag_distribution(study.forward_lags, study.cohort)


def forward_citation_date_extent(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).dated_forward.agg(
        F.min("citing_appln_filing_date").alias("min_citing"),
        F.max("citing_appln_filing_date").alias("max_citing"),
        F.min("cited_appln_filing_date").alias("min_cited"),
        F.max("cited_appln_filing_date").alias("max_cited"),
    )


def backward_citation_counts(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).backward_counts


def backward_patent_citation_counts(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).backward_patent_counts


def science_citation_counts(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).science_counts


def approx_citing_publication_counts(spark: SparkSession, source_folder: str) -> DataFrame:
    """Citing publications per cited publication over the whole citation table.

    Any estimate within 5% would do; the exact count is used because it bounds every estimate
    and its shuffle is no larger than the distinct citation pairs.
    """
    sources = PatentSources.from_folder(spark, source_folder)
    return cit.citing_publication_counts(sources.citations)


# -- Classes, people, geography -----------------------------------------------------------------


def class_counts(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).class_counts


def cohort_person_links(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).person_links


def linked_persons(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).persons


def inventor_counts(spark: SparkSession, source_folder: str) -> DataFrame:
    return parties.inventor_count(_study(spark, source_folder).person_links)


def patentee_counts(spark: SparkSession, source_folder: str) -> DataFrame:
    return parties.patentee_count(_study(spark, source_folder).person_links)


def publication_people(spark: SparkSession, source_folder: str, pat_publn_id: int | None = None) -> DataFrame:
    """People of one publication; by default the earliest-numbered publication that has links."""
    sources = PatentSources.from_folder(spark, source_folder)
    if pat_publn_id is None:
        first = sources.person_links.agg(F.min("pat_publn_id").alias("id")).first()
        pat_publn_id = first["id"] if first is not None else None
    if pat_publn_id is None:
        return parties.publication_people(sources.person_links, sources.persons, -1)
    return parties.publication_people(sources.person_links, sources.persons, int(pat_publn_id))


def applicant_countries(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).applicant_countries


def applicant_country_counts(spark: SparkSession, source_folder: str) -> DataFrame:
    return parties.applicant_country_count(_study(spark, source_folder).applicant_countries)


def applicant_continents(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).applicant_continents


def publication_continent(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).publication_continent


def multi_continent_pairs(spark: SparkSession, source_folder: str) -> DataFrame:
    return geo.multi_continent_pairs(_study(spark, source_folder).applicant_continents)


def applicant_country_frequency(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).country_frequency


def top_applicant_countries(spark: SparkSession, source_folder: str, k: int = 6) -> DataFrame:
    return geo.top_by_frequency(_study(spark, source_folder).country_frequency, "person_ctry_code", k)


def country_map_classes(spark: SparkSession, source_folder: str, cells: int = 7) -> DataFrame:
    study = _study(spark, source_folder)
    return reports.country_map_classes(study.country_frequency, study.sources.country_continent, cells)


def continent_frequency(spark: SparkSession, source_folder: str) -> DataFrame:
    analysis = _study(spark, source_folder).without_citations().analysis
    return geo.frequency_table(analysis, "continent", include_null=True, name="patents")


# -- Legal events ------------------------------------------------------------------------------


def cohort_legal_events(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).legal_events


def used_legal_codes(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).used_codes


def legal_event_details(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).legal_details


def legal_impact_values(spark: SparkSession, source_folder: str) -> DataFrame:
    return legal.legal_impact_values(_study(spark, source_folder).legal_details)


def legal_impact_sums(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).legal_sums


def duplicate_legal_codes(spark: SparkSession, source_folder: str) -> DataFrame:
    sources = PatentSources.from_folder(spark, source_folder)
    return legal.duplicate_keys(sources.legal_codes, "lec_id")


def top_legal_score_applications(spark: SparkSession, source_folder: str) -> DataFrame:
    sums = _study(spark, source_folder).legal_sums
    return profiling.rows_at_extreme(sums.filter(F.col("legal_sum_impact").isNotNull()), "legal_sum_impact", "max")


# -- Analysis table, samples and descriptives ------------------------------------------------------


def analysis_table(spark: SparkSession, source_folder: str) -> DataFrame:
    """The analysis table as a lazy plan, without writing stages."""
    return _study(spark, source_folder).analysis


def study_sample(
    spark: SparkSession,
    source_folder: str,
    filed_after: dt.date = DEFAULT.filed_after,
    published_before: dt.date = DEFAULT.published_before,
) -> DataFrame:
    """Patents filed after and published before the given days."""
    config = replace(DEFAULT, filed_after=filed_after, published_before=published_before)
    return _study(spark, source_folder, config).sample


def period_sizes(spark: SparkSession, source_folder: str, cut: dt.date = DEFAULT.period_cut) -> DataFrame:
    """Patents of the study sample filed before and after the cut date."""
    return feat.period_sizes(_study(spark, source_folder).without_citations().sample, cut)


def model_design_rows(spark: SparkSession, source_folder: str) -> DataFrame:
    return _study(spark, source_folder).design


def litigated_filing_extremes(spark: SparkSession, source_folder: str) -> DataFrame:
    litigated = _study(spark, source_folder).without_citations().analysis.filter(F.col("litigated") == 1).select(
        "pat_publn_id", "appln_filing_date"
    )
    parts = [
        profiling.rows_at_extreme(litigated, "appln_filing_date", which).select(
            F.lit(which).alias("which"), "pat_publn_id", "appln_filing_date"
        )
        for which in ("min", "max")
    ]
    return parts[0].unionByName(parts[1])


def cohort_summary_by_outcome(spark: SparkSession, source_folder: str) -> DataFrame:
    study = _study(spark, source_folder)
    dated = feat.attach_filing_date(study.cohort, study.sources.applications)
    return desc.column_summary(
        dated,
        ["publn_claims", "appln_filing_date", "publn_date"],
        by="litigated",
        date_columns=("appln_filing_date", "publn_date"),
    )


def feature_descriptives(spark: SparkSession, source_folder: str) -> DataFrame:
    study = _study(spark, source_folder)
    return desc.describe_columns(study.sample, study.config.features)


def feature_descriptives_by_outcome(spark: SparkSession, source_folder: str) -> DataFrame:
    study = _study(spark, source_folder)
    return desc.describe_columns(study.sample, study.config.features, by="litigated")


def feature_correlations(spark: SparkSession, source_folder: str) -> DataFrame:
    study = _study(spark, source_folder)
    return desc.correlation_matrix(study.sample, study.config.features)


def correlation_table(spark: SparkSession, source_folder: str) -> DataFrame:
    study = _study(spark, source_folder)
    return desc.correlation_lower_triangle(study.sample, study.config.features, 3)


def _cohort_forward_citations(study: Study) -> DataFrame:
    """Every cohort patent with its five-year forward citations, 0 when it has none."""
    return study.cohort.select("pat_publn_id", "litigated").join(
        study.forward_counts, "pat_publn_id", "left"
    ).select("pat_publn_id", "litigated", F.coalesce(F.col("fwd_cit"), F.lit(0)).cast("long").alias("fwd_cit"))


def five_year_citations_by_outcome(spark: SparkSession, source_folder: str) -> DataFrame:
    """Do litigated patents receive more citations in their first five years?"""
    return desc.outcome_distribution(_cohort_forward_citations(_study(spark, source_folder)), "fwd_cit")


def approx_forward_citation_quantiles(spark: SparkSession, source_folder: str) -> DataFrame:
    return desc.approx_quantiles(_cohort_forward_citations(_study(spark, source_folder)), "fwd_cit")


# -- Models -------------------------------------------------------------------------------------


def _model(spark: SparkSession, source_folder: str, samples=SAMPLES) -> LitigationModel:
    study = _study(spark, source_folder)
    return LitigationModel(study.sample, study.config, samples)


def litigation_logit_pooled(spark: SparkSession, source_folder: str) -> DataFrame:
    return _model(spark, source_folder, ("pooled",)).coefficients().select("term", "estimate", "se", "z", "p")


def litigation_logit_by_period(spark: SparkSession, source_folder: str) -> DataFrame:
    return _model(spark, source_folder, ("before", "after")).coefficients().select(
        "sample", "term", "estimate", "se", "z", "p"
    )


def logit_fit_statistics(spark: SparkSession, source_folder: str) -> DataFrame:
    return _model(spark, source_folder).fit_statistics()


def logit_coefficient_covariance(spark: SparkSession, source_folder: str) -> DataFrame:
    return _model(spark, source_folder).covariance()


def continent_wald_test(spark: SparkSession, source_folder: str) -> DataFrame:
    return _model(spark, source_folder).continent_wald()


def logit_pseudo_r2(spark: SparkSession, source_folder: str) -> DataFrame:
    return _model(spark, source_folder).pseudo_r2()


def litigation_odds_ratios(spark: SparkSession, source_folder: str) -> DataFrame:
    return _model(spark, source_folder).odds_ratios()


def model_comparison(spark: SparkSession, source_folder: str, scale: str = "logit") -> DataFrame:
    """Before, after and pooled fits side by side, as log odds or odds ratios, with standard
    errors, stars, N, log-likelihood and AIC: the comparison table of the study."""
    return _model(spark, source_folder).comparison(scale)


def litigation_risk_scores(spark: SparkSession, source_folder: str) -> DataFrame:
    return _model(spark, source_folder, ("pooled",)).risk_scores("pooled")


def logit_likelihood_ratio_test(spark: SparkSession, source_folder: str) -> DataFrame:
    """Likelihood-ratio test of the continent terms in each sample, the companion of the joint
    Wald test."""
    return _model(spark, source_folder).continent_likelihood_ratio()


def separation_report(spark: SparkSession, source_folder: str) -> DataFrame:
    """Per sample and model term, whether litigated and other patents are separated by it."""
    return _model(spark, source_folder).separation()


def litigation_logit_by_window(
    spark: SparkSession, source_folder: str, windows=DEFAULT.sensitivity_windows
) -> DataFrame:
    """The pooled logit refitted with forward citations counted under each window."""
    study = _study(spark, source_folder).pinned_cohort()
    counts = cit.forward_citations_by_window(study.cohort, study.forward_lags, windows)
    return window_sensitivity(study.sample, counts, study.config)


def logit_marginal_effects(spark: SparkSession, source_folder: str) -> DataFrame:
    """Average marginal effect of each indicator on the litigation probability, per sample."""
    return _model(spark, source_folder).marginal_effects()


def logit_goodness_of_fit(spark: SparkSession, source_folder: str) -> DataFrame:
    """Hosmer-Lemeshow test of each fitted logit over deciles of the fitted probability."""
    return _model(spark, source_folder).goodness_of_fit()


def period_stability_test(spark: SparkSession, source_folder: str) -> DataFrame:
    """Do the value indicators relate to litigation the same way before and after the cut?
    Likelihood-ratio test of the separate period fits against one combined fit."""
    return _model(spark, source_folder, ("before", "after")).period_stability()


def applicant_sector_litigation(spark: SparkSession, source_folder: str) -> DataFrame:
    """Litigation rate of cohort patents per applicant sector (company, individual, ...)."""
    study = _study(spark, source_folder)
    return parties.applicant_sector_litigation(study.cohort, study.person_links, study.sources.persons)


def feature_vif(spark: SparkSession, source_folder: str) -> DataFrame:
    """Variance inflation factors of the eight model features over the study sample."""
    study = _study(spark, source_folder)
    return desc.variance_inflation(study.sample, study.config.features)


def litigation_by_filing_year(spark: SparkSession, source_folder: str) -> DataFrame:
    """Cohort patents, litigated ones and the litigation rate per filing year."""
    study = _study(spark, source_folder)
    return reports.litigation_by_filing_year(study.cohort, study.sources.applications, study.config.sentinel_date)


# -- Figures ---------------------------------------------------------------------------------


def yearly_first_grants(spark: SparkSession, source_folder: str) -> DataFrame:
    return reports.yearly_grants(_study(spark, source_folder).all_office_grants)


def grant_trend_by_office(spark: SparkSession, source_folder: str) -> DataFrame:
    study = _study(spark, source_folder)
    c = study.config
    return reports.yearly_trend_series(
        reports.yearly_grants(study.all_office_grants), c.trend_offices, c.trend_after_year, c.trend_before_year
    )


# -- Stage profile ----------------------------------------------------------------------------


def stage_row_counts(spark: SparkSession, source_folder: str) -> DataFrame:
    """Row count of every stage from the class match to the study sample.

    What several stages start from (cohort, its citations, the analysis table) is computed once.
    """
    s = _study(spark, source_folder).pinned_cohort().shared_citation_pass()
    s = s.with_tables(dated_forward=s.dated_forward.checkpoint(eager=True))
    s = s.with_tables(analysis=s.analysis.checkpoint(eager=True))
    return profiling.stage_counts({
        "led_class_rows": s.class_rows,
        "led_application_classes": s.application_classes,
        "led_inventions": s.inventions,
        "all_office_first_grants": s.all_office_grants,
        "triad_first_grants": s.triad_grants,
        "extract_cohort": s.cohort,
        "litigated_publications": s.litigated_publications,
        "backward_citation_edges": s.backward_edges,
        "forward_citation_edges": s.forward_edges,
        "dated_forward_citations": s.dated_forward,
        "forward_citation_lags": s.forward_lags,
        "windowed_citations": s.windowed_citations,
        "cohort_person_links": s.person_links,
        "linked_persons": s.persons,
        "cohort_legal_events": s.legal_events,
        "legal_event_details": s.legal_details,
        "applicant_countries": s.applicant_countries,
        "build_analysis_table": s.analysis,
        "study_sample": s.sample,
    })
