"""The cohort study as one lazy plan over the sources.

``Study`` names each intermediate of the extract, prepare and analyse stages as a lazy
DataFrame built from the operators. Nothing runs until an action; Catalyst sees the whole plan
from the Parquet scans to the result, prunes columns, pushes filters into the scans and reuses
identical exchanges between branches that share the cohort.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.config import DEFAULT, StudyConfig
from claimlens.operators import citations as cit
from claimlens.operators import cohort as coh
from claimlens.operators import features as feat
from claimlens.operators import geography as geo
from claimlens.operators import legal
from claimlens.operators import parties
from claimlens.session import ensure_checkpoint_dir
from claimlens.sources.tables import PatentSources


class Study:
    """Intermediates of one study over one set of sources."""

    def __init__(self, sources: PatentSources, config: StudyConfig = DEFAULT):
        self.sources = sources
        self.config = config
        self._given: frozenset[str] = frozenset()

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, config: StudyConfig = DEFAULT) -> "Study":
        return cls(PatentSources.from_folder(spark, folder), config)

    @property
    def spark(self) -> SparkSession:
        return self.sources.spark

    # -- Extract: technology cohort -------------------------------------------------------

    @cached_property
    def class_rows(self) -> DataFrame:
        return coh.led_class_rows(self.sources.classifications, self.config.class_pattern)

    @cached_property
    def class_symbols(self) -> DataFrame:
        return coh.led_class_symbols(self.sources.classifications, self.config.class_pattern)

    @cached_property
    def application_classes(self) -> DataFrame:
        return coh.led_application_classes(self.sources.classifications, self.config.class_pattern)

    @cached_property
    def inventions(self) -> DataFrame:
        return coh.invention_cohort(self.sources.applications, self.sources.classifications, self.config)

    @cached_property
    def all_office_grants(self) -> DataFrame:
        return coh.first_grant_publications(self.sources.publications, self.inventions, None)

    @cached_property
    def triad_grants(self) -> DataFrame:
        return coh.first_grant_publications(
            self.sources.publications, self.inventions, self.config.triad_offices
        )

    @cached_property
    def cohort(self) -> DataFrame:
        """Office cohort with the litigation flag: nine publication columns plus ``litigated``."""
        grants = coh.office_cohort(self.sources.publications, self.inventions, self.config.cohort_office)
        return coh.litigation_flag(grants, self.sources.litigation)

    @cached_property
    def litigated_publications(self) -> DataFrame:
        grants = coh.office_cohort(self.sources.publications, self.inventions, self.config.cohort_office)
        return coh.litigated_publications(grants, self.sources.litigation)

    # -- Extract: citations ---------------------------------------------------------------

    @cached_property
    def backward_edges(self) -> DataFrame:
        return cit.backward_citation_edges(self.sources.citations, self.cohort)

    @cached_property
    def forward_edges(self) -> DataFrame:
        return cit.forward_citation_edges(self.sources.citations, self.cohort)

    @cached_property
    def dated_forward(self) -> DataFrame:
        return cit.dated_citations(
            self.forward_edges,
            self.sources.publications,
            self.sources.applications,
            cited_publications=self.cohort,
        )

    @cached_property
    def forward_lags(self) -> DataFrame:
        return cit.citation_lags(self.dated_forward, self.config.sentinel_date)

    @cached_property
    def windowed_citations(self) -> DataFrame:
        return cit.citation_window(self.forward_lags, self.config.citation_window_days)

    @cached_property
    def forward_counts(self) -> DataFrame:
        return cit.forward_citation_count(self.forward_lags, self.config.citation_window_days)

    @cached_property
    def backward_counts(self) -> DataFrame:
        return cit.backward_citation_count(self.backward_edges)

    @cached_property
    def backward_patent_counts(self) -> DataFrame:
        return cit.backward_patent_citation_count(self.backward_edges)

    @cached_property
    def science_counts(self) -> DataFrame:
        return cit.science_citation_count(self.backward_edges)

    @cached_property
    def backward_indicators(self) -> DataFrame:
        return cit.backward_indicators(self.backward_edges)

    # -- Extract: classes, people, legal events --------------------------------------------

    @cached_property
    def class_counts(self) -> DataFrame:
        return feat.class_counts(self.application_classes)

    @cached_property
    def person_links(self) -> DataFrame:
        return parties.cohort_person_links(self.sources.person_links, self.cohort)

    @cached_property
    def persons(self) -> DataFrame:
        return parties.linked_persons(self.sources.persons, self.person_links)

    @cached_property
    def team(self) -> DataFrame:
        return parties.team_counts(self.person_links)

    @cached_property
    def applicant_countries(self) -> DataFrame:
        return parties.applicant_countries(self.person_links, self.persons)

    @cached_property
    def applicant_continents(self) -> DataFrame:
        return geo.country_to_continent(self.applicant_countries, self.sources.country_continent)

    @cached_property
    def publication_continent(self) -> DataFrame:
        return geo.resolve_continent(self.applicant_continents, self.config)

    @cached_property
    def country_frequency(self) -> DataFrame:
        return geo.frequency_table(self.applicant_countries, "person_ctry_code")

    @cached_property
    def legal_events(self) -> DataFrame:
        return legal.cohort_legal_events(self.sources.legal_events, self.cohort)

    @cached_property
    def used_codes(self) -> DataFrame:
        return legal.used_legal_codes(self.sources.legal_codes, self.legal_events)

    @cached_property
    def legal_details(self) -> DataFrame:
        return legal.legal_event_details(
            self.cohort, self.legal_events, self.sources.legal_codes
        )

    @cached_property
    def legal_sums(self) -> DataFrame:
        return legal.legal_impact_sum(self.legal_details)

    # -- Prepare: analysis table -----------------------------------------------------------

    @cached_property
    def cohort_class_counts(self) -> DataFrame:
        """``class_counts`` restricted to the cohort's applications."""
        rows = self.sources.classifications.join(self.cohort.select("appln_id"), "appln_id", "left_semi")
        return feat.class_counts(rows)

    @cached_property
    def analysis(self) -> DataFrame:
        study = self.pinned_cohort().shared_citation_pass()
        return feat.assemble_features(
            study.cohort,
            study.sources.applications,
            study.forward_counts,
            study.backward_indicators,
            study.cohort_class_counts,
            study.team,
            study.legal_sums,
            study.publication_continent,
            study.config,
        )

    @cached_property
    def sample(self) -> DataFrame:
        return feat.study_sample(self.analysis, self.config)

    @cached_property
    def design(self) -> DataFrame:
        return feat.model_design_rows(self.sample, self.config)

    def pinned_cohort(self) -> "Study":
        """This study with the cohort computed once and read back from a reliable checkpoint.

        The cohort feeds every indicator branch of the analysis table (citations both ways,
        people, legal events, classes). Pinning it lets each branch read the small checkpointed
        cohort instead of rerunning the class match over the classification table, and a lost
        executor re-reads the checkpoint rather than that plan. A study whose cohort was given,
        for example read back from a written stage, is returned as it is.
        """
        if "cohort" in self._given:
            return self
        ensure_checkpoint_dir(self.spark)
        return self.with_tables(cohort=self.cohort.checkpoint(eager=True))

    def shared_citation_pass(self) -> "Study":
        """This study with both directions of citation edges taken from one pass over the
        citation table, when the cohort fits the broadcast bound; as it is otherwise, or when
        either direction was given."""
        if {"backward_edges", "forward_edges"} & self._given:
            return self
        ensure_checkpoint_dir(self.spark)
        edges = cit.cohort_citation_edges(self.sources.citations, self.cohort)
        if edges is None:
            return self
        backward, forward = edges
        return self.with_tables(backward_edges=backward, forward_edges=forward)

    def without_citations(self) -> "Study":
        """This study with no citation edges, for results that use no citation counts: their
        columns are 0 and the citation table is not read."""
        none = self.sources.citations.filter(F.lit(False))
        return self.with_tables(backward_edges=none, forward_edges=none)

    def with_citation_columns(self, *columns: str) -> "Study":
        """This study with only the given columns of the citation table. Steps that write citation
        rows write every column they are given, so Spark cannot leave out unused ones itself."""
        other = self.with_tables()
        other.sources = self.sources.selecting("citations", *columns)
        return other

    def with_tables(self, **frames: DataFrame) -> "Study":
        """A study in which the named intermediates are given, for example read back from
        written stages; everything downstream of them is derived from the given tables."""
        other = Study(self.sources, self.config)
        other._given = self._given | frozenset(frames)
        for name, df in {**{n: self.__dict__[n] for n in self._given}, **frames}.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise AttributeError(f"unknown intermediate {name}")
            other.__dict__[name] = df
        return other
