"""Updating the stored analysis table: rows on odd input, and what the update reads."""

from __future__ import annotations

import datetime as dt

import pytest
from row_comparison import normalized

from claimlens.operators import citations as cit
from claimlens.plans import stages
from claimlens.plans.study import Study
from claimlens.sources.editions import current_edition
from claimlens.sources.schemas import SOURCES
from claimlens.sources.tables import PatentSources

# Made-up rows with null keys and rows that come twice; columns not named are null.
ROWS = {
    "applications": [{"appln_id": i, "ipr_type": "PI", "appln_filing_date": dt.date(2000 + i, 1, 1)} for i in (1, 2, 3)],
    "classifications": [{"appln_id": i, "ipc_class_symbol": s} for i, s in ((1, "H01L  33/00"), (1, "H01L  33/00"), (1, None), (2, "H01L  33/02"), (None, "H01L  33/00"))],
    "publications": [
        {"pat_publn_id": p, "appln_id": a, "publn_auth": "US", "publn_first_grant": 1} for p, a in ((10, 1), (20, 2), (20, 2), (30, 3), (None, 1), (40, None))
    ],
    "citations": [
        {"pat_publn_id": p, "cited_pat_publn_id": c, "npl_publn_id": n, "npl_citn_seq_nr": n}
        for p, c, n in ((30, 10, 0), (30, 10, 0), (30, 20, 0), (10, 0, 7), (10, 0, 8), (10, None, None), (None, 10, 0), (20, 10, 0))
    ],
    "person_links": [
        {"person_id": i, "pat_publn_id": p, "applt_seq_nr": a, "invt_seq_nr": v}
        for i, p, a, v in ((100, 10, 1, 0), (100, 10, 1, 0), (None, 10, 0, 1), (101, None, 1, 1), (101, 20, 1, None), (100, 20, 2, 1))
    ],
    "persons": [{"person_id": 100, "person_ctry_code": "DE"}, {"person_id": 101}],
    "country_continent": [{"iso2": "DE", "continent": "Europe"}],
    "legal_events": [{"appln_id": a, "lec_id": c} for a, c in ((1, 1), (1, 1), (None, 1), (2, None))],
    "legal_codes": [{"lec_id": 1, "impact": "+"}],
    "litigation": [{"appln_id": 1}, {"appln_id": None}],
}


@pytest.fixture
def sources(spark) -> PatentSources:
    table = lambda name: spark.createDataFrame([tuple(row.get(c) for c in SOURCES[name].names) for row in ROWS[name]], SOURCES[name])
    return PatentSources.from_frames(spark, **{name: table(name) for name in ROWS})


def test_stored_rows_with_null_keys_and_repeats(spark, sources, tmp_path):
    stages.update_analysis(Study(sources), str(tmp_path))
    stored = current_edition(spark, str(tmp_path))
    assert normalized(stored.collect()) == normalized(Study(sources).analysis.collect())
    counts = stored.select("pat_publn_id", "fwd_cit", "bck_cit", "sci_cit", "ipc", "patentees", "inventors", "legal_sum_impact", "continent")
    # Publication 20 is listed twice, so its citation counts twice. Application 1 has two grants,
    # one without an id, so its two events count four times.
    assert [tuple(r) for r in counts.collect() if r["pat_publn_id"] == 10] == [(10, 4, 1, 2, 2, 2, 1, 4, "Europe")]


def test_source_links_are_cut_down_once(spark, sf0001, tmp_path, monkeypatch):
    tables = []
    monkeypatch.setattr(stages, "update_edition", lambda table, folder, key: tables.append(table))
    stages.update_analysis(Study.from_folder(spark, sf0001), str(tmp_path))
    assert not any("person_links.parquet" in file for file in tables[0].inputFiles())


def test_only_counted_citation_columns_are_written(spark, sources, tmp_path, monkeypatch):
    columns = []
    split = cit.cohort_citation_edges
    monkeypatch.setattr(cit, "cohort_citation_edges", lambda citations, cohort: columns.append(citations.columns) or split(citations, cohort))
    stages.update_analysis(Study(sources), str(tmp_path))
    assert columns == [["pat_publn_id", "cited_pat_publn_id", "npl_publn_id", "npl_citn_seq_nr"]]
