"""Restartable stages, round trips through the sinks, the broadcast bound and hot keys."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimlens.operators import citations as cit
from claimlens.operators.lookups import bounded_broadcast
from claimlens.plans import stages
from claimlens.plans.study import Study
from row_comparison import normalized


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_bounded_broadcast_checks_the_size(spark):
    small = spark.range(10)
    assert _hinted(bounded_broadcast(small, max_rows=10))
    assert not _hinted(bounded_broadcast(small, max_rows=9))
    # The bound may be proven on the table a side is drawn from.
    assert not _hinted(bounded_broadcast(small.filter("id < 2"), max_rows=5, bounded_by=small))


def test_counts_are_exact_when_one_key_holds_a_third_of_the_rows(spark):
    # Made-up citation rows: publication 7 receives a third of all rows, many of them repeats
    # from the same citing publication, and literature rows cite id 0.
    rows = []
    for i in range(3000):
        rows.append((1000 + i, 7 if i % 3 == 0 else 100 + i % 50, 0))
    rows += [(1000 + i, 7, 0) for i in range(0, 300, 3)]
    rows += [(5000 + i, 0, 1) for i in range(40)]
    cites = spark.createDataFrame(rows, "pat_publn_id long, cited_pat_publn_id long, npl int").repartition(8)
    pdf = pd.DataFrame(rows, columns=["pat_publn_id", "cited_pat_publn_id", "npl"])
    pairs = pdf[pdf["cited_pat_publn_id"] != 0].drop_duplicates(["cited_pat_publn_id", "pat_publn_id"])
    want = pairs.groupby("cited_pat_publn_id").size().to_dict()
    got = {r["cited_pat_publn_id"]: r["citers"] for r in cit.citing_publication_counts(cites).collect()}
    assert got == want

    lags = cites.select(
        F.col("pat_publn_id").alias("citing_publn_id"), "cited_pat_publn_id",
        (F.col("pat_publn_id") % 3000).cast("int").alias("lag_days"),
    )
    counts = {r["pat_publn_id"]: r["fwd_cit"] for r in cit.forward_citation_count(lags, 1830).collect()}
    pdf["lag_days"] = pdf["pat_publn_id"] % 3000
    direct = pdf[pdf["lag_days"] < 1830].groupby("cited_pat_publn_id").size().to_dict()
    assert counts == direct
    assert counts[7] == int(((pdf["cited_pat_publn_id"] == 7) & (pdf["lag_days"] < 1830)).sum())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_pass_citation_split_equals_two_semi_joins(spark, data_root, folder):
    study = Study.from_folder(spark, f"{data_root}/{folder}")
    backward, forward = cit.cohort_citation_edges(study.sources.citations, study.cohort)
    assert backward.columns == study.backward_edges.columns
    assert normalized(backward.collect()) == normalized(study.backward_edges.collect())
    assert normalized(forward.collect()) == normalized(study.forward_edges.collect())


def test_one_pass_citation_split_declines_beyond_the_bound(spark, sf001, monkeypatch):
    monkeypatch.setattr(cit, "COHORT_BROADCAST_MAX_ROWS", 1)
    study = Study.from_folder(spark, sf001)
    assert cit.cohort_citation_edges(study.sources.citations, study.cohort) is None
    assert study.shared_citation_pass() is study


def test_lag_histogram_bins_whole_years_including_negative_lags(spark):
    # Made-up lags: negative ones, a bin edge and a cited sentinel date far in the past.
    lags = [(1, 10, 0), (2, 10, 364), (3, 10, 366), (4, 11, -1), (5, 11, -2_920_000), (6, 12, 1830)]
    df = spark.createDataFrame(lags, "citing_publn_id long, cited_pat_publn_id long, lag_days int")
    cohort = spark.createDataFrame([(10, 1), (11, 0), (12, 0)], "pat_publn_id long, litigated int")
    got = {r["lag_year"]: r for r in cit.lag_distribution(df, cohort).collect()}
    years = [math.floor(lag / 365.25) for _, _, lag in lags]
    want = pd.Series(years).value_counts().to_dict()
    assert {y: r["citations"] for y, r in got.items()} == want
    assert got[0]["litigated_citations"] == 2 and got[1]["litigated_citations"] == 1
    assert got[-1]["litigated_citations"] == 0
    ordered = [got[y] for y in sorted(got)]
    assert ordered[-1]["cumulative_share"] == pytest.approx(1.0)
    assert sum(r["share"] for r in ordered) == pytest.approx(1.0)


def test_filing_year_table_puts_unknown_dates_under_null(spark):
    from claimlens.operators.reports import litigation_by_filing_year

    # Made-up cohort: one sentinel filing date and one application missing from its table.
    cohort = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, 1)], "appln_id long, litigated int")
    apps = spark.createDataFrame(
        [(1, dt.date(2001, 5, 1)), (2, dt.date(2001, 12, 31)), (3, dt.date(9999, 12, 31))],
        "appln_id long, appln_filing_date date",
    )
    got = {r["filing_year"]: (r["patents"], r["litigated"], r["litigation_rate"])
           for r in litigation_by_filing_year(cohort, apps).collect()}
    assert got == {2001: (2, 1, 0.5), None: (2, 1, 0.5)}
