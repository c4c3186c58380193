"""Restartable builds and the legal-event stream when source files change or are folders."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest
from row_comparison import normalized

from claimlens.operators.citations import citation_window
from claimlens.plans import jobs
from claimlens.streaming.legal_stream import current_scores, legal_score_stream


@pytest.fixture
def folder(sf001, tmp_path) -> str:
    """A private copy of the source tables."""
    for name in os.listdir(sf001):
        shutil.copyfile(f"{sf001}/{name}", tmp_path / name)
    return str(tmp_path)


def test_resumed_build_follows_changed_sources(spark, folder):
    before = jobs.resume_analysis_build(spark, folder).count()
    publications = pq.read_table(f"{folder}/publications.parquet")
    pq.write_table(publications.slice(publications.num_rows // 2), f"{folder}/publications.parquet")
    after = normalized(map(tuple, jobs.resume_analysis_build(spark, folder).collect()))
    assert 0 < len(after) < before
    assert after == normalized(map(tuple, jobs.build_analysis_table(spark, folder).collect()))


@pytest.mark.parametrize("as_folder", [False, True])
def test_stream_reads_a_file_or_a_folder_of_part_files(spark, folder, as_folder):
    if as_folder:
        spark.read.parquet(f"{folder}/legal_events.parquet").repartition(3).write.parquet(f"{folder}/parts")
        os.rename(f"{folder}/legal_events.parquet", f"{folder}/single")
        os.rename(f"{folder}/parts", f"{folder}/legal_events.parquet")
    want = normalized(map(tuple, jobs.legal_impact_sums(spark, folder).collect()))
    assert want and normalized(map(tuple, legal_score_stream(spark, folder).collect())) == want


def test_no_written_batch_gives_no_scores(spark, tmp_path):
    assert current_scores(spark, str(tmp_path / "nothing")).collect() == []


def test_parameters_other_than_the_defaults(spark, sf001):
    late = jobs.study_sample(spark, sf001, filed_after=dt.date(2004, 6, 30), published_before=dt.date(2010, 1, 1))
    found = late.collect()
    assert found and all(r.appln_filing_date > dt.date(2004, 6, 30) and r.publn_date < dt.date(2010, 1, 1) for r in found)
    assert jobs.period_sizes(spark, sf001, cut=dt.date(1999, 1, 1)).collect() != jobs.period_sizes(spark, sf001).collect()
    lags = spark.createDataFrame([(-5,), (0,), (9,), (10,)], "lag_days int")
    assert [r[0] for r in citation_window(lags, 10).collect()] == [-5, 0, 9]
    assert [r[0] for r in citation_window(lags, 10, min_days=0).collect()] == [0, 9]
