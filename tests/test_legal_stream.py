"""The streamed legal score: restarts resume from the checkpoint, late files still count."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from claimlens.plans import jobs
from claimlens.plans.study import Study
from claimlens.streaming.legal_stream import current_scores, run_legal_score_stream


def _scores(df):
    return sorted((r["appln_id"], r["legal_sum_impact"]) for r in df.collect())


def test_restart_counts_each_event_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="legal-stream-")
    events = spark.read.parquet(f"{sf001}/legal_events.parquet")
    # Split the event table into two arrivals by a hash of the whole row.
    bucket = F.abs(F.hash(*events.columns)) % 2
    events.filter(bucket == 0).write.parquet(f"{work}/events/part=0")
    study = Study.from_folder(spark, sf001)
    out, checkpoint = f"{work}/scores", f"{work}/checkpoint"

    run_legal_score_stream(study, f"{work}/events", out, checkpoint, path_glob="*.parquet")
    first = _scores(current_scores(spark, out))

    # A second run with nothing new changes nothing.
    run_legal_score_stream(study, f"{work}/events", out, checkpoint, path_glob="*.parquet")
    assert _scores(current_scores(spark, out)) == first

    # The rest of the events arrive later; the restarted query picks them up from its state.
    events.filter(bucket == 1).write.parquet(f"{work}/events/part=1")
    run_legal_score_stream(study, f"{work}/events", out, checkpoint, path_glob="*.parquet")
    final = _scores(current_scores(spark, out))

    assert final == _scores(jobs.legal_impact_sums(spark, sf001))
    assert len(final) >= len(first)
