"""Logit fits with rare indicators against their closed form, whatever the number of rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from claimlens.operators.models import LogitSpec, fit_logits

SPEC = LogitSpec("y", (("x", "rare"),))


def rows(spark, *cells, times=1):
    """Made-up rows of (sample, indicator, outcome, count)."""
    frame = spark.createDataFrame(list(cells), "sample string, x double, y int, n int")
    return frame.withColumn("_", F.explode(F.sequence(F.lit(1), F.col("n") * times))).select("sample", "x", "y")


def cells(name, plain, plain_hits, rare, rare_hits):
    return [(name, 0.0, 1, plain_hits), (name, 0.0, 0, plain - plain_hits), (name, 1.0, 1, rare_hits), (name, 1.0, 0, rare - rare_hits)]


@pytest.mark.parametrize("times", [1, 40])
def test_rare_indicators_reach_the_maximum(spark, times):
    cases = {"a": (10000, 40, 10, 9), "b": (9000, 3, 4, 1), "c": (5000, 4900, 6, 1), "d": (20000, 10, 3, 2)}
    data = rows(spark, *[c for name, case in cases.items() for c in cells(name, *case)], times=times)
    fits = fit_logits(data, SPEC, residuals=False)
    for name, (plain, plain_hits, rare, rare_hits) in cases.items():
        want = math.log(rare_hits / (rare - rare_hits)) - math.log(plain_hits / (plain - plain_hits))
        assert fits[name].converged and not fits[name].separated
        assert fits[name].beta[1] == pytest.approx(want, abs=1e-6)


def test_separated_samples_are_flagged(spark):
    data = rows(spark, *[c for c in cells("only hits", 3000, 30, 5, 5) + cells("no hits", 3000, 30, 400, 0) if c[3]])
    fits = fit_logits(data, SPEC, residuals=False)
    assert all(f.separated and not f.converged for f in fits.values())
