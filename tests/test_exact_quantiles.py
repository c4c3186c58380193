"""Exact grouped quantiles against NumPy's linear-interpolation percentiles."""

from __future__ import annotations

import numpy as np
import pytest

from claimlens.operators.descriptives import exact_quantiles

PROBS = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)


def _rows():
    rng = np.random.default_rng(7)
    rows = []
    # A large group with heavy ties and a long tail, far above the band threshold used below.
    big = np.concatenate([rng.integers(0, 40, 6000).astype(float), rng.exponential(50.0, 3000)])
    rows += [("big", float(x)) for x in big]
    rows += [("small", float(x)) for x in (5.0, -1.0, 3.5, 3.5, 10.0, 0.0, 2.0)]
    rows += [("one", 4.0), ("two", 1.0), ("two", 3.0)]
    rows += [("ties", 2.0)] * 500 + [("ties", 1.0)] * 3
    rows += [("big", None), ("nulls", None)]
    return rows


@pytest.mark.parametrize("accuracy", [100, 10_000])
def test_matches_numpy_linear_percentiles(spark, accuracy):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, x double")
    got = {(r["g"], r["p"]): r["value"] for r in exact_quantiles(df, "x", "g", PROBS, accuracy).collect()}
    groups = {}
    for g, x in rows:
        if x is not None:
            groups.setdefault(g, []).append(x)
    assert {g for g, _ in got} == set(groups)
    for g, xs in groups.items():
        want = np.percentile(np.array(xs), [100 * p for p in PROBS], method="linear")
        for p, w in zip(PROBS, want):
            assert got[(g, p)] == pytest.approx(w, rel=1e-12, abs=1e-12), (g, p)
