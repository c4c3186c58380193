"""The period stability test against direct NumPy fits on made-up study rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from claimlens.config import DEFAULT
from claimlens.functions.distributions import chi2_upper_tail
from claimlens.plans.modelling import LitigationModel

FEATURES = list(DEFAULT.features)
LEVELS = list(DEFAULT.continent_levels)


def _newton(x, y):
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ beta)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
        beta = beta + step
        if np.max(np.abs(step)) < 1e-12:
            break
    eta = x @ beta
    return float(np.sum(y * eta - np.logaddexp(0, eta)))


def _made_up_sample(n: int = 1600, seed: int = 3):
    # Made-up patents: features, continents and filing dates drawn at random, with a litigation
    # probability that depends on two features more strongly after the cut date.
    rng = np.random.default_rng(seed)
    rows = []
    cut = DEFAULT.period_cut
    for i in range(n):
        filed = cut + dt.timedelta(days=int(rng.integers(-4000, 4000)))
        if i % 97 == 0:
            filed = cut
        feats = [float(rng.poisson(lam)) for lam in (15, 4, 10, 1, 3, 2, 3, 8)]
        continent = LEVELS[int(rng.integers(0, len(LEVELS)))]
        after = filed > cut
        eta = -2.0 + (0.15 if after else 0.02) * feats[1] + 0.05 * feats[0] - 0.2 * feats[3]
        y = int(rng.random() < 1 / (1 + np.exp(-eta)))
        rows.append((i, y, *feats, continent, filed))
    return rows


def test_period_stability_matches_direct_fits(spark):
    rows = _made_up_sample()
    schema = ", ".join(
        ["pat_publn_id long", "litigated int"] + [f"{f} double" for f in FEATURES]
        + ["continent string", "appln_filing_date date"]
    )
    sample = spark.createDataFrame(rows, schema)
    got = LitigationModel(sample, samples=("before", "after")).period_stability().collect()
    assert len(got) == 1
    row = got[0]

    cut = DEFAULT.period_cut
    def design(keep):
        part = [r for r in rows if keep(r[-1])]
        x = np.array([[1.0, *r[2:10], *[float(r[10] == lvl) for lvl in LEVELS[1:]]] for r in part])
        return x, np.array([float(r[1]) for r in part])

    llh = {name: _newton(*design(keep)) for name, keep in (
        ("before", lambda d: d < cut), ("after", lambda d: d > cut), ("combined", lambda d: d != cut)
    )}
    g2 = 2 * (llh["before"] + llh["after"] - llh["combined"])
    assert not row["separated"]
    assert row["llh_before"] == pytest.approx(llh["before"], rel=1e-9)
    assert row["llh_after"] == pytest.approx(llh["after"], rel=1e-9)
    assert row["llh_combined"] == pytest.approx(llh["combined"], rel=1e-9)
    assert row["g2"] == pytest.approx(g2, rel=1e-6)
    assert row["df"] == 13
    assert row["p"] == pytest.approx(chi2_upper_tail(g2, 13), rel=1e-9)
