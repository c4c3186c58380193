"""Matched comparison, litigation forecast and dependent model terms against direct calculations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from claimlens.config import DEFAULT
from claimlens.operators import models as mdl
from claimlens.plans.modelling import LitigationModel


def logit(x, y):
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta = beta + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    return beta


def made_up_sample(spark, n=700, continents=("other", "Asia", "Europe")):
    """Made-up patents whose litigation depends on two indicators, filed on both sides of the cut."""
    rng = np.random.default_rng(6)
    values = rng.poisson(3, (n, 8))
    sued = rng.random(n) < 1 / (1 + np.exp(2 - 0.4 * values[:, 1] + 0.2 * values[:, 3]))
    year = rng.choice([2001, 2003, 2007, 2009], n)
    place = rng.choice(continents, n)
    rows = [(i, int(s), dt.date(int(t), 5, 1), str(c), *map(int, v)) for i, (s, t, c, v) in enumerate(zip(sued, year, place, values, strict=True))]
    schema = "pat_publn_id long, litigated int, appln_filing_date date, continent string, " + ", ".join(f"{f} int" for f in DEFAULT.features)
    levels = ("Asia", "Europe") if "other" in continents else continents[1:]
    return spark.createDataFrame(rows, schema), np.column_stack([values, *[place == c for c in levels]]).astype(float), sued.astype(int), year


def test_forecast(spark):
    sample, x, sued, year = made_up_sample(spark)
    early = year < 2005
    beta = logit(x[early], sued[early])
    eta, y = beta[0] + x[~early] @ beta[1:], sued[~early]
    p = 1 / (1 + np.exp(-eta))
    wins = np.sign(eta[y == 1][:, None] - eta[y == 0][None, :])
    got = LitigationModel(sample, samples=("before", "after")).forecast("before", "after").first()
    assert tuple(got)[:4] == (early.sum(), sued[early].sum(), len(y), y.sum())
    assert tuple(got)[4:] == pytest.approx((p.sum(), ((p - y) ** 2).mean(), (wins + 1).mean() / 2), rel=1e-5)
    alone = LitigationModel(sample.filter("litigated = 0"), samples=("before", "after")).forecast("before", "after").first()
    assert tuple(alone)[4:] == (None, None, None)


def test_terms_that_follow_from_others_are_left_out(spark):
    """Without a patent of the baseline continent the indicators add up to the intercept."""
    sample, _, sued, year = made_up_sample(spark, continents=("Americas", "Asia", "Europe"))
    fit = LitigationModel(sample, samples=("before",)).fits["before"]
    assert fit.converged and not fit.separated
    assert fit.dependent == ["continentEurope"] and set(fit.dropped) == {"continentEurope", "continentmulti-continent"}
    assert np.isfinite(fit.se).all() and (fit.se > 0).all()
    rows = [("s", int(y), float(a), float(b), float(3 * a - b + 2)) for y, a, b in zip(sued, year - 2004, sued * 0 + np.arange(len(sued)) % 7, strict=True)]
    found = mdl.fit_logits(spark.createDataFrame(rows, "sample string, y int, a double, b double, c double"), mdl.LogitSpec("y", (("a", "a"), ("b", "b"), ("c", "c"))))["s"]
    assert found.dependent == ["c"]
    assert list(found.beta) == pytest.approx(list(logit(np.array([r[2:4] for r in rows]), sued)), rel=1e-6, abs=1e-9)
