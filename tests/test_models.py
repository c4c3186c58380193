"""The distributed logit fit against a direct NumPy fit on the same rows, and its inference."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.functions.distributions import chi2_upper_tail, normal_two_sided_p
from claimlens.operators import models as mdl


def _direct_fit(x: np.ndarray, y: np.ndarray, iterations: int = 100):
    """Plain Newton-Raphson on the full design matrix (intercept column included)."""
    beta = np.zeros(x.shape[1])
    for _ in range(iterations):
        p = 1.0 / (1.0 + np.exp(-(x @ beta)))
        h = (x * (p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(h, x.T @ (y - p))
        beta = beta + step
        if np.max(np.abs(step)) < 1e-12:
            break
    eta = x @ beta
    p = 1.0 / (1.0 + np.exp(-eta))
    h = (x * (p * (1 - p))[:, None]).T @ x
    llh = float(np.sum(y * eta - np.log1p(np.exp(eta))))
    return beta, np.linalg.inv(h), llh


def _design(seed: int, n: int):
    rng = np.random.default_rng(seed)
    a = rng.normal(size=n)
    b = rng.poisson(3.0, size=n).astype(float)
    c = (rng.random(n) < 0.3).astype(float)
    eta = -1.0 + 0.8 * a - 0.2 * b + 0.9 * c
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(float)
    return a, b, c, y


@pytest.fixture(scope="module")
def fitted(spark):
    rows = []
    samples = {}
    for sample, seed, n in (("first", 1, 400), ("second", 2, 300)):
        a, b, c, y = _design(seed, n)
        samples[sample] = (a, b, c, y)
        rows += [(sample, int(yi), float(ai), float(bi), float(ci), 7.0, i)
                 for i, (ai, bi, ci, yi) in enumerate(zip(a, b, c, y))]
    df = spark.createDataFrame(rows, "sample string, y int, a double, b double, c double, k double, id int")
    # Split over several partitions so that partial sums from many tasks are combined.
    df = df.repartition(5, "id")
    spec = mdl.LogitSpec("y", (("a", "a"), ("b", "b"), ("c", "c"), ("k", "k")))
    return df, spec, mdl.fit_logits(df, spec), samples


def test_coefficients_and_covariance_match_direct_fit(fitted):
    _, _, fits, samples = fitted
    for sample, (a, b, c, y) in samples.items():
        x = np.column_stack([np.ones_like(a), a, b, c])
        beta, cov, llh = _direct_fit(x, y)
        fit = fits[sample]
        assert fit.converged and not fit.separated
        # k is constant, so it cannot be estimated beside the intercept and is left out.
        assert fit.terms == [mdl.INTERCEPT, "a", "b", "c"]
        assert fit.dropped == ["k"]
        np.testing.assert_allclose(fit.beta, beta, rtol=1e-7, atol=1e-9)
        np.testing.assert_allclose(fit.cov, cov, rtol=1e-6, atol=1e-12)
        assert fit.llh == pytest.approx(llh, rel=1e-10)
        assert fit.n == len(y) and fit.positives == int(y.sum())


def test_result_tables_follow_their_definitions(fitted, spark):
    df, spec, fits, samples = fitted
    order = list(samples)
    coef = mdl.coefficient_rows(fits, order)
    for row in coef:
        assert row["z"] == pytest.approx(row["estimate"] / row["se"])
        assert row["p"] == pytest.approx(math.erfc(abs(row["z"]) / math.sqrt(2)))
        assert row["odds_ratio"] == pytest.approx(math.exp(row["estimate"]))

    wald = {r["sample"]: r for r in mdl.wald_rows(fits, order, ["b", "c"])}
    for s in order:
        fit = fits[s]
        idx = [fit.terms.index("b"), fit.terms.index("c")]
        beta = fit.beta[idx]
        chi2 = float(beta @ np.linalg.inv(fit.cov[np.ix_(idx, idx)]) @ beta)
        assert wald[s]["df"] == 2
        assert wald[s]["chi2"] == pytest.approx(chi2)
        assert wald[s]["p"] == pytest.approx(math.exp(-chi2 / 2))

    for r in mdl.pseudo_r2_rows(fits, order):
        y = samples[r["sample"]][3]
        n, pos = len(y), y.sum()
        null = pos * math.log(pos / n) + (n - pos) * math.log(1 - pos / n)
        assert r["llh_null"] == pytest.approx(null)
        assert r["g2"] == pytest.approx(2 * (r["llh"] - null))
        assert r["mcfadden"] == pytest.approx(1 - r["llh"] / null)
        r2ml = 1 - math.exp(-r["g2"] / n)
        assert r["r2ml"] == pytest.approx(r2ml)
        assert r["r2cu"] == pytest.approx(r2ml / (1 - math.exp(2 * null / n)))


def test_fitted_probabilities_sum_to_positives(fitted):
    df, _, fits, samples = fitted
    for s, fit in fits.items():
        total = df.filter(F.col("sample") == s).agg(F.sum(mdl.fitted_probability(fit))).first()[0]
        assert total == pytest.approx(fits[s].positives, rel=1e-8)


def test_deviance_residual_quartiles(fitted):
    _, _, fits, samples = fitted
    for s, (a, b, c, y) in samples.items():
        fit = fits[s]
        x = np.column_stack([np.ones_like(a), a, b, c])
        eta = x @ fit.beta
        p = 1 / (1 + np.exp(-eta))
        r = np.sign(y - p) * np.sqrt(-2 * (y * np.log(p) + (1 - y) * np.log(1 - p)))
        want = (r.min(), *np.quantile(r, [0.25, 0.5, 0.75]), r.max())
        np.testing.assert_allclose(fit.residual_summary, want, rtol=1e-8)


def test_separated_sample_is_flagged(spark):
    # Every row with x > 0 is positive: the likelihood has no finite maximum.
    rows = [("s", 1 if x > 0 else 0, float(x)) for x in range(-20, 21) if x != 0]
    df = spark.createDataFrame(rows, "sample string, y int, x double")
    fit = mdl.fit_logits(df, mdl.LogitSpec("y", (("x", "x"),)))["s"]
    assert fit.separated and not fit.converged


def test_sample_without_positives_is_flagged(spark):
    rows = [("s", 0, float(x)) for x in range(10)]
    df = spark.createDataFrame(rows, "sample string, y int, x double")
    fit = mdl.fit_logits(df, mdl.LogitSpec("y", (("x", "x"),)))["s"]
    assert fit.separated
    assert math.isnan(fit.llh_null) is False and fit.llh_null == 0.0


@pytest.mark.parametrize("df", [1, 2, 3, 4, 5, 7, 10])
def test_chi_square_tail_matches_numeric_integration(df):
    for x in (0.5, 2.0, 7.5, 20.0):
        # Upper tail by Simpson's rule on the density, from x to far in the tail.
        grid = np.linspace(x, x + 200.0, 400_001)
        dens = grid ** (df / 2 - 1) * np.exp(-grid / 2) / (2 ** (df / 2) * math.gamma(df / 2))
        h = grid[1] - grid[0]
        tail = h / 3 * (dens[0] + dens[-1] + 4 * dens[1:-1:2].sum() + 2 * dens[2:-1:2].sum())
        assert chi2_upper_tail(x, df) == pytest.approx(tail, rel=1e-6)


def test_normal_tail():
    assert normal_two_sided_p(1.959963984540054) == pytest.approx(0.05)
    assert normal_two_sided_p(0.0) == pytest.approx(1.0)
    assert math.isnan(normal_two_sided_p(float("nan")))


def test_step_halving_keeps_a_separated_fit_above_the_null_likelihood(spark):
    # Made-up rows: one positive among 90, with covariates far from the others, the case where
    # full Newton steps overshoot and the likelihood runs off.
    rng = np.random.default_rng(11)
    rows = [("s", 0, float(rng.normal(0, 1)), float(rng.poisson(3))) for _ in range(89)]
    rows.append(("s", 1, 6.0, 40.0))
    df = spark.createDataFrame(rows, "sample string, y int, a double, b double")
    spec = mdl.LogitSpec("y", (("a", "a"), ("b", "b")))
    fit = mdl.fit_logits(df, spec)["s"]
    assert fit.separated and not fit.converged
    assert np.isfinite(fit.llh) and np.isfinite(fit.beta).all()
    assert fit.llh >= fit.llh_null - 1e-9
