"""The hazard model and the area under the curve against direct calculations."""

from __future__ import annotations

import numpy as np
import pytest

from claimlens.operators.ranking import area_under_curve
from claimlens.operators.survival import hazard_rows


def direct_cox(days, sued, x):
    """Newton's method on the partial likelihood with Efron's ties, patient by patient."""
    beta = np.zeros(x.shape[1])
    for _ in range(60):
        w = np.exp(x @ beta)
        slope, information = x[sued == 1].sum(axis=0), np.zeros((x.shape[1],) * 2)
        for day in np.unique(days[sued == 1]):
            risk, own = days >= day, (days == day) & (sued == 1)
            for k in range(own.sum()):
                v = w * (risk - own * k / own.sum())
                mean = v @ x / v.sum()
                slope = slope - mean
                information += (x * v[:, None]).T @ x / v.sum() - np.outer(mean, mean)
        step = np.linalg.solve(information, slope)
        beta = beta + step
        if np.abs(step).max() < 1e-12:
            break
    return beta, np.sqrt(np.diag(np.linalg.inv(information)))


def made_up_patents(n=400):
    """Made-up follow-up with many ties, on few days."""
    rng = np.random.default_rng(8)
    x = np.column_stack([rng.poisson(4, n) * 100.0, rng.normal(size=n), rng.random(n) < 0.3]).astype(float)
    length = np.ceil(rng.exponential(40 * np.exp(-(x @ [0.002, 0.4, -0.6]))))
    return np.minimum(length, 30).astype(int), (length <= 30).astype(int), x


def fitted(spark, days, sued, x, indicators=()):
    columns = [f"c{i}" for i in range(x.shape[1])]
    rows = [(int(d), int(s), *map(float, v)) for d, s, v in zip(days, sued, x, strict=True)]
    frame = spark.createDataFrame(rows, "days int, sued int, " + ", ".join(f"{c} double" for c in columns)).repartition(5)
    return {r["term"]: r for r in hazard_rows(frame, {c: c.upper() for c in columns}, indicators)}


def test_hazards_equal_a_direct_fit(spark):
    days, sued, x = made_up_patents()
    beta, se = direct_cox(days, sued, x)
    got = fitted(spark, days, sued, np.column_stack([x, np.ones(len(x))]))
    assert list(got) == ["C0", "C1", "C2"]  # the constant has no row
    for i, row in enumerate(got.values()):
        assert (row["estimate"], row["se"]) == (pytest.approx(beta[i], rel=1e-6), pytest.approx(se[i], rel=1e-6))
        assert (row["patents"], row["cases"]) == (len(days), sued.sum())


def test_terms_without_a_finite_coefficient(spark):
    days, sued, x = made_up_patents(200)
    never = ((sued == 0) & (np.arange(200) % 3 == 0)).astype(float)
    got = fitted(spark, days, sued, np.column_stack([x, never]), ["c2", "c3"])
    beta, _ = direct_cox(days[never == 0], sued[never == 0], x[never == 0])
    assert got["C3"]["estimate"] is None and got["C3"]["cases"] == sued.sum()
    assert [got[f"C{i}"]["estimate"] for i in range(3)] == pytest.approx(list(beta), rel=1e-6)
    for more in (x[:, 0] * 2 - x[:, 1], sued * 10.0 - days):  # depends on others; tells cases apart
        assert {r["estimate"] for r in fitted(spark, days, sued, np.column_stack([x, more])).values()} == {None}
    assert {r["estimate"] for r in fitted(spark, days, sued * 0, x).values()} == {None}


def test_area_under_curve(spark):
    rng = np.random.default_rng(1)
    score, label = np.round(rng.normal(size=700), 1), (rng.random(700) < 0.2).astype(int)
    ones, others = score[label == 1][:, None], score[label == 0][None, :]
    want = ((ones > others) + (ones == others) / 2).mean()
    frame = spark.createDataFrame([(float(s), int(y)) for s, y in zip(score, label, strict=True)], "score double, y int")
    assert area_under_curve(frame, "score", "y") == pytest.approx(want)
    assert area_under_curve(frame.filter("y = 1"), "score", "y") is None
    assert area_under_curve(frame.limit(0), "score", "y") is None
