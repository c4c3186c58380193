"""Study-level model and sketch queries against brute-force versions on the same tables.

The design rows come from DuckDB running the design-row reference SQL, so the Spark pipeline
and the check share no code. Each sample is refitted here by plain Newton-Raphson in NumPy;
a sample whose NumPy fit does not converge (separation) must be flagged by the Spark fit.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from claimlens.config import DEFAULT
from claimlens.operators.models import INTERCEPT
from claimlens.plans import jobs
from claimlens.plans.modelling import LitigationModel
from claimlens.plans.sql import reference_sql
from row_comparison import duck_connection

FEATURES = list(DEFAULT.features)
INDICATORS = {
    "continent_americas": "continentAmericas",
    "continent_asia": "continentAsia",
    "continent_europe": "continentEurope",
    "continent_multi": "continentmulti-continent",
}


def _newton(x: np.ndarray, y: np.ndarray):
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ beta)))
        h = (x * (p * (1 - p))[:, None]).T @ x
        try:
            step = np.linalg.solve(h, x.T @ (y - p))
        except np.linalg.LinAlgError:
            return None
        beta = beta + step
        if np.max(np.abs(step) / (1 + np.abs(beta))) < 1e-11:
            eta = x @ beta
            p = 1 / (1 + np.exp(-eta))
            h = (x * (p * (1 - p))[:, None]).T @ x
            llh = float(np.sum(y * eta - np.logaddexp(0, eta)))
            return beta, np.linalg.inv(h), llh
    return None


@pytest.fixture(scope="module")
def design(data_root):
    folder = f"{data_root}/sf0.1"
    con = duck_connection(folder)
    rows = con.execute(reference_sql()["model_design_rows"]).df()
    dates = con.execute(reference_sql()["study_sample"]).df()[["pat_publn_id", "appln_filing_date"]]
    return folder, rows.merge(dates, on="pat_publn_id", how="left", validate="one_to_one")


def _samples(df: pd.DataFrame) -> dict[str, pd.DataFrame]:
    cut = pd.Timestamp(DEFAULT.period_cut)
    filed = pd.to_datetime(df["appln_filing_date"])
    return {"before": df[filed < cut], "after": df[filed > cut], "pooled": df}


def _direct_fits(df: pd.DataFrame):
    fits = {}
    for name, part in _samples(df).items():
        cols = [c for c in FEATURES + list(INDICATORS) if part[c].nunique() > 1]
        x = np.column_stack([np.ones(len(part))] + [part[c].to_numpy(float) for c in cols])
        y = part["litigated"].to_numpy(float)
        terms = [INTERCEPT] + [INDICATORS.get(c, c) for c in cols]
        fits[name] = (terms, _newton(x, y), part)
    return fits


@pytest.fixture(scope="module")
def model(spark, design):
    folder, _ = design
    return LitigationModel(jobs.study_sample(spark, folder))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_citing_counts_within_bound(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    exact = duck_connection(source).execute(
        "SELECT cited_pat_publn_id, count(DISTINCT pat_publn_id) AS n FROM citations "
        "WHERE cited_pat_publn_id <> 0 GROUP BY cited_pat_publn_id"
    ).df().set_index("cited_pat_publn_id")["n"]
    got = jobs.approx_citing_publication_counts(spark, source).toPandas().set_index("cited_pat_publn_id")["citers"]
    assert set(got.index) == set(exact.index)
    joined = pd.concat([got, exact], axis=1).dropna()
    assert (joined["citers"] >= 1).all()
    bound = np.maximum(joined["n"], 1) * 0.05
    assert (np.abs(joined["citers"] - joined["n"]) <= bound).all()


def _reduced_fits(df: pd.DataFrame):
    fits = {}
    for name, part in _samples(df).items():
        cols = [c for c in FEATURES if part[c].nunique() > 1]
        x = np.column_stack([np.ones(len(part))] + [part[c].to_numpy(float) for c in cols])
        fits[name] = _newton(x, part["litigated"].to_numpy(float))
    return fits


def _status(pos: pd.Series, other: pd.Series) -> str:
    if pos.empty or other.empty:
        return "one_outcome"
    values = set(pos) | set(other)
    if len(values) == 1:
        return "constant"
    if pos.max() < other.min() or other.max() < pos.min():
        return "complete"
    if pos.max() == other.min() or other.max() == pos.min():
        return "quasi"
    return "none"


def test_separation_report_flags_unbounded_single_terms(spark):
    # Made-up design rows: x1 is never set on a positive row, x2 splits the outcome cleanly.
    from claimlens.operators.models import LogitSpec, separation_report

    rows = [("s", 1, 0.0, 5.0), ("s", 1, 0.0, 6.0), ("s", 0, 1.0, 1.0), ("s", 0, 0.0, 2.0),
            ("t", 0, 3.0, 1.0), ("t", 0, 3.0, 1.0)]
    design = spark.createDataFrame(rows, "sample string, y int, x1 double, x2 double")
    spec = LogitSpec(label="y", columns=(("x1", "x1"), ("x2", "x2")))
    got = {(r["sample"], r["term"]): r["status"] for r in separation_report(design, spec).collect()}
    assert got == {("s", "x1"): "quasi", ("s", "x2"): "complete",
                   ("t", "x1"): "one_outcome", ("t", "x2"): "one_outcome"}


def test_vif_is_null_for_a_constant_column(spark):
    # Made-up rows: c never varies, a and b are correlated but not collinear.
    from claimlens.operators.descriptives import variance_inflation

    rows = [(1.0, 2.0, 5.0), (2.0, 1.0, 5.0), (3.0, 5.0, 5.0), (4.0, 3.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    assert [r["vif"] for r in variance_inflation(df, ["a", "b", "c"]).collect()] == [None, None, None]
    two = {r["feature"]: r["vif"] for r in variance_inflation(df, ["a", "b"]).collect()}
    r = np.corrcoef(np.array(rows)[:, :2], rowvar=False)[0, 1]
    assert two["a"] == pytest.approx(1 / (1 - r * r)) and two["b"] == pytest.approx(1 / (1 - r * r))


def _hosmer_lemeshow(p: np.ndarray, y: np.ndarray, groups: int = 10):
    cuts = np.quantile(p, [k / groups for k in range(1, groups)])
    group = 1 + (p[:, None] > cuts[None, :]).sum(axis=1)
    chi2, used = 0.0, 0
    for k in np.unique(group):
        sel = group == k
        n, o, e = sel.sum(), y[sel].sum(), p[sel].sum()
        chi2 += (o - e) ** 2 / (e * (1 - e / n))
        used += 1
    return chi2, used
