"""Unpenalised logistic regression fitted on Spark, with full likelihood inference.

Each Newton-Raphson iteration is one aggregation over the design rows: per sample, the sums
X'WX, X'(y - p) and the log-likelihood at the current coefficients. All samples are fitted in
the same passes by grouping on the sample label, so fitting before, after and pooled costs the
same number of scans as fitting one. Only the (k+1) x (k+1) sums reach the driver, where the
Newton step is a small linear solve. The covariance is (X'WX)^-1 at the final estimate, so
standard errors, Wald tests and the coefficient covariance agree exactly.

A column that is constant within a sample cannot be estimated next to the intercept and is
left out of that sample's fit, and so is one that follows from the columns before it. A Newton step that lowers the likelihood is halved until it
does not, so a fit never walks away from its best point. A fit whose likelihood stops
improving while its coefficients keep moving is reported as separated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.distributions import chi2_upper_tail, normal_two_sided_p
from claimlens.operators.descriptives import exact_quantiles
from claimlens.session import ensure_checkpoint_dir

INTERCEPT = "(Intercept)"

# Most times a Newton step is halved when it lowers the log-likelihood.
MAX_HALVINGS = 30
# Share of the gain promised by the slope that a step must bring, in log-likelihood units.
FAIR_SHARE = 0.1
# A next step worth less than this gains nothing at any number of rows ...
NO_GAIN = 1e-6
# ... and if it still moves a row's log odds by this much, the coefficient has no finite value.
RUNAWAY = 0.1

# Share of a column's sum of squares that the columns before it must leave unexplained.
OWN_SHARE = 1e-10


@dataclass
class LogitFit:
    """Result of one sample's fit. Arrays are ordered like ``terms``."""

    sample: str
    terms: list[str]
    columns: list[str | None]
    beta: np.ndarray
    cov: np.ndarray
    n: int
    positives: int
    llh: float
    llh_null: float
    iterations: int
    converged: bool
    separated: bool
    # Terms left out because they are constant or, also in ``dependent``, follow from others.
    dropped: list[str] = field(default_factory=list)
    dependent: list[str] = field(default_factory=list)
    # min, first quartile, median, third quartile and max of the deviance residuals.
    residual_summary: tuple[float, ...] = ()

    @property
    def se(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.cov), 0.0, None))

    @property
    def k(self) -> int:
        return len(self.terms)

    def coefficient(self, term: str) -> float:
        return float(self.beta[self.terms.index(term)])


@dataclass(frozen=True)
class LogitSpec:
    """Response column and model columns with the term name each one gets."""

    label: str
    columns: tuple[tuple[str, str], ...]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def term_names(self) -> list[str]:
        return [t for _, t in self.columns]


def _softplus(eta: Column) -> Column:
    """log(1 + exp(eta)) without overflow."""
    return F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta)))


def _partial_sums(batches, label: str, columns: list[str], sample_col: str, betas: dict[str, np.ndarray]):
    """Per-partition Newton statistics of each sample: X'WX, X'(y - p), log-likelihood, max |eta|.

    Runs inside a task over Arrow batches; the partition's batches are folded into one row per
    sample, so only (k+1)^2 + (k+1) + 2 numbers per sample leave the task.
    """
    import pandas as pd

    m = len(columns) + 1
    acc: dict[str, np.ndarray] = {}
    top: dict[str, float] = {}
    for pdf in batches:
        for sample, part in pdf.groupby(sample_col, sort=False):
            beta = betas.get(sample)
            if beta is None:
                continue
            x = np.empty((len(part), m))
            x[:, 0] = 1.0
            x[:, 1:] = part[columns].to_numpy(dtype=float)
            y = part[label].to_numpy(dtype=float)
            eta = x @ beta
            p = 1.0 / (1.0 + np.exp(-eta))
            w = p * (1.0 - p)
            h = (x * w[:, None]).T @ x
            g = x.T @ (y - p)
            ll = float(np.sum(y * eta - (np.maximum(eta, 0.0) + np.log1p(np.exp(-np.abs(eta))))))
            stats = np.concatenate([h.ravel(), g, [ll]])
            acc[sample] = acc[sample] + stats if sample in acc else stats
            top[sample] = max(top.get(sample, 0.0), float(np.max(np.abs(eta))))
    if acc:
        yield pd.DataFrame({
            sample_col: list(acc),
            "stats": [v.tolist() for v in acc.values()],
            "max_abs_eta": [top[k] for k in acc],
        })


def _newton_statistics(
    data: DataFrame, sample_col: str, label: str, columns: list[str], betas: dict[str, np.ndarray]
) -> dict[str, tuple[np.ndarray, np.ndarray, float, float]]:
    """H, g, log-likelihood and max |eta| per sample at the given full coefficient vectors."""
    m = len(columns) + 1
    schema = T.StructType([
        T.StructField(sample_col, T.StringType()),
        T.StructField("stats", T.ArrayType(T.DoubleType())),
        T.StructField("max_abs_eta", T.DoubleType()),
    ])
    parts = data.mapInPandas(
        lambda it: _partial_sums(it, label, columns, sample_col, betas), schema
    )
    summed = (
        parts.select(sample_col, "max_abs_eta", F.posexplode("stats").alias("place", "part"))
        .groupBy(sample_col, "place")
        .agg(F.sum("part").alias("total"), F.max("max_abs_eta").alias("top"))
        .groupBy(sample_col)
        .agg(F.sort_array(F.collect_list(F.struct("place", "total"))).alias("sums"), F.max("top").alias("max_abs_eta"))
        .select(sample_col, F.col("sums.total").alias("stats"), "max_abs_eta")
    )
    out = {}
    for row in summed.collect():
        v = np.array(row["stats"])
        out[row[sample_col]] = (v[: m * m].reshape(m, m), v[m * m: m * m + m], float(v[-1]), row["max_abs_eta"])
    return out


def _solve(h: np.ndarray, g: np.ndarray) -> tuple[np.ndarray, bool]:
    try:
        return np.linalg.solve(h, g), True
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(h, g, rcond=None)[0], False


def _dependent_columns(h: np.ndarray) -> list[int]:
    """Columns that are linear combinations of the ones before them, from X'WX."""
    kept: list[int] = []
    for j in range(len(h)):
        scale = np.sqrt(np.diag(h)[kept])
        inner, cross = h[np.ix_(kept, kept)] / np.outer(scale, scale), h[kept, j] / scale
        own = h[j, j] - (cross @ np.linalg.solve(inner, cross) if kept else 0.0)
        if own > OWN_SHARE * h[j, j]:
            kept.append(j)
    return [j for j in range(len(h)) if j not in kept]


def _invert(h: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.inv(h)
    except np.linalg.LinAlgError:
        return np.full_like(h, np.nan)


def _null_loglik(n: int, positives: int) -> float:
    if n == 0:
        return float("nan")
    p0 = positives / n
    total = 0.0
    if positives:
        total += positives * math.log(p0)
    if n - positives:
        total += (n - positives) * math.log(1.0 - p0)
    return total


def fit_logits(
    design: DataFrame,
    spec: LogitSpec,
    sample_col: str = "sample",
    max_iter: int = 50,
    step_tol: float = 1e-8,
    pin: bool = True,
    residuals: bool = True,
) -> dict[str, LogitFit]:
    """Fit one logit per value of ``sample_col`` over the design rows.

    ``design`` holds ``sample_col``, the 0/1 ``spec.label`` and the numeric model columns.
    ``pin=False`` says that ``design`` is already read from a checkpoint or a written table.
    ``residuals=False`` skips the deviance-residual summary, which ``attach_residual_summary``
    can add later.
    """
    columns = spec.column_names
    data = design.select(
        sample_col,
        F.col(spec.label).cast("double").alias(spec.label),
        *[F.col(c).cast("double").alias(c) for c in columns],
    )
    if pin:
        ensure_checkpoint_dir(design.sparkSession)
        # A reliable checkpoint cuts the lineage, so every iteration plans a scan of the
        # design rows instead of re-analysing the whole plan that produced them, and a lost
        # executor re-reads the checkpoint instead of recomputing that plan.
        data = data.checkpoint(eager=True)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = _fit_persisted(data, spec, sample_col, max_iter, step_tol)
        if residuals:
            attach_residual_summary(data, fits, spec.label, sample_col)
        return fits
    finally:
        data.unpersist()


def _fit_persisted(data, spec, sample_col, max_iter, step_tol) -> dict[str, LogitFit]:
    columns = spec.column_names
    terms_all = spec.term_names
    profile_aggs = [F.count(F.lit(1)).alias("n"), F.sum(spec.label).alias("pos")]
    for i, c in enumerate(columns):
        profile_aggs += [F.min(c).alias(f"mn{i}"), F.max(c).alias(f"mx{i}")]
    profile = {r[sample_col]: r for r in data.groupBy(sample_col).agg(*profile_aggs).collect()}

    active: dict[str, list[int]] = {}
    dependent: dict[str, list[int]] = {}
    betas: dict[str, np.ndarray] = {}
    for sample, r in profile.items():
        keep = [i for i in range(len(columns)) if r[f"mn{i}"] is not None and r[f"mn{i}"] != r[f"mx{i}"]]
        active[sample] = keep
        betas[sample] = np.zeros(len(keep) + 1)

    state = {s: {"done": False, "converged": False, "separated": False, "iterations": 0,
                 "llh": -math.inf, "h": None, "halvings": 0, "gain": 0.0} for s in profile}
    for _ in range((max_iter + 1) * (MAX_HALVINGS + 1)):
        open_samples = [s for s in profile if not state[s]["done"]]
        if not open_samples:
            break
        full_betas = {}
        for s in open_samples:
            full = np.zeros(len(columns) + 1)
            full[0] = betas[s][0]
            for pos, idx in enumerate(active[s]):
                full[idx + 1] = betas[s][pos + 1]
            full_betas[s] = full
        stats = _newton_statistics(data, sample_col, spec.label, columns, full_betas)
        for s, (h_full, g_full, llh, max_abs_eta) in stats.items():
            st = state[s]
            # A Newton step is kept if it brings a fair share of the gain that its slope promises;
            # the last term covers the rounding of a sum over many rows.
            wanted = st["llh"] + FAIR_SHARE * st["gain"] * 0.5 ** st["halvings"] - 1e-10 * (abs(st["llh"]) + 1.0)
            if st["h"] is not None and not llh >= wanted:
                if st["halvings"] < MAX_HALVINGS:
                    # The last Newton step lowered the likelihood: try half of it instead.
                    st["step"] = st["step"] / 2.0
                    betas[s] = st["accepted"] + st["step"]
                    st["halvings"] += 1
                    continue
                # No shorter step improves on the accepted point, which is kept with its
                # statistics: the likelihood has no interior maximum in reach.
                betas[s] = st["accepted"]
                st.update(done=True, converged=False, separated=True)
                continue
            st["halvings"] = 0
            if s not in dependent:
                first = [0] + [i + 1 for i in active[s]]
                dependent[s] = [first[j] - 1 for j in _dependent_columns(h_full[np.ix_(first, first)]) if j]
                active[s] = [i for i in active[s] if i not in dependent[s]]
                betas[s] = np.zeros(len(active[s]) + 1)
            st["accepted"] = betas[s].copy()
            idx = [0] + [i + 1 for i in active[s]]
            h = h_full[np.ix_(idx, idx)]
            g = g_full[idx]
            step, regular = _solve(h, g)
            scaled_step = float(np.max(np.abs(step) / (1.0 + np.abs(betas[s]))))
            gain = float(g @ step)
            st["h"], st["llh"], st["gain"] = h, llh, gain
            if scaled_step < step_tol and regular:
                st.update(done=True, converged=True)
                continue
            r = profile[s]
            spread = np.array([1.0] + [float(r[f"mx{i}"]) - float(r[f"mn{i}"]) for i in active[s]])
            if abs(gain) < NO_GAIN and float(np.max(np.abs(step) * spread)) > RUNAWAY:
                # Nothing is left to gain, yet a coefficient keeps taking large steps: it runs
                # off to infinity, the signature of (quasi-)separation.
                st.update(done=True, converged=False, separated=True)
                continue
            if st["iterations"] >= max_iter:
                st.update(done=True, converged=False, separated=(max_abs_eta or 0) > 15)
                continue
            st["step"] = step
            betas[s] = betas[s] + step
            st["iterations"] += 1

    fits = {}
    for s, r in profile.items():
        st = state[s]
        idx = active[s]
        n, pos = int(r["n"]), int(r["pos"] or 0)
        cov = _invert(st["h"]) if st["h"] is not None else np.full((len(idx) + 1,) * 2, np.nan)
        fits[s] = LogitFit(
            sample=s,
            terms=[INTERCEPT] + [terms_all[i] for i in idx],
            columns=[None] + [columns[i] for i in idx],
            beta=betas[s],
            cov=cov,
            n=n,
            positives=pos,
            llh=st["llh"],
            llh_null=_null_loglik(n, pos),
            iterations=st["iterations"],
            converged=st["converged"],
            separated=st["separated"] or pos == 0 or pos == n,
            dropped=[terms_all[i] for i in range(len(columns)) if i not in idx],
            dependent=[terms_all[i] for i in dependent.get(s, [])],
        )
    return fits


def attach_residual_summary(
    data: DataFrame, fits: dict[str, LogitFit], label: str, sample_col: str = "sample"
) -> None:
    """Deviance-residual quartiles of every fit, from a few passes over the design rows."""
    fits = {s: f for s, f in fits.items() if not f.residual_summary}
    if not fits:
        return
    residuals = data.select(sample_col, deviance_residual(fits, label, sample_col).alias("r"))
    probs = (0.0, 0.25, 0.5, 0.75, 1.0)
    found = {(r[sample_col], r["p"]): r["value"] for r in exact_quantiles(residuals, "r", sample_col, probs).collect()}
    for s, fit in fits.items():
        if (s, 0.0) in found:
            fit.residual_summary = tuple(found[(s, p)] for p in probs)


def separation_report(design: DataFrame, spec: LogitSpec, sample_col: str = "sample") -> DataFrame:
    """Per sample and model term, the term's range among positive and among other rows.

    ``status`` is ``constant`` when the term takes one value in the sample, ``one_outcome``
    when the sample has only positive or only other rows, ``complete`` when the two ranges do
    not meet, ``quasi`` when they only touch at one value (an indicator that no positive row
    carries, say) and ``none`` otherwise. A term that separates the outcome alone has no
    finite maximum-likelihood estimate, so its coefficient and standard error grow without
    bound. One grouped aggregation with map-side partial min/max computes every range.
    """
    label = F.col(spec.label) == 1
    aggs = []
    for i, c in enumerate(spec.column_names):
        value = F.col(c).cast("double")
        aggs += [
            F.min(F.when(label, value)).alias(f"pmn{i}"),
            F.max(F.when(label, value)).alias(f"pmx{i}"),
            F.min(F.when(~label, value)).alias(f"omn{i}"),
            F.max(F.when(~label, value)).alias(f"omx{i}"),
        ]
    ranges = design.groupBy(sample_col).agg(*aggs)
    per_term = F.array(*[
        F.struct(
            F.lit(term).alias("term"),
            F.col(f"pmn{i}").alias("positive_min"),
            F.col(f"pmx{i}").alias("positive_max"),
            F.col(f"omn{i}").alias("other_min"),
            F.col(f"omx{i}").alias("other_max"),
        )
        for i, term in enumerate(spec.term_names)
    ])
    rows = ranges.select(sample_col, F.inline(per_term))
    pmn, pmx, omn, omx = (F.col(c) for c in ("positive_min", "positive_max", "other_min", "other_max"))
    status = (
        F.when(pmn.isNull() | omn.isNull(), F.lit("one_outcome"))
        .when((pmn == pmx) & (omn == omx) & (pmn == omn), F.lit("constant"))
        .when((pmx < omn) | (omx < pmn), F.lit("complete"))
        .when((pmx == omn) | (omx == pmn), F.lit("quasi"))
        .otherwise(F.lit("none"))
    )
    return rows.withColumn("status", status)


def average_marginal_effects(
    design: DataFrame,
    fits: dict[str, LogitFit],
    sample_col: str = "sample",
    discrete: Sequence[str] = (),
) -> DataFrame:
    """Average marginal effect of every term on the fitted probability, per sample.

    For a continuous column x_j: mean of b_j p (1 - p). For a 0/1 indicator named in
    ``discrete``: mean of p(x_j = 1) - p(x_j = 0), every row's other columns as they are. All
    terms of all samples come from one grouped aggregation of built-in expressions.
    """
    def prob(eta: Column) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))

    def per_sample(values: dict[str, float]) -> Column | None:
        out = None
        for s, v in values.items():
            cond = F.col(sample_col) == F.lit(s)
            out = F.when(cond, F.lit(v)) if out is None else out.when(cond, F.lit(v))
        return out

    terms = []
    for fit in fits.values():
        terms += [(t, c) for t, c in zip(fit.terms[1:], fit.columns[1:]) if (t, c) not in terms]
    eta = None
    for s, fit in fits.items():
        cond = F.col(sample_col) == F.lit(s)
        eta = F.when(cond, linear_predictor(fit)) if eta is None else eta.when(cond, linear_predictor(fit))
    # The linear predictor and fitted probability are computed once per row; each term's
    # effect then needs only its own coefficient, chosen by the row's sample.
    scored = design.filter(F.col(sample_col).isin(list(fits))).select(
        sample_col,
        *dict.fromkeys(c for _, c in terms),
        eta.alias("_eta"),
    ).withColumn("_p", prob(F.col("_eta")))
    aggs = []
    for i, (term, column) in enumerate(terms):
        b = per_sample({s: float(f.coefficient(term)) for s, f in fits.items() if term in f.terms})
        if column in discrete:
            base = F.col("_eta") - b * F.col(column).cast("double")
            value = prob(base + b) - prob(base)
        else:
            value = b * F.col("_p") * (F.lit(1.0) - F.col("_p"))
        aggs.append(F.avg(value).alias(f"ame{i}"))
    grouped = scored.groupBy(sample_col).agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(term).alias("term"),
            F.lit("discrete" if column in discrete else "derivative").alias("kind"),
            F.col(f"ame{i}").alias("marginal_effect"),
        )
        for i, (term, column) in enumerate(terms)
    ])
    return grouped.select(sample_col, F.inline(rows)).filter(F.col("marginal_effect").isNotNull())


def hosmer_lemeshow_rows(
    design: DataFrame, fits: dict[str, LogitFit], label: str, sample_col: str = "sample", groups: int = 10
) -> list[dict]:
    """Hosmer-Lemeshow goodness-of-fit test of each fit over ``groups`` risk groups.

    Rows are grouped by the exact quantiles of their fitted probability: group k holds
    q[k-1] < p <= q[k], the first group including its lower end. Per group, the observed
    positives O, the expected positives E (sum of p) and the size n give
    chi2 = sum (O - E)^2 / (E (1 - E / n)) on (non-empty groups - 2) degrees of freedom.
    The cut points come from a distributed exact selection and the group sums from one
    grouped aggregation; only a few numbers per group reach the driver.
    """
    if not fits:
        return []
    eta = None
    for s, fit in fits.items():
        cond = F.col(sample_col) == F.lit(s)
        branch = linear_predictor(fit)
        eta = F.when(cond, branch) if eta is None else eta.when(cond, branch)
    scored = design.filter(F.col(sample_col).isin(list(fits))).select(
        sample_col,
        F.col(label).cast("double").alias("_y"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))).alias("_p"),
    )
    inner = [k / groups for k in range(1, groups)]
    cuts: dict[str, dict[float, float]] = {}
    for r in exact_quantiles(scored, "_p", sample_col, inner).collect():
        cuts.setdefault(r[sample_col], {})[r["p"]] = r["value"]
    group = None
    for s, by_p in cuts.items():
        rank = F.lit(1)
        for q in inner:
            rank = rank + F.when(F.col("_p") > F.lit(by_p[q]), 1).otherwise(0)
        cond = F.col(sample_col) == F.lit(s)
        group = F.when(cond, rank) if group is None else group.when(cond, rank)
    sums = scored.groupBy(sample_col, group.alias("_k")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_y").alias("o"), F.sum("_p").alias("e")
    )
    per_sample: dict[str, list] = {}
    for r in sums.collect():
        per_sample.setdefault(r[sample_col], []).append((r["n"], r["o"], r["e"]))
    rows = []
    for s in fits:
        cells = per_sample.get(s, [])
        chi2 = 0.0
        for n, o, e in cells:
            denom = e * (1.0 - e / n)
            chi2 += (o - e) ** 2 / denom if denom > 0 else 0.0
        df = len(cells) - 2
        rows.append({
            "sample": s, "groups": len(cells), "chi2": chi2, "df": df,
            "p": chi2_upper_tail(chi2, df) if df > 0 else float("nan"),
        })
    return rows


def linear_predictor(fit: LogitFit) -> Column:
    """eta = intercept + coefficients times the fit's model columns."""
    eta = F.lit(float(fit.beta[0]))
    for b, c in zip(fit.beta[1:], fit.columns[1:]):
        eta = eta + F.lit(float(b)) * F.col(c).cast("double")
    return eta


def fitted_probability(fit: LogitFit) -> Column:
    """p_hat = 1 / (1 + exp(-eta)) for rows carrying the fit's model columns."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_predictor(fit)))


# ----------------------------------------------------------------------------------------------
# Result tables. These hold a few numbers per term and sample, built from the fitted results.


def coefficient_rows(fits: dict[str, LogitFit], order: Sequence[str]) -> list[dict]:
    rows = []
    for s in order:
        if s not in fits:
            continue
        fit = fits[s]
        se = fit.se
        for t, b, e in zip(fit.terms, fit.beta, se):
            b, e = float(b), float(e)
            z = b / e if e > 0 else float("nan")
            rows.append({
                "sample": s,
                "term": t,
                "estimate": b,
                "se": e,
                "z": z,
                "p": normal_two_sided_p(z),
                "odds_ratio": _safe_exp(b),
                "n": fit.n,
            })
    return rows


def _safe_exp(x: float) -> float:
    try:
        return math.exp(x)
    except OverflowError:
        return float("inf")


def covariance_rows(fits: dict[str, LogitFit], order: Sequence[str]) -> list[dict]:
    rows = []
    for s in order:
        if s not in fits:
            continue
        fit = fits[s]
        for a, ta in enumerate(fit.terms):
            for b, tb in enumerate(fit.terms):
                rows.append({"sample": s, "term_a": ta, "term_b": tb, "cov": float(fit.cov[a, b])})
    return rows


def wald_rows(fits: dict[str, LogitFit], order: Sequence[str], block_terms: Sequence[str]) -> list[dict]:
    """Joint Wald test that the kept coefficients among ``block_terms`` are zero.

    chi2 = b' S^-1 b with S the block of the covariance (the block is inverted, not taken
    from the inverse); df is the number of kept terms of the block.
    """
    rows = []
    for s in order:
        if s not in fits:
            continue
        fit = fits[s]
        idx = [fit.terms.index(t) for t in block_terms if t in fit.terms]
        if not idx:
            continue
        b = fit.beta[idx]
        block = fit.cov[np.ix_(idx, idx)]
        try:
            chi2 = float(b @ np.linalg.solve(block, b))
        except np.linalg.LinAlgError:
            chi2 = float("nan")
        df = len(idx)
        rows.append({"sample": s, "chi2": chi2, "df": df, "p": chi2_upper_tail(chi2, df)})
    return rows


def pseudo_r2_rows(fits: dict[str, LogitFit], order: Sequence[str]) -> list[dict]:
    rows = []
    for s in order:
        if s not in fits:
            continue
        f = fits[s]
        g2 = 2.0 * (f.llh - f.llh_null)
        mcfadden = 1.0 - f.llh / f.llh_null if f.llh_null else float("nan")
        r2ml = 1.0 - _safe_exp(-g2 / f.n)
        denom = 1.0 - _safe_exp(2.0 * f.llh_null / f.n)
        r2cu = r2ml / denom if denom else float("nan")
        rows.append({"sample": s, "llh": f.llh, "llh_null": f.llh_null, "g2": g2,
                     "mcfadden": mcfadden, "r2ml": r2ml, "r2cu": r2cu})
    return rows


def deviance_residual(fit_by_sample: dict[str, LogitFit], label: str, sample_col: str = "sample") -> Column:
    """sign(y - p) * sqrt(-2 (y log p + (1 - y) log(1 - p))) under each row's sample fit.

    The log-likelihood term is computed from eta as y*eta - log(1 + exp(eta)), which stays
    finite where p rounds to 0 or 1.
    """
    eta = None
    for s, fit in fit_by_sample.items():
        cond = F.col(sample_col) == F.lit(s)
        branch = linear_predictor(fit)
        eta = F.when(cond, branch) if eta is None else eta.when(cond, branch)
    y = F.col(label).cast("double")
    ll = y * eta - _softplus(eta)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    return F.signum(y - p) * F.sqrt(F.greatest(F.lit(-2.0) * ll, F.lit(0.0)))


def likelihood_ratio_rows(
    full: dict[str, LogitFit], reduced: dict[str, LogitFit], order: Sequence[str]
) -> list[dict]:
    """Likelihood-ratio test of each full fit against its reduced fit on the same rows.

    G2 = 2 (llh_full - llh_reduced) with df the number of terms the full fit estimates beyond
    the reduced one; a sample whose either fit is separated is flagged, since its G2 then
    depends on where the iterations stopped.
    """
    rows = []
    for s in order:
        if s not in full or s not in reduced:
            continue
        f, r = full[s], reduced[s]
        df = f.k - r.k
        g2 = 2.0 * (f.llh - r.llh)
        rows.append({
            "sample": s, "llh_full": f.llh, "llh_reduced": r.llh, "g2": g2, "df": df,
            "p": chi2_upper_tail(g2, df) if df > 0 else float("nan"),
            "separated": bool(f.separated or r.separated),
        })
    return rows


def fit_statistics_rows(fits: dict[str, LogitFit], order: Sequence[str]) -> list[dict]:
    """n, k, deviances, degrees of freedom, AIC and deviance-residual quartiles per sample."""
    rows = []
    for s in order:
        if s not in fits:
            continue
        f = fits[s]
        deviance = -2.0 * f.llh
        res = f.residual_summary or (None,) * 5
        rows.append({
            "sample": s, "n": f.n, "k": f.k, "deviance": deviance,
            "null_deviance": -2.0 * f.llh_null, "df_residual": f.n - f.k, "df_null": f.n - 1,
            "aic": deviance + 2 * f.k, "res_min": res[0], "res_q1": res[1],
            "res_median": res[2], "res_q3": res[3], "res_max": res[4],
        })
    return rows


def diagnostics_rows(fits: dict[str, LogitFit], order: Sequence[str]) -> list[dict]:
    return [
        {
            "sample": s,
            "n": fits[s].n,
            "positives": fits[s].positives,
            "iterations": fits[s].iterations,
            "converged": fits[s].converged,
            "separated": fits[s].separated,
            "dropped_terms": ",".join(fits[s].dropped),
        }
        for s in order
        if s in fits
    ]


COEFFICIENT_SCHEMA = T.StructType([
    T.StructField("sample", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("se", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
    T.StructField("p", T.DoubleType()),
    T.StructField("odds_ratio", T.DoubleType()),
    T.StructField("n", T.LongType()),
])

COVARIANCE_SCHEMA = T.StructType([
    T.StructField("sample", T.StringType()),
    T.StructField("term_a", T.StringType()),
    T.StructField("term_b", T.StringType()),
    T.StructField("cov", T.DoubleType()),
])

WALD_SCHEMA = T.StructType([
    T.StructField("sample", T.StringType()),
    T.StructField("chi2", T.DoubleType()),
    T.StructField("df", T.IntegerType()),
    T.StructField("p", T.DoubleType()),
])

PSEUDO_R2_SCHEMA = T.StructType([
    T.StructField(n, T.StringType() if n == "sample" else T.DoubleType())
    for n in ("sample", "llh", "llh_null", "g2", "mcfadden", "r2ml", "r2cu")
])

FIT_STATISTICS_SCHEMA = T.StructType([
    T.StructField("sample", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("deviance", T.DoubleType()),
    T.StructField("null_deviance", T.DoubleType()),
    T.StructField("df_residual", T.LongType()),
    T.StructField("df_null", T.LongType()),
    T.StructField("aic", T.DoubleType()),
    T.StructField("res_min", T.DoubleType()),
    T.StructField("res_q1", T.DoubleType()),
    T.StructField("res_median", T.DoubleType()),
    T.StructField("res_q3", T.DoubleType()),
    T.StructField("res_max", T.DoubleType()),
])

LIKELIHOOD_RATIO_SCHEMA = T.StructType([
    T.StructField("sample", T.StringType()),
    T.StructField("llh_full", T.DoubleType()),
    T.StructField("llh_reduced", T.DoubleType()),
    T.StructField("g2", T.DoubleType()),
    T.StructField("df", T.IntegerType()),
    T.StructField("p", T.DoubleType()),
    T.StructField("separated", T.BooleanType()),
])

GOODNESS_OF_FIT_SCHEMA = T.StructType([
    T.StructField("sample", T.StringType()),
    T.StructField("groups", T.IntegerType()),
    T.StructField("chi2", T.DoubleType()),
    T.StructField("df", T.IntegerType()),
    T.StructField("p", T.DoubleType()),
])

DIAGNOSTICS_SCHEMA = T.StructType([
    T.StructField("sample", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("positives", T.LongType()),
    T.StructField("iterations", T.IntegerType()),
    T.StructField("converged", T.BooleanType()),
    T.StructField("separated", T.BooleanType()),
    T.StructField("dropped_terms", T.StringType()),
])


def rows_to_frame(spark: SparkSession, rows: list[dict], schema: T.StructType) -> DataFrame:
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)
