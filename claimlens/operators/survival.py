"""Time from grant to the first court case: follow-up, survival curve and hazard model.

Follow-up is counted in whole days, so a table with a row per distinct day is bounded by the
calendar whatever the number of patents is. Everything that depends on who is still at risk is a
running sum over that table; patents themselves are only ever summed per day, in their tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.distributions import normal_two_sided_p
from claimlens.operators.models import FAIR_SHARE, MAX_HALVINGS, NO_GAIN, RUNAWAY
from claimlens.session import ensure_checkpoint_dir

OBSERVED_UNTIL = dt.date(2015, 10, 31)
#: Smallest eigenvalue of the information, as a share of the largest, with which terms count as
#: independent.
INDEPENDENT = 1e-9


def follow_up(cohort: DataFrame, cases: DataFrame, observed_until: dt.date = OBSERVED_UNTIL) -> DataFrame:
    """(pat_publn_id, days, sued) of cohort patents granted by ``observed_until``.

    ``days`` run from grant to the first case, or to ``observed_until`` without one. Undated cases
    and those before grant or after ``observed_until`` don't count.
    """
    until = F.lit(observed_until)
    granted = cohort.filter(F.col("publn_date") <= until).select("pat_publn_id", "appln_id", "publn_date")
    dated = cases.filter(F.col("case_filing_date") <= until).select("appln_id", "case_filing_date")
    first = (
        granted.join(dated, "appln_id")
        .filter(F.col("case_filing_date") >= F.col("publn_date"))
        .groupBy("pat_publn_id")
        .agg(F.min("case_filing_date").alias("first_case"))
    )
    return granted.join(first, "pat_publn_id", "left").select(
        "pat_publn_id", F.datediff(F.coalesce("first_case", until), "publn_date").alias("days"), F.col("first_case").isNotNull().cast("int").alias("sued")
    )


def survival_curve(followed: DataFrame) -> DataFrame:
    """Kaplan-Meier curve with Greenwood's standard error: days, at_risk, cases, survival, std_error.

    One row per number of days at which a first case comes.
    """
    per_day = followed.groupBy("days").agg(F.count("*").alias("patents"), F.sum("sued").alias("cases"))
    later = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = per_day.withColumn("at_risk", F.sum("patents").over(later)).filter("cases > 0")
    left = F.col("at_risk") - F.col("cases")
    # Only the last row can have no one left: its logarithm and its term of the error are null.
    log_left = F.sum(F.when(left > 0, F.log(left / F.col("at_risk")))).over(so_far)
    spread = F.sum(F.when(left > 0, F.col("cases") / (F.col("at_risk").cast("double") * left))).over(so_far)
    survival = F.when(left > 0, F.exp(log_left)).otherwise(0.0)
    return at_risk.select(
        "days", "at_risk", "cases", survival.alias("survival"), F.when(left > 0, survival * F.sqrt(spread)).alias("std_error")
    )


@dataclass
class HazardFit:
    """Coefficients of a proportional-hazards model by column; ``beta`` is None without a maximum."""

    columns: list[str]
    beta: np.ndarray | None
    cov: np.ndarray | None


def _day_sums(columns: list[str], centre: np.ndarray, scale: np.ndarray, beta: np.ndarray):
    """Per day: the weights exp(x beta), and x times them, of all patents and of those sued."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x = (rows[columns].to_numpy(float) - centre) / scale
            w = np.exp(np.clip(x @ beta, -700, 700))
            sued = rows["sued"].to_numpy(float)
            terms = np.column_stack([w, x * w[:, None]])
            days, back = np.unique(rows["days"].to_numpy(), return_inverse=True)
            sums = np.zeros((len(days), 2 * terms.shape[1] + 1))
            np.add.at(sums, back, np.column_stack([terms, terms * sued[:, None], sued]))
            yield pd.DataFrame(np.column_stack([days, sums]), columns=["days", *[f"s{i}" for i in range(sums.shape[1])]])

    return run


def _spread(columns: list[str], centre: np.ndarray, scale: np.ndarray, beta: np.ndarray, days: np.ndarray, hazard: np.ndarray, tied: np.ndarray):
    """The sum over patents of x x' times weight and hazard met, upper half by rows."""
    upper = np.triu_indices(len(columns))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(columns), len(columns)))
        for rows in batches:
            x = (rows[columns].to_numpy(float) - centre) / scale
            at = np.searchsorted(days, rows["days"].to_numpy(), "right")
            met = hazard[at] - rows["sued"].to_numpy(float) * tied[at]
            total += (x * (np.exp(np.clip(x @ beta, -700, 700)) * met)[:, None]).T @ x
        yield pd.DataFrame([total[upper]], columns=[f"s{i}" for i in range(len(upper[0]))])

    return run


def _summed(parts: DataFrame, count: int, by: Sequence[str] = ()) -> pd.DataFrame:
    return parts.groupBy(*by).agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(count)]).toPandas()


def fit_hazards(followed: DataFrame, columns: list[str], max_iter: int = 50, step_tol: float = 1e-9) -> HazardFit:
    """Cox regression of ``days`` and ``sued`` on ``columns``, unpenalised, ties by Efron's method.

    A Newton step needs two passes: sums per day, whose running totals over later days are the
    sums over everyone at risk, and with the hazards that follow the curvature. ``followed`` is
    dealt by day once, so a task meets few days and sends few rows. There is no maximum without
    a case, with terms that depend on each other, or if a coefficient runs off to infinity.
    """
    ensure_checkpoint_dir(followed.sparkSession)
    rows = followed.select("days", "sued", *[F.col(c).cast("double").alias(c) for c in columns])
    rows = rows.repartitionByRange("days", F.xxhash64(*rows.columns)).checkpoint(eager=True)
    m = len(columns)
    about = rows.agg(F.sum("sued"), *[f(c) for f in (F.avg, F.stddev_pop, F.min, F.max) for c in columns]).first()
    if not about[0] or not m:
        return HazardFit(columns, None, None)
    centre, scale, low, high = np.array(about[1:], float).reshape(4, m)
    none = HazardFit(columns, None, None)
    if (low == high).any():
        return none
    # The observed sum of x over cases does not depend on the coefficients.
    sued_x = np.array(rows.filter("sued = 1").agg(*[F.sum(c) for c in columns]).first(), float)
    sued_x = (sued_x - about[0] * centre) / scale
    reach = (high - low) / scale

    beta, step, best, gain, halvings = np.zeros(m), np.zeros(m), -np.inf, 0.0, 0
    for _ in range(max_iter * 3):
        sums = _summed(rows.mapInPandas(_day_sums(columns, centre, scale, beta), "days double, " + ", ".join(f"s{i} double" for i in range(2 * m + 3))), 2 * m + 3, ["days"])
        sums = sums.sort_values("days")
        table = sums.drop(columns="days").to_numpy()
        risk = np.cumsum(table[::-1, : m + 1], axis=0)[::-1]
        event = table[:, -1] > 0
        days, risk, own, cases = sums["days"].to_numpy()[event], risk[event], table[event, m + 1 : -1], table[event, -1].astype(int)
        # Of d cases on one day, the l-th meets everyone at risk less the share l / d of the cases.
        log_sum, hazard, tied, outer = 0.0, np.zeros(len(days)), np.zeros(len(days)), np.zeros((m, m))
        for i, d in enumerate(cases):
            share = np.arange(d) / d
            left = risk[i, 0] - share * own[i, 0]
            log_sum += np.log(left).sum()
            hazard[i], tied[i] = (1 / left).sum(), (share / left).sum()
            a, b = risk[i, 1:], own[i, 1:]
            cross = np.outer(a, b) * (share / left**2).sum()
            outer += np.outer(a, a) * (1 / left**2).sum() - cross - cross.T + np.outer(b, b) * (share**2 / left**2).sum()
        llh = float(beta @ sued_x) - log_sum
        if not llh >= best + FAIR_SHARE * gain * 0.5**halvings - 1e-10 * (abs(llh) + 1) and np.isfinite(best):
            if halvings == MAX_HALVINGS:
                return none
            step, halvings = step / 2, halvings + 1
            beta = beta - step
            continue
        best, halvings = llh, 0
        slope = sued_x - hazard @ risk[:, 1:] + tied @ own[:, 1:]
        met = np.concatenate([[0.0], np.cumsum(hazard)])
        tie = np.concatenate([[0.0], tied])
        upper = np.triu_indices(m)
        found = _summed(rows.mapInPandas(_spread(columns, centre, scale, beta, days, met, tie), ", ".join(f"s{i} double" for i in range(len(upper[0])))), len(upper[0]))
        information = np.zeros((m, m))
        information[upper] = found.to_numpy()[0]
        information = information + np.triu(information, 1).T - outer
        values = np.linalg.eigvalsh(information)
        if not np.isfinite(values).all() or values[0] <= INDEPENDENT * values[-1]:
            return none
        move = np.linalg.solve(information, slope)
        gain = float(slope @ move)
        if np.max(np.abs(move) / (1 + np.abs(beta))) < step_tol:
            return HazardFit(columns, beta / scale, np.linalg.inv(information) / np.outer(scale, scale))
        if abs(gain) < NO_GAIN and np.max(np.abs(move) * reach) > RUNAWAY:
            return none
        step, beta = move, beta + move
    return none


def hazard_rows(followed: DataFrame, terms: dict[str, str], indicators: Sequence[str] = ()) -> list[dict]:
    """The fitted model as rows per term: estimate, se, z, p, hazard_ratio, patents, cases.

    ``terms`` maps columns to term names. Constant columns have no row. An indicator none of whose
    patents has a case has an unbounded coefficient: its numbers are null, and the other terms are
    fitted without those patents.
    """
    columns = list(terms)
    about = followed.agg(
        F.count("*"), F.sum("sued"), *[f(c) for f in (F.min, F.max) for c in columns], *[F.max(F.when(F.col("sued") == 1, F.col(c))) for c in columns]
    ).first()
    n = len(columns)
    low, high, sued = about[2 : 2 + n], about[2 + n : 2 + 2 * n], about[2 + 2 * n :]
    kept = [c for c, a, b in zip(columns, low, high, strict=True) if a != b]
    never = [c for c, s in zip(columns, sued, strict=True) if c in kept and c in indicators and not s]
    fitted = [c for c in kept if c not in never]
    free = followed.filter(F.greatest(F.lit(0), F.lit(0), *never) == 0) if never else followed
    fit = fit_hazards(free, fitted)
    rows = []
    for column in kept:
        row = dict.fromkeys(("estimate", "se", "z", "p", "hazard_ratio"))
        if fit.beta is not None and column in fitted:
            at = fitted.index(column)
            estimate, se = float(fit.beta[at]), float(np.sqrt(fit.cov[at, at]))
            row = {"estimate": estimate, "se": se, "z": estimate / se, "p": normal_two_sided_p(estimate / se), "hazard_ratio": float(np.exp(estimate))}
        rows.append({"term": terms[column], **row, "patents": int(about[0]), "cases": int(about[1] or 0)})
    return rows


def patent_years(followed: DataFrame, cohort: DataFrame, citations: DataFrame, publications: DataFrame, legal_events: DataFrame, year_days: int = 365) -> DataFrame:
    """One row per patent and year of its follow-up, with what was known before the year began.

    ``citers`` are distinct publications that cite the patent, ``legal_events`` its events so far.
    Both are first counted by the year from which they are known. Running sums over a patent's
    few years then give every row, so a patent cited by very many causes no large window.
    """
    patents = cohort.join(followed, "pat_publn_id").select("pat_publn_id", "appln_id", "publn_date", "days", "sued")
    known_from = lambda date: F.greatest(F.lit(0), F.floor(F.datediff(date, "publn_date") / year_days) + 1).cast("int")
    cited = citations.select(F.col("pat_publn_id").alias("citing"), F.col("cited_pat_publn_id").alias("pat_publn_id")).join(patents.select("pat_publn_id", "publn_date"), "pat_publn_id").distinct()
    dated = cited.join(publications.select(F.col("pat_publn_id").alias("citing"), F.col("publn_date").alias("seen")), "citing")
    events = legal_events.select("appln_id", F.col("prs_gazette_date").alias("seen")).join(patents.select("pat_publn_id", "appln_id", "publn_date"), "appln_id")
    one, zero = F.lit(1), F.lit(0)
    news = dated.select("pat_publn_id", known_from("seen").alias("year"), one.alias("citers"), zero.alias("legal_events")).union(
        events.select("pat_publn_id", known_from("seen"), zero, one)
    )
    news = news.groupBy("pat_publn_id", "year").agg(F.sum("citers").alias("citers"), F.sum("legal_events").alias("legal_events"))
    last = F.floor(F.col("days") / year_days).cast("int")
    years = patents.select("pat_publn_id", "sued", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("year"))
    so_far = Window.partitionBy("pat_publn_id").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda column: F.sum(F.coalesce(F.col(column), zero)).over(so_far).cast("long").alias(column)
    sued = F.when(F.col("year") == F.col("last"), F.col("sued")).otherwise(0).cast("int")
    return years.join(news, ["pat_publn_id", "year"], "left").select("pat_publn_id", "year", sued.alias("sued"), total("citers"), total("legal_events"))
