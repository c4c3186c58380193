"""The litigation logit on the before, after and pooled samples, and its result tables."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.config import DEFAULT, StudyConfig
from claimlens.functions.distributions import chi2_upper_tail
from claimlens.functions.expressions import significance_stars
from claimlens.operators import features as feat
from claimlens.operators import models as mdl
from claimlens.operators.ranking import area_under_curve
from claimlens.session import ensure_checkpoint_dir

SAMPLES = ("before", "after", "pooled")

STABILITY_SCHEMA = T.StructType([
    T.StructField("llh_before", T.DoubleType()),
    T.StructField("llh_after", T.DoubleType()),
    T.StructField("llh_combined", T.DoubleType()),
    T.StructField("g2", T.DoubleType()),
    T.StructField("df", T.IntegerType()),
    T.StructField("p", T.DoubleType()),
    T.StructField("separated", T.BooleanType()),
])

FORECAST_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("train_patents", "train_litigated", "test_patents", "test_litigated")]
    + [T.StructField(c, T.DoubleType()) for c in ("expected_litigated", "brier", "auc")]
)

log = logging.getLogger(__name__)


def litigation_spec(config: StudyConfig = DEFAULT) -> mdl.LogitSpec:
    """litigated ~ the eight features + continent indicators against the baseline level."""
    columns = [(f, f) for f in config.features]
    columns += [
        (name, f"continent{level}") for level, name in feat.continent_indicator_columns(config)
    ]
    return mdl.LogitSpec(label="litigated", columns=tuple(columns))


class LitigationModel:
    """Fits of the litigation logit on each sample of a study sample table."""

    def __init__(self, sample: DataFrame, config: StudyConfig = DEFAULT, samples=SAMPLES):
        self.config = config
        self.samples = tuple(samples)
        self.spec = litigation_spec(config)
        tagged = feat.tag_samples(sample, config).filter(F.col("sample").isin(list(self.samples)))
        self.tagged = feat.model_design_rows(tagged, config, keep=("sample",))

    @property
    def spark(self):
        return self.tagged.sparkSession

    @cached_property
    def design(self) -> DataFrame:
        """The tagged design rows, written once to the checkpoint folder. Every Newton pass,
        refit and table derived from the fits reads them instead of re-running the study
        plan, and a lost executor re-reads them instead of recomputing that plan."""
        ensure_checkpoint_dir(self.spark)
        return self.tagged.checkpoint(eager=True)

    @cached_property
    def fits(self) -> dict[str, mdl.LogitFit]:
        fits = mdl.fit_logits(self.design, self.spec, pin=False, residuals=False)
        for s, f in fits.items():
            if not f.converged or f.separated:
                log.warning(
                    "logit on sample %s: converged=%s separated=%s after %d iterations",
                    s, f.converged, f.separated, f.iterations,
                )
        return fits

    def coefficients(self) -> DataFrame:
        rows = mdl.coefficient_rows(self.fits, self.samples)
        return mdl.rows_to_frame(self.spark, rows, mdl.COEFFICIENT_SCHEMA)

    def covariance(self) -> DataFrame:
        rows = mdl.covariance_rows(self.fits, self.samples)
        return mdl.rows_to_frame(self.spark, rows, mdl.COVARIANCE_SCHEMA)

    def continent_wald(self) -> DataFrame:
        block = [t for _, t in self.spec.columns if t.startswith("continent")]
        rows = mdl.wald_rows(self.fits, self.samples, block)
        return mdl.rows_to_frame(self.spark, rows, mdl.WALD_SCHEMA)

    def pseudo_r2(self) -> DataFrame:
        rows = mdl.pseudo_r2_rows(self.fits, self.samples)
        return mdl.rows_to_frame(self.spark, rows, mdl.PSEUDO_R2_SCHEMA)

    def fit_statistics(self, residuals: bool = True) -> DataFrame:
        """Deviances, degrees of freedom, AIC and, unless ``residuals`` is false, the
        deviance-residual quartiles of each fit."""
        if residuals:
            mdl.attach_residual_summary(self.design, self.fits, self.spec.label)
        rows = mdl.fit_statistics_rows(self.fits, self.samples)
        return mdl.rows_to_frame(self.spark, rows, mdl.FIT_STATISTICS_SCHEMA)

    def diagnostics(self) -> DataFrame:
        rows = mdl.diagnostics_rows(self.fits, self.samples)
        return mdl.rows_to_frame(self.spark, rows, mdl.DIAGNOSTICS_SCHEMA)

    def continent_terms(self) -> list[str]:
        return [t for _, t in self.spec.columns if t.startswith("continent")]

    @cached_property
    def reduced_fits(self) -> dict[str, mdl.LogitFit]:
        """The same samples fitted without the continent indicators."""
        block = set(self.continent_terms())
        reduced = mdl.LogitSpec(
            label=self.spec.label, columns=tuple(c for c in self.spec.columns if c[1] not in block)
        )
        return mdl.fit_logits(self.design, reduced, pin=False, residuals=False)

    def continent_likelihood_ratio(self) -> DataFrame:
        """Likelihood-ratio test of the continent indicators, per sample: the full fit
        against the fit without them, on the same rows."""
        rows = mdl.likelihood_ratio_rows(self.fits, self.reduced_fits, self.samples)
        return mdl.rows_to_frame(self.spark, rows, mdl.LIKELIHOOD_RATIO_SCHEMA)

    def period_stability(self) -> DataFrame:
        """Likelihood-ratio test that the before and after periods share one set of
        coefficients: their separate fits against one fit over their rows combined (patents
        filed on the cut date belong to neither and are left out)."""
        periods = ("before", "after")
        combined = self.design.filter(F.col("sample").isin(list(periods))).withColumn(
            "sample", F.lit("combined")
        )
        joint = mdl.fit_logits(combined, self.spec, pin=False, residuals=False)
        split = {p: self.fits[p] for p in periods if p in self.fits}
        rows = []
        if "combined" in joint and len(split) == len(periods):
            j = joint["combined"]
            df = sum(f.k for f in split.values()) - j.k
            g2 = 2.0 * (sum(f.llh for f in split.values()) - j.llh)
            rows.append({
                "llh_before": split["before"].llh, "llh_after": split["after"].llh,
                "llh_combined": j.llh, "g2": g2, "df": df,
                "p": chi2_upper_tail(g2, df) if df > 0 else float("nan"),
                "separated": bool(j.separated or any(f.separated for f in split.values())),
            })
        return mdl.rows_to_frame(self.spark, rows, STABILITY_SCHEMA)

    def separation(self) -> DataFrame:
        """Per sample and term, the term's range among litigated and other patents and
        whether the two ranges separate the outcome."""
        order = F.create_map(*[
            x for i, t in enumerate(self.spec.term_names) for x in (F.lit(t), F.lit(i))
        ])
        report = mdl.separation_report(self.tagged, self.spec)
        return report.select(
            "sample",
            "term",
            F.col("positive_min").alias("litigated_min"),
            F.col("positive_max").alias("litigated_max"),
            "other_min",
            "other_max",
            "status",
        ).orderBy(F.array_position(F.array(*[F.lit(s) for s in self.samples]), F.col("sample")),
                  order[F.col("term")])

    def marginal_effects(self) -> DataFrame:
        """Average marginal effects on the litigation probability, per sample and term; the
        continent indicators as discrete changes from 0 to 1."""
        indicators = [c for c, t in self.spec.columns if t.startswith("continent")]
        ames = mdl.average_marginal_effects(self.design, self.fits, discrete=indicators)
        order = F.create_map(*[
            x for i, t in enumerate(self.spec.term_names) for x in (F.lit(t), F.lit(i))
        ])
        return ames.orderBy(
            F.array_position(F.array(*[F.lit(s) for s in self.samples]), F.col("sample")),
            order[F.col("term")],
        )

    def goodness_of_fit(self, groups: int = 10) -> DataFrame:
        """Hosmer-Lemeshow test per sample over risk deciles of the fitted probability."""
        rows = mdl.hosmer_lemeshow_rows(self.design, self.fits, self.spec.label, groups=groups)
        order = {s: i for i, s in enumerate(self.samples)}
        rows.sort(key=lambda r: order.get(r["sample"], len(order)))
        return mdl.rows_to_frame(self.spark, rows, mdl.GOODNESS_OF_FIT_SCHEMA)

    def odds_ratios(self) -> DataFrame:
        return self.coefficients().select(
            "sample",
            "term",
            F.col("odds_ratio"),
            F.col("se").alias("se_logit"),
            "p",
            significance_stars("p").alias("stars"),
        )

    def comparison(self, scale: str = "logit") -> DataFrame:
        """The fits side by side: one row per term, and per sample its estimate (or odds ratio
        with ``scale="odds"``), standard error of the log odds and significance stars; then
        rows ``N``, ``Log Likelihood`` and ``AIC`` carrying those values in the estimate
        columns. A term left out of a sample's fit is null there."""
        if scale not in ("logit", "odds"):
            raise ValueError("scale is 'logit' or 'odds'")
        order = {t: i for i, t in enumerate([mdl.INTERCEPT] + self.spec.term_names)}
        value = "estimate" if scale == "logit" else "odds_ratio"
        coef = self.coefficients().select(
            "sample",
            "term",
            F.col(value).alias("estimate"),
            "se",
            significance_stars("p").alias("stars"),
        )
        stats = self.fit_statistics(residuals=False).join(self.pseudo_r2().select("sample", "llh"), "sample")
        extra = [("N", F.col("n").cast("double")), ("Log Likelihood", F.col("llh")), ("AIC", F.col("aic"))]
        summary = None
        for label, expr in extra:
            part = stats.select(
                "sample",
                F.lit(label).alias("term"),
                expr.alias("estimate"),
                F.lit(None).cast("double").alias("se"),
                F.lit(None).cast("string").alias("stars"),
            )
            summary = part if summary is None else summary.unionByName(part)
        rank = F.create_map(*[x for t, i in order.items() for x in (F.lit(t), F.lit(i))])
        ranked = coef.unionByName(summary).withColumn(
            "term_order",
            F.coalesce(
                rank[F.col("term")],
                F.when(F.col("term") == "N", len(order))
                .when(F.col("term") == "Log Likelihood", len(order) + 1)
                .otherwise(len(order) + 2),
            ),
        )
        wide = ranked.groupBy("term_order", "term").pivot("sample", list(self.samples)).agg(
            F.first("estimate").alias("estimate"),
            F.first("se").alias("se"),
            F.first("stars").alias("stars"),
        )
        return wide.orderBy("term_order").drop("term_order")

    def forecast(self, train: str, test: str) -> DataFrame:
        """One row on how well the fit of sample ``train`` foretells litigation in ``test``.

        Expected cases, Brier score and area under the curve are null if the fit has no unique
        finite maximum, and the area also if ``test`` lacks either outcome.
        """
        fit = mdl.fit_logits(self.design.filter(F.col("sample") == train), self.spec, pin=False, residuals=False).get(train)
        later = self.design.filter(F.col("sample") == test)
        row = {"train_patents": fit.n if fit else 0, "train_litigated": fit.positives if fit else 0}
        unique = fit is not None and fit.converged and not fit.separated and not fit.dependent
        p = mdl.fitted_probability(fit) if unique else F.lit(None).cast("double")
        miss = p - F.col("litigated")
        row["test_patents"], row["test_litigated"], expected, row["brier"] = later.agg(
            F.count("*"), F.coalesce(F.sum("litigated"), F.lit(0)), F.sum(p), F.avg(miss * miss)
        ).first()
        row["expected_litigated"] = (expected or 0.0) if unique else None
        scored = later.select("litigated", mdl.linear_predictor(fit).alias("eta")) if unique else None
        row["auc"] = area_under_curve(scored, "eta", "litigated") if unique else None
        return mdl.rows_to_frame(self.spark, [row], FORECAST_SCHEMA)

    def risk_scores(self, sample: str = "pooled") -> DataFrame:
        fit = self.fits[sample]
        return self.design.filter(F.col("sample") == sample).select(
            "pat_publn_id", F.col("litigated").cast("int"), mdl.fitted_probability(fit).alias("p_hat")
        )


def window_sensitivity(sample: DataFrame, window_counts: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """The pooled litigation logit refitted with ``fwd_cit`` counted under each window.

    ``window_counts`` holds ``pat_publn_id``, ``max_days`` and that window's ``fwd_cit`` for
    every cohort patent. Each window's design rows are the study sample with ``fwd_cit``
    replaced; all windows are fitted in the same Newton passes, one sample label per window.
    """
    design = feat.model_design_rows(sample.drop("fwd_cit").join(window_counts, "pat_publn_id"),
                                    config, keep=("max_days",))
    tagged = design.withColumn("sample", F.col("max_days").cast("string"))
    fits = mdl.fit_logits(tagged, litigation_spec(config), residuals=False)
    for s, f in fits.items():
        if not f.converged or f.separated:
            log.warning("logit with window %s: converged=%s separated=%s", s, f.converged, f.separated)
    order = sorted(fits, key=int)
    rows = mdl.coefficient_rows(fits, order)
    return mdl.rows_to_frame(sample.sparkSession, rows, mdl.COEFFICIENT_SCHEMA).select(
        F.col("sample").cast("int").alias("max_days"), "term", "estimate", "se", "z", "p", "n"
    )
