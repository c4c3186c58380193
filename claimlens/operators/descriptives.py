"""Descriptive statistics and correlations, each as one aggregation pass.

Statistics of all columns are computed in a single ``agg`` (or ``groupBy().agg``) and then
reshaped to long form with ``inline``, so no column costs its own scan. Medians and quartiles
use Spark's exact ``percentile`` (linear interpolation between order statistics), which keeps
a map of distinct values per group and merges it partially before the shuffle; that suits the
count and date columns it is used on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.expressions import days_since_epoch


def _stat_name(i: int, stat: str) -> str:
    return f"__c{i}_{stat}"


def describe_columns(
    df: DataFrame, columns: Sequence[str], by: str | None = None
) -> DataFrame:
    """n, mean, sd (n-1), se, median, min and max of each column, optionally per group."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(_stat_name(i, "n")),
            F.avg(x).alias(_stat_name(i, "mean")),
            F.stddev_samp(x).alias(_stat_name(i, "sd")),
            F.percentile(x, F.lit(0.5)).alias(_stat_name(i, "median")),
            F.min(x).alias(_stat_name(i, "min")),
            F.max(x).alias(_stat_name(i, "max")),
        ]
    grouped = df.groupBy(by).agg(*aggs) if by else df.agg(*aggs)

    def row(i: int, c: str) -> Column:
        n = F.col(_stat_name(i, "n"))
        sd = F.when(n >= 2, F.col(_stat_name(i, "sd")))
        return F.struct(
            F.lit(c).alias("feature"),
            n.cast("long").alias("n"),
            F.col(_stat_name(i, "mean")).alias("mean"),
            sd.alias("sd"),
            (sd / F.sqrt(n.cast("double"))).alias("se"),
            F.col(_stat_name(i, "median")).cast("double").alias("median"),
            F.col(_stat_name(i, "min")).alias("min"),
            F.col(_stat_name(i, "max")).alias("max"),
        )

    rows = F.array(*[row(i, c) for i, c in enumerate(columns)])
    keys = [F.col(by).cast("int").alias(by)] if by else []
    return grouped.select(*keys, F.inline(rows))


def column_summary(
    df: DataFrame, columns: Sequence[str], by: str = "litigated", date_columns: Sequence[str] = ()
) -> DataFrame:
    """min, quartiles, median, mean, max and null count per group and column.

    Dates are summarised as days since 1970-01-01.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = days_since_epoch(c) if c in date_columns else F.col(c).cast("double")
        aggs += [
            F.min(x).alias(_stat_name(i, "min")),
            F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(
                _stat_name(i, "q")
            ),
            F.avg(x).alias(_stat_name(i, "mean")),
            F.max(x).alias(_stat_name(i, "max")),
            F.count_if(x.isNull()).alias(_stat_name(i, "nulls")),
        ]
    grouped = df.groupBy(by).agg(*aggs)

    def row(i: int, c: str) -> Column:
        q = F.col(_stat_name(i, "q"))
        return F.struct(
            F.lit(c).alias("column_name"),
            F.col(_stat_name(i, "min")).alias("min"),
            q.getItem(0).cast("double").alias("q1"),
            q.getItem(1).cast("double").alias("median"),
            F.col(_stat_name(i, "mean")).alias("mean"),
            q.getItem(2).cast("double").alias("q3"),
            F.col(_stat_name(i, "max")).alias("max"),
            F.col(_stat_name(i, "nulls")).cast("long").alias("nulls"),
        )

    rows = F.array(*[row(i, c) for i, c in enumerate(columns)])
    return grouped.select(F.col(by).cast("int").alias(by), F.inline(rows))


def _correlation_aggregates(columns: Sequence[str]) -> list[Column]:
    aggs = []
    for i, a in enumerate(columns):
        aggs.append(F.stddev_samp(F.col(a).cast("double")).alias(f"__sd{i}"))
        for j in range(i + 1, len(columns)):
            b = columns[j]
            aggs.append(
                F.covar_samp(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"__cov{i}_{j}")
            )
    aggs.append(F.count(F.lit(1)).alias("__n"))
    return aggs


def _correlation_cell(i: int, j: int) -> Column:
    """r between columns i and j from the aggregated moments; null for a constant column."""
    sd_i, sd_j = F.col(f"__sd{i}"), F.col(f"__sd{j}")
    usable = (F.col("__n") >= 2) & (sd_i > 0) & (sd_j > 0)
    if i == j:
        return F.when(usable, F.lit(1.0))
    a, b = min(i, j), max(i, j)
    return F.when(usable, F.try_divide(F.col(f"__cov{a}_{b}"), sd_i * sd_j))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair of columns, from one aggregation; symmetric."""
    moments = df.agg(*_correlation_aggregates(columns))
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("feature_a"),
                F.lit(b).alias("feature_b"),
                _correlation_cell(i, j).cast("double").alias("r"),
            )
            for i, a in enumerate(columns)
            for j, b in enumerate(columns)
        ]
    )
    return moments.select(F.inline(rows))


def variance_inflation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Variance inflation factor of each column: the diagonal of the inverse correlation matrix.

    VIF_j = 1 / (1 - R2_j), where R2_j is from regressing column j on all the others; values
    far above 1 warn that a model coefficient's standard error is inflated by collinearity.
    The correlation moments come from one aggregation; only the k x k matrix reaches the
    driver for the inversion. A constant column, or a singular matrix, gives null.
    """
    import numpy as np

    columns = list(columns)
    k = len(columns)
    moments = df.agg(*_correlation_aggregates(columns))
    cells = [_correlation_cell(i, j).alias(f"r{i}_{j}") for i in range(k) for j in range(k)]
    row = moments.select(*cells).first()
    r = np.array([[row[f"r{i}_{j}"] for j in range(k)] for i in range(k)], dtype=float)
    vif: list[float | None] = [None] * k
    if np.isfinite(r).all():
        try:
            inv = np.linalg.inv(r)
            if np.linalg.cond(r) < 1e12:
                vif = [float(inv[j, j]) for j in range(k)]
        except np.linalg.LinAlgError:
            pass
    rows = [
        (c, v, (1.0 - 1.0 / v) if v else None)
        for c, v in zip(columns, vif)
    ]
    return df.sparkSession.createDataFrame(rows, "feature string, vif double, r_squared double")


def correlation_lower_triangle(df: DataFrame, columns: Sequence[str], digits: int = 3) -> DataFrame:
    """Numbered table: row i holds r(i, j) rounded half to even for j <= i, null above."""
    moments = df.agg(*_correlation_aggregates(columns))
    k = len(columns)
    rows = []
    for i, a in enumerate(columns):
        cells = [
            (F.bround(_correlation_cell(i, j), digits) if j <= i else F.lit(None))
            .cast("double")
            .alias(f"c{j + 1}")
            for j in range(k)
        ]
        rows.append(F.struct(F.lit(i + 1).cast("int").alias("row_nr"), F.lit(a).alias("feature"), *cells))
    return moments.select(F.inline(F.array(*rows)))


def outcome_distribution(df: DataFrame, value: str, by: str = "litigated") -> DataFrame:
    """n, mean, sd, median, min and max of one count column per group."""
    x = F.col(value)
    return df.groupBy(by).agg(
        F.count(x).cast("long").alias("n"),
        F.avg(x.cast("double")).alias("mean"),
        F.when(F.count(x) >= 2, F.stddev_samp(x.cast("double"))).alias("sd"),
        F.percentile(x.cast("double"), F.lit(0.5)).cast("double").alias("median"),
        F.min(x).cast("long").alias("min"),
        F.max(x).cast("long").alias("max"),
    ).select(F.col(by).cast("int").alias(by), "n", "mean", "sd", "median", "min", "max")


def approx_quantiles(
    df: DataFrame,
    value: str,
    by: str = "litigated",
    probabilities: Sequence[float] = (0.25, 0.5, 0.75, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per group (rank error about n/accuracy), actual data values."""
    probs = list(probabilities)
    q = F.percentile_approx(F.col(value), F.array(*[F.lit(p) for p in probs]), accuracy)
    grouped = df.groupBy(by).agg(q.alias("__q"))
    rows = F.array(
        *[
            F.struct(F.lit(p).cast("double").alias("p"), F.col("__q").getItem(i).cast("long").alias("value"))
            for i, p in enumerate(probs)
        ]
    )
    return grouped.select(F.col(by).cast("int").alias(by), F.inline(rows))


def exact_quantiles(
    df: DataFrame,
    value: str,
    by: str,
    probabilities: Sequence[float] = (0.25, 0.5, 0.75),
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact quantiles per group with linear interpolation between order statistics.

    For n values sorted ascending and h = (n - 1) p, the p-quantile is x[floor(h)] +
    (h - floor(h)) (x[floor(h) + 1] - x[floor(h)]) (0-based), the usual default of
    statistical packages; p = 0 and p = 1 give the minimum and maximum. No group is ever
    gathered whole:

    1. ``percentile_approx`` (rank error at most n / ``accuracy``) gives per group and
       probability a value band [lo, hi] sure to hold both needed order statistics; a group of
       fewer than ``accuracy`` values takes its whole range;
    2. one aggregation counts each distinct value in the band and, under a null key, the
       values below it;
    3. a running sum over those counts (at most about 8 n / ``accuracy`` distinct values per
       band) gives each value's rank range, and the two order statistics are read off.

    Returns ``by``, ``p`` and ``value``; null values are ignored.
    """
    probs = sorted({float(p) for p in probabilities})
    delta = 3.0 / accuracy
    v = F.col("_v")
    values = df.select(F.col(by).alias("_g"), F.col(value).cast("double").alias("_v")).filter(v.isNotNull())
    edges = [x for p in probs for x in (max(p - delta, 0.0), min(p + delta, 1.0))]
    summary = values.groupBy("_g").agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(v, F.array(*[F.lit(e) for e in edges]), accuracy).alias("_e"),
    )
    wide = F.col("_n") >= accuracy
    bands = summary.select(
        "_g",
        "_n",
        F.inline(F.array(*[
            F.struct(
                F.lit(p).alias("_p"),
                F.when(wide & F.lit(p - delta > 0.0), F.col("_e")[2 * i]).alias("_lo"),
                F.when(wide & F.lit(p + delta < 1.0), F.col("_e")[2 * i + 1]).alias("_hi"),
            )
            for i, p in enumerate(probs)
        ])),
    )
    h = (F.col("_n") - 1).cast("double") * F.col("_p")
    bands = bands.select(
        "_g", "_p", "_lo", "_hi",
        (F.floor(h) + 1).cast("long").alias("_r1"),
        F.least(F.floor(h) + 2, F.col("_n")).cast("long").alias("_r2"),
        (h - F.floor(h)).alias("_frac"),
    )
    lo, hi = F.col("_lo"), F.col("_hi")
    keys = ["_g", "_p", "_r1", "_r2", "_frac"]
    counts = (
        values.join(bands, "_g")
        .filter(hi.isNull() | (v <= hi))
        .groupBy(*keys, F.when(lo.isNull() | (v >= lo), v).alias("_k"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    # The null key (values below the band) sorts first, so the running sum is each band
    # value's last rank.
    running = F.sum("_c").over(
        Window.partitionBy("_g", "_p")
        .orderBy(F.asc_nulls_first("_k"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = counts.select(*keys, "_k", "_c", running.alias("_end")).filter(F.col("_k").isNotNull())
    start = F.col("_end") - F.col("_c") + 1

    def at(rank: str) -> Column:
        return F.min(F.when((start <= F.col(rank)) & (F.col(rank) <= F.col("_end")), F.col("_k")))

    hits = ranked.filter(
        ((start <= F.col("_r1")) & (F.col("_r1") <= F.col("_end")))
        | ((start <= F.col("_r2")) & (F.col("_r2") <= F.col("_end")))
    )
    picked = hits.groupBy("_g", "_p", "_frac").agg(at("_r1").alias("_x1"), at("_r2").alias("_x2"))
    return picked.select(
        F.col("_g").alias(by),
        F.col("_p").alias("p"),
        (F.col("_x1") + F.col("_frac") * (F.col("_x2") - F.col("_x1"))).alias("value"),
    )
