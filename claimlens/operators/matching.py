"""Litigated patents against comparable others, from group totals instead of listed pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matched_comparison(sample: DataFrame, features: Sequence[str], groups: Sequence[Column]) -> DataFrame:
    """Per feature: mean of litigated patents, mean of their controls, difference and its error.

    A patent's controls are all others of its group, so their mean is one number per group. Each
    litigated patent is joined to that number and never to the controls themselves. Patents of
    groups without controls are unmatched.
    """
    sued = F.col("litigated") == 1
    keys = [f"group_{i}" for i in range(len(groups))]
    rows = sample.select(*[g.alias(k) for g, k in zip(groups, keys, strict=True)], "litigated", *[F.col(f).cast("double").alias(f) for f in features])
    # Missing values of a group column are a value of their own in the aggregation and the join.
    means = rows.filter(~sued).groupBy(*keys).agg(*[F.avg(f).alias(f"{f}_mean") for f in features])
    litigated = rows.filter(sued).alias("l")
    met = F.lit(True)
    for k in keys:
        met &= F.col(f"l.{k}").eqNullSafe(F.col(f"m.{k}"))
    pairs = litigated.join(means.alias("m"), met, "left")
    matched = F.col(f"{features[0]}_mean").isNotNull()
    sums = [F.count_if(matched).alias("matched"), F.count_if(~matched).alias("unmatched")]
    for f in features:
        own, controls = F.when(matched, F.col(f)), F.col(f"{f}_mean")
        sums += [F.avg(own).alias(f"{f}_own"), F.avg(controls).alias(f"{f}_controls"), F.stddev_samp(own - controls).alias(f"{f}_sd")]
    total = pairs.agg(*sums)
    out = F.array(*[
        F.struct(
            F.lit(f).alias("feature"), F.col("matched"), F.col("unmatched"), F.col(f"{f}_own").alias("mean_litigated"), F.col(f"{f}_controls").alias("mean_controls"),
            (F.col(f"{f}_own") - F.col(f"{f}_controls")).alias("difference"), F.when(F.col("matched") > 1, F.col(f"{f}_sd") / F.sqrt("matched")).alias("se"),
        )
        for f in features
    ])
    return total.select(F.inline(out))
