"""How well a score tells two outcomes apart, exactly and without one ordered list of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of scores that are ordered apart from each other.
RANGES = 256


def area_under_curve(scored: DataFrame, score: str, label: str, ranges: int = RANGES) -> float | None:
    """Share of (positive, other) pairs in which the positive row has the higher score; ties count
    half. None if either outcome is missing.

    Equal scores are counted together first. Ranges between approximate quantiles are then ranked
    each in a task of its own, on top of the total of the ranges below.
    """
    counts = scored.groupBy(F.col(score).alias("score")).agg(F.count_if(F.col(label) == 1).alias("ones"), F.count_if(F.col(label) != 1).alias("others"))
    steps = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(scored.agg(F.percentile_approx(score, steps, 10 * ranges)).first()[0] or []))
    above = F.aggregate(F.array(*map(F.lit, cuts)), F.lit(0), lambda n, cut: n + (F.col("score") > cut).cast("int")) if cuts else F.lit(0)
    placed = counts.withColumn("part", above)
    below = Window.partitionBy("part").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    inner = placed.select("part", "ones", "others", F.coalesce(F.sum("others").over(below), F.lit(0)).alias("below"))
    rows = inner.groupBy("part").agg(F.sum("ones"), F.sum("others"), F.sum(F.col("ones") * (F.col("below") + F.col("others") / 2))).orderBy("part").collect()
    ones = others = 0
    won = 0.0
    for _, part_ones, part_others, inside in rows:
        won += inside + part_ones * others
        ones, others = ones + part_ones, others + part_others
    return won / (ones * others) if ones and others else None
