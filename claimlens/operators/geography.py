"""Applicant geography: countries to continents and one continent label per publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.config import DEFAULT, StudyConfig
from claimlens.functions.expressions import collapse_levels
from claimlens.operators.lookups import bounded_broadcast


def country_to_continent(
    df: DataFrame, lookup: DataFrame, column: str = "person_ctry_code"
) -> DataFrame:
    """Add ``continent`` by exact code match (case and blanks as stored), null if unknown."""
    table = bounded_broadcast(
        lookup.select(F.col("iso2").alias("__code"), F.col("continent"))
    )
    return (
        df.join(table, F.col(column) == F.col("__code"), "left")
        .drop("__code")
    )


def distinct_continent_pairs(continents: DataFrame) -> DataFrame:
    """Distinct (publication, continent) pairs with null kept as a value of its own."""
    return continents.select("pat_publn_id", "continent").distinct()


def multi_continent_pairs(continents: DataFrame) -> DataFrame:
    """Pairs of publications with more than one continent pair, tagged with that number."""
    pairs = distinct_continent_pairs(continents)
    n = F.count(F.lit(1)).over(Window.partitionBy("pat_publn_id"))
    return pairs.withColumn("n", n).filter(F.col("n") > 1)


def resolve_continent(continents: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """One label per publication: several pairs give the multi label, then folding applies.

    Order matters: a publication with a known and an unknown continent has two pairs and is
    multi-continent; only single labels are folded into the baseline.
    """
    pairs = distinct_continent_pairs(continents)
    label = (
        pairs.groupBy("pat_publn_id")
        .agg(F.count(F.lit(1)).alias("__pairs"), F.max("continent").alias("__single"))
        .select(
            "pat_publn_id",
            F.when(F.col("__pairs") > 1, F.lit(config.multi_label))
            .otherwise(F.col("__single"))
            .alias("continent"),
        )
    )
    return label.select(
        "pat_publn_id",
        collapse_levels("continent", config.folded_continents, config.fold_label).alias(
            "continent"
        ),
    )


def frequency_table(df: DataFrame, column: str, include_null: bool = False, name: str = "freq") -> DataFrame:
    """One-way counts of a column; null appears only on request."""
    if not include_null:
        df = df.filter(F.col(column).isNotNull())
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def top_by_frequency(freq: DataFrame, column: str, k: int = 6, name: str = "freq") -> DataFrame:
    """The k most frequent values, ties in code-point order of the value, ranked 1..k."""
    top = freq.orderBy(F.desc(name), F.asc(column)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc(name), F.asc(column))).cast("int")
    return top.select(rank.alias("rank"), column, name)
