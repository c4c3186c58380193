"""Stored tables that move from one edition to the next while readers go on.

Each edition is a Parquet table in a folder of its own. A small list beside them names the
editions in order, and the last one listed is current. An edition is listed only after all of its
rows are written. So an update that stops partway leaves the current edition as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LIST = "_editions"


def _current(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    try:
        listed = spark.read.schema("number int, path string").json(f"{folder}/{LIST}")
        last = listed.agg(F.max(F.struct("number", "path")).alias("last")).first()["last"]
    except AnalysisException:  # no edition was ever listed
        last = None
    return tuple(last) if last else (0, None)


def current_edition(spark: SparkSession, folder: str) -> DataFrame | None:
    """The stored table in its current edition, None before the first."""
    path = _current(spark, folder)[1]
    return spark.read.parquet(path) if path else None


def row_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row per key whose row in ``after`` is not in ``before``: key, change, changed_columns.

    ``change`` is ``new`` for a key that ``before`` lacks and ``changed`` otherwise, where
    ``changed_columns`` names the differing columns in the order of ``after``. Nulls equal each
    other, and a column that ``before`` lacks counts as null there. Keys must be unique.
    """
    old = before.select(F.col(key), F.struct(*before.columns).alias("before"))
    both = after.select(F.col(key), F.struct(*after.columns).alias("after")).join(old, key, "left")
    value = lambda c: F.col("before").getField(c) if c in before.columns else F.lit(None)
    differing = F.array_compact(F.array(*(F.when(~F.col("after").getField(c).eqNullSafe(value(c)), F.lit(c)) for c in after.columns)))
    new = F.col("before").isNull()
    found = both.select(
        key, F.when(new, "new").otherwise("changed").alias("change"), F.when(new, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns")
    )
    return found.filter((F.col("change") == "new") | (F.size("changed_columns") > 0))


def update_edition(table: DataFrame, folder: str, key: str) -> DataFrame:
    """Make ``table`` the current edition of the table stored in ``folder``; return its
    ``row_changes`` against the edition before, all rows being new in the first.

    Rows that ``table`` lacks leave the stored table and are not reported. If no row differs, the
    current edition stays.
    """
    spark = table.sparkSession
    number, path = _current(spark, folder)
    written = f"{folder}/edition-{uuid.uuid4().hex[:12]}"
    table.write.mode("errorifexists").parquet(written)
    after = spark.read.parquet(written)
    before = spark.read.parquet(path) if path else after.filter(F.lit(False))
    changes = row_changes(before, after, key)
    if path is None or before.count() != after.count() or not changes.isEmpty():
        listing = spark.createDataFrame([(number + 1, written)], "number int, path string")
        listing.coalesce(1).write.mode("append").json(f"{folder}/{LIST}")
    return changes
