"""Stored tables across editions, on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimlens.sources.editions import current_edition, update_edition

SCHEMA = "id long, a int, b string"


def test_updates(spark, tmp_path):
    folder = str(tmp_path / "table")
    update = lambda rows: sorted(map(tuple, update_edition(spark.createDataFrame(rows, SCHEMA), folder, "id").collect()))
    stored = lambda: sorted(map(tuple, current_edition(spark, folder).collect()))
    assert current_edition(spark, folder) is None
    first = [(1, 1, "x"), (2, None, None), (3, 3, "z"), (5, 5, "gone")]
    assert update(first) == [(i, "new", []) for i in (1, 2, 3, 5)]
    second = [(1, 1, "x"), (2, 0, ""), (3, 3, None), (4, None, None)]
    assert update(second) == [(2, "changed", ["a", "b"]), (3, "changed", ["b"]), (4, "new", [])]
    assert stored() == second
    assert update(second) == [] and stored() == second
    assert update(second[:3]) == [] and stored() == second[:3]


def test_a_stopped_update_changes_nothing(spark, tmp_path):
    folder = str(tmp_path / "table")
    rows = spark.createDataFrame([(i, i, "x") for i in range(100)], SCHEMA)
    update_edition(rows, folder, "id")
    reader = current_edition(spark, folder)
    broken = rows.withColumn("a", F.when(F.col("id") == 99, F.raise_error(F.lit("stopped")).cast("int")).otherwise(0))
    with pytest.raises(Exception, match="stopped"):
        update_edition(broken, folder, "id")
    assert current_edition(spark, folder).agg(F.sum("a")).first()[0] == 4950
    assert len(update_edition(rows.withColumn("a", F.lit(-1)), folder, "id").collect()) == 100
    assert reader.agg(F.sum("a")).first()[0] == 4950


def test_an_empty_table(spark, tmp_path):
    folder = str(tmp_path / "table")
    assert update_edition(spark.createDataFrame([], SCHEMA), folder, "id").count() == 0
    assert current_edition(spark, folder).count() == 0
