"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlens.session import fresh_folder


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` under the shared checkpoint folder and read it back.

    Later steps restart from the written files, so a lost executor costs no recomputation of
    what came before, and plans stay short in loops.
    """
    spark = frame.sparkSession
    folder = fresh_folder(spark, label)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def unused_names(frame: DataFrame, *names: str) -> list[str]:
    """``names`` with leading underscores until ``frame`` has no column called so."""
    taken = {c.lower() for c in frame.columns}
    out = []
    for name in names:
        while name in taken:
            name = f"_{name}"
        out.append(name)
    return out
