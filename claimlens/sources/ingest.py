"""Ingest of raw source files as typed tables, with a key report per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.sources.schemas import SOURCES
from claimlens.sources.sinks import write_tables
from claimlens.sources.tables import check_schema


def key_report(df: DataFrame, table_name: str) -> DataFrame:
    """rows, null first-column keys and repeated non-null keys of one table.

    One aggregation by key, then a global one over the per-key counts; the map-side partial
    count keeps a hot key from reaching a single task as raw rows.
    """
    key = df.columns[0]
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("__n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("__n") > 1)).cast("long").alias("repeated_keys"),
    )


def ingest_sources(spark: SparkSession, raw_folder: str, out_folder: str) -> DataFrame:
    """Check each raw file against its declared schema, write it typed, report its keys.

    A type mismatch raises ``SchemaMismatch`` before anything is written. Text is copied byte
    for byte and dates stay dates, sentinel included. The report is computed from the written
    tables.
    """
    raw_folder, out_folder = raw_folder.rstrip("/"), out_folder.rstrip("/")
    raw = {}
    for name, schema in SOURCES.items():
        df = spark.read.parquet(f"{raw_folder}/{name}.parquet")
        check_schema(name, df.schema, schema)
        raw[name] = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
    written = write_tables({name: (df, f"{out_folder}/{name}") for name, df in raw.items()})
    reports = [key_report(df, name.lower()) for name, df in written.items()]
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result
