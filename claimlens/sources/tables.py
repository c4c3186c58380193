"""Access to the patent source tables as typed DataFrames.

``PatentSources`` maps a source name to a lazily read DataFrame. It is built either from a
folder holding one Parquet dataset per table (``<folder>/<name>.parquet``) or from DataFrames a
caller already has, which is how tests supply small hand-made tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from claimlens.sources.schemas import FURTHER_SOURCES, SOURCES


class SchemaMismatch(ValueError):
    """A source file does not carry the declared type of a column."""


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with the declared type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"{f.name}: missing")
        elif found[f.name] != f.dataType:
            problems.append(f"{f.name}: {found[f.name].simpleString()} != {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_source(spark: SparkSession, path: str, name: str, verify: bool = False) -> DataFrame:
    """Read one source under its declared schema.

    With ``verify`` the file's own schema is compared first, which costs a footer read.
    """
    declared = (SOURCES | FURTHER_SOURCES)[name]
    if verify:
        check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


class PatentSources:
    """Named source tables of one database edition."""

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame], folder: str | None = None):
        self.spark = spark
        self._folder = folder
        self._frames = dict(frames)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, verify: bool = False) -> "PatentSources":
        folder = folder.rstrip("/")
        frames = {
            name: read_source(spark, f"{folder}/{name}.parquet", name, verify) for name in SOURCES
        }
        return cls(spark, frames, folder)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "PatentSources":
        """Sources from DataFrames; tables not given are empty with the declared schema."""
        full = {}
        for name, schema in (SOURCES | FURTHER_SOURCES).items():
            df = frames.get(name)
            if df is None:
                df = spark.createDataFrame([], schema)
            full[name] = df
        return cls(spark, full)

    def __getitem__(self, name: str) -> DataFrame:
        return self._frames[name]

    def names(self) -> list[str]:
        return list(self._frames)

    def selecting(self, name: str, *columns: str) -> "PatentSources":
        """These sources with only the given columns in the named table."""
        return PatentSources(self.spark, {**self._frames, name: self[name].select(*columns)}, self._folder)

    @property
    def applications(self) -> DataFrame:
        return self._frames["applications"]

    @property
    def publications(self) -> DataFrame:
        return self._frames["publications"]

    @property
    def classifications(self) -> DataFrame:
        return self._frames["classifications"]

    @property
    def citations(self) -> DataFrame:
        return self._frames["citations"]

    @property
    def persons(self) -> DataFrame:
        return self._frames["persons"]

    @property
    def person_links(self) -> DataFrame:
        return self._frames["person_links"]

    @property
    def legal_events(self) -> DataFrame:
        return self._frames["legal_events"]

    @property
    def legal_codes(self) -> DataFrame:
        return self._frames["legal_codes"]

    @property
    def litigation(self) -> DataFrame:
        return self._frames["litigation"]

    @property
    def litigation_cases(self) -> DataFrame:
        """Read when first asked for: not every source folder has this table."""
        if "litigation_cases" not in self._frames:
            self._frames["litigation_cases"] = read_source(self.spark, f"{self._folder}/litigation_cases.parquet", "litigation_cases")
        return self._frames["litigation_cases"]

    @property
    def country_continent(self) -> DataFrame:
        return self._frames["country_continent"]
