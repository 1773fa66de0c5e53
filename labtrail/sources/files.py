"""Reading the source tables from files with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from labtrail.sources.schemas import HISTORY_SCHEMAS, SOURCE_SCHEMAS

ALL_SCHEMAS = SOURCE_SCHEMAS | HISTORY_SCHEMAS


class Sources:
    """Lazy access to the source tables under one root folder.

    ``root/<name>.parquet`` is the default location of each table;
    ``locations`` overrides single tables (a file, a folder or a catalog
    table name prefixed with ``table:``).  Tables are read with their declared
    schema, so no schema inference job runs and Catalyst prunes columns and
    pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, root: str, locations: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.locations = dict(locations or {})

    def path(self, name: str) -> str:
        return self.locations.get(name, f"{self.root}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        loc = self.path(name)
        if loc.startswith("table:"):
            return self.spark.table(loc[len("table:"):])
        return self.spark.read.schema(ALL_SCHEMAS[name]).parquet(loc)

    def with_location(self, name: str, location: str) -> "Sources":
        """The same sources with table ``name`` read from ``location`` instead."""
        return Sources(self.spark, self.root, {**self.locations, name: location})

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def load_sources(spark: SparkSession, root: str, locations: Mapping[str, str] | None = None) -> Sources:
    """The source tables under ``root``."""
    return Sources(spark, root, locations)
