"""Validated ingest of the source tables: declared schemas, key checks and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labtrail.sinks.snapshots import SnapshotStore
from labtrail.sources.files import Sources
from labtrail.sources.schemas import DEDUPLICATED_SOURCES, SOURCE_KEYS, SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source file whose columns or types differ from the declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(spark: SparkSession, name: str, location: str) -> None:
    """Fail when the columns and types of a file or ``table:`` location are not the declared ones."""
    catalog = location.startswith("table:")
    actual = (spark.table(location.removeprefix("table:")) if catalog else spark.read.parquet(location)).schema
    if _shape(actual) != _shape(SOURCE_SCHEMAS[name]):
        raise SchemaMismatch(f"{name}: found {_shape(actual)}, declared {_shape(SOURCE_SCHEMAS[name])}")


def split_by_key(df: DataFrame, keys: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their ``rule``): a NULL key part or a key held by several rows.

    Key counts come from a partially aggregated ``groupBy`` joined back on
    the key, so a heavily repeated key never gathers its rows in one task.
    """
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else (any_null | F.col(k).isNull())
    counts = df.filter(~any_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    marked = df.join(counts, list(keys), "left").withColumn(
        "rule", F.when(any_null, "null_key").when(F.col("_n").isNotNull(), "repeated_key")
    ).drop("_n")
    clean = marked.filter(F.col("rule").isNull()).drop("rule").select(*df.columns)
    quarantined = marked.filter(F.col("rule").isNotNull()).select(*df.columns, "rule")
    return clean, quarantined


INGEST_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_published", T.LongType()),
    T.StructField("rows_quarantined", T.LongType()),
])


def ingest_sources(spark: SparkSession, src: Sources, store: SnapshotStore) -> DataFrame:
    """Check and publish every source; returns rows read, published and quarantined per source.

    Clean copies are published as ``clean/<source>`` and offending rows, with
    the rule they broke, as ``quarantine/<source>``.  The event log and its
    metadata have no key; exact repeated rows are collapsed to one copy.
    Data locations have neither a key nor a copy rule and pass unchanged.
    """
    results = []
    for name in SOURCE_SCHEMAS:
        check_schema(spark, name, src.path(name))
    for name in SOURCE_SCHEMAS:
        df = src.table(name)
        if name in DEDUPLICATED_SOURCES:
            clean, quarantined = df.distinct(), None
        elif name not in SOURCE_KEYS:
            clean, quarantined = df, None
        else:
            clean, quarantined = split_by_key(df, SOURCE_KEYS[name])
        version, path = store.write_version(f"clean/{name}", clean)
        published = spark.read.parquet(path).count()
        store.publish(f"clean/{name}", version, path, published)
        held = 0
        if quarantined is not None:
            qv, qpath = store.write_version(f"quarantine/{name}", quarantined)
            held = spark.read.parquet(qpath).count()
            store.publish(f"quarantine/{name}", qv, qpath, held)
        results.append((name, df.count(), published, held))
    return spark.createDataFrame(results, INGEST_SCHEMA)
