"""Reading the source tables from the warehouse database over JDBC, in parallel partitions.

Each table is split on a numeric (or time) column into ``num_partitions``
ranges between its minimum and maximum, so executors read disjoint slices
concurrently; rows with a NULL partition column are read by the first
slice.  The result has the same columns and types as the file ingest.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.sources.schemas import SOURCE_SCHEMAS

# Column each table is split on when read in parallel.
PARTITION_COLUMNS: dict[str, str] = {
    "studies": "id_study_tmp",
    "samples": "id_sample_tmp",
    "stock_resource": "id_stock_resource_tmp",
    "qc_result": "id_qc_result_tmp",
    "flat_events": "wh_event_id",
    "event_metadata": "event_id",
    "iseq_runs": "id_run",
    "iseq_run_lane_metrics": "id_run",
    "iseq_run_status": "id_run_status",
    "iseq_flowcell": "id_iseq_flowcell_tmp",
    "iseq_product_metrics": "id_run",
    "irods_locations": "created",
}


def read_jdbc_table(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                    properties: Mapping[str, str]) -> DataFrame:
    """One table read in ``num_partitions`` parallel ranges of ``column``."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds", properties=dict(properties)
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=dict(properties))
    return (
        spark.read.format("jdbc")
        .options(url=url, dbtable=table, partitionColumn=column, lowerBound=str(bounds["lo"]),
                 upperBound=str(bounds["hi"]), numPartitions=str(num_partitions), **dict(properties))
        .load()
    )


def load_jdbc_sources(spark: SparkSession, url: str, properties: Mapping[str, str],
                      tables: Mapping[str, str] | None = None, num_partitions: int = 64) -> dict[str, DataFrame]:
    """All source tables from the database at ``url``, cast to the declared schemas.

    ``tables`` maps a source name to its table name in the database (by
    default the same name).
    """
    names = dict(tables or {n: n for n in SOURCE_SCHEMAS})
    out = {}
    for name, schema in SOURCE_SCHEMAS.items():
        df = read_jdbc_table(spark, url, names.get(name, name), PARTITION_COLUMNS[name], num_partitions, properties)
        out[name] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return out
