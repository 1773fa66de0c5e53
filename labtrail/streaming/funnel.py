"""Per-plate, per-stage sample counts kept current as events stream in."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labtrail.config import DEFAULT_AS_OF, LOOKBACK_YEARS
from labtrail.operators import events as ev
from labtrail.operators import lineage as ln
from labtrail.session import shared_dir
from labtrail.sinks.keyed import KeyedTable
from labtrail.sinks.parts import PartStore
from labtrail.sources.files import Sources, load_sources
from labtrail.streaming.merge import batch_merger
from labtrail.streaming.source import event_stream

STATE_SCHEMA = T.StructType([
    T.StructField("labware_human_barcode", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("id_sample_tmp", T.LongType()),
    T.StructField("first_time", T.TimestampNTZType()),
    T.StructField("last_time", T.TimestampNTZType()),
    T.StructField("passed", T.IntegerType()),
    T.StructField("failed", T.IntegerType()),
])
STATE_KEYS = ["labware_human_barcode", "stage", "id_sample_tmp"]


def batch_plate_samples(rows: DataFrame, src: Sources, as_of: datetime, years: int = LOOKBACK_YEARS) -> DataFrame:
    """One batch of events reduced to (plate, stage, sample) with times and QC outcome flags.

    The warehouse tables (samples, stock, metadata) are read as static
    tables and joined to the batch (stream-static joins).
    """
    stages = ev.sample_stages(rows, src.samples, as_of, years, src.event_metadata)
    return stages.fillna(0, ["passed", "failed"]).join(ln.sample_plates(src.stock_resource), "id_sample_tmp")


def funnel_from_state(state: DataFrame) -> DataFrame:
    """The plate funnel from the (plate, stage, sample) state table."""
    return state.groupBy("labware_human_barcode", "stage").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("passed").cast("long").alias("passed_samples"),
        F.sum("failed").cast("long").alias("failed_samples"),
    )


def state_table(store: PartStore, name: str = "plate_funnel_state") -> KeyedTable:
    return KeyedTable(store, name, STATE_SCHEMA, STATE_KEYS)


def start_plate_funnel(spark: SparkSession, events_path: str, src: Sources, store: PartStore, checkpoint: str,
                       as_of: datetime = DEFAULT_AS_OF, years: int = LOOKBACK_YEARS,
                       name: str = "plate_funnel_state", max_files_per_trigger: int | None = None):
    """Start the funnel stream; each batch is merged into the (plate, stage, sample) state table."""
    combine = [F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
               F.max("passed").alias("passed"), F.max("failed").alias("failed")]
    run = batch_merger(state_table(store, name), combine, lambda batch: batch_plate_samples(batch, src, as_of, years))
    return (
        event_stream(spark, events_path, max_files_per_trigger)
        .writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def plate_funnel_stream(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                        years: int = LOOKBACK_YEARS, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``source_dir``'s event log into the plate funnel until caught up; return the funnel."""
    from labtrail.plans.publishing import source_namespace

    base = root or shared_dir(spark, "labtrail", source_namespace(source_dir), "streams",
                              f"plate-funnel-{as_of:%Y%m%dT%H%M%S}")
    store = PartStore(spark, f"{base}/tables")
    src = load_sources(spark, source_dir)
    query = start_plate_funnel(spark, f"{source_dir.rstrip('/')}/flat_events.parquet", src, store,
                               f"{base}/checkpoint", as_of, years, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return funnel_from_state(state_table(store).read())
