"""Continuous, exactly-once load of the event log into a deduplicated event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labtrail.session import shared_dir
from labtrail.sources.schemas import SOURCE_SCHEMAS
from labtrail.streaming.source import event_stream

EVENT_KEY = ["wh_event_id", "role_type", "subject_id"]


def start_event_ingest(spark: SparkSession, events_path: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingest stream: keep one copy of each (event, role, subject) row and append it to ``target``.

    Streaming ``dropDuplicates`` without a watermark keeps every key seen in
    the state store, so late rows of any age are accepted and a row is never
    written twice; nothing expires.  The Parquet file sink commits each batch
    through its metadata log together with the checkpoint, which makes the
    load exactly-once across restarts.  For large histories run the state
    store on RocksDB (``spark.sql.streaming.stateStore.providerClass``).
    """
    rows = event_stream(spark, events_path, max_files_per_trigger).dropDuplicates(EVENT_KEY)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_event_table(spark: SparkSession, target: str) -> DataFrame:
    """The committed rows of the event table."""
    return spark.read.schema(SOURCE_SCHEMAS["flat_events"]).parquet(target)


def event_ingest_stream(spark: SparkSession, source_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Load ``source_dir``'s event log through the ingest stream until caught up; return the event table."""
    from labtrail.plans.publishing import source_namespace

    base = root or shared_dir(spark, "labtrail", source_namespace(source_dir), "streams", "event_ingest")
    query = start_event_ingest(spark, f"{source_dir.rstrip('/')}/flat_events.parquet", f"{base}/table",
                               f"{base}/checkpoint", max_files_per_trigger)
    query.awaitTermination()
    return read_event_table(spark, f"{base}/table")
