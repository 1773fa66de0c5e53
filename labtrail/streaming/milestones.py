"""Each sample subject's first time per lab stage, kept current as events stream in."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labtrail import config as C
from labtrail.config import DEFAULT_AS_OF, LOOKBACK_YEARS
from labtrail.operators import events as ev
from labtrail.session import shared_dir
from labtrail.sinks.keyed import KeyedTable
from labtrail.sinks.parts import PartStore
from labtrail.streaming.merge import batch_merger
from labtrail.streaming.source import event_stream

STAGE_COLUMNS = list(C.SAMPLE_STAGES.values())
MILESTONE_SCHEMA = T.StructType(
    [T.StructField("subject_id", T.LongType()), T.StructField("subject_uuid_bin", T.BinaryType())]
    + [T.StructField(c, T.TimestampNTZType()) for c in STAGE_COLUMNS]
)


def batch_milestones(rows: DataFrame, as_of: datetime, years: int = LOOKBACK_YEARS) -> DataFrame:
    """Milestones of one batch of event rows."""
    stage = ev.stage_rows(rows, as_of, years=years)
    return ev.milestones(stage, "subject_id", extra=[F.min("subject_uuid_bin").alias("subject_uuid_bin")])


def milestone_table(store: PartStore, name: str = "sample_milestones") -> KeyedTable:
    return KeyedTable(store, name, MILESTONE_SCHEMA, ["subject_id"])


def start_milestones(spark: SparkSession, events_path: str, store: PartStore, checkpoint: str,
                     as_of: datetime = DEFAULT_AS_OF, years: int = LOOKBACK_YEARS,
                     name: str = "sample_milestones", max_files_per_trigger: int | None = None):
    """Start the milestone stream; each batch is min-merged into the keyed table ``name``.

    No watermark: a late event with an earlier time replaces the time shown,
    and a time never moves later, because the merge keeps the minimum.
    """
    combine = [F.min("subject_uuid_bin").alias("subject_uuid_bin")] + [F.min(c).alias(c) for c in STAGE_COLUMNS]
    run = batch_merger(milestone_table(store, name), combine, lambda batch: batch_milestones(batch, as_of, years))
    return (
        event_stream(spark, events_path, max_files_per_trigger)
        .writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def sample_milestones_stream(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                             years: int = LOOKBACK_YEARS, root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``source_dir``'s event log into the milestone table until caught up; return the table."""
    from labtrail.plans.publishing import source_namespace

    base = root or shared_dir(spark, "labtrail", source_namespace(source_dir), "streams",
                              f"milestones-{as_of:%Y%m%dT%H%M%S}")
    store = PartStore(spark, f"{base}/tables")
    query = start_milestones(spark, f"{source_dir.rstrip('/')}/flat_events.parquet", store, f"{base}/checkpoint",
                             as_of, years, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return milestone_table(store).read()
