"""Work lists for lab planners: when samples should be done, and which must be sequenced again."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail import config as C
from labtrail.config import DEFAULT_AS_OF, LOOKBACK_YEARS
from labtrail.functions.lists import distinct_list
from labtrail.functions.medians import lower_medians
from labtrail.functions.text import name_in
from labtrail.functions.times import ntz
from labtrail.operators import events as ev
from labtrail.operators import lineage as ln
from labtrail.plans.events import STAGE_COLUMNS, milestones_frame
from labtrail.sources.files import load_sources

OPEN_STAGES, DONE = STAGE_COLUMNS[:-1], STAGE_COLUMNS[-1]


def usual_waits(milestones: DataFrame) -> DataFrame:
    """``stage`` and ``median``: microseconds from each stage to sequencing QC, over finished subjects.

    Subjects whose QC was completed before the stage say nothing about a wait and don't count.
    """
    waits = F.array(*[
        F.struct(F.lit(s).alias("stage"), F.timestamp_diff("MICROSECOND", F.col(s), F.col(DONE)).alias("wait"))
        for s in OPEN_STAGES
    ])
    return lower_medians(milestones.select(F.inline(waits)).filter(F.col("wait") >= 0), "stage", "wait")


def expected_completions(milestones: DataFrame, as_of: datetime) -> DataFrame:
    """Unfinished subjects with their furthest stage and the time it usually takes from there."""
    reached = F.coalesce(*[F.when(F.col(s).isNotNull(), F.struct(F.lit(s).alias("stage"), F.col(s).alias("at")))
                           for s in reversed(OPEN_STAGES)])
    waiting = (
        milestones.filter(F.col(DONE).isNull())
        .select("subject_id", reached.alias("_r"))
        .select("subject_id", "_r.stage", F.col("_r.at").alias("reached_at"))
    )
    expected = F.timestamp_add("MICROSECOND", F.col("median"), F.col("reached_at"))
    # One median for each stage.
    return waiting.join(F.broadcast(usual_waits(milestones)), "stage", "left").select(
        "subject_id", "stage", "reached_at", expected.alias("expected_at"),
        F.coalesce(expected < ntz(as_of), F.lit(False)).alias("overdue"),
    )


def sample_due_dates(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                     years: int = LOOKBACK_YEARS) -> DataFrame:
    """When each sample in progress should complete sequencing QC, by the median wait of finished ones."""
    # Written once, since the medians read the subjects again and again.
    milestones = milestones_frame(load_sources(spark, source_dir).flat_events, as_of, years).checkpoint()
    return expected_completions(milestones, as_of)


def samples_to_repeat(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                      years: int = LOOKBACK_YEARS) -> DataFrame:
    """Samples that failed sequencing QC and never passed, any new start since, and their stock plates."""
    src = load_sources(spark, source_dir)
    is_failed = F.col("result") == "failed"
    failed = (
        ev.qc_results(src.flat_events, src.event_metadata, as_of, years)
        .groupBy("subject_id", "subject_uuid_bin")
        .agg(
            # One row per event, subject and result.
            F.count(F.when(is_failed, 1)).alias("failures"),
            F.max(F.when(is_failed, F.col("occured_at"))).alias("last_failed"),
            F.count(F.when(F.col("result") == "passed", 1)).alias("_passed"),
        )
        .filter((F.col("failures") > 0) & (F.col("_passed") == 0))
        .drop("_passed")
    )
    starts = src.flat_events.filter(
        name_in("role_type", [C.ROLE_SAMPLE]) & name_in("event_type", [C.LIBRARY_START, C.SEQUENCING_START])
    ).select(F.col("subject_id").alias("_subject"), F.col("occured_at").alias("_start"))
    restarted = (
        failed.join(starts, (F.col("subject_id") == F.col("_subject")) & (F.col("_start") > F.col("last_failed")))
        .groupBy("subject_id")
        .agg(F.min("_start").alias("restarted_at"))
    )
    plates = (
        ev.link_to_samples(failed.select("subject_id", "subject_uuid_bin"), src.samples)
        .join(ln.sample_plates(src.stock_resource), "id_sample_tmp")
        .groupBy("subject_id")
        .agg(distinct_list("labware_human_barcode", C.TRACKING_SEP).alias("stock_plates"))
    )
    return (
        failed.join(restarted, "subject_id", "left")
        .join(plates, "subject_id", "left")
        .select("subject_id", "failures", "last_failed", "restarted_at", "stock_plates")
    )
