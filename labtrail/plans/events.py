"""Queries over the event log alone: windows, milestones, orders, QC results, volumes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail import config as C
from labtrail.config import DEFAULT_AS_OF, LOOKBACK_YEARS
from labtrail.functions.times import days_between, hours_between, month_start
from labtrail.functions.uuids import uuid_bin_to_text
from labtrail.operators import events as ev
from labtrail.sources.files import load_sources

STAGE_COLUMNS = list(C.SAMPLE_STAGES.values())


def event_lookback(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                   years: int = LOOKBACK_YEARS) -> DataFrame:
    """Every event-log row from the last ``years`` before ``as_of``, future-dated rows included."""
    return ev.lookback(load_sources(spark, source_dir).flat_events, "occured_at", as_of, years)


def subject_stage_events(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                         role: str = C.ROLE_SAMPLE, types: tuple[str, ...] = tuple(C.SAMPLE_STAGES),
                         years: int = LOOKBACK_YEARS) -> DataFrame:
    """Distinct event-subject pairs for one role over a set of stage event types in the window."""
    return ev.subject_events(load_sources(spark, source_dir).flat_events, as_of, role, types, years)


def milestones_frame(flat: DataFrame, as_of: datetime, years: int = LOOKBACK_YEARS) -> DataFrame:
    rows = ev.stage_rows(flat, as_of, years=years)
    # A subject has one UUID; as part of the key it lets the log be aggregated by hash, without sorting.
    return ev.milestones(rows, ["subject_id", "subject_uuid_bin"])


def sample_milestones(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                      years: int = LOOKBACK_YEARS) -> DataFrame:
    """Earliest in-window time each sample subject reached each of the seven lab stages."""
    return milestones_frame(load_sources(spark, source_dir).flat_events, as_of, years)


def relevant_samples_frame(flat: DataFrame, as_of: datetime, years: int = LOOKBACK_YEARS) -> DataFrame:
    return (
        ev.stage_rows(flat, as_of, years=years)
        .select("subject_id", uuid_bin_to_text("subject_uuid_bin").alias("uuid"))
        .distinct()
    )


def relevant_samples(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                     years: int = LOOKBACK_YEARS) -> DataFrame:
    """Sample subjects with any in-window lab-stage event, with their UUID as hyphenated text."""
    return relevant_samples_frame(load_sources(spark, source_dir).flat_events, as_of, years)


def active_samples(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                   years: int = LOOKBACK_YEARS) -> DataFrame:
    """Warehouse samples linked by UUID to sample subjects with an in-window stage event."""
    src = load_sources(spark, source_dir)
    subjects = ev.active_subjects(src.flat_events, as_of, years=years)
    return ev.link_to_samples(subjects, src.samples).select("subject_id", "id_sample_tmp").distinct()


def active_studies(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                   years: int = LOOKBACK_YEARS) -> DataFrame:
    """Studies with a sample manifest uploaded in the window, linked by UUID."""
    src = load_sources(spark, source_dir)
    return ev.active_studies(src.flat_events, src.studies, as_of, years).select(
        "id_study_tmp", "uuid_study_lims", "id_study_lims", "name"
    )


def plate_manifest_created(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                           years: int = LOOKBACK_YEARS) -> DataFrame:
    """Earliest in-window manifest creation per plate barcode."""
    return ev.first_event_by_name(load_sources(spark, source_dir).flat_events, as_of, years=years)


def order_details(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                  years: int = LOOKBACK_YEARS) -> DataFrame:
    """Each in-window order and sample on it, with the order's single project and library type."""
    src = load_sources(spark, source_dir)
    return ev.order_details(src.flat_events, src.event_metadata, as_of, years).select(
        "wh_event_id", "sample_subject_id", "occured_at", "project_subject_id", "project_name", "library_type"
    )


def orders_with_conflicts(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                          years: int = LOOKBACK_YEARS) -> DataFrame:
    """In-window orders with several projects or library types, and the one the reports keep."""
    src = load_sources(spark, source_dir)
    orders = ev.lookback(src.flat_events, "occured_at", as_of, years).filter(
        ev.name_in("event_type", [C.ORDER_MADE])
    )
    ids = orders.select("wh_event_id").distinct()
    projects = (
        orders.filter(ev.name_in("role_type", [C.ROLE_PROJECT]))
        .groupBy("wh_event_id")
        .agg(F.count_distinct("subject_id").alias("projects"), F.min("subject_id").alias("kept_project_subject_id"))
    )
    types = (
        ev.metadata_values(src.event_metadata, C.KEY_LIBRARY_TYPE)
        .filter(F.col("value").isNotNull())
        .groupBy(F.col("event_id").alias("wh_event_id"))
        .agg(F.count_distinct("value").alias("library_types"), F.min("value").alias("kept_library_type"))
    )
    j = ids.join(projects, "wh_event_id", "left").join(types, "wh_event_id", "left")
    p = F.coalesce("projects", F.lit(0))
    t = F.coalesce("library_types", F.lit(0))
    return j.filter((p > 1) | (t > 1)).select(
        "wh_event_id", p.alias("projects"), t.alias("library_types"), "kept_project_subject_id", "kept_library_type"
    )


def sequencing_qc_results(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                          years: int = LOOKBACK_YEARS) -> DataFrame:
    """In-window sequencing completions per sample subject with every recorded QC result."""
    src = load_sources(spark, source_dir)
    return ev.qc_results(src.flat_events, src.event_metadata, as_of, years).select(
        "wh_event_id", "subject_id", "occured_at", "result"
    )


def qc_fail_then_pass_samples(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                              years: int = LOOKBACK_YEARS) -> DataFrame:
    """Sample subjects whose sequencing QC both failed and passed in the window."""
    src = load_sources(spark, source_dir)
    # qc_results holds one row per (event, subject, result), so counting rows
    # counts distinct events without a distinct-aggregate expansion.
    r = ev.qc_results(src.flat_events, src.event_metadata, as_of, years)
    failed, passed = F.col("result") == "failed", F.col("result") == "passed"
    g = r.groupBy("subject_id").agg(
        F.count(F.when(failed, 1)).alias("failed_events"),
        F.count(F.when(passed, 1)).alias("passed_events"),
        F.min(F.when(failed, F.col("occured_at"))).alias("first_failed"),
        F.max(F.when(passed, F.col("occured_at"))).alias("last_passed"),
    )
    return g.filter((F.col("failed_events") > 0) & (F.col("passed_events") > 0))


def stage_turnaround_frame(milestones: DataFrame, *keep: str) -> DataFrame:
    m = milestones
    return m.select(
        "subject_id",
        *keep,
        days_between("manifest_uploaded", "labware_received").alias("upload_to_receipt"),
        days_between("labware_received", "library_start").alias("receipt_to_library_start"),
        days_between("library_start", "library_complete").alias("library_start_to_complete"),
        days_between("library_complete", "sequencing_run_start").alias("library_complete_to_run_start"),
        days_between("sequencing_run_start", "sequencing_qc_complete").alias("run_start_to_qc"),
        days_between("labware_received", "sequencing_qc_complete").alias("receipt_to_qc"),
    )


def stage_turnaround(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                     years: int = LOOKBACK_YEARS) -> DataFrame:
    """Per sample subject, days between consecutive lab stages (first in-window times)."""
    return stage_turnaround_frame(sample_milestones(spark, source_dir, as_of, years))


def stage_backlog(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                  years: int = LOOKBACK_YEARS) -> DataFrame:
    """Sample subjects by the furthest lab stage reached in the window, with that stage's oldest time."""
    m = sample_milestones(spark, source_dir, as_of, years)
    furthest = None
    reached = None
    for name in STAGE_COLUMNS:
        hit = F.col(name).isNotNull()
        furthest = F.when(hit, F.lit(name)) if furthest is None else F.when(hit, F.lit(name)).otherwise(furthest)
        reached = F.when(hit, F.col(name)) if reached is None else F.when(hit, F.col(name)).otherwise(reached)
    return (
        m.select(furthest.alias("stage"), reached.alias("_t"))
        .filter(F.col("stage").isNotNull())
        .groupBy("stage")
        .agg(F.count(F.lit(1)).alias("subjects"), F.min("_t").alias("oldest"))
    )


def event_type_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily volume of the whole event log per event type: events, subjects and distinct rows."""
    fe = load_sources(spark, source_dir).flat_events
    return fe.groupBy("event_type", F.to_date("occured_at").alias("day")).agg(
        F.count_distinct("wh_event_id").alias("events"),
        F.count_distinct("subject_id").alias("subjects"),
        F.count_distinct("wh_event_id", "role_type", "subject_id").alias("rows"),
    )


def late_arriving_events(spark: SparkSession, source_dir: str, min_delay_hours: float = 24.0) -> DataFrame:
    """Events first loaded more than ``min_delay_hours`` after they occurred."""
    fe = load_sources(spark, source_dir).flat_events
    g = fe.groupBy("wh_event_id").agg(
        F.min(F.struct("recorded_at", "occured_at", "event_type")).alias("_e")
    )
    out = g.select(
        "wh_event_id",
        F.col("_e.event_type").alias("event_type"),
        F.col("_e.occured_at").alias("occured_at"),
        F.col("_e.recorded_at").alias("recorded_at"),
        hours_between("_e.occured_at", "_e.recorded_at").alias("delay_hours"),
    )
    return out.filter(F.col("delay_hours") > F.lit(min_delay_hours))


def flat_event_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event-log rows loaded more than once, with their number of identical copies."""
    fe = load_sources(spark, source_dir).flat_events
    return (
        fe.groupBy(*fe.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select("wh_event_id", "role_type", "subject_id", "event_type", "occured_at", "copies")
    )


def approx_distinct_samples_by_type_month(spark: SparkSession, source_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct sample subjects per event type and month over the whole log.

    Uses mergeable HLL sketches (about 0.8% relative error at the default
    size, and exact for small counts, where the sketch still lists its
    values), so dashboards can combine months without rescanning the log.
    """
    fe = load_sources(spark, source_dir).flat_events.filter(ev.name_in("role_type", [C.ROLE_SAMPLE]))
    months = fe.groupBy("event_type", month_start("occured_at").alias("month"))
    # One aggregate of both would build a sketch for every event.
    samples = months.agg(F.hll_sketch_estimate(F.hll_sketch_agg("subject_id", lg_config_k)).alias("distinct_samples"))
    volumes = months.agg(F.count_distinct("wh_event_id").alias("events"))
    return samples.unionByName(volumes, allowMissingColumns=True).groupBy("event_type", "month").agg(
        F.max("distinct_samples").alias("distinct_samples"), F.max("events").alias("events")
    )


def unmatched_sample_subjects(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                              years: int = LOOKBACK_YEARS) -> DataFrame:
    """Active sample subjects whose UUID matches no warehouse sample."""
    src = load_sources(spark, source_dir)
    subjects = ev.stage_rows(src.flat_events, as_of, years=years).groupBy("subject_id", "subject_uuid_bin").agg(
        F.min("subject_friendly_name").alias("subject_friendly_name"),
        F.count_distinct("wh_event_id").alias("events"),
        F.max("occured_at").alias("last_seen"),
    )
    known = ev.sample_uuids(src.samples).select(F.col("sample_uuid").alias("subject_uuid_bin"))
    return subjects.join(known, "subject_uuid_bin", "left_anti").drop("subject_uuid_bin")
