"""Operators over the flat event log (one row per event, role and subject).

Every operator here is duplicate-insensitive: the log holds exact repeated
rows, and all results are built from ``min``/``max``/distinct counts or an
explicit ``distinct``, so repeats never change a number.  Aggregations run on
the event grain first and only their (much smaller) results are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail import config as C
from labtrail.functions.text import folded_name, name_in
from labtrail.functions.times import cutoff, day_bound, ntz
from labtrail.functions.uuids import uuid_text_to_bin
from labtrail.sources.schemas import SOURCE_SCHEMAS


def flatten_events(events: DataFrame, event_types: DataFrame, roles: DataFrame, role_types: DataFrame,
                   subjects: DataFrame) -> DataFrame:
    """The flat event log (one row per event, role and subject) from a normalised log.

    ``events(id, wh_event_id, event_uuid_bin, event_type_id, occured_at, recorded_at, lims,
    user_identifier)``, ``subjects(id, subject_type, subject_id, subject_uuid_bin,
    subject_friendly_name)``, ``roles(event_id, role_type_id, subject_id)`` and the
    dictionaries ``event_types(id, key)`` and ``role_types(id, key)``; roles name events and
    subjects by their ``id``.  No join is hinted: Spark broadcasts the dictionaries when
    their size allows it.  An id missing from a table matches nothing, so its rows drop out.
    """
    event = events.join(event_types.select(F.col("id").alias("event_type_id"), F.col("key").alias("event_type")), "event_type_id")
    return (
        roles.select("event_id", "role_type_id", F.col("subject_id").alias("_subject"))
        .join(role_types.select(F.col("id").alias("role_type_id"), F.col("key").alias("role_type")), "role_type_id")
        .join(event.withColumnRenamed("id", "event_id"), "event_id")
        .join(subjects.withColumnRenamed("id", "_subject"), "_subject")
        .select(*SOURCE_SCHEMAS["flat_events"].fieldNames())
    )


def lookback(df: DataFrame, ts: str, as_of: datetime, years: int = C.LOOKBACK_YEARS,
             by_date: bool = False) -> DataFrame:
    """Rows at or after ``as_of`` minus ``years``, with no upper bound.

    With ``by_date`` the row's calendar date (taken as midnight) is compared,
    which drops the whole cutoff day unless the cutoff is exactly midnight.
    Either way the filter is a plain comparison with a literal, so it is
    pushed into the Parquet scan.  NULL times never pass.
    """
    limit = cutoff(as_of, years)
    if by_date:
        limit = day_bound(limit)
    return df.filter(F.col(ts) >= ntz(limit))


def stage_rows(flat: DataFrame, as_of: datetime, role: str = C.ROLE_SAMPLE,
               types: Iterable[str] = tuple(C.SAMPLE_STAGES), years: int = C.LOOKBACK_YEARS) -> DataFrame:
    """In-window rows of one role over a set of event types (names ignore case and trailing spaces).

    Repeated rows are kept; consumers aggregate them away.
    """
    return lookback(flat, "occured_at", as_of, years).filter(
        name_in("role_type", [role]) & name_in("event_type", list(types))
    )


def subject_events(flat: DataFrame, as_of: datetime, role: str = C.ROLE_SAMPLE,
                   types: Iterable[str] = tuple(C.SAMPLE_STAGES), years: int = C.LOOKBACK_YEARS) -> DataFrame:
    """Distinct (event, subject) pairs of one role over a set of event types in the window."""
    return (
        stage_rows(flat, as_of, role, types, years)
        .select("wh_event_id", "subject_id", "event_type", "occured_at", "subject_uuid_bin")
        .distinct()
    )


def active_subjects(flat: DataFrame, as_of: datetime, role: str = C.ROLE_SAMPLE,
                    types: Iterable[str] = tuple(C.SAMPLE_STAGES), years: int = C.LOOKBACK_YEARS) -> DataFrame:
    """Distinct subjects (id and UUID) with a qualifying in-window event."""
    return stage_rows(flat, as_of, role, types, years).select("subject_id", "subject_uuid_bin").distinct()


def milestones(rows: DataFrame, key: str | list[str], stages: Mapping[str, str] = C.SAMPLE_STAGES,
               stage: str = "event_type", ts: str = "occured_at", last: bool = False,
               extra: list | None = None) -> DataFrame:
    """Earliest time per key and stage, one column per stage; NULL when the stage was not reached.

    A single ``groupBy`` with conditional ``min``: the pivot is computed in
    one pass with map-side partial aggregation.  With ``last`` each stage also
    gets a ``<name>_last`` column holding the latest time; ``extra`` adds
    further aggregate columns to the same pass.
    """
    keys = [key] if isinstance(key, str) else list(key)
    s = folded_name(stage)
    aggs = list(extra or [])
    for event_type, out in stages.items():
        hit = s == event_type.lower()
        aggs.append(F.min(F.when(hit, F.col(ts))).alias(out))
        if last:
            aggs.append(F.max(F.when(hit, F.col(ts))).alias(f"{out}_last"))
    return rows.groupBy(*keys).agg(*aggs)


def sample_uuids(samples: DataFrame) -> DataFrame:
    """Warehouse samples with the 16-byte form of their UUID; malformed UUIDs drop out."""
    return (
        samples.select("id_sample_tmp", uuid_text_to_bin("uuid_sample_lims").alias("sample_uuid"))
        .filter(F.col("sample_uuid").isNotNull())
    )


def link_to_samples(rows: DataFrame, samples: DataFrame, uuid_col: str = "subject_uuid_bin") -> DataFrame:
    """Attach ``id_sample_tmp`` to event rows whose subject UUID equals a sample's UUID (inner)."""
    s = sample_uuids(samples)
    return rows.join(s, rows[uuid_col] == s["sample_uuid"]).drop("sample_uuid")


def active_studies(flat: DataFrame, studies: DataFrame, as_of: datetime,
                   years: int = C.LOOKBACK_YEARS) -> DataFrame:
    """Studies named by a study-role subject on an in-window manifest upload (matched by UUID)."""
    # Distinct first: one study's subject can sit on a large share of all rows,
    # and map-side deduplication collapses it before the shuffle.
    uuids = stage_rows(flat, as_of, C.ROLE_STUDY, [C.MANIFEST_UPDATED], years).select(
        F.col("subject_uuid_bin").alias("_uuid")
    ).distinct()
    keyed = studies.withColumn("_uuid", uuid_text_to_bin("uuid_study_lims"))
    return keyed.join(uuids, "_uuid", "left_semi").drop("_uuid")


def first_event_by_name(flat: DataFrame, as_of: datetime, role: str = C.ROLE_LABWARE,
                        event_type: str = C.MANIFEST_CREATED, years: int = C.LOOKBACK_YEARS,
                        name: str = "labware_human_barcode", out: str = "manifest_created") -> DataFrame:
    """Earliest in-window event per subject friendly name (exact text); NULL names are ignored."""
    return (
        stage_rows(flat, as_of, role, [event_type], years)
        .filter(F.col("subject_friendly_name").isNotNull())
        .groupBy(F.col("subject_friendly_name").alias(name))
        .agg(F.min("occured_at").alias(out))
    )


def metadata_values(metadata: DataFrame, key: str) -> DataFrame:
    """Metadata rows of one key (key compared ignoring case) as (event_id, value)."""
    return metadata.filter(F.lower(F.col("key")) == key.lower()).select("event_id", "value")


def order_details(flat: DataFrame, metadata: DataFrame, as_of: datetime,
                  years: int = C.LOOKBACK_YEARS) -> DataFrame:
    """Each in-window order with each of its samples, one project and one library type.

    An order keeps the project subject with the lowest id and the lowest
    non-NULL library type.  Both lookups are reduced to one row per order
    before they are joined, so an order with several values never fans out.
    Columns: wh_event_id, sample_subject_id, sample_uuid_bin, occured_at,
    project_subject_id, project_name, library_type.
    """
    orders = lookback(flat, "occured_at", as_of, years).filter(name_in("event_type", [C.ORDER_MADE]))
    on_order = (
        orders.filter(name_in("role_type", [C.ROLE_SAMPLE]))
        .select(
            "wh_event_id",
            F.col("subject_id").alias("sample_subject_id"),
            F.col("subject_uuid_bin").alias("sample_uuid_bin"),
            "occured_at",
        )
        .distinct()
    )
    project = (
        orders.filter(name_in("role_type", [C.ROLE_PROJECT]))
        .groupBy("wh_event_id")
        .agg(F.min(F.struct("subject_id", "subject_friendly_name")).alias("_p"))
        .select(
            "wh_event_id",
            F.col("_p.subject_id").alias("project_subject_id"),
            F.col("_p.subject_friendly_name").alias("project_name"),
        )
    )
    library = (
        metadata_values(metadata, C.KEY_LIBRARY_TYPE)
        .filter(F.col("value").isNotNull())
        .groupBy(F.col("event_id").alias("wh_event_id"))
        .agg(F.min("value").alias("library_type"))
    )
    return on_order.join(project, "wh_event_id", "left").join(library, "wh_event_id", "left")


def qc_results(flat: DataFrame, metadata: DataFrame, as_of: datetime,
               years: int = C.LOOKBACK_YEARS) -> DataFrame:
    """Sequencing completions per sample subject with every recorded result (lower-cased, trimmed).

    A left join, so completions without a result keep one row with a NULL
    result; a result recorded without a value is none.  Columns: wh_event_id, subject_id, subject_uuid_bin, occured_at, result.
    """
    pairs = (
        stage_rows(flat, as_of, C.ROLE_SAMPLE, [C.SEQUENCING_COMPLETE], years)
        .select("wh_event_id", "subject_id", "subject_uuid_bin", "occured_at")
        .distinct()
    )
    results = (
        metadata_values(metadata, C.KEY_RESULT)
        .filter(F.col("value").isNotNull())
        .select(F.col("event_id").alias("wh_event_id"), F.lower(F.trim("value")).alias("result"))
        .distinct()
    )
    return pairs.join(results, "wh_event_id", "left")


def qc_outcomes(flat: DataFrame, metadata: DataFrame, as_of: datetime,
                years: int = C.LOOKBACK_YEARS) -> DataFrame:
    """Per subject UUID with a sequencing completion: ``passed`` and ``failed``, 1 if any had that result, else NULL."""
    return qc_results(flat, metadata, as_of, years).groupBy("subject_uuid_bin").agg(
        F.max(F.when(F.col("result") == "passed", 1)).alias("passed"),
        F.max(F.when(F.col("result") == "failed", 1)).alias("failed"),
    )


def sample_stages(flat: DataFrame, samples: DataFrame, as_of: datetime, years: int = C.LOOKBACK_YEARS,
                  metadata: DataFrame | None = None) -> DataFrame:
    """Per warehouse sample and ``stage`` (case-folded event type): ``first_time`` and ``last_time``.

    With ``metadata`` the sequencing completion also carries the flags of
    ``qc_outcomes``.  The log is reduced to one row per subject and stage
    before it meets the samples.
    """
    aggs = [F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")]
    subjects = (
        stage_rows(flat, as_of, years=years)
        .groupBy("subject_uuid_bin", folded_name("event_type").alias("stage"))
        .agg(F.min("occured_at").alias("first_time"), F.max("occured_at").alias("last_time"))
    )
    if metadata is not None:
        outcomes = qc_outcomes(flat, metadata, as_of, years).withColumn("stage", F.lit(C.SEQUENCING_COMPLETE))
        subjects = subjects.unionByName(outcomes, allowMissingColumns=True)
        aggs += [F.max("passed").alias("passed"), F.max("failed").alias("failed")]
    return link_to_samples(subjects, samples).groupBy("id_sample_tmp", "stage").agg(*aggs)


def stage_funnel(rows: DataFrame, group: list[str], subject: str, stage: str = "stage", ts: str = "occured_at",
                 last: str | None = None, passed: str | None = None, failed: str | None = None,
                 reduced: bool = False) -> DataFrame:
    """Per group and stage: distinct subjects, first and last time, and subjects per QC outcome.

    Two levels: rows are first reduced to one per (group, stage, subject),
    then counted per (group, stage).  This counts distinct subjects without a
    ``count(DISTINCT)`` expansion and keeps hot groups partial-aggregated.
    ``last`` names the column holding the latest time (``ts`` by default);
    with ``passed``/``failed`` (non-NULL when the subject's completion had that
    result) the passed and failed subject counts are added.  Stages are
    counted independently, so a later stage may exceed an earlier one.
    With ``reduced`` the rows are already one per (group, stage, subject) and
    the first level is skipped.
    """
    if reduced:
        cols = [F.col(ts).alias("_first"), F.col(last or ts).alias("_last")]
        if passed:
            cols += [F.col(passed).isNotNull().cast("int").alias("_passed"),
                     F.col(failed).isNotNull().cast("int").alias("_failed")]
        per_subject = rows.select(*group, stage, subject, *cols)
    else:
        aggs = [F.min(ts).alias("_first"), F.max(last or ts).alias("_last")]
        if passed:
            aggs += [F.max(F.col(passed).isNotNull().cast("int")).alias("_passed"),
                     F.max(F.col(failed).isNotNull().cast("int")).alias("_failed")]
        per_subject = rows.groupBy(*group, stage, subject).agg(*aggs)
    out = [
        F.count(F.lit(1)).alias("samples"),
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
    ]
    if passed:
        out += [F.sum("_passed").cast("long").alias("passed_samples"),
                F.sum("_failed").cast("long").alias("failed_samples")]
    return per_subject.groupBy(*group, stage).agg(*out)


def keep_active_groups(df: DataFrame, signals: list) -> DataFrame:
    """Keep groups (rows of an aggregate) where any of ``signals`` holds; a filter on aggregate columns."""
    keep = None
    for s in signals:
        keep = s if keep is None else (keep | s)
    return df.filter(keep)


__all__ = [
    "active_studies",
    "flatten_events",
    "keep_active_groups",
    "active_subjects",
    "first_event_by_name",
    "link_to_samples",
    "lookback",
    "metadata_values",
    "milestones",
    "order_details",
    "qc_outcomes",
    "qc_results",
    "sample_stages",
    "sample_uuids",
    "stage_funnel",
    "stage_rows",
    "subject_events",
]
