"""The per-plate report over time, from the log of its refreshes and the rows that each of them wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtrail.sources.files import load_sources
from labtrail.sources.schemas import HISTORY_SCHEMAS, PLATE_STAGES

PLATE_COLUMNS = [c for c in HISTORY_SCHEMAS["plate_snapshots"].fieldNames() if c not in ("run_id", "manifest_plate_barcode")]
COUNTED = [*PLATE_STAGES, "sequencing_qc_fail", "sequencing_qc_pass"]


def report_runs(log: DataFrame, report: str) -> DataFrame:
    """Every refresh of ``report``: ``run_id``, ``as_of`` and when its ``end`` was logged (NULL if it failed)."""
    started = F.when((F.col("entry") == "start") & (F.col("report") == report), F.col("as_of"))
    runs = log.groupBy("run_id").agg(
        F.min(started).alias("as_of"), F.max(F.when(F.col("entry") == "end", F.col("logged_at"))).alias("end"))
    return runs.filter(F.col("as_of").isNotNull())


def published_runs(log: DataFrame, report: str) -> DataFrame:
    """Per ``as_of`` the ``run_id`` whose rows readers saw in the end: the finished run that ended last."""
    finished = report_runs(log, report).filter(F.col("end").isNotNull())
    last = finished.groupBy("as_of").agg(F.max(F.struct("end", "run_id")).alias("_last"))
    return last.select("as_of", F.col("_last.run_id").alias("run_id"))


def plate_history(log: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per night and plate that was published; plates without a barcode are left out."""
    return (
        snapshots.filter(F.col("manifest_plate_barcode").isNotNull())
        .distinct()
        .join(published_runs(log, "plate_progress"), "run_id")
        .select("manifest_plate_barcode", "as_of", "run_id", *PLATE_COLUMNS)
    )


def plate_progress_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage counts and times of each plate as published each night; reads the log and starts no refresh."""
    src = load_sources(spark, source_dir)
    return plate_history(src.refresh_log, src.plate_snapshots)


def plate_changes(history: DataFrame) -> DataFrame:
    """What differs between each night and the one before it: plates added, removed or changed.

    Every plate row meets the next night's row of the same plate in one grouping: it is
    sent to its own night and, as the earlier state, to the night after.
    """
    # One row per night, so the window without partitions stays small.
    nights = history.select("as_of").distinct().select(
        "as_of", F.lag("as_of").over(Window.orderBy("as_of")).alias("before"),
        F.lead("as_of").over(Window.orderBy("as_of")).alias("after"))
    state = F.struct(*PLATE_COLUMNS)
    sides = F.array(
        F.struct(F.col("as_of").alias("night"), F.col("before").alias("previous"), state.alias("now"), F.lit(None).cast(_type(history)).alias("then")),
        F.struct(F.col("after").alias("night"), F.col("as_of").alias("previous"), F.lit(None).cast(_type(history)).alias("now"), state.alias("then")),
    )
    pairs = (
        history.join(F.broadcast(nights), "as_of")
        .select("manifest_plate_barcode", F.inline(sides))
        .filter(F.col("night").isNotNull() & F.col("previous").isNotNull())
        .groupBy("night", "previous", "manifest_plate_barcode")
        .agg(F.max("now").alias("now"), F.max("then").alias("then"))
    )
    change = F.when(F.col("then").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")

    def count(side: str, name: str):
        return F.coalesce(F.col(f"{side}.{name}_samples"), F.lit(0))

    return pairs.filter(~F.col("now").eqNullSafe(F.col("then"))).select(
        F.col("night").alias("as_of"),
        "manifest_plate_barcode",
        F.col("previous").alias("previous_as_of"),
        change.alias("change"),
        F.when(F.col("now").isNull(), F.col("then.study_id")).otherwise(F.col("now.study_id")).alias("study_id"),
        *[(count("now", c) - count("then", c)).alias(f"{c}_change") for c in COUNTED],
    )


def _type(history: DataFrame) -> str:
    return history.select(F.struct(*PLATE_COLUMNS).alias("s")).schema["s"].dataType.simpleString()


def plate_progress_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plates that moved on, appeared or dropped out of the published report since the night before."""
    return plate_changes(plate_progress_history(spark, source_dir))
