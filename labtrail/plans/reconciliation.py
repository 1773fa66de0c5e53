"""Where two records of the same work disagree: events against runs, and runs against bills."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail import config as C
from labtrail.config import DEFAULT_AS_OF, LOOKBACK_YEARS
from labtrail.functions.text import name_in
from labtrail.operators import events as ev
from labtrail.operators.billing import is_control
from labtrail.operators.runs import first_status
from labtrail.sources.files import load_sources


def sequencing_record_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Samples that only the event log or only the run records show as sequenced, over all time.

    Both sides are reduced to one time per sample, put under each other and
    aggregated once.  Lanes of control studies are no sign of a sequenced sample.
    """
    src = load_sources(spark, source_dir)
    seen = (
        src.flat_events.filter(name_in("role_type", [C.ROLE_SAMPLE]) & name_in("event_type", [C.SEQUENCING_COMPLETE]))
        .groupBy("subject_uuid_bin")
        .agg(F.min("occured_at").alias("event_time"))
    )
    by_event = ev.link_to_samples(seen, src.samples).select("id_sample_tmp", "event_time")

    done = (
        src.iseq_run_status.filter(name_in("description", [C.QC_COMPLETE]))
        .groupBy("id_run")
        .agg(F.min("date").alias("run_time"))
    )
    controls = src.studies.filter(is_control("name")).select("id_study_tmp")
    by_run = (
        src.iseq_flowcell.select("id_iseq_flowcell_tmp", "id_sample_tmp", "id_study_tmp")
        .join(controls, "id_study_tmp", "left_anti")
        .join(src.iseq_product_metrics.select("id_iseq_flowcell_tmp", "id_run"), "id_iseq_flowcell_tmp")
        .join(done, "id_run")
        .groupBy("id_sample_tmp")
        .agg(F.min("run_time").alias("run_time"))
        .join(src.samples.select("id_sample_tmp"), "id_sample_tmp", "left_semi")
    )
    times = by_event.unionByName(by_run, allowMissingColumns=True).groupBy("id_sample_tmp").agg(
        F.min("event_time").alias("event_time"), F.min("run_time").alias("run_time"))
    conflict = F.when(F.col("run_time").isNull(), "no run").when(F.col("event_time").isNull(), "no event")
    return times.select("id_sample_tmp", conflict.alias("conflict"), "event_time", "run_time").filter(
        F.col("conflict").isNotNull())


def unbilled_products(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                      years: int = LOOKBACK_YEARS) -> DataFrame:
    """Products of completed runs that no bill charges, and the first reason why; controls are left out."""
    src = load_sources(spark, source_dir)
    flowcell = src.iseq_flowcell.select("id_iseq_flowcell_tmp", "id_study_tmp", "cost_code", "entity_id_lims",
                                        F.lit(True).alias("_flowcell"))
    rows = (
        src.iseq_product_metrics.select("id_iseq_product", "id_iseq_flowcell_tmp", "id_run", "position")
        .join(first_status(src.iseq_run_status, as_of, years), "id_run")
        .join(src.iseq_runs.select("id_run", F.lit(True).alias("_run")), "id_run", "left")
        .join(src.iseq_run_lane_metrics.select("id_run", "position", F.lit(True).alias("_lane")), ["id_run", "position"], "left")
        .join(flowcell, "id_iseq_flowcell_tmp", "left")
        .join(src.studies.select("id_study_tmp", F.col("name").alias("study_name"), F.lit(True).alias("_study")),
              "id_study_tmp", "left")
    )
    reason = (
        F.when(F.col("_run").isNull(), "no run")
        .when(F.col("_lane").isNull(), "no lane")
        .when(F.col("_flowcell").isNull(), "no flowcell row")
        .when(F.col("_study").isNull(), "no study")
        .when(F.col("study_name").isNull(), "unnamed study")
        .when(F.col("entity_id_lims").isNull(), "no lane id")
    )
    return (
        rows.filter(~F.coalesce(is_control("study_name"), F.lit(False)))
        .select("id_iseq_product", "id_run", "position", "qc_complete_date", "id_study_tmp", "cost_code", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
