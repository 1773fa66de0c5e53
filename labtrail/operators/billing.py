"""Billing rows: products of completed runs and their equal lane shares."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail import config as C
from labtrail.functions.text import loose_in
from labtrail.operators.runs import first_status


def completed_product_rows(runs: DataFrame, status: DataFrame, products: DataFrame, lanes: DataFrame,
                           flowcell: DataFrame, studies: DataFrame, as_of: datetime,
                           years: int = C.LOOKBACK_YEARS) -> DataFrame:
    """Products of completed runs with their lane, flowcell row and sequenced study (inner joins).

    Completed runs are few and are reduced to one row per run before the
    product join; adaptive execution broadcasts them (and the lanes and
    studies) when their runtime size is under the broadcast threshold and
    shuffles otherwise.
    """
    completed = first_status(status, as_of, years).join(runs.select("id_run"), "id_run", "left_semi")
    prod = products.select(
        "id_iseq_product", "id_iseq_flowcell_tmp", "id_run", "position",
        (F.col("q20_yield_kb_forward_read") + F.col("q20_yield_kb_reverse_read")).alias("q20_yield"),
    )
    lane = lanes.select("id_run", "position", "instrument_model", "flowcell_barcode", "qc_seq")
    fc = flowcell.select(
        "id_iseq_flowcell_tmp", "entity_id_lims", "id_flowcell_lims", "cost_code", "pipeline_id_lims",
        "id_sample_tmp", "id_study_tmp",
    )
    st = studies.select("id_study_tmp", F.col("name").alias("study_name"), "id_study_lims")
    return (
        prod.join(completed, "id_run")
        .join(lane, ["id_run", "position"])
        .join(fc, "id_iseq_flowcell_tmp")
        .join(st, "id_study_tmp")
        .select(
            "id_iseq_product", "id_run", "position", "instrument_model", "flowcell_barcode", "qc_seq",
            "id_iseq_flowcell_tmp", "entity_id_lims", "id_flowcell_lims", "cost_code", "pipeline_id_lims",
            "id_sample_tmp", "id_study_tmp", "study_name", "id_study_lims", "q20_yield", "qc_complete_date",
        )
    )


def is_control(study_name: str = "study_name", controls: Iterable[str] = C.CONTROL_STUDIES) -> F.Column:
    return loose_in(study_name, list(controls))


def drop_controls(rows: DataFrame, controls: Iterable[str] = C.CONTROL_STUDIES) -> DataFrame:
    """Remove rows of control studies and of studies without a name."""
    return rows.filter(F.col("study_name").isNotNull() & ~is_control("study_name", controls))


def share_of(rows: str) -> F.Column:
    """1 / ``rows``, rounded half-up to ten decimals: computed with 21 and cast to ``decimal(11,10)``."""
    return (F.lit(1).cast("decimal(1,0)") / F.col(rows).cast("decimal(20,0)")).cast("decimal(11,10)")


def equal_share(rows: DataFrame, unit: str = "entity_id_lims") -> DataFrame:
    """Give each row 1/N of its unit, N being the unit's row count; rows with a NULL unit drop out.

    N is computed by a partially aggregated ``groupBy`` and joined back (one
    row per unit, so the join is cheap and can be broadcast), rather than by
    a window that would sort every unit's rows inside one task.
    """
    kept = rows.filter(F.col(unit).isNotNull())
    counts = kept.groupBy(unit).agg(F.count(F.lit(1)).alias("lane_rows"))
    return kept.join(counts, unit).withColumn("share", share_of("lane_rows"))
