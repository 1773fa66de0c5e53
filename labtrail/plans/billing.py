"""Billing: who pays for each sequencing lane, and checks on the billing inputs.

A lane's cost is split equally over its billable rows (controls removed
first, so the remaining rows absorb their share), summed by study, cost
code, platform, lane, batch, QC outcome and run mode.  Two views exist: by
lane, and split further by library and stock plate, where a product repeats
once per stock row of its sample.  Sums, counts and means here are not
duplicate-insensitive, so nothing is deduplicated.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail import config as C
from labtrail.config import DEFAULT_AS_OF, LOOKBACK_YEARS
from labtrail.functions.lists import distinct_list, first_row_by
from labtrail.functions.times import month_start
from labtrail.functions.xml import xml_well_formed
from labtrail.operators import billing as bl
from labtrail.operators import lineage as ln
from labtrail.operators import runs as rn
from labtrail.sources.files import Sources, load_sources

SEP = C.BILLING_SEP

BILLABLE_COLUMNS = [
    "id_iseq_product", "id_run", "position", "instrument_model", "flowcell_barcode", "qc_seq",
    "id_iseq_flowcell_tmp", "entity_id_lims", "id_flowcell_lims", "cost_code", "pipeline_id_lims",
    "id_sample_tmp", "id_study_tmp", "study_name", "id_study_lims", "q20_yield", "qc_complete_date",
]

LANE_BILLING_COLUMNS = [
    "platform", "project_cost_code", "study_id", "lane_position", "batch_id", "study_name",
    "reagent_kit_barcode", "sbs_cycle_kit", "custom_primer_used", "kit_type", "cycle_number", "qc_outcome",
    "v1_1_5", "xp", "sp", "read1", "read2", "total", "library", "num_samples", "q20yield", "qc_complete_date",
]

LANE_BILLING_BY_PLATE_COLUMNS = [
    "platform", "project_cost_code", "study_id", "lane_position", "batch_id", "study_name",
    "stock_plate_barcode", "reagent_kit_barcode", "sbs_cycle_kit", "custom_primer_used", "kit_type",
    "cycle_number", "qc_complete_date", "qc_outcome", "v1_1_5", "xp", "sp", "read1", "read2", "total",
    "library", "num_samples", "q20yield",
]


def _product_rows(src: Sources, as_of: datetime, years: int) -> DataFrame:
    return bl.completed_product_rows(src.iseq_runs, src.iseq_run_status, src.iseq_product_metrics,
                                     src.iseq_run_lane_metrics, src.iseq_flowcell, src.studies, as_of, years)


def billable_frame(src: Sources, as_of: datetime, years: int = LOOKBACK_YEARS) -> DataFrame:
    return bl.drop_controls(_product_rows(src, as_of, years))


def run_first_qc_complete(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                          years: int = LOOKBACK_YEARS) -> DataFrame:
    """Earliest in-window QC-complete time per sequencing run."""
    return rn.first_status(load_sources(spark, source_dir).iseq_run_status, as_of, years)


def billable_products(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                      years: int = LOOKBACK_YEARS) -> DataFrame:
    """Products of completed runs with lane, flowcell row and study; controls and unnamed studies removed."""
    return billable_frame(load_sources(spark, source_dir), as_of, years).select(*BILLABLE_COLUMNS)


def products_with_stock_plates(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                               years: int = LOOKBACK_YEARS) -> DataFrame:
    """Billable products repeated once per stock row of their sample (NULL plate when none)."""
    src = load_sources(spark, source_dir)
    rows = billable_frame(src, as_of, years).select("id_iseq_product", "id_sample_tmp")
    return ln.attach_stock_plates(rows, src.samples, src.stock_resource).select(
        "id_iseq_product", "id_sample_tmp", "id_stock_resource_tmp", "stock_plate_barcode"
    )


def run_parameters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: cycle kit, custom-primer flag, reagent kit type and cycle number from its XML."""
    return rn.run_parameters(load_sources(spark, source_dir).iseq_runs)


def run_attribute_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lane: reagent kit barcode, QC outcome, consumable version, workflow and mode labels."""
    src = load_sources(spark, source_dir)
    return rn.decode_run_attributes(src.iseq_run_lane_metrics, src.iseq_runs).select(
        "id_run", "position", "platform", "reagent_kit_barcode", "qc_outcome", "v1_1_5", "xp", "sp", "read1",
        "read2",
    )


def share_frame(src: Sources, as_of: datetime, years: int = LOOKBACK_YEARS) -> DataFrame:
    return bl.equal_share(billable_frame(src, as_of, years))


def plate_share_frame(src: Sources, as_of: datetime, years: int = LOOKBACK_YEARS) -> DataFrame:
    """Equal lane shares after each billable row is repeated per stock plate of its sample."""
    return bl.equal_share(ln.attach_stock_plates(billable_frame(src, as_of, years), src.samples, src.stock_resource))


def lane_equal_share(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                     years: int = LOOKBACK_YEARS) -> DataFrame:
    """Each billable row's equal share of its lane id, counting rows across all completed runs."""
    return share_frame(load_sources(spark, source_dir), as_of, years).select(
        "id_iseq_product", "entity_id_lims", "lane_rows", "share"
    )


def lane_share_totals(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                      years: int = LOOKBACK_YEARS) -> DataFrame:
    """Per lane id: rows, runs, and how far the rounded shares fall short of one."""
    s = share_frame(load_sources(spark, source_dir), as_of, years)
    return s.groupBy("entity_id_lims").agg(
        F.max("lane_rows").alias("lane_rows"),
        F.count_distinct("id_run").alias("runs"),
        F.sum("share").cast("double").alias("total"),
        (F.lit(1) - F.sum("share")).cast("double").alias("shortfall"),
    )


def _labelled(src: Sources, rows: DataFrame, sbs_models: Iterable[str] | None) -> DataFrame:
    """Attach lane labels and run parameters (computed once per lane and per run) to billing rows."""
    labels = rn.decode_run_attributes(src.iseq_run_lane_metrics, src.iseq_runs).drop("platform")
    params = rn.run_parameters(src.iseq_runs).drop("xml_ok")
    j = rows.join(labels, ["id_run", "position"], "left").join(params, "id_run", "left")
    j = j.withColumn("platform", F.col("instrument_model"))
    return rn.gate_by_model(j, "sbs_cycle_kit", sbs_models)


def lane_billing_frame(src: Sources, as_of: datetime, years: int = LOOKBACK_YEARS,
                       sbs_models: Iterable[str] | None = C.CYCLE_KIT_MODELS) -> DataFrame:
    rows = _labelled(src, share_frame(src, as_of, years), sbs_models)
    keys = {
        "platform": "platform", "project_cost_code": "cost_code", "study_id": "id_study_lims",
        "lane_position": "position", "batch_id": "id_flowcell_lims", "qc_outcome": "qc_outcome",
        "_workflow": "workflow_type", "sp": "sp",
    }
    chosen = ["study_name", "reagent_kit_barcode", "sbs_cycle_kit", "custom_primer_used", "kit_type",
              "cycle_number", "v1_1_5", "xp", "read1", "read2", "pipeline_id_lims", "qc_complete_date"]
    g = rows.groupBy(*[F.col(v).alias(k) for k, v in keys.items()]).agg(
        first_row_by(["qc_complete_date", "id_run", "id_iseq_product"], chosen, "_c"),
        F.sum("share").cast("double").alias("total"),
        F.count_distinct("id_sample_tmp").alias("num_samples"),
        F.avg("q20_yield").alias("q20yield"),
    )
    picked = {c: F.col(f"_c.{c}").alias(c) for c in chosen}
    picked["library"] = F.col("_c.pipeline_id_lims").alias("library")
    out = []
    for c in LANE_BILLING_COLUMNS:
        out.append(picked[c] if c in picked else F.col(c))
    return g.select(*out)


def lane_billing(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                 years: int = LOOKBACK_YEARS,
                 sbs_models: Iterable[str] | None = C.CYCLE_KIT_MODELS) -> DataFrame:
    """Billing by lane: each completed lane split equally over its non-control rows.

    Only the instrument models in ``sbs_models`` report a cycle kit, by default
    NovaSeq alone; None reports it for every model.
    """
    return lane_billing_frame(load_sources(spark, source_dir), as_of, years, sbs_models)


LANE_BILLING_BY_PLATE_ORDER = ["study_name", "study_id", "project_cost_code", "platform", "qc_outcome", "xp", "sp",
                               "batch_id", "library", "lane_position", "stock_plate_barcode"]


def lane_billing_by_plate_frame(src: Sources, as_of: datetime, years: int = LOOKBACK_YEARS,
                                sbs_models: Iterable[str] | None = None) -> DataFrame:
    rows = _labelled(src, plate_share_frame(src, as_of, years), sbs_models)
    keys = {
        "study_id": "id_study_lims", "project_cost_code": "cost_code", "platform": "platform",
        "qc_outcome": "qc_outcome", "xp": "xp", "sp": "sp", "batch_id": "id_flowcell_lims",
        "library": "pipeline_id_lims", "lane_position": "position", "stock_plate_barcode": "stock_plate_barcode",
    }
    g = rows.groupBy(*[F.col(v).alias(k) for k, v in keys.items()]).agg(
        distinct_list("study_name", SEP).alias("study_name"),
        distinct_list("reagent_kit_barcode", SEP).alias("reagent_kit_barcode"),
        distinct_list("sbs_cycle_kit", SEP).alias("sbs_cycle_kit"),
        distinct_list("custom_primer_used", SEP).alias("custom_primer_used"),
        distinct_list("kit_type", SEP).alias("kit_type"),
        distinct_list("cycle_number", SEP).alias("cycle_number"),
        distinct_list("v1_1_5", SEP).alias("v1_1_5"),
        distinct_list("read1", SEP, numeric=True).alias("read1"),
        distinct_list("read2", SEP, numeric=True).alias("read2"),
        F.min("qc_complete_date").alias("qc_complete_date"),
        F.sum("share").cast("double").alias("total"),
        F.count_distinct("id_sample_tmp").alias("num_samples"),
        F.avg("q20_yield").alias("q20yield"),
    )
    return g.select(*LANE_BILLING_BY_PLATE_COLUMNS)


def lane_billing_by_plate(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                          years: int = LOOKBACK_YEARS, sbs_models: Iterable[str] | None = None) -> DataFrame:
    """Billing split by library and stock plate, in row order; run attributes as sorted distinct lists."""
    rows = lane_billing_by_plate_frame(load_sources(spark, source_dir), as_of, years, sbs_models)
    return rows.orderBy(*[F.col(c).asc_nulls_first() for c in LANE_BILLING_BY_PLATE_ORDER])


def billing_version_difference(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                               years: int = LOOKBACK_YEARS) -> DataFrame:
    """Per study: what each billing view charges, and the difference the stock fan-out makes.

    A union followed by one ``groupBy`` (NULL study ids group together),
    rather than a full outer join on a nullable key.
    """
    src = load_sources(spark, source_dir)
    # Both views only group the shares, so the totals need neither lane labels nor run parameters.
    study = F.col("id_study_lims").alias("study_id")
    a = share_frame(src, as_of, years).select(study, F.col("share").alias("_a"))
    b = plate_share_frame(src, as_of, years).select(study, F.col("share").alias("_b"))
    g = a.unionByName(b, allowMissingColumns=True).groupBy("study_id").agg(
        F.coalesce(F.sum("_a").cast("double"), F.lit(0.0)).alias("total_by_lane"),
        F.coalesce(F.sum("_b").cast("double"), F.lit(0.0)).alias("total_by_plate"),
    )
    return g.withColumn("difference", F.col("total_by_plate") - F.col("total_by_lane"))


def cost_code_monthly_billing(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                              years: int = LOOKBACK_YEARS) -> DataFrame:
    """Lane usage charged to each project cost code per month of QC completion."""
    s = share_frame(load_sources(spark, source_dir), as_of, years)
    return s.groupBy("cost_code", month_start("qc_complete_date").alias("month")).agg(
        F.sum("share").cast("double").alias("lanes"),
        F.count(F.lit(1)).alias("products"),
        F.count_distinct("entity_id_lims").alias("lane_ids"),
    )


def q20_yield_by_platform_month(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                                years: int = LOOKBACK_YEARS) -> DataFrame:
    """Mean and total Q20 yield of billable products per platform and month of QC completion."""
    b = billable_frame(load_sources(spark, source_dir), as_of, years)
    return b.groupBy("instrument_model", month_start("qc_complete_date").alias("month")).agg(
        F.count(F.lit(1)).alias("products"),
        F.avg("q20_yield").alias("mean_q20_yield"),
        F.sum("q20_yield").alias("total_q20_yield"),
    )


def control_lane_load(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                      years: int = LOOKBACK_YEARS) -> DataFrame:
    """Per lane id of completed runs: control rows removed from billing versus billable rows."""
    rows = _product_rows(load_sources(spark, source_dir), as_of, years).filter(
        F.col("entity_id_lims").isNotNull()
    )
    control = F.col("study_name").isNotNull() & bl.is_control("study_name")
    unnamed = F.col("study_name").isNull()
    g = rows.groupBy("entity_id_lims").agg(
        F.count(F.when(control, 1)).alias("control_rows"),
        F.count(F.when(unnamed, 1)).alias("unnamed_rows"),
        F.count(F.when(~control & ~unnamed, 1)).alias("billable_rows"),
        F.count(F.lit(1)).alias("_all"),
    )
    return g.select("entity_id_lims", "control_rows", "unnamed_rows", "billable_rows",
                    (F.col("control_rows") / F.col("_all")).cast("double").alias("control_fraction"))


def irods_location_gaps(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                        years: int = LOOKBACK_YEARS) -> DataFrame:
    """Billable products of completed runs without any recorded data location."""
    src = load_sources(spark, source_dir)
    located = src.irods_locations.select(F.col("id_product").alias("id_iseq_product"))
    return billable_frame(src, as_of, years).join(located, "id_iseq_product", "left_anti").select(
        "id_iseq_product", "id_run", "position", "qc_complete_date"
    )


def repeated_qc_complete_runs(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                              years: int = LOOKBACK_YEARS) -> DataFrame:
    """Runs recorded as QC complete more than once, with the completion date billing uses."""
    from labtrail.functions.times import cutoff, day_bound, ntz

    done = rn.qc_complete_statuses(load_sources(spark, source_dir).iseq_run_status)
    in_window = F.col("date") >= ntz(day_bound(cutoff(as_of, years)))
    return (
        done.groupBy("id_run")
        .agg(
            F.count(F.lit(1)).alias("completions"),
            F.min("date").alias("first_completion"),
            F.max("date").alias("last_completion"),
            F.min(F.when(in_window, F.col("date"))).alias("billed_date"),
        )
        .filter(F.col("completions") > 1)
    )


def run_lane_qc_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: lanes passed, failed, other outcome, or still without a manual QC outcome."""
    lanes = load_sources(spark, source_dir).iseq_run_lane_metrics
    q = F.col("qc_seq")
    return lanes.groupBy("id_run").agg(
        F.min("instrument_model").alias("instrument_model"),
        F.count(F.lit(1)).alias("lanes"),
        F.count(F.when(q == 1, 1)).alias("passed"),
        F.count(F.when(q == 0, 1)).alias("failed"),
        F.count(F.when(q.isNotNull() & (q != 0) & (q != 1), 1)).alias("other"),
        F.count(F.when(q.isNull(), 1)).alias("undecided"),
    )


def malformed_run_xml(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs whose run-parameter XML is present but not one well-formed document."""
    runs = load_sources(spark, source_dir).iseq_runs.filter(F.col("run_parameters_xml").isNotNull())
    return runs.filter(~xml_well_formed("run_parameters_xml")).select(
        "id_run", F.length("run_parameters_xml").cast("long").alias("xml_chars")
    )


def resequenced_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Samples with at least two flowcell rows: rows, distinct runs and lane ids they occupy."""
    src = load_sources(spark, source_dir)
    fc = src.iseq_flowcell.select("id_iseq_flowcell_tmp", "id_sample_tmp", "entity_id_lims")
    per_sample = fc.groupBy("id_sample_tmp").agg(
        F.count(F.lit(1)).alias("flowcell_rows"), F.count_distinct("entity_id_lims").alias("lane_ids")
    ).filter(F.col("flowcell_rows") > 1)
    runs = (
        fc.join(src.iseq_product_metrics.select("id_iseq_flowcell_tmp", "id_run"), "id_iseq_flowcell_tmp")
        .select("id_sample_tmp", "id_run")
        .distinct()
        .groupBy("id_sample_tmp")
        .agg(F.count("id_run").alias("runs"))
    )
    return per_sample.join(runs, "id_sample_tmp", "left").select(
        "id_sample_tmp", "flowcell_rows", F.coalesce("runs", F.lit(0)).alias("runs"), "lane_ids"
    )


def orphan_flowcell_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flowcell rows naming a sample missing from the warehouse, with their product count."""
    src = load_sources(spark, source_dir)
    orphans = src.iseq_flowcell.select(
        "id_iseq_flowcell_tmp", "id_sample_tmp", "id_study_tmp", "entity_id_lims"
    ).join(src.samples.select("id_sample_tmp"), "id_sample_tmp", "left_anti")
    products = src.iseq_product_metrics.groupBy("id_iseq_flowcell_tmp").agg(F.count(F.lit(1)).alias("products"))
    return orphans.join(products, "id_iseq_flowcell_tmp", "left").select(
        "id_iseq_flowcell_tmp", "id_sample_tmp", "id_study_tmp", "entity_id_lims",
        F.coalesce("products", F.lit(0)).alias("products"),
    )


def study_distinct_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sequenced study: sorted distinct cost codes, library types, baits, platforms, read lengths."""
    src = load_sources(spark, source_dir)
    ts = C.TRACKING_SEP
    fc = src.iseq_flowcell.select("id_iseq_flowcell_tmp", "id_study_tmp", "cost_code", "pipeline_id_lims",
                                  "bait_name")
    own = fc.groupBy("id_study_tmp").agg(
        distinct_list("cost_code", ts).alias("cost_codes"),
        distinct_list("pipeline_id_lims", ts).alias("library_types"),
        distinct_list("bait_name", ts).alias("bait_names"),
    )
    products = fc.select("id_iseq_flowcell_tmp", "id_study_tmp").join(
        src.iseq_product_metrics.select("id_iseq_flowcell_tmp", "id_run", "position"), "id_iseq_flowcell_tmp"
    )
    lanes = src.iseq_run_lane_metrics.select("id_run", "position", "instrument_model")
    runs = src.iseq_runs.select("id_run", "rp__read1_number_of_cycles")
    platforms = (
        products.join(lanes, ["id_run", "position"])
        .groupBy("id_study_tmp").agg(distinct_list("instrument_model", ts).alias("platforms"))
    )
    cycles = (
        products.join(runs, "id_run")
        .groupBy("id_study_tmp").agg(distinct_list("rp__read1_number_of_cycles", SEP, numeric=True)
                                     .alias("read1_cycles"))
    )
    return (
        own.join(platforms, "id_study_tmp", "left")
        .join(cycles, "id_study_tmp", "left")
        .select("id_study_tmp", "cost_codes", "library_types", "bait_names", "platforms", "read1_cycles")
    )
