"""Warehouse lineage: samples, stock plates, QC results and sequencing attempts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail import config as C
from labtrail.functions.lists import distinct_list, first_row_by
from labtrail.functions.text import loose_in
from labtrail.functions.times import cutoff, ntz


def dilution_stats(qc_result: DataFrame, as_of: datetime, years: int = C.LOOKBACK_YEARS,
                   assay: str = C.DILUTION_ASSAY) -> DataFrame:
    """Per sample with working-dilution results: counts and the in-window first/last time.

    Only the dilution assay counts (case, accents and trailing spaces
    ignored); NULL times are never recent.  Columns: id_sample_tmp,
    dilution_results, recent_results, undated, qc_early, qc_late, last_dilution.
    """
    recent = F.col("recorded_at") >= ntz(cutoff(as_of, years))
    return (
        qc_result.filter(loose_in("assay", [assay]))
        .groupBy("id_sample_tmp")
        .agg(
            F.count(F.lit(1)).alias("dilution_results"),
            F.count(F.when(recent, 1)).alias("recent_results"),
            F.count(F.when(F.col("recorded_at").isNull(), 1)).alias("undated"),
            F.min(F.when(recent, F.col("recorded_at"))).alias("qc_early"),
            F.max(F.when(recent, F.col("recorded_at"))).alias("qc_late"),
            F.max("recorded_at").alias("last_dilution"),
        )
    )


def recent_measurements(samples: DataFrame, qc_result: DataFrame, as_of: datetime,
                        years: int = C.LOOKBACK_YEARS, assay: str = C.DILUTION_ASSAY) -> DataFrame:
    """Every sample with its dilution status: never measured, recent, or stale only."""
    stats = dilution_stats(qc_result, as_of, years, assay)
    out = samples.select("id_sample_tmp").join(stats, "id_sample_tmp", "left")
    dil = F.coalesce("dilution_results", F.lit(0))
    rec = F.coalesce("recent_results", F.lit(0))
    return out.select(
        "id_sample_tmp",
        dil.alias("dilution_results"),
        rec.alias("recent_results"),
        "qc_early",
        "qc_late",
        F.when(dil == 0, "never").when(rec > 0, "recent").otherwise("stale").alias("status"),
    )


def keep_measured_recently(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach dilution times and drop samples whose dilutions are all stale or undated.

    Samples never measured stay, with NULL times.
    """
    j = df.join(stats.select("id_sample_tmp", "dilution_results", "recent_results", "qc_early", "qc_late"),
                "id_sample_tmp", "left")
    return j.filter(F.col("dilution_results").isNull() | (F.col("recent_results") > 0)).drop(
        "dilution_results", "recent_results"
    )


def stock_cohort(samples: DataFrame, stock: DataFrame, studies: DataFrame) -> DataFrame:
    """Each stock row with its sample and submitted study; rows without either drop out."""
    s = samples.select("id_sample_tmp", "id_lims", "id_sample_lims", "uuid_sample_lims")
    st = studies.select(
        "id_study_tmp",
        F.col("name").alias("study_name"),
        "id_study_lims",
        "programme",
        "faculty_sponsor",
        "data_access_group",
    )
    return (
        stock.select("id_stock_resource_tmp", "id_sample_tmp", "id_study_tmp", "labware_human_barcode")
        .join(s, "id_sample_tmp")
        .join(st, "id_study_tmp")
        .select(
            "id_stock_resource_tmp", "id_sample_tmp", "id_lims", "id_sample_lims", "uuid_sample_lims",
            "labware_human_barcode", "id_study_tmp", "study_name", "id_study_lims", "programme",
            "faculty_sponsor", "data_access_group",
        )
    )


def sample_plates(stock: DataFrame) -> DataFrame:
    """Each sample with each of its named stock plates, once."""
    return (
        stock.filter(F.col("labware_human_barcode").isNotNull())
        .select("id_sample_tmp", "labware_human_barcode")
        .distinct()
    )


LINEAGE_COLUMNS = [
    "id_sample_tmp", "id_iseq_flowcell_tmp", "id_iseq_product", "id_run", "instrument_model",
    "pipeline_id_lims", "bait_name", "cost_code", "sequenced_study_name",
]


def sequencing_lineage(samples: DataFrame, flowcell: DataFrame, products: DataFrame,
                       lanes: DataFrame, studies: DataFrame, unsequenced: bool = True) -> DataFrame:
    """Every sequencing attempt of every sample; an unsequenced sample keeps one all-NULL attempt.

    Callers that join the result back with a left join pass ``unsequenced=False``
    and spare that branch.

    Lanes join on the run only, so an attempt repeats once per distinct
    instrument model of its run.  The attempt chain is built from the
    flowcell side and joined to samples with an inner join, which adaptive
    execution can split when one sample (a spike-in control) sits on most
    lanes; unsequenced samples come from an anti join on distinct ids.
    """
    models = lanes.select("id_run", "instrument_model").distinct()
    fc = flowcell.select("id_iseq_flowcell_tmp", "id_sample_tmp", "id_study_tmp", "pipeline_id_lims",
                         "bait_name", "cost_code")
    prod = products.select("id_iseq_product", "id_iseq_flowcell_tmp", "id_run")
    names = studies.select("id_study_tmp", F.col("name").alias("sequenced_study_name"))
    ids = samples.select("id_sample_tmp")
    attempts = (
        fc.join(ids, "id_sample_tmp")
        .join(prod, "id_iseq_flowcell_tmp", "left")
        .join(models, "id_run", "left")
        .join(names, "id_study_tmp", "left")
        .select(*LINEAGE_COLUMNS)
    )
    if not unsequenced:
        return attempts
    idle = ids.join(fc.select("id_sample_tmp"), "id_sample_tmp", "left_anti")
    for c, t in [("id_iseq_flowcell_tmp", "bigint"), ("id_iseq_product", "string"), ("id_run", "bigint"),
                 ("instrument_model", "string"), ("pipeline_id_lims", "string"), ("bait_name", "string"),
                 ("cost_code", "string"), ("sequenced_study_name", "string")]:
        idle = idle.withColumn(c, F.lit(None).cast(t))
    return attempts.unionByName(idle)


ATTEMPT_ORDER = ["id_iseq_flowcell_tmp", "id_run", "id_iseq_product", "instrument_model"]
ATTEMPT_PAYLOAD = ["id_iseq_flowcell_tmp", "id_iseq_product", "id_run", "instrument_model",
                   "pipeline_id_lims", "bait_name", "cost_code", "sequenced_study_name"]


def chosen_attempt(lineage: DataFrame, with_count: bool = True) -> DataFrame:
    """One whole lineage row per sample: lowest by flowcell row, run, product, model; NULLs last."""
    aggs = [first_row_by(ATTEMPT_ORDER, ATTEMPT_PAYLOAD, "_a")]
    if with_count:
        aggs.append(F.count_distinct("id_iseq_flowcell_tmp").alias("attempts"))
    g = lineage.groupBy("id_sample_tmp").agg(*aggs)
    cols = ["id_sample_tmp", *[F.col(f"_a.{c}").alias(c) for c in ATTEMPT_PAYLOAD]]
    if with_count:
        cols.append("attempts")
    return g.select(*cols)


def data_locations(rows: DataFrame, group: str, products: DataFrame, locations: DataFrame,
                   out: str = "irods_root_collections", sep: str = C.TRACKING_SEP) -> DataFrame:
    """Sorted distinct storage roots per group over all products of each row's flowcell row.

    Every group of ``rows`` is returned, with NULL when it has no location.
    """
    prod = products.select("id_iseq_flowcell_tmp", "id_iseq_product")
    loc = locations.select(F.col("id_product").alias("id_iseq_product"), "irods_root_collection")
    return (
        rows.select(group, "id_iseq_flowcell_tmp")
        .join(prod, "id_iseq_flowcell_tmp", "left")
        .join(loc, "id_iseq_product", "left")
        .groupBy(group)
        .agg(distinct_list("irods_root_collection", sep).alias(out))
    )


def attach_stock_plates(rows: DataFrame, samples: DataFrame, stock: DataFrame) -> DataFrame:
    """Repeat each row once per stock row of its sample, with NULL plate when there is none.

    ``rows`` carries ``id_sample_tmp``; the result's ``id_sample_tmp`` is the
    warehouse sample's (NULL when the sample is missing).  No deduplication:
    two stock rows give two rows.
    """
    s = samples.select(F.col("id_sample_tmp").alias("_sid"))
    sr = stock.select(
        F.col("id_sample_tmp").alias("_ssid"),
        "id_stock_resource_tmp",
        F.col("id_study_tmp").alias("submitted_study_tmp"),
        F.col("labware_human_barcode").alias("stock_plate_barcode"),
    )
    j = rows.join(s, rows["id_sample_tmp"] == s["_sid"], "left")
    j = j.join(sr, j["_sid"] == sr["_ssid"], "left")
    return j.drop("id_sample_tmp", "_ssid").withColumnRenamed("_sid", "id_sample_tmp")
