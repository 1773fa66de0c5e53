"""Sequencing runs: completion dates, run-parameter XML and billing labels."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail import config as C
from labtrail.functions.text import loose_in
from labtrail.operators.events import lookback
from labtrail.functions.xml import xml_text, xml_well_formed


def qc_complete_statuses(status: DataFrame, description: str = C.QC_COMPLETE) -> DataFrame:
    """Status rows that mark a run as QC complete (case, accents and trailing spaces ignored)."""
    return status.filter(loose_in("description", [description]))


def first_status(status: DataFrame, as_of: datetime, years: int = C.LOOKBACK_YEARS,
                 description: str = C.QC_COMPLETE) -> DataFrame:
    """Earliest in-window completion per run; runs without one drop out.

    The window compares the status's calendar date, so the cutoff day itself
    is excluded unless the cutoff is midnight.  "First" means first in the
    window: a run completed before the window and again inside it is dated
    by the later completion.
    """
    done = lookback(qc_complete_statuses(status, description), "date", as_of, years, by_date=True)
    return done.groupBy("id_run").agg(F.min("date").alias("qc_complete_date"))


def run_parameters(runs: DataFrame) -> DataFrame:
    """Per run: cycle kit, custom-primer flag, reagent kit type and cycle number from its XML.

    Malformed or missing XML gives NULL kit columns, 'No' for the primer
    flag and ``xml_ok`` false; such documents never reach ``xpath``.
    Multiple matches are joined with one space and a missing element gives
    the empty string.
    """
    doc = xml_text("run_parameters_xml")
    ok = F.coalesce(xml_well_formed("run_parameters_xml"), F.lit(False))
    staged = runs.select("id_run", doc.alias("_doc"), ok.alias("xml_ok"))

    def texts(path: str):
        return F.when(F.col("xml_ok"), F.array_join(F.xpath(F.col("_doc"), F.lit(path)), " "))

    staged = staged.select(
        "id_run",
        "xml_ok",
        texts("//SbsCycleKit/text()").alias("sbs_cycle_kit"),
        texts("//RecipeVersion/text()").alias("_recipe"),
        texts('//ConsumableInfo[Type="Reagent"]/Name/text()').alias("_reagent"),
    )
    return staged.select(
        "id_run",
        "xml_ok",
        "sbs_cycle_kit",
        F.when(F.lower(F.col("_recipe")).contains("_customprimer_"), "Yes").otherwise("No").alias(
            "custom_primer_used"
        ),
        F.substring_index("_reagent", " ", 1).alias("kit_type"),
        F.substring_index("_reagent", " ", -1).alias("cycle_number"),
    )


def decode_run_attributes(lanes: DataFrame, runs: DataFrame) -> DataFrame:
    """Per lane: the billing labels of its lane and run attributes (run columns NULL if the run is missing).

    Model and value tests ignore case.  Also keeps the raw workflow type as
    ``workflow_type`` for grouping on the unlabelled value.
    """
    r = runs.select(
        "id_run", "rp__sbs_consumable_version", "rp__workflow_type", "rp__flow_cell_mode",
        "rp__read1_number_of_cycles", "rp__read2_number_of_cycles",
    )
    j = lanes.select("id_run", "position", "instrument_model", "flowcell_barcode", "qc_seq").join(
        r, "id_run", "left"
    )
    model = F.lower(F.col("instrument_model"))
    version = F.col("rp__sbs_consumable_version")
    workflow = F.col("rp__workflow_type")
    return j.select(
        "id_run",
        "position",
        F.col("instrument_model").alias("platform"),
        F.when(
            model == "miseq",
            F.substring_index(F.substring_index("flowcell_barcode", "-", 2), "-", -1),
        ).alias("reagent_kit_barcode"),
        F.when(F.col("qc_seq") == 1, "passed")
        .when(F.col("qc_seq") == 0, "failed")
        .otherwise(F.col("qc_seq").cast("string"))
        .alias("qc_outcome"),
        F.when(F.lower(version) == "1", "v1").when(F.lower(version) == "3", "v1.5").otherwise(version).alias(
            "v1_1_5"
        ),
        F.when(F.lower(workflow) == "novaseqxp", "XP")
        .when(F.lower(workflow) == "novaseqstandard", "No XP")
        .otherwise(workflow)
        .alias("xp"),
        workflow.alias("workflow_type"),
        F.col("rp__flow_cell_mode").alias("sp"),
        F.col("rp__read1_number_of_cycles").alias("read1"),
        F.col("rp__read2_number_of_cycles").alias("read2"),
    )


def gate_by_model(df: DataFrame, column: str, models: Iterable[str] | None) -> DataFrame:
    """Blank ``column`` on rows whose platform is not one of ``models`` (None keeps every model)."""
    if models is None:
        return df
    allowed = [m.lower() for m in models]
    return df.withColumn(column, F.when(F.lower(F.col("platform")).isin(allowed), F.col(column)))
