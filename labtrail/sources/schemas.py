"""Declared schemas of the twelve source tables and their keys."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _I, _TS, _B, _D = (
    T.LongType(),
    T.StringType(),
    T.IntegerType(),
    T.TimestampNTZType(),
    T.BinaryType(),
    T.DoubleType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "studies": _schema(
        ("id_study_tmp", _L), ("id_lims", _S), ("uuid_study_lims", _S), ("id_study_lims", _S),
        ("name", _S), ("programme", _S), ("faculty_sponsor", _S), ("data_access_group", _S),
        ("cost_codes", T.ArrayType(_S, True)), ("created", _TS), ("last_updated", _TS),
    ),
    "samples": _schema(
        ("id_sample_tmp", _L), ("id_lims", _S), ("id_sample_lims", _S), ("uuid_sample_lims", _S),
        ("lab_sample_id", _S), ("name", _S), ("supplier_name", _S), ("created", _TS), ("last_updated", _TS),
    ),
    "stock_resource": _schema(
        ("id_stock_resource_tmp", _L), ("id_sample_tmp", _L), ("id_study_tmp", _L),
        ("labware_human_barcode", _S), ("labware_coordinate", _S), ("labware_type", _S),
        ("created", _TS), ("last_updated", _TS),
    ),
    "qc_result": _schema(
        ("id_qc_result_tmp", _L), ("id_sample_tmp", _L), ("assay", _S), ("value", _S),
        ("units", _S), ("qc_type", _S), ("recorded_at", _TS),
    ),
    "flat_events": _schema(
        ("wh_event_id", _L), ("event_uuid_bin", _B), ("event_type", _S), ("occured_at", _TS),
        ("recorded_at", _TS), ("lims", _S), ("user_identifier", _S), ("role_type", _S),
        ("subject_type", _S), ("subject_id", _L), ("subject_uuid_bin", _B), ("subject_friendly_name", _S),
    ),
    "event_metadata": _schema(("event_id", _L), ("key", _S), ("value", _S)),
    "iseq_runs": _schema(
        ("id_run", _L), ("rp__sbs_consumable_version", _S), ("rp__workflow_type", _S),
        ("rp__flow_cell_mode", _S), ("rp__read1_number_of_cycles", _I), ("rp__read2_number_of_cycles", _I),
        ("run_parameters_xml", _S),
    ),
    "iseq_run_lane_metrics": _schema(
        ("id_run", _L), ("position", _I), ("instrument_model", _S), ("flowcell_barcode", _S),
        ("qc_seq", _I), ("cycles", _I), ("run_complete", _TS), ("tags_decode_percent", _D),
    ),
    "iseq_run_status": _schema(
        ("id_run_status", _L), ("id_run", _L), ("date", _TS), ("description", _S), ("iscurrent", _I),
    ),
    "iseq_flowcell": _schema(
        ("id_iseq_flowcell_tmp", _L), ("id_sample_tmp", _L), ("id_study_tmp", _L), ("entity_id_lims", _S),
        ("id_flowcell_lims", _S), ("position", _I), ("tag_index", _I), ("entity_type", _S),
        ("cost_code", _S), ("pipeline_id_lims", _S), ("bait_name", _S), ("id_lims", _S),
    ),
    "iseq_product_metrics": _schema(
        ("id_iseq_product", _S), ("id_iseq_flowcell_tmp", _L), ("id_run", _L), ("position", _I),
        ("tag_index", _I), ("q20_yield_kb_forward_read", _L), ("q20_yield_kb_reverse_read", _L),
        ("num_reads", _L), ("qc", _I),
    ),
    "irods_locations": _schema(
        ("id_product", _S), ("irods_root_collection", _S), ("irods_data_relative_path", _S),
        ("pipeline_name", _S), ("created", _TS),
    ),
}

# What the nightly refreshes have logged and written so far; not part of the warehouse or the event log.
PLATE_STAGES = ("order_made", "working_dilution", "library_start", "library_complete", "sequencing_run_start")
HISTORY_SCHEMAS: dict[str, T.StructType] = {
    "refresh_log": _schema(("run_id", _L), ("report", _S), ("as_of", _TS), ("entry", _S), ("logged_at", _TS)),
    "plate_snapshots": _schema(
        ("run_id", _L), ("manifest_plate_barcode", _S), ("study_id", _S), ("manifest_created", _TS),
        ("manifest_uploaded", _TS), ("labware_received", _TS),
        *[(f"{stage}_{part}", kind) for stage in PLATE_STAGES for part, kind in (("samples", _L), ("first", _TS), ("last", _TS))],
        ("sequencing_qc_fail_samples", _L), ("sequencing_qc_pass_samples", _L),
        ("sequencing_qc_complete_first", _TS), ("sequencing_qc_complete_last", _TS),
    ),
}

# Key columns of each source; the event log and metadata have none, only exact repeats.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "studies": ("id_study_tmp",),
    "samples": ("id_sample_tmp",),
    "stock_resource": ("id_stock_resource_tmp",),
    "qc_result": ("id_qc_result_tmp",),
    "iseq_runs": ("id_run",),
    "iseq_run_lane_metrics": ("id_run", "position"),
    "iseq_run_status": ("id_run_status",),
    "iseq_flowcell": ("id_iseq_flowcell_tmp",),
    "iseq_product_metrics": ("id_iseq_product",),
}

# Sources where exact repeated rows are collapsed to one copy on ingest.
DEDUPLICATED_SOURCES = ("flat_events", "event_metadata")
