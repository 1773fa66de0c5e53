"""Hand-computed billing cases: one lane split over its non-control rows, by lane and by stock plate."""

import pytest
from pyspark.sql import functions as F

from labtrail.config import DEFAULT_AS_OF
from labtrail.plans import billing
from labtrail.sources.files import load_sources
from tables import data_dir, ts, write_tables

# Made-up run parameter documents for the tests.
XML = (
    "<Run><SbsCycleKit>300</SbsCycleKit><RecipeVersion>r2_CustomPrimer_a</RecipeVersion>"
    "<ConsumableInfo><Type>Buffer</Type><Name>Wash 1</Name></ConsumableInfo>"
    "<ConsumableInfo><Type>Reagent</Type><Name>10B Sequencing 300c</Name></ConsumableInfo></Run>"
)
XML_TWO_REAGENTS = XML.replace("</Run>", "<ConsumableInfo><Type>Reagent</Type><Name>25B 100c</Name></ConsumableInfo></Run>")


@pytest.fixture(scope="module")
def billing_dir(spark, tmp_path_factory):
    products = [("a", 1, 10, 20), ("b", 2, 30, None), ("c", 3, 5, 5), ("ctl", 4, 1, 1)]
    tables = {
        "studies": [
            {"id_study_tmp": 1, "name": "X", "id_study_lims": "SX", "cost_codes": []},
            {"id_study_tmp": 2, "name": "Y", "id_study_lims": "SY", "cost_codes": []},
            {"id_study_tmp": 3, "name": "illumina controls ", "id_study_lims": "SC", "cost_codes": []},
        ],
        "samples": [{"id_sample_tmp": n, "id_lims": "L", "id_sample_lims": str(n)} for n in (1, 2, 3, 4)],
        "stock_resource": [
            {"id_stock_resource_tmp": 11, "id_sample_tmp": 1, "id_study_tmp": 1, "labware_human_barcode": "PL1"},
            {"id_stock_resource_tmp": 12, "id_sample_tmp": 1, "id_study_tmp": 1, "labware_human_barcode": "PL2"},
            {"id_stock_resource_tmp": 13, "id_sample_tmp": 2, "id_study_tmp": 1, "labware_human_barcode": "PL1"},
        ],
        "iseq_runs": [{"id_run": 7, "rp__sbs_consumable_version": "3", "rp__workflow_type": "NovaSeqXp",
                       "rp__flow_cell_mode": "S4", "rp__read1_number_of_cycles": 151,
                       "rp__read2_number_of_cycles": 151, "run_parameters_xml": XML}],
        "iseq_run_status": [
            {"id_run_status": 1, "id_run": 7, "date": ts("2024-06-01 10:00:00"), "description": "qc complete"},
            {"id_run_status": 2, "id_run": 7, "date": ts("2024-06-05 10:00:00"), "description": "QC Complete"},
            {"id_run_status": 3, "id_run": 7, "date": ts("2024-05-30 10:00:00"), "description": "run complete"},
        ],
        "iseq_run_lane_metrics": [{"id_run": 7, "position": 1, "instrument_model": "NovaSeq",
                                   "flowcell_barcode": "FC1", "qc_seq": 1}],
        "iseq_flowcell": [
            {"id_iseq_flowcell_tmp": 100 + n, "id_sample_tmp": n, "id_study_tmp": s, "entity_id_lims": "LANE1",
             "id_flowcell_lims": "B1", "position": 1, "cost_code": c, "pipeline_id_lims": "Std"}
            for n, s, c in [(1, 1, "C1"), (2, 1, "C1"), (3, 2, "C2"), (4, 3, None)]
        ],
        "iseq_product_metrics": [
            {"id_iseq_product": p, "id_iseq_flowcell_tmp": 100 + n, "id_run": 7, "position": 1,
             "q20_yield_kb_forward_read": f, "q20_yield_kb_reverse_read": r}
            for p, n, f, r in products
        ],
    }
    return write_tables(spark, str(tmp_path_factory.mktemp("billing")), tables)


def test_lane_billing_splits_over_non_control_rows(spark, billing_dir):
    rows = {r.study_name: r for r in billing.lane_billing(spark, billing_dir).collect()}
    assert set(rows) == {"X", "Y"}
    assert rows["X"].total == pytest.approx(0.6666666666, abs=1e-12)
    assert rows["Y"].total == pytest.approx(0.3333333333, abs=1e-12)
    assert (rows["X"].num_samples, rows["X"].q20yield) == (2, 30.0)
    assert (rows["Y"].num_samples, rows["Y"].q20yield) == (1, 10.0)
    x = rows["X"]
    assert x.qc_complete_date == ts("2024-06-01 10:00:00")
    assert (x.qc_outcome, x.v1_1_5, x.xp, x.sp, x.read1) == ("passed", "v1.5", "XP", "S4", 151)
    assert (x.sbs_cycle_kit, x.custom_primer_used, x.kit_type, x.cycle_number) == ("300", "Yes", "10B", "300c")


def test_billing_by_plate_weighs_stock_rows(spark, billing_dir):
    rows = {(r.study_name, r.stock_plate_barcode): r for r in billing.lane_billing_by_plate(spark, billing_dir).collect()}
    assert rows[("X", "PL1")].total == pytest.approx(0.5)
    assert rows[("X", "PL2")].total == pytest.approx(0.25)
    assert rows[("Y", None)].total == pytest.approx(0.25)
    assert (rows[("X", "PL1")].num_samples, rows[("X", "PL1")].q20yield) == (2, 30.0)
    assert (rows[("X", "PL2")].num_samples, rows[("Y", None)].q20yield) == (1, 10.0)
    assert rows[("X", "PL1")].read1 == "151"


def test_the_two_views_bill_study_x_differently(spark, billing_dir):
    rows = {r.study_id: r for r in billing.billing_version_difference(spark, billing_dir).collect()}
    assert rows["SX"].total_by_lane == pytest.approx(0.6666666666, abs=1e-12)
    assert rows["SX"].total_by_plate == pytest.approx(0.75)


def test_lane_shares_fall_short_of_one_by_rounding_only(spark, billing_dir):
    (row,) = billing.lane_share_totals(spark, billing_dir).collect()
    assert row.lane_rows == 3
    assert 0 < row.shortfall < row.lane_rows * 5e-11


def test_control_rows_are_counted_not_billed(spark, billing_dir):
    (row,) = billing.control_lane_load(spark, billing_dir).collect()
    assert (row.control_rows, row.unnamed_rows, row.billable_rows) == (1, 0, 3)


def test_first_in_window_completion(spark, billing_dir):
    (row,) = billing.run_first_qc_complete(spark, billing_dir).collect()
    assert row.qc_complete_date == ts("2024-06-01 10:00:00")
    (rep,) = billing.repeated_qc_complete_runs(spark, billing_dir).collect()
    assert (rep.completions, rep.billed_date) == (2, ts("2024-06-01 10:00:00"))


def test_only_novaseq_lanes_report_a_cycle_kit(spark, billing_dir, tmp_path):
    lanes = spark.read.parquet(f"{billing_dir}/iseq_run_lane_metrics.parquet")
    for model, kit in (("novaSeq", "300"), ("NovaSeqX", None), ("HiSeqX", None)):
        path = str(tmp_path / model)
        lanes.withColumn("instrument_model", F.lit(model)).write.parquet(path)
        src = load_sources(spark, billing_dir, {"iseq_run_lane_metrics": path})
        rows = billing.lane_billing_frame(src, DEFAULT_AS_OF).collect()
        assert {(r.platform, r.sbs_cycle_kit, r.kit_type) for r in rows} == {(model, kit, "10B")}
    (row,) = billing.lane_billing_frame(src, DEFAULT_AS_OF, sbs_models=None).filter("study_name = 'X'").collect()
    assert row.sbs_cycle_kit == "300"


# Made-up documents, some deliberately truncated or followed by extra content.
RUN_CASES = [
    (1, XML, True, "300", "Yes", "10B", "300c"),
    (2, XML_TWO_REAGENTS, True, "300", "Yes", "10B", "100c"),
    (3, "<Run/>", True, "", "No", "", ""),
    (4, None, False, None, "No", None, None),
    (5, "<Run><SbsCycleKit>300</Run>", False, None, "No", None, None),
    (6, '<?xml version="1.0" encoding="utf-8"?>\n' + XML + "\n", True, "300", "Yes", "10B", "300c"),
    (7, XML + "<Run/>", False, None, "No", None, None),
    (8, XML[:-3], False, None, "No", None, None),
]


def test_run_parameters_extraction_and_guard(spark, tmp_path):
    runs = [{"id_run": n, "run_parameters_xml": x} for n, x, *_ in RUN_CASES]
    folder = write_tables(spark, str(tmp_path), {"iseq_runs": runs})
    got = {r.id_run: r for r in billing.run_parameters(spark, folder).collect()}
    for n, _, ok, kit, primer, kit_type, cycles in RUN_CASES:
        r = got[n]
        assert (r.xml_ok, r.sbs_cycle_kit, r.custom_primer_used, r.kit_type, r.cycle_number) == (
            ok, kit, primer, kit_type, cycles), n
    bad = {r.id_run for r in billing.malformed_run_xml(spark, folder).collect()}
    assert bad == {5, 7, 8}


def test_lane_labels(spark, tmp_path):
    lanes = [
        {"id_run": 1, "position": p, "instrument_model": m, "flowcell_barcode": b, "qc_seq": q}
        for p, m, b, q in [(1, "MiSeq", "MS1-600V3-x", 1), (2, "miseq", "MS1", 0), (3, "NovaSeq", "X-Y", 2),
                           (4, "HiSeqX", "H1", None)]
    ]
    runs = [{"id_run": 1, "rp__sbs_consumable_version": "1", "rp__workflow_type": "NovaSeqStandard"}]
    folder = write_tables(spark, str(tmp_path), {"iseq_run_lane_metrics": lanes, "iseq_runs": runs})
    got = {r.position: r for r in billing.run_attribute_labels(spark, folder).collect()}
    assert [got[p].reagent_kit_barcode for p in (1, 2, 3, 4)] == ["600V3", "MS1", None, None]
    assert [got[p].qc_outcome for p in (1, 2, 3, 4)] == ["passed", "failed", "2", None]
    assert (got[1].v1_1_5, got[1].xp) == ("v1", "No XP")


def test_billing_by_plate_is_ordered_by_study_then_keys(spark):
    rows = billing.lane_billing_by_plate(spark, data_dir("sf0.01")).collect()
    order = ["study_name", "study_id", "project_cost_code", "platform", "qc_outcome", "xp", "sp", "batch_id",
             "library", "lane_position", "stock_plate_barcode"]
    # NULLs come first; text compares by its bytes.
    keys = [[(r[c] is not None, r[c].encode() if isinstance(r[c], str) else r[c] or 0) for c in order] for r in rows]
    assert len(keys) > 1 and keys == sorted(keys)
