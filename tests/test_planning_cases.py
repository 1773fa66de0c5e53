"""Hand-computed work lists, bills and conflicts on a few made-up samples."""

import random

import pytest
from pyspark.sql import functions as F

from labtrail.functions.medians import lower_medians
from labtrail.plans import planning, reconciliation, statements
from tables import Events, ts, uuid_bytes, uuid_of, write_tables


def sample(n):
    return ("sample", 100 + n, uuid_bytes("sample", n), None)


def test_lower_medians_equal_sorting(spark):
    rng = random.Random(9)
    values = {"odd": [5, 3, 9], "even": [4, 1, 3, 2], "one": [0], "ties": [7] * 50 + [8] * 49,
              "wide": [rng.randrange(2**47) for _ in range(500)], "near": [2**40 + rng.randrange(2**18) for _ in range(301)]}
    rows = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs] + [("odd", None), ("none", None)], "g string, v long")
    got = {r.g: r["median"] for r in lower_medians(rows, "g", "v").collect()}
    assert got == {g: sorted(v)[(len(v) - 1) // 2] for g, v in values.items()}


def test_due_dates_follow_the_median_wait(spark, tmp_path):
    ev = Events()
    # Waits from receipt to QC of 2, 4, 6 and 10 days: the lower middle one is 4.  Sample 5's QC is dated before receipt.
    for n, days in ((1, 2), (2, 4), (3, 6), (4, 10)):
        ev.add("labware.received", "2025-12-01 08:00:00", [sample(n)])
        ev.add("sequencing_complete", f"2025-12-{1 + days:02d} 08:00:00", [sample(n)])
    ev.add("labware.received", "2025-12-20 08:00:00", [sample(5)])
    ev.add("sequencing_complete", "2025-12-01 08:00:00", [sample(5)])
    ev.add("labware.received", "2026-01-06 11:00:00", [sample(6)])
    ev.add("labware.received", "2026-01-06 13:00:00", [sample(7)])
    ev.add("order_made", "2025-12-30 09:00:00", [sample(8)])
    ev.add("labware.received", "2026-01-02 09:00:00", [sample(8)])
    ev.rows += [dict(r) for r in ev.rows[-4:]]
    got = planning.sample_due_dates(spark, write_tables(spark, str(tmp_path), {"flat_events": ev.rows}))
    assert sorted(map(tuple, got.collect())) == [
        (106, "labware_received", ts("2026-01-06 11:00:00"), ts("2026-01-10 11:00:00"), True),
        (107, "labware_received", ts("2026-01-06 13:00:00"), ts("2026-01-10 13:00:00"), False),
        # The order is the later stage, and nobody finished after one.
        (108, "order_made", ts("2025-12-30 09:00:00"), None, False),
    ]


def test_samples_to_repeat(spark, tmp_path):
    ev, results = Events(), []

    def completed(when, n, *values):
        event = ev.add("sequencing_complete", when, [sample(n)])
        results.extend({"event_id": event, "key": "Result", "value": v} for v in values)

    completed("2025-05-01 00:00:00", 1, "failed", "FAILED ")
    completed("2025-06-01 00:00:00", 1, "failed")
    ev.add("library_start", "2025-05-20 00:00:00", [sample(1)])
    ev.add("Sequencing_Start", "2025-06-20 00:00:00", [sample(1)])
    ev.add("library_start", "2025-06-10 00:00:00", [sample(1)])
    completed("2025-05-01 00:00:00", 2, "failed")
    completed("2025-04-01 00:00:00", 2, "passed")
    completed("2025-05-01 00:00:00", 3, "failed", None)
    completed("2025-05-01 00:00:00", 4, None)
    folder = write_tables(spark, str(tmp_path), {
        "flat_events": ev.rows, "event_metadata": results,
        "samples": [{"id_sample_tmp": n, "uuid_sample_lims": uuid_of("sample", 1).upper()} for n in (1, 11)],
        "stock_resource": [{"id_stock_resource_tmp": k, "id_sample_tmp": s, "labware_human_barcode": b}
                           for k, (s, b) in enumerate([(1, "B"), (11, "A"), (1, "B"), (1, None)])],
    })
    assert sorted(map(tuple, planning.samples_to_repeat(spark, folder).collect())) == [
        (101, 2, ts("2025-06-01 00:00:00"), ts("2025-06-10 00:00:00"), "A; B"),
        (103, 1, ts("2025-05-01 00:00:00"), None, None),
    ]


@pytest.fixture(scope="module")
def lab(spark, tmp_path_factory):
    """Lane L1 is run in February and again in April; L2 once.  Run 9 is missing from the runs."""
    flowcell = [(1, 1, 1, "L1", "C1"), (2, 2, 2, "L1", "C2"), (3, 3, 1, "L2", "C1"), (4, 4, 3, "L2", None), (5, 5, 4, "L2", "C1"),
                (6, 6, 1, None, "C1"), (7, 7, 99, "L2", "C1")]
    products = [("a", 1, 2, 1), ("b", 2, 2, 1), ("a again", 1, 4, 1), ("c", 3, 4, 1), ("control", 4, 4, 1), ("unnamed", 5, 4, 1),
                ("no lane id", 6, 4, 1), ("no study", 7, 4, 1), ("no flowcell row", None, 4, 1), ("no lane", 3, 4, 8), ("no run", 3, 9, 1),
                ("not complete", 3, 5, 1)]
    return write_tables(spark, str(tmp_path_factory.mktemp("lab")), {
        "studies": [{"id_study_tmp": k, "id_study_lims": f"S{k}", "name": n, "cost_codes": []}
                    for k, n in ((1, "X"), (2, "Y"), (3, "comp phix "), (4, None))],
        "samples": [{"id_sample_tmp": n, "uuid_sample_lims": uuid_of("sample", n)} for n in (1, 2, 3, 4, 5, 8)],
        "stock_resource": [{"id_stock_resource_tmp": k, "id_sample_tmp": s, "id_study_tmp": t, "labware_human_barcode": b}
                           for k, (s, t, b) in enumerate([(1, 2, "P1"), (1, 2, "P2"), (2, 77, "P1"), (3, 3, None)])],
        "iseq_runs": [{"id_run": r} for r in (2, 4, 5)],
        "iseq_run_status": [{"id_run_status": r, "id_run": r, "date": ts(f"2025-0{m}-05 10:00:00"), "description": d}
                            for r, m, d in ((2, 2, "qc complete"), (4, 4, "QC Complete "), (9, 4, "qc complete"), (5, 4, "run complete"))],
        "iseq_run_lane_metrics": [{"id_run": r, "position": 1} for r in (2, 4, 5, 9)],
        "iseq_flowcell": [{"id_iseq_flowcell_tmp": f, "id_sample_tmp": s, "id_study_tmp": t, "entity_id_lims": e, "cost_code": c}
                          for f, s, t, e, c in flowcell],
        "iseq_product_metrics": [{"id_iseq_product": p, "id_iseq_flowcell_tmp": f, "id_run": r, "position": pos} for p, f, r, pos in products],
        "flat_events": _completions(),
    })


def _completions():
    ev = Events()
    for n, when in ((1, "2025-02-06 00:00:00"), (4, "2019-04-06 00:00:00"), (8, "2025-04-06 00:00:00"), (8, "2025-04-01 00:00:00")):
        ev.add("sequencing_complete", when, [sample(n)])
    ev.add("library_start", "2025-04-06 00:00:00", [sample(2)])
    return ev.rows


def test_restated_charges(spark, lab):
    got = {(r.study_id, r.project_cost_code, str(r.month)): tuple(r)[3:] for r in statements.billing_restatements(spark, lab).collect()}
    third = 0.3333333333
    assert got == {
        ("S1", "C1", "2025-02-01"): (0.5, third, pytest.approx(third - 0.5, abs=1e-12), 1),
        ("S2", "C2", "2025-02-01"): (0.5, third, pytest.approx(third - 0.5, abs=1e-12), 1),
        ("S1", "C1", "2025-04-01"): (1 + third, 1 + third, 0.0, 0),
    }


def test_submitting_studies_pay_for_their_plates(spark, lab):
    got = {(r.id_study_tmp, str(r.month)): (r.study_name, round(r.total, 9), r.products, r.stock_plates)
           for r in statements.study_lane_cost_by_month(spark, lab).collect()}
    # Lane L1 has five rows once products repeat per stock row: two plates in both runs, and sample 2 once.
    assert got == {(2, "2025-02-01"): ("Y", 0.4, 1, 2), (None, "2025-02-01"): (None, 0.2, 1, 1),
                   (2, "2025-04-01"): ("Y", 0.4, 1, 2), (3, "2025-04-01"): ("comp phix ", 1.0, 1, 0)}


def test_every_product_is_charged_a_control_or_unbilled(spark, lab):
    got = {r.id_iseq_product: r.reason for r in reconciliation.unbilled_products(spark, lab).collect()}
    assert got == {"unnamed": "unnamed study", **{r: r for r in ("no lane id", "no study", "no flowcell row", "no lane", "no run")}}


def test_samples_sequenced_by_one_record_alone(spark, lab):
    got = sorted(map(tuple, reconciliation.sequencing_record_conflicts(spark, lab).collect()))
    assert got == [
        (2, "no event", None, ts("2025-02-05 10:00:00")), (3, "no event", None, ts("2025-04-05 10:00:00")),
        # Sample 4 was only run as a control.
        (4, "no run", ts("2019-04-06 00:00:00"), None), (5, "no event", None, ts("2025-04-05 10:00:00")),
        (8, "no run", ts("2025-04-01 00:00:00"), None)]
    assert reconciliation.sequencing_record_conflicts(spark, lab).filter(F.col("id_sample_tmp") == 1).count() == 0
