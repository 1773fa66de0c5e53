"""The published plate report over time, against hand-computed nights."""

from pyspark.sql import functions as F

from labtrail.plans.history import plate_changes, plate_progress_changes, plate_progress_history
from labtrail.sources.files import load_sources
from labtrail.sources.schemas import HISTORY_SCHEMAS
from tables import data_dir, ts

NIGHT = [ts(f"2025-03-0{n} 01:00:00") for n in range(1, 6)]


def tables(spark, folder, log, plates):
    rows = {
        "refresh_log": [(run, report, NIGHT[night], entry, ts(f"2025-03-0{night + 1} {at}")) for run, report, night, entry, at in log],
        "plate_snapshots": [
            tuple({"run_id": run, "manifest_plate_barcode": plate, "study_id": study, "order_made_samples": n}.get(f.name, 0 if f.name.endswith("_samples") else None)
                  for f in HISTORY_SCHEMAS["plate_snapshots"])
            for run, plate, study, n in plates
        ],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, HISTORY_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_first_counts_and_changes_add_up_to_the_last_night(spark):
    history = plate_progress_history(spark, data_dir("odd"))
    first, last = history.agg(F.min("as_of"), F.max("as_of")).first()
    changes = plate_changes(history).select("manifest_plate_barcode", F.col("library_start_change").alias("n"))
    start = history.filter(F.col("as_of") == first).select("manifest_plate_barcode", F.col("library_start_samples").alias("n"))
    total = changes.unionByName(start).groupBy("manifest_plate_barcode").agg(F.sum("n").alias("n")).filter("n <> 0")
    end = history.filter(F.col("as_of") == last).select("manifest_plate_barcode", F.col("library_start_samples").alias("n")).filter("n <> 0")
    assert sorted(total.collect()) == sorted(end.collect())
    log = load_sources(spark, data_dir("odd")).refresh_log
    assert history.select("as_of").distinct().count() <= log.select("as_of").distinct().count()
