"""Streaming jobs: stop and restart part-way, late and repeated rows, equality with batch results."""

import os

import pytest

from tables import data_dir
from labtrail.plans import events
from labtrail.streaming import ingest, milestones


@pytest.fixture(scope="module")
def chunks(spark, tmp_path_factory):
    """The sf0.001 event log cut into four files, newest first so late rows arrive last."""
    folder = str(tmp_path_factory.mktemp("events"))
    fe = spark.read.parquet(os.path.join(data_dir("sf0.001"), "flat_events.parquet"))
    parts = fe.orderBy(fe.occured_at.desc(), "wh_event_id").randomSplit([1.0, 1.0, 1.0, 1.0], seed=7)
    paths = []
    for i, p in enumerate(parts):
        path = os.path.join(folder, f"part-{i}")
        p.write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, paths, target):
    """Copy the given chunks into the stream's input folder (as a loader would drop new files)."""
    for p in paths:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(target)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_event_ingest_survives_restart_without_double_loading(spark, chunks, scratch):
    source = os.path.join(scratch, "in")
    _feed(spark, chunks[:2], source)
    q = ingest.start_event_ingest(spark, source, f"{scratch}/table", f"{scratch}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    _feed(spark, chunks[2:] + chunks[:1], source)
    q = ingest.start_event_ingest(spark, source, f"{scratch}/table", f"{scratch}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    got = ingest.read_event_table(spark, f"{scratch}/table")
    want = spark.read.parquet(os.path.join(data_dir("sf0.001"), "flat_events.parquet")).distinct()
    assert same(got, want)
