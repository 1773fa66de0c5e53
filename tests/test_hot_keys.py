"""Results stay whole and exact when one key holds a large share of the rows."""

from pyspark.sql import functions as F

from labtrail.operators.billing import equal_share
from labtrail.operators.events import stage_funnel


def test_equal_share_with_a_hot_lane(spark):
    # Made-up rows: lane "hot" holds 4,000 of 6,000 rows.
    rows = spark.range(6000).select(
        F.col("id").alias("id_iseq_product"),
        F.when(F.col("id") < 4000, F.lit("hot")).otherwise(F.concat(F.lit("lane"), (F.col("id") % 20).cast("string")))
        .alias("entity_id_lims"),
    ).repartition(16)
    shares = equal_share(rows)
    assert shares.count() == 6000
    totals = {r.entity_id_lims: (r.n, float(r.total)) for r in shares.groupBy("entity_id_lims").agg(
        F.max("lane_rows").alias("n"), F.sum("share").alias("total")).collect()}
    assert totals["hot"][0] == 4000 and abs(totals["hot"][1] - 1) <= 4000 * 5e-11
    assert all(abs(t - 1) <= n * 5e-11 for n, t in totals.values())


def test_stage_funnel_with_a_hot_group(spark):
    # Made-up rows: plate "P0" holds a third of 9,000 (sample, stage) events, with repeats.
    rows = spark.range(9000).select(
        F.when(F.col("id") % 3 == 0, F.lit("P0")).otherwise(F.concat(F.lit("P"), (F.col("id") % 50).cast("string")))
        .alias("plate"),
        (F.col("id") % 1500).alias("sample"),
        F.lit("library_start").alias("stage"),
        F.timestamp_seconds(F.col("id") * 60).cast("timestamp_ntz").alias("occured_at"),
    ).repartition(16)
    got = {r.plate: r for r in stage_funnel(rows, ["plate"], "sample").collect()}
    want = rows.groupBy("plate").agg(F.count_distinct("sample").alias("n"), F.min("occured_at").alias("lo"),
                                     F.max("occured_at").alias("hi")).collect()
    for w in want:
        assert (got[w.plate].samples, got[w.plate].first_time, got[w.plate].last_time) == (w.n, w.lo, w.hi)
