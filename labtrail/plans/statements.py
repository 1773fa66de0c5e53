"""Billing over time: what months were charged when they closed, and what later runs of a lane change.

A lane's cost is split over its billable rows.  When a lane is run again in a later
month, its earlier rows were charged more than their share is now.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labtrail.config import DEFAULT_AS_OF, LOOKBACK_YEARS
from labtrail.functions.times import month_start
from labtrail.operators.billing import share_of
from labtrail.plans import expected_sql
from labtrail.plans.billing import billable_frame, plate_share_frame
from labtrail.sinks.export import CSV_OPTIONS, CSV_READ_OPTIONS, read_csv_texts
from labtrail.sinks.parts import PartStore
from labtrail.sources.files import Sources, load_sources


def _charged_rows(src: Sources, as_of: datetime, years: int) -> DataFrame:
    """Billable rows of lanes with an id, with their ``lane`` and ``month``."""
    rows = billable_frame(src, as_of, years).filter(F.col("entity_id_lims").isNotNull())
    return rows.select(F.col("entity_id_lims").alias("lane"), month_start("qc_complete_date").alias("month"),
                       F.col("id_study_lims").alias("study_id"), "cost_code")


def lane_months(rows: DataFrame) -> DataFrame:
    """Per ``lane`` and ``month`` with rows: ``known`` rows up to the month, those ``before`` it, and ``all`` of the lane.

    Rows are counted before anything is summed over time, so a lane has one row per month.
    """
    so_far = Window.partitionBy("lane").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.groupBy("lane", "month").agg(F.count(F.lit(1)).alias("_n"))
        .select("lane", "month", "_n", F.sum("_n").over(so_far).alias("known"),
                F.sum("_n").over(Window.partitionBy("lane")).alias("all"))
        .withColumn("before", F.col("known") - F.col("_n"))
        .drop("_n")
    )


def _sum(amount: Column) -> Column:
    """An exact decimal sum, 0 for no rows."""
    return F.coalesce(F.sum(amount), F.lit(0).cast("decimal(11,10)"))


def _times(rows: str, share: Column) -> Column:
    """Exact, and narrow enough for sums and their differences to keep all ten decimals."""
    return F.col(rows).cast("decimal(12,0)") * share


def billing_restatements(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                         years: int = LOOKBACK_YEARS) -> DataFrame:
    """Per study, cost code and month: the lane shares charged at closing, and what they are now."""
    rows = _charged_rows(load_sources(spark, source_dir), as_of, years)
    lanes = rows.groupBy("study_id", "cost_code", "month", "lane").agg(F.count(F.lit(1)).alias("rows"))
    at_closing = F.sum(_times("rows", share_of("known")))
    now = F.sum(_times("rows", share_of("all")))
    return (
        lanes.join(lane_months(rows), ["lane", "month"])
        .groupBy("study_id", F.col("cost_code").alias("project_cost_code"), "month")
        .agg(
            at_closing.cast("double").alias("charged_at_closing"),
            now.cast("double").alias("charged_now"),
            (now - at_closing).cast("double").alias("change"),
            F.count(F.when(F.col("all") > F.col("known"), 1)).alias("lanes_changed"),
        )
    )


STATEMENT_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("cost_code", T.StringType()),
    T.StructField("new_charges", T.DoubleType()),
    T.StructField("corrections", T.DoubleType()),
    T.StructField("amount_due", T.DoubleType()),
])


def monthly_statements(src: Sources, as_of: datetime, years: int = LOOKBACK_YEARS) -> DataFrame:
    """Per month and cost code: shares of the month's own rows, and what they change about earlier months.

    A lane's earlier rows change only in months when the lane has new rows, so
    corrections come from joining those months with the lane's earlier cost codes.
    """
    rows = _charged_rows(src, as_of, years)
    months = lane_months(rows)
    charged = rows.groupBy("lane", "cost_code", "month").agg(F.count(F.lit(1)).alias("rows"))
    new = charged.join(months, ["lane", "month"]).select(
        "month", "cost_code", _times("rows", share_of("known")).alias("new"))
    earlier = charged.withColumnRenamed("month", "_month")
    corrections = (
        months.filter(F.col("before") > 0)
        .join(earlier, "lane")
        .filter(F.col("_month") < F.col("month"))
        .select("month", "cost_code", _times("rows", share_of("known") - share_of("before")).alias("correction"))
    )
    amounts = new.unionByName(corrections, allowMissingColumns=True).groupBy("month", "cost_code").agg(
        _sum(F.col("new")).alias("_new"), _sum(F.col("correction")).alias("_correction"), F.count("new").alias("_rows"))
    return amounts.filter((F.col("_rows") > 0) | (F.col("_correction") != 0)).select(
        "month",
        "cost_code",
        F.col("_new").cast("double").alias("new_charges"),
        F.col("_correction").cast("double").alias("corrections"),
        (F.col("_new") + F.col("_correction")).cast("double").alias("amount_due"),
    )


def close_months(store: PartStore, src: Sources, as_of: datetime, years: int = LOOKBACK_YEARS) -> list[str]:
    """Write a statement file for every month that has none yet, and return those months.

    Statements written before stay as they are, whatever has changed since.
    """
    before = set(store.current("statements"))
    due = monthly_statements(src, as_of, years)
    store.replace("statements", due.filter(~F.col("month").cast("string").isin(sorted(before))), "month")
    return sorted(set(store.current("statements")) - before)


def billing_close(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                  years: int = LOOKBACK_YEARS, root: str | None = None) -> DataFrame:
    """Close all open billing months up to ``as_of`` and return every statement on file."""
    from labtrail.plans.publishing import source_folder

    store = PartStore(spark, root or source_folder(spark, source_dir, "billing"), "csv", CSV_OPTIONS, CSV_READ_OPTIONS)
    close_months(store, load_sources(spark, source_dir), as_of, years)
    return read_csv_texts(store.read("statements", STATEMENT_SCHEMA, "month"))


def study_lane_cost_by_month(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                             years: int = LOOKBACK_YEARS) -> DataFrame:
    """Lane shares of the by-plate billing, charged to the study that submitted each plate, per month."""
    src = load_sources(spark, source_dir)
    names = src.studies.select("id_study_tmp", F.col("id_study_lims").alias("study_id"), F.col("name").alias("study_name"))
    shares = plate_share_frame(src, as_of, years).select(
        F.col("submitted_study_tmp").alias("_submitted"), month_start("qc_complete_date").alias("month"), "share",
        "id_iseq_product", "stock_plate_barcode")
    known = src.studies.select(F.col("id_study_tmp").alias("_submitted"), F.col("id_study_tmp").alias("id_study_tmp"))
    return (
        shares.join(known, "_submitted", "left")
        .groupBy("id_study_tmp", "month")
        .agg(
            F.sum("share").cast("double").alias("total"),
            F.count_distinct("id_iseq_product").alias("products"),
            F.count_distinct("stock_plate_barcode").alias("stock_plates"),
        )
        .join(names, "id_study_tmp", "left")
        .select("id_study_tmp", "month", "study_id", "study_name", "total", "products", "stock_plates")
    )


_BILLED_SQL = f"""WITH b AS (
  SELECT *, CAST(date_trunc('month', qc_complete_date) AS DATE) AS month FROM ({expected_sql("billable_products")})
  WHERE entity_id_lims IS NOT NULL
)"""

# What billing_restatements returns.
BILLING_RESTATEMENTS_SQL = f"""{_BILLED_SQL}, n AS (
  SELECT *, count(*) OVER (PARTITION BY entity_id_lims) AS n,
    count(*) OVER (PARTITION BY entity_id_lims ORDER BY month RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m FROM b
)
SELECT id_study_lims AS study_id, cost_code AS project_cost_code, month,
  CAST(sum(CAST(1.0 / m AS DECIMAL(11, 10))) AS DOUBLE) AS charged_at_closing, CAST(sum(CAST(1.0 / n AS DECIMAL(11, 10))) AS DOUBLE) AS charged_now,
  CAST(sum(CAST(1.0 / n AS DECIMAL(11, 10)) - CAST(1.0 / m AS DECIMAL(11, 10))) AS DOUBLE) AS change,
  count(DISTINCT CASE WHEN n > m THEN entity_id_lims END) AS lanes_changed
FROM n GROUP BY ALL"""

# What billing_close returns: every row's share at each closing from its month on, less its share at the closing before.
BILLING_CLOSE_SQL = f"""{_BILLED_SQL}, closings AS (
  SELECT c.month, b.cost_code, b.month AS own, lag(share) OVER (PARTITION BY b.id_iseq_product ORDER BY c.month) AS before, share
  FROM (SELECT DISTINCT month FROM b) c JOIN b ON b.month <= c.month
  JOIN (SELECT c.month, b.entity_id_lims, CAST(1.0 / count(*) AS DECIMAL(11, 10)) AS share
    FROM (SELECT DISTINCT month FROM b) c JOIN b ON b.month <= c.month GROUP BY ALL) s ON s.month = c.month AND s.entity_id_lims = b.entity_id_lims
), sums AS (
  SELECT month, cost_code, count(*) FILTER (WHERE own = month) AS n, coalesce(sum(share) FILTER (WHERE own = month), 0) AS new,
    coalesce(sum(share - before) FILTER (WHERE own < month), 0) AS corrections FROM closings GROUP BY ALL
)
SELECT month, cost_code, CAST(new AS DOUBLE) AS new_charges, CAST(corrections AS DOUBLE) AS corrections,
  CAST(new + corrections AS DOUBLE) AS amount_due
FROM sums WHERE n > 0 OR corrections <> 0"""

# What study_lane_cost_by_month returns.
STUDY_LANE_COST_BY_MONTH_SQL = f"""{_BILLED_SQL}, r AS (
  SELECT b.id_iseq_product, b.month, st.id_study_tmp, st.id_study_lims AS study_id, st.name AS study_name, sr.labware_human_barcode AS plate,
    CAST(1.0 / count(*) OVER (PARTITION BY b.entity_id_lims) AS DECIMAL(11, 10)) AS share
  FROM b LEFT JOIN samples s ON s.id_sample_tmp = b.id_sample_tmp LEFT JOIN stock_resource sr ON sr.id_sample_tmp = s.id_sample_tmp
  LEFT JOIN studies st ON st.id_study_tmp = sr.id_study_tmp
)
SELECT id_study_tmp, month, study_id, study_name, CAST(sum(share) AS DOUBLE) AS total, count(DISTINCT id_iseq_product) AS products,
  count(DISTINCT plate) AS stock_plates
FROM r GROUP BY ALL"""
