"""Exact medians of groups too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A value is found in steps of 16 bits, so each step counts at most 65,536 equal prefixes a group.
STEP = 16


def lower_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``group`` and ``median``: per group the value in the middle, of an even number the lower of the two.

    ``value`` holds whole numbers from 0 to below 2**48; NULLs don't count.  The groups
    are few (one row of each is broadcast).  Values are never sorted or gathered: rows
    are counted by their leading bits, the count that the middle falls in fixes those bits,
    and the rows that share them are counted by the next ones.  ``rows`` is read four times.
    """
    rows = rows.select(F.col(group).alias("_group"), F.col(value).alias("_value")).filter(F.col("_value").isNotNull())
    found = rows.groupBy("_group").agg(
        F.expr("(count(1) + 1) div 2").alias("rank"), F.lit(0).cast("long").alias("prefix"))
    before = Window.partitionBy("_group").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)
    for shift in (2 * STEP, STEP, 0):
        counts = (
            rows.join(F.broadcast(found), "_group")
            .filter(F.shiftright("_value", shift + STEP) == F.col("prefix"))
            .groupBy("_group", "rank", F.shiftright("_value", shift).alias("next"))
            .count()
            .withColumn("below", F.coalesce(F.sum("count").over(before), F.lit(0)))
        )
        found = counts.filter((F.col("below") < F.col("rank")) & (F.col("rank") <= F.col("below") + F.col("count"))).select(
            "_group", (F.col("rank") - F.col("below")).alias("rank"), F.col("next").alias("prefix"))
    return found.select(F.col("_group").alias(group), F.col("prefix").alias("median"))
