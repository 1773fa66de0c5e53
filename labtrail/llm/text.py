"""Text expressions that several corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F


def text_or_empty(column: str) -> Column:
    """The column as a string; null counts as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def broadcast_if_small(frame: DataFrame, max_rows: int) -> DataFrame:
    """``frame`` with a broadcast hint if it holds at most ``max_rows`` rows, else unchanged.

    The count reads the whole frame, so pass one that is cheap to read again
    (a checkpoint or a small table).
    """
    return F.broadcast(frame) if frame.count() <= max_rows else frame


def id_columns(id_col: str) -> list:
    """``doc_id`` and ``no_id`` for Python workers: there, whole numbers beside a null would be rounded."""
    key = F.col(id_col).cast("long")
    return [F.coalesce(key, F.lit(0)).alias("doc_id"), key.isNull().alias("no_id")]


def with_null_ids(frame: DataFrame) -> DataFrame:
    """``frame`` with the ids of rows marked ``no_id`` null again, and without the mark."""
    return frame.withColumn("doc_id", F.when(~F.col("no_id"), F.col("doc_id"))).drop("no_id")
