"""Export a report as delimited text for spreadsheet users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labtrail.sinks.snapshots import SnapshotStore


# Delimited text that keeps blanks, quotes and line breaks; a quoted empty field is an empty text, an unquoted one NULL.
CSV_OPTIONS = {"header": "true", "nullValue": "", "emptyValue": '""', "quoteAll": "false", "escape": '"', "lineSep": "\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# The reader would turn a quoted empty field into NULL, so it is read as a marker first.
EMPTY_MARK = "\u0001"
CSV_READ_OPTIONS = CSV_OPTIONS | {"emptyValue": EMPTY_MARK, "multiLine": "true"}


def read_csv_texts(rows: DataFrame) -> DataFrame:
    """Rows read with ``CSV_READ_OPTIONS``, with the marks of empty texts taken out."""
    return rows.select(*[
        F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in rows.schema.fields
    ])


def as_text(df: DataFrame) -> DataFrame:
    """Every column rendered as text; timestamps as ``yyyy-MM-dd HH:mm:ss`` plus ``.ffffff`` when not whole."""
    cols: list[Column] = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            micros = F.date_format(c, "SSSSSS")
            text = F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"),
                            F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(F.lit("")))
        elif isinstance(f.dataType, T.BinaryType):
            text = F.lower(F.hex(c))
        else:
            text = c.cast("string")
        cols.append(text.alias(f.name))
    return df.select(*cols)


def export_csv(store: SnapshotStore, name: str, df: DataFrame, single_file: bool = True) -> str:
    """Write ``df`` as comma-separated text with a header and publish it as the current export of ``name``.

    A spreadsheet export is one file, so by default the finished rows are
    shuffled to a single writer task (the report itself stays parallel); pass ``single_file=False`` for one part file
    per partition on large reports.  NULL is written as an empty field and
    fields holding commas, quotes or line breaks are quoted.  An earlier
    export stays in its own version folder and is replaced as the current
    one only once the new file is complete.  Returns the export folder.
    """
    text = as_text(df)
    if single_file:
        text = text.repartition(1)
    version, path = store.write_version(name, text, fmt="csv", options=CSV_OPTIONS)
    store.publish(name, version, path, None, fmt="csv")
    return path


def read_export(store: SnapshotStore, name: str, columns: list[str]) -> DataFrame:
    """The current export of ``name`` read back as text columns."""
    entry = store.current(name)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    if entry is None:
        return store.spark.createDataFrame([], schema)
    return read_csv_texts(store.spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(entry["path"]))
