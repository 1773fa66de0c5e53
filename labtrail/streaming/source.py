"""The event log read as a stream of files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from labtrail.sources.schemas import SOURCE_SCHEMAS


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the event-log files under ``path`` (a folder, or one file) with the declared schema.

    New files dropped into the folder are picked up by later triggers; the
    stream's checkpoint records which files were read, so a restart resumes
    where it stopped.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS["flat_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
