"""Where jobs keep durable state: the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the session's shared checkpoint folder.

    Snapshots, audit logs and stream checkpoints must live on storage every
    executor and a restarted driver can reach, so they go under
    ``spark.checkpoint.dir``.  The setting is read from the session; when it
    is missing the caller has to pass explicit locations instead.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError(
            "spark.checkpoint.dir is not set; set it to a shared folder or pass explicit paths"
        )
    return "/".join([base.rstrip("/"), *parts])
