"""Command line: ``python -m labtrail refresh SOURCE_DIR [--as-of TIME]``.

Runs the nightly refresh of the progress snapshots.  Without ``--as-of``
the refresh uses the run's start time.  Snapshots and the audit log go
under the session's ``spark.checkpoint.dir`` unless ``--root`` is given.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from pyspark.sql import SparkSession

from labtrail.plans.publishing import nightly_refresh


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="labtrail")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild and publish the progress snapshots")
    refresh.add_argument("source_dir")
    refresh.add_argument("--as-of", type=datetime.fromisoformat, default=None)
    refresh.add_argument("--root", default=None)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("labtrail-refresh").getOrCreate()
    as_of = args.as_of or datetime.now().replace(microsecond=0)
    nightly_refresh(spark, args.source_dir, as_of, root=args.root).show(truncate=False)


if __name__ == "__main__":
    main()
