"""Refresh one load date as a submitted job.

    spark-submit stratalake/jobs/refresh.py --load-date 2026-11-08 --base s3a://lake/brewery \\
        --api https://listings.example/api --sources directory-001-01 directory-002-04

Ends with status 1 if no source was promoted, so that a scheduler can tell.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession, functions as F

from stratalake.plans.extracts import scheduled_refresh
from stratalake.plans.locations import default_run_time
from stratalake.sources.paged_api import HttpSourceClient


def arguments(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Fetch, land, validate and promote one load date.")
    parser.add_argument("--load-date", type=dt.date.fromisoformat, required=True, help="day of the extract, YYYY-MM-DD")
    parser.add_argument("--base", required=True, help="folder of the bronze, silver, gold and reports tables")
    parser.add_argument("--api", required=True, help="address below which each source has its API")
    parser.add_argument("--sources", nargs="+", required=True, help="sources to fetch")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, client=None) -> int:
    """Run the refresh that ``argv`` describes; ``client`` replaces the HTTP API."""
    args = arguments(argv)
    spark = SparkSession.builder.appName(f"refresh {args.load_date}").getOrCreate()
    sources = spark.createDataFrame([(s,) for s in args.sources], "source string")
    report = scheduled_refresh(spark, sources, client or HttpSourceClient(args.api), args.load_date, default_run_time(args.load_date), args.base)
    report.orderBy("source").show(1000, truncate=False)
    return 0 if report.where(F.col("outcome") == "promoted").limit(1).count() else 1


if __name__ == "__main__":
    sys.exit(main())
