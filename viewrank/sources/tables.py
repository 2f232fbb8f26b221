"""Reading the job's input tables from a folder of Parquet tables.

Each table is ``<folder>/<name>.parquet``.  Parquet scans prune columns and
push filters down, so a job reads only what its plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAGE_VIEWS = "page_views"
DUMP_LINES = "dump_lines"
BLOCKED_PAGES = "blocked_pages"
RUN_REQUESTS = "run_requests"
OUTPUT_LISTING = "output_listing"
PRIOR_REPORTS = "prior_reports"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
