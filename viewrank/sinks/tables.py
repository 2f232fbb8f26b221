"""Writing typed tables that are kept for queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DAY_TABLE_DDL = "domain_code STRING, page_title STRING, views BIGINT, hourly_views ARRAY<BIGINT>, day STRING"


def write_day_table(rows: DataFrame, base: str) -> None:
    """Write ``rows`` (with ``day``) as Parquet under ``base/day=yyyy-MM-dd``, replacing just the days present.

    Rows are range-partitioned and sorted by day, site and title.  A large day spreads over several
    files, and a query for one site or page skips most of them by their statistics.
    """
    keys = ["day", "domain_code", "page_title"]
    (
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("day")
        .parquet(base)
    )


def read_day_table(spark: SparkSession, base: str) -> DataFrame:
    """The archive of hourly counts that :func:`write_day_table` wrote."""
    rows = spark.read.schema(DAY_TABLE_DDL).parquet(base)
    return rows.select("day", "domain_code", "page_title", "views", "hourly_views")
