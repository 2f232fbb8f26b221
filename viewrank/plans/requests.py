"""Turning run requests into hours to rank.

A request names a bucket and an optional half-open range ``[start, end)`` of
``yyyy-MM-dd-HH`` keys in UTC.  Without a start the request means the hour one
day before it was made; without an end (null or empty) it means one hour.  An
invalid key rejects the request; it never falls back to the default.

Requests are rows, so a whole queue of them resolves in one plan; expanding a
range into hours is an ``explode`` of a ``sequence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.functions.hours import (
    dump_dir_url,
    dump_file_name,
    dump_url,
    format_hour_key,
    hour_floor,
    interval_hours,
    parse_hour_key,
    report_dir,
)
from viewrank.schemas import DEFAULT_REPORT_PREFIX, PUBLIC_DUMP_ROOT


def resolve_windows(requests: DataFrame) -> DataFrame:
    """One row per request: its validated hour range, or the reason it is invalid.

    Columns: ``request_id, bucket_name, start_hour, end_hour, is_valid, error``
    plus ``start_ts``/``end_ts`` (the bounds as hours) and ``requested_at``.
    A bound is null unless it is valid.  ``error`` is the first failing of
    ``start``, ``end`` and ``bucket``.  Equal or reversed bounds are valid.
    """
    default_start = hour_floor(F.col("requested_at") - interval_hours(24))
    start_ts = F.when(F.col("start_key").isNull(), default_start).otherwise(parse_hour_key("start_key"))
    end_given = F.col("end_key").isNotNull() & (F.col("end_key") != "")
    end_ts = F.when(end_given, parse_hour_key("end_key")).otherwise(F.col("start_ts") + interval_hours(1))
    error = (
        F.when(F.col("start_ts").isNull(), F.lit("start"))
        .when(F.col("end_ts").isNull(), F.lit("end"))
        .when(F.col("bucket_name").isNull(), F.lit("bucket"))
    )
    return (
        requests.select("request_id", "bucket_name", "start_key", "end_key", "requested_at")
        .withColumn("start_ts", start_ts)
        .withColumn("end_ts", end_ts)
        .withColumn("error", error)
        .select(
            "request_id",
            "bucket_name",
            format_hour_key("start_ts").alias("start_hour"),
            format_hour_key("end_ts").alias("end_hour"),
            F.col("error").isNull().alias("is_valid"),
            "error",
            "start_ts",
            "end_ts",
            "requested_at",
        )
    )


def expand_hours(windows: DataFrame) -> DataFrame:
    """One row per valid request and hour ``start <= h < end``, with ``hour`` and ``datetime``.

    Equal or reversed bounds give no rows.  Other columns of ``windows`` are kept.
    """
    # Days first, then the hours of each: a range of thousands of years stays a small array.
    last = (F.col("end_ts") - interval_hours(1)).cast("date")
    days = F.when(F.col("start_ts") < F.col("end_ts"), F.sequence(F.col("start_ts").cast("date"), last))
    hour = F.col("__day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("__hour"))
    keep = [c for c in windows.columns if c not in ("start_hour", "end_hour", "is_valid", "error")]
    return (
        windows.where("is_valid")
        .select(*keep, F.explode(days).alias("__day"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("__hour"))
        .withColumn("hour", hour)
        .where((F.col("hour") >= F.col("start_ts")) & (F.col("hour") < F.col("end_ts")))
        .select(*keep, "hour", format_hour_key("hour").alias("datetime"))
    )


def with_sources(hours: DataFrame, root: str = PUBLIC_DUMP_ROOT) -> DataFrame:
    """Add where each hour's dump lives: ``dir_url``, ``file_name`` and ``url``."""
    return hours.select(
        "*",
        dump_dir_url("hour", root).alias("dir_url"),
        dump_file_name("hour").alias("file_name"),
        dump_url("hour", root).alias("url"),
    )


def with_output_paths(hours: DataFrame, prefix: str = DEFAULT_REPORT_PREFIX, scheme: str = "s3a") -> DataFrame:
    """Add ``output_path``: the hour's report directory in its request's bucket."""
    return hours.withColumn("output_path", report_dir(F.col("bucket_name"), F.col("hour"), prefix, scheme))


def requested_hours_per_bucket(hours: DataFrame) -> DataFrame:
    """Distinct hours each bucket asks for, with how many valid requests ask and since when."""
    return hours.groupBy("bucket_name", "datetime").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("first_requested_at"),
    )
