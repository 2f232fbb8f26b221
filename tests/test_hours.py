"""Hour keys, dump names, report directories and request windows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewrank.functions.hours import (
    dump_dir_url,
    dump_file_key,
    dump_file_name,
    dump_url,
    format_hour_key,
    parse_hour_key,
    report_dir,
)
from viewrank.plans.requests import expand_hours, resolve_windows

REQUESTS_DDL = "request_id BIGINT, bucket_name STRING, start_key STRING, end_key STRING, requested_at TIMESTAMP_NTZ"


@pytest.mark.parametrize(
    "key,valid",
    [
        ("2020-06-01-23", True),
        ("2020-06-01-00", True),
        ("2024-02-29-05", True),
        ("2020-06-01-24", False),
        ("2020-06-01-25", False),
        ("2026-02-29-00", False),
        ("2020-02-30-00", False),
        ("2020-13-01-00", False),
        ("2020-6-1-8", False),
        ("2020-06-01-08x", False),
        (" 2020-06-01-08", False),
        ("2020-06-01-08 ", False),
        ("2020-06-01T08", False),
        ("2020/06/01 08", False),
        ("２０２０-06-01-08", False),
        ("", False),
    ],
)
def test_parse_hour_key(spark, key, valid):
    row = spark.createDataFrame([(key,)], "k STRING").select(format_hour_key(parse_hour_key("k")).alias("h")).first()
    assert (row.h == key) if valid else (row.h is None)


def test_parse_is_independent_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:00 does not exist on that day in New York; as a UTC key it must stay.
        row = (
            spark.createDataFrame([("2020-03-08-02",)], "k STRING")
            .select(format_hour_key(parse_hour_key("k")).alias("h"), dump_file_name(parse_hour_key("k")).alias("f"))
            .first()
        )
        assert row.h == "2020-03-08-02"
        assert row.f == "pageviews-20200308-030000.gz"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "name,key",
    [
        ("pageviews-20260301-000000.gz", "2026-02-28-23"),
        ("pageviews-20260101-000000.gz", "2025-12-31-23"),
        ("pageviews-20200602-150000.gz", "2020-06-02-14"),
        ("pageviews-20200602-150000.txt", None),
        ("pageviews-20200230-150000.gz", None),
    ],
)
def test_dump_file_key(spark, name, key):
    assert spark.createDataFrame([(name,)], "n STRING").select(dump_file_key("n").alias("k")).first().k == key


@pytest.mark.parametrize(
    "key,directory,file_name",
    [
        ("2020-06-01-23", "R/2020/2020-06", "pageviews-20200602-000000.gz"),
        ("2020-12-31-23", "R/2021/2021-01", "pageviews-20210101-000000.gz"),
        ("2026-02-28-23", "R/2026/2026-03", "pageviews-20260301-000000.gz"),
        ("2020-06-01-08", "R/2020/2020-06", "pageviews-20200601-090000.gz"),
    ],
)
def test_dump_location_is_named_for_the_end_of_the_hour(spark, key, directory, file_name):
    row = (
        spark.createDataFrame([(key,)], "k STRING")
        .select(parse_hour_key("k").alias("h"))
        .select(dump_dir_url("h", "R").alias("d"), dump_file_name("h").alias("f"), dump_url("h", "R/").alias("u"))
        .first()
    )
    assert (row.d, row.f, row.u) == (directory, file_name, f"{directory}/{file_name}")


def test_report_dir_is_not_shifted(spark):
    row = (
        spark.createDataFrame([("b", "2026-02-28-23")], "b STRING, k STRING")
        .select(report_dir(F.col("b"), parse_hour_key("k")).alias("p"))
        .first()
    )
    assert row.p == "s3a://b/rankings/pageviews/datetime=2026-02-28-23"


def _requests(spark, rows):
    return spark.createDataFrame(rows, REQUESTS_DDL)


NOW = dt.datetime(2020, 6, 2, 8, 41)


def test_hour_ranges(spark):
    reqs = _requests(
        spark,
        [
            (1, "b", "2020-06-01-23", "2020-06-02-02", NOW),
            (2, "b", "2020-06-01-23", "2020-06-01-23", NOW),
            (3, "b", "2020-06-02-02", "2020-06-01-23", NOW),
        ],
    )
    hours = expand_hours(resolve_windows(reqs)).select("request_id", "datetime").collect()
    assert sorted(tuple(r) for r in hours) == [
        (1, "2020-06-01-23"),
        (1, "2020-06-02-00"),
        (1, "2020-06-02-01"),
    ]


def test_resolve_windows_defaults_and_rejections(spark):
    reqs = _requests(
        spark,
        [
            (1, "b", None, None, NOW),
            (2, "b", "2020-06-01-23", "", NOW),
            (3, "b", "", "2020-06-01-23", NOW),
            (4, "b", "2020-06-01-24", None, NOW),
            (5, "b", "2020-06-01-23", "2020-06-01-25", NOW),
            (6, None, "2020-06-01-23", None, NOW),
            (7, "b", None, "2020-06-01-20", NOW),
        ],
    )
    got = {
        r.request_id: (r.start_hour, r.end_hour, r.is_valid, r.error)
        for r in resolve_windows(reqs).collect()
    }
    assert got[1] == ("2020-06-01-08", "2020-06-01-09", True, None)
    assert got[2] == ("2020-06-01-23", "2020-06-02-00", True, None)
    assert got[3] == (None, "2020-06-01-23", False, "start")
    assert got[4] == (None, None, False, "start")
    assert got[5] == ("2020-06-01-23", None, False, "end")
    assert got[6] == ("2020-06-01-23", "2020-06-02-00", False, "bucket")
    # A reversed range is valid; it simply asks for no hour.
    assert got[7] == ("2020-06-01-08", "2020-06-01-20", True, None)
