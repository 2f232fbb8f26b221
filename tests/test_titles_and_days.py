"""Titles in other encodings, daily reports, the archive of days and device shares, with results written by hand."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import multiset
from tests.test_store_and_pipeline import _file_state
from viewrank.jobs import pipeline
from viewrank.operators.daily import device_shares, hourly_view_table
from viewrank.operators.ranking import with_hour
from viewrank.operators.titles import encoding_gaps, plain_title
from viewrank.plans.requests import expand_hours, resolve_windows
from viewrank.sinks.tables import read_day_table
from viewrank.sources.text import read_day_reports

VIEWS = "file_name STRING, domain_code STRING, page_title STRING, count_views BIGINT"
PAIRS = "domain_code STRING, page_title STRING"


def _name(day, end_hour):
    return f"pageviews-202006{day:02d}-{end_hour:02d}0000.gz"


def test_plain_titles():
    cases = {"Caf%c3%a9": "Café", "Caf%25C3%25A9": "Café", "Cafe\u0301": "Café", "a+b_c": "a+b_c", "100%": "100%", "%zz": "%zz",
             "%FF": "%FF", "%C3%A9%FF": "%C3%A9%FF", "%25": "%", "%2541": "A", "": "", "%C3x%A9": "%C3x%A9"}
    assert {title: plain_title(title) for title in cases} == cases


def test_pages_that_escape_the_exclusion_list(spark):
    rows = [("en", "Caf%c3%a9", 3), ("en", "Caf%c3%a9", None), ("en", "Café", 7), ("de", "Caf%c3%a9", 1), ("en", None, 1), (None, "Café", 1),
            ("en", "CAF%C3%89", 1), ("en", "Plain", 2), ("en", "Pl%61in", None)]
    views = spark.createDataFrame([("f", *r) for r in rows], VIEWS)
    blocked = spark.createDataFrame([("en", "Café"), ("en", "Café"), ("en", "Caf%25C3%25A9"), ("en", None), (None, "Café"), ("en", "Plain")], PAIRS)
    gaps = encoding_gaps(views, blocked)
    assert multiset(gaps.collect()) == multiset(
        [("en", "Caf%c3%a9", "Café", 2, 3), ("en", "Caf%c3%a9", "Caf%25C3%25A9", 2, 3), ("en", "Pl%61in", "Plain", 1, None)]
    )
    assert encoding_gaps(views, blocked.union(gaps.select("domain_code", "page_title"))).count() == 0


def test_daily_reports_replace_their_days_only(spark, workdir):
    blocked = spark.createDataFrame([("en", "No")], PAIRS)
    rows = [(_name(1, 1), "en", "A", 5), (_name(1, 5), "en", "B", 4), (_name(2, 0), "en", "B", 3), (_name(1, 9), "en", "No", 99),
            (_name(1, 9), None, None, None), (_name(2, 1), "en", "C", 1), ("odd name", "en", "D", 9)]
    pipeline.write_daily_reports(spark, spark.createDataFrame(rows, VIEWS), blocked, workdir, n=2)
    first = [("2020-06-01", None, 1, None, None), ("2020-06-01", "en", 1, "B", 7), ("2020-06-01", "en", 2, "A", 5)]
    assert multiset(read_day_reports(spark, workdir).collect()) == multiset([*first, ("2020-06-02", "en", 1, "C", 1)])
    kept = {path: state for path, state in _file_state(workdir).items() if "day=2020-06-01" in path}
    assert len([path for path in kept if path.endswith(".gz")]) == 1
    pipeline.write_daily_reports(spark, spark.createDataFrame([(_name(2, 1), "en", "E", 8)], VIEWS), blocked, workdir)
    assert multiset(read_day_reports(spark, workdir).collect()) == multiset([*first, ("2020-06-02", "en", 1, "E", 8)])
    assert kept.items() <= _file_state(workdir).items()


def test_archive_holds_24_counts_a_day(spark, workdir):
    rows = [(_name(1, 1), "en", "A", 5), (_name(1, 1), "en", "A", -2), (_name(2, 0), "en", "A", 4), (_name(1, 1), "en", None, None), (_name(2, 3), "en", "A", 1)]
    base = os.path.join(workdir, "archive")
    pipeline.archive_days(spark, spark.createDataFrame(rows, VIEWS), base)
    none = [None] * 24
    one = [("2020-06-01", "en", "A", 7, [3, *none[:22], 4]), ("2020-06-01", "en", None, None, none)]
    found = lambda: sorted((tuple(r) for r in read_day_table(spark, base).collect()), key=str)
    assert found() == sorted([*one, ("2020-06-02", "en", "A", 1, [None, None, 1, *none[:21]])], key=str)
    pipeline.archive_days(spark, spark.createDataFrame([(_name(2, 1), "de", "B", 2)], VIEWS), base)
    assert found() == sorted([*one, ("2020-06-02", "de", "B", 2, [2, *none[:23]])], key=str)


def test_archive_sums_pages_in_small_portions(spark):
    rows = spark.range(0, 8000, 1, 1).select(
        F.lit("2020-06-01-05").alias("datetime"), F.lit("en").alias("domain_code"), F.col("id").cast("string").alias("page_title"), F.col("id").alias("count_views")
    )
    table = hourly_view_table(rows)
    assert "REPARTITION_BY_NUM" in table._jdf.queryExecution().executedPlan().toString()
    assert table.count() == 8000


def test_device_shares(spark):
    rows = [("en", "A", 6), ("en.m", "A", 2), ("en.m", "B", 5), ("en.d", "A", 1), ("de", "C", 3), ("en", "Z", 0), ("en.m", None, 4), ("en", "No", 1), ("en.m", "No", 3)]
    views = with_hour(spark.createDataFrame([(_name(1, 1), *r) for r in rows], VIEWS))
    shares = device_shares(views, spark.createDataFrame([("en", "No")], PAIRS))
    assert multiset(shares.collect()) == multiset(
        [("2020-06-01", "en", "A", 6, 2, 0.25), ("2020-06-01", "en", "B", 0, 5, 1.0), ("2020-06-01", "en", "Z", 0, 0, None),
         ("2020-06-01", "en", "No", 1, 3, 0.75)]
    )


def test_a_request_for_all_years(spark):
    requests = spark.createDataFrame(
        [(1, "b", "0001-01-01-00", "9999-12-31-23", dt.datetime(2020, 6, 1)), (2, "b", "2020-06-01-22", "2020-06-02-01", dt.datetime(2020, 6, 1))],
        "request_id BIGINT, bucket_name STRING, start_key STRING, end_key STRING, requested_at TIMESTAMP_NTZ",
    )
    hours = expand_hours(resolve_windows(requests))
    assert [r.datetime for r in hours.where("request_id = 2").collect()] == ["2020-06-01-22", "2020-06-01-23", "2020-06-02-00"]
    assert hours.where("request_id = 1").count() == 3_652_059 * 24 - 1
