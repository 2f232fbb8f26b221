"""Report store state, backfills, refreshes, staging and streams on small made-up files."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import os

import pytest

from tests.conftest import multiset
from viewrank.jobs import pipeline
from viewrank.sources.staging import stage_files
from viewrank.sources.text import read_hourly_dumps, read_report_lines, read_reports
from viewrank.streaming import dumps as streams

LISTING_DDL = "path STRING, length BIGINT, modified_at TIMESTAMP_NTZ"
T0 = dt.datetime(2020, 6, 1, 12, 0)


def _dump(root, hour_key, lines, dated=True):
    end = dt.datetime.strptime(hour_key, "%Y-%m-%d-%H") + dt.timedelta(hours=1)
    name = f"pageviews-{end:%Y%m%d-%H}0000.gz"
    folder = os.path.join(root, f"{end:%Y}", f"{end:%Y-%m}") if dated else root
    os.makedirs(folder, exist_ok=True)
    with gzip.open(os.path.join(folder, name), "wb") as out:
        out.write(("\n".join(lines) + "\n").encode())
    return os.path.join(folder, name)


def _blocked(spark):
    return spark.createDataFrame([("en", "Blocked"), ("en", "Blocked")], "domain_code STRING, page_title STRING")


def _file_state(base):
    out = {}
    for dirpath, _, files in os.walk(base):
        for f in files:
            p = os.path.join(dirpath, f)
            out[p] = (os.path.getsize(p), os.path.getmtime(p))
    return out


def test_backfill_skips_written_hours_and_reruns_are_no_ops(spark, workdir):
    # Made-up dumps and a made-up store left half-written by a stopped run.
    dumps = os.path.join(workdir, "dumps")
    base = os.path.join(workdir, "store", "reports")
    for h in range(4):
        _dump(dumps, f"2020-06-01-{h:02d}", [f"en P{h} {10 + h} 0", "en Blocked 99 0", f"de Q{h} 1 0", "en Z 1 0"])
    # Hour 00 is written; hour 01 only holds leftovers of a stopped write.
    done = os.path.join(base, "datetime=2020-06-01-00")
    os.makedirs(done)
    with open(os.path.join(done, "part-00000-x.csv.gz"), "wb") as out:
        out.write(b"old")
    os.makedirs(os.path.join(base, "datetime=2020-06-01-01", "_temporary", "0"))
    with open(os.path.join(base, "datetime=2020-06-01-01", "_temporary", "0", "part-1"), "wb") as out:
        out.write(b"partial")
    before = _file_state(done)
    result = pipeline.backfill_top_pages(spark, "2020-06-01-00", "2020-06-01-04", base, dumps, _blocked(spark), n=1)
    assert result.written == ["2020-06-01-01", "2020-06-01-02", "2020-06-01-03"]
    assert _file_state(done) == before
    assert not os.path.exists(os.path.join(base, "datetime=2020-06-01-01", "_temporary"))
    lines = read_report_lines(spark, [f"{base}/datetime=2020-06-01-0{h}" for h in (1, 2, 3)]).collect()
    assert multiset(lines) == multiset(
        [(f"2020-06-01-0{h}", i + 1, d, t, c) for h in (1, 2, 3) for i, (d, t, c) in enumerate(
            [("de", f"Q{h}", 1), ("en", f"P{h}", 10 + h)])]
    )
    snapshot = _file_state(base)
    again = pipeline.backfill_top_pages(spark, "2020-06-01-00", "2020-06-01-04", base, dumps, _blocked(spark), n=1)
    assert again.written == [] and _file_state(base) == snapshot


def test_backfill_fails_on_missing_dumps_before_writing(spark, workdir):
    dumps = os.path.join(workdir, "dumps")
    base = os.path.join(workdir, "reports")
    _dump(dumps, "2020-06-01-00", ["en A 1 0"])
    with pytest.raises(pipeline.MissingDumpsError) as err:
        pipeline.backfill_top_pages(spark, "2020-06-01-00", "2020-06-01-03", base, dumps, _blocked(spark))
    assert err.value.hours == ["2020-06-01-01", "2020-06-01-02"]
    assert not os.path.exists(base)


def test_empty_or_reversed_range_writes_nothing(spark, workdir):
    base = os.path.join(workdir, "reports")
    for start, end in (("2020-06-01-03", "2020-06-01-03"), ("2020-06-01-05", "2020-06-01-03")):
        assert pipeline.backfill_top_pages(spark, start, end, base, workdir, _blocked(spark)).written == []
    assert not os.path.exists(base)
    with pytest.raises(ValueError):
        pipeline.backfill_top_pages(spark, "2020-06-01-3", "2020-06-01-05", base, workdir, _blocked(spark))


def test_single_hour_job_refuses_an_existing_directory(spark, workdir):
    path = _dump(workdir, "2020-06-01-23", ["en A 3 0", "en Blocked 9 0", "en B 3 0", "fr C 1 0"], dated=False)
    base = os.path.join(workdir, "reports")
    target = pipeline.hourly_top_pages(spark, "2020-06-01-23", path, _blocked(spark), base, n=2)
    assert target.endswith("datetime=2020-06-01-23")
    rows = read_report_lines(spark, target).orderBy("line_no").collect()
    assert [(r.line_no, r.domain_code, r.page_title, r.count_views) for r in rows] == [
        (1, "en", "A", 3), (2, "en", "B", 3), (3, "fr", "C", 1)
    ]
    with pytest.raises(Exception):
        pipeline.hourly_top_pages(spark, "2020-06-01-23", path, _blocked(spark), base, n=2)


def test_default_run_takes_the_hour_a_day_before_now(spark, workdir):
    dumps = os.path.join(workdir, "dumps")
    _dump(dumps, "2020-06-01-08", ["en A 1 0"])
    base = os.path.join(workdir, "reports")
    result = pipeline.default_hour_run(spark, dt.datetime(2020, 6, 2, 8, 41), base, dumps, _blocked(spark))
    assert result.written == ["2020-06-01-08"]
    assert pipeline.default_hour_run(spark, dt.datetime(2020, 6, 2, 8, 5), base, dumps, _blocked(spark)).written == []


def test_requests_are_served_once_per_bucket(spark, workdir):
    dumps = os.path.join(workdir, "dumps")
    for h in range(3):
        _dump(dumps, f"2020-06-01-{h:02d}", [f"en P{h} 1 0"])
    template = os.path.join(workdir, "store", "{bucket}", "reports")
    os.makedirs(os.path.join(template.format(bucket="a"), "datetime=2020-06-01-00"))
    with open(os.path.join(template.format(bucket="a"), "datetime=2020-06-01-00", "part-0.csv.gz"), "wb") as out:
        out.write(b"x")
    now = dt.datetime(2020, 6, 2, 0, 0)
    requests = spark.createDataFrame(
        [
            (1, "a", "2020-06-01-00", "2020-06-01-02", now),
            (2, "a", "2020-06-01-01", "2020-06-01-04", now),
            (3, "b", "2020-06-01-01", "", now),
            (4, "b", "2020-06-01-01x", None, now),
        ],
        "request_id BIGINT, bucket_name STRING, start_key STRING, end_key STRING, requested_at TIMESTAMP_NTZ",
    )
    result = pipeline.backfill_requests(spark, requests, template, dumps, _blocked(spark))
    assert result.written == {"a": ["2020-06-01-01", "2020-06-01-02"], "b": ["2020-06-01-01"]}
    assert [tuple(r) for r in result.rejected.collect()] == [(4, "b", "start")]
    assert sorted(tuple(r) for r in result.missing.collect()) == [(2, "a", "2020-06-01-03")]


def test_refresh_replaces_only_hours_with_new_rows(spark, workdir):
    base = os.path.join(workdir, "reports")
    old = spark.createDataFrame(
        [("2020-06-01-00", "en", "Old0", 1), ("2020-06-01-01", "en", "Old1", 1), ("2020-06-01-05", "en", "Old5", 1),
         ("2020-06-01-02", "en", "Old2", 1)],
        "datetime STRING, domain_code STRING, page_title STRING, count_views BIGINT",
    )
    from viewrank.sinks.text import write_hour_partitioned

    write_hour_partitioned(old, base)
    views = spark.createDataFrame(
        [("pageviews-20200601-010000.gz", "en", "New0", 5), ("pageviews-20200601-060000.gz", "en", "New5", 5),
         ("pageviews-20200601-030000.gz", "en", "Blocked", 9)],
        "file_name STRING, domain_code STRING, page_title STRING, count_views BIGINT",
    )
    pipeline.refresh_hours(spark, views, _blocked(spark), base, "2020-06-01-00", "2020-06-01-03")
    assert multiset(read_reports(spark, base).collect()) == multiset(
        [("2020-06-01-00", "en", "New0", 5), ("2020-06-01-01", "en", "Old1", 1), ("2020-06-01-05", "en", "Old5", 1)]
    )
    keys = pipeline.backfill_from_views(spark, views, _blocked(spark), base)
    assert keys == []
    more = views.union(spark.createDataFrame([("pageviews-20200601-100000.gz", "de", "X", 2)], views.schema))
    assert pipeline.backfill_from_views(spark, more, _blocked(spark), base) == ["2020-06-01-09"]


def test_staging_copies_whole_files_and_reports_missing(spark, workdir):
    source = os.path.join(workdir, "src")
    path = _dump(source, "2020-06-01-00", ["en A 1 0"])
    manifest = spark.createDataFrame(
        [(f"file://{path}", "2020-06-01-00"), (f"file://{source}/none/pageviews-20200601-020000.gz", "2020-06-01-01")],
        "url STRING, datetime STRING",
    )
    target = os.path.join(workdir, "staged")
    rows = {r.datetime: r for r in stage_files(manifest, target, parallelism=2).collect()}
    assert rows["2020-06-01-00"].status == "copied" and rows["2020-06-01-00"].bytes == os.path.getsize(path)
    assert rows["2020-06-01-01"].status == "missing" and rows["2020-06-01-01"].bytes is None
    assert sorted(os.listdir(target)) == ["pageviews-20200601-010000.gz"]
    assert read_hourly_dumps(spark, rows["2020-06-01-00"].path).collect()[0].page_title == "A"


def test_streams_resume_and_take_each_line_once(spark, workdir):
    landing = os.path.join(workdir, "landing")
    table, progress, reports, progress2 = (os.path.join(workdir, d) for d in ("table", "p1", "reports", "p2"))
    os.makedirs(landing)
    _dump(landing, "2020-06-01-01", ["en A 2 0", "en Blocked 9 0", "en A 2 0"], dated=False)
    _dump(landing, "2020-06-01-02", ["de B 1 0"], dated=False)
    streams.stage_dump_rows(spark, landing, table, progress)
    streams.rank_arriving_dumps(spark, landing, _blocked(spark), reports, progress2)
    # A late dump for an earlier hour arrives after a restart.
    _dump(landing, "2020-06-01-00", ["fr C 5 0"], dated=False)
    streams.stage_dump_rows(spark, landing, table, progress)
    streams.rank_arriving_dumps(spark, landing, _blocked(spark), reports, progress2)
    streams.stage_dump_rows(spark, landing, table, progress)
    rows = streams.read_staged_rows(spark, table).collect()
    assert multiset((r.datetime, r.domain_code, r.page_title, r.count_views) for r in rows) == multiset(
        [("2020-06-01-01", "en", "A", 2), ("2020-06-01-01", "en", "Blocked", 9), ("2020-06-01-01", "en", "A", 2),
         ("2020-06-01-02", "de", "B", 1), ("2020-06-01-00", "fr", "C", 5)]
    )
    lines = read_report_lines(spark, reports).collect()
    assert multiset(lines) == multiset(
        [("2020-06-01-01", 1, "en", "A", 2), ("2020-06-01-01", 2, "en", "A", 2), ("2020-06-01-02", 1, "de", "B", 1),
         ("2020-06-01-00", 1, "fr", "C", 5)]
    )


def test_a_row_of_nulls_is_a_line_like_any_other(spark, workdir):
    from viewrank.sinks.text import write_hour_partitioned

    rows = [("2020-06-01-00", None, None, None), ("2020-06-01-00", "en", "A", 3)]
    write_hour_partitioned(spark.createDataFrame(rows, "datetime STRING, domain_code STRING, page_title STRING, count_views BIGINT"), workdir)
    assert multiset(read_reports(spark, workdir).collect()) == multiset(rows)
    assert multiset(read_report_lines(spark, workdir).collect()) == multiset([("2020-06-01-00", i, *r[1:]) for i, r in enumerate(rows, 1)])


def test_a_dump_older_than_a_week_is_still_streamed(spark, workdir):
    landing, table, progress = (os.path.join(workdir, d) for d in ("landing", "table", "progress"))
    for hour, age in (("2020-06-01-02", 0), ("2020-06-01-03", 0), ("2020-06-01-00", 10)):
        path = _dump(landing, hour, ["en A 1 0"], dated=False)
        at = dt.datetime.now().timestamp() - age * 86_400
        os.utime(path, (at, at))
        streams.stage_dump_rows(spark, landing, table, progress)
    assert streams.read_staged_rows(spark, table).count() == 3



def test_backfill_from_source_stages_then_ranks(spark, workdir):
    source = os.path.join(workdir, "published")
    base = os.path.join(workdir, "reports")
    staging = os.path.join(workdir, "staging")
    for h in range(3):
        _dump(source, f"2020-06-01-{h:02d}", [f"en P{h} {h + 1} 0", "en Blocked 9 0"])
    result = pipeline.backfill_from_source(
        spark, "2020-06-01-00", "2020-06-01-03", base, f"file://{source}", staging, _blocked(spark)
    )
    assert result.written == ["2020-06-01-00", "2020-06-01-01", "2020-06-01-02"]
    assert sorted(os.listdir(staging)) == [f"pageviews-20200601-0{h}0000.gz" for h in (1, 2, 3)]
    lines = read_report_lines(spark, base).collect()
    assert multiset(lines) == multiset([(f"2020-06-01-0{h}", 1, "en", f"P{h}", h + 1) for h in range(3)])
    with pytest.raises(pipeline.MissingDumpsError) as err:
        pipeline.backfill_from_source(
            spark, "2020-06-01-02", "2020-06-01-05", base, f"file://{source}", staging, _blocked(spark)
        )
    assert err.value.hours == ["2020-06-01-03", "2020-06-01-04"]


def test_all_pending_hours_are_read_in_one_scan(spark, workdir):
    paths = [_dump(workdir, f"2020-06-01-{h:02d}", [f"en P{h} 1 0"], dated=False) for h in range(4)]
    listed = os.path.join(workdir, "blocked.parquet")
    _blocked(spark).write.parquet(listed)
    plan = pipeline.rank_dump_hours(spark, paths, spark.read.parquet(listed))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan csv" in line]
    assert len(scans) == 1
    assert "WindowGroupLimit" in plan and "BroadcastHashJoin" in plan


def test_staging_twice_leaves_whole_files_only(spark, workdir):
    source = os.path.join(workdir, "src")
    paths = [_dump(source, f"2020-06-01-{h:02d}", [f"en P{h} 1 0"] * 50) for h in range(3)]
    manifest = spark.createDataFrame(
        [(f"file://{p}", f"2020-06-01-{h:02d}") for h, p in enumerate(paths)], "url STRING, datetime STRING"
    )
    target = os.path.join(workdir, "staged")
    first = sorted(tuple(r) for r in stage_files(manifest, target, parallelism=2).collect())
    second = sorted(tuple(r) for r in stage_files(manifest, target, parallelism=3).collect())
    assert first == second
    assert sorted(os.listdir(target)) == sorted(os.path.basename(p) for p in paths)
    assert all(os.path.getsize(os.path.join(target, os.path.basename(p))) == os.path.getsize(p) for p in paths)
