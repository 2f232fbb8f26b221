"""Ranking jobs that read dump files and write report files.

The hour is a column, so a backfill of any number of hours is one plan: one
scan of all pending dumps, one exclusion join, one grouped top-n per hour and
site, and one hour-partitioned write.  Before anything is read the job lists
the report store, keeps only the hours without a report file, and checks that
each of their dumps exists; a missing dump fails the run before any write and
the error names every such hour.

Report store layout: ``<base>/datetime=yyyy-MM-dd-HH/part-*.csv.gz``, one
sorted gzip file per hour.  An hour counts as written when its directory holds
a data file; leftovers of a stopped write (``_temporary/``, an empty marker)
do not count, and the rerun replaces them.

Dump layout: ``dated`` is ``<root>/yyyy/yyyy-MM/pageviews-yyyyMMdd-HH0000.gz``
as published; ``flat`` is ``<root>/pageviews-...gz`` as staged.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.hours import dump_file_name, dump_url, parse_hour_key
from viewrank.operators.daily import hourly_view_table
from viewrank.operators.exclusion import blocked_rows, exclude_blocked
from viewrank.operators.quality import dump_quality, quality_of_parsed
from viewrank.operators.ranking import top_pages, with_hour
from viewrank.operators.trends import day_top_pages
from viewrank.plans import requests as rq
from viewrank.plans import store
from viewrank.schemas import DEFAULT_TOP_N, report_order
from viewrank.sinks.tables import write_day_table
from viewrank.sinks.text import write_day_reports, write_delimited, write_hour_partitioned, write_report_hours
from viewrank.sources.listing import report_files, written_hours
from viewrank.sources.staging import check_files, probe_files, stage_files
from viewrank.sources.text import parse_lines, read_blocklist, read_delimited, read_dump_lines, read_hourly_dumps, read_reports

_KEY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}")


class MissingDumpsError(RuntimeError):
    """Raised when hours to rank have no dump; carries the hour keys."""

    def __init__(self, hours: list[str]):
        self.hours = sorted(hours)
        super().__init__("no dump for hours: " + ", ".join(self.hours))


class UnreadableDumpsError(RuntimeError):
    """Raised when dumps can't be read to their end; carries the hour keys.  All other hours are written."""

    def __init__(self, hours: list[str]):
        self.hours = sorted(hours)
        super().__init__("unreadable dumps for hours: " + ", ".join(self.hours))


class RejectedDumpsError(RuntimeError):
    """Raised when dumps fail the quality gate, after all others are ranked.

    ``hours`` are the rejected hours, ``damaged`` those whose dump can't be read, ``quality`` all dumps' figures.
    """

    def __init__(self, hours: list[str], damaged: list[str], quality: DataFrame):
        self.hours, self.damaged, self.quality = hours, damaged, quality
        named = [f"{why}: {', '.join(keys)}" for why, keys in (("too many malformed lines", hours), ("unreadable", damaged)) if keys]
        super().__init__("rejected dumps for hours with " + "; ".join(named))


class MissingBlocklistError(RuntimeError):
    """Raised when the exclusion list can't be fetched; nothing is written then."""


def parse_key(key: str) -> dt.datetime:
    """A ``yyyy-MM-dd-HH`` argument as a datetime, or ValueError."""
    if not isinstance(key, str) or not _KEY.fullmatch(key):
        raise ValueError(f"not a yyyy-MM-dd-HH hour key: {key!r}")
    return dt.datetime.strptime(key, "%Y-%m-%d-%H")


def default_window(now: dt.datetime) -> tuple[str, str]:
    """The hour one day before ``now`` (cut to the hour) and the hour after it."""
    start = (now - dt.timedelta(hours=24)).replace(minute=0, second=0, microsecond=0)
    end = start + dt.timedelta(hours=1)
    return start.strftime("%Y-%m-%d-%H"), end.strftime("%Y-%m-%d-%H")


def range_hours(spark: SparkSession, start_key: str, end_key: str) -> DataFrame:
    """``hour, datetime`` for every hour of ``[start_key, end_key)``; empty when reversed."""
    parse_key(start_key)
    parse_key(end_key)
    bounds = spark.createDataFrame([(start_key, end_key)], "start_key STRING, end_key STRING").select(
        parse_hour_key("start_key").alias("start_ts"), parse_hour_key("end_key").alias("end_ts")
    )
    windows = bounds.withColumn("is_valid", F.lit(True))
    return rq.expand_hours(windows).select("hour", "datetime")


def dump_location(hour: str, root: str, layout: str = "dated"):
    """Column with the dump path of ``hour`` under ``root`` in the given layout."""
    if layout == "dated":
        return dump_url(hour, root)
    if layout == "flat":
        return F.concat(F.lit(root.rstrip("/") + "/"), dump_file_name(hour))
    raise ValueError(f"unknown dump layout {layout!r}")


def rank_views(views: DataFrame, blocked: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Report rows (``datetime, domain_code, page_title, count_views``) of every hour in ``views``.

    Exclusion comes first, so lower pages move up into the report.
    """
    return top_pages(exclude_blocked(views, blocked), n)


def dump_name(key: str) -> str:
    """The name of the dump that covers the hour ``key``."""
    return f"pageviews-{parse_key(key) + dt.timedelta(hours=1):%Y%m%d-%H}0000.gz"


def views_in_range(views: DataFrame, start_key: str, end_key: str) -> DataFrame:
    """Rows of ``views`` (with ``file_name``) whose hour lies in ``[start_key, end_key)``, with ``datetime``.

    Dump names sort in time order, so the range is first a ``file_name`` range
    that Parquet can push down and use to skip row groups; the exact test on
    the derived hour then runs only on what is left.
    """

    near = views.where((F.col("file_name") >= dump_name(start_key)) & (F.col("file_name") < dump_name(end_key)))
    return with_hour(near).where((F.col("datetime") >= start_key) & (F.col("datetime") < end_key))


@dataclass
class BackfillResult:
    """What a backfill did: the hours it wrote and the hours it could not read."""

    written: list[str]
    missing: list[str]


def _locate_dumps(hours: DataFrame, dump_root: str, layout: str) -> list[tuple[str, str, bool]]:
    located = hours.withColumn("dump_path", dump_location("hour", dump_root, layout))
    probed = probe_files(located.select("datetime", "dump_path"), "dump_path")
    # One row per pending hour: a work list, not data.
    return [(r.datetime, r.dump_path, r.exists) for r in probed.collect()]


def rank_dump_hours(
    spark: SparkSession,
    paths: list[str],
    blocked: DataFrame,
    n: int = DEFAULT_TOP_N,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Report rows of every hour whose dump is among ``paths``, read in one scan."""
    views = read_hourly_dumps(spark, paths, options)
    return rank_views(views, blocked, n)


def damaged_hours(spark: SparkSession, dumps: dict[str, str]) -> list[str]:
    """The hours (of hour key to path) whose dump can't be read to its end; the executors read them."""
    rows = spark.createDataFrame(list(dumps.items()), "datetime STRING, path STRING")
    return sorted(r.datetime for r in check_files(rows, "path").where("NOT readable").collect())


def _past_damage(spark: SparkSession, dumps: dict[str, str], write: Callable[[dict[str, str]], None]) -> list[str]:
    """Run ``write`` on the dumps; where damaged ones stop it, run it on the others and return their hours."""
    try:
        write(dumps)
        return []
    except (PySparkException, Py4JJavaError):
        damaged = damaged_hours(spark, dumps)
        if not damaged:
            raise
    write({key: path for key, path in dumps.items() if key not in damaged})
    return damaged


def write_dump_hours(
    spark: SparkSession, dumps: dict[str, str], base: str, blocked: DataFrame, n: int = DEFAULT_TOP_N
) -> list[str]:
    """Rank the dumps (hour key to path) in one scan and write their reports; returns the hours.

    If that fails over damaged dumps, the other hours are written and
    :class:`UnreadableDumpsError` names the damaged ones.
    """

    def write(whole: dict[str, str]) -> None:
        if whole:
            write_report_hours(rank_dump_hours(spark, list(whole.values()), blocked, n), base, list(whole))

    if damaged := _past_damage(spark, dumps, write):
        raise UnreadableDumpsError(damaged)
    return sorted(dumps)


def rank_valid_dumps(
    spark: SparkSession,
    dumps: dict[str, str],
    base: str,
    blocked: DataFrame,
    threshold: float = 0.005,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Write the reports of the dumps (hour key to path) with few enough malformed lines.

    A dump is rejected when more than ``threshold`` of its non-blank lines are malformed.  Each dump is
    parsed once, for its quality and for its ranking.  Returns the quality of every dump
    (:func:`viewrank.operators.quality.dump_quality`).  When some are rejected or damaged, the other hours are
    written first and :class:`RejectedDumpsError` then names them, with the quality of all.
    """
    quality, rejected = [], []

    def write(whole: dict[str, str]) -> None:
        if not whole:
            return
        lines = read_dump_lines(spark, list(whole.values()))
        parsed = parse_lines(lines, keep_blank=True).drop("line").persist(StorageLevel.DISK_ONLY)
        # One row per dump: the decisions, not data.
        quality[:] = quality_of_parsed(parsed).collect()
        rejected[:] = sorted(r.datetime for r in quality if r.malformed_share is not None and r.malformed_share > threshold)
        accepted = sorted(set(whole) - set(rejected))
        rows = with_hour(parsed.where("NOT blank")).where(F.col("datetime").isin(accepted))
        if accepted:
            write_report_hours(rank_views(rows, blocked, n), base, accepted)
        parsed.unpersist()

    damaged = _past_damage(spark, dumps, write)
    schema = dump_quality(spark.createDataFrame([], "file_name STRING, line STRING")).schema
    report = spark.createDataFrame(quality, schema)
    if rejected or damaged:
        raise RejectedDumpsError(rejected, damaged, report)
    return report


def backfill_top_pages(
    spark: SparkSession,
    start_key: str,
    end_key: str,
    base: str,
    dump_root: str,
    blocked: DataFrame,
    n: int = DEFAULT_TOP_N,
    layout: str = "dated",
    fail_on_missing: bool = True,
) -> BackfillResult:
    """Rank every hour of ``[start_key, end_key)`` that has no report under ``base``.

    Hours already written are left untouched; a second identical run writes
    nothing.  With ``fail_on_missing`` a pending hour without a dump raises
    :class:`MissingDumpsError` before anything is written; without it such
    hours are skipped and reported.
    """
    hours = range_hours(spark, start_key, end_key)
    pending = store.pending_hours(
        hours.withColumn("bucket_name", F.lit("")),
        written_hours(spark, base, hours).withColumn("bucket_name", F.lit("")),
    )
    work = _locate_dumps(pending, dump_root, layout)
    missing = [key for key, _, exists in work if not exists]
    if missing and fail_on_missing:
        raise MissingDumpsError(missing)
    dumps = {key: path for key, path, exists in work if exists}
    return BackfillResult(write_dump_hours(spark, dumps, base, blocked, n), missing)


def backfill_from_source(
    spark: SparkSession,
    start_key: str,
    end_key: str,
    base: str,
    source_root: str,
    staging_dir: str,
    blocked: DataFrame,
    n: int = DEFAULT_TOP_N,
) -> BackfillResult:
    """Backfill straight from where the dumps are published.

    Lists the hours of ``[start_key, end_key)`` without a report under
    ``base``, copies each of their dumps from ``source_root`` (laid out as
    ``<root>/yyyy/yyyy-MM/``) into ``staging_dir`` on the executors, fails
    naming every hour whose dump does not exist, and otherwise ranks all staged
    copies in one scan and writes their reports.
    """
    hours = range_hours(spark, start_key, end_key)
    pending = store.pending_hours(
        hours.withColumn("bucket_name", F.lit("")),
        written_hours(spark, base, hours).withColumn("bucket_name", F.lit("")),
    )
    manifest = pending.select("datetime", dump_url("hour", source_root).alias("url"))
    # One status row per pending hour: the work list, not data.
    staged = stage_files(manifest, staging_dir).collect()
    missing = [r.datetime for r in staged if r.status == "missing"]
    if missing:
        raise MissingDumpsError(missing)
    written = write_dump_hours(spark, {r.datetime: r.path for r in staged if r.status == "copied"}, base, blocked, n)
    if damaged := [r.datetime for r in staged if r.status == "damaged"]:
        raise UnreadableDumpsError(damaged)
    return BackfillResult(written, [])


def backfill_from_urls(
    spark: SparkSession,
    start_key: str,
    end_key: str,
    base: str,
    source_root: str,
    blocklist_url: str,
    staging_dir: str,
    n: int = DEFAULT_TOP_N,
) -> dict[str, str]:
    """The whole job from published addresses: fetch the exclusion list and the dumps, write every pending hour.

    Returns what became of each hour of ``[start_key, end_key)``: ``written``; ``done``, its report was there
    already; ``missing``, no dump is published; or ``damaged``, its dump can't be read to its end.  Missing and
    damaged hours get no report and stay pending, so the next run tries them again; they stop no other
    hour.  When no hour is pending nothing is fetched.  Without the exclusion list nothing is written.
    """
    hours = range_hours(spark, start_key, end_key)
    done = written_hours(spark, base, hours).withColumn("done", F.lit(True))
    # One row per hour of the range: the work list, not data.
    states = {r.datetime: "done" if r.done else "" for r in hours.join(done, "datetime", "left").orderBy("datetime").collect()}
    pending = hours.where(F.col("datetime").isin([key for key, state in states.items() if not state]))
    if all(states.values()):
        return states
    lists = spark.createDataFrame([(blocklist_url, None)], "url STRING, datetime STRING")
    [listed] = stage_files(lists, f"{staging_dir.rstrip('/')}/exclusions", 1).collect()
    if listed.status != "copied":
        raise MissingBlocklistError(f"exclusion list {listed.status}: {blocklist_url}")
    manifest = pending.select("datetime", dump_url("hour", source_root).alias("url"))
    staged = stage_files(manifest, staging_dir).collect()
    states |= {r.datetime: "written" if r.status == "copied" else r.status for r in staged}
    dumps = {r.datetime: r.path for r in staged if r.status == "copied"}
    if dumps:
        write_dump_hours(spark, dumps, base, read_blocklist(spark, listed.path), n)
    return states


def hourly_top_pages(
    spark: SparkSession,
    hour_key: str,
    dump_path: str,
    blocked: DataFrame,
    base: str,
    n: int = DEFAULT_TOP_N,
) -> str:
    """Rank one hour's dump into one sorted gzip file under ``base/datetime=KEY``.

    Refuses to write when that hour's directory already exists.  Returns the
    directory written.
    """
    parse_key(hour_key)
    target = f"{base.rstrip('/')}/datetime={hour_key}"
    views = read_delimited(spark, dump_path).withColumn("datetime", F.lit(hour_key))
    report = rank_views(views, blocked, n).repartition(1).sortWithinPartitions(*report_order())
    write_delimited(report.select("domain_code", "page_title", "count_views"), target, max_files=1, keep_order=True)
    return target


def default_hour_run(
    spark: SparkSession,
    now: dt.datetime,
    base: str,
    dump_root: str,
    blocked: DataFrame,
    n: int = DEFAULT_TOP_N,
    layout: str = "dated",
) -> BackfillResult:
    """The scheduled run: rank the hour one day before ``now`` unless it is written."""
    start_key, end_key = default_window(now)
    return backfill_top_pages(spark, start_key, end_key, base, dump_root, blocked, n, layout)


@dataclass
class RequestsResult:
    """What serving the run requests did.

    ``written`` maps each bucket to the hours written there; ``rejected`` holds
    the invalid requests with their reason; ``missing`` the wanted hours
    without a dump with the requests that asked for them; ``damaged`` the hours
    whose dump can't be read to its end, which are written nowhere.
    """

    written: dict[str, list[str]]
    rejected: DataFrame
    missing: DataFrame
    damaged: list[str]


def backfill_requests(
    spark: SparkSession,
    requests: DataFrame,
    base_template: str,
    dump_root: str,
    blocked: DataFrame,
    n: int = DEFAULT_TOP_N,
    layout: str = "dated",
) -> RequestsResult:
    """Serve every run request: per bucket, write each wanted hour once.

    ``base_template`` gives a bucket's report base, e.g.
    ``"s3a://{bucket}/rankings/pageviews"``.  Overlapping and repeated
    requests ask once; hours written already or without a dump are not
    written.  Each hour is ranked once even when several buckets want it.
    """
    windows = rq.resolve_windows(requests)
    rejected = windows.where(~F.col("is_valid")).select("request_id", "bucket_name", "error")
    hours = rq.expand_hours(windows)
    wanted = hours.select("bucket_name", "hour", "datetime").distinct()
    buckets = [r.bucket_name for r in wanted.select("bucket_name").distinct().collect()]
    done = None
    for bucket in buckets:
        asked = wanted.where(F.col("bucket_name") == bucket)
        have = written_hours(spark, base_template.format(bucket=bucket), asked).withColumn("bucket_name", F.lit(bucket))
        done = have if done is None else done.unionByName(have)
    pending = store.pending_hours(wanted, done) if done is not None else wanted
    pending_hours = pending.select("hour", "datetime").distinct()
    work = _locate_dumps(pending_hours, dump_root, layout)
    missing_keys = [key for key, _, exists in work if not exists]
    missing = (
        hours.join(pending.select("bucket_name", "datetime"), on=["bucket_name", "datetime"], how="left_semi")
        .where(F.col("datetime").isin(missing_keys))
        .select("request_id", "bucket_name", "datetime")
    )
    # One row per bucket and pending hour: the work list, collected once.
    wishes = [(r.bucket_name, r.datetime) for r in pending.select("bucket_name", "datetime").collect()]
    written: dict[str, list[str]] = {}

    def write(dumps: dict[str, str]) -> None:
        written.clear()
        for bucket, key in sorted(wishes):
            if key in dumps:
                written.setdefault(bucket, []).append(key)
        if not written:
            return
        reports = rank_dump_hours(spark, list(dumps.values()), blocked, n).persist()

        def write_bucket(bucket: str) -> None:
            write_report_hours(reports, base_template.format(bucket=bucket), written[bucket])

        # Buckets are separate storage roots, so each gets its own write; the
        # writes are independent Spark jobs and run side by side.
        try:
            with ThreadPoolExecutor(max_workers=min(len(written), 8)) as pool:
                for done_write in [pool.submit(write_bucket, bucket) for bucket in written]:
                    done_write.result()
        finally:
            reports.unpersist()

    damaged = _past_damage(spark, {key: path for key, path, exists in work if exists}, write)
    return RequestsResult(written, rejected, missing, damaged)


def backfill_from_views(
    spark: SparkSession, views: DataFrame, blocked: DataFrame, base: str, n: int = DEFAULT_TOP_N
) -> list[str]:
    """Rank every hour of already parsed dump rows that ``base`` does not hold yet.

    ``views`` carries ``file_name``; new hours are added as new partitions and existing ones stay as
    they are.  An hour whose rows are all excluded gets an empty report.  Returns the hours written.
    """
    files = with_hour(views.select("file_name").distinct()).where("datetime IS NOT NULL")
    # One row per pending dump file: the work list, not data.
    pending = files.join(written_hours(spark, base, files), on="datetime", how="left_anti").collect()
    keys = sorted({r.datetime for r in pending})
    if keys:
        new_rows = with_hour(views.where(F.col("file_name").isin([r.file_name for r in pending])))
        write_report_hours(rank_views(new_rows, blocked, n), base, keys)
    return keys


def write_daily_reports(
    spark: SparkSession, views: DataFrame, blocked: DataFrame, base: str, n: int = DEFAULT_TOP_N
) -> None:
    """Write the daily report of each day that ``views`` (with ``file_name``) holds; other days stay."""
    write_day_reports(day_top_pages(with_hour(views).where("datetime IS NOT NULL"), blocked, n), base)


def archive_days(spark: SparkSession, views: DataFrame, base: str) -> None:
    """Merge the hourly dumps of each day in ``views`` into one table of pages with their 24 hourly counts.

    A rerun replaces the days it is given, so pass whole days.
    """
    write_day_table(hourly_view_table(with_hour(views)), base)


def refresh_hours(
    spark: SparkSession,
    views: DataFrame,
    blocked: DataFrame,
    base: str,
    start_key: str,
    end_key: str,
    n: int = DEFAULT_TOP_N,
) -> None:
    """Recompute the hours of ``[start_key, end_key)`` and replace just those partitions.

    An hour whose rows are all excluded gets an empty report.  Hours without any view rows
    keep their earlier one; every other hour directory under ``base`` is left byte for byte.
    """
    rows = views_in_range(views, start_key, end_key)
    # One row per hour to replace: the work list, not data.
    keys = [r.datetime for r in rows.select("datetime").distinct().collect()]
    write_report_hours(rank_views(rows, blocked, n), base, keys)


def rerun_hours(
    spark: SparkSession,
    views: DataFrame,
    blocked: DataFrame,
    base: str,
    hours: DataFrame,
    n: int = DEFAULT_TOP_N,
) -> None:
    """Recompute exactly the hours listed in ``hours`` (column ``datetime``) and replace them."""
    # One row per hour to rerun: the work list, not data.
    keys = [r.datetime for r in hours.select("datetime").distinct().collect() if r.datetime]
    tagged = with_hour(views.where(F.col("file_name").isin([dump_name(key) for key in keys])))
    write_hour_partitioned(rank_views(tagged, blocked, n), base)


def keep_reports_current(
    spark: SparkSession,
    start_key: str,
    end_key: str,
    base: str,
    dump_root: str,
    blocked: DataFrame,
    n: int = DEFAULT_TOP_N,
    layout: str = "dated",
) -> dict[str, str]:
    """One scheduled run that brings the reports of ``[start_key, end_key)`` up to date.

    An hour is due when it has no report, when its dump changed after its report was written, or when its report
    shows a page that is on the exclusion list now.  Returns each hour's action: ``keep`` (not due), ``write`` (due,
    no report before), ``replace`` (due, had one) or ``missing`` (due, but its dump doesn't exist; an earlier report
    stays).  A second run keeps everything and names the same missing hours.  Damaged dumps raise
    :class:`UnreadableDumpsError` after all other hours are written.
    """
    hours = range_hours(spark, start_key, end_key)
    reports = report_files(spark, base, hours).groupBy("datetime").agg(F.max("modified_at").alias("report_time"))
    dumps = probe_files(hours.select("datetime", dump_location("hour", dump_root, layout).alias("path")), "path")
    state = dumps.join(reports, "datetime", "left").orderBy("datetime")
    # One row per hour of the range: the work list, not data.
    known = state.select("datetime", "path", "exists", "report_time", (F.col("report_time") < F.col("file_time")).alias("stale")).collect()
    shown: set[str] = set()
    if any(r.report_time for r in known):
        lines = read_reports(spark, base, start_key, end_key)
        shown = {r.datetime for r in blocked_rows(lines, blocked).select("datetime").distinct().collect()}
    actions, work = {}, {}
    for r in known:
        if r.report_time and not r.stale and r.datetime not in shown:
            actions[r.datetime] = "keep"
        elif not r.exists:
            actions[r.datetime] = "missing"
        else:
            actions[r.datetime], work[r.datetime] = "replace" if r.report_time else "write", r.path
    if work:
        write_dump_hours(spark, work, base, blocked, n)
    return actions


def stale_hours(listing: DataFrame, dump_rows: DataFrame, bucket: str) -> DataFrame:
    """Hours of ``bucket`` whose report was written before their dump was staged."""
    stale = store.stale_report_hours(listing, store.dump_files(dump_rows))
    return stale.where(F.col("bucket_name") == bucket).select("datetime")

