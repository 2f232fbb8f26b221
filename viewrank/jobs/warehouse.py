"""Jobs over the staged tables: rankings, control totals, and run planning.

Each job takes a session and the folder of Parquet tables
(``page_views, dump_lines, blocked_pages, run_requests, output_listing,
prior_reports``) and returns a lazy DataFrame.  Beside each job is the same
result written as DuckDB SQL over views named after the tables; the tests run
both and compare them row for row.

* ``page_views`` rows come from dump files; a row's ``datetime`` is the time
  in its file name minus one hour.
* Reports keep the 25 most viewed pages of each site and hour, by views
  descending then title in code-point order, nulls last on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.hours import dump_file_name, parse_hour_key
from viewrank.operators import daily, titles, trends
from viewrank.operators.exclusion import exclude_blocked
from viewrank.operators.ranking import number_rows, sort_positions, top_n, top_pages, with_hour
from viewrank.operators.totals import (
    blocked_pair_hits,
    domain_hour_profile,
    excluded_totals,
    report_hits,
    stage_totals,
)
from viewrank.plans import requests as rq
from viewrank.plans import store
from viewrank.schemas import DEFAULT_TOP_N, rank_order
from viewrank.sources.tables import (
    BLOCKED_PAGES,
    DUMP_LINES,
    OUTPUT_LISTING,
    PAGE_VIEWS,
    PRIOR_REPORTS,
    RUN_REQUESTS,
    read_table,
)

# Root the planning reports use for dump locations.
PLANNING_DUMP_ROOT = "https://dumps.example.org/pageviews"

# DuckDB: the hour key of a page_views row, from its dump file name.
_SQL_HOUR_OF_FILE = (
    "strftime(strptime(regexp_extract(file_name, '^pageviews-([0-9]{8}-[0-9]{2})0000[.]gz$', 1), "
    "'%Y%m%d-%H') - INTERVAL 1 HOUR, '%Y-%m-%d-%H')"
)
# DuckDB: page_views with their hour.
_SQL_VIEWS = f"views AS (SELECT {_SQL_HOUR_OF_FILE} AS datetime, * FROM page_views)"
# DuckDB: page_views rows no exclusion pair matches.
_SQL_KEPT = (
    "kept AS (SELECT * FROM views v WHERE NOT EXISTS (SELECT 1 FROM blocked_pages b "
    "WHERE b.domain_code = v.domain_code AND b.page_title = v.page_title))"
)
# DuckDB: rank of each row in its hour and site.
_SQL_RANK = (
    "row_number() OVER (PARTITION BY datetime, domain_code "
    "ORDER BY count_views DESC NULLS LAST, page_title ASC NULLS LAST)"
)
# DuckDB: run requests resolved to validated half-open hour ranges.
_SQL_WINDOWS = """
resolved AS (
  SELECT request_id, bucket_name, requested_at, end_key,
         CASE WHEN start_key IS NULL THEN date_trunc('hour', requested_at - INTERVAL 24 HOUR)
              WHEN regexp_full_match(start_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(start_key, '%Y-%m-%d-%H') END AS s
  FROM run_requests),
windows AS (
  SELECT *, s IS NOT NULL AND e IS NOT NULL AND bucket_name IS NOT NULL AS is_valid
  FROM (SELECT *, CASE WHEN end_key IS NULL OR end_key = '' THEN s + INTERVAL 1 HOUR
                       WHEN regexp_full_match(end_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}')
                       THEN try_strptime(end_key, '%Y-%m-%d-%H') END AS e
        FROM resolved)),
hours AS (
  SELECT request_id, bucket_name, requested_at, h, strftime(h, '%Y-%m-%d-%H') AS datetime
  FROM (SELECT *, unnest(range(s, e, INTERVAL 1 HOUR)) AS h FROM windows WHERE is_valid))"""
# DuckDB: report data files in the listing, with their bucket and hour.
_SQL_LISTED = r"""
listed AS (
  SELECT regexp_extract(path, '^[A-Za-z][A-Za-z0-9+.-]*://([^/]+)/rankings/pageviews/datetime=([^/]*)/(.*)$', 1) AS bucket_name,
         regexp_extract(path, '^[A-Za-z][A-Za-z0-9+.-]*://([^/]+)/rankings/pageviews/datetime=([^/]*)/(.*)$', 2) AS datetime,
         regexp_extract(path, '^[A-Za-z][A-Za-z0-9+.-]*://([^/]+)/rankings/pageviews/datetime=([^/]*)/(.*)$', 3) AS rest,
         length, modified_at
  FROM output_listing
  WHERE regexp_matches(path, '^[A-Za-z][A-Za-z0-9+.-]*://([^/]+)/rankings/pageviews/datetime=([^/]*)/(.*)$')
    AND regexp_full_match(regexp_extract(path, 'datetime=([^/]*)/', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(regexp_extract(path, 'datetime=([^/]*)/', 1), '%Y-%m-%d-%H') IS NOT NULL),
done AS (
  SELECT DISTINCT bucket_name, datetime FROM listed
  WHERE rest <> '' AND NOT contains(rest, '/') AND NOT starts_with(rest, '_') AND NOT starts_with(rest, '.'))"""


def _views(spark: SparkSession, folder: str) -> DataFrame:
    return with_hour(read_table(spark, folder, PAGE_VIEWS))


def _blocked(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BLOCKED_PAGES)


def _hours(spark: SparkSession, folder: str) -> DataFrame:
    return rq.expand_hours(rq.resolve_windows(read_table(spark, folder, RUN_REQUESTS)))


# --- exclusion and ranking -------------------------------------------------

BLACKLIST_ANTI_JOIN_SQL = f"WITH {_SQL_VIEWS}, {_SQL_KEPT} SELECT * EXCLUDE (datetime) FROM kept"


def blacklist_anti_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every page_views row no exclusion pair matches, all columns unchanged."""
    views = read_table(spark, folder, PAGE_VIEWS)
    return exclude_blocked(views, _blocked(spark, folder)).select(*views.columns)


RANK_IN_DOMAIN_SQL = f"""WITH {_SQL_VIEWS}
SELECT datetime, domain_code, page_title, count_views, CAST({_SQL_RANK} AS INTEGER) AS rank FROM views"""


def rank_in_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Every page_views row with its rank (INT) in its hour and site; no exclusion.

    Every row keeps its rank, so nothing can be cut before the shuffle; a site
    too large for one task is numbered over a range-partitioned sort, which
    spreads it over many tasks.
    """
    views = _views(spark, folder).select("datetime", "domain_code", "page_title", "count_views")
    numbered = number_rows(views, ["datetime", "domain_code"], rank_order(), "rank")
    return numbered.withColumn("rank", F.col("rank").cast("int"))


FILTER_RANK_SQL = f"""WITH {_SQL_VIEWS},
ranked AS (SELECT datetime, domain_code, page_title, count_views, CAST({_SQL_RANK} AS INTEGER) AS rank FROM views)
SELECT * FROM ranked WHERE rank <= 25"""


def filter_rank(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Ranked page_views rows whose rank is at most ``n``, rank kept."""
    views = _views(spark, folder).select("datetime", "domain_code", "page_title", "count_views")
    return top_n(views, n, keep_rank=True)


PROJECT_REPORT_SQL = f"""WITH {_SQL_VIEWS},
ranked AS (SELECT datetime, domain_code, page_title, count_views, {_SQL_RANK} AS rank FROM views)
SELECT datetime, domain_code, page_title, count_views FROM ranked WHERE rank <= 25"""


def project_report(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The rows of :func:`filter_rank` without the rank column."""
    return filter_rank(spark, folder, n).drop("rank")


TOP_N_PER_DOMAIN_SQL = PROJECT_REPORT_SQL


def top_n_per_domain(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` most viewed page_views rows of each site and hour, without exclusion."""
    return top_pages(_views(spark, folder), n)


SORT_REPORT_SQL = f"""WITH {_SQL_VIEWS}
SELECT datetime,
       row_number() OVER (PARTITION BY datetime ORDER BY domain_code ASC NULLS FIRST,
                          count_views DESC NULLS LAST, page_title ASC NULLS LAST) AS line_no,
       domain_code, page_title, count_views
FROM views"""


def sort_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every page_views row with its line number in its hour's report order."""
    views = _views(spark, folder).select("datetime", "domain_code", "page_title", "count_views")
    return sort_positions(views).select("datetime", "line_no", "domain_code", "page_title", "count_views")


TOP_PAGES_ALL_HOURS_SQL = f"""WITH {_SQL_VIEWS}, {_SQL_KEPT},
ranked AS (SELECT *, CAST({_SQL_RANK} AS INTEGER) AS rank FROM kept)
SELECT datetime, domain_code, rank, page_title, count_views FROM ranked WHERE rank <= 25"""


def top_pages_all_hours(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Every hour's report rows at once: exclusion first, then the top ``n`` per site."""
    kept = exclude_blocked(_views(spark, folder), _blocked(spark, folder))
    return top_pages(kept, n, keep_rank=True).select("datetime", "domain_code", "rank", "page_title", "count_views")


# --- control totals and profiles ---------------------------------------------

_SQL_STAGES = f"""WITH {_SQL_VIEWS}, {_SQL_KEPT},
top AS (SELECT * FROM (SELECT *, {_SQL_RANK} AS rank FROM kept) WHERE rank <= 25),
stages AS (SELECT 'scan' AS stage, datetime, count_views FROM views
           UNION ALL SELECT 'kept', datetime, count_views FROM kept
           UNION ALL SELECT 'top', datetime, count_views FROM top)"""

CONTROL_TOTALS_SQL = f"""{_SQL_STAGES}
SELECT s.stage, count(t.stage) AS row_count, CAST(sum(t.count_views) AS BIGINT) AS views
FROM (VALUES ('scan'), ('kept'), ('top')) s(stage) LEFT JOIN stages t ON t.stage = s.stage
GROUP BY s.stage"""


def control_totals(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Rows and views after the scan, the exclusion and the top ``n``, over all hours."""
    return stage_totals(_views(spark, folder), _blocked(spark, folder), n)


HOURLY_CONTROL_TOTALS_SQL = f"""{_SQL_STAGES}
SELECT d.datetime, s.stage, count(t.stage) AS row_count, CAST(sum(t.count_views) AS BIGINT) AS views
FROM (SELECT DISTINCT datetime FROM views) d CROSS JOIN (VALUES ('scan'), ('kept'), ('top')) s(stage)
LEFT JOIN stages t ON t.stage = s.stage AND t.datetime IS NOT DISTINCT FROM d.datetime
GROUP BY d.datetime, s.stage"""


def hourly_control_totals(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The three stage totals for every hour present in page_views."""
    totals = stage_totals(_views(spark, folder), _blocked(spark, folder), n, group_cols=["datetime"])
    return totals.select("datetime", "stage", "row_count", "views")


EXCLUDED_VIEW_TOTALS_SQL = f"""WITH {_SQL_VIEWS}
SELECT datetime, domain_code, count(*) AS removed_rows, CAST(sum(count_views) AS BIGINT) AS removed_views
FROM views v WHERE EXISTS (SELECT 1 FROM blocked_pages b
                           WHERE b.domain_code = v.domain_code AND b.page_title = v.page_title)
GROUP BY datetime, domain_code"""


def excluded_view_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and site, the rows and views the exclusion list removed."""
    return excluded_totals(_views(spark, folder), _blocked(spark, folder))


BLACKLIST_HIT_COUNTS_SQL = f"""WITH {_SQL_VIEWS},
pairs AS (SELECT DISTINCT domain_code, page_title FROM blocked_pages)
SELECT p.domain_code, p.page_title, count(v.datetime) AS matched_rows,
       CAST(sum(v.count_views) AS BIGINT) AS matched_views, count(DISTINCT v.datetime) AS hour_count
FROM pairs p LEFT JOIN views v ON v.domain_code = p.domain_code AND v.page_title = p.page_title
GROUP BY p.domain_code, p.page_title"""


def blacklist_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For each distinct exclusion pair: matched view rows, views and hours."""
    return blocked_pair_hits(_views(spark, folder), _blocked(spark, folder))


DOMAIN_HOUR_TOTALS_SQL = f"""WITH {_SQL_VIEWS}
SELECT datetime, domain_code, count(*) AS row_count, CAST(sum(count_views) AS BIGINT) AS views,
       count(*) FILTER (WHERE count_views IS NULL) AS null_counts, count(DISTINCT page_title) AS titles
FROM views GROUP BY datetime, domain_code"""


def domain_hour_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the ranking input per hour and site."""
    return domain_hour_profile(_views(spark, folder))


REPORTS_HIT_BY_BLACKLIST_SQL = """
SELECT datetime,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM blocked_pages b
                                      WHERE b.domain_code = r.domain_code AND b.page_title = r.page_title)) AS hit_rows,
       count(*) AS report_rows
FROM prior_reports r GROUP BY datetime HAVING hit_rows > 0"""


def reports_hit_by_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Written report hours holding pages that are now excluded."""
    return report_hits(read_table(spark, folder, PRIOR_REPORTS), _blocked(spark, folder))


# --- run requests and hours --------------------------------------------------

RESOLVE_WINDOWS_SQL = f"""WITH {_SQL_WINDOWS}
SELECT request_id, bucket_name, strftime(s, '%Y-%m-%d-%H') AS start_hour, strftime(e, '%Y-%m-%d-%H') AS end_hour,
       is_valid,
       CASE WHEN s IS NULL THEN 'start' WHEN e IS NULL THEN 'end' WHEN bucket_name IS NULL THEN 'bucket' END AS error
FROM windows"""


def resolve_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each run request as a validated half-open hour range, or the reason it is invalid."""
    windows = rq.resolve_windows(read_table(spark, folder, RUN_REQUESTS))
    return windows.select("request_id", "bucket_name", "start_hour", "end_hour", "is_valid", "error")


HOUR_RANGE_SQL = f"WITH {_SQL_WINDOWS} SELECT request_id, datetime FROM hours"


def hour_range(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid request and hour of its range."""
    return _hours(spark, folder).select("request_id", "datetime")


HOUR_SOURCE_URL_SQL = f"""WITH {_SQL_WINDOWS}
SELECT request_id, datetime,
       '{PLANNING_DUMP_ROOT}/' || strftime(h + INTERVAL 1 HOUR, '%Y/%Y-%m') AS dir_url,
       'pageviews-' || strftime(h + INTERVAL 1 HOUR, '%Y%m%d-%H') || '0000.gz' AS file_name,
       dir_url || '/' || file_name AS url
FROM hours"""


def hour_source_url(spark: SparkSession, folder: str, root: str = PLANNING_DUMP_ROOT) -> DataFrame:
    """Where each requested hour's dump lives; it is named for the end of the hour."""
    return rq.with_sources(_hours(spark, folder), root).select("request_id", "datetime", "dir_url", "file_name", "url")


HOUR_OUTPUT_PATH_SQL = f"""WITH {_SQL_WINDOWS}
SELECT request_id, datetime, 's3a://' || bucket_name || '/rankings/pageviews/datetime=' || datetime AS output_path
FROM hours"""


def hour_output_path(spark: SparkSession, folder: str) -> DataFrame:
    """Each requested hour's report directory in its request's bucket."""
    return rq.with_output_paths(_hours(spark, folder)).select("request_id", "datetime", "output_path")


REQUESTED_HOURS_PER_BUCKET_SQL = f"""WITH {_SQL_WINDOWS}
SELECT bucket_name, datetime, count(*) AS requests, min(requested_at) AS first_requested_at
FROM hours GROUP BY bucket_name, datetime"""


def requested_hours_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct hours each bucket asks for, merged over overlapping and repeated requests."""
    return rq.requested_hours_per_bucket(_hours(spark, folder))


# --- the report store ----------------------------------------------------------

COMPLETED_HOURS_SQL = f"WITH {_SQL_LISTED} SELECT bucket_name, datetime FROM done"


def completed_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours that already hold a report data file, per bucket."""
    return store.completed_hours(read_table(spark, folder, OUTPUT_LISTING))


FAILED_WRITE_HOURS_SQL = f"""WITH {_SQL_LISTED}
SELECT bucket_name, datetime, count(*) AS objects, CAST(sum(length) AS BIGINT) AS bytes
FROM listed l WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.bucket_name = l.bucket_name AND d.datetime = l.datetime)
GROUP BY bucket_name, datetime"""


def failed_write_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hour directories left with objects but no report data file."""
    return store.failed_write_hours(read_table(spark, folder, OUTPUT_LISTING))


PENDING_HOURS_SQL = f"""WITH {_SQL_WINDOWS}, {_SQL_LISTED}
SELECT request_id, datetime, 's3a://' || bucket_name || '/rankings/pageviews/datetime=' || datetime AS output_path
FROM hours h WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.bucket_name = h.bucket_name AND d.datetime = h.datetime)"""


def pending_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Requested hours with no report yet in their bucket, with their report directory."""
    done = store.completed_hours(read_table(spark, folder, OUTPUT_LISTING))
    pending = store.pending_hours(_hours(spark, folder), done)
    return rq.with_output_paths(pending).select("request_id", "datetime", "output_path")


MISSING_DUMP_HOURS_SQL = f"""WITH {_SQL_WINDOWS}
SELECT request_id, datetime, 'pageviews-' || strftime(h + INTERVAL 1 HOUR, '%Y%m%d-%H') || '0000.gz' AS file_name
FROM hours WHERE file_name NOT IN (SELECT DISTINCT file_name FROM dump_lines WHERE file_name IS NOT NULL)"""


def missing_dump_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Requested hours whose dump file does not exist."""
    available = read_table(spark, folder, DUMP_LINES).select("file_name")
    return store.missing_dump_hours(_hours(spark, folder), available).select("request_id", "datetime", "file_name")


REQUEST_HOUR_MANIFEST_SQL = f"""WITH {_SQL_WINDOWS}, {_SQL_LISTED},
files AS (SELECT DISTINCT file_name FROM dump_lines)
SELECT request_id, bucket_name, datetime,
       CASE WHEN EXISTS (SELECT 1 FROM done d WHERE d.bucket_name = h.bucket_name AND d.datetime = h.datetime) THEN 'done'
            WHEN NOT EXISTS (SELECT 1 FROM files f
                             WHERE f.file_name = 'pageviews-' || strftime(h.h + INTERVAL 1 HOUR, '%Y%m%d-%H') || '0000.gz')
            THEN 'missing_dump'
            ELSE 'pending' END AS status,
       '{PLANNING_DUMP_ROOT}/' || strftime(h + INTERVAL 1 HOUR, '%Y/%Y-%m') || '/pageviews-'
         || strftime(h + INTERVAL 1 HOUR, '%Y%m%d-%H') || '0000.gz' AS url,
       's3a://' || bucket_name || '/rankings/pageviews/datetime=' || datetime AS output_path
FROM hours h"""


def request_hour_manifest(spark: SparkSession, folder: str, root: str = PLANNING_DUMP_ROOT) -> DataFrame:
    """Every requested hour with its state, its dump URL and its report directory."""
    done = store.completed_hours(read_table(spark, folder, OUTPUT_LISTING))
    available = read_table(spark, folder, DUMP_LINES).select("file_name")
    hours = store.with_status(_hours(spark, folder), done, available)
    hours = rq.with_output_paths(rq.with_sources(hours.drop("file_name"), root))
    return hours.select("request_id", "bucket_name", "datetime", "status", "url", "output_path")


DUMP_ARRIVAL_LAG_SQL = f"""
WITH files AS (SELECT file_name, min(staged_at) AS staged_at FROM dump_lines GROUP BY file_name),
timed AS (SELECT *, strptime(regexp_extract(file_name, '^pageviews-([0-9]{{8}}-[0-9]{{2}})0000[.]gz$', 1), '%Y%m%d-%H') AS file_time
          FROM files)
SELECT file_name, strftime(file_time - INTERVAL 1 HOUR, '%Y-%m-%d-%H') AS datetime, staged_at,
       CAST(floor((epoch_us(staged_at) - epoch_us(file_time)) / 1000000) AS BIGINT) AS lag_seconds,
       EXISTS (SELECT 1 FROM timed l WHERE l.file_time > t.file_time AND l.staged_at < t.staged_at) AS out_of_order
FROM timed t"""


def dump_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How late each dump arrived, and whether a later hour's dump arrived before it."""
    return store.arrival_lag(store.dump_files(read_table(spark, folder, DUMP_LINES)))


STALE_REPORT_HOURS_SQL = f"""WITH {_SQL_LISTED},
written AS (SELECT bucket_name, datetime, max(modified_at) AS report_written_at FROM listed
            WHERE rest <> '' AND NOT contains(rest, '/') AND NOT starts_with(rest, '_') AND NOT starts_with(rest, '.')
            GROUP BY bucket_name, datetime),
files AS (SELECT file_name, min(staged_at) AS dump_staged_at FROM dump_lines GROUP BY file_name)
SELECT w.bucket_name, w.datetime, w.report_written_at, f.dump_staged_at
FROM written w JOIN files f
  ON f.file_name = 'pageviews-' || strftime(strptime(w.datetime, '%Y-%m-%d-%H') + INTERVAL 1 HOUR, '%Y%m%d-%H') || '0000.gz'
WHERE w.report_written_at < f.dump_staged_at"""


def stale_report_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Report hours written before their dump was staged, which need a rerun."""
    listing = read_table(spark, folder, OUTPUT_LISTING)
    files = store.dump_files(read_table(spark, folder, DUMP_LINES))
    return store.stale_report_hours(listing, files)


REPORT_CHANGES_SQL = f"""WITH {_SQL_VIEWS}, {_SQL_KEPT},
fresh AS (SELECT datetime, domain_code, page_title, count_views
          FROM (SELECT *, {_SQL_RANK} AS rank FROM kept) WHERE rank <= 25),
hours AS (SELECT DISTINCT datetime FROM prior_reports INTERSECT SELECT DISTINCT datetime FROM views),
old AS (SELECT datetime, domain_code, page_title, count_views FROM prior_reports
        WHERE datetime IN (SELECT datetime FROM hours)),
new AS (SELECT * FROM fresh WHERE datetime IN (SELECT datetime FROM hours))
SELECT *, 'added' AS change FROM (SELECT * FROM new EXCEPT ALL SELECT * FROM old)
UNION ALL
SELECT *, 'dropped' AS change FROM (SELECT * FROM old EXCEPT ALL SELECT * FROM new)"""


def report_changes(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Report lines a fresh ranking would add to or drop from each written hour.

    For every hour that has both a written report and page_views rows, the
    written lines and the freshly ranked ones are compared as multisets; each
    difference is one row with ``change`` 'added' or 'dropped'.  Hours with no
    row here would not change on a refresh.
    """
    line = ["datetime", "domain_code", "page_title", "count_views"]
    old = read_table(spark, folder, PRIOR_REPORTS).select(*line)
    # One row per written hour: the dumps to read, not data.
    dumps = old.select(dump_file_name(parse_hour_key("datetime")).alias("name")).distinct().collect()
    views = with_hour(read_table(spark, folder, PAGE_VIEWS).where(F.col("file_name").isin([r.name for r in dumps if r.name])))
    old = old.join(views.select("datetime").distinct(), "datetime", "left_semi")
    new = top_pages(exclude_blocked(views, _blocked(spark, folder)), n)
    both = new.withColumn("more", F.lit(1)).unionByName(old.withColumn("more", F.lit(-1)))
    differing = both.groupBy(*line).agg(F.sum("more").alias("more")).where("more <> 0")
    change = F.when(F.col("more") > 0, "added").otherwise("dropped")
    return differing.select(*line, F.explode(F.array_repeat(change, F.abs("more").cast("int"))).alias("change"))


DOMAIN_DAY_TOP_PAGES_SQL = f"""WITH {_SQL_VIEWS}, {_SQL_KEPT},
pages AS (SELECT substr(datetime, 1, 10) AS day, domain_code, page_title, CAST(sum(count_views) AS BIGINT) AS n
          FROM kept GROUP BY ALL)
SELECT day, domain_code, rank, page_title, n AS views
FROM (SELECT *, row_number() OVER (PARTITION BY day, domain_code ORDER BY n DESC NULLS LAST, page_title ASC NULLS LAST) AS rank
      FROM pages) WHERE rank <= 25"""


def domain_day_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and UTC day, the 25 pages with the most views over the day's hours."""
    return trends.day_top_pages(_views(spark, folder), _blocked(spark, folder))


RISING_PAGES_SQL = f"""WITH {_SQL_VIEWS}, {_SQL_KEPT},
pages AS (SELECT datetime, domain_code, page_title, CAST(coalesce(sum(count_views), 0) AS BIGINT) AS n FROM kept GROUP BY ALL),
hours AS (SELECT DISTINCT datetime, strftime(strptime(datetime, '%Y-%m-%d-%H') - INTERVAL 24 HOUR, '%Y-%m-%d-%H') AS earlier
          FROM views),
gains AS (SELECT p.*, coalesce(b.n, 0) AS n_before, p.n - coalesce(b.n, 0) AS gain
          FROM pages p JOIN hours h ON h.datetime = p.datetime LEFT JOIN pages b ON b.datetime = h.earlier
           AND b.domain_code IS NOT DISTINCT FROM p.domain_code AND b.page_title IS NOT DISTINCT FROM p.page_title
          WHERE h.earlier IN (SELECT datetime FROM hours))
SELECT datetime, domain_code, rank, page_title, n AS views, n_before AS views_before, gain
FROM (SELECT *, row_number() OVER (PARTITION BY datetime, domain_code ORDER BY gain DESC, page_title ASC NULLS LAST) AS rank
      FROM gains WHERE gain > 0) WHERE rank <= 25"""


def rising_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and hour, the 25 pages that gained the most views over the same hour a day earlier."""
    return trends.rising_pages(_views(spark, folder), _blocked(spark, folder))


TOP_PAGE_RUNS_SQL = f"""WITH {_SQL_VIEWS}, {_SQL_KEPT},
hourly AS (SELECT domain_code, page_title, datetime, min(rank) AS best, max(count_views) AS peak
           FROM (SELECT *, {_SQL_RANK} AS rank FROM kept) WHERE rank <= 25 GROUP BY ALL),
runs AS (SELECT *, strptime(datetime, '%Y-%m-%d-%H')
                   - to_hours(row_number() OVER (PARTITION BY domain_code, page_title ORDER BY datetime)) AS run FROM hourly)
SELECT domain_code, page_title, min(datetime) AS first_hour, max(datetime) AS last_hour, count(*) AS hours,
       min(best) AS best_rank, max(peak) AS peak_views
FROM runs GROUP BY domain_code, page_title, run"""


def top_page_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each unbroken run of hours that a page spends in its site's hourly top 25."""
    return trends.top_page_runs(_views(spark, folder), _blocked(spark, folder))


REPORT_DEVICE_SHARES_SQL = f"""WITH {_SQL_VIEWS}, {_SQL_KEPT}, daily AS ({DOMAIN_DAY_TOP_PAGES_SQL.replace(_SQL_VIEWS + ", " + _SQL_KEPT, "one AS (SELECT 1)", 1)}),
codes AS (SELECT DISTINCT domain_code AS code FROM page_views WHERE domain_code IS NOT NULL),
pairs AS (SELECT d.code AS site, m.code AS mobile FROM codes d JOIN codes m ON m.code = regexp_replace(d.code, '^([^.]*)', '\\1.m')),
pages AS (SELECT DISTINCT day, site, mobile, page_title FROM daily JOIN pairs ON domain_code IN (site, mobile) WHERE page_title IS NOT NULL),
totals AS (SELECT substr(datetime, 1, 10) AS day, domain_code, page_title, sum(count_views) AS n FROM views GROUP BY ALL),
both_sides AS (SELECT p.day, site, p.page_title, CAST(coalesce(d.n, 0) AS BIGINT) AS desktop_views, CAST(coalesce(m.n, 0) AS BIGINT) AS mobile_views
          FROM pages p LEFT JOIN totals d ON d.day = p.day AND d.page_title = p.page_title AND d.domain_code = site
                       LEFT JOIN totals m ON m.day = p.day AND m.page_title = p.page_title AND m.domain_code = mobile)
SELECT *, CASE WHEN desktop_views + mobile_views > 0 THEN mobile_views / (desktop_views + mobile_views) END AS mobile_share
FROM both_sides"""


def report_device_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How the views of each page in the daily reports split between desktop and mobile site."""
    return daily.device_shares(_views(spark, folder), _blocked(spark, folder))


_SQL_HOURLY_SUMS = ", ".join(f"CAST(sum(count_views) FILTER (substr(datetime, 12) = '{h:02d}') AS BIGINT)" for h in range(24))
DAY_VIEW_ARCHIVE_SQL = f"""WITH {_SQL_VIEWS}
SELECT substr(datetime, 1, 10) AS day, domain_code, page_title, CAST(sum(count_views) AS BIGINT) AS views,
       [{_SQL_HOURLY_SUMS}] AS hourly_views
FROM views GROUP BY ALL"""


def day_view_archive(spark: SparkSession, folder: str) -> DataFrame:
    """A row per page and day with its 24 hourly view counts."""
    return daily.hourly_view_table(_views(spark, folder))


def exclusion_encoding_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Viewed pages that escape the exclusion list only because their title is encoded differently there."""
    return titles.encoding_gaps(read_table(spark, folder, PAGE_VIEWS), _blocked(spark, folder))


def table_oracles() -> dict[str, str]:
    """DuckDB SQL for each job of this module that SQL can state, keyed by job name."""
    return {
        "blacklist_anti_join": BLACKLIST_ANTI_JOIN_SQL,
        "rank_in_domain": RANK_IN_DOMAIN_SQL,
        "filter_rank": FILTER_RANK_SQL,
        "project_report": PROJECT_REPORT_SQL,
        "top_n_per_domain": TOP_N_PER_DOMAIN_SQL,
        "sort_report": SORT_REPORT_SQL,
        "top_pages_all_hours": TOP_PAGES_ALL_HOURS_SQL,
        "control_totals": CONTROL_TOTALS_SQL,
        "hourly_control_totals": HOURLY_CONTROL_TOTALS_SQL,
        "excluded_view_totals": EXCLUDED_VIEW_TOTALS_SQL,
        "blacklist_hit_counts": BLACKLIST_HIT_COUNTS_SQL,
        "domain_hour_totals": DOMAIN_HOUR_TOTALS_SQL,
        "reports_hit_by_blacklist": REPORTS_HIT_BY_BLACKLIST_SQL,
        "resolve_windows": RESOLVE_WINDOWS_SQL,
        "hour_range": HOUR_RANGE_SQL,
        "hour_source_url": HOUR_SOURCE_URL_SQL,
        "hour_output_path": HOUR_OUTPUT_PATH_SQL,
        "requested_hours_per_bucket": REQUESTED_HOURS_PER_BUCKET_SQL,
        "completed_hours": COMPLETED_HOURS_SQL,
        "failed_write_hours": FAILED_WRITE_HOURS_SQL,
        "pending_hours": PENDING_HOURS_SQL,
        "missing_dump_hours": MISSING_DUMP_HOURS_SQL,
        "request_hour_manifest": REQUEST_HOUR_MANIFEST_SQL,
        "dump_arrival_lag": DUMP_ARRIVAL_LAG_SQL,
        "stale_report_hours": STALE_REPORT_HOURS_SQL,
        "report_changes": REPORT_CHANGES_SQL,
        "domain_day_top_pages": DOMAIN_DAY_TOP_PAGES_SQL,
        "rising_pages": RISING_PAGES_SQL,
        "top_page_runs": TOP_PAGE_RUNS_SQL,
        "report_device_shares": REPORT_DEVICE_SHARES_SQL,
        "day_view_archive": DAY_VIEW_ARCHIVE_SQL,
    }
