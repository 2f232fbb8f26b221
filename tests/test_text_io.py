"""Reading and writing dump and report text."""

from __future__ import annotations

import gzip
import os
import zlib

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.conftest import multiset
from viewrank.sinks.text import write_delimited, write_hour_partitioned
from viewrank.sources.text import (
    parse_lines,
    read_blocklist,
    read_delimited,
    read_dump_lines,
    read_dumps_permissive,
    read_hourly_dumps,
    read_joined_lines,
    read_report_lines,
    read_reports,
)

# Made-up dump lines covering each kind of damage, with the row and the
# well-formed flag each must give.
ODD_LINES = [
    ("en Alpha 10 0", ("en", "Alpha", 10), True),
    ("en Beta 7", ("en", "Beta", 7), True),
    ("en BadCount x 0", ("en", "BadCount", None), False),
    ("en Sci 1e3 0", ("en", "Sci", None), False),
    ("en NotNum NaN 0", ("en", "NotNum", None), False),
    ("en Dash - 0", ("en", "Dash", None), False),
    ("en Short", ("en", "Short", None), False),
    ("en  5 0", ("en", None, 5), False),
    ("en Two Words 6 0", ("en", "Two", None), False),
    ("en Big 9223372036854775808 0", ("en", "Big", None), False),
    ("en Neg -1 0", ("en", "Neg", -1), True),
    ('en "Quoted" 4 0', ("en", "Quoted", 4), True),
    ('en "Open 3 0', ("en", "Open 3 0", None), False),
    ('en Mid"dle 2 0', ("en", 'Mid"dle', 2), True),
    ("en Trail 5 0 ", ("en", "Trail", 5), False),
    ("en Trail3 5 ", ("en", "Trail3", 5), False),
    (" de Lead 1 0", (None, "de", None), False),
    ("en Five 5 0 4", ("en", "Five", 5), False),
    ("en Size 5 x", ("en", "Size", 5), False),
]


def _write_dump(path, lines, compress=True):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = ("\n".join(lines) + "\n").encode("utf-8")
    with (gzip.open(path, "wb") if compress else open(path, "wb")) as out:
        out.write(data)


def test_scan_keeps_malformed_lines_with_nulls(spark, workdir):
    path = os.path.join(workdir, "pageviews-20200601-090000.gz")
    _write_dump(path, [line for line, _, _ in ODD_LINES] + ["", ""])
    rows = read_delimited(spark, path).collect()
    assert multiset(rows) == multiset(row for _, row, _ in ODD_LINES)


def test_permissive_flags_and_column_parse_agree_with_the_reader(spark, workdir):
    path = os.path.join(workdir, "pageviews-20200601-090000.gz")
    _write_dump(path, [line for line, _, _ in ODD_LINES] + [""])
    flagged = read_dumps_permissive(spark, path).collect()
    expected = [("pageviews-20200601-090000.gz", *row, ok) for _, row, ok in ODD_LINES]
    assert multiset(flagged) == multiset(expected)
    lines = spark.createDataFrame([(line,) for line, _, _ in ODD_LINES] + [("",)], "line STRING")
    parsed = parse_lines(lines).select("domain_code", "page_title", "count_views").collect()
    assert multiset(parsed) == multiset(read_delimited(spark, path).collect())


def test_dialect_options_merge_over_defaults(spark, workdir):
    path = os.path.join(workdir, "pageviews-20200601-090000.gz")
    _write_dump(path, ['en "Quoted" 4 0', 'en "Open 3 0', "en  5 0", "en a,b 1 0"])
    rows = read_delimited(spark, path, options={"quote": ""}).collect()
    assert multiset(rows) == multiset(
        [("en", '"Quoted"', 4), ("en", '"Open', 3), ("en", None, 5), ("en", "a,b", 1)]
    )


def test_blocklist_keeps_every_line(spark, workdir):
    path = os.path.join(workdir, "blocked.txt")
    # Made-up exclusion list: repeats, encodings, case and a domain alone.
    lines = ["en Home", "en Home", "fr Caf%C3%A9", "fr Caf%25C3%25A9", "fr café", "de", "en.m 2001"]
    _write_dump(path, lines, compress=False)
    rows = read_blocklist(spark, path).collect()
    assert multiset(rows) == multiset(
        [("en", "Home"), ("en", "Home"), ("fr", "Caf%C3%A9"), ("fr", "Caf%25C3%25A9"), ("fr", "café"), ("de", None),
         ("en.m", "2001")]
    )


def test_hourly_scan_tags_rows_with_the_hour_before_the_file_time(spark, workdir):
    a = os.path.join(workdir, "pageviews-20210101-000000.gz")
    b = os.path.join(workdir, "pageviews-20200601-090000.gz")
    _write_dump(a, ["en A 1 0", "en B 2 0"])
    _write_dump(b, ["de C 3 0", ""])
    rows = read_hourly_dumps(spark, [a, b]).collect()
    assert multiset(rows) == multiset(
        [("2020-12-31-23", "en", "A", 1), ("2020-12-31-23", "en", "B", 2), ("2020-06-01-08", "de", "C", 3)]
    )


def test_raw_lines_keep_blank_lines(spark, workdir):
    path = os.path.join(workdir, "pageviews-20200601-090000.gz")
    _write_dump(path, ["en A 1 0", "", "en B 2 0"])
    assert read_dump_lines(spark, path).count() == 3


def test_write_formats_fields_and_refuses_existing_path(spark, workdir):
    target = os.path.join(workdir, "out")
    rows = [("en", "Plain", 1), (None, "NoSite", 2), ("en", "", 3), ("en", "A b", 4), ("en", 'q"x', 5),
            ("en", " pad ", None)]
    df = spark.createDataFrame(rows, "domain_code STRING, page_title STRING, count_views BIGINT")
    write_delimited(df, target, max_files=4)
    files = [f for f in os.listdir(target) if f.endswith(".gz")]
    assert 1 <= len(files) <= 4
    lines = [r.value for r in spark.read.text(target).collect()]
    assert sorted(lines) == sorted(
        ["en Plain 1", " NoSite 2", 'en "" 3', 'en "A b" 4', 'en "q\\"x" 5', 'en "pad" ']
    )
    with pytest.raises(AnalysisException):
        write_delimited(df, target)


def test_write_with_header_keeps_space_separator(spark, workdir):
    target = os.path.join(workdir, "out")
    df = spark.createDataFrame([("en", "a,b", 1)], "domain_code STRING, page_title STRING, count_views BIGINT")
    write_delimited(df, target, options={"header": "true"})
    lines = [r.value for r in spark.read.text(target).collect()]
    assert lines == ["domain_code page_title count_views", "en a,b 1"]


def test_hour_partitioned_write_sorts_and_replaces_only_its_hours(spark, workdir):
    base = os.path.join(workdir, "reports")
    old = os.path.join(base, "datetime=2020-06-01-07")
    os.makedirs(old)
    with gzip.open(os.path.join(old, "part-00000-old.csv.gz"), "wb") as out:
        out.write(b"en Old 1\n")
    rows = [
        ("2020-06-01-08", "en", "B", 5), ("2020-06-01-08", None, "N", 1), ("2020-06-01-08", "en", "A", 5),
        ("2020-06-01-08", "en", "C", None), ("2020-06-01-08", "de", "D", 2), ("2020-06-01-09", "fr", "E", 3),
        ("2020-06-01-08", "en", "A", 5),
    ]
    df = spark.createDataFrame(rows, "datetime STRING, domain_code STRING, page_title STRING, count_views BIGINT")
    write_hour_partitioned(df.repartition(3), base)
    for key in ("2020-06-01-08", "2020-06-01-09"):
        data = [f for f in os.listdir(os.path.join(base, f"datetime={key}")) if not f.startswith((".", "_"))]
        assert len(data) == 1
    lines = read_report_lines(spark, base).orderBy("datetime", "line_no").collect()
    assert [(r.datetime, r.line_no, r.domain_code, r.page_title, r.count_views) for r in lines] == [
        ("2020-06-01-07", 1, "en", "Old", 1),
        ("2020-06-01-08", 1, None, "N", 1),
        ("2020-06-01-08", 2, "de", "D", 2),
        ("2020-06-01-08", 3, "en", "A", 5),
        ("2020-06-01-08", 4, "en", "A", 5),
        ("2020-06-01-08", 5, "en", "B", 5),
        ("2020-06-01-08", 6, "en", "C", None),
        ("2020-06-01-09", 1, "fr", "E", 3),
    ]


def test_reading_a_range_opens_only_its_hours(spark, workdir):
    base = os.path.join(workdir, "reports")
    rows = [(f"2020-06-01-{h:02d}", "en", f"P{h}", h) for h in range(6)]
    df = spark.createDataFrame(rows, "datetime STRING, domain_code STRING, page_title STRING, count_views BIGINT")
    write_hour_partitioned(df, base)
    got = read_reports(spark, base, "2020-06-01-02", "2020-06-01-04")
    assert multiset(got.collect()) == multiset([("2020-06-01-02", "en", "P2", 2), ("2020-06-01-03", "en", "P3", 3)])
    plan = got._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan text" in line)
    filters = scan[scan.index("PartitionFilters") :]
    assert "2020-06-01-02" in filters and "2020-06-01-04" in filters


def test_hour_range_filter_reaches_the_parquet_scan(spark, workdir):
    from viewrank.jobs.pipeline import views_in_range

    path = os.path.join(workdir, "views.parquet")
    spark.createDataFrame(
        [("pageviews-20200601-090000.gz", "en", "A", 1), ("pageviews-20200601-120000.gz", "en", "B", 2)],
        "file_name STRING, domain_code STRING, page_title STRING, count_views BIGINT",
    ).write.parquet(path)
    df = views_in_range(spark.read.parquet(path), "2020-06-01-08", "2020-06-01-10")
    assert [(r.datetime, r.page_title) for r in df.collect()] == [("2020-06-01-08", "A")]
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters") :]
    assert "GreaterThanOrEqual(file_name,pageviews-20200601-090000.gz)" in pushed and "LessThan(file_" in pushed


def test_reader_takes_another_separator_and_a_header(spark, workdir):
    path = os.path.join(workdir, "tabbed.txt")
    _write_dump(path, ["domain_code\tpage_title\tcount_views", "en\tA b\t3", "de\tC\tx"], compress=False)
    rows = read_delimited(spark, path, options={"sep": "\t", "header": "true"}).collect()
    assert multiset(rows) == multiset([("en", "A b", 3), ("de", "C", None)])
    dropped = read_delimited(spark, path, options={"sep": "\t", "header": "true", "mode": "DROPMALFORMED"}).collect()
    assert [tuple(r) for r in dropped] == [("en", "A b", 3)]


def test_written_text_reads_back_as_the_same_rows(spark, workdir):
    # Made-up rows with quotes, separators, commas, backslashes and non-Latin text.
    rows = [
        ("en", "Plain", 1), ("en", 'Say "hi"', 2), ("fr", "a,b", 3), ("ja", "東京_駅", 4), ("de", "x\\y", 5),
        (None, "NoSite", 6), ("en", None, 7), ("en", "NoCount", None), ("en", "Neg", -8), ("en", "Two words", 9),
    ]
    df = spark.createDataFrame(rows, "domain_code STRING, page_title STRING, count_views BIGINT")
    target = os.path.join(workdir, "out")
    write_delimited(df, target, max_files=3)
    assert multiset(read_delimited(spark, target).collect()) == multiset(rows)


@pytest.mark.parametrize("max_files, header", [(1, "true"), (4, "true"), (4, "false"), (9, "false")])
def test_files_are_joined_from_texts_that_each_task_compressed(spark, workdir, max_files, header):
    df = spark.range(0, 6000, 1, 6).select(F.lit("en").alias("site"), F.col("id").alias("views"))
    target = os.path.join(workdir, "out")
    write_delimited(df, target, max_files=max_files, options={"header": header})
    assert {f for f in os.listdir(target) if f.startswith("_")} == {"_SUCCESS"}
    files = [f for f in os.listdir(target) if f.endswith(".csv.gz") and not f.startswith(".")]
    assert len(files) == min(max_files, 6)
    lines, texts = [], 0
    for name in files:
        with open(os.path.join(target, name), "rb") as file:
            data = file.read()
        own = gzip.decompress(data).decode().splitlines()
        if header == "true":
            assert own.pop(0) == "site views"
        lines += own
        while data:
            text = zlib.decompressobj(31)
            texts += bool(text.decompress(data).removeprefix(b"site views\n"))
            data = text.unused_data
    assert texts == 6
    assert sorted(lines) == sorted(f"en {i}" for i in range(6000))
    assert spark.read.text(target).count() == 6000 + (len(files) if header == "true" else 0)


@pytest.mark.parametrize("portion", [500, 1000, 1 << 20])
def test_one_joined_file_is_read_by_many_tasks(spark, workdir, portion):
    df = spark.range(0, 6000, 1, 6).select(F.lit("é").alias("site"), F.col("id").alias("views"))
    target = os.path.join(workdir, "out")
    write_delimited(df, target, options={"header": "true"})
    lines = read_joined_lines(spark, target, portion)
    assert multiset(lines.collect()) == multiset([("site views", True), *((f"é {i}", False) for i in range(6000))])
    if portion < 1 << 20:
        rows = lines.groupBy(F.spark_partition_id()).count().collect()
        assert len(rows) >= 5 and max(r["count"] for r in rows) <= 2001


def test_a_cut_file_is_an_error_and_other_gzip_files_are_read_whole(spark, workdir):
    data = gzip.compress(b"a\r\nb\n\n", mtime=1) + gzip.compress(b"c\n", mtime=2) + gzip.compress(b"d", mtime=1)
    path = os.path.join(workdir, "x.gz")
    with open(path, "wb") as out:
        out.write(data)
    for portion in (5, 40, 1000):
        assert multiset(read_joined_lines(spark, workdir, portion).collect()) == multiset(
            [("a", True), ("b", False), ("", False), ("c", False), ("d", False)]
        )
    with open(path, "wb") as out:
        out.write(data[:-12])
    with pytest.raises(Exception, match="ends within a gzip text"):
        read_joined_lines(spark, workdir).collect()
