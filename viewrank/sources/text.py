"""Reading dump text, the exclusion list and written reports.

Dumps are headerless, space-separated lines ``domain_code page_title
count_views [response_size]``.  They are always read with a declared schema in
``PERMISSIVE`` mode: a field that does not fit becomes null and the line stays
a row; blank lines are skipped; quoting follows CSV (double quote, backslash
escape, an unclosed quote runs to the end of the line).  Caller options are
merged over these defaults instead of replacing them.

A gzip file of one text cannot be split, so each dump is read by one task; reading many
hours in one scan is what gives the read its parallelism.  Files joined from many
texts, as ``write_delimited`` makes them, can be read by many tasks (:func:`read_joined_lines`).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewrank.functions.hours import dump_file_key, parse_hour_key
from viewrank.schemas import (
    BLOCKED_PAGE_SCHEMA,
    DUMP_READ_OPTIONS,
    PAGE_VIEW_DDL,
    PAGE_VIEW_SCHEMA,
    PARTITIONED_REPORT_SCHEMA,
    REPORT_SCHEMA,
)

# Schemas used only to count a line's fields: a line fits one of them exactly
# when it has that many fields, which the corrupt-record column reports.
_CORRUPT = "_corrupt_record"
_THREE_FIELDS = f"f1 STRING, f2 STRING, f3 STRING, {_CORRUPT} STRING"
_FOUR_FIELDS = f"f1 STRING, f2 STRING, f3 STRING, f4 STRING, {_CORRUPT} STRING"


def dump_options(options: dict[str, str] | None = None) -> dict[str, str]:
    """The dump dialect with the caller's options merged over it."""
    return {**DUMP_READ_OPTIONS, **(options or {})}


def _paths(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_delimited(
    spark: SparkSession,
    paths: str | Iterable[str],
    schema: StructType | str = PAGE_VIEW_SCHEMA,
    options: dict[str, str] | None = None,
    with_file_name: bool = False,
) -> DataFrame:
    """Headerless delimited text read with a declared schema.

    With ``with_file_name`` the rows get ``file_name``, the name of the file
    they were read from.
    """
    df = spark.read.schema(schema).options(**dump_options(options)).csv(_paths(paths))
    if with_file_name:
        fields = schema.fieldNames() if isinstance(schema, StructType) else [c for c in df.columns]
        df = df.select(F.col("_metadata.file_name").alias("file_name"), *fields)
    return df


def read_blocklist(
    spark: SparkSession, paths: str | Iterable[str], options: dict[str, str] | None = None
) -> DataFrame:
    """The exclusion list as ``domain_code, page_title``, one row per line, repeats kept."""
    return read_delimited(spark, paths, BLOCKED_PAGE_SCHEMA, options)


def read_hourly_dumps(
    spark: SparkSession, paths: str | Iterable[str], options: dict[str, str] | None = None
) -> DataFrame:
    """Many hourly dumps in one scan, each row tagged with the hour its file covers.

    ``datetime`` is the time in the file name minus one hour, as ``yyyy-MM-dd-HH``.
    """
    df = read_delimited(spark, paths, PAGE_VIEW_SCHEMA, options, with_file_name=True)
    return df.select(dump_file_key("file_name").alias("datetime"), "domain_code", "page_title", "count_views")


def is_blank(line: Column) -> Column:
    """True for a line the CSV reader skips: empty or only control characters and spaces."""
    return line.rlike(r"^[\x00-\x20]*$")


def parse_lines(
    lines: DataFrame, line_col: str = "line", options: dict[str, str] | None = None, keep_blank: bool = False
) -> DataFrame:
    """Parse dump lines held in a column, exactly as the CSV reader parses a dump.

    Blank lines are dropped, or with ``keep_blank`` kept and flagged in a
    ``blank`` column.  Adds ``domain_code, page_title, count_views`` and
    ``well_formed``: the line has three or four fields, the first two non-empty,
    the third a 64-bit integer and the fourth, if present, an integer.  All
    parsing runs in the JVM (``from_csv``), so no Python touches the rows.
    """
    opts = dump_options(options)
    probe = {**opts, "columnNameOfCorruptRecord": _CORRUPT}
    line = F.col(line_col)
    typed = F.from_csv(line, PAGE_VIEW_DDL, opts)
    three = F.from_csv(line, _THREE_FIELDS, probe)
    four = F.from_csv(line, _FOUR_FIELDS, probe)
    kept = lines.withColumn("blank", is_blank(line)) if keep_blank else lines.where(~is_blank(line))
    parsed = kept.withColumns({"__typed": typed, "__three": three, "__four": four})
    has_three = F.col(f"__three.{_CORRUPT}").isNull()
    has_four = F.col(f"__four.{_CORRUPT}").isNull()
    fourth_is_integer = F.col("__four.f4").rlike(r"^[+-]?[0-9]+$")
    well_formed = (
        (has_three | (has_four & F.coalesce(fourth_is_integer, F.lit(False))))
        & F.col("__typed.domain_code").isNotNull()
        & F.col("__typed.page_title").isNotNull()
        & F.col("__typed.count_views").isNotNull()
    )
    return parsed.select(
        *lines.columns,
        *(["blank"] if keep_blank else []),
        F.col("__typed.domain_code").alias("domain_code"),
        F.col("__typed.page_title").alias("page_title"),
        F.col("__typed.count_views").alias("count_views"),
        well_formed.alias("well_formed"),
    )


def read_dump_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Raw lines of dump files: ``file_name`` and ``line``, in one scan."""
    return spark.read.text(_paths(paths)).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )


def read_dumps_permissive(
    spark: SparkSession, paths: str | Iterable[str], options: dict[str, str] | None = None
) -> DataFrame:
    """Dump rows with ``file_name`` and a ``well_formed`` flag; no line is failed or dropped."""
    parsed = parse_lines(read_dump_lines(spark, paths), "line", options)
    return parsed.drop("line")


def read_reports(
    spark: SparkSession,
    base: str,
    start_key: str | None = None,
    end_key: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of an hour-partitioned report dataset, ``datetime`` taken from the directories.

    Only the directories of valid hours in ``[start_key, end_key)`` are
    opened: the bounds and the key check become partition filters, which Spark
    applies before reading.
    """
    df = spark.read.schema("value STRING, datetime STRING").option("basePath", base).text(base)
    if start_key is not None:
        df = df.where(F.col("datetime") >= F.lit(start_key))
    if end_key is not None:
        df = df.where(F.col("datetime") < F.lit(end_key))
    # Directories such as datetime=latest or datetime=2020-06-01-24 are not hours.
    df = df.where(parse_hour_key("datetime").isNotNull())
    return df.select("datetime", _report_row(options).alias("row")).select("datetime", "row.*")


def _report_row(options: dict[str, str] | None = None) -> Column:
    """A report line's fields; a line of separators only is a row of nulls, not a blank line."""
    return F.from_csv("value", "domain_code STRING, page_title STRING, count_views BIGINT", dump_options(options))


def read_day_reports(spark: SparkSession, base: str) -> DataFrame:
    """Daily reports as ``day, domain_code, rank, page_title, views``; the rank is the line's place among its site's."""
    lines = read_report_lines(spark, base, "day")
    by_site = Window.partitionBy("day", "domain_code").orderBy("line_no")
    return lines.select("day", "domain_code", F.row_number().over(by_site).alias("rank"), "page_title", F.col("count_views").alias("views"))


def read_report_lines(spark: SparkSession, paths: str | Iterable[str], key: str = "datetime") -> DataFrame:
    """Report files below ``paths`` with each line's 1-based position in its file.

    A gzip file is read whole by one task, in order, so the position is the
    order of rows within the file's task.  Columns: ``datetime`` (from the
    ``datetime=KEY`` directory; ``key`` names another kind of partition), ``line_no``, ``domain_code``, ``page_title``,
    ``count_views``.  Hidden files such as ``_SUCCESS`` are not read.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(_paths(paths)).select(
        _report_row().alias("row"),
        F.col("_metadata.file_path").alias("__file"),
        F.monotonically_increasing_id().alias("__pos"),
    )
    by_file = Window.partitionBy("__file").orderBy("__pos")
    return df.select(
        F.regexp_extract("__file", rf"/{key}=([^/]+)/[^/]+$", 1).alias(key),
        F.row_number().over(by_file).alias("line_no"),
        "row.*",
    )


def _joined_texts(path: str, begin: int, end: int) -> Iterator[bytes]:
    """What the gzip texts starting in ``[begin, end)`` of a file hold, block by block.

    Texts are found by the ten bytes that the file starts with.  One that starts otherwise goes with the text before it.
    """
    with open(path, "rb") as file:
        mark = file.read(10)
        file.seek(begin)
        found = file.read(end - begin + len(mark) - 1).find(mark)
        if found < 0:
            return
        file.seek(begin + found)
        text, data, inside = zlib.decompressobj(31), b"", False
        while data := data or file.read(1 << 18):
            yield text.decompress(data)
            data, inside = text.unused_data, not text.eof
            if text.eof:
                if len(data) < len(mark):
                    data += file.read(1 << 18)
                if file.tell() - len(data) >= end and data.startswith(mark):
                    return
                text = zlib.decompressobj(31)
        if inside:
            raise EOFError(f"{path} ends within a gzip text")


def read_joined_lines(spark: SparkSession, folder: str, portion: int = 32 << 20) -> DataFrame:
    """Lines of the gzip files in a mounted folder: ``line`` and ``first``, true for a file's first line.

    Each task reads the texts that start in ``portion`` bytes of a file.  Every text must end with its last line,
    as those that ``write_delimited`` joins do.
    """
    paths = [os.path.join(os.path.abspath(folder), name) for name in sorted(os.listdir(folder)) if name[0] not in "._"]
    places = [(path, at, min(at + portion, size)) for path in paths for size in [os.path.getsize(path)] for at in range(0, size, portion)]

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place in (row for batch in batches for row in batch.to_pylist()):
            first, rest = place["begin"] == 0, b""
            for block in chain(_joined_texts(**place), [None]):
                whole, newline, rest = (rest, b"", b"") if block is None else (rest + block).rpartition(b"\n")
                found = (whole + newline).splitlines()
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array([first] + [False] * (len(found) - 1))], ["line", "first"])
                    first = False

    tasks = spark.sparkContext.parallelize(places, max(len(places), 1))
    rows = spark.createDataFrame(tasks, "path STRING, begin BIGINT, end BIGINT").mapInArrow(lines, "line BINARY, first BOOLEAN")
    return rows.select(F.col("line").cast("string").alias("line"), "first")
