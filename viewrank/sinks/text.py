"""Writing headerless delimited text: plain files and hour-partitioned reports.

Defaults are the report dialect (one space between fields, gzip); caller
options are merged over them.  On writing, a null becomes an empty field, an
empty string becomes ``""``, a value holding the separator or a quote is
quoted with inner quotes escaped as ``\\"``, and spaces around a value are
trimmed.
"""

from __future__ import annotations

import os
import shutil
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.schemas import REPORT_WRITE_OPTIONS, report_order


def write_options(options: dict[str, str] | None = None) -> dict[str, str]:
    """The report dialect with the caller's options merged over it."""
    return {**REPORT_WRITE_OPTIONS, **(options or {})}


def write_delimited(
    df: DataFrame,
    path: str,
    max_files: int = 1,
    options: dict[str, str] | None = None,
    mode: str = "errorifexists",
    keep_order: bool = False,
) -> None:
    """Write ``df`` as delimited text in at most ``max_files`` files.

    The default mode refuses a path that already exists.  In a shared folder every
    task formats and compresses its own rows, and the pieces are then joined into
    the files, so no task handles a whole file.  Object stores cannot be written
    piece by piece: there, rows are spread over ``max_files`` writer tasks.
    With ``keep_order`` the partitions are merged without a shuffle instead
    (``coalesce``), which keeps each partition's row order, for input that is
    already small and sorted.
    """
    opts = write_options(options)
    if not keep_order and mode in ("errorifexists", "error", "overwrite") and _can_join(df, path, opts):
        _write_joined(df, path, max_files, opts, mode)
        return
    out = df.coalesce(max_files) if keep_order else df.repartition(max_files)
    out.write.mode(mode).options(**opts).csv(path)


def _can_join(df: DataFrame, path: str, options: dict[str, str]) -> bool:
    """True where texts of this dialect may follow each other in a file, and ``path`` is in a mounted folder."""
    given = {name.lower(): value for name, value in options.items()}
    default = df.sparkSession._jsparkSession.sessionState().newHadoopConf().get("fs.defaultFS")
    return (
        str(given["compression"]).lower() in ("gzip", "none", "uncompressed")
        and not {"encoding", "charset"} & given.keys()  # some encodings start each text with a mark
        and (urlparse(path).scheme or urlparse(default).scheme) == "file"
    )


def _copy_piece(piece: tuple[str, str, int]) -> None:
    """Copy a file to its place in a larger one; done twice, it writes the same bytes."""
    source, target, offset = piece
    with open(source, "rb") as data, open(target, "r+b") as out:
        out.seek(offset)
        shutil.copyfileobj(data, out, 1 << 20)


def _write_joined(df: DataFrame, path: str, max_files: int, options: dict[str, str], mode: str) -> None:
    """Write every partition as a text of its own, then join these into at most ``max_files`` files.

    Gzip texts that follow each other are one gzip file.  Files get their names when all are complete.
    """
    # Without rows this leaves one file with the header, if any, and refuses or replaces what is at the path.
    no_mark = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    df.limit(0).coalesce(1).write.mode(mode).options(**options, **no_mark).csv(path)
    folder = os.path.abspath(urlparse(path).path if urlparse(path).scheme else path)
    [head] = [name for name in os.listdir(folder) if name.startswith("part-")]
    pieces = os.path.join(folder, f"_pieces-{uuid.uuid4().hex}")
    df.write.options(**options).option("header", "false").csv(f"file://{pieces}")
    for name in (head, f".{head}.crc"):
        if os.path.exists(os.path.join(folder, name)):
            os.replace(os.path.join(folder, name), os.path.join(pieces, f"_head{name}"))
    start = os.path.join(pieces, f"_head{head}")

    parts = sorted(os.path.join(pieces, name) for name in os.listdir(pieces) if name.startswith("part-"))
    sizes = [os.path.getsize(part) for part in parts]
    total, before, ends, copies = max(sum(sizes), 1), 0, {}, []
    for part, size in zip(parts, sizes):
        number = min(before * max_files // total, max_files - 1)
        target = os.path.join(pieces, f"_joined-{number:05d}")
        if target not in ends:
            shutil.copyfile(start, target)
            ends[target] = os.path.getsize(start)
        copies.append((part, target, ends[target]))
        ends[target] += size
        before += size
    df.sparkSession.sparkContext.parallelize(copies, len(copies)).foreach(_copy_piece)
    for target in ends:
        os.replace(target, os.path.join(folder, head.replace("part-00000", f"part-{target[-5:]}", 1)))
    if os.path.exists(os.path.join(pieces, "_SUCCESS")):
        os.replace(os.path.join(pieces, "_SUCCESS"), os.path.join(folder, "_SUCCESS"))
    shutil.rmtree(pieces)


def write_hour_partitioned(
    reports: DataFrame,
    base: str,
    options: dict[str, str] | None = None,
    hour_col: str = "datetime",
) -> None:
    """Write report rows as one sorted file per hour under ``base/datetime=KEY``.

    Rows are hash-partitioned by hour, so each hour is written by exactly one
    task into one file, sorted in report order (site ascending with null first,
    views descending, title ascending).  Only the hours present in ``reports``
    are replaced (dynamic partition overwrite); every other hour directory
    under ``base`` stays as it is.  The size of an hour is bounded by the
    number of sites times the report depth, so one task per hour stays small.
    """
    rows = reports.select(hour_col, "domain_code", "page_title", "count_views")
    _write_partitions(rows, base, hour_col, report_order(), options)


def _write_partitions(rows: DataFrame, base: str, key: str, order: list, options: dict[str, str] | None) -> None:
    """One sorted file per value of ``key``; partitions that ``rows`` don't name stay as they are."""
    (
        rows.repartition(key)
        .sortWithinPartitions(key, *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", 0)
        .options(**write_options(options))
        .partitionBy(key)
        .csv(base)
    )


def write_day_reports(reports: DataFrame, base: str, options: dict[str, str] | None = None) -> None:
    """Write daily report rows as one file per day under ``base/day=yyyy-MM-dd``, sorted by site, then rank.

    ``reports`` has ``day, domain_code, rank, page_title, views``; a line holds site, title and views, as in an
    hourly report.  Only the days present are replaced.  ``base`` should hold daily reports alone.
    """
    order = [F.col("domain_code").asc_nulls_first(), F.col("views").desc_nulls_last(), F.col("page_title").asc_nulls_last()]
    _write_partitions(reports.select("day", "domain_code", "page_title", "views"), base, "day", order, options)


def write_report_hours(reports: DataFrame, base: str, hours: list[str]) -> None:
    """Write the reports of ``hours``; an hour without rows gets an empty report.

    An empty file marks such an hour as done, and replaces what the hour held before.
    """
    rows = reports.where(F.col("datetime").isin(hours)).persist()
    filled = {r.datetime for r in rows.select("datetime").distinct().collect()}
    if filled:
        write_hour_partitioned(rows, base)
    rows.unpersist()
    nothing = reports.sparkSession.createDataFrame([], "domain_code STRING, page_title STRING, count_views BIGINT")
    for key in sorted(set(hours) - filled):
        write_delimited(nothing, f"{base.rstrip('/')}/datetime={key}", mode="overwrite", keep_order=True)
