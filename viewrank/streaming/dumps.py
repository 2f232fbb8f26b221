"""Continuous processing of dump files as they arrive in a landing folder.

Both jobs read the folder with Structured Streaming's file source and the
declared dump schema.  Files are taken oldest first by modification time, a
bounded number per micro-batch, and progress lives in a checkpoint folder,
so a stopped job restarts where it stopped and no file is read twice.

* :func:`stage_dump_rows` appends every parsed line, tagged with its file and
  hour, to a Parquet table partitioned by hour; the file sink's commit log
  makes each line land exactly once.
* :func:`rank_arriving_dumps` takes the files themselves as the stream, so it also sees
  dumps without lines.  It checks each one, ranks the whole ones of a micro-batch in one scan and
  writes their reports.  A damaged dump is recorded and stops no other hour.  It can be
  delivered again in a folder of its own below the landing folder, under the same name.
  Repeating a batch after a failure replaces the same hours with the same reports.

Each run here uses an ``availableNow`` trigger: it processes what has
arrived and stops, which suits an hourly schedule.  Pass
``trigger={"processingTime": "1 minute"}`` to keep it running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.hours import dump_file_key
from viewrank.operators.exclusion import blocked_pairs, exclude_pairs
from viewrank.operators.ranking import top_pages
from viewrank.schemas import DEFAULT_TOP_N, PAGE_VIEW_SCHEMA
from viewrank.sinks.text import write_report_hours
from viewrank.sources.staging import check_files
from viewrank.sources.text import dump_options, read_hourly_dumps

STAGED_ROW_DDL = "file_name STRING, datetime STRING, domain_code STRING, page_title STRING, count_views BIGINT"


def read_dump_stream(spark: SparkSession, landing: str, files_per_batch: int = 8) -> DataFrame:
    """A stream of dump rows with ``file_name`` and the ``datetime`` their file covers."""
    rows = (
        spark.readStream.schema(PAGE_VIEW_SCHEMA)
        .options(**dump_options())
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")  # by default files a week older than the newest are skipped
        .csv(landing)
    )
    return rows.select(
        F.col("_metadata.file_name").alias("file_name"),
        dump_file_key(F.col("_metadata.file_name")).alias("datetime"),
        "domain_code",
        "page_title",
        "count_views",
    )


def _run(writer, trigger: dict | None) -> None:
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stage_dump_rows(
    spark: SparkSession,
    landing: str,
    table: str,
    progress: str,
    files_per_batch: int = 8,
    trigger: dict | None = None,
) -> None:
    """Append the rows of newly arrived dumps to the Parquet table at ``table``."""
    rows = read_dump_stream(spark, landing, files_per_batch)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", progress)
        .partitionBy("datetime")
        .outputMode("append")
    )
    _run(writer, trigger)


def read_staged_rows(spark: SparkSession, table: str) -> DataFrame:
    """The committed rows of a table written by :func:`stage_dump_rows`."""
    return spark.read.schema(STAGED_ROW_DDL).parquet(table).select(
        "file_name", "datetime", "domain_code", "page_title", "count_views"
    )


def rank_arriving_dumps(
    spark: SparkSession,
    landing: str,
    blocked: DataFrame,
    base: str,
    progress: str,
    n: int = DEFAULT_TOP_N,
    files_per_batch: int = 8,
    trigger: dict | None = None,
) -> None:
    """Write the report of every newly arrived dump's hour under ``base/datetime=KEY``.

    A dump without lines gets an empty report, a damaged one none; an earlier report of its hour stays.
    What arrived is kept beside the reports, see :func:`arrivals` and :func:`arrival_states`.
    """

    def rank_batch(batch: DataFrame, batch_id: int) -> None:
        named = batch.withColumn("file_name", F.element_at(F.split("path", "/"), -1)).withColumn("datetime", dump_file_key("file_name"))
        checked = check_files(named.where("datetime IS NOT NULL"), "path")
        # One row per file of the batch, whose number is bounded: the work list, not data.
        files = checked.orderBy("arrived_at", "path").collect()
        dumps = {r.datetime: r.path for r in files if r.readable}  # of several deliveries the last counts
        if dumps:
            reports = top_pages(exclude_pairs(read_hourly_dumps(spark, list(dumps.values())), pairs), n)
            write_report_hours(reports, base, list(dumps))
        record = [(r.file_name, r.datetime, r.arrived_at, not r.readable) for r in files]
        spark.createDataFrame(record, _ARRIVAL_DDL).coalesce(1).write.mode("overwrite").parquet(f"{_log(base)}/batch={batch_id}")

    pairs = blocked_pairs(blocked)
    files = (
        spark.readStream.format("binaryFile")
        .schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")
        .option("recursiveFileLookup", "true")
        .load(landing)
        .select("path", F.col("modificationTime").alias("arrived_at"))  # contents aren't read here
    )
    _run(files.writeStream.foreachBatch(rank_batch).option("checkpointLocation", progress), trigger)


_ARRIVAL_DDL = "file_name STRING, datetime STRING, arrived_at TIMESTAMP, damaged BOOLEAN"


def _log(base: str) -> str:
    return f"{base.rstrip('/')}/_arrivals"  # readers of the reports skip names with an underscore


def arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Every dump that :func:`rank_arriving_dumps` took for ``base``: ``file_name, datetime, arrived_at, damaged, batch``."""
    return spark.read.schema(f"{_ARRIVAL_DDL}, batch BIGINT").parquet(_log(base))


def arrival_states(taken: DataFrame) -> DataFrame:
    """Per hour of :func:`arrivals`: ``damaged_arrivals`` and ``state``, ``damaged`` if the last delivery was, else ``written``."""
    last = F.max_by("damaged", F.struct("batch", "arrived_at"))
    return taken.groupBy("datetime").agg(
        F.count_if("damaged").cast("int").alias("damaged_arrivals"),
        F.when(last, F.lit("damaged")).otherwise(F.lit("written")).alias("state"),
    )
