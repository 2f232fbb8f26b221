"""Ranking pages within each site and hour, and ordering report rows.

``top_n`` is the heart of every report: within each group (by default
``datetime`` and ``domain_code``, a null site being one group of its own) it
keeps the first ``min(n, group size)`` rows in :func:`rank_order`.  Repeated
rows are ranked separately and never summed.

Scale notes.  For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``
(1000 by default) Catalyst plans a partial ``WindowGroupLimit`` before the
shuffle, so every map task sends at most ``n`` rows per group and a site that
holds a third of all rows costs no more than any other.  Above the threshold
the same effect is built explicitly: rows are spread over ``TOP_N_SALTS``
buckets per group, each bucket keeps its own top ``n`` and only those
candidates meet in the final ranking.  The result is exact in both cases,
because a group's top ``n`` always lies within the union of its buckets'.

``number_rows`` gives each row its position within a group under a total
order.  A range-partitioned sort spreads groups over partitions, rows are
numbered within partition and group, and a group that goes on from an earlier
partition adds the rows it has there, so no group has to fit in one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.functions.hours import dump_file_key
from viewrank.schemas import DEFAULT_TOP_N, rank_order, report_order

HOUR_SITE = ["datetime", "domain_code"]

# Buckets per group for the explicit two-phase top-n above the Catalyst threshold.
TOP_N_SALTS = 1024


def with_hour(views: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Add ``datetime``, the key of the hour a row's dump file covers."""
    return views.withColumn("datetime", dump_file_key(F.col(file_col)))


def _window(group_cols: list[str], order: list[Column]):
    return Window.partitionBy(*group_cols).orderBy(*order)


def rank_in_group(
    df: DataFrame,
    group_cols: list[str] = HOUR_SITE,
    order: list[Column] | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Number every row of each group from 1 without gaps, as ``INT``.

    A group's rows meet in one task, so this is for bounded groups (such as
    the candidates :func:`top_n` keeps); :func:`number_rows` numbers groups of
    any size.
    """
    w = _window(group_cols, order or rank_order())
    return df.withColumn(rank_col, F.row_number().over(w))


def filter_rank(df: DataFrame, n: int = DEFAULT_TOP_N, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank is at most ``n``."""
    return df.where(F.col(rank_col) <= F.lit(n))


def project_report(ranked: DataFrame, rank_col: str = "rank") -> DataFrame:
    """Report rows: the ranked rows without the helper rank column."""
    return ranked.drop(rank_col)


def _group_limit_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))


def top_n(
    df: DataFrame,
    n: int = DEFAULT_TOP_N,
    group_cols: list[str] = HOUR_SITE,
    order: list[Column] | None = None,
    rank_col: str = "rank",
    keep_rank: bool = False,
    salts: int = TOP_N_SALTS,
) -> DataFrame:
    """The first ``min(n, group size)`` rows of each group, optionally with their rank."""
    if n < 1:
        raise ValueError(f"n must be a positive integer, got {n}")
    order = order or rank_order()
    if n > _group_limit_threshold(df):
        # Phase one: rank within (group, bucket) and keep n per bucket.  The
        # bucket follows from the row's values, so a repeated task agrees.
        bucket = "__bucket"
        within = "__rank_in_bucket"
        df = (
            df.withColumn(bucket, F.pmod(F.xxhash64(*df.columns), F.lit(salts)))
            .withColumn(within, F.row_number().over(_window([*group_cols, bucket], order)))
            .where(F.col(within) <= F.lit(n))
            .drop(bucket, within)
        )
    ranked = filter_rank(rank_in_group(df, group_cols, order, rank_col), n, rank_col)
    return ranked if keep_rank else project_report(ranked, rank_col)


def _shared_folder(spark) -> str:
    """A new folder below the session's checkpoint folder, which every executor can reach."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return f"{base.rstrip('/')}/viewrank-{uuid.uuid4().hex}"


def number_rows(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    name: str = "line_no",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` (BIGINT, 1-based): each row's position in its group under ``order``.

    Rows equal in every ordering key take adjacent positions in some order.
    A null group value is a group of its own.

    The range-sorted rows are written once, with their partition and place, as a
    Parquet table in the checkpoint folder.  The numbering and the counts of earlier
    rows then agree even after an executor is lost.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_order = [F.col(c).asc_nulls_first() for c in group_cols]
    folder = _shared_folder(spark)
    (
        df.repartitionByRange(parts, *group_order, *order)
        .sortWithinPartitions(*group_order, *order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
        .write.parquet(folder)
    )
    stored = spark.read.parquet(folder)
    before = Window.partitionBy(*group_cols).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        stored.groupBy("__part", *group_cols)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .withColumn("__offset", F.sum("__rows").over(before))
        .where("__offset > 0")
        .select(F.col("__part").alias("__in"), *[F.col(c).alias(f"__g{i}") for i, c in enumerate(group_cols)], "__offset")
    )
    within = F.row_number().over(Window.partitionBy("__part", *group_cols).orderBy("__pos"))
    same = [F.col("__part") == F.col("__in")] + [F.col(c).eqNullSafe(F.col(f"__g{i}")) for i, c in enumerate(group_cols)]
    # Only a partition's first group can go on from an earlier one: at most one row per partition.
    numbered = stored.withColumn("__within", within).join(F.broadcast(offsets), same, "left")
    position = F.col("__within") + F.coalesce("__offset", F.lit(0))
    return numbered.select(*df.columns, position.cast("bigint").alias(name))


def top_pages(
    views: DataFrame,
    n: int = DEFAULT_TOP_N,
    group_cols: list[str] = HOUR_SITE,
    keep_rank: bool = False,
) -> DataFrame:
    """Report rows per hour and site: ``group_cols`` plus title and views, top ``n``."""
    cols = [*group_cols, "page_title", "count_views"]
    return top_n(views.select(*cols), n, group_cols, keep_rank=keep_rank)


def order_report(rows: DataFrame, hour_col: str | None = "datetime") -> DataFrame:
    """Report rows in file order: by hour, then site ascending (null first), views
    descending and title ascending (nulls last).

    A global sort: Spark range-partitions it, so no hour or site has to fit in
    one task.  Pass ``hour_col=None`` for rows of a single hour without the column.
    """
    keys = ([F.col(hour_col).asc_nulls_first()] if hour_col else []) + report_order()
    return rows.orderBy(*keys)


def sort_positions(views: DataFrame, group_cols: tuple[str, ...] = ("datetime",), name: str = "line_no") -> DataFrame:
    """Each row's line number in its hour's report order (site, then rank order)."""
    return number_rows(views, list(group_cols), report_order(), name)
