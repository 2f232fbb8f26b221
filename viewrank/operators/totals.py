"""Control totals and profiles of the ranking input.

Every total is a grouped aggregate, so Spark combines partial sums on the map
side and a hot site or hour only adds one partial row per task to the shuffle.
``views`` is always the sum of the non-null counts, negatives included, as
``BIGINT``, and null when a group has no non-null count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.operators.exclusion import KEYS, blocked_rows, distinct_pairs, flag_blocked
from viewrank.operators.ranking import top_pages
from viewrank.schemas import DEFAULT_TOP_N

def _row_count_and_views(prefix: str = "") -> list:
    return [
        F.count(F.lit(1)).alias(f"{prefix}row_count"),
        F.sum("count_views").cast("bigint").alias(f"{prefix}views"),
    ]


def stage_totals(
    views: DataFrame,
    blocked: DataFrame,
    n: int = DEFAULT_TOP_N,
    group_cols: list[str] | None = None,
) -> DataFrame:
    """Rows and views after the scan, after the exclusion and after the top ``n``.

    ``views`` needs ``datetime``.  Without ``group_cols`` the result has one row
    per stage; with them, one row per group and stage, where a stage with no
    rows in a group gives ``row_count`` 0 and ``views`` null.  The scan and kept
    totals come from one pass over the flagged rows.
    """
    group_cols = group_cols or []
    flagged = flag_blocked(views.select("datetime", *KEYS, "count_views"), blocked)
    kept_views = F.when(~F.col("blocked"), F.col("count_views"))
    first_two = flagged.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("scan_row_count"),
        F.sum("count_views").cast("bigint").alias("scan_views"),
        F.count_if(~F.col("blocked")).alias("kept_row_count"),
        F.sum(kept_views).cast("bigint").alias("kept_views"),
    )
    kept = flagged.where(~F.col("blocked")).drop("blocked")
    top = top_pages(kept, n).groupBy(*group_cols).agg(*_row_count_and_views("top_"))
    if not group_cols:
        # Two global aggregates, one row each even when empty: stack the first
        # and append the top stage.
        first = first_two.select(
            F.expr(
                "stack(2, 'scan', scan_row_count, scan_views, 'kept', kept_row_count, kept_views) "
                "as (stage, row_count, views)"
            )
        )
        return first.unionByName(
            top.select(F.lit("top").alias("stage"), F.col("top_row_count").alias("row_count"), F.col("top_views").alias("views"))
        )
    # Every group has scan rows, so the scan totals carry the full list of
    # groups; a group whose top stage is empty gets 0 rows and null views.
    both = first_two.join(top, on=[first_two[c].eqNullSafe(top[c]) for c in group_cols], how="left").select(
        *[first_two[c] for c in group_cols],
        *[first_two[f"{s}_{m}"] for s in ("scan", "kept") for m in ("row_count", "views")],
        F.coalesce(top["top_row_count"], F.lit(0)).alias("top_row_count"),
        top["top_views"],
    )
    stacked = F.expr(
        "stack(3, 'scan', scan_row_count, scan_views, 'kept', kept_row_count, kept_views, "
        "'top', top_row_count, top_views) as (stage, row_count, views)"
    )
    return both.select(*group_cols, stacked)


def domain_hour_profile(views: DataFrame) -> DataFrame:
    """Per hour and site: rows, views, rows with a null count and distinct titles."""
    return views.groupBy("datetime", "domain_code").agg(
        *_row_count_and_views(),
        F.count_if(F.col("count_views").isNull()).alias("null_counts"),
        F.countDistinct("page_title").alias("titles"),
    )


def excluded_totals(views: DataFrame, blocked: DataFrame) -> DataFrame:
    """Per hour and site, the rows and views the exclusion list removed."""
    removed = blocked_rows(views.select("datetime", *KEYS, "count_views"), blocked)
    return removed.groupBy("datetime", "domain_code").agg(
        F.count(F.lit(1)).alias("removed_rows"),
        F.sum("count_views").cast("bigint").alias("removed_views"),
    )


def blocked_pair_hits(views: DataFrame, blocked: DataFrame) -> DataFrame:
    """Per distinct exclusion pair: view rows, views and hours it matched.

    The views are first cut to the matching rows with a broadcast of the
    (size-checked) pairs, so only matches are aggregated; every pair then gets
    its totals, 0, null and 0 when it matched nothing.
    """
    pairs = distinct_pairs(blocked)
    hits = (
        views.select("datetime", *KEYS, "count_views")
        .join(pairs, on=KEYS, how="inner")
        .groupBy(*KEYS)
        .agg(
            F.count(F.lit(1)).alias("matched_rows"),
            F.sum("count_views").cast("bigint").alias("matched_views"),
            F.countDistinct("datetime").alias("hour_count"),
        )
    )
    # Null titles can never match, but each distinct pair still gets a row.
    every_pair = blocked.select(*KEYS).distinct()
    return every_pair.join(hits, on=KEYS, how="left").select(
        *KEYS,
        F.coalesce("matched_rows", F.lit(0)).alias("matched_rows"),
        "matched_views",
        F.coalesce("hour_count", F.lit(0)).alias("hour_count"),
    )


def report_hits(reports: DataFrame, blocked: DataFrame) -> DataFrame:
    """Per report hour holding at least one page now excluded: hit rows and all rows."""
    flagged = flag_blocked(reports.select("datetime", *KEYS), blocked)
    return (
        flagged.groupBy("datetime")
        .agg(F.count_if("blocked").alias("hit_rows"), F.count(F.lit(1)).alias("report_rows"))
        .where(F.col("hit_rows") > 0)
    )
