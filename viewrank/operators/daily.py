"""Tables that look at whole UTC days: the archive of hourly counts and the split by device.

Input rows carry ``datetime`` (see ``ranking.with_hour``).  Sums are combined before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.operators.trends import PAGE, day_top_pages
from viewrank.schemas import DEFAULT_TOP_N


def with_day(views: DataFrame) -> DataFrame:
    """Add ``day``, the date part of the row's hour."""
    return views.withColumn("day", F.substring("datetime", 1, 10))


def hourly_view_table(views: DataFrame) -> DataFrame:
    """``day, domain_code, page_title, views, hourly_views``: one row per page and day, with its 24 hourly counts.

    An hour without any counted row of the page is null, as is the sum of a day without any.
    Rows are spread over the shuffle partitions before they are summed: a row of 24 sums takes far more
    memory than the row it comes from, and one file part can hold many millions of pages.
    """
    parts = int(views.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = ["datetime", *PAGE, "count_views"]
    views = views.select(*columns).repartition(parts, *columns)
    hour = F.substring("datetime", 12, 2).cast("int")
    sums = [F.sum(F.when(hour == h, F.col("count_views"))) for h in range(24)]
    return (
        with_day(views)
        .where(F.col("day").isNotNull())
        .groupBy("day", *PAGE)
        .agg(F.sum("count_views").alias("views"), F.array(*sums).alias("hourly_views"))
    )


def mobile_code(site: Column) -> Column:
    """A site's mobile code: ``.m`` after the first label, as in ``en.m`` and ``en.m.d``."""
    return F.regexp_replace(site, r"^([^.]*)", "$1.m")


def device_shares(views: DataFrame, blocked: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """How the views of each page in the daily reports split between desktop and mobile site.

    ``day, site, page_title, desktop_views, mobile_views, mobile_share``, for sites seen under both codes.
    Views are those of all rows of the page, excluded there or not.  The share is null without positive views.
    """
    codes = views.select("domain_code").where(F.col("domain_code").isNotNull()).distinct()
    pairs = codes.select(F.col("domain_code").alias("site"), mobile_code(F.col("domain_code")).alias("mobile"))
    pairs = pairs.join(codes.withColumnRenamed("domain_code", "mobile"), "mobile", "left_semi")
    sides = pairs.select("site", F.inline(F.array(
        F.struct(F.col("site").alias("domain_code"), F.lit(False).alias("on_mobile")),
        F.struct(F.col("mobile").alias("domain_code"), F.lit(True).alias("on_mobile")),
    )))
    reported = day_top_pages(views, blocked, n).where(F.col("page_title").isNotNull())
    pages = reported.join(sides, "domain_code").select("day", "site", "page_title").distinct()
    wanted = pages.join(sides, "site")
    counted = with_day(views).select("day", *PAGE, "count_views").join(wanted, ["day", *PAGE])
    mobile = F.col("on_mobile")
    sums = {name: F.coalesce(F.sum(F.when(side, F.col("count_views"))), F.lit(0)).alias(name)
            for name, side in (("desktop_views", ~mobile), ("mobile_views", mobile))}
    both = F.col("desktop_views") + F.col("mobile_views")
    return counted.groupBy("day", "site", "page_title").agg(*sums.values()).withColumn(
        "mobile_share", F.when(both > 0, F.col("mobile_views") / both)
    )
