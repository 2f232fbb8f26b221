"""Removing pages that are on the exclusion list.

A view row is removed when one exclusion pair has an equal ``domain_code`` and
an equal ``page_title``.  Comparison is exact (case, percent-encoding and
Unicode form matter, ``af`` and ``af.m`` are different sites) and null never
matches, so a row with a null key always stays and a pair with a null title
removes nothing.  Repeated pairs change nothing; repeated view rows stay.

Spark chooses the join: it broadcasts a list whose size in bytes is below its
threshold, also when it learns the size only while running, and otherwise
shuffles, where adaptive execution splits a hot page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["domain_code", "page_title"]


def distinct_pairs(blocked: DataFrame) -> DataFrame:
    """The exclusion pairs that can match anything: non-null and distinct."""
    return blocked.select(*KEYS).where(F.col("domain_code").isNotNull() & F.col("page_title").isNotNull()).distinct()


def blocked_pairs(blocked: DataFrame) -> DataFrame:
    """The distinct pairs of ``blocked``, to pass to :func:`exclude_pairs`."""
    return distinct_pairs(blocked)


def exclude_pairs(views: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows of ``views`` that no pair of ``pairs`` (from :func:`blocked_pairs`) matches."""
    return views.join(pairs, on=KEYS, how="left_anti").select(*views.columns)


def exclude_blocked(views: DataFrame, blocked: DataFrame) -> DataFrame:
    """Rows of ``views`` that no exclusion pair matches, all columns unchanged."""
    return exclude_pairs(views, blocked_pairs(blocked))


def blocked_rows(views: DataFrame, blocked: DataFrame) -> DataFrame:
    """Rows of ``views`` that some exclusion pair matches, all columns unchanged."""
    pairs = distinct_pairs(blocked)
    return views.join(pairs, on=KEYS, how="left_semi").select(*views.columns)


def flag_blocked(views: DataFrame, blocked: DataFrame) -> DataFrame:
    """``views`` with a boolean ``blocked`` column, so one pass can total both sides."""
    pairs = distinct_pairs(blocked).withColumn("blocked", F.lit(True))
    joined = views.join(pairs, on=KEYS, how="left")
    return joined.select(*views.columns, F.coalesce("blocked", F.lit(False)).alias("blocked"))
