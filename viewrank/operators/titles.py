"""Finding pages that escape the exclusion list because their title is encoded differently there.

A title can be published raw, percent-encoded once or several times, and in composed or decomposed
Unicode.  Exclusion compares titles exactly, so each form needs an entry of its own.  Here titles are
brought to one plain form and compared by it.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.operators.exclusion import KEYS, distinct_pairs, exclude_pairs

_ESCAPES = re.compile("(?:%[0-9A-Fa-f]{2})+")


def plain_title(title: str) -> str:
    """Escapes spelled out wherever they are UTF-8, as often as it takes, then Unicode NFC.

    Case, ``+`` and ``_`` stay as they are.
    """

    def spelled(run: re.Match) -> str:
        try:
            return bytes.fromhex(run[0].replace("%", "")).decode()
        except UnicodeDecodeError:
            return run[0]

    before = None
    while title != before:
        before, title = title, _ESCAPES.sub(spelled, title)
    return unicodedata.normalize("NFC", title)


def _with_plain_title(pairs: DataFrame) -> DataFrame:
    """Distinct pairs with ``plain``; only titles that can have another form pass through Python."""

    @F.pandas_udf("string")
    def plain(titles: pd.Series) -> pd.Series:
        return titles.map(plain_title)

    special = F.col("page_title").rlike(r"%[0-9A-Fa-f]{2}|[^\x00-\x7F]")
    encoded = pairs.where(special).withColumn("plain", plain("page_title"))
    return encoded.unionByName(pairs.where(~special).withColumn("plain", F.col("page_title")))


def encoding_gaps(views: DataFrame, blocked: DataFrame) -> DataFrame:
    """Viewed pages that no exclusion pair equals but that share site and plain title with one.

    One row per viewed pair and exclusion title: ``domain_code, page_title, blocked_title, row_count, views``.
    Adding the viewed pairs to the list leaves no gap.  Rows are summed up by page before titles are compared.
    """
    listed = distinct_pairs(blocked)
    pages = (
        exclude_pairs(views.select(*KEYS, "count_views"), listed)
        .where(F.col("page_title").isNotNull())
        .join(listed.select("domain_code").distinct(), "domain_code", "left_semi")
        .groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("count_views").alias("views"))
    )
    known = _with_plain_title(listed).withColumnRenamed("page_title", "blocked_title")
    found = _with_plain_title(pages).join(known, ["domain_code", "plain"])
    return found.select(*KEYS, "blocked_title", "row_count", "views")
