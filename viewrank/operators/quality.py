"""Validating dump files before their hours are ranked.

One pass over a dump's raw lines counts what the permissive reader would do
with them: blank lines it skips, lines that do not fit the schema, and fields
it nulls.  Every count is a grouped aggregate, combined on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.functions.hours import dump_file_key
from viewrank.sources.text import parse_lines


def dump_quality(lines: DataFrame, options: dict[str, str] | None = None) -> DataFrame:
    """Per dump file (``file_name, line``): line counts, malformed lines and nulled fields.

    ``lines`` counts the non-blank lines (the rows the reader returns) and
    ``malformed_share`` is ``malformed / lines``, null for a file of blank lines.
    """
    return quality_of_parsed(parse_lines(lines, "line", options, keep_blank=True))


def quality_of_parsed(parsed: DataFrame) -> DataFrame:
    """The same for lines that :func:`viewrank.sources.text.parse_lines` has parsed, blank ones kept."""
    row = ~F.col("blank")
    totals = parsed.groupBy("file_name").agg(
        F.count_if(row).alias("lines"),
        F.count_if(F.col("blank")).alias("blank_lines"),
        F.count_if(row & ~F.col("well_formed")).alias("malformed"),
        F.count_if(row & F.col("domain_code").isNull()).alias("null_domain"),
        F.count_if(row & F.col("page_title").isNull()).alias("null_title"),
        F.count_if(row & F.col("count_views").isNull()).alias("null_count"),
    )
    return totals.select(
        "file_name",
        dump_file_key("file_name").alias("datetime"),
        "lines",
        "blank_lines",
        "malformed",
        "null_domain",
        "null_title",
        "null_count",
        F.try_divide(F.col("malformed").cast("double"), F.col("lines").cast("double")).alias("malformed_share"),
    )
