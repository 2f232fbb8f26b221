"""Record layouts, text dialects and orderings shared by every job.

The dumps and the reports are headerless, space-separated text.  Their schema
is always declared, never inferred, so a malformed line can only null a field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# One line of an hourly dump: site code, page title, views in that hour.
PAGE_VIEW_SCHEMA = StructType(
    [
        StructField("domain_code", StringType()),
        StructField("page_title", StringType()),
        StructField("count_views", LongType()),
    ]
)

# The same layout in DDL form, for parsing text held in a column.
PAGE_VIEW_DDL = "domain_code STRING, page_title STRING, count_views BIGINT"

# One line of the exclusion list: the site and the title to leave out.
BLOCKED_PAGE_SCHEMA = StructType(
    [
        StructField("domain_code", StringType()),
        StructField("page_title", StringType()),
    ]
)

# A report line has the same three fields as a dump line.
REPORT_SCHEMA = PAGE_VIEW_SCHEMA

# Report rows as stored in an hour-partitioned dataset.
PARTITIONED_REPORT_SCHEMA = StructType([*REPORT_SCHEMA.fields, StructField("datetime", StringType())])

# Options the dump text is read with: one space between fields, no header,
# malformed lines kept with nulls in the fields that did not parse.
DUMP_READ_OPTIONS = {"sep": " ", "header": "false", "mode": "PERMISSIVE"}

# Options the reports are written with: one space between fields, gzip.
REPORT_WRITE_OPTIONS = {"sep": " ", "header": "false", "compression": "gzip"}

# Root of the public hourly page-view dumps: <root>/yyyy/yyyy-MM/pageviews-yyyyMMdd-HH0000.gz.
PUBLIC_DUMP_ROOT = "https://dumps.wikimedia.org/other/pageviews"

# Number of pages kept per site and hour.
DEFAULT_TOP_N = 25

# Where the reports of one bucket live, below the bucket root.
DEFAULT_REPORT_PREFIX = "rankings/pageviews"


def rank_order() -> list[Column]:
    """Order of pages within a site: most views first, then title.

    Nulls sort last on both keys; titles compare by code point (Spark's
    binary string order), which fixes the winner among equally viewed pages.
    """
    return [F.col("count_views").desc_nulls_last(), F.col("page_title").asc_nulls_last()]


def report_order() -> list[Column]:
    """Order of lines in a report file: site ascending (null first), then rank order."""
    return [F.col("domain_code").asc_nulls_first(), *rank_order()]
