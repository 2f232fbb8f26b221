"""Intermediate tables in shared storage, and batch-wise Python steps.

A table written to the checkpoint folder cuts a plan's lineage: later steps read
files that every executor can reach, so a lost executor costs one task and not
the whole chain before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SLICE_ROWS = 1000  # rows a Python step works on at once, which bounds its memory


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under the session's checkpoint folder.

    Without ``spark.checkpoint.dir`` the folder set on the Spark context is used,
    and without that one the warehouse; both are shared on a cluster.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    base = base or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/corpus-{uuid.uuid4().hex}"


def stored(df: DataFrame, codec: str = "zstd") -> DataFrame:
    """``df`` written once as Parquet in shared storage and read back.

    Later steps read the table, so the shuffle files behind it go as soon as it is written and
    don't wait for the driver to collect its garbage.
    """
    spark = df.sparkSession
    folder, before = shared_folder(spark), spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.option("compression", codec).parquet(folder)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(folder)


def numbered(df: DataFrame) -> DataFrame:
    """``row, doc``: the rows of ``df`` as structs, with a number that tells them apart also where ids repeat or are null."""
    row = F.monotonically_increasing_id().alias("row")
    return stored(df.select(row, F.struct(*(df[f"`{c}`"] for c in df.columns)).alias("doc")))


def map_batches(
    df: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType
) -> DataFrame:
    """Apply ``step`` to slices of ``df``'s Arrow batches; it returns a batch with ``schema``'s columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                yield step(batch.slice(start, SLICE_ROWS))

    return df.mapInArrow(run, schema)
