"""Comma-separated UTF-8 snapshots of the delivered feeds.

A snapshot is a CSV folder with a header line per file. Rows are written in
arrival order by range-partitioned tasks, so part files follow that order;
reading back recovers each row's position from the part number, the byte
offset of its split and its place within the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marea.functions.feeds import is_missing_value
from marea.operators.ordering import global_index
from marea.session import parts_by_size

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_snapshot(rows: DataFrame, order_cols: list[str], columns: list[str], path: str) -> None:
    """Overwrites the snapshot at `path` with `columns`, rows in `order_cols` order."""
    with parts_by_size(rows.sparkSession):
        (rows.orderBy(*order_cols).select(*columns)
         .write.mode("overwrite").options(**CSV_OPTIONS).csv(path))


def snapshot_value(valore_col: str = "valore"):
    """Raw measure text, empty (NULL) where the feed marks a missing value."""
    return F.when(~is_missing_value(F.col(valore_col)), F.col(valore_col))


def read_snapshot(spark: SparkSession, path: str, columns: list[str], seq: str = "seq") -> DataFrame:
    """Reads a snapshot as text, adding its 1-based row position `seq`."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    raw = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    located = raw.select(
        *columns,
        F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("long").alias("_part_no"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_in_split"),
    )
    ordered = global_index(located, ["_part_no", "_block", "_in_split"], name=seq)
    return ordered.drop("_part_no", "_block", "_in_split")
