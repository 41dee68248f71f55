"""Delivered indicator files: `;`-separated text, the measure named by the header record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marea.session import qualified_path

FEED_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "header": "false",
    # A quoted field may hold line breaks, so a file is read by one task.
    "multiLine": "true",
    "recursiveFileLookup": "true",
}


def _path_below(folder: str) -> Column:
    """A row's file, relative to `folder`. Spark gives its path URL-encoded."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.instr(path, F.lit(f"{folder}/")) + len(folder) + 1)


def _landed_at() -> Column:
    """When a row's file was last changed, in UTC."""
    seconds = (F.unix_micros("_metadata.file_modification_time") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def read_feed_files(spark: SparkSession, folder: str, arrivals: DataFrame | None = None,
                    encoding: str = "UTF-8") -> DataFrame:
    """All delivered files below `folder` as feed lines, ready for `load_feeds`:
    file_path (relative to the folder), line_no, received_at, header, anno,
    regione, valore.

    A file's first record is its header and has line number 1. Text stays as
    delivered; empty fields are NULL. `arrivals` (file_path, received_at) says
    when files landed; a file it does not list counts from its last change.
    """
    raw = spark.read.schema("anno string, regione string, valore string").options(
        **FEED_OPTIONS, encoding=encoding).csv(folder)
    records = raw.select(
        _path_below(qualified_path(spark, folder)).alias("file_path"), _landed_at().alias("_landed"),
        F.monotonically_increasing_id().alias("_at"),
        *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in raw.columns])
    in_file = Window.partitionBy("file_path").orderBy("_at")
    lines = records.withColumn("line_no", F.row_number().over(in_file)).withColumn(
        "header", F.first("valore").over(in_file)).where(F.col("line_no") > 1)
    received = F.col("_landed")
    if arrivals is not None:
        lines = lines.join(arrivals.select("file_path", "received_at"), "file_path", "left")
        received = F.coalesce("received_at", "_landed")
    return lines.select("file_path", "line_no", received.alias("received_at"), "header", "anno", "regione", "valore")
