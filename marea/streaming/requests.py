"""Read requests counted per path and hour as they are logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marea.session import fresh_dir
from marea.streaming.keyed import COUNTS, KeyedTable


def stream_hourly_calls(calls: DataFrame, table: KeyedTable, checkpoint: str) -> None:
    """Calls and ranged calls per (path, hour); no call is dropped for lateness."""
    ranged = (F.coalesce(F.col("da_anno"), F.lit(0)) != 0) & (F.coalesce(F.col("a_anno"), F.lit(0)) != 0)
    # Cut from the written time: date_trunc would go through the session's time zone.
    hour = F.concat(F.substring(F.col("called_at").cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
    table.follow(calls, lambda batch: batch.groupBy("path", hour.alias("hour")).agg(F.struct(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(ranged, 1)).alias("ranged"),
    ).alias(COUNTS)), checkpoint)


def api_calls_hourly_from(spark: SparkSession, landing: DataFrame) -> DataFrame:
    table = KeyedTable(spark, fresh_dir(spark, "calls-hourly"), ["path", "hour"])
    stream_hourly_calls(landing, table, fresh_dir(spark, "ckpt-calls-hourly"))
    return table.read()
