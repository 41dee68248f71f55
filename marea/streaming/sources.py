"""Streaming sources: folders where delivered files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def landing_stream(spark: SparkSession, folder: str, schema: T.StructType,
                   files_per_batch: int = 50) -> DataFrame:
    """Parquet files landing in `folder`, oldest first, as a stream."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))
