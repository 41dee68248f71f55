"""A keyed table updated by a stream, exactly once.

Each micro-batch is summed up by itself, to a row per key, and written to its own
`batch=<id>` partition with dynamic partition overwrite. A batch replayed after a
restart rewrites the same partition, so no update is applied twice and none is
lost (Spark's checkpoint replays every batch not yet committed). Readers merge
the rows of a key. So a batch costs what it brings: no stored row is read or
written again, and the stream keeps no state besides the table.

Two columns of a batch say how rows of a key merge. The row with the highest
`_rank` stays; without that column, the row of the last batch. The numbers in the
struct `_counts` add up over all batches.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marea.session import read_small_text, write_small_text


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark keeps in a stream's checkpoint; it lasts across restarts."""
    return json.loads(read_small_text(spark, f"{checkpoint}/metadata"))["id"]


RANK, COUNTS = "_rank", "_counts"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark = spark
        self.path = path
        self.keys = list(keys)

    def follow(self, stream: DataFrame, per_key: Callable[[DataFrame], DataFrame], checkpoint: str) -> None:
        """Merges a stream into the table, to its end; `per_key` sums a batch up.
        Only one stream may update a table: the batches of another would take
        the places of the first stream's."""
        def update(batch: DataFrame, batch_id: int) -> None:
            stream_now, marker = stream_id(self.spark, checkpoint), f"{self.path}/_stream"
            owner = read_small_text(self.spark, marker)
            if owner and owner != stream_now:
                raise ValueError(f"{self.path} is updated by a stream with another checkpoint")
            if not owner:
                write_small_text(self.spark, marker, stream_now)
            self.write_batch(per_key(batch), batch_id)
        run_to_end(stream.writeStream.foreachBatch(update), checkpoint)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        # Rebalanced: a batch's few updated keys make a few files, not one
        # file per shuffle partition of the aggregation.
        (rows.withColumn("batch", F.lit(int(batch_id)).cast("long"))
         .hint("rebalance")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(self.path))

    def read(self) -> DataFrame:
        raw = self.spark.read.parquet(self.path)
        values = [c for c in raw.columns if c not in (*self.keys, "batch", RANK, COUNTS)]
        counts = raw.schema[COUNTS].dataType.names if COUNTS in raw.columns else []
        kept = [F.max_by(F.struct(*values), RANK if RANK in raw.columns else "batch").alias("_row")] if values else []
        merged = raw.groupBy(*self.keys).agg(*kept, *[F.sum(f"{COUNTS}.{c}").alias(c) for c in counts])
        return merged.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values], *counts)


def run_to_end(query_builder, checkpoint: str):
    """Starts a stream that processes everything available, then stops; a
    restart with the same checkpoint continues where it stopped."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
