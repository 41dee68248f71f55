"""Latest catch revisions maintained as observations stream in, in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marea.operators.catch import OBS_KEY, latest_revision, revision_rank
from marea.session import fresh_dir
from marea.streaming.keyed import RANK, KeyedTable


def stream_latest_revisions(obs: DataFrame, table: KeyedTable, checkpoint: str) -> None:
    """Keeps per observation key the row ranking highest (latest update, then
    larger value); an older revision arriving late changes nothing."""
    def per_key(batch: DataFrame) -> DataFrame:
        latest = latest_revision(batch)
        return latest.withColumn(RANK, revision_rank(latest))

    table.follow(obs, per_key, checkpoint)


def catch_stream_latest_from(spark: SparkSession, landing: DataFrame) -> DataFrame:
    table = KeyedTable(spark, fresh_dir(spark, "catch-latest"), OBS_KEY)
    stream_latest_revisions(landing, table, fresh_dir(spark, "ckpt-catch-latest"))
    return table.read().select(*OBS_KEY, "dataflow", "last_update", "obs_value", "obs_flag", "updated_at")
