"""Feed lines loaded and merged as their files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marea.functions.feeds import feed_name, is_missing_value
from marea.model import INDICATORS
from marea.operators.feeds import ARRIVAL_ORDER, accepted_lines, classify_lines
from marea.operators.joins import prepared_lookup
from marea.plans.feeds import commit_load
from marea.session import fresh_dir, pin
from marea.sources.warehouse import Warehouse
from marea.streaming.keyed import COUNTS, RANK, KeyedTable, run_to_end, stream_id

STREAM_LOAD_PREFIX = "stream-"


def _stream_load_id(stream: str, batch_id: int) -> str:
    """Batch numbers start again with each checkpoint, so the stream's own id is part of the name."""
    return f"{STREAM_LOAD_PREFIX}{stream}-{batch_id:012d}"


def stream_feed_load(lines: DataFrame, territory: DataFrame, warehouse: Warehouse,
                     checkpoint: str) -> None:
    """Loads a stream of feed lines (landing in arrival order) into the fact tables.

    Each micro-batch is one load: its lines are checked against the
    territory names, unloadable ones go to the quarantine, and loadable ones
    get ids after each table's largest id from earlier loads, in arrival
    order. All of a batch takes effect at once with its number, so a replay after
    a restart neither skips nor repeats a line.
    """
    warehouse.create_tables()
    lookup = prepared_lookup(territory)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(warehouse.spark, checkpoint)
        key = f"{STREAM_LOAD_PREFIX}{stream}"  # remembers the stream's last batch
        if batch_id > int(warehouse.loaded(key) or -1):
            classified = pin(classify_lines(batch, None, lookup=lookup), "classified")
            commit_load(warehouse, classified, _stream_load_id(stream, batch_id), key, str(batch_id))

    run_to_end(lines.writeStream.foreachBatch(load_batch), checkpoint)


def streamed_rows(warehouse: Warehouse) -> DataFrame:
    """Rows added by stream loads: indicator, id, anno, regione_id, valore."""
    parts = []
    for ind in INDICATORS:
        facts = warehouse.read_facts(ind, with_load=True).where(
            F.col("load_id").startswith(STREAM_LOAD_PREFIX))
        parts.append(facts.select(F.lit(ind.key).alias("indicator"), "id", "anno", "regione_id",
                                  F.col(ind.key).alias("valore")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_latest_values(lines: DataFrame, territory: DataFrame, table: KeyedTable,
                         checkpoint: str) -> None:
    """Upserts, per (indicator, anno, regione_id), the value of the latest
    accepted line in arrival order (a later missing value overrides), with
    the number of versions seen."""
    lookup = prepared_lookup(territory)
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])

    def per_key(batch: DataFrame) -> DataFrame:
        accepted = accepted_lines(classify_lines(batch, None, lookup=lookup))
        latest = accepted.groupBy("indicator", F.col("year").alias("anno"), "regione_id").agg(
            F.max_by(F.struct("value", order.alias(RANK)), order).alias("_w"),
            F.struct(F.count(F.lit(1)).alias("versions")).alias(COUNTS))
        return latest.select("indicator", "anno", "regione_id", "_w.value", f"_w.{RANK}.received_at", f"_w.{RANK}.file_path", f"_w.{RANK}", COUNTS)

    table.follow(lines, per_key, checkpoint)


def stream_daily_arrivals(lines: DataFrame, table: KeyedTable, checkpoint: str) -> None:
    """Counts per feed, day and file; no line is dropped for lateness."""
    table.follow(lines, lambda batch: batch.groupBy(
        feed_name(F.col("file_path")).alias("feed"),
        F.col("received_at").cast("date").alias("day"),
        "file_path",
    ).agg(F.struct(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_missing_value(F.col("valore")), 1)).alias("missing"),
    ).alias(COUNTS)), checkpoint)


def daily_arrivals(table: KeyedTable) -> DataFrame:
    """feed, day, lines, files, missing from the per-file running counts."""
    return table.read().groupBy("feed", "day").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("files"),
        F.sum("missing").cast("long").alias("missing"),
    )


def feed_stream_load_from(spark: SparkSession, landing: DataFrame, territory: DataFrame,
                          warehouse: Warehouse) -> DataFrame:
    stream_feed_load(landing, territory, warehouse, fresh_dir(spark, "ckpt-feed-load"))
    return streamed_rows(warehouse)


def feed_stream_latest_from(spark: SparkSession, landing: DataFrame, territory: DataFrame) -> DataFrame:
    table = KeyedTable(spark, fresh_dir(spark, "feed-latest"), ["indicator", "anno", "regione_id"])
    stream_latest_values(landing, territory, table, fresh_dir(spark, "ckpt-feed-latest"))
    return table.read()


def feed_daily_arrivals_from(spark: SparkSession, landing: DataFrame) -> DataFrame:
    table = KeyedTable(spark, fresh_dir(spark, "feed-daily"), ["feed", "day", "file_path"])
    stream_daily_arrivals(landing, table, fresh_dir(spark, "ckpt-feed-daily"))
    return daily_arrivals(table)
