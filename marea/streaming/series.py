"""The five series kept up to date while feed files land.

A value that replaces an earlier one takes the old value back out of its totals, so
each batch costs what it brings and not what is stored. Everything that a batch
changes is committed at once with the batch's number: after a restart nothing
counts twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marea.model import SERIES
from marea.operators.feeds import ARRIVAL_ORDER, accepted_lines, classify_lines, latest_lines
from marea.operators.joins import join_territory, prepared_lookup
from marea.operators.series import series_from_partials, stack_series
from marea.plans.series import read_stored_series
from marea.session import fresh_dir, pin
from marea.sources.warehouse import Warehouse
from marea.streaming.keyed import run_to_end, stream_id

LINES, TOTALS = "live_lines", "live_totals"
LINE_KEY = ["indicator", "anno", "regione_id"]
LINE_SCHEMA = "indicator string, regione_id long, value double, received_at timestamp_ntz, file_path string, line_no int, anno int"
TOTAL_SCHEMA = "indicator string, anno int, area_geografica string, _sum double, _n long"

# Batches whose lines are kept apart before they are merged into one part.
MERGE_AFTER = 24


def _latest(lines: DataFrame) -> DataFrame:
    return latest_lines(lines.withColumnRenamed("anno", "year")).withColumnRenamed("year", "anno")


def stream_series(lines: DataFrame, territory: DataFrame, warehouse: Warehouse, checkpoint: str) -> None:
    """Follows a stream of feed lines, whose files may land in any order. Per
    indicator, year and territory the line that arrived last counts, even without a
    value. The warehouse's series tables hold the result after every batch."""
    spark = warehouse.spark
    warehouse.create_tables()
    lookup = prepared_lookup(territory)
    line_schema, total_schema = (spark.createDataFrame([], schema).schema for schema in (LINE_SCHEMA, TOTAL_SCHEMA))

    def update(batch: DataFrame, batch_id: int) -> None:
        key = f"series-{stream_id(spark, checkpoint)}"  # remembers the stream's last batch
        if batch_id <= int(warehouse.loaded(key) or -1):
            return
        accepted = accepted_lines(classify_lines(batch, None, lookup=lookup))
        came = pin(latest_lines(accepted).withColumnRenamed("year", "anno"), "came")
        years = [r["anno"] for r in came.select("anno").distinct().collect()]
        stored = warehouse.read_table(LINES, line_schema)
        known = _latest(stored.where(F.col("anno").isin(years)).join(came.select(*LINE_KEY), LINE_KEY, "left_semi"))
        known = known.select(*LINE_KEY, F.struct(*ARRIVAL_ORDER).alias("_before"), F.col("value").alias("_old"))
        newer = F.col("_before").isNull() | (F.struct(*ARRIVAL_ORDER) > F.col("_before"))
        won = pin(came.join(known, LINE_KEY, "left").where(newer), "won")
        new, old = F.col("value"), F.col("_old")
        changes = join_territory(won, territory).groupBy("indicator", "anno", "area_geografica").agg(
            F.sum(F.coalesce(new, F.lit(0.0)) - F.coalesce(old, F.lit(0.0))).alias("_sum"),
            (F.count(new) - F.count(old)).alias("_n"))
        totals = warehouse.read_table(TOTALS, total_schema).unionByName(changes).groupBy("indicator", "anno", "area_geografica").agg(
            F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n")).withColumn("_sum", F.when(F.col("_n") > 0, F.col("_sum")).otherwise(0.0))
        totals = pin(totals, "totals")
        won = won.select(*line_schema.names)
        with warehouse.change() as change:
            if warehouse.part_count(LINES) < MERGE_AFTER:
                change.append(LINES, won.hint("rebalance", "anno"), ["anno"])
            else:
                change.replace(LINES, _latest(stored.unionByName(won)).select(*line_schema.names).hint("rebalance", "anno"), ["anno"])
            change.replace(TOTALS, totals.coalesce(1))  # a row per indicator, year and area
            for s in SERIES:
                change.replace(s.table, series_from_partials(totals.where(F.col("indicator") == s.indicator.key), s).coalesce(1))
            change.state["loads"][key] = str(batch_id)

    run_to_end(lines.writeStream.foreachBatch(update), checkpoint)


def series_stream_live_from(spark: SparkSession, landing: DataFrame, territory: DataFrame) -> DataFrame:
    """Runs the stream to its end in a new warehouse and returns the stored series."""
    warehouse = Warehouse.fresh(spark)
    stream_series(landing, territory, warehouse, fresh_dir(spark, "ckpt-series"))
    return stack_series({s.name: read_stored_series(warehouse, s) for s in SERIES})
