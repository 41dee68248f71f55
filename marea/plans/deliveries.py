"""Deliveries loaded one after another, and reads of what the warehouse then stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marea.model import INDICATORS, SERIES
from marea.operators.series import all_series
from marea.plans.feeds import END_TO_END_REFRESH_SQL, FEED_LOAD_SQL, load_feeds, warehouse_with_stored_facts
from marea.plans.reads import year_range
from marea.plans.series import REPORT_FROM, REPORT_TO, read_stored_series, store_series
from marea.session import pin
from marea.sources.tables import STACKED_FACTS_SQL, TableSet
from marea.sources.warehouse import Warehouse


def read_warehouse(warehouse: Warehouse, da_anno: int | None = None, a_anno: int | None = None) -> DataFrame:
    """Every stored fact and series row within an optional year range:
    table_name, id, anno, regione_id, area_geografica, value. Scans only."""
    nothing = F.lit(None)
    parts = [
        year_range(warehouse.read_facts(ind), da_anno, a_anno).select(
            F.lit(ind.table).alias("table_name"), "id", "anno", "regione_id",
            nothing.cast("string").alias("area_geografica"), F.col(ind.key).alias("value"))
        for ind in INDICATORS
    ] + [
        year_range(read_stored_series(warehouse, s), da_anno, a_anno).select(
            F.lit(s.name).alias("table_name"), nothing.cast("long").alias("id"), "anno",
            nothing.cast("long").alias("regione_id"),
            (F.col("area_geografica") if s.by_area else nothing.cast("string")).alias("area_geografica"),
            F.col(s.indicator.key).alias("value"))
        for s in SERIES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_by_month(warehouse: Warehouse, lines: DataFrame, territory: DataFrame) -> None:
    """Loads feed lines as one delivery per month of arrival, earliest first. They
    are written once by month, so that each load reads its own lines only."""
    by_month = lines.withColumn("_month", F.date_format("received_at", "yyyy-MM"))
    monthly = pin(by_month.hint("rebalance", "_month"), "monthly", partition_by=("_month",))
    for row in monthly.select("_month").distinct().orderBy("_month").collect():
        load_feeds(warehouse, monthly.where(F.col("_month") == row["_month"]).select(*lines.columns), territory)


def warehouse_after_deliveries(spark: SparkSession, sf_dir: str, da_anno: int | None = REPORT_FROM,
                               a_anno: int | None = REPORT_TO, warehouse: Warehouse | None = None) -> DataFrame:
    """Loads the feed lines month by month of arrival after the stored facts,
    refreshes the series, and reads everything back."""
    tables = TableSet(spark, sf_dir)
    warehouse = warehouse_with_stored_facts(spark, tables, warehouse)
    load_by_month(warehouse, tables.feed_lines(), tables.territory())
    store_series(warehouse, all_series({i: warehouse.read_facts(i) for i in INDICATORS}, tables.territory()))
    return read_warehouse(warehouse, da_anno, a_anno)


# ---- result SQL (DuckDB), over views named as the given tables ---------
_TABLE_OF = " ".join(f"WHEN '{i.key}' THEN '{i.table}'" for i in INDICATORS)
WAREHOUSE_AFTER_DELIVERIES_SQL = f"""
SELECT * FROM (
  SELECT table_name, id, anno, regione_id, CAST(NULL AS VARCHAR) AS area_geografica, value FROM ({STACKED_FACTS_SQL}) s
  UNION ALL
  SELECT CASE indicator {_TABLE_OF} END, id, anno, regione_id, NULL, valore FROM ({FEED_LOAD_SQL}) l
  UNION ALL
  SELECT series, NULL, anno, NULL, area_geografica, value FROM ({END_TO_END_REFRESH_SQL}) r
) WHERE anno BETWEEN {REPORT_FROM} AND {REPORT_TO}
"""
