"""Reading the given tables.

A table folder holds one Parquet dataset per table, `<folder>/<name>.parquet`.
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marea.model import INDICATORS, Indicator


class TableSet:
    """The tables of one folder, read by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def territory(self) -> DataFrame:
        return self.table("territory")

    def facts(self, indicator: Indicator) -> DataFrame:
        return self.table(indicator.table).select("id", "anno", "regione_id", indicator.key)

    def feed_lines(self) -> DataFrame:
        return self.table("feed_lines")

    def catch_obs(self) -> DataFrame:
        return self.table("catch_obs")

    def api_calls(self) -> DataFrame:
        return self.table("api_calls")

    def fact_tables(self) -> dict[str, DataFrame]:
        return {i.table: self.facts(i) for i in INDICATORS}


def spread_input(df: DataFrame) -> DataFrame:
    """`df`, spread round-robin over the cluster's cores when it arrives in
    fewer input splits than that (a few large files, one row group each).

    Used before CPU-heavy per-row parsing. An input of many files already has
    many splits and passes through unchanged, without a shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# Rows a task gets on average where it has to hold them all, to sort or group them.
TASK_ROWS = 1 << 18


def spread_by_key(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """`df`, which has so many rows, dealt out by `keys` in parts of about
    TASK_ROWS rows. A table that the session's shuffle partitions already cut
    that small stays as it is, since the next operator deals it out anyway."""
    parts = -(-rows // TASK_ROWS)
    if parts <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(parts, *keys)


def stacked_facts(facts_by_indicator: dict[Indicator, DataFrame]) -> DataFrame:
    """The fact tables as one frame: table_name, id, anno, regione_id, value.

    A union, not a join, so each table is scanned once and no shuffle occurs.
    """
    parts = [
        df.select(
            F.lit(ind.table).alias("table_name"), "id", "anno", "regione_id",
            F.col(ind.key).cast("double").alias("value"),
        )
        for ind, df in facts_by_indicator.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def all_facts(tables: TableSet) -> DataFrame:
    return stacked_facts({i: tables.facts(i) for i in INDICATORS})


# The three fact tables stacked, in DuckDB SQL, for result queries.
STACKED_FACTS_SQL = (
    "SELECT 'labour_facts' AS table_name, id, anno, regione_id, occupazione AS value FROM labour_facts "
    "UNION ALL SELECT 'productivity_facts', id, anno, regione_id, produttivita FROM productivity_facts "
    "UNION ALL SELECT 'value_added_facts', id, anno, regione_id, importanza_economica FROM value_added_facts"
)
