"""Read queries of the read service, as lazy DataFrames.

Each returns a scan, a filter and a projection; Catalyst pushes the year
filter into the Parquet scan (and prunes `anno` partitions of warehouse
tables). The caller chooses the action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marea.model import (
    BY_API_NAME, DEFAULT_RAW_TABLE, DIMENSION_API_NAME, LABOUR, PRODUCTIVITY,
    VALUE_ADDED, Indicator,
)
from marea.sources.tables import TableSet

KNOWN_RAW_TABLES = (*BY_API_NAME, DIMENSION_API_NAME)


def range_applies(da_anno: int | None, a_anno: int | None) -> bool:
    """A year range applies only when both bounds are given and non-zero."""
    return bool(da_anno) and bool(a_anno)


def year_range(df: DataFrame, da_anno: int | None, a_anno: int | None,
               column: str = "anno") -> DataFrame:
    """Rows with da_anno ≤ year ≤ a_anno; every row when the range does not
    apply. Reversed bounds keep nothing."""
    if range_applies(da_anno, a_anno):
        return df.where(F.col(column).between(int(da_anno), int(a_anno)))
    return df


def read_facts(spark: SparkSession, sf_dir: str, indicator: Indicator) -> DataFrame:
    return TableSet(spark, sf_dir).facts(indicator)


def read_productivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stored productivity fact row."""
    return read_facts(spark, sf_dir, PRODUCTIVITY)


def read_employment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stored labour-change fact row."""
    return read_facts(spark, sf_dir, LABOUR)


def read_economy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stored value-added fact row."""
    return read_facts(spark, sf_dir, VALUE_ADDED)


def check_raw_table(tabella: str | None, da_anno: int | None = None, a_anno: int | None = None) -> str:
    """Validates a table name for the raw-table read before anything is read."""
    name = DEFAULT_RAW_TABLE if tabella is None else tabella
    if name not in KNOWN_RAW_TABLES:
        raise ValueError(f"unknown table {name!r}; known tables: {', '.join(KNOWN_RAW_TABLES)}")
    if name == DIMENSION_API_NAME and range_applies(da_anno, a_anno):
        raise ValueError(f"table {name!r} has no year column, so it takes no year range")
    return name


def read_raw_table(tables: TableSet, tabella: str | None = DEFAULT_RAW_TABLE,
                   da_anno: int | None = None, a_anno: int | None = None) -> DataFrame:
    """Every column of a known table within an optional year range. Fact
    tables come as id, anno, regione_id, value."""
    name = check_raw_table(tabella, da_anno, a_anno)
    if name == DIMENSION_API_NAME:
        return tables.territory().select("id", "nome", "area_geografica", "codice")
    ind = BY_API_NAME[name]
    facts = tables.facts(ind).select("id", "anno", "regione_id", F.col(ind.key).alias("value"))
    return year_range(facts, da_anno, a_anno)


def table_year_range(spark: SparkSession, sf_dir: str, tabella: str | None = "produttivita",
                     da_anno: int | None = 2005, a_anno: int | None = 2010) -> DataFrame:
    """The raw-table read for one table and year window (default: productivity
    facts, 2005 to 2010). Unknown names raise before any read."""
    name = check_raw_table(tabella, da_anno, a_anno)
    return read_raw_table(TableSet(spark, sf_dir), name, da_anno, a_anno)


# ---- result SQL (DuckDB), over views named as the given tables ---------
READ_PRODUCTIVITY_SQL = "SELECT id, anno, regione_id, produttivita FROM productivity_facts"
READ_EMPLOYMENT_SQL = "SELECT id, anno, regione_id, occupazione FROM labour_facts"
READ_ECONOMY_SQL = "SELECT id, anno, regione_id, importanza_economica FROM value_added_facts"
TABLE_YEAR_RANGE_SQL = (
    "SELECT id, anno, regione_id, produttivita AS value FROM productivity_facts "
    "WHERE anno BETWEEN 2005 AND 2010"
)
