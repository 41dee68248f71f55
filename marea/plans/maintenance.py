"""Upkeep of stored tables: many loads leave many small files, which slow every read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marea.functions.numeric import present_count, total
from marea.model import INDICATORS
from marea.operators.ordering import global_index
from marea.plans.deliveries import load_by_month
from marea.plans.feeds import FEED_LOAD_SQL, warehouse_with_stored_facts
from marea.sources.tables import STACKED_FACTS_SQL, TableSet
from marea.sources.warehouse import Warehouse

# Rows a data file of the compaction report may hold when no number is given.
REPORT_FILE_ROWS = 10_000


def compact_facts(warehouse: Warehouse, max_rows: int) -> int:
    """Brings each year of each fact table into the fewest files of at most
    `max_rows` rows. Returns the number of years written again; the others already
    are so. Replaced files that no read uses are deleted.

    A read that starts meanwhile sees the old files or the new ones. One that may
    outlast the merge runs inside `Warehouse.reading`."""
    warehouse.use_unfilled()
    rewritten = 0
    with warehouse.change() as change:
        for ind in INDICATORS:
            facts = warehouse.read_facts(ind, with_load=True)
            files = warehouse.year_files(ind)
            sizes = dict(facts.groupBy("anno").count().collect())  # a row per year
            attached = {r["anno"] for r in warehouse.attached_facts(ind).select("anno").distinct().collect()}
            years = [y for y, rows in sizes.items() if y in attached or files.get(y) != -(-rows // max_rows)]
            if not years:
                continue
            rewritten += len(years)
            numbered = global_index(facts.where(F.col("anno").isin(years)), ["anno", "id"])
            firsts = numbered.groupBy("anno").agg(F.min("_g").alias("_first"))
            block = F.floor((F.col("_g") - F.col("_first")) / max_rows)
            # All blocks of a year but its last are full, and a block stays in one
            # task, so writing up to `max_rows` per file leaves no needless file.
            placed = numbered.join(F.broadcast(firsts), "anno").withColumn("_block", block).repartition("anno", "_block")
            change.replace_years(ind, placed, years, max_rows=max_rows)
    warehouse.remove_unused()
    return rewritten


def stored_years(warehouse: Warehouse) -> DataFrame:
    """Per fact table and year: rows, measures present, their total, and data files."""
    parts = []
    for ind in INDICATORS:
        facts = warehouse.read_facts(ind).withColumn("_file", F.input_file_name())
        parts.append(facts.groupBy("anno").agg(
            F.count("*").alias("rows"), present_count(F.col(ind.key)).alias("measured"), total(F.col(ind.key)).alias("total"),
            F.countDistinct("_file").alias("files")).select(F.lit(ind.table).alias("table_name"), "*"))
    return parts[0].unionAll(parts[1]).unionAll(parts[2])


def warehouse_compact(spark: SparkSession, sf_dir: str, max_rows: int = REPORT_FILE_ROWS, warehouse: Warehouse | None = None) -> DataFrame:
    """Loads the feed lines month by month, merges the files that this leaves, and
    reports what is stored."""
    tables = TableSet(spark, sf_dir)
    warehouse = warehouse_with_stored_facts(spark, tables, warehouse)
    load_by_month(warehouse, tables.feed_lines(), tables.territory())
    compact_facts(warehouse, max_rows)
    return stored_years(warehouse)


# ---- result SQL (DuckDB), over views named as the given tables ---------
_TABLE_OF = "CASE indicator " + " ".join(f"WHEN '{i.key}' THEN '{i.table}'" for i in INDICATORS) + " END"
WAREHOUSE_COMPACT_SQL = f"""
SELECT table_name, anno, count(*) AS rows, count(*) FILTER (WHERE NOT isnan(value)) AS measured,
       coalesce(sum(value) FILTER (WHERE NOT isnan(value)), 0.0) AS total, CAST(ceil(count(*) / {REPORT_FILE_ROWS}) AS BIGINT) AS files
FROM (SELECT table_name, anno, value FROM ({STACKED_FACTS_SQL}) UNION ALL
      SELECT {_TABLE_OF}, anno, valore FROM ({FEED_LOAD_SQL})) GROUP BY ALL"""
