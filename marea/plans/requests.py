"""The read-request log: validation, batch answers and JSON exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marea.functions.numeric import nan_to_null
from marea.functions.records import json_record
from marea.model import (
    DEFAULT_RAW_TABLE, DIMENSION_API_NAME, FULL_TABLE_PATHS, INDICATORS,
    KNOWN_PATHS, PRODUCTIVITY, PRODUCTIVITY_BY_AREA, RAW_TABLE_PATH, SERIES_PATHS,
)
from marea.operators.joins import bounded_broadcast
from marea.operators.series import all_series
from marea.plans.reads import KNOWN_RAW_TABLES, year_range
from marea.sources.tables import TableSet
from marea.operators.series import compute_series
from marea.session import fresh_dir

# Sums of returned values keep 12 decimals: series means carry many.
_SUM_TYPE = "double"


def request_status(path: Column, tabella: Column, da_anno: Column, a_anno: Column) -> Column:
    """How the read service treats a request's parameters (first rule that holds)."""
    table = F.coalesce(tabella, F.lit(DEFAULT_RAW_TABLE))
    no_range = da_anno.isNull() | a_anno.isNull() | (da_anno == 0) | (a_anno == 0)
    return (
        F.when(~path.isin(*KNOWN_PATHS), "unknown_path")
        .when((path == RAW_TABLE_PATH) & ~table.isin(*KNOWN_RAW_TABLES), "bad_table")
        .when(no_range, "no_range")
        .when((path == RAW_TABLE_PATH) & (table == DIMENSION_API_NAME), "no_year_on_dimension")
        .when(da_anno > a_anno, "empty_range")
        .otherwise("range")
    )


def classify_requests(calls: DataFrame) -> DataFrame:
    status = request_status(F.col("path"), F.col("tabella"), F.col("da_anno"), F.col("a_anno"))
    ranged = status.isin("range", "empty_range")
    return calls.select(
        "call_id", "path", status.alias("status"),
        F.when(ranged, F.col("da_anno")).alias("lo"),
        F.when(ranged, F.col("a_anno")).alias("hi"),
        "tabella",
    )


def api_call_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Status per logged request: unknown_path, bad_table, no_range,
    no_year_on_dimension, empty_range or range."""
    return classify_requests(TableSet(spark, sf_dir).api_calls()).drop("tabella")


def _yearly(df: DataFrame, target: str, value: str) -> DataFrame:
    return df.groupBy("anno").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(nan_to_null(F.col(value)).cast(_SUM_TYPE)).alias("vsum"),
    ).select(F.lit(target).alias("target"), "anno", "rows", "vsum")


def answer_summaries(tables: TableSet) -> DataFrame:
    """Rows and measure sums per answerable target and year: a small table
    (targets × years) from which every request is answered."""
    parts = []
    for ind in INDICATORS:
        parts.append(_yearly(tables.facts(ind), f"table:{ind.api_name}", ind.key))
    frames = all_series({i: tables.facts(i) for i in INDICATORS}, tables.territory())
    for path, series in SERIES_PATHS.items():
        parts.append(_yearly(frames[series.name], f"series:{series.name}", series.indicator.key))
    territory_rows = tables.territory().agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(f"table:{DIMENSION_API_NAME}").alias("target"), F.lit(None).cast("int").alias("anno"),
        "rows", F.lit(None).cast(_SUM_TYPE).alias("vsum"),
    )
    out = territory_rows
    for part in parts:
        out = out.unionByName(part)
    return out.groupBy("target").agg(
        F.collect_list(F.struct("anno", "rows", "vsum")).alias("years")
    )


def _target(path: Column, tabella: Column) -> Column:
    table = F.coalesce(tabella, F.lit(DEFAULT_RAW_TABLE))
    out = F.when(path == RAW_TABLE_PATH, F.concat(F.lit("table:"), table))
    for p, ind in FULL_TABLE_PATHS.items():
        out = out.when(path == p, F.lit(f"table:{ind.api_name}"))
    for p, series in SERIES_PATHS.items():
        out = out.when(path == p, F.lit(f"series:{series.name}"))
    return out


def api_call_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and measure total each servable request returns, for the whole log.

    Requests are answered from per-year summaries of each target (a table
    with one row per target, its years in an array), broadcast to the log, so
    the log itself is never shuffled.
    """
    tables = TableSet(spark, sf_dir)
    calls = classify_requests(tables.api_calls()).where(
        F.col("status").isin("no_range", "empty_range", "range")
    )
    summaries = answer_summaries(tables)
    joined = calls.withColumn("target", _target(F.col("path"), F.col("tabella"))).join(
        F.broadcast(summaries), "target", "left"
    )
    ranged = F.col("status").isin("range", "empty_range") & ~F.col("path").isin(*FULL_TABLE_PATHS)
    picked = F.filter(
        F.coalesce(F.col("years"), F.array().cast("array<struct<anno:int,rows:bigint,vsum:double>>")),
        lambda y: ~ranged | y["anno"].between(F.col("lo"), F.col("hi")),
    )
    zero = F.struct(F.lit(0).cast("long").alias("rows"), F.lit(None).cast(_SUM_TYPE).alias("vsum"))
    total = F.aggregate(
        picked, zero,
        lambda acc, y: F.struct(
            (acc["rows"] + y["rows"]).alias("rows"),
            F.when(y["vsum"].isNull(), acc["vsum"])
            .otherwise(F.coalesce(acc["vsum"], F.lit(0).cast(_SUM_TYPE)) + y["vsum"]).cast(_SUM_TYPE).alias("vsum"),
        ),
    )
    is_dimension = F.col("target") == F.lit(f"table:{DIMENSION_API_NAME}")
    return joined.select(
        "call_id", "path",
        total["rows"].alias("row_count"),
        F.when(is_dimension, F.lit(None).cast("double"))
        .otherwise(F.coalesce(total["vsum"].cast("double"), F.lit(0.0))).alias("value_sum"),
    )


def records_json_export(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Productivity facts as JSON lines, one object per row with nulls kept.

    Writes the lines to `out_dir` (a fresh folder by default) and returns
    id and json read back from there.
    """
    facts = TableSet(spark, sf_dir).facts(PRODUCTIVITY)
    out = facts.select("id", json_record(facts, ["id", "anno", "regione_id", "produttivita"]).alias("json"))
    out_dir = out_dir or fresh_dir(spark, "json-records")
    out.select("json").write.mode("overwrite").text(out_dir)
    lines = spark.read.text(out_dir).select(F.col("value").alias("json"))
    return lines.select(F.get_json_object("json", "$.id").cast("long").alias("id"), "json")


def series_json_export(spark: SparkSession, sf_dir: str, da_anno: int | None = None,
                       a_anno: int | None = None, out_dir: str | None = None) -> DataFrame:
    """The productivity-by-area series within a year range as JSON records."""
    tables = TableSet(spark, sf_dir)
    series = year_range(
        compute_series(tables.facts(PRODUCTIVITY), tables.territory(), PRODUCTIVITY_BY_AREA),
        da_anno, a_anno,
    )
    out = series.select("anno", "area_geografica",
                        json_record(series, list(PRODUCTIVITY_BY_AREA.columns)).alias("json"))
    out_dir = out_dir or fresh_dir(spark, "json-series")
    out.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


# ---- result SQL (DuckDB), over views named as the given tables ---------
_STATUS = """
CASE WHEN path NOT IN ('/produttivita', '/occupazione', '/economia', '/prod_aree', '/prod_totale',
                       '/media_valore_aggiunto', '/media_variazione_occupazione_nazionale',
                       '/media_variazione_occupazione_aree', '/dati_brutti') THEN 'unknown_path'
     WHEN path = '/dati_brutti' AND coalesce(tabella, 'economia') NOT IN ('economia', 'produttivita', 'occupazione', 'regioni')
          THEN 'bad_table'
     WHEN da_anno IS NULL OR a_anno IS NULL OR da_anno = 0 OR a_anno = 0 THEN 'no_range'
     WHEN path = '/dati_brutti' AND coalesce(tabella, 'economia') = 'regioni' THEN 'no_year_on_dimension'
     WHEN da_anno > a_anno THEN 'empty_range'
     ELSE 'range' END"""

API_CALL_VALIDATION_SQL = f"""
SELECT call_id, path, status,
       CASE WHEN status IN ('range', 'empty_range') THEN da_anno END AS lo,
       CASE WHEN status IN ('range', 'empty_range') THEN a_anno END AS hi
FROM (SELECT *, {_STATUS} AS status FROM api_calls)"""


def _row_counts_sql() -> str:
    from marea.plans.series import _series_sql
    data = [
        f"SELECT 'table:{ind.api_name}' AS target, anno, {ind.key} AS v FROM {ind.table}" for ind in INDICATORS
    ] + [
        f"SELECT 'series:{s.name}', anno, {s.indicator.key} FROM ({_series_sql(s)}) x"
        for s in SERIES_PATHS.values()
    ]
    target = ("CASE path " + " ".join(f"WHEN '{p}' THEN 'table:{i.api_name}'" for p, i in FULL_TABLE_PATHS.items())
              + " " + " ".join(f"WHEN '{p}' THEN 'series:{s.name}'" for p, s in SERIES_PATHS.items())
              + f" WHEN '{RAW_TABLE_PATH}' THEN 'table:' || coalesce(tabella, '{DEFAULT_RAW_TABLE}') END")
    full_paths = ", ".join(f"'{p}'" for p in FULL_TABLE_PATHS)
    return f"""
WITH calls AS (
  SELECT call_id, path, da_anno, a_anno, {target} AS target, status
  FROM (SELECT *, {_STATUS} AS status FROM api_calls)
  WHERE status IN ('no_range', 'empty_range', 'range')
), data AS ({' UNION ALL '.join(data)})
SELECT c.call_id, c.path,
       CASE WHEN c.target = 'table:regioni' THEN (SELECT count(*) FROM territory) ELSE count(d.target) END AS row_count,
       CASE WHEN c.target = 'table:regioni' THEN NULL
            ELSE coalesce(CAST(sum(CAST(d.v AS DECIMAL(38,12))) AS DOUBLE), 0.0) END AS value_sum
FROM calls c LEFT JOIN data d
  ON d.target = c.target
 AND (c.status = 'no_range' OR c.path IN ({full_paths}) OR d.anno BETWEEN c.da_anno AND c.a_anno)
GROUP BY c.call_id, c.path, c.target"""


API_CALL_ROW_COUNTS_SQL = _row_counts_sql()
