"""Series jobs: build, store and read the five yearly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marea.model import (
    EMPLOYMENT_BY_AREA, EMPLOYMENT_NATIONAL, INDICATORS, PRODUCTIVITY, PRODUCTIVITY_BY_AREA,
    PRODUCTIVITY_NATIONAL, SERIES, VALUE_ADDED_BY_AREA, Series,
)
from marea.operators.series import all_series, area_partials, compute_series, stack_series
from marea.operators.gaps import DEFAULT_BUCKET_ROWS
from marea.plans.facts import filled_facts
from marea.plans.reads import year_range
from marea.sources.tables import TableSet
from marea.sources.warehouse import Warehouse

# Year window of the range reports when none is given.
REPORT_FROM, REPORT_TO = 2005, 2010


def read_stored_series(warehouse: Warehouse, series: Series) -> DataFrame:
    """The series as last stored; no rows before the first refresh."""
    return warehouse.read_table(series.table, series.schema)


def store_series(warehouse: Warehouse, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Replaces all given series tables at once and returns the stored tables."""
    made = [s for s in SERIES if s.name in frames]
    with warehouse.change() as change:
        for s in made:
            change.replace(s.table, frames[s.name])
    return {s.name: read_stored_series(warehouse, s) for s in made}


def build_series(spark: SparkSession, sf_dir: str, series: Series,
                 warehouse: Warehouse | None = None) -> DataFrame:
    """Computes one series over the stored facts, stores it, returns the stored table."""
    tables = TableSet(spark, sf_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    df = compute_series(tables.facts(series.indicator), tables.territory(), series)
    return store_series(warehouse, {series.name: df})[series.name]


def productivity_by_area(spark: SparkSession, sf_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Total productivity per year and macro-area."""
    return build_series(spark, sf_dir, PRODUCTIVITY_BY_AREA, warehouse)


def productivity_national(spark: SparkSession, sf_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Total productivity per year over all territories."""
    return build_series(spark, sf_dir, PRODUCTIVITY_NATIONAL, warehouse)


def value_added_by_area(spark: SparkSession, sf_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Mean share of value added per year and macro-area."""
    return build_series(spark, sf_dir, VALUE_ADDED_BY_AREA, warehouse)


def employment_national(spark: SparkSession, sf_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Mean labour-unit change per year over all territories."""
    return build_series(spark, sf_dir, EMPLOYMENT_NATIONAL, warehouse)


def employment_by_area(spark: SparkSession, sf_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Mean labour-unit change per year and macro-area."""
    return build_series(spark, sf_dir, EMPLOYMENT_BY_AREA, warehouse)


def read_series_range(spark: SparkSession, sf_dir: str, series: Series,
                      da_anno: int | None, a_anno: int | None,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """The series within an optional year range (both bounds non-zero). With a
    `warehouse` its stored table is read as it is, else the series is built first."""
    stored = read_stored_series(warehouse, series) if warehouse else build_series(spark, sf_dir, series)
    return year_range(stored, da_anno, a_anno)


def productivity_by_area_range(spark: SparkSession, sf_dir: str,
                               da_anno: int | None = REPORT_FROM, a_anno: int | None = REPORT_TO) -> DataFrame:
    return read_series_range(spark, sf_dir, PRODUCTIVITY_BY_AREA, da_anno, a_anno)


def productivity_national_range(spark: SparkSession, sf_dir: str,
                                da_anno: int | None = REPORT_FROM, a_anno: int | None = REPORT_TO) -> DataFrame:
    return read_series_range(spark, sf_dir, PRODUCTIVITY_NATIONAL, da_anno, a_anno)


def value_added_by_area_range(spark: SparkSession, sf_dir: str,
                              da_anno: int | None = REPORT_FROM, a_anno: int | None = REPORT_TO) -> DataFrame:
    return read_series_range(spark, sf_dir, VALUE_ADDED_BY_AREA, da_anno, a_anno)


def employment_national_range(spark: SparkSession, sf_dir: str,
                              da_anno: int | None = REPORT_FROM, a_anno: int | None = REPORT_TO) -> DataFrame:
    return read_series_range(spark, sf_dir, EMPLOYMENT_NATIONAL, da_anno, a_anno)


def employment_by_area_range(spark: SparkSession, sf_dir: str,
                             da_anno: int | None = REPORT_FROM, a_anno: int | None = REPORT_TO,
                             include_area: bool = False) -> DataFrame:
    """Year and mean per stored (year, area) row. Like the read service, the
    area column is left out unless `include_area`; equal rows are all kept."""
    rows = read_series_range(spark, sf_dir, EMPLOYMENT_BY_AREA, da_anno, a_anno)
    cols = ["anno", "area_geografica", "occupazione"] if include_area else ["anno", "occupazione"]
    return rows.select(*cols)


def series_refresh(spark: SparkSession, sf_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuilds and stores all five series; returns them stacked."""
    tables = TableSet(spark, sf_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    frames = all_series({i: tables.facts(i) for i in INDICATORS}, tables.territory())
    return stack_series(store_series(warehouse, frames))


def series_from_filled_facts(spark: SparkSession, sf_dir: str,
                             bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The five series over facts whose gaps were filled first."""
    tables = TableSet(spark, sf_dir)
    filled = filled_facts(tables, bucket_rows=bucket_rows)
    frames = all_series(filled, tables.territory())
    return stack_series(frames)


def series_consistency_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per year: the national productivity total, the sum of the macro-area
    totals, and the part (and number of values) held by known territories
    without an area, which the area series leave out. The two totals agree
    when every known territory has an area.

    Both totals come from one set of (year, area) partial sums, so the facts
    are scanned and joined once.
    """
    tables = TableSet(spark, sf_dir)
    partials = area_partials(tables.facts(PRODUCTIVITY), tables.territory(), PRODUCTIVITY.key)
    has_area = F.col("area_geografica").isNotNull()
    per_year = partials.groupBy("anno").agg(
        F.sum("_sum").alias("_national"),
        F.sum(F.when(has_area, F.col("_sum"))).alias("_areas"),
        F.sum(F.when(~has_area, F.col("_sum"))).alias("_unassigned"),
        F.sum(F.when(~has_area, F.col("_n"))).alias("_unassigned_n"),
    )
    def as_total(c: str):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    return per_year.select(
        "anno",
        as_total("_national").alias("national_total"),
        as_total("_areas").alias("area_total"),
        as_total("_unassigned").alias("unassigned_total"),
        F.coalesce(F.col("_unassigned_n"), F.lit(0)).cast("long").alias("unassigned_values"),
    )


# ---- result SQL (DuckDB), over views named as the given tables ---------

def _series_sql(series: Series, source: str | None = None, scale: int = 6) -> str:
    src = source or series.indicator.table
    v = f"f.{series.indicator.key}"
    total = f"CAST(SUM(CAST({v} AS DECIMAL(28,{scale}))) AS DOUBLE)"
    value = f"COALESCE({total}, 0.0)" if series.how == "sum" else f"{total} / NULLIF(COUNT({v}), 0)"
    keys = "f.anno, t.area_geografica" if series.by_area else "f.anno"
    where = "WHERE t.area_geografica IS NOT NULL" if series.by_area else ""
    return (f"SELECT {keys}, {value} AS {series.indicator.key} "
            f"FROM {src} f JOIN territory t ON f.regione_id = t.id {where} GROUP BY {keys}")


def _range_sql(series: Series, columns: str, lo: int = REPORT_FROM, hi: int = REPORT_TO) -> str:
    return f"SELECT {columns} FROM ({_series_sql(series)}) s WHERE anno BETWEEN {lo} AND {hi}"


def _stacked_sql(parts: dict[Series, str]) -> str:
    selects = []
    for s, sql in parts.items():
        area = "area_geografica" if s.by_area else "CAST(NULL AS VARCHAR)"
        selects.append(f"SELECT '{s.name}' AS series, anno, {area} AS area_geografica, "
                       f"{s.indicator.key} AS value FROM ({sql}) x")
    return " UNION ALL ".join(selects)


PRODUCTIVITY_BY_AREA_SQL = _series_sql(PRODUCTIVITY_BY_AREA)
PRODUCTIVITY_NATIONAL_SQL = _series_sql(PRODUCTIVITY_NATIONAL)
VALUE_ADDED_BY_AREA_SQL = _series_sql(VALUE_ADDED_BY_AREA)
EMPLOYMENT_NATIONAL_SQL = _series_sql(EMPLOYMENT_NATIONAL)
EMPLOYMENT_BY_AREA_SQL = _series_sql(EMPLOYMENT_BY_AREA)
PRODUCTIVITY_BY_AREA_RANGE_SQL = _range_sql(PRODUCTIVITY_BY_AREA, "anno, area_geografica, produttivita")
PRODUCTIVITY_NATIONAL_RANGE_SQL = _range_sql(PRODUCTIVITY_NATIONAL, "anno, produttivita")
VALUE_ADDED_BY_AREA_RANGE_SQL = _range_sql(VALUE_ADDED_BY_AREA, "anno, area_geografica, importanza_economica")
EMPLOYMENT_NATIONAL_RANGE_SQL = _range_sql(EMPLOYMENT_NATIONAL, "anno, occupazione")
EMPLOYMENT_BY_AREA_RANGE_SQL = _range_sql(EMPLOYMENT_BY_AREA, "anno, occupazione")
SERIES_REFRESH_SQL = _stacked_sql({s: _series_sql(s) for s in SERIES})


def _filled_table_sql(table: str, measure: str) -> str:
    """A fact table with its measure filled by position in id order."""
    return f"""(
      SELECT id, anno, regione_id,
             CASE WHEN v IS NOT NULL THEN v WHEN pv IS NULL THEN NULL WHEN nv IS NULL THEN pv
                  ELSE (nv - pv) / (np - pp) * (pos - pp) + pv END AS {measure}
      FROM (
        SELECT *, last_value(v IGNORE NULLS) OVER up AS pv,
               max(CASE WHEN v IS NOT NULL THEN pos END) OVER up AS pp,
               last_value(v IGNORE NULLS) OVER down AS nv,
               min(CASE WHEN v IS NOT NULL THEN pos END) OVER down AS np
        FROM (SELECT id, anno, regione_id, {measure} AS v, row_number() OVER (ORDER BY id) AS pos FROM {table})
        WINDOW up AS (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               down AS (ORDER BY pos DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      ))"""


SERIES_FROM_FILLED_FACTS_SQL = _stacked_sql({
    s: _series_sql(s, _filled_table_sql(s.indicator.table, s.indicator.key), scale=12) for s in SERIES
})


def _consistency_sql(scale: int = 6) -> str:
    v = f"CAST(f.{PRODUCTIVITY.key} AS DECIMAL(28,{scale}))"

    def total(cond: str) -> str:
        return f"COALESCE(CAST(SUM({v}) {cond} AS DOUBLE), 0.0)"

    return (f"SELECT f.anno, {total('')} AS national_total, "
            f"{total('FILTER (WHERE t.area_geografica IS NOT NULL)')} AS area_total, "
            f"{total('FILTER (WHERE t.area_geografica IS NULL)')} AS unassigned_total, "
            f"COUNT(f.{PRODUCTIVITY.key}) FILTER (WHERE t.area_geografica IS NULL) AS unassigned_values "
            f"FROM {PRODUCTIVITY.table} f JOIN territory t ON f.regione_id = t.id GROUP BY f.anno")


SERIES_CONSISTENCY_CHECK_SQL = _consistency_sql()
