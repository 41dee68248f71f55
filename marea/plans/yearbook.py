"""The yearly report: indicators and catch side by side, per macro-area and for the nation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marea.functions.numeric import mean_from_parts, present_count, present_sum
from marea.model import INDICATORS, LABOUR, PRODUCTIVITY, VALUE_ADDED
from marea.operators.catch import EUROS, TONNES, latest_revision
from marea.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast
from marea.plans.catch import CATCH_LATEST_REVISION_SQL
from marea.sources.tables import STACKED_FACTS_SQL, TableSet


def area_yearbook(spark: SparkSession, sf_dir: str, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Per year and macro-area, and per year for the nation (no area): the three
    indicators, live weight and value of the catch, each area's share of national
    productivity and the change against the year before.

    Each source is read once and reduced to one row per year and territory before
    it meets the territories. Both levels come from one grouping of those rows."""
    tables = TableSet(spark, sf_dir)
    territory = tables.territory()
    parts = []
    for ind in INDICATORS:
        sums = tables.facts(ind).groupBy("anno", "regione_id").agg(
            present_sum(F.col(ind.key)).alias("total"), present_count(F.col(ind.key)).alias("present"))
        places = territory.select(F.col("id").alias("regione_id"), "area_geografica")
        parts.append(sums.join(bounded_broadcast(places, max_rows), "regione_id").withColumn("measure", F.lit(ind.key)))
    catch = latest_revision(tables.catch_obs()).groupBy(F.col("time_period").alias("anno"), "geo", F.col("unit").alias("measure")).agg(
        present_sum(F.col("obs_value")).alias("total"), present_count(F.col("obs_value")).alias("present"))
    codes = territory.select(F.col("codice").alias("geo"), "area_geografica")
    parts.append(catch.join(bounded_broadcast(codes, max_rows), "geo"))
    stacked = parts[0].select("anno", "area_geografica", "measure", "total", "present")
    for part in parts[1:]:
        stacked = stacked.unionAll(part.select(*stacked.columns))

    def of(measure: str, value: str) -> Column:
        return F.sum(F.when(F.col("measure") == measure, F.col(value)))

    def summed(measure: str) -> Column:  # nothing where no row was joined
        return F.when(of(measure, "present").isNotNull(), F.coalesce(of(measure, "total"), F.lit(0.0)))

    def averaged(measure: str) -> Column:
        return mean_from_parts(of(measure, "total"), of(measure, "present"))

    sets = [[F.col("anno"), F.col("area_geografica")], [F.col("anno")]]
    levels = stacked.groupingSets(sets, "anno", "area_geografica").agg(
        F.grouping("area_geografica").alias("_national"), summed(PRODUCTIVITY.key).alias("produttivita"),
        averaged(VALUE_ADDED.key).alias("importanza_economica"), averaged(LABOUR.key).alias("occupazione"),
        summed(TONNES).alias("tonnes"), summed(EUROS).alias("eur"))
    rows = levels.where((F.col("_national") == 1) | F.col("area_geografica").isNotNull())
    # From here on there is one row per year and area: small windows.
    value = F.col("produttivita")
    national = F.max(F.when(F.col("_national") == 1, value)).over(Window.partitionBy("anno"))
    before = F.max(value).over(Window.partitionBy("area_geografica").orderBy("anno").rangeBetween(-1, -1))
    return rows.select(
        "anno", "area_geografica", "produttivita", "importanza_economica", "occupazione", "tonnes", "eur",
        (100 * value / F.nullif(national, F.lit(0.0))).alias("produttivita_share"),
        (100 * (value - before) / F.nullif(before, F.lit(0.0))).alias("produttivita_change"))


# ---- result SQL (DuckDB), over views named as the given tables ---------
def _sum_sql(measure: str) -> str:
    return f"CASE WHEN count(*) FILTER (WHERE m = '{measure}') > 0 THEN coalesce(sum(v) FILTER (WHERE m = '{measure}'), 0.0) END"


AREA_YEARBOOK_SQL = f"""
WITH joined AS (
  SELECT anno, area_geografica, table_name AS m, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM ({STACKED_FACTS_SQL}) f JOIN territory t ON t.id = f.regione_id
  UNION ALL SELECT time_period, area_geografica, unit, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END
  FROM ({CATCH_LATEST_REVISION_SQL}) c JOIN territory t ON t.codice = c.geo),
levels AS (SELECT *, false AS nation FROM joined WHERE area_geografica IS NOT NULL
           UNION ALL SELECT anno, NULL, m, v, true FROM joined),
book AS (SELECT anno, area_geografica, nation, {_sum_sql(PRODUCTIVITY.table)} AS p,
                avg(v) FILTER (WHERE m = '{VALUE_ADDED.table}') AS i, avg(v) FILTER (WHERE m = '{LABOUR.table}') AS o,
                {_sum_sql(TONNES)} AS tonnes, {_sum_sql(EUROS)} AS eur FROM levels GROUP BY ALL)
SELECT b.anno, b.area_geografica, b.p, b.i, b.o, b.tonnes, b.eur, 100 * b.p / nullif(n.p, 0), 100 * (b.p - y.p) / nullif(y.p, 0)
FROM book b LEFT JOIN book n ON n.anno = b.anno AND n.nation
LEFT JOIN book y ON y.anno = b.anno - 1 AND y.area_geografica IS NOT DISTINCT FROM b.area_geografica"""
