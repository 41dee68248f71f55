"""Jobs over the stored fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marea.functions.numeric import mean
from marea.model import BY_TABLE, INDICATORS, PRODUCTIVITY, Indicator
from marea.operators.gaps import DEFAULT_BUCKET_ROWS, gap_runs, interpolate
from marea.operators.joins import join_territory, orphans
from marea.operators.stats import (
    bernoulli_keep, exact_median, line_fit, semi_join_known, two_way_effects,
)
from marea.operators.series import compute_series
from marea.model import PRODUCTIVITY_BY_AREA
from marea.sources.tables import STACKED_FACTS_SQL, TableSet, all_facts, spread_by_key, stacked_facts
from marea.sources.warehouse import Warehouse

FACT_KEYS = ["table_name", "id", "anno", "regione_id", "value"]


def fact_region_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every fact row of a known territory with its name and macro-area."""
    tables = TableSet(spark, sf_dir)
    joined = join_territory(all_facts(tables), tables.territory())
    return joined.select("table_name", "id", "anno", "regione_id", "nome", "area_geografica", "value")


def fact_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact rows whose territory id matches no territory."""
    tables = TableSet(spark, sf_dir)
    return orphans(all_facts(tables), tables.territory()).select(*FACT_KEYS)


def fact_reload_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(year, territory) pairs stored more than once per table."""
    facts = all_facts(TableSet(spark, sf_dir))
    return spread_by_key(facts, facts.count(), "anno", "regione_id").groupBy("table_name", "anno", "regione_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.countDistinct("value").alias("distinct_values"),
        F.max(F.col("value").isNull()).alias("has_null"),
    ).where(F.col("rows") >= 2)


def fill_by_position(facts: DataFrame, measure: str, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Fills a fact table's measure by row position in id order over the whole table."""
    return interpolate(facts, measure, ["id"], bucket_rows=bucket_rows)


def filled_facts(tables: TableSet, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> dict[Indicator, DataFrame]:
    return {i: fill_by_position(tables.facts(i), i.key, bucket_rows) for i in INDICATORS}


def facts_gap_fill(spark: SparkSession, sf_dir: str, warehouse: Warehouse | None = None,
                   bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Fills each fact table in id order and writes it back in place.

    The stored tables are taken into a warehouse (a fresh one unless given),
    all are replaced by their filled rows in one change, and the replaced
    tables are returned stacked.
    """
    tables = TableSet(spark, sf_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    warehouse.create_tables()
    for ind in INDICATORS:
        if not warehouse.has_facts(ind):
            warehouse.attach_facts(ind, tables.path(ind.table))
    with warehouse.change() as change:
        for ind in INDICATORS:
            current = warehouse.read_facts(ind, with_load=True)
            change.replace_facts(ind, fill_by_position(current, ind.key, bucket_rows))
    return stacked_facts({ind: warehouse.read_facts(ind) for ind in INDICATORS})


def fill_within_region(spark: SparkSession, sf_dir: str,
                       bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Fills each territory's own sequence (ordered by year, then id)."""
    facts = all_facts(TableSet(spark, sf_dir))
    return interpolate(facts, "value", ["anno", "id"], ["table_name", "regione_id"],
                       bucket_rows=bucket_rows).select(*FACT_KEYS)


def gap_runs_report(spark: SparkSession, sf_dir: str,
                    bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Each maximal run of missing measures in id order, per table."""
    facts = all_facts(TableSet(spark, sf_dir))
    return gap_runs(facts, "value", ["id"], "id", ["table_name"], bucket_rows).select(
        "table_name", "first_id", "last_id", "length", "before_value", "after_value"
    )


def fact_table_replace_from_self(spark: SparkSession, sf_dir: str, table: str = PRODUCTIVITY.table,
                                 from_year: int = 2010, warehouse: Warehouse | None = None) -> DataFrame:
    """Replaces a stored fact table by its own rows from `from_year` on."""
    ind = BY_TABLE[table]
    warehouse = warehouse or Warehouse.fresh(spark)
    warehouse.create_tables()
    if not warehouse.has_facts(ind):
        warehouse.attach_facts(ind, TableSet(spark, sf_dir).path(ind.table))
    kept = warehouse.read_facts(ind, with_load=True).where(F.col("anno") >= from_year)
    warehouse.replace_facts(ind, kept)
    return warehouse.read_facts(ind)


def indicator_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per (year, known territory) with each indicator's mean and row count.

    The three tables are stacked and aggregated in one shuffle with
    conditional aggregates instead of joined pairwise.
    """
    tables = TableSet(spark, sf_dir)
    facts = all_facts(tables)
    aggs = []
    for name, ind in (("labour", INDICATORS[0]), ("productivity", INDICATORS[1]), ("value_added", INDICATORS[2])):
        mine = F.col("table_name") == ind.table
        v = F.when(mine, F.col("value"))
        aggs += [mean(v).alias(name), F.count(F.when(mine, F.lit(1))).alias(f"{name}_rows")]
    panel = facts.groupBy("anno", "regione_id").agg(*aggs)
    return join_territory(panel, tables.territory()).select(
        "anno", "regione_id", "nome", "area_geografica",
        "labour", "labour_rows", "productivity", "productivity_rows", "value_added", "value_added_rows",
    )


def territory_year_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per territory and table: years with values, all-missing years, first
    and last year with a value, and row count."""
    tables = TableSet(spark, sf_dir)
    facts = all_facts(tables)
    per_year = facts.groupBy("table_name", "regione_id", "anno").agg(
        (F.count("value") > 0).alias("present"), F.count(F.lit(1)).alias("rows")
    )
    stats = per_year.groupBy("table_name", "regione_id").agg(
        F.count(F.when(F.col("present"), F.lit(1))).alias("years_present"),
        F.count(F.when(~F.col("present"), F.lit(1))).alias("years_null"),
        F.min(F.when(F.col("present"), F.col("anno"))).alias("first_year"),
        F.max(F.when(F.col("present"), F.col("anno"))).alias("last_year"),
        F.sum("rows").alias("rows"),
    )
    every = tables.territory().select(
        F.col("id").alias("regione_id"),
        F.explode(F.array(*[F.lit(i.table) for i in INDICATORS])).alias("table_name"),
    )
    out = every.join(stats, ["regione_id", "table_name"], "left")
    return out.select(
        "regione_id", "table_name",
        F.coalesce("years_present", F.lit(0)).cast("long").alias("years_present"),
        F.coalesce("years_null", F.lit(0)).cast("long").alias("years_null"),
        "first_year", "last_year",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )


def measure_outliers(spark: SparkSession, sf_dir: str, threshold: float = 3.5,
                     min_values: int = 5) -> DataFrame:
    """Stored measures far from their territory's median by a robust z-score."""
    facts = all_facts(TableSet(spark, sf_dir)).where(F.col("value").isNotNull())
    group = ["table_name", "regione_id"]
    med = exact_median(facts, group, "value", "id").where(F.col("n") >= min_values).drop("n")
    dev = facts.join(med, group).withColumn("_dev", F.abs(F.col("value") - F.col("median")))
    mad = exact_median(dev, group, "_dev", "id", out_col="mad").drop("n")
    scored = dev.join(mad, group).where(F.col("mad") > 0).withColumn(
        "score", F.col("_dev") / (F.lit(1.4826) * F.col("mad"))
    )
    return scored.where(F.col("score") > threshold).select(
        "table_name", "id", "anno", "regione_id", "value", "median", "mad", "score"
    )


def fact_stratified_sample(spark: SparkSession, sf_dir: str, fraction: float = 0.01,
                           seed: int = 42) -> DataFrame:
    """About `fraction` of each macro-area's productivity rows, every row
    equally likely; the same seed draws the same rows."""
    tables = TableSet(spark, sf_dir)
    joined = join_territory(tables.facts(PRODUCTIVITY), tables.territory())
    joined = joined.where(F.col("area_geografica").isNotNull())
    return joined.where(bernoulli_keep(F.col("id"), fraction, seed)).select(
        "id", "anno", "regione_id", "area_geografica", "produttivita"
    )


def productivity_quantiles_by_area_approx(spark: SparkSession, sf_dir: str,
                                          accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of productivity per year and macro-area."""
    tables = TableSet(spark, sf_dir)
    joined = join_territory(tables.facts(PRODUCTIVITY), tables.territory()).where(
        F.col("area_geografica").isNotNull() & F.col("produttivita").isNotNull()
    )
    q = F.percentile_approx("produttivita", [0.25, 0.5, 0.75], accuracy)
    return joined.groupBy("anno", "area_geografica").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("anno", "area_geografica", "n",
             F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q2"), F.col("_q")[2].alias("q3"))


def productivity_trend_forecast(spark: SparkSession, sf_dir: str, target_year: int = 2024) -> DataFrame:
    """Straight-line fit of each area's yearly productivity total, with a forecast."""
    tables = TableSet(spark, sf_dir)
    totals = compute_series(tables.facts(PRODUCTIVITY), tables.territory(), PRODUCTIVITY_BY_AREA)
    fit = line_fit(totals, ["area_geografica"], "anno", "produttivita").where(F.col("n") >= 2)
    return fit.select(
        "area_geografica", F.col("n").alias("years"), "slope", "intercept",
        (F.col("intercept") + F.col("slope") * F.lit(float(target_year))).alias(f"forecast_{target_year}"),
        "r2",
    )


def two_way_fill_iterative(spark: SparkSession, sf_dir: str, tolerance: float = 1e-9) -> DataFrame:
    """Fills missing productivity with territory effect + year effect."""
    tables = TableSet(spark, sf_dir)
    facts = semi_join_known(tables.facts(PRODUCTIVITY), "regione_id", tables.territory(), "id")
    t, y = two_way_effects(facts, "regione_id", "anno", "produttivita", tolerance)
    missing = facts.where(F.col("produttivita").isNull())
    return missing.join(t, "regione_id").join(F.broadcast(y), "anno").select(
        "id", "anno", "regione_id", (F.col("t") + F.col("y")).alias("fitted")
    )


def territory_profile_clusters(spark: SparkSession, sf_dir: str, k: int = 7, seed: int = 42) -> DataFrame:
    """Groups territories by their indicator profile with k-means.

    A territory's profile is the mean of each indicator over its years and
    the slope of each over time, standardised over all territories; a
    missing feature takes the average (0 after standardising).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    tables = TableSet(spark, sf_dir)
    facts = all_facts(tables)
    aggs = []
    names = []
    for short, ind in (("labour", INDICATORS[0]), ("productivity", INDICATORS[1]), ("value_added", INDICATORS[2])):
        mine = F.col("table_name") == ind.table
        v = F.when(mine, F.col("value"))
        aggs += [F.avg(v).alias(f"{short}_mean"),
                 F.regr_slope(v, F.when(mine & F.col("value").isNotNull(), F.col("anno").cast("double"))).alias(f"{short}_trend")]
        names += [f"{short}_mean", f"{short}_trend"]
    profiles = facts.groupBy("regione_id").agg(*aggs)
    # Twelve numbers: the mean and spread of each feature over all territories.
    moments = profiles.agg(*[F.avg(c).alias(f"m_{c}") for c in names],
                           *[F.stddev_pop(c).alias(f"s_{c}") for c in names]).first()
    std = profiles
    for c in names:
        mean, spread = moments[f"m_{c}"], moments[f"s_{c}"]
        z = (F.col(c) - F.lit(mean)) / F.lit(spread) if spread else F.lit(0.0)
        std = std.withColumn(f"z_{c}", F.coalesce(z, F.lit(0.0)))
    features = VectorAssembler(inputCols=[f"z_{c}" for c in names], outputCol="features").transform(std)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    clustered = model.transform(features)
    known = join_territory(clustered, tables.territory())
    return known.select(
        "regione_id", "nome", "area_geografica", F.col("cluster").cast("int").alias("cluster"),
        "labour_mean", "productivity_mean", "value_added_mean",
        "labour_trend", "productivity_trend", "value_added_trend",
    )


# ---- result SQL (DuckDB), over views named as the given tables ---------
_FACTS = STACKED_FACTS_SQL

FACT_REGION_JOIN_SQL = f"""
SELECT f.table_name, f.id, f.anno, f.regione_id, t.nome, t.area_geografica, f.value
FROM ({_FACTS}) f JOIN territory t ON f.regione_id = t.id"""

FACT_ORPHANS_SQL = f"""
SELECT table_name, id, anno, regione_id, value FROM ({_FACTS}) f
WHERE NOT EXISTS (SELECT 1 FROM territory t WHERE t.id = f.regione_id)"""

FACT_RELOAD_DUPLICATES_SQL = f"""
SELECT table_name, anno, regione_id, count(*) AS rows, min(id) AS first_id, max(id) AS last_id,
       count(DISTINCT value) AS distinct_values, bool_or(value IS NULL) AS has_null
FROM ({_FACTS}) f GROUP BY table_name, anno, regione_id HAVING count(*) >= 2"""


def _anchored_sql(partition: str, order: str) -> str:
    return f"""
SELECT *, last_value(value IGNORE NULLS) OVER up AS pv,
       max(CASE WHEN value IS NOT NULL THEN pos END) OVER up AS pp,
       last_value(value IGNORE NULLS) OVER down AS nv,
       min(CASE WHEN value IS NOT NULL THEN pos END) OVER down AS np
FROM (SELECT *, row_number() OVER (PARTITION BY {partition} ORDER BY {order}) AS pos FROM ({_FACTS}))
WINDOW up AS (PARTITION BY {partition} ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       down AS (PARTITION BY {partition} ORDER BY pos DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


_FILLED = ("CASE WHEN value IS NOT NULL THEN value WHEN pv IS NULL THEN NULL WHEN nv IS NULL THEN pv "
           "ELSE (nv - pv) / (np - pp) * (pos - pp) + pv END")

FACTS_GAP_FILL_SQL = f"""
SELECT table_name, id, anno, regione_id, {_FILLED} AS value FROM ({_anchored_sql('table_name', 'id')})"""

FILL_WITHIN_REGION_SQL = f"""
SELECT table_name, id, anno, regione_id, {_FILLED} AS value
FROM ({_anchored_sql('table_name, regione_id', 'anno, id')})"""

GAP_RUNS_REPORT_SQL = f"""
SELECT table_name, arg_min(id, pos) AS first_id, arg_max(id, pos) AS last_id, count(*) AS length,
       max(pv) AS before_value, max(nv) AS after_value
FROM ({_anchored_sql('table_name', 'id')}) WHERE value IS NULL
GROUP BY table_name, coalesce(pp, 0)"""

FACT_TABLE_REPLACE_FROM_SELF_SQL = (
    "SELECT id, anno, regione_id, produttivita FROM productivity_facts WHERE anno >= 2010")


def _panel_part(name: str, table: str) -> str:
    mine = f"FILTER (WHERE table_name = '{table}')"
    return (f"CAST(SUM(CAST(value AS DECIMAL(28,6))) {mine} AS DOUBLE) / NULLIF(COUNT(value) {mine}, 0) AS {name}, "
            f"COUNT(*) {mine} AS {name}_rows")


INDICATOR_PANEL_SQL = f"""
SELECT p.anno, p.regione_id, t.nome, t.area_geografica, labour, labour_rows, productivity, productivity_rows,
       value_added, value_added_rows
FROM (SELECT anno, regione_id, {_panel_part('labour', 'labour_facts')},
             {_panel_part('productivity', 'productivity_facts')}, {_panel_part('value_added', 'value_added_facts')}
      FROM ({_FACTS}) GROUP BY anno, regione_id) p
JOIN territory t ON p.regione_id = t.id"""

TERRITORY_YEAR_COVERAGE_SQL = f"""
WITH per_year AS (
  SELECT table_name, regione_id, anno, count(value) > 0 AS present, count(*) AS rows
  FROM ({_FACTS}) GROUP BY ALL
), stats AS (
  SELECT table_name, regione_id,
         count(*) FILTER (WHERE present) AS years_present, count(*) FILTER (WHERE NOT present) AS years_null,
         min(anno) FILTER (WHERE present) AS first_year, max(anno) FILTER (WHERE present) AS last_year,
         sum(rows) AS rows
  FROM per_year GROUP BY ALL
), every AS (
  SELECT t.id AS regione_id, n.table_name FROM territory t,
         (VALUES ('labour_facts'), ('productivity_facts'), ('value_added_facts')) n(table_name)
)
SELECT e.regione_id, e.table_name, coalesce(years_present, 0) AS years_present,
       coalesce(years_null, 0) AS years_null, first_year, last_year, CAST(coalesce(rows, 0) AS BIGINT) AS rows
FROM every e LEFT JOIN stats s ON s.regione_id = e.regione_id AND s.table_name = e.table_name"""

MEASURE_OUTLIERS_SQL = f"""
WITH v AS (SELECT * FROM ({_FACTS}) WHERE value IS NOT NULL),
med AS (SELECT table_name, regione_id, median(value) AS median FROM v GROUP BY ALL HAVING count(*) >= 5),
dev AS (SELECT v.*, m.median, abs(v.value - m.median) AS d FROM v JOIN med m USING (table_name, regione_id)),
mad AS (SELECT table_name, regione_id, median(d) AS mad FROM dev GROUP BY ALL)
SELECT table_name, id, anno, regione_id, value, median, mad, d / (1.4826 * mad) AS score
FROM dev JOIN mad USING (table_name, regione_id)
WHERE mad > 0 AND d / (1.4826 * mad) > 3.5"""
