"""Jobs over catch observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marea.functions.numeric import mean, total, nan_to_null
from marea.operators.catch import (
    EUROS, OBS_COLUMNS, OBS_KEY, SERIES_KEY, TONNES, latest_revision, revision_rank, tonnes_by, updated_at,
)
from marea.operators.gaps import DEFAULT_BUCKET_ROWS, interpolate
from marea.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast
from marea.operators.stats import line_fit
from marea.session import pin
from marea.sources.tables import TableSet
from marea.sources.warehouse import Warehouse


def _latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return latest_revision(TableSet(spark, sf_dir).catch_obs())


def catch_latest_revision(spark: SparkSession, sf_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The latest revision of each observation, written as the table `catch_latest`."""
    warehouse = warehouse or Warehouse.fresh(spark)
    warehouse.write_table("catch_latest", _latest(spark, sf_dir))
    return warehouse.read_table("catch_latest").select(*OBS_KEY, "dataflow", "last_update", "freq",
                                                       "obs_value", "obs_flag", "updated_at")


def _territory_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return TableSet(spark, sf_dir).territory().select(F.col("codice").alias("geo"), "area_geografica")


def catch_by_area_year(spark: SparkSession, sf_dir: str, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Live-weight tonnes per year and macro-area from latest revisions."""
    tonnes = _latest(spark, sf_dir).where(F.col("unit") == TONNES)
    codes = _territory_codes(spark, sf_dir).where(F.col("area_geografica").isNotNull())
    joined = tonnes.join(bounded_broadcast(codes, max_rows), "geo")
    return joined.groupBy("time_period", "area_geografica").agg(
        total(F.col("obs_value")).alias("tonnes"),
        F.count(F.lit(1)).alias("observations"),
        F.countDistinct("geo").alias("territories"),
    )


def catch_area_species_panel(spark: SparkSession, sf_dir: str, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Live-weight tonnes for every combination of year, macro-area and species
    that the observations name; a combination never observed holds 0."""
    tonnes = _latest(spark, sf_dir).where(F.col("unit") == TONNES)
    codes = _territory_codes(spark, sf_dir).where(F.col("area_geografica").isNotNull())
    keys = ["time_period", "area_geografica", "species"]
    cells = pin(tonnes.join(bounded_broadcast(codes, max_rows), "geo").groupBy(*keys).agg(
        total(F.col("obs_value")).alias("tonnes"), F.count(F.lit(1)).alias("observations")), "panel")
    # One row: the years and areas are few whatever the number of observations.
    sides = cells.agg(F.collect_set("time_period").alias("years"), F.collect_set("area_geografica").alias("areas"))
    grid = cells.select("species").distinct().crossJoin(F.broadcast(sides)).select(
        "species", "areas", F.explode("years").alias("time_period")).select(
        "species", "time_period", F.explode("areas").alias("area_geografica"))
    return grid.join(cells, keys, "left").select(
        *keys, F.coalesce("tonnes", F.lit(0.0)).alias("tonnes"), F.coalesce("observations", F.lit(0)).alias("observations"))


def catch_revision_triangle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Live weight per year of catch as it was known at the end of each month.

    Each observation is reduced to its last revision per month. A revision adds its
    value in its month and takes the one before back, so the state at any month is a
    running sum of these differences, and no observation is repeated per month."""
    obs = TableSet(spark, sf_dir).catch_obs().where(F.col("unit") == TONNES)
    stamped = obs.withColumn("updated_at", updated_at(F.col("last_update"))).where(F.col("updated_at").isNotNull())
    month = F.last_day(F.col("updated_at").cast("date")).alias("as_of")
    value = F.coalesce(nan_to_null(F.col("obs_value")), F.lit(0.0))
    monthly = stamped.groupBy(*OBS_KEY, month).agg(F.max_by(value, revision_rank(stamped)).alias("value"))
    before = F.lag("value").over(Window.partitionBy(*OBS_KEY).orderBy("as_of"))  # a row per month at most
    changes = pin(monthly.select("as_of", "time_period", (F.col("value") - F.coalesce(before, F.lit(0.0))).alias("more"),
                                 before.isNull().cast("long").alias("new")).groupBy("as_of", "time_period").agg(
        F.sum("more").alias("more"), F.sum("new").alias("new")), "revisions")
    last = F.lit(changes.agg(F.max("as_of")).first()[0]).cast("date")
    months = changes.groupBy("time_period").agg(F.min("as_of").alias("_first")).select(
        "time_period", F.explode(F.sequence(F.trunc("_first", "month"), F.trunc(last, "month"), F.expr("interval 1 month"))).alias("_month"))
    so_far = Window.partitionBy("time_period").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select("time_period", F.last_day("_month").alias("as_of")).join(changes, ["as_of", "time_period"], "left").select(
        "as_of", "time_period", F.sum(F.coalesce("new", F.lit(0))).over(so_far).alias("observations"),
        F.coalesce(F.sum("more").over(so_far), F.lit(0.0)).alias("tonnes"))


def catch_top_species_per_year(spark: SparkSession, sf_dir: str, top: int = 5) -> DataFrame:
    """The `top` species by live-weight tonnes in each year."""
    totals = tonnes_by(_latest(spark, sf_dir), ["time_period", "species"])
    # After aggregation a year holds one row per species: a small window.
    order = Window.partitionBy("time_period").orderBy(F.desc("tonnes"), F.asc("species"))
    ranked = totals.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("time_period", "rank", "species", "tonnes")


def catch_yoy_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change of each series against its previous year, from latest revisions.

    A series holds one row per year, so `lag` within it needs one pass.
    """
    latest = _latest(spark, sf_dir).select(*SERIES_KEY, "time_period", "obs_value")
    years = Window.partitionBy(*SERIES_KEY).orderBy("time_period")
    joined = latest.withColumn("prev_value", F.lag("obs_value").over(years)).withColumn(
        "prev_period", F.lag("time_period").over(years)).where(F.col("prev_period") == F.col("time_period") - 1)
    cur, before = nan_to_null(F.col("obs_value")), nan_to_null(F.col("prev_value"))
    change = cur - before
    return joined.select(
        *SERIES_KEY, "time_period", "obs_value", "prev_value",
        change.alias("change"),
        F.when(before != 0, change / before * 100).alias("pct_change"),
    )


def catch_species_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each species' percentage of the year's live-weight total."""
    totals = tonnes_by(_latest(spark, sf_dir), ["time_period", "species"])
    year_total = F.sum("tonnes").over(Window.partitionBy("time_period"))
    return totals.select(
        "time_period", "species", "tonnes",
        F.when(year_total != 0, F.col("tonnes") / year_total * 100).alias("share"),
    )


def catch_unknown_geo(spark: SparkSession, sf_dir: str, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Delivered observations whose geo code matches no territory code."""
    tables = TableSet(spark, sf_dir)
    codes = tables.territory().select(F.col("codice").alias("geo")).where(F.col("geo").isNotNull())
    return tables.catch_obs().join(bounded_broadcast(codes, max_rows), "geo", "left_anti").select(*OBS_COLUMNS)


def catch_flag_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and rows lacking a value per species, year and flag (NULL flag included)."""
    obs = TableSet(spark, sf_dir).catch_obs()
    return obs.groupBy("species", "time_period", "obs_flag").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(nan_to_null(F.col("obs_value")).isNull(), 1)).alias("missing_values"),
    )


def catch_value_per_tonne(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Euro per tonne where an observation is reported in both units.

    The two units are paired by a conditional aggregate on the shared key,
    not by a self-join.
    """
    latest = _latest(spark, sf_dir).where(F.col("unit").isin(EUROS, TONNES))
    v = nan_to_null(F.col("obs_value"))
    pairs = latest.groupBy("geo", "species", "fishreg", "time_period").agg(
        F.max(F.when(F.col("unit") == EUROS, v)).alias("eur"),
        F.max(F.when(F.col("unit") == TONNES, v)).alias("tonnes"),
    )
    ok = pairs.where(F.col("eur").isNotNull() & F.col("tonnes").isNotNull() & (F.col("tonnes") > 0))
    return ok.withColumn("eur_per_tonne", F.col("eur") / F.col("tonnes"))


def catch_series_gap_fill(spark: SparkSession, sf_dir: str,
                          bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Fills missing values inside each catch series over its years."""
    latest = _latest(spark, sf_dir).select(*SERIES_KEY, "time_period",
                                            nan_to_null(F.col("obs_value")).alias("obs_value"))
    filled = interpolate(latest.withColumn("_orig", F.col("obs_value")), "obs_value",
                         ["time_period"], SERIES_KEY, bucket_rows=bucket_rows)
    return filled.select(
        *SERIES_KEY, "time_period", "obs_value",
        (F.col("_orig").isNull() & F.col("obs_value").isNotNull()).alias("filled"),
    )


def species_period_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean observed value per species and year, all delivered rows (the
    data behind the species charts)."""
    obs = TableSet(spark, sf_dir).catch_obs()
    return obs.groupBy("species", "time_period").agg(mean(F.col("obs_value")).alias("obs_value"))


def catch_value_quantiles_approx(spark: SparkSession, sf_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of live-weight values per species and year."""
    obs = TableSet(spark, sf_dir).catch_obs().where(
        (F.col("unit") == TONNES) & nan_to_null(F.col("obs_value")).isNotNull())
    q = F.percentile_approx("obs_value", [0.5, 0.9], accuracy)
    return obs.groupBy("species", "time_period").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "species", "time_period", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def catch_heavy_species_approx(spark: SparkSession, sf_dir: str, share: float = 0.05) -> DataFrame:
    """Species with at least `share` of all delivered rows, with their counts.

    Counts are exact: one scan with map-side partial counts. The species
    table is small (3-letter codes), so the total is a window over it.
    """
    counts = TableSet(spark, sf_dir).catch_obs().groupBy("species").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = F.sum("approx_rows").over(Window.partitionBy(F.lit(1)))
    with_total = counts.withColumn("_total", total)
    return with_total.where(F.col("approx_rows") >= F.lit(share) * F.col("_total")).select("species", "approx_rows")


def catch_species_trend(spark: SparkSession, sf_dir: str, min_years: int = 3) -> DataFrame:
    """Straight-line fit of each species' yearly live-weight total."""
    totals = tonnes_by(_latest(spark, sf_dir), ["species", "time_period"])
    fit = line_fit(totals, ["species"], "time_period", "tonnes").where(F.col("n") >= min_years)
    return fit.select("species", F.col("n").alias("years"), "slope", "intercept",
                      F.col("mean_y").alias("mean_tonnes"))


def catch_series_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per catch series, from latest revisions: first and last period, how
    many periods are delivered, how many carry a value, how many are
    delivered without one, and how many periods inside the span are not
    delivered at all. Tells which series need a new request before they are
    filled or charted.

    One aggregation with partial aggregates, so a series delivered very many
    times is reduced in every task before the shuffle.
    """
    present = nan_to_null(F.col("obs_value")).isNotNull()
    per_series = _latest(spark, sf_dir).groupBy(*SERIES_KEY).agg(
        F.min("time_period").alias("first_period"),
        F.max("time_period").alias("last_period"),
        F.count(F.lit(1)).alias("delivered"),
        F.count(F.when(present, 1)).alias("with_value"),
    )
    return per_series.select(
        *SERIES_KEY, "first_period", "last_period", "delivered", "with_value",
        (F.col("delivered") - F.col("with_value")).alias("without_value"),
        (F.col("last_period") - F.col("first_period") + 1 - F.col("delivered")).cast("long").alias("absent_periods"),
    )


# ---- result SQL (DuckDB), over views named as the given tables ---------
_PRESENT = "(obs_value IS NOT NULL AND NOT isnan(obs_value))"
_LATEST = f"""
SELECT species, fishreg, unit, geo, time_period, dataflow, last_update, freq, obs_value, obs_flag,
       strptime(last_update, '%d/%m/%y %H:%M:%S') AS updated_at
FROM catch_obs
QUALIFY row_number() OVER (
  PARTITION BY species, fishreg, unit, geo, time_period
  ORDER BY strptime(last_update, '%d/%m/%y %H:%M:%S') DESC, {_PRESENT} DESC,
           CASE WHEN {_PRESENT} THEN obs_value END DESC NULLS LAST,
           dataflow DESC, last_update DESC, freq DESC NULLS LAST, obs_flag DESC NULLS LAST) = 1"""
_TONNES = f"COALESCE(CAST(SUM(CAST(CASE WHEN {_PRESENT} THEN obs_value END AS DECIMAL(28,6))) AS DOUBLE), 0.0)"

CATCH_LATEST_REVISION_SQL = _LATEST

CATCH_REVISION_TRIANGLE_SQL = f"""
WITH obs AS (SELECT *, strptime(last_update, '%d/%m/%y %H:%M:%S') AS updated_at FROM catch_obs WHERE unit = 'TLW'),
months AS (SELECT last_day(CAST(m AS DATE)) AS as_of FROM (
  SELECT unnest(generate_series(date_trunc('month', min(updated_at)), date_trunc('month', max(updated_at)), INTERVAL 1 MONTH)) AS m FROM obs)),
known AS (SELECT as_of, time_period, obs_value FROM months JOIN obs ON CAST(updated_at AS DATE) <= as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, species, fishreg, geo, time_period
    ORDER BY updated_at DESC, {_PRESENT} DESC, CASE WHEN {_PRESENT} THEN obs_value END DESC NULLS LAST) = 1)
SELECT as_of, time_period, count(*) AS observations, {_TONNES} AS tonnes FROM known GROUP BY ALL"""

CATCH_BY_AREA_YEAR_SQL = f"""
SELECT l.time_period, t.area_geografica, {_TONNES} AS tonnes, count(*) AS observations,
       count(DISTINCT l.geo) AS territories
FROM ({_LATEST}) l JOIN territory t ON l.geo = t.codice
WHERE l.unit = 'TLW' AND t.area_geografica IS NOT NULL
GROUP BY l.time_period, t.area_geografica"""

_YEAR_SPECIES = f"""
SELECT time_period, species, {_TONNES} AS tonnes FROM ({_LATEST}) WHERE unit = 'TLW' GROUP BY ALL"""

CATCH_TOP_SPECIES_PER_YEAR_SQL = f"""
SELECT time_period, rank, species, tonnes FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY time_period ORDER BY tonnes DESC, species) AS INTEGER) AS rank
  FROM ({_YEAR_SPECIES})) WHERE rank <= 5"""

CATCH_SPECIES_SHARE_SQL = f"""
SELECT time_period, species, tonnes,
       CASE WHEN sum(tonnes) OVER (PARTITION BY time_period) != 0
            THEN tonnes / sum(tonnes) OVER (PARTITION BY time_period) * 100 END AS share
FROM ({_YEAR_SPECIES})"""

CATCH_YOY_CHANGE_SQL = f"""
WITH l AS ({_LATEST})
SELECT a.geo, a.species, a.fishreg, a.unit, a.time_period, a.obs_value, b.obs_value AS prev_value,
       CASE WHEN isnan(a.obs_value) OR isnan(b.obs_value) THEN NULL ELSE a.obs_value - b.obs_value END AS change,
       CASE WHEN isnan(a.obs_value) OR isnan(b.obs_value) OR b.obs_value = 0 THEN NULL
            ELSE (a.obs_value - b.obs_value) / b.obs_value * 100 END AS pct_change
FROM l a JOIN l b ON a.geo = b.geo AND a.species = b.species AND a.fishreg = b.fishreg AND a.unit = b.unit
                 AND b.time_period = a.time_period - 1"""

CATCH_UNKNOWN_GEO_SQL = """
SELECT dataflow, last_update, freq, species, fishreg, unit, geo, time_period, obs_value, obs_flag
FROM catch_obs c WHERE NOT EXISTS (SELECT 1 FROM territory t WHERE t.codice = c.geo)"""

CATCH_FLAG_COUNTS_SQL = f"""
SELECT species, time_period, obs_flag, count(*) AS rows, count(*) FILTER (WHERE NOT {_PRESENT}) AS missing_values
FROM catch_obs GROUP BY ALL"""

CATCH_VALUE_PER_TONNE_SQL = f"""
SELECT e.geo, e.species, e.fishreg, e.time_period, e.obs_value AS eur, t.obs_value AS tonnes,
       e.obs_value / t.obs_value AS eur_per_tonne
FROM ({_LATEST}) e JOIN ({_LATEST}) t
  ON e.geo = t.geo AND e.species = t.species AND e.fishreg = t.fishreg AND e.time_period = t.time_period
WHERE e.unit = 'EUR_T' AND t.unit = 'TLW' AND NOT isnan(e.obs_value) AND NOT isnan(t.obs_value)
  AND t.obs_value > 0"""

CATCH_SERIES_GAP_FILL_SQL = f"""
WITH s AS (
  SELECT geo, species, fishreg, unit, time_period, CASE WHEN {_PRESENT} THEN obs_value END AS v,
         row_number() OVER (PARTITION BY geo, species, fishreg, unit ORDER BY time_period) AS pos
  FROM ({_LATEST})
), a AS (
  SELECT *, last_value(v IGNORE NULLS) OVER up AS pv, max(CASE WHEN v IS NOT NULL THEN pos END) OVER up AS pp,
         last_value(v IGNORE NULLS) OVER down AS nv, min(CASE WHEN v IS NOT NULL THEN pos END) OVER down AS np
  FROM s
  WINDOW up AS (PARTITION BY geo, species, fishreg, unit ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         down AS (PARTITION BY geo, species, fishreg, unit ORDER BY pos DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT geo, species, fishreg, unit, time_period,
       CASE WHEN v IS NOT NULL THEN v WHEN pv IS NULL THEN NULL WHEN nv IS NULL THEN pv
            ELSE (nv - pv) / (np - pp) * (pos - pp) + pv END AS obs_value,
       v IS NULL AND pv IS NOT NULL AS filled
FROM a"""

SPECIES_PERIOD_MEAN_SQL = f"""
SELECT species, time_period,
       CAST(SUM(CAST(CASE WHEN {_PRESENT} THEN obs_value END AS DECIMAL(28,6))) AS DOUBLE)
         / NULLIF(count(CASE WHEN {_PRESENT} THEN 1 END), 0) AS obs_value
FROM catch_obs GROUP BY ALL"""

CATCH_HEAVY_SPECIES_APPROX_SQL = """
SELECT species, count(*) AS approx_rows FROM catch_obs GROUP BY species
HAVING count(*) >= 0.05 * (SELECT count(*) FROM catch_obs)"""

CATCH_SERIES_COMPLETENESS_SQL = f"""
SELECT geo, species, fishreg, unit, min(time_period) AS first_period, max(time_period) AS last_period,
       count(*) AS delivered, count(*) FILTER (WHERE {_PRESENT}) AS with_value,
       count(*) FILTER (WHERE NOT {_PRESENT}) AS without_value,
       max(time_period) - min(time_period) + 1 - count(*) AS absent_periods
FROM ({_LATEST}) GROUP BY geo, species, fishreg, unit"""

CATCH_AREA_SPECIES_PANEL_SQL = f"""
WITH seen AS (
  SELECT l.time_period, t.area_geografica, l.species, l.obs_value
  FROM ({CATCH_LATEST_REVISION_SQL}) l JOIN territory t ON l.geo = t.codice
  WHERE l.unit = 'TLW' AND t.area_geografica IS NOT NULL)
SELECT y.time_period, a.area_geografica, s.species,
       COALESCE(SUM(c.obs_value) FILTER (WHERE NOT isnan(c.obs_value)), 0.0) AS tonnes, COUNT(c.species) AS observations
FROM (SELECT DISTINCT time_period FROM seen) y CROSS JOIN (SELECT DISTINCT area_geografica FROM seen) a
CROSS JOIN (SELECT DISTINCT species FROM seen) s
LEFT JOIN seen c ON c.time_period = y.time_period AND c.area_geografica = a.area_geografica AND c.species = s.species
GROUP BY ALL
"""
