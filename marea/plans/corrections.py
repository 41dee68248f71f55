"""Jobs that correct stored facts: revised values, recovered lines, rows stored
twice and withdrawn deliveries. Each makes one change of the warehouse, so a stop
leaves everything as it was, and a second run finds nothing left to do."""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marea.functions.numeric import nan_to_null
from marea.model import INDICATORS, SERIES, Indicator
from marea.operators.feeds import ARRIVAL_ORDER, accepted_lines, classify_lines, latest_lines, number_per_indicator
from marea.operators.joins import bounded_broadcast, join_territory
from marea.operators.series import all_series, stack_series
from marea.plans.feeds import (
    CLASSIFIED_LINES_SQL, FEED_LOAD_SQL, QUARANTINE, last_ids_of, load_feeds, warehouse_with_stored_facts,
)
from marea.plans.series import SERIES_REFRESH_SQL, _series_sql, _stacked_sql
from marea.session import pin
from marea.sources.tables import STACKED_FACTS_SQL, TableSet
from marea.sources.warehouse import STORED_LOAD, Change, Warehouse

REMOVED = "removed_facts"
QUARANTINE_SCHEMA = ("file_path string, line_no int, received_at timestamp_ntz, anno string, regione string, valore string, "
                     "reason string, header string, load_id string")


def _stored_values(warehouse: Warehouse) -> DataFrame:
    """All fact rows as indicator, id, anno, regione_id and value, NaN as NULL."""
    parts = [warehouse.read_facts(ind).select(F.lit(ind.key).alias("indicator"), "id", "anno", "regione_id",
                                              nan_to_null(F.col(ind.key)).alias("value")) for ind in INDICATORS]
    return parts[0].unionAll(parts[1]).unionAll(parts[2])


def _years(rows: DataFrame, ind: Indicator) -> list[int]:
    return [r["anno"] for r in rows.where(F.col("indicator") == ind.key).select("anno").distinct().collect()]


# ---- revised values -----------------------------------------------------
def apply_revisions(warehouse: Warehouse, lines: DataFrame, territory: DataFrame) -> DataFrame:
    """Gives each stored row the value delivered last for its year and territory,
    adds rows for keys not stored yet, and returns the changed and new rows.

    Only the years with a changed row are written again."""
    warehouse.use_unfilled()
    keys = ["indicator", "anno", "regione_id"]
    delivered = pin(latest_lines(accepted_lines(classify_lines(lines, territory))).withColumnRenamed("year", "anno"), "delivered")
    stored = _stored_values(warehouse).withColumnRenamed("value", "old_value")
    differs = F.col("id").isNull() | ~F.col("value").eqNullSafe(F.col("old_value"))
    revised = pin(delivered.join(stored, keys, "left").where(differs), "revised")
    with warehouse.change() as change:
        new = revised.where(F.col("id").isNull()).withColumnRenamed("anno", "year")
        new = pin(number_per_indicator(new, last_ids_of(change)), "inserted")
        last_ids = dict(new.groupBy("indicator").agg(F.max("id")).collect())  # a row per indicator
        for ind in INDICATORS:
            years = _years(revised, ind)
            if not years:
                continue
            facts = warehouse.read_facts(ind, with_load=True).where(F.col("anno").isin(years))
            values = delivered.where(F.col("indicator") == ind.key).select("anno", "regione_id", F.struct("value").alias("_new"))
            updated = facts.join(values, ["anno", "regione_id"], "left").withColumn(
                ind.key, F.when(F.col("_new").isNull(), F.col(ind.key)).otherwise(F.col("_new.value"))).drop("_new")
            added = new.where(F.col("indicator") == ind.key).select(
                "anno", "regione_id", "id", F.col("valore").alias(ind.key), F.lit(f"revision-{change.version + 1}").alias("load_id"), "received_at")
            change.replace_years(ind, updated.unionByName(added), years, last_ids.get(ind.key, 0))
    nothing = F.lit(None).cast("double")
    changed = revised.where(F.col("id").isNotNull()).select(
        "indicator", "id", "anno", "regione_id", F.lit("updated").alias("action"), "old_value", F.col("value").alias("new_value"))
    return changed.unionByName(new.select(
        "indicator", "id", "anno", "regione_id", F.lit("inserted").alias("action"), nothing.alias("old_value"), F.col("valore").alias("new_value")))


def feed_revision_apply(spark: SparkSession, sf_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Brings the stored facts up to the values delivered last."""
    tables = TableSet(spark, sf_dir)
    warehouse = warehouse_with_stored_facts(spark, tables, warehouse)
    return apply_revisions(warehouse, tables.feed_lines(), tables.territory())


# ---- quarantined lines --------------------------------------------------
def recover_quarantine(warehouse: Warehouse, territory: DataFrame) -> DataFrame:
    """Loads quarantined lines that fail only by the case or outer spaces of a name
    or by a decimal comma, takes them out of the quarantine, and returns them.

    A name that fits territories of different names stays in quarantine."""
    plain = F.lower(F.trim(F.col("nome")))
    names = territory.where(F.col("nome").isNotNull()).groupBy(plain.alias("_plain")).agg(
        F.min("nome").alias("_nome"), F.countDistinct("nome").alias("_names")).where(F.col("_names") == 1).drop("_names")
    exact = territory.select(F.col("nome").alias("regione"), F.lit(True).alias("_exact")).where(F.col("regione").isNotNull()).distinct()
    stored = warehouse.read_table(QUARANTINE, warehouse.spark.createDataFrame([], QUARANTINE_SCHEMA).schema)
    lines = stored.select("*", F.struct(*stored.columns).alias("_line"), F.lower(F.trim(F.col("regione"))).alias("_plain"))
    lines = lines.join(bounded_broadcast(names), "_plain", "left").join(bounded_broadcast(exact), "regione", "left")
    comma = (F.length("valore") - F.length(F.replace("valore", F.lit(","))) == 1) & ~F.contains("valore", F.lit("."))
    repaired = lines.select(
        "file_path", "line_no", "received_at", "header", "anno", "_line",
        F.when(F.col("_exact"), F.col("regione")).otherwise(F.coalesce("_nome", "regione")).alias("regione"),
        F.when(comma, F.replace("valore", F.lit(","), F.lit("."))).otherwise(F.col("valore")).alias("valore"))
    checked = pin(classify_lines(repaired, territory), "rechecked")
    with warehouse.change() as change:
        accepted = accepted_lines(checked).withColumn("first_reason", F.col("_line.reason"))
        found = pin(number_per_indicator(accepted, last_ids_of(change), keep=("file_path", "line_no", "first_reason")), "recovered")
        last_ids = dict(found.groupBy("indicator").agg(F.max("id")).collect())  # a row per indicator
        for ind in INDICATORS:
            if ind.key in last_ids:
                rows = found.where(F.col("indicator") == ind.key).withColumnRenamed("valore", ind.key)
                change.load_facts(ind, rows, f"recovered-{change.version + 1}", last_ids[ind.key])
        if last_ids:
            change.replace(QUARANTINE, checked.where(F.col("reason").isNotNull()).select("_line.*").hint("rebalance"))
    return found.select("indicator", "id", "anno", "regione_id", "valore", "file_path", "line_no", F.col("first_reason").alias("reason"))


def feed_quarantine_recover(spark: SparkSession, sf_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Loads the delivered lines, then those that a small repair makes loadable."""
    tables = TableSet(spark, sf_dir)
    warehouse = warehouse_with_stored_facts(spark, tables, warehouse)
    load_feeds(warehouse, tables.feed_lines(), tables.territory())
    return recover_quarantine(warehouse, tables.territory())


# ---- removed rows -------------------------------------------------------
def _remove(change: Change, removed: DataFrame, without: Callable[[Indicator, DataFrame], DataFrame], territory: DataFrame,
            why: str, attached: bool = True) -> tuple[DataFrame, DataFrame]:
    """Takes rows (indicator, id, anno, regione_id, value) out of the fact tables,
    keeps them as the table `removed_facts`, and stores the series that follow.
    `without` leaves them out of a table's rows. Not `attached` says that none is
    in an attached folder, whose rows then stay there. Returns the series before
    and after, stacked."""
    warehouse = change.warehouse
    before, after = {}, {}
    for ind in INDICATORS:
        facts = warehouse.read_facts(ind, with_load=True)
        before[ind], after[ind] = facts, without(ind, facts)
        years = _years(removed, ind)
        if years:
            held = facts if attached else warehouse.read_facts(ind, with_load=True, attached=False)
            change.replace_years(ind, without(ind, held.where(F.col("anno").isin(years))), years, attached=attached)
    old, new = (pin(stack_series(all_series(facts, territory)), "series") for facts in (before, after))
    change.append(REMOVED, removed.select("*", F.lit(why).alias("why")).hint("rebalance"))
    for s in SERIES:
        rows = new.where(F.col("series") == s.name).withColumnRenamed("value", s.indicator.key)
        change.replace(s.table, rows.select(*s.columns))
    return old, new


def _side_by_side(old: DataFrame, new: DataFrame, *more: DataFrame) -> DataFrame:
    """One row per series and key of `old`: value_before, value_after, and the
    number of removed rows that `more` counts."""
    empty = F.lit(None)
    rows = old.select("series", "anno", "area_geografica", F.col("value").alias("value_before"), empty.cast("double").alias("value_after"),
                      F.lit(0).cast("long").alias("removed"), F.lit(True).alias("_known"))
    rows = rows.unionByName(new.withColumnRenamed("value", "value_after"), allowMissingColumns=True)
    for counts in more:
        rows = rows.unionByName(counts, allowMissingColumns=True)
    return rows.groupBy("series", "anno", "area_geografica").agg(
        F.sum("removed").alias("removed"), F.max("value_before").alias("value_before"), F.max("value_after").alias("value_after"),
        F.max("_known").alias("_known")).where("_known").drop("_known")


def reload_repair_refresh(spark: SparkSession, sf_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Leaves one row per year and territory in each fact table, the newest with a
    measure if there is one, and shows how the five series change."""
    tables = TableSet(spark, sf_dir)
    warehouse = warehouse_with_stored_facts(spark, tables, warehouse)
    warehouse.use_unfilled()
    keys = ["indicator", "anno", "regione_id"]
    stored = _stored_values(warehouse)
    best = F.max(F.struct(F.col("value").isNotNull().alias("measured"), "id")).alias("_best")
    repeated = pin(stored.groupBy(*keys).agg(best, F.count("*").alias("_rows")).where("_rows > 1").select(
        *keys, F.col("_best.id").alias("_kept")), "repeated")
    removed = pin(stored.join(repeated, keys).where(F.col("id") != F.col("_kept")).drop("_kept"), "removed")

    def without(ind: Indicator, facts: DataFrame) -> DataFrame:
        return facts.join(removed.where(F.col("indicator") == ind.key).select("anno", "id"), ["anno", "id"], "left_anti")

    with warehouse.change() as change:
        old, new = _remove(change, removed, without, tables.territory(), "stored again")
    return _side_by_side(old, new).drop("removed")


def withdraw_deliveries(warehouse: Warehouse, territory: DataFrame, first_day: datetime.date, last_day: datetime.date) -> DataFrame:
    """Removes all fact rows whose file arrived from `first_day` to `last_day` and
    rebuilds the series. Rows of equal content from other files stay."""
    warehouse.use_unfilled()
    withdrawn = (F.col("load_id") != STORED_LOAD) & F.col("received_at").cast("date").between(first_day, last_day)
    parts = [warehouse.read_facts(ind, with_load=True, attached=False).where(withdrawn).select(
        F.lit(ind.key).alias("indicator"), "id", "anno", "regione_id", F.col(ind.key).alias("value")) for ind in INDICATORS]
    removed = pin(parts[0].unionAll(parts[1]).unionAll(parts[2]), "withdrawn")
    with warehouse.change() as change:
        old, new = _remove(change, removed, lambda _, facts: facts.where(~F.coalesce(withdrawn, F.lit(False))), territory, "withdrawn", attached=False)
    counts = join_territory(removed.groupBy("indicator", "anno", "regione_id").count(), territory).groupBy(
        "indicator", "anno", "area_geografica").agg(F.sum("count").alias("removed"))
    per_series = [counts.where(F.col("indicator") == s.indicator.key).groupBy("anno", *(s.keys[1:] or [F.lit(None).cast("string").alias("area_geografica")])).agg(
        F.sum("removed").alias("removed")).select(F.lit(s.name).alias("series"), "anno", "area_geografica", "removed") for s in SERIES]
    per_series = [c.where(F.col("area_geografica").isNotNull()) if s.by_area else c for s, c in zip(SERIES, per_series, strict=True)]
    return _side_by_side(old, new, *per_series).select("series", "anno", "area_geografica", "removed", "value_before", "value_after")


# Days whose files the withdrawal report takes back when none are given.
WITHDRAW_FROM, WITHDRAW_TO = datetime.date(2024, 6, 1), datetime.date(2024, 6, 30)


def delivery_withdraw(spark: SparkSession, sf_dir: str, da_giorno: datetime.date = WITHDRAW_FROM,
                      a_giorno: datetime.date = WITHDRAW_TO, warehouse: Warehouse | None = None) -> DataFrame:
    """Loads the delivered lines, then takes the files of some days back out."""
    tables = TableSet(spark, sf_dir)
    warehouse = warehouse_with_stored_facts(spark, tables, warehouse)
    load_feeds(warehouse, tables.feed_lines(), tables.territory())
    return withdraw_deliveries(warehouse, tables.territory(), da_giorno, a_giorno)


# ---- result SQL (DuckDB), over views named as the given tables ---------
_INDICATOR_OF = "CASE table_name " + " ".join(f"WHEN '{i.table}' THEN '{i.key}'" for i in INDICATORS) + " END"
_ORDER = ", ".join(ARRIVAL_ORDER)
FEED_REVISION_APPLY_SQL = f"""
WITH stored AS (SELECT {_INDICATOR_OF} AS indicator, id, anno, regione_id, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
                FROM ({STACKED_FACTS_SQL})),
delivered AS (SELECT indicator, year AS anno, regione_id, value, {_ORDER} FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NULL
              QUALIFY row_number() OVER (PARTITION BY indicator, year, regione_id ORDER BY received_at DESC, file_path DESC, line_no DESC) = 1)
SELECT indicator, s.id, anno, regione_id, 'updated' AS action, s.value AS old_value, d.value AS new_value
FROM delivered d JOIN stored s USING (indicator, anno, regione_id) WHERE s.value IS DISTINCT FROM d.value
UNION ALL
SELECT indicator, (SELECT max(id) FROM stored m WHERE m.indicator = d.indicator)
         + row_number() OVER (PARTITION BY indicator ORDER BY {_ORDER}), anno, regione_id, 'inserted', NULL, value
FROM delivered d WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.indicator = d.indicator AND s.anno = d.anno AND s.regione_id = d.regione_id)"""

_REPAIRED_LINES = """SELECT l.* REPLACE (
    CASE WHEN EXISTS (SELECT 1 FROM territory t WHERE t.nome = l.regione) THEN l.regione ELSE coalesce(p.nome, l.regione) END AS regione,
    CASE WHEN length(valore) - length(replace(valore, ',', '')) = 1 AND NOT contains(valore, '.') THEN replace(valore, ',', '.') ELSE valore END AS valore)
  FROM feed_lines l LEFT JOIN (SELECT lower(trim(nome)) AS plain, min(nome) AS nome FROM territory GROUP BY 1 HAVING count(DISTINCT nome) = 1) p
    ON p.plain = lower(trim(l.regione))"""
FEED_QUARANTINE_RECOVER_SQL = f"""
WITH before AS (SELECT DISTINCT file_path, line_no, reason FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NOT NULL),
after AS ({CLASSIFIED_LINES_SQL.replace("FROM feed_lines l", f"FROM ({_REPAIRED_LINES}) l")}),
loaded AS (SELECT indicator, max(id) AS last FROM ({FEED_LOAD_SQL}) GROUP BY indicator)
SELECT indicator, last + row_number() OVER (PARTITION BY indicator ORDER BY {_ORDER}) AS id, year AS anno, regione_id, value AS valore,
       file_path, line_no, b.reason
FROM after a JOIN before b USING (file_path, line_no) JOIN loaded USING (indicator) WHERE a.reason IS NULL"""


def _one_per_key_sql(ind: Indicator) -> str:
    return (f"(SELECT * FROM {ind.table} QUALIFY row_number() OVER (PARTITION BY anno, regione_id "
            f"ORDER BY coalesce(NOT isnan({ind.key}), false) DESC, id DESC) = 1)")


RELOAD_REPAIR_REFRESH_SQL = f"""
SELECT b.series, b.anno, b.area_geografica, b.value AS value_before, a.value AS value_after
FROM ({SERIES_REFRESH_SQL}) b JOIN ({_stacked_sql({s: _series_sql(s, source=_one_per_key_sql(s.indicator)) for s in SERIES})}) a
  ON a.series = b.series AND a.anno = b.anno AND a.area_geografica IS NOT DISTINCT FROM b.area_geografica"""


def _without_withdrawn_sql(ind: Indicator, day: str) -> str:
    """The fact table with its loaded rows, but for those of files that arrived on certain days."""
    return (f"(SELECT id, anno, regione_id, {ind.key} FROM {ind.table} UNION ALL SELECT NULL, year, regione_id, value "
            f"FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NULL AND indicator = '{ind.key}' AND NOT ({day}))")


_WITHDRAWN_DAY = f"CAST(received_at AS DATE) BETWEEN DATE '{WITHDRAW_FROM}' AND DATE '{WITHDRAW_TO}'"
_WITHDRAWN_ROWS = f"""SELECT indicator, year AS anno, area_geografica FROM ({CLASSIFIED_LINES_SQL}) l JOIN territory t ON t.id = l.regione_id
  WHERE reason IS NULL AND {_WITHDRAWN_DAY}"""
_SERIES_OF = ", ".join(f"('{s.name}', '{s.indicator.key}', {s.by_area})" for s in SERIES)
DELIVERY_WITHDRAW_SQL = f"""
WITH withdrawn AS ({_WITHDRAWN_ROWS}), kinds(series, indicator, by_area) AS (VALUES {_SERIES_OF})
SELECT b.series, b.anno, b.area_geografica,
       (SELECT count(*) FROM withdrawn w WHERE w.indicator = k.indicator AND w.anno = b.anno
          AND (NOT k.by_area OR w.area_geografica = b.area_geografica)) AS removed,
       b.value AS value_before, a.value AS value_after
FROM ({_stacked_sql({s: _series_sql(s, source=_without_withdrawn_sql(s.indicator, "false")) for s in SERIES})}) b JOIN kinds k USING (series)
LEFT JOIN ({_stacked_sql({s: _series_sql(s, source=_without_withdrawn_sql(s.indicator, _WITHDRAWN_DAY)) for s in SERIES})}) a
  ON a.series = b.series AND a.anno = b.anno AND a.area_geografica IS NOT DISTINCT FROM b.area_geografica"""
