"""Jobs over delivered feed lines: checks, lookups, snapshots and the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marea.functions.feeds import (
    feed_name, is_revision_file, parse_year,
)
from marea.model import INDICATORS, BY_KEY
from marea.operators.feeds import (
    ARRIVAL_ORDER, accepted_lines, classify_lines, number_per_indicator, parse_lines,
    delivery_mark, require_known_regions, unknown_regions,
)
from marea.operators.joins import bounded_broadcast, resolve_names
from marea.operators.ordering import global_index
from marea.operators.series import all_series, stack_series
from marea.plans.facts import fill_by_position
from marea.model import SERIES
from marea.plans.series import _series_sql, _stacked_sql, store_series
from marea.session import fresh_dir, pin
from marea.sources.snapshots import read_snapshot, snapshot_value, write_snapshot
from marea.sources.tables import TableSet
from marea.sources.warehouse import Change, Warehouse

QUARANTINE = "feed_quarantine"
QUARANTINE_COLUMNS = ["file_path", "line_no", "received_at", "anno", "regione", "valore", "reason"]


def feed_header_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each raw header with its repaired text, measure, snapshot column and line count."""
    parsed = parse_lines(TableSet(spark, sf_dir).feed_lines())
    return parsed.groupBy("header", "repaired", "indicator", "snapshot_column").agg(
        F.count(F.lit(1)).alias("lines")
    ).select("header", "repaired", F.col("indicator").alias("measure"), "snapshot_column", "lines")


def feed_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line with typed year and measure; missing tokens become NULL."""
    parsed = parse_lines(TableSet(spark, sf_dir).feed_lines())
    return parsed.select("file_path", "line_no", F.col("year").alias("anno"), "regione",
                         F.col("value").alias("valore"), "bad_value")


def feed_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines that cannot be loaded, with the first reason each fails."""
    tables = TableSet(spark, sf_dir)
    classified = classify_lines(tables.feed_lines(), tables.territory())
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def feed_unknown_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivered names matching no territory; empty means a strict load may run."""
    tables = TableSet(spark, sf_dir)
    return unknown_regions(tables.feed_lines(), tables.territory())


def region_name_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct delivered name with the lowest territory id of that exact name."""
    tables = TableSet(spark, sf_dir)
    names = tables.feed_lines().select("regione").where(F.col("regione").isNotNull()).distinct()
    return resolve_names(names, "regione", tables.territory()).select("regione", "regione_id")


def territory_name_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Names held by several territory ids, with the id a lookup picks."""
    territory = TableSet(spark, sf_dir).territory()
    grouped = territory.groupBy("nome").agg(
        F.count(F.lit(1)).alias("ids"),
        F.min("id").alias("chosen_id"),
        F.array_sort(F.collect_list("id")).alias("_all"),
        F.countDistinct("area_geografica").alias("_areas"),
        F.max(F.col("area_geografica").isNull()).alias("_null_area"),
    ).where(F.col("ids") >= 2)
    distinct_areas = F.col("_areas") + F.when(F.col("_null_area"), 1).otherwise(0)
    return grouped.select(
        "nome", "ids", "chosen_id",
        F.slice("_all", 2, F.size("_all")).alias("other_ids"),
        (distinct_areas > 1).alias("areas_differ"),
    )


def seed_dimension(warehouse: Warehouse, pairs: DataFrame) -> None:
    """Adds (id, nome, area) pairs whose name is not present yet; a name
    listed twice keeps its lowest-id occurrence. Running it again adds nothing."""
    warehouse.create_tables()
    first = pairs.groupBy("nome").agg(
        F.min_by(F.struct("id", "area_geografica"), "id").alias("_first")
    ).select(F.col("_first.id").alias("id"), "nome", F.col("_first.area_geografica").alias("area_geografica"))
    present = warehouse.read_dimension().select("nome").distinct()
    new = first.join(bounded_broadcast(present), "nome", "left_anti")
    # Staged: the new rows are computed from the table they are added to.
    staging = fresh_dir(warehouse.spark, "staging-seed")
    new.write.mode("overwrite").parquet(staging)
    warehouse.append_dimension(warehouse.spark.read.parquet(staging))


def territory_seed(spark: SparkSession, sf_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Seeds the dimension from the territory list (in id order) and returns it."""
    warehouse = warehouse or Warehouse.fresh(spark)
    pairs = TableSet(spark, sf_dir).territory().select("id", "nome", "area_geografica")
    seed_dimension(warehouse, pairs)
    return warehouse.read_dimension()


def feed_exact_duplicates(spark: SparkSession, sf_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """(file_path, line_no) pairs delivered more than once, with the copy
    count. The de-duplicated lines are written as the table `feed_lines_clean`."""
    lines = TableSet(spark, sf_dir).feed_lines()
    warehouse = warehouse or Warehouse.fresh(spark)
    warehouse.write_table("feed_lines_clean", lines.dropDuplicates(["file_path", "line_no"]))
    return lines.groupBy("file_path", "line_no").agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") > 1
    )


def feed_quality_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per file: line count and lines failing each check, counted independently."""
    tables = TableSet(spark, sf_dir)
    checked = resolve_names(parse_lines(tables.feed_lines()), "regione", tables.territory())
    # Counted per header first: with counts alone, lines are grouped as they
    # come, while the smallest text of a group needs them sorted.
    counted = checked.groupBy("file_path", "header", F.col("indicator").isNotNull().alias("mapped")).agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("year").isNull(), 1)).alias("bad_year"),
        F.count(F.when(F.col("regione_id").isNull(), 1)).alias("unknown_region"),
        F.count(F.when(F.col("bad_value"), 1)).alias("bad_value"),
        F.count(F.when(F.col("missing"), 1)).alias("missing"),
    )
    counts = ["lines", "bad_year", "unknown_region", "bad_value", "missing"]
    per_file = counted.groupBy("file_path").agg(
        F.min("received_at").alias("received_at"), F.min("header").alias("header"), F.max("mapped").alias("mapped"),
        *[F.sum(c).alias(c) for c in counts])
    return per_file.select("file_path", "received_at", "header", "mapped", "lines",
                           "bad_year", "unknown_region", "bad_value", "missing")


def feed_arrival_ids(spark: SparkSession, sf_dir: str, start: int = 0) -> DataFrame:
    """Consecutive ids start+1, start+2, … over all lines in arrival order."""
    lines = TableSet(spark, sf_dir).feed_lines().select(*ARRIVAL_ORDER)
    return global_index(lines, ARRIVAL_ORDER, name="row_id", start=start).select(
        "row_id", "file_path", "line_no"
    )


def export_snapshots(parsed: DataFrame, folder: str) -> dict[str, str]:
    """Writes one snapshot per measure (Anno, Regione, Valore_*) in arrival
    order, from lines already parsed by `parse_lines` (ideally materialized,
    since each snapshot reads them)."""
    parsed = parsed.where(F.col("indicator").isNotNull())
    paths = {}
    for ind in INDICATORS:
        path = f"{folder}/{ind.key}"
        rows = parsed.where(F.col("indicator") == ind.key).select(
            *ARRIVAL_ORDER,
            F.col("anno").alias("Anno"), F.col("regione").alias("Regione"),
            snapshot_value().alias(ind.snapshot_column),
        )
        write_snapshot(rows, ARRIVAL_ORDER, ["Anno", "Regione", ind.snapshot_column], path)
        paths[ind.key] = path
    return paths


def feed_snapshot_export(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Writes the three snapshots and reads them back as text with positions."""
    folder = folder or fresh_dir(spark, "snapshots")
    parsed = pin(parse_lines(TableSet(spark, sf_dir).feed_lines()), "parsed")
    paths = export_snapshots(parsed, folder)
    parts = []
    for key, path in paths.items():
        ind = BY_KEY[key]
        back = read_snapshot(spark, path, ["Anno", "Regione", ind.snapshot_column])
        parts.append(back.select(
            F.lit(key).alias("measure"), "seq", F.col("Anno").alias("anno"),
            F.col("Regione").alias("regione"), F.col(ind.snapshot_column).alias("valore"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def last_ids_of(change: Change) -> DataFrame:
    """indicator, _base: the last id given in each fact table."""
    rows = [(ind.key, change.last_id(ind)) for ind in INDICATORS]
    return change.warehouse.spark.createDataFrame(rows, "indicator string, _base long")


def commit_load(warehouse: Warehouse, classified: DataFrame, load_id: str, key: str, mark: str) -> None:
    """Appends checked lines (from `classify_lines`, ideally stored) to the fact
    tables and to the quarantine. All of it takes effect at once, together with the
    note that the load `key` is done."""
    with warehouse.change() as change:
        # In the order of indicators, so reading one skips most of the others without folders, which would need a sort.
        numbered = number_per_indicator(accepted_lines(classified), last_ids_of(change))
        last_ids = dict(numbered.groupBy("indicator").agg(F.max("id")).collect())  # a row per indicator
        for ind in INDICATORS:
            if ind.key in last_ids:
                rows = numbered.where(F.col("indicator") == ind.key).withColumnRenamed("valore", ind.key)
                change.load_facts(ind, rows, load_id, last_ids[ind.key])
        change.append(QUARANTINE, classified.where(F.col("reason").isNotNull()).select(
            *QUARANTINE_COLUMNS, "header", F.lit(load_id).alias("load_id")).hint("rebalance"))
        change.state["loads"][key] = mark


def load_feeds(warehouse: Warehouse, lines: DataFrame, territory: DataFrame,
               load_id: str | None = None, strict: bool = False,
               snapshot_folder: str | None = None) -> DataFrame:
    """Loads feed lines into the fact tables and returns the loaded rows.

    Steps: optional strict name check (fails before any write), snapshots, then
    one change that holds the fact rows, with ids after each table's last one in
    arrival order, and the unloadable lines. A stopped load leaves nothing behind
    and a completed one is not repeated. Without a `load_id` the delivery's content
    names the load; a `load_id` already used for other content is refused.
    """
    if strict:
        require_known_regions(lines, territory)
    warehouse.create_tables()
    mark = delivery_mark(lines)
    load_id = load_id or f"feed-{mark}"
    known = warehouse.loaded(load_id)
    if known is None:
        # Parsed and checked once; the snapshots, quarantine and load all read it.
        classified = pin(classify_lines(lines, territory), "classified")
        export_snapshots(classified, snapshot_folder or warehouse.path("snapshots"))
        commit_load(warehouse, classified, load_id, load_id, mark)
    elif known != mark:
        raise ValueError(f"load {load_id!r} already holds another delivery")
    return loaded_rows(warehouse, load_id)


def loaded_rows(warehouse: Warehouse, load_id: str) -> DataFrame:
    parts = []
    for ind in INDICATORS:
        facts = warehouse.read_facts(ind, with_load=True).where(F.col("load_id") == load_id)
        parts.append(facts.select(F.lit(ind.key).alias("indicator"), "id", "anno", "regione_id",
                                  F.col(ind.key).alias("valore")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_with_stored_facts(spark: SparkSession, tables: TableSet,
                                 warehouse: Warehouse | None) -> Warehouse:
    warehouse = warehouse or Warehouse.fresh(spark)
    warehouse.create_tables()
    for ind in INDICATORS:
        if not warehouse.has_facts(ind):
            warehouse.attach_facts(ind, tables.path(ind.table))
    return warehouse


def feed_load(spark: SparkSession, sf_dir: str, warehouse: Warehouse | None = None,
              load_id: str | None = None) -> DataFrame:
    """Loads the delivered lines after the stored facts; returns the loaded rows."""
    tables = TableSet(spark, sf_dir)
    warehouse = warehouse_with_stored_facts(spark, tables, warehouse)
    return load_feeds(warehouse, tables.feed_lines(), tables.territory(), load_id)


def end_to_end_refresh(spark: SparkSession, sf_dir: str, warehouse: Warehouse | None = None,
                       load_id: str | None = None) -> DataFrame:
    """Create tables, seed the dimension, load the feeds, store the five
    series over the grown (unfilled) facts, then fill the facts.

    The unfilled facts stay beside the filled ones. A repeated or resumed
    refresh starts from them again, so it stores the same series."""
    tables = TableSet(spark, sf_dir)
    warehouse = warehouse_with_stored_facts(spark, tables, warehouse)
    seed_dimension(warehouse, tables.territory().select("id", "nome", "area_geografica"))
    warehouse.use_unfilled()
    load_feeds(warehouse, tables.feed_lines(), warehouse.read_dimension(), load_id)
    facts = {ind: warehouse.read_facts(ind) for ind in INDICATORS}
    stored = store_series(warehouse, all_series(facts, tables.territory()))
    with warehouse.change() as change:
        for ind in INDICATORS:
            current = warehouse.read_facts(ind, with_load=True)
            change.replace_facts(ind, fill_by_position(current, ind.key), keep_unfilled=True)
    return stack_series(stored)


def late_file_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yearly files that landed after a file of a later year of the same feed."""
    lines = TableSet(spark, sf_dir).feed_lines().where(~is_revision_file(F.col("file_path")))
    per_year = lines.groupBy("file_path").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
    )
    year_counts = lines.select("file_path", parse_year(F.col("anno")).alias("year")).where(
        F.col("year").isNotNull()).groupBy("file_path", "year").count()
    # Most frequent valid year per file; ties take the smaller year.
    file_year = year_counts.groupBy("file_path").agg(
        F.max(F.struct(F.col("count"), (-F.col("year")).alias("neg"))).alias("_best")
    ).select("file_path", (-F.col("_best.neg")).alias("year"))
    files = per_year.join(file_year, "file_path").withColumn("feed", feed_name(F.col("file_path")))
    # Earliest landing among files of strictly later years, per feed and year:
    # a small table (feeds × years).
    earliest = files.groupBy("feed", "year").agg(F.min("received_at").alias("_first"))
    later = Window.partitionBy("feed").orderBy(F.desc("year")).rowsBetween(Window.unboundedPreceding, -1)
    earliest = earliest.select("feed", "year", F.min("_first").over(later).alias("_later_first"))
    late = files.join(F.broadcast(earliest), ["feed", "year"]).where(
        F.col("_later_first") < F.col("received_at"))
    delay = F.extract(F.lit("DAY"), F.col("received_at") - F.col("_later_first"))
    return late.select("feed", "file_path", "year", "received_at", "lines",
                       delay.cast("int").alias("delay_days"))


def feed_revision_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keys delivered more than once, with first, last, lowest and highest values."""
    tables = TableSet(spark, sf_dir)
    accepted = accepted_lines(classify_lines(tables.feed_lines(), tables.territory()))
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    return accepted.groupBy("indicator", F.col("year").alias("anno"), "regione_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("file_path").alias("files"),
        F.min_by("value", order).alias("first_value"),
        F.max_by("value", order).alias("last_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    ).where(F.col("deliveries") >= 2)


def feed_distinct_names_approx(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct names per feed and arrival month, in one pass."""
    lines = TableSet(spark, sf_dir).feed_lines()
    name = F.lower(F.trim(F.col("regione")))
    return lines.groupBy(feed_name(F.col("file_path")).alias("feed"),
                         F.trunc(F.col("received_at").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(name, rsd).alias("approx_names"),
    )


# ---- result SQL (DuckDB), over views named as the given tables ---------
_REPAIRED = "replace(replace(header, chr(341), chr(224)), chr(65533), chr(224))"
_MEASURE = (f"CASE {_REPAIRED} "
            + " ".join(f"WHEN '{i.header}' THEN '{i.key}'" for i in INDICATORS) + " END")
_SNAPSHOT = (f"CASE {_REPAIRED} "
             + " ".join(f"WHEN '{i.header}' THEN '{i.snapshot_column}'" for i in INDICATORS) + " END")
_YEAR = "CASE WHEN regexp_full_match(trim(anno), '[0-9]{4}') THEN CAST(trim(anno) AS INTEGER) END"
_IS_DECIMAL = r"coalesce(regexp_full_match(valore, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)"
_MISSING = "(valore IS NULL OR valore IN ('', 'NA', 'n.d.', 'NaN'))"
_VALUE = f"CASE WHEN {_IS_DECIMAL} THEN CAST(valore AS DOUBLE) END"
_LOOKUP = "(SELECT nome, min(id) AS regione_id FROM territory GROUP BY nome)"
_CLASSIFIED = f"""
SELECT l.*, {_MEASURE} AS indicator, {_YEAR} AS year, {_VALUE} AS value, {_MISSING} AS missing,
       (NOT {_MISSING} AND NOT {_IS_DECIMAL}) AS bad_value, k.regione_id,
       CASE WHEN {_MEASURE} IS NULL THEN 'bad_header' WHEN {_YEAR} IS NULL THEN 'bad_year'
            WHEN k.regione_id IS NULL THEN 'unknown_region'
            WHEN NOT {_MISSING} AND NOT {_IS_DECIMAL} THEN 'bad_value' END AS reason
FROM feed_lines l LEFT JOIN {_LOOKUP} k ON l.regione = k.nome"""

FEED_HEADER_MAP_SQL = f"""
SELECT header, {_REPAIRED} AS repaired, {_MEASURE} AS measure, {_SNAPSHOT} AS snapshot_column,
       count(*) AS lines
FROM feed_lines GROUP BY header"""

FEED_PARSE_SQL = f"""
SELECT file_path, line_no, {_YEAR} AS anno, regione, {_VALUE} AS valore,
       (NOT {_MISSING} AND NOT {_IS_DECIMAL}) AS bad_value
FROM feed_lines"""

FEED_QUARANTINE_SQL = f"""
SELECT file_path, line_no, received_at, anno, regione, valore, reason FROM ({_CLASSIFIED})
WHERE reason IS NOT NULL"""

FEED_UNKNOWN_REGIONS_SQL = """
SELECT regione, count(*) AS lines, count(DISTINCT file_path) AS files FROM feed_lines l
WHERE NOT EXISTS (SELECT 1 FROM territory t WHERE t.nome = l.regione)
GROUP BY regione"""

REGION_NAME_LOOKUP_SQL = f"""
SELECT d.regione, k.regione_id
FROM (SELECT DISTINCT regione FROM feed_lines WHERE regione IS NOT NULL) d
LEFT JOIN {_LOOKUP} k ON d.regione = k.nome"""

TERRITORY_NAME_CONFLICTS_SQL = """
SELECT nome, count(*) AS ids, min(id) AS chosen_id,
       list_slice(list(id ORDER BY id), 2, count(*)) AS other_ids,
       count(DISTINCT area_geografica) + CAST(bool_or(area_geografica IS NULL) AS INTEGER) > 1 AS areas_differ
FROM territory GROUP BY nome HAVING count(*) >= 2"""

TERRITORY_SEED_SQL = """
SELECT id, nome, area_geografica FROM territory
QUALIFY row_number() OVER (PARTITION BY nome ORDER BY id) = 1"""

FEED_EXACT_DUPLICATES_SQL = """
SELECT file_path, line_no, count(*) AS copies FROM feed_lines GROUP BY ALL HAVING count(*) > 1"""

FEED_QUALITY_BY_FILE_SQL = f"""
SELECT file_path, min(received_at) AS received_at, min(header) AS header,
       bool_or(indicator IS NOT NULL) AS mapped, count(*) AS lines,
       count(*) FILTER (WHERE year IS NULL) AS bad_year,
       count(*) FILTER (WHERE regione_id IS NULL) AS unknown_region,
       count(*) FILTER (WHERE bad_value) AS bad_value,
       count(*) FILTER (WHERE missing) AS missing
FROM ({_CLASSIFIED}) GROUP BY file_path"""

FEED_ARRIVAL_IDS_SQL = """
SELECT row_number() OVER (ORDER BY received_at, file_path, line_no) AS row_id, file_path, line_no
FROM feed_lines"""

FEED_SNAPSHOT_EXPORT_SQL = f"""
SELECT indicator AS measure,
       row_number() OVER (PARTITION BY indicator ORDER BY received_at, file_path, line_no) AS seq,
       nullif(anno, '') AS anno, nullif(regione, '') AS regione,
       CASE WHEN {_MISSING} THEN NULL ELSE valore END AS valore
FROM ({_CLASSIFIED}) WHERE indicator IS NOT NULL"""

FEED_LOAD_SQL = f"""
WITH bases AS (
  SELECT 'occupazione' AS indicator, (SELECT max(id) FROM labour_facts) AS base
  UNION ALL SELECT 'produttivita', (SELECT max(id) FROM productivity_facts)
  UNION ALL SELECT 'importanza_economica', (SELECT max(id) FROM value_added_facts)
)
SELECT c.indicator,
       b.base + row_number() OVER (PARTITION BY c.indicator ORDER BY received_at, file_path, line_no) AS id,
       year AS anno, regione_id, value AS valore
FROM ({_CLASSIFIED}) c JOIN bases b USING (indicator) WHERE reason IS NULL"""

FEED_REVISION_HISTORY_SQL = f"""
SELECT indicator, year AS anno, regione_id, count(*) AS deliveries, count(DISTINCT file_path) AS files,
       arg_min_null(value, (received_at, file_path, line_no)) AS first_value,
       arg_max_null(value, (received_at, file_path, line_no)) AS last_value,
       min(value) AS min_value, max(value) AS max_value,
       min(received_at) AS first_at, max(received_at) AS last_at
FROM ({_CLASSIFIED}) WHERE reason IS NULL
GROUP BY indicator, year, regione_id HAVING count(*) >= 2"""

LATE_FILE_REPORT_SQL = f"""
WITH lines AS (SELECT * FROM feed_lines WHERE NOT contains(file_path, '/revisioni/')),
files AS (SELECT file_path, min(received_at) AS received_at, count(*) AS lines,
                 regexp_extract(file_path, 'landing/([^/]+)', 1) AS feed
          FROM lines GROUP BY file_path),
years AS (SELECT file_path, {_YEAR} AS year, count(*) AS n FROM lines WHERE {_YEAR} IS NOT NULL GROUP BY ALL),
file_year AS (SELECT file_path, year FROM years
              QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY n DESC, year) = 1),
f AS (SELECT * FROM files JOIN file_year USING (file_path))
SELECT a.feed, a.file_path, a.year, a.received_at, a.lines,
       CAST(floor((epoch_us(a.received_at) - epoch_us(min(b.received_at))) / 86400000000) AS INTEGER) AS delay_days
FROM f a JOIN f b ON a.feed = b.feed AND b.year > a.year AND b.received_at < a.received_at
GROUP BY a.feed, a.file_path, a.year, a.received_at, a.lines"""


# Every line with its parsed fields, territory id and first failing check.
CLASSIFIED_LINES_SQL = _CLASSIFIED


def _grown_facts_sql(ind) -> str:
    return (f"(SELECT id, anno, regione_id, {ind.key} FROM {ind.table} UNION ALL "
            f"SELECT id, anno, regione_id, valore AS {ind.key} FROM ({FEED_LOAD_SQL}) l "
            f"WHERE l.indicator = '{ind.key}')")


# The five series over the stored facts grown by the loaded feed rows, unfilled.
END_TO_END_REFRESH_SQL = _stacked_sql({s: _series_sql(s, source=_grown_facts_sql(s.indicator)) for s in SERIES})
