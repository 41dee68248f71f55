"""Parsing, checking and numbering delivered feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marea.functions.feeds import (
    header_measure, header_snapshot_column, is_bad_value, is_missing_value,
    parse_value, parse_year, repair_header,
)
from marea.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast, resolve_names
from marea.operators.ordering import global_index
from marea.session import pin
from marea.sources.tables import spread_input

ARRIVAL_ORDER = ["received_at", "file_path", "line_no"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Adds repaired, indicator, snapshot_column, year, value, missing and bad_value.

    Parsing is the CPU-heavy step, so an input in fewer splits than there are
    cores is spread first.
    """
    repaired = repair_header(F.col("header"))
    return spread_input(lines).select(
        "*",
        repaired.alias("repaired"),
        header_measure(repaired).alias("indicator"),
        header_snapshot_column(repaired).alias("snapshot_column"),
        parse_year(F.col("anno")).alias("year"),
        parse_value(F.col("valore")).alias("value"),
        is_missing_value(F.col("valore")).alias("missing"),
        is_bad_value(F.col("valore")).alias("bad_value"),
    )


def classify_lines(lines: DataFrame, territory: DataFrame | None,
                   max_rows: int = BROADCAST_ROW_LIMIT, lookup: DataFrame | None = None) -> DataFrame:
    """Parsed lines with regione_id and `reason`, the first check that fails
    (bad_header, bad_year, unknown_region, bad_value), NULL when loadable."""
    resolved = resolve_names(parse_lines(lines), "regione", territory, max_rows, lookup)
    reason = (
        F.when(F.col("indicator").isNull(), "bad_header")
        .when(F.col("year").isNull(), "bad_year")
        .when(F.col("regione_id").isNull(), "unknown_region")
        .when(F.col("bad_value"), "bad_value")
    )
    return resolved.withColumn("reason", reason)


def accepted_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def latest_lines(accepted: DataFrame) -> DataFrame:
    """Per indicator, year and territory, the accepted line that arrived last,
    with its value even when that is missing. Repeated lines change nothing."""
    order = F.struct(*ARRIVAL_ORDER)
    return accepted.groupBy("indicator", "year", "regione_id").agg(
        F.max_by(F.struct("value", *ARRIVAL_ORDER), order).alias("_line")
    ).select("indicator", "year", "regione_id", "_line.*")


def number_per_indicator(accepted: DataFrame, bases: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Ids per indicator: the indicator's base (stored maximum) + 1, 2, … in
    arrival order. `bases` has one row per indicator: indicator, _base. Columns
    named in `keep` stay. The numbered rows are stored, so they can be read repeatedly."""
    cols = dict.fromkeys(["indicator", *ARRIVAL_ORDER, "year", "regione_id", "value", *keep])
    unused = tuple(c for c in ARRIVAL_ORDER if c not in ("received_at", *keep))
    indexed = global_index(accepted.select(*cols), ["indicator", *ARRIVAL_ORDER], drop=unused)
    # One row per indicator, found once for all reads.
    firsts = indexed.groupBy("indicator").agg(F.min("_g").alias("_g0")).collect()
    firsts = accepted.sparkSession.createDataFrame(firsts, "indicator string, _g0 long")
    starts = F.broadcast(firsts.join(F.broadcast(bases), "indicator", "left"))
    out = indexed.join(starts, "indicator")
    return out.select(
        "indicator",
        (F.coalesce(F.col("_base"), F.lit(0)) + F.col("_g") - F.col("_g0") + 1).cast("long").alias("id"),
        F.col("year").alias("anno"), "regione_id", F.col("value").alias("valore"),
        "received_at", *keep,
    )


def unknown_regions(lines: DataFrame, territory: DataFrame,
                    max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Distinct raw names (NULL included) equal to no territory name: regione, lines, files."""
    names = territory.select(F.col("nome").alias("regione")).where(F.col("regione").isNotNull()).distinct()
    unknown = lines.join(bounded_broadcast(names, max_rows), "regione", "left_anti")
    return unknown.groupBy("regione").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("file_path").alias("files")
    )


def require_known_regions(lines: DataFrame, territory: DataFrame, shown: int = 20) -> None:
    """A strict load's pre-check: fails before any write when names are
    unknown. The error shows the first ones, how many there are, and the
    folder that lists them all, since their number grows with the delivery."""
    unknown = pin(unknown_regions(lines, territory), "unknown-regions")
    count = unknown.count()
    if count:
        folder = unknown.inputFiles()[0].rsplit("/", 1)[0]
        first = ", ".join(repr(r["regione"]) for r in unknown.orderBy("regione").limit(shown).collect())
        raise ValueError(f"feed names no territory: {first}; {count} names in all, listed in {folder}")


def delivery_mark(lines: DataFrame) -> str:
    """A short text that tells deliveries apart by content, whatever the order of their lines."""
    row = lines.select(F.xxhash64(*lines.columns).alias("h")).agg(
        F.count("*").alias("n"), F.bit_xor("h").alias("x"), F.sum(F.pmod("h", F.lit(1 << 31))).alias("s")).first()
    return f"{row['n']}-{(row['x'] or 0) % (1 << 64):016x}-{row['s'] or 0:x}"
