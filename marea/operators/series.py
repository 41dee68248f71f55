"""Yearly totals and means per macro-area and nation.

Facts are joined to the dimension and reduced once to exact partial sums and
counts per (anno, area_geografica), NULL areas included. Both the by-area and
the national series derive from that small table, so the facts are read once
per measure and the national level aggregates territory rows, never area
results. Partial aggregation runs map-side, so only a few rows per year and
area cross the shuffle however many facts there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marea.functions.numeric import mean_from_parts, present_count, present_sum
from marea.model import SERIES, Indicator, Series
from marea.operators.joins import BROADCAST_ROW_LIMIT, territory_areas


def area_partials(facts: DataFrame, territory: DataFrame, measure: str, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """anno, area_geografica, _sum, _n (present values).

    Facts meet a broadcast dimension first, so that every task reduces its own to
    a row per year and area. Where the dimension is too large for that, they are
    reduced to a row per year and territory before a join by shuffle."""
    v = F.col(measure)
    parts = present_sum(v).alias("_sum"), present_count(v).alias("_n")
    if territory.count() <= max_rows:
        return facts.join(F.broadcast(territory_areas(territory)), "regione_id").groupBy("anno", "area_geografica").agg(*parts)
    by_territory = facts.groupBy("anno", "regione_id").agg(*parts)
    return by_territory.join(territory_areas(territory), "regione_id").groupBy("anno", "area_geografica").agg(
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n")
    )


def series_from_partials(partials: DataFrame, series: Series) -> DataFrame:
    if series.by_area:
        grouped = partials.where(F.col("area_geografica").isNotNull())
    else:
        grouped = partials.groupBy("anno").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    if series.how == "sum":
        value = F.coalesce(F.col("_sum").cast("double"), F.lit(0.0))
    else:
        value = mean_from_parts(F.col("_sum"), F.col("_n"))
    return grouped.select(*series.keys, value.alias(series.indicator.key))


def compute_series(facts: DataFrame, territory: DataFrame, series: Series) -> DataFrame:
    return series_from_partials(area_partials(facts, territory, series.indicator.key), series)


def all_series(facts_by_indicator: dict[Indicator, DataFrame], territory: DataFrame,
               pin: bool = True) -> dict[str, DataFrame]:
    """The five series; each measure's partials are computed once and pinned."""
    partials = {}
    for ind, facts in facts_by_indicator.items():
        p = area_partials(facts, territory, ind.key)
        partials[ind.key] = p.checkpoint(eager=True) if pin else p
    return {
        s.name: series_from_partials(partials[s.indicator.key], s)
        for s in SERIES if s.indicator.key in partials
    }


def stack_series(series_frames: dict[str, DataFrame]) -> DataFrame:
    """series, anno, area_geografica (NULL for national), value."""
    parts = []
    for s in SERIES:
        if s.name not in series_frames:
            continue
        df = series_frames[s.name]
        area = F.col("area_geografica") if s.by_area else F.lit(None).cast("string")
        parts.append(df.select(
            F.lit(s.name).alias("series"), "anno", area.alias("area_geografica"),
            F.col(s.indicator.key).alias("value"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
