"""Joins to the territory dimension.

The dimension is small next to the facts, but it grows with the data. It is
broadcast only after its row count is checked against a bound; above the
bound the join stays a shuffle join, and adaptive execution splits skewed
keys (a single territory may carry a large share of the rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may have. A dimension row is well under 200 bytes, so
# two million rows stay below a few hundred megabytes per executor.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """`broadcast(df)` when it has at most `max_rows` rows, else `df` unchanged."""
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def territory_areas(territory: DataFrame) -> DataFrame:
    """id → nome, area_geografica. Territory ids are unique."""
    return territory.select(
        F.col("id").alias("regione_id"), "nome", "area_geografica"
    )


def join_territory(facts: DataFrame, territory: DataFrame, how: str = "inner",
                   max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Facts with nome and area_geografica; unknown territory ids drop out."""
    return facts.join(bounded_broadcast(territory_areas(territory), max_rows), "regione_id", how)


def orphans(facts: DataFrame, territory: DataFrame,
            max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Fact rows whose regione_id matches no territory id."""
    ids = territory.select(F.col("id").alias("regione_id"))
    return facts.join(bounded_broadcast(ids, max_rows), "regione_id", "left_anti")


def name_lookup(territory: DataFrame) -> DataFrame:
    """nome → regione_id, the lowest id when a name is held by several ids."""
    return territory.where(F.col("nome").isNotNull()).groupBy("nome").agg(
        F.min("id").alias("regione_id")
    )


def prepared_lookup(territory: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The name lookup, pinned and size-checked once, for jobs that use it
    many times (each micro-batch of a stream)."""
    return bounded_broadcast(name_lookup(territory).checkpoint(eager=True), max_rows)


def resolve_names(df: DataFrame, name_col: str, territory: DataFrame | None = None,
                  max_rows: int = BROADCAST_ROW_LIMIT, lookup: DataFrame | None = None) -> DataFrame:
    """Adds regione_id by exact name match (case and spaces count); NULL if none."""
    if lookup is None:
        lookup = bounded_broadcast(name_lookup(territory), max_rows)
    lookup = lookup.withColumnRenamed("nome", "_lookup_name")
    joined = df.join(lookup, F.col(name_col) == F.col("_lookup_name"), "left")
    return joined.drop("_lookup_name")
