"""Catch observations in statistical-exchange layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marea.functions.numeric import nan_to_null, total

OBS_KEY = ["species", "fishreg", "unit", "geo", "time_period"]
SERIES_KEY = ["geo", "species", "fishreg", "unit"]
OBS_COLUMNS = ["dataflow", "last_update", "freq", "species", "fishreg", "unit", "geo",
               "time_period", "obs_value", "obs_flag"]
TONNES = "TLW"
EUROS = "EUR_T"
# Last-update stamps read as day/month/two-digit year (2000 + yy) and time.
LAST_UPDATE_PATTERN = r"^(\d\d)/(\d\d)/(\d\d) (\d\d:\d\d:\d\d)\z"


def updated_at(last_update: Column) -> Column:
    """The stamp as written, without a time zone; NULL when malformed."""
    iso = F.regexp_replace(last_update, LAST_UPDATE_PATTERN, "20$3-$2-$1 $4")
    return F.when(last_update.rlike(LAST_UPDATE_PATTERN), iso).try_cast("timestamp_ntz")


def revision_rank(df: DataFrame) -> Column:
    """Later update first; on equal times the larger value, NULL and NaN lowest.
    The remaining columns only make the choice deterministic."""
    present = F.col("obs_value").isNotNull() & ~F.isnan(F.col("obs_value"))
    return F.struct(
        F.col("updated_at"), present, F.when(present, F.col("obs_value")),
        *[F.col(c) for c in OBS_COLUMNS if c not in OBS_KEY and c in df.columns],
    )


def latest_revision(obs: DataFrame) -> DataFrame:
    """One row per observation key: its latest revision, with updated_at.

    `max_by` aggregates map-side first, so a key delivered very many times
    is reduced in every task before the shuffle.
    """
    stamped = obs.withColumn("updated_at", updated_at(F.col("last_update")))
    row = F.struct(*[F.col(c) for c in OBS_COLUMNS if c not in OBS_KEY], F.col("updated_at"))
    best = stamped.groupBy(*OBS_KEY).agg(F.max_by(row, revision_rank(stamped)).alias("_row"))
    return best.select(
        *[F.col(f"_row.{c}").alias(c) if c not in OBS_KEY else F.col(c) for c in OBS_COLUMNS],
        F.col("_row.updated_at").alias("updated_at"),
    ).select(*OBS_KEY, "dataflow", "last_update", "freq", "obs_value", "obs_flag", "updated_at")


def tonnes_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of live-weight values per key; NULL and NaN skipped, 0.0 when all are."""
    return df.where(F.col("unit") == TONNES).groupBy(*keys).agg(
        total(F.col("obs_value")).alias("tonnes")
    )


def present_value(c: str = "obs_value") -> Column:
    return nan_to_null(F.col(c))
