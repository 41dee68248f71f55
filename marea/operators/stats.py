"""Exact order statistics, line fits and the two-way effects fit.

Exact medians sort the values once over the whole table (`global_index`),
so a group holding a third of all rows is spread over many tasks instead of
being collected into one. Line fits reduce each group to a handful of sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marea.operators.joins import bounded_broadcast
from marea.operators.ordering import global_index


def exact_median(df: DataFrame, group_cols: list[str], value_col: str, tie_col: str,
                 out_col: str = "median") -> DataFrame:
    """group columns, n (non-null values) and the median (the mean of the two
    middle values for an even count)."""
    values = df.where(F.col(value_col).isNotNull()).select(*group_cols, value_col, tie_col)
    ranked = global_index(values, [*group_cols, value_col, tie_col])
    sizes = ranked.groupBy(*group_cols).agg(F.min("_g").alias("_g0"), F.count(F.lit(1)).alias("n"))
    middle = sizes.select(
        *group_cols, "n",
        F.explode(F.array_distinct(F.array(
            F.col("_g0") + F.expr("(n - 1) div 2"), F.col("_g0") + F.expr("n div 2"),
        ))).alias("_g"),
    )
    # Equi-join on the unique index: no key can be hot.
    picked = ranked.select("_g", value_col).join(middle, "_g")
    return picked.groupBy(*group_cols, "n").agg(F.avg(value_col).alias(out_col))


def line_fit(df: DataFrame, group_cols: list[str], x: str, y: str) -> DataFrame:
    """Least-squares fit y = intercept + slope·x per group: n, slope,
    intercept, r2 (NULL when y is constant) and mean_y."""
    yc, xc = F.col(y).cast("double"), F.col(x).cast("double")
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(yc, xc).alias("slope"),
        F.regr_intercept(yc, xc).alias("intercept"),
        F.when(F.var_pop(yc) == 0, F.lit(None).cast("double"))
        .otherwise(F.regr_r2(yc, xc)).alias("r2"),
        F.avg(yc).alias("mean_y"),
    )


def bernoulli_keep(key: Column, fraction: float, seed: int) -> Column:
    """Keeps a row with probability `fraction`, decided by a hash of its key
    and the seed, so the draw repeats for any partitioning."""
    mask = (1 << 53) - 1
    u = F.xxhash64(F.lit(seed), key).bitwiseAND(F.lit(mask)).cast("double") / float(1 << 53)
    return u < F.lit(float(fraction))


def two_way_effects(values: DataFrame, unit: str, period: str, value: str,
                    tolerance: float = 1e-9, max_rounds: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """Fits value ≈ t[unit] + y[period] by alternating means, starting from t = 0.

    The rows are reduced once to (unit, period, count, sum) cells and
    partitioned by unit, so each round is one pass with a per-unit window
    (no shuffle) and a per-period partial aggregate. Only the period effects,
    one number per period, come to the driver each round; the round stops
    when none moves by more than `tolerance` (unit effects then move by no
    more, as each is a weighted mean of them). Returns (unit effects, period
    effects) as DataFrames with columns (unit, t) and (period, y).
    """
    spark = values.sparkSession
    cells = (
        values.where(F.col(value).isNotNull())
        .groupBy(unit, period)
        .agg(F.count(F.lit(1)).cast("double").alias("c"), F.sum(value).alias("s"))
        .repartition(unit)
        .checkpoint(eager=True)
    )
    per_unit = Window.partitionBy(unit)

    def period_effects(y_df: DataFrame | None) -> dict:
        rows = cells if y_df is None else cells.join(F.broadcast(y_df), period)
        if y_df is None:
            resid = F.col("s")
        else:
            t = (F.sum("s").over(per_unit) - F.sum(F.col("c") * F.col("y")).over(per_unit)) / F.sum("c").over(per_unit)
            rows = rows.withColumn("_t", t)
            resid = F.col("s") - F.col("c") * F.col("_t")
        agg = rows.groupBy(period).agg((F.sum(resid) / F.sum("c")).alias("y"))
        return {r[period]: r["y"] for r in agg.collect()}

    def as_frame(effects: dict) -> DataFrame:
        return spark.createDataFrame(list(effects.items()), f"{period} int, y double")

    y = period_effects(None)  # t = 0
    for _ in range(max_rounds):
        y_new = period_effects(as_frame(y))
        moved = max((abs(y_new[k] - y.get(k, 0.0)) for k in y_new), default=0.0)
        y = y_new
        if moved <= tolerance:
            break
    else:
        raise RuntimeError(f"two-way fit did not settle within {max_rounds} rounds")

    y_df = as_frame(y)
    t_df = cells.join(F.broadcast(y_df), period).groupBy(unit).agg(
        ((F.sum("s") - F.sum(F.col("c") * F.col("y"))) / F.sum("c")).alias("t")
    )
    return t_df, y_df


def semi_join_known(df: DataFrame, key: str, known: DataFrame, known_key: str) -> DataFrame:
    ids = known.select(F.col(known_key).alias(key))
    return df.join(bounded_broadcast(ids), key, "left_semi")
