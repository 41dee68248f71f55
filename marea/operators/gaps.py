"""Linear interpolation and gap runs along an order, within optional segments.

A fill needs, for every row, the nearest present value before and after it.
Frames ending in UNBOUNDED FOLLOWING cost quadratic time, and a window
without PARTITION BY runs in one task, so neither scales. Instead:

1. Rows get a dense index `_g` over (segment columns, order columns) via
   `global_index`, then a bucket `_b = (_g - 1) div bucket_rows`. Buckets
   hold exactly `bucket_rows` rows each, so a segment carrying a third of the
   table is spread over many buckets and no task is overloaded.
2. Within each (bucket, segment), two running windows (ascending and
   descending, both ending at the current row) find the nearest anchors.
3. One row per bucket records the segment at its head and tail with their
   first and last anchors. A window over that small table carries anchors
   across bucket borders; it is broadcast back. Buckets shrink below
   `bucket_rows` (not under MIN_BUCKET_ROWS) until every core has a few, and
   grow with the input so that there are at most MAX_BUCKETS buckets.

An anchor is `struct(g, v)` for a present value v at index g.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marea.functions.numeric import nan_to_null
from marea.operators.ordering import indexed
from marea.sources.tables import TASK_ROWS, spread_by_key

DEFAULT_BUCKET_ROWS = TASK_ROWS
# Most buckets a fill uses; beyond it buckets grow, so the table of bucket
# edges that is broadcast stays bounded whatever the input size.
MAX_BUCKETS = 100_000
# Fewest rows a bucket gets when buckets shrink to keep every core busy.
MIN_BUCKET_ROWS = 32768
BUCKETS_PER_CORE = 4


def _segment(segment_cols: list[str]) -> Column:
    if segment_cols:
        return F.struct(*[F.col(c) for c in segment_cols])
    return F.lit(0)


def nearest_anchors(df: DataFrame, value_col: str, order_cols: list,
                    segment_cols: list[str] | None = None,
                    bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Adds `_g`, `_prev` and `_next`: the nearest anchors at or before and at
    or after each row within its segment (NULL when there is none). NaN counts
    as missing."""
    segment_cols = list(segment_cols or [])
    value = nan_to_null(F.col(value_col))
    numbered, rows = indexed(df, [*segment_cols, *order_cols])
    cores = df.sparkSession.sparkContext.defaultParallelism
    spread = max(MIN_BUCKET_ROWS, -(-rows // (cores * BUCKETS_PER_CORE)))
    bucket_rows = max(min(int(bucket_rows), spread), -(-rows // MAX_BUCKETS))
    placed = numbered.withColumn("_b", F.expr(f"(_g - 1) div {bucket_rows}"))
    base = (
        spread_by_key(placed, rows, "_b")
        .withColumn("_seg", _segment(segment_cols))
        .withColumn("_anchor", F.when(value.isNotNull(),
                                      F.struct(F.col("_g").alias("g"), value.alias("v"))))
    )

    up = (Window.partitionBy("_b", "_seg").orderBy("_g")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    down = (Window.partitionBy("_b", "_seg").orderBy(F.desc("_g"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = (
        base.withColumn("_lprev", F.last("_anchor", ignorenulls=True).over(up))
        .withColumn("_lnext", F.last("_anchor", ignorenulls=True).over(down))
    )

    # Over plain numbers, so that every task sums up the rows it reads without sorting or moving them.
    at = F.when(value.isNotNull(), F.col("_g"))
    pieces = placed.groupBy("_b", _segment(segment_cols).alias("_seg")).agg(
        F.min("_g").alias("lo"), F.max("_g").alias("hi"),
        F.when(F.count(at) > 0, F.struct(F.min(at).alias("g"), F.min_by(value, at).alias("v"))).alias("first"),
        F.when(F.count(at) > 0, F.struct(F.max(at).alias("g"), F.max_by(value, at).alias("v"))).alias("last"),
    )
    buckets = pieces.groupBy("_b").agg(
        F.min_by(F.struct("_seg", "first"), "lo").alias("head"),
        F.max_by(F.struct("_seg", "last"), "hi").alias("tail"),
    ).select(
        "_b",
        F.col("head._seg").alias("head_seg"), F.col("head.first").alias("head_anchor"),
        F.col("tail._seg").alias("tail_seg"), F.col("tail.last").alias("tail_anchor"),
    )
    # Last anchor of a segment up to and including each bucket, and first
    # anchor from each bucket on. Segments are contiguous in `_g`.
    tail_run = (Window.partitionBy("tail_seg").orderBy("_b")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    head_run = (Window.partitionBy("head_seg").orderBy(F.desc("_b"))
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_order = Window.orderBy("_b")
    carries = (
        buckets.withColumn("cum_tail", F.last("tail_anchor", ignorenulls=True).over(tail_run))
        .withColumn("cum_head", F.last("head_anchor", ignorenulls=True).over(head_run))
        .select(
            "_b", "head_seg", "tail_seg",
            F.when(F.lag("tail_seg").over(in_order).eqNullSafe(F.col("head_seg")),
                   F.lag("cum_tail").over(in_order)).alias("prev_carry"),
            F.when(F.lead("head_seg").over(in_order).eqNullSafe(F.col("tail_seg")),
                   F.lead("cum_head").over(in_order)).alias("next_carry"),
        )
    )

    # At most MAX_BUCKETS rows.
    out = local.join(F.broadcast(carries), "_b")
    out = out.withColumn(
        "_prev", F.coalesce(F.col("_lprev"),
                            F.when(F.col("_seg").eqNullSafe(F.col("head_seg")), F.col("prev_carry"))),
    ).withColumn(
        "_next", F.coalesce(F.col("_lnext"),
                            F.when(F.col("_seg").eqNullSafe(F.col("tail_seg")), F.col("next_carry"))),
    )
    return out.drop("_b", "_seg", "_anchor", "_lprev", "_lnext",
                    "head_seg", "tail_seg", "prev_carry", "next_carry")


def linear_fill(value: Column) -> Column:
    """The filled value from `_g`, `_prev` and `_next` (see `nearest_anchors`).

    Leading gaps stay NULL, trailing gaps repeat the last value, and inner
    gaps are interpolated by position: (n.v - p.v) / (n.g - p.g) * (g - p.g) + p.v.
    """
    p, n = F.col("_prev"), F.col("_next")
    v = nan_to_null(value)
    return (
        F.when(v.isNotNull(), v)
        .when(p.isNull(), F.lit(None).cast("double"))
        .when(n.isNull(), p["v"])
        .otherwise((n["v"] - p["v"]) / (n["g"] - p["g"]) * (F.col("_g") - p["g"]) + p["v"])
    )


def interpolate(df: DataFrame, value_col: str, order_cols: list,
                segment_cols: list[str] | None = None, out_col: str | None = None,
                bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Fills `value_col` linearly by row position in `order_cols` order,
    separately in each segment. Filling twice equals filling once."""
    out_col = out_col or value_col
    anchored = nearest_anchors(df, value_col, order_cols, segment_cols, bucket_rows)
    return anchored.withColumn(out_col, linear_fill(F.col(value_col))).drop("_g", "_prev", "_next")


def gap_runs(df: DataFrame, value_col: str, order_cols: list, id_col: str,
             segment_cols: list[str] | None = None,
             bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """One row per maximal run of missing values: segment columns, first_id,
    last_id, length, before_value and after_value."""
    segment_cols = list(segment_cols or [])
    anchored = nearest_anchors(df, value_col, order_cols, segment_cols, bucket_rows)
    missing = anchored.where(nan_to_null(F.col(value_col)).isNull())
    run = F.coalesce(F.col("_prev.g"), F.lit(0)).alias("_run")
    return missing.groupBy(*segment_cols, run).agg(
        F.min_by(id_col, "_g").alias("first_id"),
        F.max_by(id_col, "_g").alias("last_id"),
        F.count(F.lit(1)).alias("length"),
        F.max(F.col("_prev.v")).alias("before_value"),
        F.max(F.col("_next.v")).alias("after_value"),
    ).drop("_run")
