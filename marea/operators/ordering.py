"""Consecutive row numbers over a total order, for tables of any size.

`row_number()` over a window without PARTITION BY runs in a single task. Here
the rows are range-partitioned and sorted on the order key (one shuffle; the
sample-based ranges split even a hot key, because the full key is used), each
row gets `monotonically_increasing_id()` (partition index in the high bits,
position in the partition in the low 33 bits), and the numbered rows are
written to the shared folder, so every later pass sees the same numbers. The
per-partition row counts form a table with one row per partition, which is
small by construction; it is collected and its running totals are broadcast
back as offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marea.session import parts_by_size, pin

_LOW_BITS = 33
_LOW_MASK = (1 << _LOW_BITS) - 1


def _part(c: Column) -> Column:
    return F.shiftright(c, _LOW_BITS)


def indexed(df: DataFrame, order_cols: list, name: str = "_g",
            start: int | Column = 0, drop: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """`global_index` that also returns the row count."""
    spark = df.sparkSession
    sorted_rows = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id()).drop(*drop)
    with parts_by_size(spark):
        pinned = pin(sorted_rows, "ordered")
    # One row per partition of the sort: bounded by the partition count, so
    # it is collected and sent back as a small local table.
    counts = sorted(
        (r["_part"], r["_n"])
        for r in pinned.groupBy(_part(F.col("_mid")).alias("_part"))
        .agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets, running = [], 0
    for part, n in counts:
        offsets.append((part, running))
        running += n
    offsets_df = spark.createDataFrame(offsets, "_part long, _offset long")
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = pinned.withColumn("_part", _part(F.col("_mid"))).join(F.broadcast(offsets_df), "_part")
    out = out.withColumn(
        name,
        (start_col + F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_MASK)) + 1).cast("long"),
    )
    return out.drop("_part", "_offset", "_mid"), running


def global_index(df: DataFrame, order_cols: list, name: str = "_g",
                 start: int | Column = 0, drop: tuple[str, ...] = ()) -> DataFrame:
    """Adds `name` = start + 1, 2, … in the order of `order_cols`.

    Rows that tie on every order column get distinct numbers in an arbitrary
    order. The order columns should make the order total where that matters.
    Columns in `drop` only serve the order; the result is without them.
    """
    return indexed(df, order_cols, name, start, drop)[0]
