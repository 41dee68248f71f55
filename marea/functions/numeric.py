"""Sums and means that skip missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """Missing values arrive as NULL or NaN; treat both as NULL."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def present_sum(c: Column) -> Column:
    """Sum of the non-missing values; NULL when there are none."""
    return F.sum(nan_to_null(c))


def total(c: Column) -> Column:
    """Sum of the non-missing values; 0.0 when all are missing."""
    return F.coalesce(present_sum(c), F.lit(0.0))


def present_count(c: Column) -> Column:
    return F.count(nan_to_null(c))


def mean(c: Column) -> Column:
    """Unweighted mean of the non-missing values; NULL when all are missing."""
    return mean_from_parts(present_sum(c), present_count(c))


def mean_from_parts(sum_col: Column, count_col: Column) -> Column:
    """Mean from a sum and a count kept by a partial aggregate."""
    return sum_col / F.nullif(count_col, F.lit(0))
