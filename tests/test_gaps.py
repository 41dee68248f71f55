"""Interpolation and gap runs on small frames built here."""

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marea.operators.gaps import gap_runs, interpolate, nearest_anchors
from marea.sources import tables


def _frame(spark, values, ids=None, segments=None):
    ids = ids or list(range(1, len(values) + 1))
    segments = segments or [0] * len(values)
    rows = [(i, s, v) for i, s, v in zip(ids, segments, values)]
    return spark.createDataFrame(rows, "id long, seg int, v double")


def _filled(spark, values, bucket_rows=1 << 20, **kw):
    df = interpolate(_frame(spark, values, **kw), "v", ["id"], bucket_rows=bucket_rows)
    return [r["v"] for r in df.orderBy("id").collect()]


@pytest.mark.parametrize("bucket_rows", [1, 2, 3, 1 << 20])
def test_fills_inner_and_trailing_gaps_keeps_leading(spark, bucket_rows):
    assert _filled(spark, [None, 1.0, None, None, 7.0, None], bucket_rows) == [None, 1.0, 3.0, 5.0, 7.0, 7.0]


def test_position_counts_not_id_distance(spark):
    assert _filled(spark, [0.0, None, 10.0], ids=[1, 2, 100]) == [0.0, 5.0, 10.0]


def test_all_missing_and_empty(spark):
    assert _filled(spark, [None, None, None]) == [None, None, None]
    empty = spark.createDataFrame([], "id long, seg int, v double")
    assert interpolate(empty, "v", ["id"]).count() == 0


def test_nan_counts_as_missing(spark):
    assert _filled(spark, [1.0, float("nan"), 3.0]) == [1.0, 2.0, 3.0]


def test_filling_twice_equals_once(spark):
    df = _frame(spark, [None, 2.0, None, 8.0, None, None, 1.0, None])
    once = interpolate(df, "v", ["id"], bucket_rows=3)
    twice = interpolate(once, "v", ["id"], bucket_rows=2)
    assert [r.v for r in once.orderBy("id").collect()] == [r.v for r in twice.orderBy("id").collect()]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_pandas_for_any_bucket_size(spark, seed):
    rnd = random.Random(seed)
    values = [None if rnd.random() < 0.6 else round(rnd.uniform(-50, 50), 2) for _ in range(200)]
    expected = pd.Series(values, dtype="float64").interpolate(method="linear", limit_area=None)
    # Leading gaps stay missing, as pandas leaves them.
    for bucket_rows in (1, 7, 64, 1 << 20):
        got = _filled(spark, values, bucket_rows)
        for g, e in zip(got, expected):
            assert (g is None and math.isnan(e)) or math.isclose(g, e, rel_tol=1e-12, abs_tol=1e-12)


def test_segments_fill_separately_and_span_buckets(spark):
    values = [None, 1.0, None, 3.0, None, 10.0, None, None, 40.0, None]
    segs = [1, 1, 1, 1, 1, 2, 2, 2, 2, 2]
    df = _frame(spark, values, segments=segs)
    for bucket_rows in (1, 2, 3, 100):
        out = interpolate(df, "v", ["id"], ["seg"], bucket_rows=bucket_rows)
        got = [r.v for r in out.orderBy("id").collect()]
        assert got == [None, 1.0, 2.0, 3.0, 3.0, 10.0, 20.0, 30.0, 40.0, 40.0]


def test_gap_runs(spark):
    df = _frame(spark, [None, 1.0, None, None, 7.0, None], ids=[10, 20, 30, 40, 50, 60])
    runs = gap_runs(df, "v", ["id"], "id", bucket_rows=2).orderBy("first_id").collect()
    assert [(r.first_id, r.last_id, r.length, r.before_value, r.after_value) for r in runs] == [
        (10, 10, 1, None, 1.0), (30, 40, 2, 1.0, 7.0), (60, 60, 1, 7.0, None)]


def test_segments_spread_over_many_tasks_fill_alike(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 20)
    rows = [(name, i, None if i % 3 else float(i * slope)) for name, slope in (("a", 1), ("b", -2)) for i in range(100)]
    df = spark.createDataFrame(rows, "name string, year int, v double")
    anchored = nearest_anchors(df, "v", ["year"], ["name"], bucket_rows=5)
    assert anchored.rdd.getNumPartitions() == 10
    found = {(r.name_, r.year): r.v for r in interpolate(df, "v", ["year"], ["name"], bucket_rows=5).withColumnRenamed("name", "name_").collect()}
    assert found == {(name, i): i * slope for name, slope in (("a", 1), ("b", -2)) for i in range(100)}


def test_rows_are_dealt_out_once(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 10)
    facts = spark.range(200).select("id", F.when(F.col("id") % 7 == 0, F.col("id").cast("double")).alias("v"))
    filled = interpolate(facts, "v", ["id"])
    assert filled._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") == 1
    assert all(r.v == min(r.id, 196) for r in filled.collect())
