"""Spreading under-split inputs before CPU-heavy parsing."""

from marea.sources import tables
from marea.sources.tables import spread_input


def test_a_single_split_input_is_spread_over_the_cores(spark, scratch):
    path = f"{scratch}/one_file"
    spark.range(1000).coalesce(1).write.parquet(path)
    one = spark.read.parquet(path)
    assert one.rdd.getNumPartitions() == 1
    spread = spread_input(one)
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in spread.collect()) == list(range(1000))


def test_an_input_split_over_the_cores_is_left_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 1000, 1, cores)
    assert spread_input(df) is df


def test_large_tables_are_cut_into_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 10)
    rows = spark.range(1000)
    assert tables.spread_by_key(rows, 1000, "id").rdd.getNumPartitions() == 100
    assert tables.spread_by_key(rows, 20, "id") is rows
