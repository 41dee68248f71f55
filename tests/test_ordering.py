"""Consecutive numbering over a total order."""

from pyspark.sql import functions as F

from marea.operators.ordering import global_index


def test_numbers_are_consecutive_for_any_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    for parts in (1, 3, 17):
        out = global_index(df.repartition(parts), ["k"], name="n", start=100)
        rows = out.orderBy("k").collect()
        assert [r.n for r in rows] == list(range(101, 5101))
        assert [r.k for r in rows] == list(range(5000))


def test_empty_input(spark):
    assert global_index(spark.range(0), ["id"]).count() == 0


def test_tasks_follow_the_size_of_the_table(spark):
    """One shuffle partition in the session does not put the whole sort into one task."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        numbered = global_index(spark.range(300_000).select(F.sha2(F.col("id").cast("string"), 256).alias("key")), ["key"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(numbered.inputFiles()) > 1
    found = numbered.agg(F.min("_g"), F.max("_g"), F.countDistinct("_g")).first()
    assert tuple(found) == (1, 300_000, 300_000)
