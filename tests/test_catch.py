"""Latest-revision rules on observations built here (values made up)."""

from marea.operators.catch import latest_revision

SCHEMA = ("dataflow string, last_update string, freq string, species string, fishreg string, unit string, "
          "geo string, time_period int, obs_value double, obs_flag string")


def _obs(spark, rows):
    full = [("DF(1.0)", lu, "A", "XAA", "ZN01", "TLW", "T1", 2001, v, None) for lu, v in rows]
    return spark.createDataFrame(full, SCHEMA)


def test_latest_update_wins_even_if_it_arrives_first(spark):
    out = latest_revision(_obs(spark, [("02/03/24 10:00:00", 5.0), ("01/03/24 10:00:00", 9.0)])).collect()
    assert [(r.obs_value, r.updated_at.year) for r in out] == [(5.0, 2024)]


def test_ties_take_the_larger_value_with_null_and_nan_lowest(spark):
    rows = [("02/03/24 10:00:00", None), ("02/03/24 10:00:00", float("nan")), ("02/03/24 10:00:00", 1.0)]
    assert latest_revision(_obs(spark, rows)).first().obs_value == 1.0


def test_exact_repeats_count_once(spark):
    rows = [("02/03/24 10:00:00", 3.0)] * 3
    assert latest_revision(_obs(spark, rows)).count() == 1
