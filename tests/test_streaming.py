"""Streaming jobs over landing files written here; lines and values are made up."""

import datetime

from pyspark.sql import functions as F
from marea.operators.catch import latest_revision
from marea.session import fresh_dir, path_exists
from marea.streaming.catch import stream_latest_revisions
from marea.streaming.feeds import  stream_latest_values
from marea.operators.series import stack_series
from marea.streaming.keyed import KeyedTable
from marea.streaming.sources import landing_stream

LINE_SCHEMA = ("file_path string, line_no int, received_at timestamp_ntz, header string, "
               "anno string, regione string, valore string")
PROD = "Produttività in migliaia di euro"
T0 = datetime.datetime(2024, 1, 1)


def _territory(spark):
    return spark.createDataFrame([(1, "Porto Xa", "Levante", "T1"), (2, "Capo Yb", "Ponente", "T2")],
                                 "id long, nome string, area_geografica string, codice string")


def _file(spark, folder, k, rows):
    """Lands one delivered file as its own Parquet file."""
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _feed_rows(k):
    when = T0 + datetime.timedelta(days=k)
    return [(f"landing/produttivita/b{k}.csv", n, when, PROD, str(2000 + n), "Porto Xa" if n % 2 else "Capo Yb",
             "NA" if n == 3 else f"{k}.{n}") for n in range(2, 6)] + [
        (f"landing/produttivita/b{k}.csv", 6, when, PROD, "20x1", "Porto Xa", "1")]


def test_latest_values_take_the_last_arrival_even_when_missing(spark):
    landing, ckpt = fresh_dir(spark, "t-landing"), fresh_dir(spark, "t-ckpt")
    first = [("landing/produttivita/a.csv", 2, T0, PROD, "2001", "Porto Xa", "5")]
    later = [("landing/produttivita/b.csv", 2, T0 + datetime.timedelta(days=1), PROD, "2001", "Porto Xa", "n.d.")]
    _file(spark, landing, 0, first)
    _file(spark, landing, 1, later)
    table = KeyedTable(spark, fresh_dir(spark, "t-keyed"), ["indicator", "anno", "regione_id"])
    stream = landing_stream(spark, landing, spark.createDataFrame([], LINE_SCHEMA).schema, files_per_batch=1)
    stream_latest_values(stream, _territory(spark), table, ckpt)
    row = table.read().first()
    assert (row.value, row.versions, row.file_path) == (None, 2, "landing/produttivita/b.csv")


def test_catch_stream_matches_batch_for_out_of_order_arrival(spark):
    schema = ("dataflow string, last_update string, freq string, species string, fishreg string, unit string, "
              "geo string, time_period int, obs_value double, obs_flag string")
    rows = [("DF", f"0{d}/03/24 10:00:00", "A", "XAA", "ZN01", "TLW", f"T{g}", 2001, float(d * 10 + g), None)
            for d in (3, 1, 2) for g in range(3)]
    landing, ckpt = fresh_dir(spark, "t-landing"), fresh_dir(spark, "t-ckpt")
    for i in range(3):
        spark.createDataFrame(rows[3 * i:3 * i + 3], schema).coalesce(1).write.mode("append").parquet(landing)
    table = KeyedTable(spark, fresh_dir(spark, "t-keyed"), ["species", "fishreg", "unit", "geo", "time_period"])
    stream = landing_stream(spark, landing, spark.createDataFrame([], schema).schema, files_per_batch=1)
    stream_latest_revisions(stream, table, ckpt)
    assert not path_exists(spark, f"{ckpt}/state")
    got = sorted((r.geo, r.obs_value) for r in table.read().collect())
    expected = sorted((r.geo, r.obs_value) for r in latest_revision(spark.createDataFrame(rows, schema)).collect())
    assert got == expected == [("T0", 30.0), ("T1", 31.0), ("T2", 32.0)]


def test_replaying_a_batch_applies_it_once(spark):
    table = KeyedTable(spark, fresh_dir(spark, "t-keyed"), ["k"])
    batch = spark.createDataFrame([(1, 5.0), (2, 6.0)], "k int, v double")
    table.write_batch(batch, 0)
    table.write_batch(batch, 0)
    table.write_batch(spark.createDataFrame([(1, 7.0)], "k int, v double"), 1)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, 7.0), (2, 6.0)]


def test_counts_add_up_and_the_highest_rank_stays(spark):
    table = KeyedTable(spark, fresh_dir(spark, "t-keyed"), ["k"])
    schema = "k int, v string, _rank struct<at: int>, _counts struct<n: bigint>"
    for batch_id, rows in enumerate([[(1, "new", (9,), (2,)), (2, None, (1,), (1,))], [(1, "old", (3,), (5,))]]):
        for _ in range(2):
            table.write_batch(spark.createDataFrame(rows, schema), batch_id)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "new", 7), (2, None, 1)]


def test_latest_values_keep_no_streaming_state(spark):
    landing, ckpt = fresh_dir(spark, "t-landing"), fresh_dir(spark, "t-ckpt")
    table = KeyedTable(spark, fresh_dir(spark, "t-keyed"), ["indicator", "anno", "regione_id"])
    for k in (1, 0):
        _file(spark, landing, k, _feed_rows(k))
        stream = landing_stream(spark, landing, spark.createDataFrame([], LINE_SCHEMA).schema, files_per_batch=1)
        stream_latest_values(stream, _territory(spark), table, ckpt)
    assert sorted((r.anno, r.value, r.versions) for r in table.read().collect()) == [(2002, 1.2, 2), (2003, None, 2), (2004, 1.4, 2), (2005, 1.5, 2)]
    assert not path_exists(spark, f"{ckpt}/state")


def _series(frames):
    return sorted((r.series, r.anno, r.area_geografica or "", r.value) for r in stack_series(frames).collect())
