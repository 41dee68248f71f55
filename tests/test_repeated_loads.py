"""Later deliveries, other streams and repeated refreshes keep every row. The names and values are made up."""

import datetime

import pytest
from pyspark.sql import functions as F

from marea.functions.numeric import total
from marea.model import INDICATORS
from marea.operators.feeds import require_known_regions
from marea.plans.feeds import end_to_end_refresh, warehouse_with_stored_facts
from marea.sources.tables import TableSet


def delivery(spark, day, names, file="a"):
    rows = [(f"landing/produttivita/{day}/{file}.csv", i + 2, datetime.datetime(2024, 1, day), INDICATORS[0].header, "2015", n, "1.5")
            for i, n in enumerate(names)]
    return spark.createDataFrame(
        rows, "file_path string, line_no int, received_at timestamp_ntz, header string, anno string, regione string, valore string")


@pytest.fixture()
def territory(spark):
    return spark.createDataFrame([(1, "Uno", "A", "u"), (2, "Due", "B", "d")], "id long, nome string, area_geografica string, codice string")


def test_all_unknown_names_are_listed(spark, territory):
    lines = delivery(spark, 1, [f"Ignoto {i}" for i in range(25)] + ["Uno"])
    with pytest.raises(ValueError, match="25 names") as error:
        require_known_regions(lines, territory)
    assert spark.read.parquet(str(error.value).rsplit(" ", 1)[1]).count() == 25


def test_repeated_refresh_returns_the_same_series(spark, small_dir):
    warehouse = warehouse_with_stored_facts(spark, TableSet(spark, small_dir), None)
    runs = [{(r.series, r.anno, r.area_geografica): r.value for r in end_to_end_refresh(spark, small_dir, warehouse).collect()}
            for _ in range(2)]
    assert runs[0].keys() == runs[1].keys()
    for key, value in runs[0].items():
        assert runs[1][key] == (None if value is None else pytest.approx(value))


def test_small_values_are_not_cut(spark):
    assert spark.range(1000).select(F.lit(4e-7).alias("v")).agg(total(F.col("v"))).first()[0] == pytest.approx(4e-4)
