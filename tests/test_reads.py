"""Year ranges and the raw-table read."""

import pytest

from marea.plans.reads import check_raw_table, read_raw_table, year_range
from marea.sources.tables import TableSet


@pytest.fixture(scope="module")
def years(spark):
    return spark.createDataFrame([(y,) for y in range(2000, 2011)], "anno int")


def _years(df):
    return sorted(r.anno for r in df.collect())


def test_both_bounds_inclusive(years):
    assert _years(year_range(years, 2003, 2006)) == [2003, 2004, 2005, 2006]


def test_reversed_bounds_give_nothing(years):
    assert _years(year_range(years, 2006, 2003)) == []


@pytest.mark.parametrize("lo,hi", [(2003, None), (None, 2006), (0, 2006), (2003, 0), (None, None)])
def test_missing_or_zero_bound_keeps_every_row(years, lo, hi):
    assert len(_years(year_range(years, lo, hi))) == 11


@pytest.mark.parametrize("name", ["economia; DROP TABLE regioni", "Economia", "produttivita ", "vendite"])
def test_unknown_table_names_are_refused(name):
    with pytest.raises(ValueError, match="unknown table"):
        check_raw_table(name)


def test_dimension_refuses_a_year_range():
    with pytest.raises(ValueError, match="no year column"):
        check_raw_table("regioni", 2003, 2006)
    assert check_raw_table("regioni") == "regioni"
    assert check_raw_table(None) == "economia"


def test_raw_table_read_of_the_dimension(spark, small_dir):
    out = read_raw_table(TableSet(spark, small_dir), "regioni")
    assert out.columns == ["id", "nome", "area_geografica", "codice"]
    assert out.count() == TableSet(spark, small_dir).territory().count()
