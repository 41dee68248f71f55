"""Small worked cases: gap fills and series values computed by hand.

The measures below are short runs of yearly regional values with one gap
each; territory ids and areas are set up here to group them as stated.
"""

import pytest

from marea.model import (
    LABOUR, PRODUCTIVITY, VALUE_ADDED, EMPLOYMENT_BY_AREA, PRODUCTIVITY_BY_AREA, VALUE_ADDED_BY_AREA,
    TERRITORY_SCHEMA,
)
from marea.operators.gaps import interpolate
from marea.operators.series import compute_series


def _facts(spark, ind, year, values):
    rows = [(i + 1, year, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ind.schema)


def _territory(spark, area, count):
    return spark.createDataFrame([(i + 1, f"R{i + 1}", area, f"C{i + 1}") for i in range(count)], TERRITORY_SCHEMA)


def _filled(spark, ind, values):
    df = interpolate(_facts(spark, ind, 2008, values), ind.key, ["id"])
    return [r[ind.key] for r in df.orderBy("id").collect()]


def _value(spark, series, facts, territory):
    rows = compute_series(facts, territory, series).collect()
    assert len(rows) == 1
    return rows[0][series.indicator.key]


def test_inner_gap_is_the_midpoint(spark):
    assert _filled(spark, PRODUCTIVITY, [47.2379, None, 97.8172])[1] == pytest.approx(72.52755, abs=1e-9)
    assert _filled(spark, LABOUR, [-7.09, None, -24.04])[1] == pytest.approx(-15.565, abs=1e-9)


def test_area_total_of_two_rows(spark):
    facts = _facts(spark, PRODUCTIVITY, 2000, [36.2437, 38.8866])
    total = _value(spark, PRODUCTIVITY_BY_AREA, facts, _territory(spark, "Isole", 2))
    assert total == pytest.approx(75.1303, abs=1e-9)


def test_area_total_before_and_after_filling(spark):
    values = [47.2379, None, 97.8172, 27.6521]
    territory = _territory(spark, "Nord-ovest", 4)
    facts = _facts(spark, PRODUCTIVITY, 2008, values)
    assert _value(spark, PRODUCTIVITY_BY_AREA, facts, territory) == pytest.approx(172.7072, abs=1e-9)
    filled = interpolate(facts, PRODUCTIVITY.key, ["id"])
    assert _value(spark, PRODUCTIVITY_BY_AREA, filled, territory) == pytest.approx(245.23475, abs=1e-9)


def test_area_mean_of_five_rows(spark):
    facts = _facts(spark, VALUE_ADDED, 2000, [0.09, 0.03, 0.46, 0.03, 0.18])
    assert _value(spark, VALUE_ADDED_BY_AREA, facts, _territory(spark, "Centro", 5)) == pytest.approx(0.158, abs=1e-9)


def test_area_mean_skips_the_gap_and_counts_the_filled_value(spark):
    values = [-7.09, None, -24.04, -4.96]
    territory = _territory(spark, "Nord-ovest", 4)
    facts = _facts(spark, LABOUR, 2008, values)
    assert _value(spark, EMPLOYMENT_BY_AREA, facts, territory) == pytest.approx(-12.03, abs=1e-9)
    filled = interpolate(facts, LABOUR.key, ["id"])
    assert _value(spark, EMPLOYMENT_BY_AREA, filled, territory) == pytest.approx(-12.91375, abs=1e-9)
