"""Series semantics on small frames built here."""

import pytest

from marea.model import EMPLOYMENT_NATIONAL, PRODUCTIVITY_BY_AREA, VALUE_ADDED_BY_AREA
from marea.operators.series import area_partials, compute_series

TERRITORY = [(1, "A1", "X"), (2, "A2", "X"), (3, "A3", "X"), (4, "B1", "Y"), (5, "N1", None)]


def _territory(spark):
    return spark.createDataFrame(TERRITORY, "id long, nome string, area_geografica string")


def _facts(spark, measure, rows):
    return spark.createDataFrame(rows, f"id long, anno int, regione_id long, {measure} double")


def test_national_mean_averages_rows_not_areas(spark):
    facts = _facts(spark, "occupazione", [(1, 2000, 1, 1.0), (2, 2000, 2, 2.0), (3, 2000, 3, 3.0), (4, 2000, 4, 10.0)])
    out = compute_series(facts, _territory(spark), EMPLOYMENT_NATIONAL).collect()
    assert [(r.anno, r.occupazione) for r in out] == [(2000, 4.0)]


def test_all_missing_group_sums_to_zero_and_means_null(spark):
    rows = [(1, 2001, 1, None), (2, 2001, 4, 5.0)]
    sums = compute_series(_facts(spark, "produttivita", rows), _territory(spark), PRODUCTIVITY_BY_AREA)
    assert sorted((r.area_geografica, r.produttivita) for r in sums.collect()) == [("X", 0.0), ("Y", 5.0)]
    means = compute_series(_facts(spark, "importanza_economica", rows), _territory(spark), VALUE_ADDED_BY_AREA)
    assert sorted((r.area_geografica, r.importanza_economica) for r in means.collect()) == [("X", None), ("Y", 5.0)]


def test_null_area_and_unknown_territory_drop_out_of_area_series(spark):
    rows = [(1, 2002, 5, 3.0), (2, 2002, 99, 4.0), (3, 2002, 1, 2.0)]
    out = compute_series(_facts(spark, "produttivita", rows), _territory(spark), PRODUCTIVITY_BY_AREA)
    assert [(r.area_geografica, r.produttivita) for r in out.collect()] == [("X", 2.0)]


def test_sums_do_not_depend_on_partitioning(spark):
    rows = [(i, 2000, 1 + i % 4, 0.1 * (i % 97) + 1e-4 * i) for i in range(3000)]
    facts = _facts(spark, "produttivita", rows)
    first = compute_series(facts.repartition(1), _territory(spark), PRODUCTIVITY_BY_AREA).collect()
    second = compute_series(facts.repartition(13), _territory(spark), PRODUCTIVITY_BY_AREA).collect()
    for a, b in zip(sorted(first), sorted(second), strict=True):
        assert a[:-1] == b[:-1] and a[-1] == pytest.approx(b[-1], rel=1e-12)


def test_facts_are_summed_up_before_they_are_dealt_out(spark):
    """With a small dimension, rows per year and area are shuffled, not per territory."""
    facts = _facts(spark, "produttivita", [(i, 2000 + i % 2, 1 + i % 6, float(i)) for i in range(60)]).repartition(3)
    small, large = (area_partials(facts, _territory(spark), "produttivita", limit) for limit in (5, 4))
    assert sorted(map(str, small.collect())) == sorted(map(str, large.collect())) and small.count() == 4
    plan = small._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and "Aggregate [anno" in plan and "strategy=broadcast" in plan
