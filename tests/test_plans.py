"""Plan shape: broadcast dimension joins, no Python in the data path,
pushed-down filters and no single-task exchange over fact rows."""

from marea.plans.reads import table_year_range
from marea.sources.tables import TableSet
from marea.operators.series import compute_series
from marea.model import PRODUCTIVITY, PRODUCTIVITY_BY_AREA
from marea.plans.facts import fill_by_position


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_joins_the_dimension_by_broadcast(spark, small_dir):
    tables = TableSet(spark, small_dir)
    plan = _plan(compute_series(tables.facts(PRODUCTIVITY), tables.territory(), PRODUCTIVITY_BY_AREA))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_year_range_reaches_the_scan(spark, small_dir):
    plan = _plan(table_year_range(spark, small_dir, "produttivita", 2005, 2010))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(anno,2005)" in plan


def test_fill_has_no_single_partition_exchange_over_facts(spark, small_dir):
    tables = TableSet(spark, small_dir)
    plan = _plan(fill_by_position(tables.facts(PRODUCTIVITY), "produttivita"))
    assert "PythonUDF" not in plan
    lines = plan.splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    for i in singles:
        # Below every single-task exchange, rows are aggregated before any scan:
        # it moves per-partition or per-bucket summaries, never fact rows.
        scan = next(j for j in range(i, len(lines)) if "Scan" in lines[j])
        assert any("Aggregate" in lines[k] for k in range(i, scan))
