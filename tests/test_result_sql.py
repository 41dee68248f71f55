"""Each job against its result SQL, run by DuckDB over the same tables.

The `odd` tables carry nulls, repeated rows and repeated keys.
"""

import pytest

from marea.plans import catch, corrections, deliveries, facts, feeds, maintenance, reads, requests, series, yearbook
from tests.compare import compare, duck

CASES = {
    "productivity_by_area": (series.productivity_by_area, series.PRODUCTIVITY_BY_AREA_SQL),
    "productivity_national": (series.productivity_national, series.PRODUCTIVITY_NATIONAL_SQL),
    "value_added_by_area": (series.value_added_by_area, series.VALUE_ADDED_BY_AREA_SQL),
    "employment_national": (series.employment_national, series.EMPLOYMENT_NATIONAL_SQL),
    "employment_by_area": (series.employment_by_area, series.EMPLOYMENT_BY_AREA_SQL),
    "series_refresh": (series.series_refresh, series.SERIES_REFRESH_SQL),
    "series_from_filled_facts": (series.series_from_filled_facts, series.SERIES_FROM_FILLED_FACTS_SQL),
    "series_consistency_check": (series.series_consistency_check, series.SERIES_CONSISTENCY_CHECK_SQL),
    "productivity_by_area_range": (series.productivity_by_area_range, series.PRODUCTIVITY_BY_AREA_RANGE_SQL),
    "productivity_national_range": (series.productivity_national_range, series.PRODUCTIVITY_NATIONAL_RANGE_SQL),
    "value_added_by_area_range": (series.value_added_by_area_range, series.VALUE_ADDED_BY_AREA_RANGE_SQL),
    "employment_national_range": (series.employment_national_range, series.EMPLOYMENT_NATIONAL_RANGE_SQL),
    "employment_by_area_range": (series.employment_by_area_range, series.EMPLOYMENT_BY_AREA_RANGE_SQL),
    "read_productivity": (reads.read_productivity, reads.READ_PRODUCTIVITY_SQL),
    "read_employment": (reads.read_employment, reads.READ_EMPLOYMENT_SQL),
    "read_economy": (reads.read_economy, reads.READ_ECONOMY_SQL),
    "table_year_range": (reads.table_year_range, reads.TABLE_YEAR_RANGE_SQL),
    "api_call_validation": (requests.api_call_validation, requests.API_CALL_VALIDATION_SQL),
    "api_call_row_counts": (requests.api_call_row_counts, requests.API_CALL_ROW_COUNTS_SQL),
    "fact_region_join": (facts.fact_region_join, facts.FACT_REGION_JOIN_SQL),
    "fact_orphans": (facts.fact_orphans, facts.FACT_ORPHANS_SQL),
    "fact_reload_duplicates": (facts.fact_reload_duplicates, facts.FACT_RELOAD_DUPLICATES_SQL),
    "facts_gap_fill": (facts.facts_gap_fill, facts.FACTS_GAP_FILL_SQL),
    "fill_within_region": (facts.fill_within_region, facts.FILL_WITHIN_REGION_SQL),
    "gap_runs_report": (facts.gap_runs_report, facts.GAP_RUNS_REPORT_SQL),
    "fact_table_replace_from_self": (facts.fact_table_replace_from_self, facts.FACT_TABLE_REPLACE_FROM_SELF_SQL),
    "indicator_panel": (facts.indicator_panel, facts.INDICATOR_PANEL_SQL),
    "territory_year_coverage": (facts.territory_year_coverage, facts.TERRITORY_YEAR_COVERAGE_SQL),
    "measure_outliers": (facts.measure_outliers, facts.MEASURE_OUTLIERS_SQL),
    "feed_header_map": (feeds.feed_header_map, feeds.FEED_HEADER_MAP_SQL),
    "feed_parse": (feeds.feed_parse, feeds.FEED_PARSE_SQL),
    "feed_quarantine": (feeds.feed_quarantine, feeds.FEED_QUARANTINE_SQL),
    "feed_unknown_regions": (feeds.feed_unknown_regions, feeds.FEED_UNKNOWN_REGIONS_SQL),
    "region_name_lookup": (feeds.region_name_lookup, feeds.REGION_NAME_LOOKUP_SQL),
    "territory_name_conflicts": (feeds.territory_name_conflicts, feeds.TERRITORY_NAME_CONFLICTS_SQL),
    "territory_seed": (feeds.territory_seed, feeds.TERRITORY_SEED_SQL),
    "feed_exact_duplicates": (feeds.feed_exact_duplicates, feeds.FEED_EXACT_DUPLICATES_SQL),
    "feed_quality_by_file": (feeds.feed_quality_by_file, feeds.FEED_QUALITY_BY_FILE_SQL),
    "feed_arrival_ids": (feeds.feed_arrival_ids, feeds.FEED_ARRIVAL_IDS_SQL),
    "feed_snapshot_export": (feeds.feed_snapshot_export, feeds.FEED_SNAPSHOT_EXPORT_SQL),
    "feed_load": (feeds.feed_load, feeds.FEED_LOAD_SQL),
    "end_to_end_refresh": (feeds.end_to_end_refresh, feeds.END_TO_END_REFRESH_SQL),
    "late_file_report": (feeds.late_file_report, feeds.LATE_FILE_REPORT_SQL),
    "feed_revision_history": (feeds.feed_revision_history, feeds.FEED_REVISION_HISTORY_SQL),
    "catch_latest_revision": (catch.catch_latest_revision, catch.CATCH_LATEST_REVISION_SQL),
    "catch_by_area_year": (catch.catch_by_area_year, catch.CATCH_BY_AREA_YEAR_SQL),
    "catch_area_species_panel": (catch.catch_area_species_panel, catch.CATCH_AREA_SPECIES_PANEL_SQL),
    "warehouse_after_deliveries": (deliveries.warehouse_after_deliveries, deliveries.WAREHOUSE_AFTER_DELIVERIES_SQL),
    "area_yearbook": (yearbook.area_yearbook, yearbook.AREA_YEARBOOK_SQL),
    "catch_revision_triangle": (catch.catch_revision_triangle, catch.CATCH_REVISION_TRIANGLE_SQL),
    "delivery_withdraw": (corrections.delivery_withdraw, corrections.DELIVERY_WITHDRAW_SQL),
    "feed_quarantine_recover": (corrections.feed_quarantine_recover, corrections.FEED_QUARANTINE_RECOVER_SQL),
    "feed_revision_apply": (corrections.feed_revision_apply, corrections.FEED_REVISION_APPLY_SQL),
    "reload_repair_refresh": (corrections.reload_repair_refresh, corrections.RELOAD_REPAIR_REFRESH_SQL),
    "warehouse_compact": (maintenance.warehouse_compact, maintenance.WAREHOUSE_COMPACT_SQL),
    "catch_top_species_per_year": (catch.catch_top_species_per_year, catch.CATCH_TOP_SPECIES_PER_YEAR_SQL),
    "catch_species_share": (catch.catch_species_share, catch.CATCH_SPECIES_SHARE_SQL),
    "catch_yoy_change": (catch.catch_yoy_change, catch.CATCH_YOY_CHANGE_SQL),
    "catch_unknown_geo": (catch.catch_unknown_geo, catch.CATCH_UNKNOWN_GEO_SQL),
    "catch_flag_counts": (catch.catch_flag_counts, catch.CATCH_FLAG_COUNTS_SQL),
    "catch_value_per_tonne": (catch.catch_value_per_tonne, catch.CATCH_VALUE_PER_TONNE_SQL),
    "catch_series_gap_fill": (catch.catch_series_gap_fill, catch.CATCH_SERIES_GAP_FILL_SQL),
    "catch_series_completeness": (catch.catch_series_completeness, catch.CATCH_SERIES_COMPLETENESS_SQL),
    "species_period_mean": (catch.species_period_mean, catch.SPECIES_PERIOD_MEAN_SQL),
    "catch_heavy_species_approx": (catch.catch_heavy_species_approx, catch.CATCH_HEAVY_SPECIES_APPROX_SQL),
}


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_result_sql_on_odd_tables(spark, odd_dir, odd_duck, name):
    job, sql = CASES[name]
    assert compare(job(spark, odd_dir), odd_duck, sql) == []


@pytest.mark.parametrize("name", ["productivity_by_area", "series_refresh", "feed_load", "facts_gap_fill"])
def test_matches_result_sql_on_small_tables(spark, small_dir, name):
    job, sql = CASES[name]
    assert compare(job(spark, small_dir), duck(small_dir), sql) == []
