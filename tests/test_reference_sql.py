"""Every job with an exact answer equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from nearstation.jobs import analysis, analysis_sql, catalog, catalog_sql, daily, daily_sql, search, search_sql
from tests.conftest import compare_with_sql, data_dir, duck

# Job and reference SQL per query.
CASES = {
    "scan_stations": (catalog.scan_stations, catalog_sql.SCAN_STATIONS_SQL),
    "scan_inventory": (catalog.scan_inventory, catalog_sql.SCAN_INVENTORY_SQL),
    "join_station_inventory": (catalog.join_station_inventory, catalog_sql.JOIN_STATION_INVENTORY_SQL),
    "filter_elements": (catalog.filter_elements, catalog_sql.FILTER_ELEMENTS_SQL),
    "profile_element_sets": (catalog.profile_element_sets, catalog_sql.PROFILE_ELEMENT_SETS_SQL),
    "write_catalog": (catalog.write_catalog, catalog_sql.WRITE_CATALOG_SQL),
    "scan_catalog": (catalog.scan_catalog, catalog_sql.SCAN_CATALOG_SQL),
    "build_catalog": (catalog.build_catalog, catalog_sql.BUILD_CATALOG_SQL),
    "filter_active": (catalog.filter_active, catalog_sql.FILTER_ACTIVE_SQL),
    "filter_long_record": (catalog.filter_long_record, catalog_sql.FILTER_LONG_RECORD_SQL),
    "station_labels": (catalog.station_labels, catalog_sql.STATION_LABELS_SQL),
    "coordinate_mismatch_audit": (catalog.coordinate_mismatch_audit, catalog_sql.COORDINATE_MISMATCH_AUDIT_SQL),
    "duplicate_station_lines": (catalog.duplicate_station_lines, catalog_sql.DUPLICATE_STATION_LINES_SQL),
    "merge_daily_deliveries": (daily.merge_daily_deliveries, daily_sql.MERGE_DAILY_DELIVERIES_SQL),
    "validate_daily_rows": (daily.validate_daily_rows, daily_sql.VALIDATE_DAILY_ROWS_SQL),
    "null_sentinels": (daily.null_sentinels, daily_sql.NULL_SENTINELS_SQL),
    "derive_tmid": (daily.derive_tmid, daily_sql.DERIVE_TMID_SQL),
    "convert_units": (daily.convert_units, daily_sql.CONVERT_UNITS_SQL),
    "calendar_parts": (daily.calendar_parts, daily_sql.CALENDAR_PARTS_SQL),
    "monthly_valid_counts": (daily.monthly_valid_counts, daily_sql.MONTHLY_VALID_COUNTS_SQL),
    "yearly_completeness": (daily.yearly_completeness, daily_sql.YEARLY_COMPLETENESS_SQL),
    "yearly_completeness_documented": (daily.yearly_completeness_documented, daily_sql.YEARLY_COMPLETENESS_DOCUMENTED_SQL),
    "kept_years": (daily.kept_years, daily_sql.KEPT_YEARS_SQL),
    "filter_complete_years": (daily.filter_complete_years, daily_sql.FILTER_COMPLETE_YEARS_SQL),
    "dropped_years_audit": (daily.dropped_years_audit, daily_sql.DROPPED_YEARS_AUDIT_SQL),
    "clean_daily": (daily.clean_daily, daily_sql.CLEAN_DAILY_SQL),
    "record_summary": (daily.record_summary, daily_sql.RECORD_SUMMARY_SQL),
    "gate_recent": (daily.gate_recent, daily_sql.GATE_RECENT_SQL),
    "gate_trend": (daily.gate_trend, daily_sql.GATE_TREND_SQL),
    "gate_baseline": (daily.gate_baseline, daily_sql.GATE_BASELINE_SQL),
    "station_verdict": (daily.station_verdict, daily_sql.STATION_VERDICT_SQL),
    "station_verdict_documented": (daily.station_verdict_documented, daily_sql.STATION_VERDICT_DOCUMENTED_SQL),
    "gate_failure_breakdown": (daily.gate_failure_breakdown, daily_sql.GATE_FAILURE_BREAKDOWN_SQL),
    "orphan_observations": (daily.orphan_observations, daily_sql.ORPHAN_OBSERVATIONS_SQL),
    "inventory_vs_observed": (daily.inventory_vs_observed, daily_sql.INVENTORY_VS_OBSERVED_SQL),
    "late_rows_report": (daily.late_rows_report, daily_sql.LATE_ROWS_REPORT_SQL),
    "delivery_revisions": (daily.delivery_revisions, daily_sql.DELIVERY_REVISIONS_SQL),
    "replayed_batches": (daily.replayed_batches, daily_sql.REPLAYED_BATCHES_SQL),
    "build_requests": (search.build_requests, search_sql.BUILD_REQUESTS_SQL),
    "filter_bounding_box": (search.filter_bounding_box, search_sql.FILTER_BOUNDING_BOX_SQL),
    "join_points_in_box": (search.join_points_in_box, search_sql.JOIN_POINTS_IN_BOX_SQL),
    "pair_distances": (search.pair_distances, search_sql.PAIR_DISTANCES_SQL),
    "nearest_stations": (search.nearest_stations, search_sql.NEAREST_STATIONS_SQL),
    "closest_with_reference": (search.closest_with_reference, search_sql.CLOSEST_WITH_REFERENCE_SQL),
    "first_qualifying": (search.first_qualifying, search_sql.FIRST_QUALIFYING_SQL),
    "find_missing_stations": (search.find_missing_stations, search_sql.FIND_MISSING_STATIONS_SQL),
    "search_summary": (search.search_summary, search_sql.SEARCH_SUMMARY_SQL),
    "candidate_audit": (search.candidate_audit, search_sql.CANDIDATE_AUDIT_SQL),
    "station_information": (search.station_information, search_sql.STATION_INFORMATION_SQL),
    "load_nearest": (search.load_nearest, search_sql.LOAD_NEAREST_SQL),
    "station_demand": (search.station_demand, search_sql.STATION_DEMAND_SQL),
    "qualified_stations": (search.qualified_stations, search_sql.QUALIFIED_STATIONS_SQL),
    "load_nearest_documented": (search.load_nearest_documented, search_sql.LOAD_NEAREST_DOCUMENTED_SQL),
    "compare_policies": (search.compare_policies, search_sql.COMPARE_POLICIES_SQL),
    "expand_radius_search": (search.expand_radius_search, search_sql.EXPAND_RADIUS_SEARCH_SQL),
    "selected_series": (search.selected_series, search_sql.SELECTED_SERIES_SQL),
    "repeated_searches": (search.repeated_searches, search_sql.REPEATED_SEARCHES_SQL),
    "scan_daily": (daily.scan_daily, daily_sql.SCAN_DAILY_SQL),
    "clean_station_files": (daily.clean_station_files, daily_sql.CLEAN_STATION_FILES_SQL),
    "station_series_gaps": (analysis.station_series_gaps, analysis_sql.STATION_SERIES_GAPS_SQL),
    "annual_anomalies": (analysis.annual_anomalies, analysis_sql.ANNUAL_ANOMALIES_SQL),
    "location_trends": (analysis.location_trends, analysis_sql.LOCATION_TRENDS_SQL),
    "gridded_anomalies": (analysis.gridded_anomalies, analysis_sql.GRIDDED_ANOMALIES_SQL),
    "station_almanac": (analysis.station_almanac, analysis_sql.STATION_ALMANAC_SQL),
    "search_radius_report": (analysis.search_radius_report, analysis_sql.SEARCH_RADIUS_REPORT_SQL),
    "heat_waves": (analysis.heat_waves, analysis_sql.HEAT_WAVES_SQL),
    "suspect_readings": (analysis.suspect_readings, analysis_sql.SUSPECT_READINGS_SQL),
    "year_so_far": (analysis.year_so_far, analysis_sql.YEAR_SO_FAR_SQL),
    "fill_missing_days": (analysis.fill_missing_days, analysis_sql.FILL_MISSING_DAYS_SQL),
    "station_shifts": (analysis.station_shifts, analysis_sql.STATION_SHIFTS_SQL),
}

# Searches whose winners only appear in the larger tables.
LARGE_CASES = ["first_qualifying", "candidate_audit", "load_nearest", "station_demand", "qualified_stations",
               "load_nearest_documented", "compare_policies", "expand_radius_search", "repeated_searches",
               "location_trends", "gridded_anomalies", "heat_waves", "fill_missing_days", "station_shifts"]


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, name, folder):
    tables_dir = data_dir(folder)
    job, sql = CASES[name]
    compare_with_sql(job(spark, tables_dir), duck(tables_dir), sql)


@pytest.mark.parametrize("name", LARGE_CASES)
def test_matches_reference_sql_with_winners(spark, name):
    tables_dir = data_dir("sf0.1")
    job, sql = CASES[name]
    compare_with_sql(job(spark, tables_dir), duck(tables_dir), sql)


def test_stored_selected_series_equals_its_sql(spark):
    """The search writes the series of every request's station."""
    from pyspark.sql import functions as F

    from nearstation.io import new_run_dir
    from nearstation.jobs.common import Inputs
    from nearstation.plans.search import load_nearest

    tables_dir = data_dir("sf0.1")
    inp = Inputs(spark, tables_dir)
    out = new_run_dir(spark, "stored_series")
    load_nearest(inp.table("search_requests"), inp.catalog(), inp.table("daily_rows"), out).count()
    per_request = spark.read.parquet(f"{out}/selected_series").groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("tmax").alias("tmax"), F.sum("doy").alias("doy")
    )
    sql = f"""SELECT request_id, count(*) AS n, sum(tmax) AS tmax, sum(doy) AS doy
              FROM ({search_sql.SELECTED_SERIES_SQL}) GROUP BY request_id"""
    compare_with_sql(per_request, duck(tables_dir), sql)
