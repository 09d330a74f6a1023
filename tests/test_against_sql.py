"""Check that every exact query returns the same columns, types and rows as its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from emberledger.operators.ordered import SLICE_THRESHOLD_CONF
from emberledger.plans import (
    crosswalk,
    crosswalk_sql,
    current,
    current_sql,
    duplicates,
    duplicates_sql,
    feed,
    feed_history,
    feed_history_sql,
    feed_sql,
    fields,
    fields_sql,
    historical,
    historical_sql,
    ingest,
    ingest_sql,
    integrity,
    integrity_sql,
    losses,
    losses_sql,
    places,
    places_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    steps,
    steps_sql,
    summaries,
    summaries_sql,
    timelines,
    timelines_sql,
    yearly_update,
    yearly_update_sql,
)
from emberledger.streaming import damage as damage_streams
from emberledger.streaming import exports as export_streams
from emberledger.streaming import feed as feed_streams
from emberledger.streaming import reports as report_streams
from emberledger.streaming import results_sql
from tests.support import assert_matches_sql

CASES = [
    (crosswalk.build_id_crosswalk, crosswalk_sql.BUILD_ID_CROSSWALK_SQL),
    (crosswalk.crosswalk_conflicts, crosswalk_sql.CROSSWALK_CONFLICTS_SQL),
    (current.refresh_current, current_sql.REFRESH_CURRENT_SQL),
    (current.refresh_current_corrected, current_sql.REFRESH_CURRENT_CORRECTED_SQL),
    (current.upsert_current_batch, current_sql.UPSERT_CURRENT_BATCH_SQL),
    (current.publish_all_incidents, current_sql.PUBLISH_ALL_INCIDENTS_SQL),
    (duplicates.nearby_incidents, duplicates_sql.NEARBY_INCIDENTS_SQL),
    (duplicates.link_incidents, duplicates_sql.LINK_INCIDENTS_SQL),
    (duplicates.fire_clusters, duplicates_sql.FIRE_CLUSTERS_SQL),
    (duplicates.similar_incident_names, duplicates_sql.SIMILAR_INCIDENT_NAMES_SQL),
    (feed.scan_json_snapshots, feed_sql.SCAN_JSON_SNAPSHOTS_SQL),
    (feed.harmonize_feed_records, feed_sql.HARMONIZE_FEED_RECORDS_SQL),
    (feed.validate_snapshots, feed_sql.VALIDATE_SNAPSHOTS_SQL),
    (feed.feed_key_inventory, feed_sql.FEED_KEY_INVENTORY_SQL),
    (feed_history.departed_incidents, feed_history_sql.DEPARTED_INCIDENTS_SQL),
    (feed_history.incident_versions, feed_history_sql.INCIDENT_VERSIONS_SQL),
    (feed_history.current_month_ends, feed_history_sql.CURRENT_MONTH_ENDS_SQL),
    (fields.incident_ids, fields_sql.INCIDENT_IDS_SQL),
    (fields.normalized_names, fields_sql.NORMALIZED_NAMES_SQL),
    (fields.stripped_numbers, fields_sql.STRIPPED_NUMBERS_SQL),
    (fields.file_years, fields_sql.FILE_YEARS_SQL),
    (fields.file_tables, fields_sql.FILE_TABLES_SQL),
    (fields.report_times, fields_sql.REPORT_TIMES_SQL),
    (fields.discovery_dates, fields_sql.DISCOVERY_DATES_SQL),
    (fields.ignition_date_parts, fields_sql.IGNITION_DATE_PARTS_SQL),
    (fields.feed_costs, fields_sql.FEED_COSTS_SQL),
    (fields.feed_fatalities, fields_sql.FEED_FATALITIES_SQL),
    (fields.feed_injuries, fields_sql.FEED_INJURIES_SQL),
    (fields.era_b_states, fields_sql.ERA_B_STATES_SQL),
    (fields.era_c_areas, fields_sql.ERA_C_AREAS_SQL),
    (fields.era_b_areas, fields_sql.ERA_B_AREAS_SQL),
    (fields.feed_coordinates, fields_sql.FEED_COORDINATES_SQL),
    (fields.era_a_coordinates, fields_sql.ERA_A_COORDINATES_SQL),
    (fields.western_longitudes, fields_sql.WESTERN_LONGITUDES_SQL),
    (fields.era_c_complex_flags, fields_sql.ERA_C_COMPLEX_FLAGS_SQL),
    (fields.feed_complex_flags, fields_sql.FEED_COMPLEX_FLAGS_SQL),
    (fields.known_origins, fields_sql.KNOWN_ORIGINS_SQL),
    (fields.known_areas, fields_sql.KNOWN_AREAS_SQL),
    (historical.harmonize_era_a, historical_sql.HARMONIZE_ERA_A_SQL),
    (historical.harmonize_era_b, historical_sql.HARMONIZE_ERA_B_SQL),
    (historical.harmonize_era_c, historical_sql.HARMONIZE_ERA_C_SQL),
    (historical.build_historical, historical_sql.BUILD_HISTORICAL_SQL),
    (
        historical.build_historical_corrected,
        historical_sql.BUILD_HISTORICAL_CORRECTED_SQL,
    ),
    (ingest.rebuild_from_exports, ingest_sql.REBUILD_FROM_EXPORTS_SQL),
    (ingest.archive_manifest, ingest_sql.ARCHIVE_MANIFEST_SQL),
    (ingest.schema_inventory, ingest_sql.SCHEMA_INVENTORY_SQL),
    (ingest.schema_drift, ingest_sql.SCHEMA_DRIFT_SQL),
    (ingest.validate_export_columns, ingest_sql.VALIDATE_EXPORT_COLUMNS_SQL),
    (ingest.scan_table_family, ingest_sql.SCAN_TABLE_FAMILY_SQL),
    (integrity.casualty_code_coverage, integrity_sql.CASUALTY_CODE_COVERAGE_SQL),
    (integrity.orphan_children, integrity_sql.ORPHAN_CHILDREN_SQL),
    (integrity.era_overlap, integrity_sql.ERA_OVERLAP_SQL),
    (integrity.misplaced_origins, integrity_sql.MISPLACED_ORIGINS_SQL),
    (losses.worst_structure_rows, losses_sql.WORST_STRUCTURE_ROWS_SQL),
    (losses.casualty_totals, losses_sql.CASUALTY_TOTALS_SQL),
    (losses.assemble_reports, losses_sql.ASSEMBLE_REPORTS_SQL),
    (places.report_places, places_sql.REPORT_PLACES_SQL),
    (places.match_county_names, places_sql.MATCH_COUNTY_NAMES_SQL),
    (quality.quality_profile, quality_sql.QUALITY_PROFILE_SQL),
    (quality.yearly_outliers, quality_sql.YEARLY_OUTLIERS_SQL),
    (quality.yearly_completeness, quality_sql.YEARLY_COMPLETENESS_SQL),
    (quality.format_breaks, quality_sql.FORMAT_BREAKS_SQL),
    (quality.plausible_ranges, quality_sql.PLAUSIBLE_RANGES_SQL),
    (quality.all_incident_rows, quality_sql.ALL_INCIDENT_ROWS_SQL),
    (reports.report_log, reports_sql.REPORT_LOG_SQL),
    (reports.report_lineage, reports_sql.REPORT_LINEAGE_SQL),
    (reports.distinct_reports, reports_sql.DISTINCT_REPORTS_SQL),
    (reports.sorted_reports, reports_sql.SORTED_REPORTS_SQL),
    (reports.latest_order_audit, reports_sql.LATEST_ORDER_AUDIT_SQL),
    (reports.number_collisions, reports_sql.NUMBER_COLLISIONS_SQL),
    (reports.active_incidents_daily, reports_sql.ACTIVE_INCIDENTS_DAILY_SQL),
    (steps.converted_rows, steps_sql.CONVERTED_ROWS_SQL),
    (steps.converted_casualty_lines, steps_sql.CONVERTED_CASUALTY_LINES_SQL),
    (steps.typed_era_b_reports, steps_sql.TYPED_ERA_B_REPORTS_SQL),
    (steps.published_report_log, reports_sql.REPORT_LOG_SQL),
    (steps.required_era_a_columns, steps_sql.REQUIRED_ERA_A_COLUMNS_SQL),
    (steps.optional_era_b_columns, steps_sql.OPTIONAL_ERA_B_COLUMNS_SQL),
    (steps.shareable_reports, steps_sql.SHAREABLE_REPORTS_SQL),
    (steps.aligned_structure_lines, losses_sql.ERA_B_STRUCTURE_LINES_SQL),
    (steps.keyed_era_c_reports, steps_sql.KEYED_ERA_C_REPORTS_SQL),
    (steps.harmonized_era_a_reports, steps_sql.HARMONIZED_ERA_A_REPORTS_SQL),
    (steps.casualty_codes_in_use, steps_sql.CASUALTY_CODES_IN_USE_SQL),
    (steps.counted_structures, steps_sql.COUNTED_STRUCTURES_SQL),
    (steps.registered_incidents, steps_sql.REGISTERED_INCIDENTS_SQL),
    (steps.final_era_a_reports, steps_sql.FINAL_ERA_A_REPORTS_SQL),
    (steps.final_era_c_reports, steps_sql.FINAL_ERA_C_REPORTS_SQL),
    (steps.unit_violations, steps_sql.UNIT_VIOLATIONS_SQL),
    (steps.incident_measurements, quality_sql.MEASUREMENTS_SQL),
    (
        steps.last_era_b_reports_with_structures,
        steps_sql.LAST_ERA_B_REPORTS_WITH_STRUCTURES_SQL,
    ),
    (steps.decoded_casualties, steps_sql.DECODED_CASUALTIES_SQL),
    (steps.figures_by_report, steps_sql.FIGURES_BY_REPORT_SQL),
    (steps.report_states, steps_sql.REPORT_STATES_SQL),
    (steps.last_reports_with_outside_id, steps_sql.LAST_REPORTS_WITH_OUTSIDE_ID_SQL),
    (steps.retained_incidents, steps_sql.RETAINED_INCIDENTS_SQL),
    (steps.era_b_structure_maxima, losses_sql.ERA_B_STRUCTURE_FIGURES_SQL),
    (steps.era_a_casualties, losses_sql.ERA_A_CASUALTY_FIGURES_SQL),
    (steps.civilian_casualties, steps_sql.CIVILIAN_CASUALTIES_SQL),
    (steps.total_casualties, steps_sql.TOTAL_CASUALTIES_SQL),
    (steps.distinct_links, steps_sql.DISTINCT_LINKS_SQL),
    (steps.yearly_quartiles, steps_sql.YEARLY_QUARTILES_SQL),
    (steps.last_era_c_reports, steps_sql.LAST_ERA_C_REPORTS_SQL),
    (steps.unshared_outside_ids, steps_sql.UNSHARED_OUTSIDE_IDS_SQL),
    (steps.upserted_incidents, current_sql.REFRESH_CURRENT_SQL),
    (summaries.state_year_summary, summaries_sql.STATE_YEAR_SUMMARY_SQL),
    (summaries.county_year_panel, summaries_sql.COUNTY_YEAR_PANEL_SQL),
    (summaries.top_incidents, summaries_sql.TOP_INCIDENTS_SQL),
    (timelines.fill_report_gaps, timelines_sql.FILL_REPORT_GAPS_SQL),
    (timelines.structure_undercount, timelines_sql.STRUCTURE_UNDERCOUNT_SQL),
    (timelines.falling_casualty_counts, timelines_sql.FALLING_CASUALTY_COUNTS_SQL),
    (timelines.incident_timelines, timelines_sql.INCIDENT_TIMELINES_SQL),
    (timelines.daily_fire_growth, timelines_sql.DAILY_FIRE_GROWTH_SQL),
    (yearly_update.add_archive_year, yearly_update_sql.ADD_ARCHIVE_YEAR_SQL),
    (damage_streams.stream_report_damage, results_sql.REPORT_DAMAGE_SQL),
    (export_streams.stream_convert_archive, results_sql.CONVERSION_TOTALS_SQL),
    (feed_streams.stream_refresh_current, current_sql.REFRESH_CURRENT_SQL),
    (quality.audit_published_tables, quality_sql.AUDIT_FINDINGS_SQL),
    (feed_streams.follow_overwritten_feed, results_sql.DOWNLOAD_LOG_SQL),
    (feed_streams.stream_first_sightings, results_sql.FIRST_SEEN_REPORTS_SQL),
    (report_streams.stream_latest_reports, results_sql.LATEST_REPORTS_SQL),
    (report_streams.stream_daily_activity, results_sql.DAILY_ACTIVITY_SQL),
    (report_streams.stream_report_sessions, results_sql.REPORT_SESSIONS_SQL),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, hostile_dir, empty_dir):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""
    # Lower the threshold for the edge-case tables so even tiny groups are sliced, as large ones are on a cluster.
    slicing_session = spark.newSession()
    slicing_session.conf.set(SLICE_THRESHOLD_CONF, "5")
    inputs = {
        "sample": (spark, sample_dir),
        "hostile": (slicing_session, hostile_dir),
        "empty": (spark, empty_dir),
    }

    def compare(query, statement: str, tables: str) -> int:
        session, data_dir = inputs[tables]
        return assert_matches_sql(query(session, data_dir), data_dir, statement)

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        item: pool.submit(compare, **item.callspec.params) for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "hostile", "empty"])
@pytest.mark.parametrize(
    ("query", "statement"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(request, comparisons, query, statement, tables):
    n_rows = comparisons[request.node].result()
    assert (n_rows == 0) == (tables == "empty")
