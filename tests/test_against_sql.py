"""Every query with reference SQL gives the same rows as that SQL (DuckDB)
on the sf0.01 tables."""

from __future__ import annotations

import pytest

from intakeflow.operators import (applications, context, enrich, flow, funnel, geography, masking,
                                  monitoring, process, quality, ranking, seasons)
from intakeflow.plans import queries as q
from intakeflow.streaming import status_stream
from tests.comparison import assert_same_rows, duck

CASES = {
    "collapse_events": (q.collapse_events, applications.COLLAPSE_EVENTS_SQL),
    "collapse_by_attributes": (q.collapse_by_attributes, applications.COLLAPSE_BY_ATTRIBUTES_SQL),
    "latest_attributes": (q.latest_attributes, applications.LATEST_ATTRIBUTES_SQL),
    "summary_stats": (q.summary_stats, funnel.SUMMARY_STATS_SQL),
    "institution_stats": (q.institution_stats, funnel.INSTITUTION_STATS_SQL),
    "conversion_by_pattern": (q.conversion_by_pattern, funnel.CONVERSION_BY_PATTERN_SQL),
    "application_count_distribution": (q.application_count_distribution,
                                       funnel.APPLICATION_COUNT_DISTRIBUTION_SQL),
    "conversion_by_count": (q.conversion_by_count, funnel.CONVERSION_BY_COUNT_SQL),
    "pattern_rates_by_year": (q.pattern_rates_by_year, funnel.PATTERN_RATES_BY_YEAR_SQL),
    "enrolment_contribution": (q.enrolment_contribution, funnel.ENROLMENT_CONTRIBUTION_SQL),
    "monthly_activity": (q.monthly_activity, funnel.MONTHLY_ACTIVITY_SQL),
    "monthly_cohorts": (q.monthly_cohorts, funnel.MONTHLY_COHORTS_SQL),
    "enrolment_counts": (q.enrolment_counts, funnel.ENROLMENT_COUNTS_SQL),
    "source_mix": (q.source_mix, funnel.SOURCE_MIX_SQL),
    "track_mix": (q.track_mix, funnel.TRACK_MIX_SQL),
    "track_switch_rate": (q.track_switch_rate, funnel.TRACK_SWITCH_RATE_SQL),
    "yearly_metrics": (q.yearly_metrics, funnel.YEARLY_METRICS_SQL),
    "status_funnel": (q.status_funnel, funnel.STATUS_FUNNEL_SQL),
    "stage_lead_times": (q.stage_lead_times, funnel.STAGE_LEAD_TIMES_SQL),
    "dataset_overview": (q.dataset_overview, funnel.DATASET_OVERVIEW_SQL),
    "institution_directory": (q.institution_directory, funnel.INSTITUTION_DIRECTORY_SQL),
    "active_institutions": (q.active_institutions, funnel.ACTIVE_INSTITUTIONS_SQL),
    "applications_per_student": (q.applications_per_student, funnel.APPLICATIONS_PER_STUDENT_SQL),
    "filter_years": (q.filter_years, funnel.FILTER_YEARS_SQL),
    "dimension_key_check": (q.dimension_key_check, enrich.DIMENSION_KEY_CHECK_SQL),
    "academic_calendar": (q.academic_calendar, enrich.ACADEMIC_CALENDAR_SQL),
    "status_rank": (q.status_rank, enrich.STATUS_RANK_SQL),
    "postcode_flags": (q.postcode_flags, enrich.POSTCODE_FLAGS_SQL),
    "reconcile_school_year": (q.reconcile_school_year, enrich.RECONCILE_SCHOOL_YEAR_SQL),
    "reconcile_school_year_simple": (q.reconcile_school_year_simple,
                                     enrich.RECONCILE_SCHOOL_YEAR_SIMPLE_SQL),
    "prepare_enriched_events": (q.prepare_enriched_events, enrich.PREPARE_ENRICHED_EVENTS_SQL),
    "enrolled_postcodes": (q.enrolled_postcodes, geography.ENROLLED_POSTCODES_SQL),
    "postcode_quality": (q.postcode_quality, quality.POSTCODE_QUALITY_SQL),
    "school_year_crosstab": (q.school_year_crosstab, quality.SCHOOL_YEAR_CROSSTAB_SQL),
    "school_year_changes": (q.school_year_changes, quality.SCHOOL_YEAR_CHANGES_SQL),
    "frequent_invalid_postcodes": (q.frequent_invalid_postcodes,
                                   quality.FREQUENT_INVALID_POSTCODES_SQL),
    "missing_values": (q.missing_values, quality.MISSING_VALUES_SQL),
    "quality_score": (q.quality_score, quality.QUALITY_SCORE_SQL),
    "school_year_shares": (q.school_year_shares, quality.SCHOOL_YEAR_SHARES_SQL),
    "school_year_agreement": (q.school_year_agreement, quality.SCHOOL_YEAR_AGREEMENT_SQL),
    "unparsed_dates": (q.unparsed_dates, quality.UNPARSED_DATES_SQL),
    "frequency_table": (q.frequency_table, quality.FREQUENCY_TABLE_SQL),
    "off_cycle_starts": (q.off_cycle_starts, quality.OFF_CYCLE_STARTS_SQL),
    "non_numeric_codes": (q.non_numeric_codes, quality.NON_NUMERIC_CODES_SQL),
    "postcode_distribution": (q.postcode_distribution, geography.POSTCODE_DISTRIBUTION_SQL),
    "postcode_market_size": (q.postcode_market_size, geography.POSTCODE_MARKET_SIZE_SQL),
    "catchment_summary": (q.catchment_summary, geography.CATCHMENT_SUMMARY_SQL),
    "catchment_concentration": (q.catchment_concentration, geography.CATCHMENT_CONCENTRATION_SQL),
    "share_with_population": (q.share_with_population, geography.SHARE_WITH_POPULATION_SQL),
    "population_correlation": (q.population_correlation, geography.POPULATION_CORRELATION_SQL),
    "population_index": (q.population_index, geography.POPULATION_INDEX_SQL),
    "area_coverage": (q.area_coverage, geography.AREA_COVERAGE_SQL),
    "programme_ranking": (q.programme_ranking, ranking.PROGRAMME_RANKING_SQL),
    "institution_ranking": (q.institution_ranking, ranking.INSTITUTION_RANKING_SQL),
    "top_postcodes": (q.top_postcodes, ranking.TOP_POSTCODES_SQL),
    "leading_postcode": (q.leading_postcode, ranking.LEADING_POSTCODE_SQL),
    "low_share_postcodes": (q.low_share_postcodes, ranking.LOW_SHARE_POSTCODES_SQL),
    "small_area_strongholds": (q.small_area_strongholds, ranking.SMALL_AREA_STRONGHOLDS_SQL),
    "application_id": (q.application_id, context.APPLICATION_ID_SQL),
    "status_progression": (q.status_progression, context.STATUS_PROGRESSION_SQL),
    "student_sequence": (q.student_sequence, context.STUDENT_SEQUENCE_SQL),
    "student_best_status": (q.student_best_status, context.STUDENT_BEST_STATUS_SQL),
    "weekly_status_entries": (q.weekly_status_entries, flow.WEEKLY_STATUS_ENTRIES_SQL),
    "status_transitions": (q.status_transitions, flow.STATUS_TRANSITIONS_SQL),
    "month_start_weeks": (q.month_start_weeks, flow.MONTH_START_WEEKS_SQL),
    "weekly_status_stock": (q.weekly_status_stock, flow.WEEKLY_STATUS_STOCK_SQL),
    "weekly_status_stock_dense": (q.weekly_status_stock_dense, flow.WEEKLY_STATUS_STOCK_DENSE_SQL),
    "case_key": (q.case_key, process.CASE_KEY_SQL),
    "case_final_status": (q.case_final_status, process.CASE_FINAL_STATUS_SQL),
    "activity_log": (q.activity_log, process.ACTIVITY_LOG_SQL),
    "process_nodes": (q.process_nodes, process.PROCESS_NODES_SQL),
    "process_edges": (q.process_edges, process.PROCESS_EDGES_SQL),
    "close_cases": (q.close_cases, process.CLOSE_CASES_SQL),
    "prune_process_map": (q.prune_process_map, process.PRUNE_PROCESS_MAP_SQL),
    "variant_comparison": (q.variant_comparison, process.VARIANT_COMPARISON_SQL),
    "prepare_student_context": (q.prepare_student_context, context.PREPARE_STUDENT_CONTEXT_SQL),
    "applicant_destinations": (q.applicant_destinations, monitoring.APPLICANT_DESTINATIONS_SQL),
    "intake_monitor": (q.intake_monitor, monitoring.INTAKE_MONITOR_SQL),
    "recycled_applications": (q.recycled_applications, monitoring.RECYCLED_APPLICATIONS_SQL),
    "status_snapshot": (q.status_snapshot, seasons.STATUS_SNAPSHOT_SQL),
    "modelling_snapshots": (q.modelling_snapshots, seasons.MODELLING_SNAPSHOTS_SQL),
    "enrolment_survival": (q.enrolment_survival, seasons.ENROLMENT_SURVIVAL_SQL),
    "application_overlap": (q.application_overlap, seasons.APPLICATION_OVERLAP_SQL),
    "sample_students": (q.sample_students, masking.SAMPLE_STUDENTS_SQL),
    "stream_status_counts": (q.stream_status_counts, status_stream.STREAM_STATUS_COUNTS_SQL),
    "stream_open_applications": (q.stream_open_applications,
                                 status_stream.STREAM_OPEN_APPLICATIONS_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf001, con, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, sf001), con, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_on_dirty_tables(spark, odd_dir, odd_con, name):
    """The same on the small copy with nulls, repeated rows and repeated keys."""
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd_dir), odd_con, sql)
