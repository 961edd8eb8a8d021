"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the tables as ``<name>.parquet``.  Each query reads the
whole tables and composes the operators; the column lists are the published
output of the query.  Queries that write (demo extract, streams) write under
the session's shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.operators import (applications, conformance, context, estimates, flow, funnel,
                                  geography, influence, levels, masking, monitoring, patterns, process,
                                  quality, ranking, seasons, territory)
from intakeflow.operators import enrich as enr
from intakeflow.operators.common import materialise
from intakeflow.plans import refresh, reports
from intakeflow.plans.prepare import enriched_table
from intakeflow.schema import APP_KEYS, INSTITUTION
from intakeflow.session import scratch_path
from intakeflow.sources.extract import ingest_extract, merge_extract, read_extract_lines
from intakeflow.sources.tables import (load_areas, load_events, load_institutions,
                                       load_programmes, table_path)
from intakeflow.streaming import case_closures, status_stream


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_events(spark, table_path(data_dir, "status_events"))


def _programmes(spark, data_dir):
    return load_programmes(spark, table_path(data_dir, "programmes"))


def _institutions(spark, data_dir):
    return load_institutions(spark, table_path(data_dir, "institutions"))


def _areas(spark, data_dir, with_geometry=False):
    return load_areas(spark, table_path(data_dir, "areas"), with_geometry)


def _lines(spark, data_dir):
    return read_extract_lines(spark, table_path(data_dir, "extract_lines"))


def _apps(spark, data_dir, **kw) -> DataFrame:
    return applications.collapse_events(_events(spark, data_dir), **kw)


def _dist(spark, data_dir) -> DataFrame:
    return geography.postcode_distribution(_events(spark, data_dir))


def _swp(spark, data_dir) -> DataFrame:
    return geography.share_with_population(_dist(spark, data_dir), _areas(spark, data_dir))


# ---- applications -------------------------------------------------------

def collapse_events(spark, data_dir):
    return _apps(spark, data_dir).select(*APP_KEYS, *applications.COLLAPSE_COLUMNS)


def collapse_by_attributes(spark, data_dir):
    extra = ["leeftijdscategorie", "postcodecijfers"]
    apps = applications.collapse_events(_events(spark, data_dir), extra_keys=extra)
    return apps.select(*APP_KEYS, *extra, "application_duration_days", "is_enrolled",
                       "applications_total_number")


def latest_attributes(spark, data_dir):
    return applications.latest_attributes(_events(spark, data_dir))


def summary_stats(spark, data_dir):
    return funnel.summary_stats(_apps(spark, data_dir))


def institution_stats(spark, data_dir):
    return funnel.institution_stats(_apps(spark, data_dir))


def conversion_by_pattern(spark, data_dir):
    return funnel.conversion_by_pattern(_apps(spark, data_dir))


def application_count_distribution(spark, data_dir):
    return funnel.application_count_distribution(_apps(spark, data_dir))


def conversion_by_count(spark, data_dir):
    return funnel.conversion_by_count(_apps(spark, data_dir))


def pattern_rates_by_year(spark, data_dir):
    return funnel.pattern_rates_by_year(_apps(spark, data_dir)).select(
        "schooljaar", "pattern_type", "total", "enrolled", "conversion_rate",
        "mean_rate_over_years")


def enrolment_contribution(spark, data_dir):
    return funnel.enrolment_contribution(_apps(spark, data_dir)).select(
        "schooljaar", "pattern_type", "enrolled", "contribution_pct")


def monthly_activity(spark, data_dir):
    return funnel.monthly_activity(_events(spark, data_dir)).select(
        "schooljaar", "academic_month", "month_label", "applications", "unique_students",
        "conversions", "conversion_rate")


def monthly_cohorts(spark, data_dir):
    return funnel.monthly_cohorts(_apps(spark, data_dir, keep_dates=True)).select(
        "academic_year", "first_month", "applications", "conversions", "conversion_rate")


def enrolment_counts(spark, data_dir):
    return funnel.enrolment_counts(_events(spark, data_dir))


def source_mix(spark, data_dir):
    return funnel.source_mix(_events(spark, data_dir))


def track_mix(spark, data_dir):
    return funnel.track_mix(_apps(spark, data_dir))


def track_switch_rate(spark, data_dir):
    return funnel.track_switch_rate(_apps(spark, data_dir)).select(
        "track_changed", "applications", "share_pct")


def status_funnel(spark, data_dir):
    return funnel.status_funnel(_events(spark, data_dir))


def stage_lead_times(spark, data_dir):
    return funnel.stage_lead_times(_events(spark, data_dir))


def yearly_metrics(spark, data_dir):
    return funnel.yearly_metrics(enr.with_school_year(_events(spark, data_dir)))


def dataset_overview(spark, data_dir):
    return funnel.dataset_overview(_events(spark, data_dir))


def institution_directory(spark, data_dir):
    return funnel.institution_directory(_institutions(spark, data_dir))


def active_institutions(spark, data_dir, min_applications: int = 50):
    return funnel.active_institutions(_events(spark, data_dir), min_applications)


def applications_per_student(spark, data_dir):
    return funnel.applications_per_student(_events(spark, data_dir), _institutions(spark, data_dir))


def select_institutions(spark, data_dir, codes=None):
    """Directory rows for requested codes; without a list, for every code in the
    institutions table (codes without a usable name are reported as not found)."""
    institutions = _institutions(spark, data_dir)
    directory = funnel.institution_directory(institutions)
    if codes is not None:
        wanted = spark.createDataFrame([(c,) for c in codes], "brin_code string")
    else:
        wanted = institutions.select(F.col("BRIN").alias("brin_code"))
    return funnel.select_institutions(directory, wanted)


def filter_years(spark, data_dir, years=(2023, 2024)):
    _, report = funnel.filter_years(_events(spark, data_dir), years)
    return report


def filter_institutions(spark, data_dir, codes=None):
    return funnel.filter_institutions(_events(spark, data_dir), codes)


def metrics_long(spark, data_dir):
    """Yearly and pattern counts as (group, metric, value) rows."""
    years = yearly_metrics(spark, data_dir).select(
        F.col("year_kind").alias("group_kind"), F.col("year").cast("string").alias("group_value"),
        "events", "students")
    patterns = conversion_by_pattern(spark, data_dir).select(
        F.lit("pattern").alias("group_kind"), F.col("pattern_type").alias("group_value"),
        "total", "enrolled")
    ids = ["group_kind", "group_value"]
    long = [funnel.metrics_long(table, ids) for table in (years, patterns)]
    return long[0].unionByName(long[1]).withColumn("value", F.col("value").cast("long"))


def dimension_key_check(spark, data_dir):
    return enr.dimension_key_check(_programmes(spark, data_dir), _institutions(spark, data_dir))


# ---- derived event columns ----------------------------------------------

def academic_calendar(spark, data_dir):
    return enr.with_calendar(_events(spark, data_dir)).select(
        "event_seq", "begindatum_parsed", "created_date_parsed", "week_of_year", "year_of_date",
        "academic_week", "academic_month")


def status_rank(spark, data_dir):
    return enr.with_status_rank(_events(spark, data_dir)).select(
        "event_seq", "status_numeric", "status_proper_case")


def postcode_flags(spark, data_dir):
    return enr.with_postcode_flags(_events(spark, data_dir)).select(
        "event_seq", "valid_postcode", "postcode_4_numeriek")


def reconcile_school_year(spark, data_dir):
    return enr.with_school_year(_events(spark, data_dir)).select(
        "event_seq", "schooljaar_afgeleid_created", "schooljaar_afgeleid_startmoment",
        "schooljaar_afgeleid")


def reconcile_school_year_simple(spark, data_dir):
    return enr.with_school_year_simple(_events(spark, data_dir)).select(
        "event_seq", "schooljaar_afgeleid")


def enrolled_postcodes(spark, data_dir):
    return geography.enrolled_postcodes(_events(spark, data_dir)).select(
        "event_seq", "bsnhash", "schooljaar", INSTITUTION, "postcode_4")


def prepare_enriched_events(spark, data_dir):
    return enriched_table(spark, data_dir).select("event_seq", "opleidingcode_int", "Opleidingsnaam", "school",
                      "week_of_year", "academic_week", "academic_month", "status_numeric",
                      "valid_postcode", "schooljaar_afgeleid")


def prepare_student_context(spark, data_dir):
    events = _events(spark, data_dir)
    enriched = enr.enriched_events(events, _programmes(spark, data_dir),
                                   _institutions(spark, data_dir))
    return context.with_context(enriched).select(
        "event_seq", "group_id", "prev_status", "is_status_upgrade",
        "days_since_first_application", "applications_so_far",
        "student_other_applications_exist", "student_max_status_numeric",
        "student_is_max_status")


def application_id(spark, data_dir):
    return context.application_ids(_events(spark, data_dir)).select(
        *APP_KEYS, "group_id", "events")


def status_progression(spark, data_dir):
    return context.status_progression(_events(spark, data_dir)).select(
        "event_seq", "prev_status", "is_status_upgrade", "days_since_first_application")


def student_sequence(spark, data_dir):
    return context.student_sequence(_events(spark, data_dir)).select(
        "event_seq", "applications_so_far", "student_other_applications_exist")


def student_best_status(spark, data_dir):
    return context.student_best_status(_events(spark, data_dir)).select(
        "event_seq", "student_max_status_numeric", "student_is_max_status")


# ---- quality --------------------------------------------------------------

def postcode_quality(spark, data_dir):
    return quality.postcode_quality(_events(spark, data_dir)).select(
        "schooljaar", "total", "valid", "invalid", "pct_invalid")


def school_year_crosstab(spark, data_dir):
    return quality.school_year_crosstab(enr.with_school_year(_events(spark, data_dir)))


def school_year_changes(spark, data_dir):
    return quality.school_year_changes(enr.with_school_year(_events(spark, data_dir)))


def frequent_invalid_postcodes(spark, data_dir):
    return quality.frequent_invalid_postcodes(_events(spark, data_dir))


def missing_values(spark, data_dir):
    return quality.missing_values(_events(spark, data_dir))


def quality_score(spark, data_dir):
    return quality.quality_score(enr.with_school_year(_events(spark, data_dir)))


def _simple_year_events(spark, data_dir):
    return enr.with_school_year_simple(_events(spark, data_dir))


def school_year_shares(spark, data_dir):
    return quality.school_year_shares(_simple_year_events(spark, data_dir)).select(
        "schooljaar", "schooljaar_afgeleid", "rows", "share_of_registered", "share_of_derived",
        "cell_key")


def school_year_agreement(spark, data_dir):
    return quality.school_year_agreement(
        quality.school_year_crosstab(_simple_year_events(spark, data_dir)))


def unparsed_dates(spark, data_dir):
    return quality.unparsed_dates(_events(spark, data_dir))


def frequency_table(spark, data_dir):
    return quality.frequency_table(_events(spark, data_dir))


def off_cycle_starts(spark, data_dir):
    return quality.off_cycle_starts(_events(spark, data_dir))


def non_numeric_codes(spark, data_dir):
    return quality.non_numeric_codes(_events(spark, data_dir))


# ---- rankings -------------------------------------------------------------

def programme_ranking(spark, data_dir):
    return ranking.programme_ranking(_apps(spark, data_dir), _programmes(spark, data_dir))


def institution_ranking(spark, data_dir):
    return ranking.institution_ranking(_apps(spark, data_dir), _institutions(spark, data_dir))


def top_postcodes(spark, data_dir):
    return ranking.top_postcodes(_dist(spark, data_dir))


def leading_postcode(spark, data_dir):
    return ranking.leading_postcode(_dist(spark, data_dir))


def small_area_strongholds(spark, data_dir):
    return ranking.small_area_strongholds(_swp(spark, data_dir))


def low_share_postcodes(spark, data_dir):
    return ranking.low_share_postcodes(_dist(spark, data_dir))


# ---- geography ------------------------------------------------------------

def postcode_distribution(spark, data_dir):
    return _dist(spark, data_dir).select(INSTITUTION, "schooljaar", "postcode_4", "students",
                                         "share")


def postcode_market_size(spark, data_dir):
    return geography.postcode_market_size(_events(spark, data_dir))


def catchment_summary(spark, data_dir):
    return geography.catchment_summary(_dist(spark, data_dir))


def catchment_concentration(spark, data_dir):
    return geography.catchment_concentration(_dist(spark, data_dir))


def share_with_population(spark, data_dir):
    return _swp(spark, data_dir)


def population_correlation(spark, data_dir):
    return geography.population_correlation(_swp(spark, data_dir))


def population_index(spark, data_dir):
    return geography.population_index(_areas(spark, data_dir))


def reproject_areas(spark, data_dir):
    return geography.reproject_areas(_areas(spark, data_dir, with_geometry=True))


def area_centroids(spark, data_dir):
    return geography.area_centroids(_areas(spark, data_dir, with_geometry=True))


def area_coverage(spark, data_dir, year: int = 2024):
    return geography.area_coverage(_dist(spark, data_dir), _areas(spark, data_dir), year)


# ---- status flow ----------------------------------------------------------

def _flow(spark, data_dir, year=2024):
    return flow.flow_events(_events(spark, data_dir), year)


def weekly_status_entries(spark, data_dir, year: int = 2024):
    return flow.weekly_status_entries(_flow(spark, data_dir, year)).select(
        *APP_KEYS, "academic_week", "academic_month", "status_label",
        F.col("count").cast("int").alias("count"))


def status_transitions(spark, data_dir, year: int = 2024):
    return flow.status_transitions(_flow(spark, data_dir, year))


def weekly_status_stock(spark, data_dir, year: int = 2024):
    f = _flow(spark, data_dir, year)
    return flow.weekly_status_stock(flow.weekly_status_entries(f), flow.status_transitions(f))


def weekly_status_stock_dense(spark, data_dir, year: int = 2024):
    f = flow.flow_events(_events(spark, data_dir), year, year_column="schooljaar",
                         other_label="Other")
    return flow.weekly_status_stock_dense(flow.weekly_status_entries(f),
                                          flow.status_transitions(f))


def month_start_weeks(spark, data_dir, year: int = 2024):
    return flow.month_start_weeks(_flow(spark, data_dir, year))


def status_flow_report(spark, data_dir, year: int = 2024):
    return reports.status_flow_table(reports.status_flow(_events(spark, data_dir), year))


# ---- process mining -------------------------------------------------------

def _log(spark, data_dir):
    return process.process_log(process.case_key(_events(spark, data_dir)))


def case_key(spark, data_dir):
    return process.case_key(_events(spark, data_dir)).select("event_seq", "case_id")


def case_final_status(spark, data_dir):
    return process.case_final_status(_log(spark, data_dir)).select(
        "case_id", "last_status", "last_date", "is_already_closed")


def close_cases(spark, data_dir):
    return process.close_cases(_log(spark, data_dir)).added


def activity_log(spark, data_dir):
    return process.activity_log(_log(spark, data_dir))


def process_nodes(spark, data_dir):
    return process.process_nodes(_log(spark, data_dir))


def process_edges(spark, data_dir):
    return process.process_edges(_log(spark, data_dir))


def prune_process_map(spark, data_dir, threshold: float = 0.05):
    log = materialise(_log(spark, data_dir))
    return process.prune_process_map(process.process_edges(log), process.process_nodes(log),
                                     threshold)


def process_conformance(spark, data_dir):
    return conformance.process_conformance(_log(spark, data_dir))


def variant_comparison(spark, data_dir):
    return process.variant_comparison(_events(spark, data_dir))


def process_map_discovery(spark, data_dir, threshold: float = 0.05):
    return reports.process_map_discovery(_events(spark, data_dir), threshold).pruned


# ---- sampling, masking, estimates -------------------------------------------

def sample_students(spark, data_dir, years=(2023, 2024), step: int = 100):
    return masking.sample_students(_events(spark, data_dir), years, step).select(
        "event_seq", "bsnhash", "schooljaar")


def shuffle_attributes(spark, data_dir, seed: int = 42):
    """Student-level shuffle of the location attributes over the whole log."""
    location = ["postcodecijfers", "onderwijsaanbiedercode", INSTITUTION, "onderwijslocatiecode"]
    return masking.shuffle_attributes(_events(spark, data_dir), "bsnhash", location, seed).select(
        "event_seq", "bsnhash", *location)


def demo_extract(spark, data_dir, years=(2023, 2024), step: int = 100):
    out = scratch_path(spark, f"demo_extract_{uuid.uuid4().hex}")
    return reports.demo_extract(spark, _events(spark, data_dir), out, years, step)


def approx_students_per_institution(spark, data_dir):
    return estimates.approx_students_per_institution(_events(spark, data_dir))


def duration_quantiles(spark, data_dir):
    return estimates.duration_quantiles(_apps(spark, data_dir))


def intake_forecast(spark, data_dir, target_year: int = 2024):
    events = enr.with_school_year(_events(spark, data_dir))
    apps = applications.collapse_events(events)
    years = (applications.application_school_year(events)
             .withColumnsRenamed({k: f"_y_{k}" for k in APP_KEYS}))
    cond = [apps[k].eqNullSafe(years[f"_y_{k}"]) for k in APP_KEYS]
    apps = materialise(apps.join(years, cond, "left").drop(*[f"_y_{k}" for k in APP_KEYS]))
    return estimates.intake_forecast(apps, target_year)


# ---- season monitoring ------------------------------------------------------

def applicant_destinations(spark, data_dir):
    return monitoring.applicant_destinations(_events(spark, data_dir))


def intake_monitor(spark, data_dir):
    return monitoring.intake_monitor(_events(spark, data_dir))


def recycled_applications(spark, data_dir):
    return monitoring.recycled_share(monitoring.application_chains(_events(spark, data_dir)))


def recycled_chains(spark, data_dir):
    return monitoring.recycled_chains(monitoring.application_chains(_events(spark, data_dir)))


def validate_delivery(spark, data_dir, previous_year: int = 2024):
    delivered = ingest_extract(_lines(spark, data_dir)).events
    return monitoring.validate_delivery(delivered, _events(spark, data_dir), previous_year)


def forecast_backtest(spark, data_dir, year: int = 2024, as_of: str = "2024-04-01 00:00:00"):
    return monitoring.forecast_backtest(_events(spark, data_dir), year, as_of)


def status_snapshot(spark, data_dir):
    return seasons.status_snapshot(_events(spark, data_dir))


def modelling_snapshots(spark, data_dir):
    return seasons.modelling_snapshots(_events(spark, data_dir))


def enrolment_survival(spark, data_dir):
    return seasons.enrolment_survival(_events(spark, data_dir))


def application_overlap(spark, data_dir):
    return seasons.application_overlap(_events(spark, data_dir))


def institution_influence(spark, data_dir):
    return influence.institution_influence(_events(spark, data_dir))


def intake_breaks(spark, data_dir):
    return levels.intake_breaks(_events(spark, data_dir))


def status_patterns(spark, data_dir):
    return patterns.status_patterns(_events(spark, data_dir))


# ---- territory --------------------------------------------------------------

def population_within_radius(spark, data_dir, year: int = 2024):
    return territory.population_within_radius(_events(spark, data_dir), _areas(spark, data_dir, True), year)


def catchment_regions(spark, data_dir, year: int = 2024):
    return territory.catchment_regions(_events(spark, data_dir), _areas(spark, data_dir, True), year)


# ---- reports ----------------------------------------------------------------

def institution_report_tables(spark, data_dir, year: int = 2024):
    tables = reports.institution_report_tables(_events(spark, data_dir), _areas(spark, data_dir),
                                               year)
    return reports.report_long(tables)


def institution_scorecard(spark, data_dir):
    return reports.institution_scorecard(_events(spark, data_dir))


# ---- extracts and streams -------------------------------------------------

def ingest_yearly_extract(spark, data_dir):
    return ingest_extract(_lines(spark, data_dir)).events.select(
        "file_name", "line_no", "bsnhash", "ketenid", "schooljaar", "opleidingcode",
        INSTITUTION, "status", "begindatum", "createdat", "startmoment", "postcodecijfers",
        "version")


def merge_extract_into_events(spark, data_dir):
    stored = _events(spark, data_dir)
    merged, _ = merge_extract(stored, ingest_extract(_lines(spark, data_dir)).events)
    return merged.select("event_seq", "bsnhash", "ketenid", "schooljaar", "status", "begindatum")


def refresh_prepared(spark, data_dir):
    """Prepare the stored log, then take the delivery into the result."""
    path = scratch_path(spark, f"prepared_{uuid.uuid4().hex}")
    lookups = _programmes(spark, data_dir), _institutions(spark, data_dir)
    refresh.create_table(_events(spark, data_dir), *lookups, path)
    refresh.refresh_table(ingest_extract(_lines(spark, data_dir)).events, *lookups, path)
    return refresh.read_table(spark, path).select(
        "event_seq", "file_name", "line_no", "bsnhash", "schooljaar", "schooljaar_afgeleid", "Opleidingsnaam",
        "school", "refreshed", "prev_status", "is_status_upgrade", "days_since_first_application",
        "applications_so_far", "student_other_applications_exist", "student_max_status_numeric",
        "student_is_max_status")


def _latest_streamed(spark, data_dir, name, start, keys, values):
    """Run a stream over the whole log and read its final result."""
    base = scratch_path(spark, f"{name}_{uuid.uuid4().hex}")
    stream = status_stream.read_event_stream(spark, table_path(data_dir, "status_events"))
    start(stream, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return status_stream.read_latest(spark, f"{base}/out", keys, values)


def stream_status_counts(spark, data_dir):
    return _latest_streamed(spark, data_dir, "stream_status_counts", status_stream.status_counts_stream,
                            [INSTITUTION, "schooljaar", "status"], ["events"])


def stream_open_applications(spark, data_dir):
    latest = _latest_streamed(spark, data_dir, "stream_open_applications",
                              status_stream.open_applications_stream, APP_KEYS, ["latest_status"])
    return status_stream.open_applications_summary(latest).select(INSTITUTION, "applications",
                                                                  "open_applications")


def stream_case_closure(spark, data_dir):
    return case_closures.closed_by_cutoff(_latest_streamed(
        spark, data_dir, "stream_case_closure", case_closures.case_states_stream, ["case_id"],
        ["begindatum", "event_seq", "status", "case_year"]))
