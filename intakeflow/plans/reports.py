"""Report bundles computed for every institution at once.

A per-institution report is the same set of tables with the institution
added to every grouping key, so all institutions come out of one set of
jobs instead of one job per institution.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intakeflow.operators import flow, funnel, geography, process, quality, ranking
from intakeflow.operators.applications import collapse_events
from intakeflow.operators.common import at_once, join_null_safe, materialise
from intakeflow.operators.enrich import with_school_year, with_school_year_simple
from intakeflow.schema import INSTITUTION


@dataclass
class StatusFlow:
    """Weekly entries, transitions, stock and month-start weeks of one year."""

    entries: DataFrame
    transitions: DataFrame
    stock: DataFrame
    month_start_weeks: DataFrame


def status_flow(events: DataFrame, year: int = 2024) -> StatusFlow:
    """The status-flow bundle for one derived school year.  The filtered
    events are shared by all four tables."""
    f = flow.flow_events(events, year)
    entries = flow.weekly_status_entries(f)
    transitions = flow.status_transitions(f)
    return StatusFlow(entries, transitions, flow.weekly_status_stock(entries, transitions),
                      flow.month_start_weeks(f))


def new_statuses(entries: DataFrame, by=()) -> DataFrame:
    """Applications that enter each status, per academic week."""
    return entries.groupBy(*by, "academic_week", "academic_month",
                           F.col("status_label").alias("status")).agg(
        F.count(F.lit(1)).alias("count"))


def status_flow_table(bundle: StatusFlow) -> DataFrame:
    """The whole bundle as one table: ``table_name`` says which of the four a
    row belongs to, and columns that it lacks are null."""
    tables = {"entries": new_statuses(bundle.entries), "transitions": bundle.transitions,
              "stock": bundle.stock, "month_start_weeks": bundle.month_start_weeks}
    parts = [df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def institution_scorecard(events: DataFrame, apps: DataFrame | None = None,
                          good_quality: float = 80.0, high_conversion: float = 70.0,
                          medium_conversion: float = 50.0, large_size: int = 500,
                          medium_size: int = 100, scores: DataFrame | None = None) -> DataFrame:
    """Verdicts per institution on quality, conversion, size and whether
    multiple applications convert better than single ones.

    ``apps`` and ``scores`` are the collapsed events and quality scores when they
    are known already."""
    e = events if "schooljaar_afgeleid" in events.columns else with_school_year(events)
    apps = apps if apps is not None else collapse_events(e)
    scores = scores if scores is not None else quality.quality_score(e, by=[INSTITUTION])
    q = scores.select(INSTITUTION, "overall_score")
    s = funnel.institution_stats(apps)
    p = funnel.conversion_by_pattern(apps, by=[INSTITUTION])
    multi = (p.groupBy(INSTITUTION).agg(
        F.avg(F.when(F.col("pattern_type") != "single", F.col("conversion_rate"))).alias("_multi"),
        F.max(F.when(F.col("pattern_type") == "single", F.col("conversion_rate"))).alias("_single")))
    rate = F.col("conversion_rate") * 100
    joined = join_null_safe(join_null_safe(s, q, [INSTITUTION], "left"), multi, [INSTITUTION], "left")
    return (joined
            .select(INSTITUTION,
                    F.col("overall_score").alias("quality_score"),
                    F.when(F.col("overall_score") >= good_quality, "good")
                    .when(F.col("overall_score").isNotNull(), "needs_attention")
                    .alias("quality_verdict"),
                    rate.alias("conversion_pct"),
                    F.when(rate > high_conversion, "high").when(rate > medium_conversion, "medium")
                    .when(rate.isNotNull(), "low").alias("conversion_verdict"),
                    "students",
                    F.when(F.col("students") > large_size, "large")
                    .when(F.col("students") > medium_size, "medium").otherwise("small")
                    .alias("size_verdict"),
                    (F.col("_multi") > F.col("_single")).alias("multiple_converts_better")))


def institution_report_tables(events: DataFrame, areas: DataFrame, year: int = 2024
                              ) -> dict[str, DataFrame]:
    """All report tables, each keyed by institution.

    Status flow and geography use ``year``; the rest spans all years.  Tables that
    come from the same rows share one stored intermediate: quality from counts per
    school year, status flow from entries per week, conversion from applications.
    """
    e = with_school_year(with_school_year_simple(events, "schooljaar_eenvoudig"))
    f = flow.flow_events(e, year)
    # Each of these reads the log once, and feeds one or more tables.
    checks, entries, transitions, apps, dist = at_once(
        lambda: quality.quality_tables(e, [INSTITUTION]),
        lambda: materialise(flow.weekly_status_entries(f)),
        lambda: materialise(flow.status_transitions(f, by=[INSTITUTION])),
        lambda: materialise(collapse_events(e, keep_dates=False)),
        lambda: materialise(geography.postcode_distribution(e)))
    swp = geography.share_with_population(dist, areas)
    return {
        "totals": funnel.institution_stats(apps),
        **checks,
        "patterns": funnel.conversion_by_pattern(apps, by=[INSTITUTION]),
        "conversion_by_count": funnel.conversion_by_count(apps, by=[INSTITUTION]),
        "timing": funnel.monthly_activity(e, by=[INSTITUTION]),
        "status_flow": flow.weekly_status_stock(entries, transitions, by=[INSTITUTION]),
        "new_statuses": new_statuses(entries, by=[INSTITUTION]),
        "transitions": transitions,
        "month_start_weeks": flow.month_start_weeks(entries, by=[INSTITUTION]),
        "top_postcodes": ranking.top_postcodes(dist),
        "leading_postcode": ranking.leading_postcode(dist),
        "strongholds": ranking.small_area_strongholds(swp),
        "low_share_postcodes": ranking.low_share_postcodes(dist),
        "catchment": geography.catchment_summary(dist),
        "concentration": geography.catchment_concentration(dist),
        "population_correlation": geography.population_correlation(swp),
        "area_coverage": geography.area_coverage(dist, areas, year),
        "scorecard": institution_scorecard(e, apps, scores=checks["quality"]),
    }


# What identifies a row of each report table besides the institution.
REPORT_KEYS = {
    "postcode_quality": ["schooljaar"],
    "school_year_shares": ["schooljaar", "schooljaar_afgeleid"],
    "patterns": ["pattern_type"],
    "conversion_by_count": ["schooljaar", "applications_total_number"],
    "month_start_weeks": ["academic_month"],
    "area_coverage": ["postcode"],
    "timing": ["schooljaar", "academic_month"],
    "status_flow": ["academic_week", "academic_month", "status"],
    "new_statuses": ["academic_week", "academic_month", "status"],
    "transitions": ["academic_week", "academic_month", "from_status", "to_status"],
    "missing_values": ["field"],
    "top_postcodes": ["schooljaar", "rank"],
    "leading_postcode": ["schooljaar"],
    "strongholds": ["rank"],
    "low_share_postcodes": ["rank"],
    "catchment": ["schooljaar"],
    "concentration": ["scope"],
}


def report_long(tables: dict[str, DataFrame], keys: dict[str, list] | None = None) -> DataFrame:
    """Stack report tables as (institution, table_name, row_key, metric, value,
    text).

    ``row_key`` names the table's key columns (``keys``, by default
    ``REPORT_KEYS``) and their values; with institution, table and metric it is
    unique.  Numbers and flags are in ``value``, texts in ``text``.
    """
    keys = REPORT_KEYS if keys is None else keys
    parts = []
    for name, df in tables.items():
        labels = keys.get(name, [])
        row_key = F.concat_ws("|", *[F.concat(F.lit(f"{c}="), F.coalesce(
            F.col(c).cast("string"), F.lit("NA"))) for c in labels])
        metrics = [f for f in df.schema.fields if f.name not in (INSTITUTION, *labels)]
        cells = []
        for f in metrics:
            is_text = isinstance(f.dataType, T.StringType)
            cells.append(F.struct(
                F.lit(f.name).alias("metric"),
                (F.lit(None) if is_text else F.col(f.name)).cast("double").alias("value"),
                (F.col(f.name) if is_text else F.lit(None)).cast("string").alias("text")))
        parts.append(df.select(INSTITUTION, F.lit(name).alias("table_name"), row_key.alias("row_key"),
                               F.inline(F.array(*cells))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_report_tables(tables: dict[str, DataFrame], output_dir: str) -> None:
    """One Parquet table per report part, partitioned by institution.

    ``output_dir`` must not hold the tables yet; existing output is never
    replaced."""
    for name, df in tables.items():
        df.write.partitionBy(INSTITUTION).parquet(os.path.join(output_dir, name))


@dataclass
class ProcessMap:
    nodes: DataFrame
    edges: DataFrame
    pruned: DataFrame
    closure_counts: DataFrame = field(default=None)


def process_map_discovery(events: DataFrame, threshold: float = 0.05, close: bool = True
                          ) -> ProcessMap:
    """Raw events to a pruned process map per institution: repair years, key
    cases, close open cases, count nodes and edges, prune."""
    log = process.process_log(process.case_key(events))
    counts = None
    if close:
        closed = process.close_cases(log)
        log, counts = closed.log, closed.counts
    # Nodes, edges and the pruning all read the log: store it once.
    log = materialise(log)
    nodes = process.process_nodes(log)
    edges = process.process_edges(log)
    return ProcessMap(nodes, edges, process.prune_process_map(edges, nodes, threshold), counts)


def demo_extract(spark: SparkSession, events: DataFrame, output_dir: str, years=(2023, 2024),
                 step: int = 100, seed: int = 42) -> DataFrame:
    """Every ``step``-th student of ``years`` with location and programme
    attributes shuffled within students, written as CSV (nulls as NA) and
    read back."""
    from intakeflow.operators.masking import sample_students, shuffle_attributes
    from intakeflow.schema import EVENT_SCHEMA
    from intakeflow.sources.tables import read_delimited, write_delimited

    location = ["postcodecijfers", "onderwijsaanbiedercode", INSTITUTION, "onderwijslocatiecode"]
    programme = ["opleidingcode", "leertrajectmbo", "leeftijdscategorie"]
    sampled = sample_students(events, years, step)
    shuffled = shuffle_attributes(shuffle_attributes(sampled, "bsnhash", location, seed),
                                  "bsnhash", programme, seed + 1)
    write_delimited(shuffled.select(*[c for c in EVENT_SCHEMA.fieldNames()]), output_dir)
    return read_delimited(spark, output_dir, sep=",", schema=EVENT_SCHEMA, decimal=".",
                          grouping=None, exact=True)
