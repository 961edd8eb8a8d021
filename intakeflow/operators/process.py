"""Process mining over application cases.

A case joins chain, student, school year, programme, institution and site,
so a case is usually one application chain and small.  Where chain and
student are both missing or placeholders, one case can hold much of the log.
The order of events within a case and the closure rule, which looks across a
student's cases, use a window per case or student; cases and students with a
very large number of rows, and rows without a student id, are ordered by
distributed numbering instead of a window.  Node and edge counts
aggregate distinct (resource, activity, case) triples with partial
aggregation, so a large institution is spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakeflow.functions.status import is_final
from intakeflow.functions.text import na_text
from intakeflow.operators.common import (DEFAULT_HOT_KEYS, HotKeyRule, attach_one_row, has_rows,
                                         join_null_safe, previous_in_order, rounded, split_hot)
from intakeflow.operators.enrich import with_school_year
from intakeflow.operators.enrich import SCHOOL_YEAR_SQL_CTE
from intakeflow.schema import INSTITUTION, require_columns

CASE_FIELDS = ["ketenid", "bsnhash", "schooljaar_afgeleid", "opleidingcode", INSTITUTION,
               "onderwijslocatiecode"]


def case_key(events: DataFrame, year_column: str = "schooljaar_afgeleid") -> DataFrame:
    """Dated events with a status and their ``case_id``.

    ``year_column`` chooses the year in the key: the repaired year (default)
    or the registered ``schooljaar``.  Values are joined as text with '_',
    null written 'NA'.  The year used is kept as ``case_year``.
    """
    e = events
    if year_column == "schooljaar_afgeleid" and "schooljaar_afgeleid" not in e.columns:
        e = with_school_year(e)
    require_columns(e, ["status", "begindatum", year_column], "case_key")
    e = e.where(F.col("status").isNotNull() & F.col("begindatum").isNotNull())
    fields = [F.col(year_column) if f == "schooljaar_afgeleid" else F.col(f) for f in CASE_FIELDS]
    return e.withColumns({
        "case_id": F.concat_ws("_", *[na_text(c) for c in fields]),
        "case_year": F.col(year_column),
    })


def process_log(cases: DataFrame) -> DataFrame:
    """Narrow log: case, student, activity, time, resource and order key."""
    return cases.select("event_seq", "case_id", "bsnhash", "case_year",
                        F.col("status").alias("activity"), F.col("begindatum").alias("start"),
                        F.col(INSTITUTION).alias("resource"), F.lit(0).alias("is_added"))


def _steps(log: DataFrame, hot: HotKeyRule) -> DataFrame:
    """Each event with the next event's ``complete`` (start) and
    ``activity_towards`` in its case, and whether it ``is_first``."""
    order = [F.col("start").asc(), F.col("is_added").asc(), F.col("event_seq").asc_nulls_last()]
    ordinary, hot_rows = split_hot(log, ["case_id"], hot)
    w = Window.partitionBy("case_id").orderBy(*order)
    steps = ordinary.withColumns({"complete": F.lead("start").over(w),
                                  "activity_towards": F.lead("activity").over(w),
                                  "is_first": F.row_number().over(w) == 1})
    if has_rows(hot_rows):
        numbered = previous_in_order(hot_rows, ["case_id"], order, ["start", "activity"],
                                     prefix="_n_", position="_pos", step=-1)
        first = numbered.groupBy("case_id").agg(F.min("_pos").alias("_pos")).select(
            "_pos", F.lit(True).alias("is_first"))
        steps = steps.unionByName(
            numbered.join(first, "_pos", "left").fillna(False, ["is_first"]).drop("_pos")
            .withColumnsRenamed({"_n_start": "complete", "_n_activity": "activity_towards"}))
    return steps


def case_final_status(log: DataFrame) -> DataFrame:
    """Per case: last status (latest time, ties to the largest event_seq),
    its time and student, and whether it is final.

    Ids that differ can give one ``case_id``, as a missing student and one called
    'NA' do, so ``last_student`` need not be the case's ``bsnhash``."""
    last = F.max_by(F.struct("activity", "start", "bsnhash"), F.struct("start", "event_seq"))
    return (log.groupBy("case_id")
            .agg(last.alias("_last"), F.first("bsnhash").alias("bsnhash"),
                 F.first("case_year").alias("case_year"), F.first("resource").alias("resource"))
            .select("case_id", "bsnhash", "case_year", "resource",
                    F.col("_last.bsnhash").alias("last_student"),
                    F.col("_last.activity").alias("last_status"),
                    F.col("_last.start").alias("last_date"),
                    is_final(F.col("_last.activity")).alias("is_already_closed")))


@dataclass
class ClosedLog:
    """Result of :func:`close_cases`."""

    added: DataFrame
    log: DataFrame
    counts: DataFrame


def close_cases(log: DataFrame, cutoff_month: int = 10, cutoff_day: int = 1,
                hot: HotKeyRule = DEFAULT_HOT_KEYS) -> ClosedLog:
    """Add WITHDRAWN events that close open cases.

    * switch: order each student's distinct (case, time) pairs by time, then
      case; whenever the next pair belongs to another case and the current
      case is open, close the current case at the next pair's time
    * cutoff: an open case last active before 1 October of its year is
      closed on that day at midnight

    Both rules may fire for one case, and a case can be closed several times.
    Added rows sort after real rows at equal times (``is_added`` = 1).
    """
    open_cases = (case_final_status(log).where(~F.col("is_already_closed"))
                  .withColumnRenamed("bsnhash", "_case_student"))
    # Repeated pairs stand next to each other, so the next other case is found with them too.
    ordinary, hot_rows = split_hot(log.select("bsnhash", "case_id", "start"), ["bsnhash"], hot)
    w = Window.partitionBy("bsnhash").orderBy("start", "case_id")
    nxt = ordinary.withColumns({"_next_case": F.lead("case_id").over(w),
                                "_next_start": F.lead("start").over(w)})
    if has_rows(hot_rows):
        unknown = (previous_in_order(hot_rows.distinct(), ["bsnhash"],
                                     [F.col("start").asc(), F.col("case_id").asc()],
                                     ["case_id", "start"], prefix="_n_", position="_pos",
                                     step=-1)
                   .withColumnsRenamed({"_n_case_id": "_next_case", "_n_start": "_next_start"})
                   .drop("_pos"))
        nxt = nxt.unionByName(unknown)
    # A student leaves a case for another one or for good.  The last event of a case is
    # always followed by such a leave, so one join with the open cases serves both rules.
    leaves = nxt.where(F.col("_next_case").isNull() | (F.col("_next_case") != F.col("case_id")))
    is_last = ((F.col("start") == F.col("last_date"))
               & F.col("bsnhash").eqNullSafe(F.col("last_student")))
    cutoff_at = F.make_timestamp_ntz(F.col("case_year"), F.lit(cutoff_month), F.lit(cutoff_day),
                                     F.lit(0), F.lit(0), F.lit(0))

    def closure(student, at, reason):
        return F.struct(F.col(student).alias("bsnhash"), at.alias("begindatum"), F.lit(reason).alias("closure_reason"))

    closures = (leaves.join(open_cases, "case_id")
                .select("case_id", "case_year", "resource", F.inline(F.array_compact(F.array(
                    F.when(F.col("_next_case").isNotNull(), closure("bsnhash", F.col("_next_start"), "switch")),
                    F.when(is_last & (F.col("last_date") < cutoff_at),
                           closure("_case_student", cutoff_at, "cutoff"))))))
                .withColumn("status", F.lit("WITHDRAWN")))
    added = closures.select("case_id", "bsnhash", "begindatum", "status", "closure_reason")
    added_log = closures.select(F.lit(None).cast("long").alias("event_seq"), "case_id", "bsnhash",
                                "case_year", F.col("status").alias("activity"),
                                F.col("begindatum").alias("start"), "resource",
                                F.lit(1).alias("is_added"))
    extended = log.unionByName(added_log)
    counts = added.groupBy("closure_reason").agg(F.count(F.lit(1)).alias("added_rows"))
    return ClosedLog(added=added, log=extended, counts=counts)


def activity_log(log: DataFrame, hot: HotKeyRule = DEFAULT_HOT_KEYS) -> DataFrame:
    """Per event: its completion (next start in the case) and next activity."""
    return _steps(log, hot).select("event_seq", "case_id", "activity", "start", "complete",
                                   "activity_towards", "resource")


def _cases_per_resource(log: DataFrame) -> DataFrame:
    return log.groupBy("resource").agg(F.count_distinct("case_id").alias("_cases"))


def process_nodes(log: DataFrame) -> DataFrame:
    """Fraction of a resource's cases containing each activity, plus Start
    and End (always 1)."""
    n = _cases_per_resource(log)
    per = (join_null_safe(log.groupBy("resource", "activity")
                          .agg(F.count_distinct("case_id").alias("_with")), n, ["resource"])
           .select("resource", "activity",
                   (F.col("_with") / F.col("_cases")).alias("case_fraction")))
    ends = n.select("resource", F.explode(F.array(F.lit("Start"), F.lit("End"))).alias("activity"),
                    F.lit(1.0).alias("case_fraction"))
    return per.unionByName(ends)


def process_edges(log: DataFrame, hot: HotKeyRule = DEFAULT_HOT_KEYS) -> DataFrame:
    """Fraction of a resource's cases containing each directly-follows pair,
    including Start and End edges and self-loops.

    Every case has one Start edge, so these also count the resource's cases
    and need no pass of their own.
    """
    steps = _steps(log, hot).withColumn("to_activity",
                                        F.coalesce("activity_towards", F.lit("End")))
    inner = F.struct(F.col("activity").alias("from_activity"), "to_activity")
    start = F.struct(F.lit("Start").alias("from_activity"), F.col("activity").alias("to_activity"))
    edges = steps.select("resource", "case_id", F.inline(
        F.when(F.col("is_first"), F.array(start, inner)).otherwise(F.array(inner))))
    counted = (edges.groupBy("resource", "from_activity", "to_activity")
               .agg(F.count_distinct("case_id").alias("_with")))
    # One row per resource and pair of activities, so this window is small.
    cases = F.sum(F.when(F.col("from_activity") == "Start", F.col("_with"))).over(
        Window.partitionBy("resource"))
    return counted.select("resource", "from_activity", "to_activity",
                          (F.col("_with") / cases).alias("case_fraction"))


def prune_process_map(edges: DataFrame, nodes: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Drop edges below ``threshold``, then nodes no kept edge touches."""
    kept = edges.where(F.col("case_fraction") >= threshold)
    ends = (kept.select("resource", F.col("from_activity").alias("activity"))
            .unionByName(kept.select("resource", F.col("to_activity").alias("activity"))))
    kept_nodes = join_null_safe(nodes, ends, ["resource", "activity"], "left_semi")
    e = kept.select(F.lit("edge").alias("kind"), "resource", "from_activity", "to_activity",
                    "case_fraction")
    n = kept_nodes.select(F.lit("node").alias("kind"), "resource",
                          F.col("activity").alias("from_activity"),
                          F.lit(None).cast("string").alias("to_activity"), "case_fraction")
    return e.unionByName(n)


def variant_comparison(events: DataFrame) -> DataFrame:
    """Cases, events and events per case for the registered-year log, the
    repaired-year log and the repaired-year log with closures.

    Closures add events to cases that exist, so the last variant needs no log
    of its own.
    """
    cases = case_key(events)
    added = close_cases(process_log(cases)).added.agg(F.count(F.lit(1)).alias("_added"))
    # Both keys keep the same events, so one pass over the log counts the cases of either year.
    keyed = case_key(cases.withColumnRenamed("case_id", "_derived_id"), "schooljaar")
    either = keyed.select(F.inline(F.array(
        F.struct(F.lit(False).alias("repaired"), "case_id"),
        F.struct(F.lit(True).alias("repaired"), F.col("_derived_id").alias("case_id")))))
    counted = either.groupBy("repaired", "case_id").agg(F.count(F.lit(1)).alias("events")).agg(
        F.count_if(~F.col("repaired")).alias("_registered"), F.count_if("repaired").alias("_derived"),
        F.coalesce(F.sum(F.when(F.col("repaired"), F.col("events"))), F.lit(0)).alias("_events"))

    def variant(name, cases, events):
        return F.struct(F.lit(name).alias("variant"), F.col(cases).alias("cases"), events.alias("events"))

    out = attach_one_row(counted, added).select(F.inline(F.array(
        variant("registered", "_registered", F.col("_events")), variant("derived", "_derived", F.col("_events")),
        variant("closed", "_derived", F.col("_events") + F.col("_added")))))
    return out.select("variant", "cases", "events",
                      rounded(F.col("events") / F.col("cases"), 2).alias("events_per_case"))


# Reference SQL (DuckDB dialect, tables as views); tests compare the Spark
# operators with it.
CASES_SQL_CTE = SCHOOL_YEAR_SQL_CTE + """
, cases AS (
  SELECT *, concat_ws('_', coalesce(ketenid, 'NA'), coalesce(bsnhash, 'NA'),
                      coalesce(CAST(schooljaar_afgeleid AS VARCHAR), 'NA'),
                      coalesce(opleidingcode, 'NA'), coalesce(instellingserkenningscode, 'NA'),
                      coalesce(onderwijslocatiecode, 'NA')) AS case_id
  FROM repaired WHERE status IS NOT NULL AND begindatum IS NOT NULL),
final AS (
  SELECT case_id, any_value(bsnhash) AS bsnhash, any_value(schooljaar_afgeleid) AS case_year,
         arg_max(status, (begindatum, event_seq)) AS last_status, max(begindatum) AS last_date
  FROM cases GROUP BY 1),
final_flag AS (SELECT *, coalesce(last_status IN ('ENROLLED', 'WITHDRAWN', 'REJECTED'), false)
                           AS is_already_closed FROM final),
steps AS (
  SELECT case_id, instellingserkenningscode AS resource, status AS activity,
         coalesce(lead(status) OVER w, 'End') AS to_activity, row_number() OVER w AS pos
  FROM cases WINDOW w AS (PARTITION BY case_id ORDER BY begindatum, event_seq)),
edges AS (
  SELECT resource, case_id, activity AS from_activity, to_activity FROM steps
  UNION ALL SELECT resource, case_id, 'Start', activity FROM steps WHERE pos = 1),
per_resource AS (SELECT instellingserkenningscode AS resource, count(DISTINCT case_id) AS n
                 FROM cases GROUP BY 1)
"""

CASE_KEY_SQL = CASES_SQL_CTE + """
SELECT event_seq, case_id FROM cases
"""

CASE_FINAL_STATUS_SQL = CASES_SQL_CTE + """
SELECT case_id, last_status, last_date, is_already_closed FROM final_flag
"""

ACTIVITY_LOG_SQL = CASES_SQL_CTE + """
SELECT event_seq, case_id, status AS activity, begindatum AS start,
       lead(begindatum) OVER w AS complete, lead(status) OVER w AS activity_towards,
       instellingserkenningscode AS resource
FROM cases WINDOW w AS (PARTITION BY case_id ORDER BY begindatum, event_seq)
"""

PROCESS_NODES_SQL = CASES_SQL_CTE + """
SELECT c.resource, c.activity, c.k / p.n AS case_fraction FROM (
  SELECT instellingserkenningscode AS resource, status AS activity, count(DISTINCT case_id) AS k
  FROM cases GROUP BY 1, 2) c
JOIN per_resource p ON p.resource IS NOT DISTINCT FROM c.resource
UNION ALL SELECT resource, 'Start', 1.0 FROM per_resource
UNION ALL SELECT resource, 'End', 1.0 FROM per_resource
"""

PROCESS_EDGES_SQL = CASES_SQL_CTE + """
SELECT e.resource, e.from_activity, e.to_activity, e.k / p.n AS case_fraction FROM (
  SELECT resource, from_activity, to_activity, count(DISTINCT case_id) AS k FROM edges
  GROUP BY 1, 2, 3) e
JOIN per_resource p ON p.resource IS NOT DISTINCT FROM e.resource
"""

CLOSE_CASES_SQL = CASES_SQL_CTE + """
, open_cases AS (SELECT * FROM final_flag WHERE NOT is_already_closed),
pairs AS (SELECT DISTINCT bsnhash, case_id, begindatum FROM cases),
nxt AS (SELECT *, lead(case_id) OVER w AS next_case, lead(begindatum) OVER w AS next_time
        FROM pairs WINDOW w AS (PARTITION BY bsnhash ORDER BY begindatum, case_id))
SELECT n.case_id, n.bsnhash, n.next_time AS begindatum, 'WITHDRAWN' AS status,
       'switch' AS closure_reason
FROM nxt n JOIN open_cases o ON o.case_id = n.case_id
WHERE n.next_case IS NOT NULL AND n.next_case <> n.case_id
UNION ALL
SELECT case_id, bsnhash, make_timestamp(case_year, 10, 1, 0, 0, 0), 'WITHDRAWN', 'cutoff'
FROM open_cases WHERE last_date < make_timestamp(case_year, 10, 1, 0, 0, 0)
"""

PRUNE_PROCESS_MAP_SQL = CASES_SQL_CTE + """
, node_rows AS (
  SELECT c.resource, c.activity, c.k / p.n AS case_fraction FROM (
    SELECT instellingserkenningscode AS resource, status AS activity, count(DISTINCT case_id) AS k
    FROM cases GROUP BY 1, 2) c
  JOIN per_resource p ON p.resource IS NOT DISTINCT FROM c.resource
  UNION ALL SELECT resource, 'Start', 1.0 FROM per_resource
  UNION ALL SELECT resource, 'End', 1.0 FROM per_resource),
edge_rows AS (
  SELECT e.resource, e.from_activity, e.to_activity, e.k / p.n AS case_fraction FROM (
    SELECT resource, from_activity, to_activity, count(DISTINCT case_id) AS k FROM edges
    GROUP BY 1, 2, 3) e
  JOIN per_resource p ON p.resource IS NOT DISTINCT FROM e.resource),
kept AS (SELECT * FROM edge_rows WHERE case_fraction >= 0.05),
ends AS (SELECT resource, from_activity AS activity FROM kept
         UNION SELECT resource, to_activity FROM kept)
SELECT 'edge' AS kind, resource, from_activity, to_activity, case_fraction FROM kept
UNION ALL
SELECT 'node', n.resource, n.activity, CAST(NULL AS VARCHAR), n.case_fraction FROM node_rows n
WHERE EXISTS (SELECT 1 FROM ends x WHERE x.resource IS NOT DISTINCT FROM n.resource
              AND x.activity = n.activity)
"""

VARIANT_COMPARISON_SQL = CASES_SQL_CTE + """
, registered AS (
  SELECT concat_ws('_', coalesce(ketenid, 'NA'), coalesce(bsnhash, 'NA'),
                   coalesce(CAST(schooljaar AS VARCHAR), 'NA'), coalesce(opleidingcode, 'NA'),
                   coalesce(instellingserkenningscode, 'NA'),
                   coalesce(onderwijslocatiecode, 'NA')) AS case_id
  FROM status_events WHERE status IS NOT NULL AND begindatum IS NOT NULL),
open_cases AS (SELECT * FROM final_flag WHERE NOT is_already_closed),
pairs AS (SELECT DISTINCT bsnhash, case_id, begindatum FROM cases),
nxt AS (SELECT *, lead(case_id) OVER w AS next_case
        FROM pairs WINDOW w AS (PARTITION BY bsnhash ORDER BY begindatum, case_id)),
added AS (
  SELECT n.case_id FROM nxt n JOIN open_cases o ON o.case_id = n.case_id
  WHERE n.next_case IS NOT NULL AND n.next_case <> n.case_id
  UNION ALL
  SELECT case_id FROM open_cases WHERE last_date < make_timestamp(case_year, 10, 1, 0, 0, 0)),
closed AS (SELECT case_id FROM cases UNION ALL SELECT case_id FROM added),
v AS (
  SELECT 'registered' AS variant, count(DISTINCT case_id) AS cases, count(*) AS events
  FROM registered
  UNION ALL SELECT 'derived', count(DISTINCT case_id), count(*) FROM cases
  UNION ALL SELECT 'closed', count(DISTINCT case_id), count(*) FROM closed)
SELECT variant, cases, events, round_even(events / cases, 2) AS events_per_case FROM v
"""
