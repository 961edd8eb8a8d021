"""Weekly status flow for one school year.

Entries (an application present in a status label in a week), transitions
between consecutive labels of an application, and the running stock per
week and status as a flow balance: entries so far minus exits so far.  The
balance is not a snapshot: a label repeated in a later week adds again.

The event-level work is one window over the application key; everything
after that runs on aggregated tables of at most (weeks x labels) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakeflow.functions import calendar as cal
from intakeflow.functions import status as stf
from intakeflow.operators.common import (DEFAULT_HOT_KEYS, HotKeyRule, attach_one_row, has_rows,
                                         join_null_safe, materialise, pct, previous_in_order,
                                         split_hot)
from intakeflow.operators.enrich import with_school_year
from intakeflow.operators.enrich import (ACADEMIC_MONTH_SQL, ACADEMIC_WEEK_SQL, SCHOOL_YEAR_SQL_CTE,
                                         STATUS_LABEL_SQL)
from intakeflow.schema import APP_KEYS, require_columns


def flow_events(events: DataFrame, year: int = 2024, year_column: str = "schooljaar_afgeleid",
                other_label: str | None = None) -> DataFrame:
    """Events of one school year with academic_week, academic_month and
    status_label; rows without a week or a label are left out.

    ``year_column`` is the derived year by default; the application key
    still uses the registered ``schooljaar``.  With ``other_label`` unknown
    statuses (null included) get that label instead of being dropped.
    """
    e = events
    if year_column == "schooljaar_afgeleid" and year_column not in e.columns:
        e = with_school_year(e)
    d = F.to_date("begindatum")
    e = (e.where(F.col(year_column) == year)
         .withColumns({"academic_week": cal.academic_week(d),
                       "academic_month": cal.academic_month(d),
                       "status_label": stf.status_label(F.col("status"), other_label)}))
    return e.where(F.col("academic_week").isNotNull() & F.col("status_label").isNotNull())


def weekly_status_entries(flow: DataFrame) -> DataFrame:
    """One row per distinct (application, week, month, label); count is 1."""
    return (flow.select(*APP_KEYS, "academic_week", "academic_month", "status_label").distinct()
            .withColumn("count", F.lit(1)))


def status_transitions(flow: DataFrame, by=(), hot: HotKeyRule = DEFAULT_HOT_KEYS
                       ) -> DataFrame:
    """Counts of label changes between consecutive events of an application,
    by week and month of the later event (and by the ``by`` keys)."""
    require_columns(flow, APP_KEYS + ["begindatum", "event_seq", "status_label"],
                    "status_transitions")
    # Ordinary applications: a window per application.  Applications without
    # a student id, or with a very large number of events, are ordered by
    # distributed numbering and paired with the previous row by a join.
    ordinary, hot_rows = split_hot(flow, APP_KEYS, hot)
    w = Window.partitionBy(*APP_KEYS).orderBy("begindatum", "event_seq")
    pairs = ordinary.withColumn("from_status", F.lag("status_label").over(w))
    if has_rows(hot_rows):
        unknown = (previous_in_order(hot_rows, APP_KEYS,
                                     [F.col("begindatum").asc_nulls_first(),
                                      F.col("event_seq").asc()],
                                     ["status_label"], prefix="_p_", position="_pos")
                   .withColumnRenamed("_p_status_label", "from_status").drop("_pos"))
        pairs = pairs.unionByName(unknown)
    return (pairs.where(F.col("from_status").isNotNull()
                        & (F.col("from_status") != F.col("status_label")))
            .groupBy(*by, "academic_week", "academic_month", "from_status",
                     F.col("status_label").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transition_count")))


def month_start_weeks(flow: DataFrame, by=()) -> DataFrame:
    return flow.groupBy(*by, "academic_month").agg(F.min("academic_week").alias("first_week"))


def _entry_counts(entries: DataFrame, by) -> DataFrame:
    """Entries per (keys, week, month, label): a small table, stored once, from
    which weeks, labels, bounds and inflow are read instead of from the log."""
    return materialise(entries.groupBy(*by, "academic_week", "academic_month", "status_label")
                       .agg(F.count(F.lit(1)).alias("_entries")))


def _stock(entries: DataFrame, transitions: DataFrame, grid: DataFrame, by=()) -> DataFrame:
    """Running balance on a (keys, week, status) grid."""
    by = list(by)
    into = entries.groupBy(*by, "academic_week", F.col("status_label").alias("status")).agg(
        F.sum("_entries").alias("flow"))
    out = transitions.groupBy(*by, "academic_week", F.col("from_status").alias("status")).agg(
        (-F.sum("transition_count")).alias("flow"))
    net = (into.unionByName(out).groupBy(*by, "academic_week", "status")
           .agg(F.sum("flow").alias("net")))
    g = join_null_safe(grid, net, by + ["academic_week", "status"], "left")
    running = (Window.partitionBy(*by, "status").orderBy("academic_week")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    g = g.withColumn("count", F.sum(F.coalesce(F.col("net"), F.lit(0))).over(running).cast("long"))
    g = g.withColumn("total",
                     F.sum("count").over(Window.partitionBy(*by, "academic_week")).cast("long"))
    return (g.withColumn("percentage", pct(F.col("count"), F.col("total")))
            .select(*by, "academic_week", "academic_month", "status", "count", "total",
                    "percentage"))


def _grid(weeks: DataFrame, entries: DataFrame, by) -> DataFrame:
    """Weeks times the labels seen (per ``by`` group).  The label list is
    bounded by the status vocabulary (seven labels)."""
    by = list(by)
    labels = entries.groupBy(*by).agg(F.array_sort(F.collect_set("status_label")).alias("_labels"))
    joined = join_null_safe(weeks, labels, by) if by else attach_one_row(weeks, labels)
    return joined.select(*by, "academic_week", "academic_month",
                         F.explode("_labels").alias("status"))


def weekly_status_stock(entries: DataFrame, transitions: DataFrame, by=()) -> DataFrame:
    """Stock for every observed week times every observed label.  The month
    of a week is the smallest month of its entries.  With ``by`` (for
    example the institution) each group gets its own grid and balance."""
    entries = _entry_counts(entries, by)
    weeks = entries.groupBy(*by, "academic_week").agg(
        F.min("academic_month").alias("academic_month"))
    return _stock(entries, transitions, _grid(weeks, entries, by), by)


def weekly_status_stock_dense(entries: DataFrame, transitions: DataFrame, by=()) -> DataFrame:
    """As :func:`weekly_status_stock` but over every week from the first to
    the last observed one; empty weeks carry the previous counts and have a
    null month."""
    by = list(by)
    entries = _entry_counts(entries, by)
    observed = entries.groupBy(*by, "academic_week").agg(
        F.min("academic_month").alias("academic_month"))
    bounds = entries.groupBy(*by).agg(F.min("academic_week").alias("_lo"),
                                      F.max("academic_week").alias("_hi"))
    span = bounds.select(*by, F.explode(F.sequence("_lo", "_hi")).alias("academic_week"))
    weeks = join_null_safe(span, observed, by + ["academic_week"], "left")
    return _stock(entries, transitions, _grid(weeks, entries, by), by)

# Reference SQL (DuckDB dialect, tables as views) for the 2024 defaults;
# tests compare the Spark operators with it.
_APP = "bsnhash, schooljaar, opleidingcode, instellingserkenningscode"
FLOW_SQL_CTE = SCHOOL_YEAR_SQL_CTE + f"""
, f AS (SELECT *, {ACADEMIC_WEEK_SQL} AS academic_week, {ACADEMIC_MONTH_SQL} AS academic_month,
               {STATUS_LABEL_SQL} AS status_label
        FROM repaired WHERE schooljaar_afgeleid = 2024),
f2 AS (SELECT * FROM f WHERE academic_week IS NOT NULL AND status_label IS NOT NULL)
"""
DENSE_FLOW_SQL_CTE = f"""
WITH f AS (SELECT *, {ACADEMIC_WEEK_SQL} AS academic_week, {ACADEMIC_MONTH_SQL} AS academic_month,
                  coalesce({STATUS_LABEL_SQL}, 'Other') AS status_label
           FROM status_events WHERE schooljaar = 2024),
f2 AS (SELECT * FROM f WHERE academic_week IS NOT NULL)
"""

_ENTRIES = f"""
, entries AS (SELECT DISTINCT {_APP}, academic_week, academic_month, status_label FROM f2),
trans AS (
  SELECT academic_week, academic_month, from_status, status_label AS to_status,
         count(*) AS transition_count
  FROM (SELECT *, lag(status_label) OVER (PARTITION BY {_APP} ORDER BY begindatum, event_seq)
                    AS from_status FROM f2)
  WHERE from_status IS NOT NULL AND from_status <> status_label GROUP BY 1, 2, 3, 4),
net AS (
  SELECT academic_week, status, sum(flow) AS net FROM (
    SELECT academic_week, status_label AS status, 1 AS flow FROM entries
    UNION ALL SELECT academic_week, from_status, -transition_count FROM trans) GROUP BY 1, 2),
labels AS (SELECT DISTINCT status_label AS status FROM entries)
"""

_STOCK = """
, stock AS (
  SELECT g.academic_week, g.academic_month, g.status,
         CAST(sum(coalesce(n.net, 0)) OVER (PARTITION BY g.status ORDER BY g.academic_week
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS "count"
  FROM grid g LEFT JOIN net n ON n.academic_week = g.academic_week AND n.status = g.status),
totals AS (SELECT *, CAST(sum("count") OVER (PARTITION BY academic_week) AS BIGINT) AS total
           FROM stock)
SELECT academic_week, academic_month, status, "count", total,
       100.0 * "count" / NULLIF(total, 0) AS percentage
FROM totals
"""

WEEKLY_STATUS_ENTRIES_SQL = FLOW_SQL_CTE + f"""
SELECT DISTINCT {_APP}, academic_week, academic_month, status_label, 1 AS "count" FROM f2
"""

STATUS_TRANSITIONS_SQL = FLOW_SQL_CTE + _ENTRIES + """
SELECT * FROM trans
"""

MONTH_START_WEEKS_SQL = FLOW_SQL_CTE + """
SELECT academic_month, min(academic_week) AS first_week FROM f2 GROUP BY 1
"""

WEEKLY_STATUS_STOCK_SQL = FLOW_SQL_CTE + _ENTRIES + """
, weeks AS (SELECT academic_week, min(academic_month) AS academic_month FROM entries GROUP BY 1),
grid AS (SELECT w.academic_week, w.academic_month, l.status FROM weeks w CROSS JOIN labels l)
""" + _STOCK

WEEKLY_STATUS_STOCK_DENSE_SQL = DENSE_FLOW_SQL_CTE + _ENTRIES + """
, observed AS (SELECT academic_week, min(academic_month) AS academic_month FROM entries GROUP BY 1),
span AS (SELECT CAST(range AS INT) AS academic_week FROM range(
           (SELECT min(academic_week) FROM entries), (SELECT max(academic_week) FROM entries) + 1)),
weeks AS (SELECT s.academic_week, o.academic_month FROM span s
          LEFT JOIN observed o ON o.academic_week = s.academic_week),
grid AS (SELECT w.academic_week, w.academic_month, l.status FROM weeks w CROSS JOIN labels l)
""" + _STOCK
