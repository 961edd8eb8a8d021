"""Per-event context within the application and the student-year.

Events are ordered by day of ``begindatum`` then ``event_seq``; undated rows
sort last and so never affect dated ones.

Ordinary rows: all windows are keyed by the student-year or by the
application (which contains the student-year key), so a single hash exchange
on (bsnhash, schooljaar) serves all of them, and each group is one real
student's year.  Hot student-years are never given to one task: rows
without a student id (one student-year per year by definition) and rows of
any student-year with a very large number of rows (a placeholder id, for
instance; see :class:`~intakeflow.operators.common.HotKeyRule`).  For them
positions come from distributed numbering, the previous row from a join on
position, and running maxima from per-day aggregates.  That path is only
planned when such rows exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakeflow.functions.status import status_numeric
from intakeflow.operators.common import (DEFAULT_HOT_KEYS, HotKeyRule, has_rows, join_null_safe,
                                         previous_in_order, sequential_ids, split_hot)
from intakeflow.operators.enrich import STATUS_NUMERIC_SQL
from intakeflow.schema import APP_KEYS, SY_KEYS, require_columns

_DAY = "__day"


def _by_day(partition):
    return (Window.partitionBy(*partition)
            .orderBy(F.col(_DAY).asc_nulls_last(), F.col("event_seq").asc()))


def _day_order():
    return [F.col(_DAY).asc_nulls_last(), F.col("event_seq").asc()]


def _with_day(events: DataFrame) -> DataFrame:
    out = events.withColumn(_DAY, F.to_date("begindatum"))
    if "status_numeric" not in events.columns:
        out = out.withColumn("status_numeric", status_numeric(F.col("status")))
    return out


def _split(events: DataFrame, hot: HotKeyRule):
    """Rows of ordinary student-years, and rows of hot ones.

    A real student's year holds a few dozen events at most, so windows over
    the student-year are safe for the first part.  Rows without a student id
    all share one student-year per year (nulls match nulls), and a broken
    id may collect a large share of the log; such groups take the
    sort-based path instead.
    """
    return split_hot(events, SY_KEYS, hot)


def _progression_windows(e: DataFrame) -> DataFrame:
    w = _by_day(APP_KEYS)
    return e.withColumns({
        "prev_status": F.lag("status").over(w),
        "_prev_rank": F.lag("status_numeric").over(w),
        "_first_day": F.min(_DAY).over(Window.partitionBy(*APP_KEYS)),
    })


def _progression_sorted(e: DataFrame) -> DataFrame:
    p = previous_in_order(e, APP_KEYS, _day_order(), ["status", "status_numeric"],
                          prefix="_p_", position="_pos").drop("_pos")
    first = e.groupBy(*APP_KEYS).agg(F.min(_DAY).alias("_first_day"))
    return (join_null_safe(p, first, APP_KEYS, "left")
            .withColumnsRenamed({"_p_status": "prev_status", "_p_status_numeric": "_prev_rank"}))


def _finish_progression(e: DataFrame) -> DataFrame:
    return (e.withColumn("days_since_first_application", F.datediff(F.col(_DAY), F.col("_first_day")))
            .withColumn("is_status_upgrade", F.col("prev_status").isNull()
                        | F.coalesce(F.col("status_numeric") > F.col("_prev_rank"), F.lit(False)))
            .drop("_prev_rank", "_first_day"))


def status_progression(events: DataFrame, hot: HotKeyRule = DEFAULT_HOT_KEYS) -> DataFrame:
    """Add prev_status, is_status_upgrade and days_since_first_application."""
    require_columns(events, APP_KEYS + ["event_seq", "status", "begindatum"], "status_progression")
    keyed, unkeyed = _split(_with_day(events), hot)
    out = _progression_windows(keyed.repartition(*SY_KEYS))
    if has_rows(unkeyed):
        out = out.unionByName(_progression_sorted(unkeyed))
    return _finish_progression(out).drop(_DAY)


def _sequence_windows(e: DataFrame) -> DataFrame:
    sy = Window.partitionBy(*SY_KEYS)
    apps = F.size(F.collect_set(F.struct("opleidingcode", "instellingserkenningscode")).over(sy))
    return e.withColumns({
        "applications_so_far": F.row_number().over(_by_day(SY_KEYS)).cast("int"),
        "student_other_applications_exist": apps > 1,
    })


def _sequence_sorted(e: DataFrame) -> DataFrame:
    full = [F.col(k).asc_nulls_first() for k in SY_KEYS] + _day_order()
    numbered = sequential_ids(e, full, "_pos")
    per_year = numbered.groupBy(*SY_KEYS).agg(
        F.min("_pos").alias("_first_pos"),
        (F.count_distinct(F.struct("opleidingcode", "instellingserkenningscode")) > 1)
        .alias("student_other_applications_exist"))
    return (join_null_safe(numbered, per_year, SY_KEYS, "left")
            .withColumn("applications_so_far",
                        (F.col("_pos") - F.col("_first_pos") + 1).cast("int"))
            .drop("_pos", "_first_pos"))


def student_sequence(events: DataFrame, hot: HotKeyRule = DEFAULT_HOT_KEYS) -> DataFrame:
    """Add applications_so_far (the event's position in its student-year)
    and student_other_applications_exist (more than one application in the
    whole student-year; it looks ahead)."""
    require_columns(events, APP_KEYS + ["event_seq", "begindatum"], "student_sequence")
    keyed, unkeyed = _split(_with_day(events), hot)
    out = _sequence_windows(keyed.repartition(*SY_KEYS))
    if has_rows(unkeyed):
        out = out.unionByName(_sequence_sorted(unkeyed))
    return out.drop(_DAY)


def _best_windows(e: DataFrame) -> DataFrame:
    upto_day = (Window.partitionBy(*SY_KEYS).orderBy(F.col(_DAY).asc_nulls_last())
                .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return e.withColumn("student_max_status_numeric",
                        F.max("status_numeric").over(upto_day).cast("int"))


def _best_sorted(e: DataFrame) -> DataFrame:
    # One row per (student-year, day): a few hundred days per student-year.
    per_day = e.groupBy(*SY_KEYS, _DAY).agg(F.max("status_numeric").alias("_day_best"))
    upto_day = (Window.partitionBy(*SY_KEYS).orderBy(F.col(_DAY).asc_nulls_last())
                .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    running = per_day.select(*SY_KEYS, _DAY, F.max("_day_best").over(upto_day).cast("int")
                             .alias("student_max_status_numeric"))
    return join_null_safe(e, running, SY_KEYS + [_DAY], "left")


def _finish_best(e: DataFrame) -> DataFrame:
    return e.withColumn("student_is_max_status",
                        F.col("status_numeric") == F.col("student_max_status_numeric"))


def student_best_status(events: DataFrame, hot: HotKeyRule = DEFAULT_HOT_KEYS) -> DataFrame:
    """Add the best status rank of the student-year up to and including the
    event's day (same-day events count), and whether this event holds it.
    An undated event sees the whole student-year."""
    require_columns(events, SY_KEYS + ["event_seq", "status", "begindatum"], "student_best_status")
    keyed, unkeyed = _split(_with_day(events), hot)
    out = _best_windows(keyed.repartition(*SY_KEYS))
    if has_rows(unkeyed):
        out = out.unionByName(_best_sorted(unkeyed))
    return _finish_best(out).drop(_DAY)


def application_ids(events: DataFrame) -> DataFrame:
    """One row per distinct application key with a dense ``group_id`` from 1
    in ascending key order (nulls first, text by code point) and its event
    count.  Numbering is distributed: see
    :func:`intakeflow.operators.common.sequential_ids`."""
    keys = events.groupBy(*APP_KEYS).agg(F.count(F.lit(1)).alias("events"))
    order = [F.col(c).asc_nulls_first() for c in APP_KEYS]
    return sequential_ids(keys, order, "group_id")


def student_context(events: DataFrame, hot: HotKeyRule = DEFAULT_HOT_KEYS) -> DataFrame:
    """The context columns that depend on one student-year only: progression,
    sequence and best status.

    Rows of ordinary student-years share one exchange on the student-year
    key for all three window families; rows of hot student-years (no student
    id, or a very large one) take the sort-based paths.
    """
    keyed, unkeyed = _split(_with_day(events), hot)
    k = keyed.repartition(*SY_KEYS)
    e = _finish_best(_best_windows(_sequence_windows(_finish_progression(_progression_windows(k)))))
    if has_rows(unkeyed):
        u = _finish_progression(_progression_sorted(unkeyed))
        e = e.unionByName(_finish_best(_best_sorted(_sequence_sorted(u))))
    return e.drop(_DAY)


def with_context(events: DataFrame, hot: HotKeyRule = DEFAULT_HOT_KEYS) -> DataFrame:
    """All context columns: those of :func:`student_context`, and ``group_id``,
    the application's number, joined back on the null-safe key."""
    e = student_context(events, hot)
    ids = (application_ids(events).drop("events")
           .withColumnsRenamed({c: f"__id_{c}" for c in APP_KEYS}))
    joined = e.join(ids, [e[c].eqNullSafe(ids[f"__id_{c}"]) for c in APP_KEYS], "left")
    return joined.drop(*[f"__id_{c}" for c in APP_KEYS])


# Reference SQL (DuckDB dialect, tables as views); tests compare the Spark
# operators with it.
_APP = "bsnhash, schooljaar, opleidingcode, instellingserkenningscode"
_DATED = f"""
WITH e AS (SELECT *, CAST(begindatum AS DATE) AS d, {STATUS_NUMERIC_SQL} AS sn FROM status_events)
"""

APPLICATION_ID_SQL = f"""
SELECT {_APP},
       dense_rank() OVER (ORDER BY bsnhash ASC NULLS FIRST, schooljaar ASC NULLS FIRST,
                          opleidingcode ASC NULLS FIRST,
                          instellingserkenningscode ASC NULLS FIRST) AS group_id,
       count(*) AS events
FROM status_events GROUP BY 1, 2, 3, 4
"""

STATUS_PROGRESSION_SQL = _DATED + f"""
SELECT event_seq, lag(status) OVER w AS prev_status,
       (lag(status) OVER w IS NULL) OR coalesce(sn > lag(sn) OVER w, false) AS is_status_upgrade,
       CAST(date_diff('day', min(d) OVER (PARTITION BY {_APP}), d) AS INT)
         AS days_since_first_application
FROM e WINDOW w AS (PARTITION BY {_APP} ORDER BY d ASC NULLS LAST, event_seq)
"""

STUDENT_SEQUENCE_SQL = _DATED + f"""
, n AS (SELECT bsnhash, schooljaar,
               count(DISTINCT concat_ws(chr(1), coalesce(opleidingcode, chr(0)),
                                        coalesce(instellingserkenningscode, chr(0)))) AS apps
        FROM status_events GROUP BY 1, 2)
SELECT e.event_seq,
       CAST(row_number() OVER (PARTITION BY e.bsnhash, e.schooljaar
                               ORDER BY e.d ASC NULLS LAST, e.event_seq) AS INT)
         AS applications_so_far,
       n.apps > 1 AS student_other_applications_exist
FROM e JOIN n ON e.bsnhash IS NOT DISTINCT FROM n.bsnhash
             AND e.schooljaar IS NOT DISTINCT FROM n.schooljaar
"""

STUDENT_BEST_STATUS_SQL = _DATED + """
, b AS (SELECT event_seq, sn,
               CAST(max(sn) OVER (PARTITION BY bsnhash, schooljaar ORDER BY d ASC NULLS LAST
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INT) AS best
        FROM e)
SELECT event_seq, best AS student_max_status_numeric, sn = best AS student_is_max_status FROM b
"""

PREPARE_STUDENT_CONTEXT_SQL = _DATED + f"""
, ids AS (
  SELECT {_APP}, dense_rank() OVER (ORDER BY bsnhash ASC NULLS FIRST, schooljaar ASC NULLS FIRST,
         opleidingcode ASC NULLS FIRST, instellingserkenningscode ASC NULLS FIRST) AS group_id
  FROM (SELECT DISTINCT {_APP} FROM status_events)),
n AS (SELECT bsnhash, schooljaar,
             count(DISTINCT concat_ws(chr(1), coalesce(opleidingcode, chr(0)),
                                      coalesce(instellingserkenningscode, chr(0)))) AS apps
      FROM status_events GROUP BY 1, 2),
w AS (
  SELECT e.*, lag(status) OVER a AS prev_status, lag(sn) OVER a AS prev_sn,
         min(d) OVER (PARTITION BY {_APP}) AS first_d,
         row_number() OVER (PARTITION BY bsnhash, schooljaar ORDER BY d ASC NULLS LAST,
                            event_seq) AS so_far,
         max(sn) OVER (PARTITION BY bsnhash, schooljaar ORDER BY d ASC NULLS LAST
                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM e WINDOW a AS (PARTITION BY {_APP} ORDER BY d ASC NULLS LAST, event_seq))
SELECT w.event_seq, i.group_id, w.prev_status,
       (w.prev_status IS NULL) OR coalesce(w.sn > w.prev_sn, false) AS is_status_upgrade,
       CAST(date_diff('day', w.first_d, w.d) AS INT) AS days_since_first_application,
       CAST(w.so_far AS INT) AS applications_so_far,
       n.apps > 1 AS student_other_applications_exist,
       CAST(w.best AS INT) AS student_max_status_numeric, w.sn = w.best AS student_is_max_status
FROM w
JOIN ids i ON w.bsnhash IS NOT DISTINCT FROM i.bsnhash
  AND w.schooljaar IS NOT DISTINCT FROM i.schooljaar
  AND w.opleidingcode IS NOT DISTINCT FROM i.opleidingcode
  AND w.instellingserkenningscode IS NOT DISTINCT FROM i.instellingserkenningscode
JOIN n ON w.bsnhash IS NOT DISTINCT FROM n.bsnhash AND w.schooljaar IS NOT DISTINCT FROM n.schooljaar
"""
