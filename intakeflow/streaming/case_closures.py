"""Close cases on a stream once 1 October of their school year has passed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from intakeflow.functions.status import is_final
from intakeflow.operators.common import attach_one_row
from intakeflow.operators.process import case_key
from intakeflow.streaming.status_stream import run_to_folder


def case_states_stream(events: DataFrame, output_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """The latest event of each case, and the latest time seen at all.

    Both are kept as streaming state under one checkpoint, the time under a null
    ``case_id``.  The log itself tells the time: a late row never moves it back,
    and no row comes too late to count.
    """
    cases = case_key(events).select("case_id", "begindatum", "event_seq", "status", "case_year")
    clock = events.where(F.col("begindatum").isNotNull()).select("begindatum")
    rows = cases.unionByName(clock, allowMissingColumns=True)
    latest = rows.groupBy("case_id").agg(
        F.max(F.struct("begindatum", "event_seq", "status", "case_year")).alias("latest"))
    return run_to_folder(latest.select("case_id", "latest.*"), output_dir, checkpoint, available_now, "case_states")


def closed_by_cutoff(states: DataFrame) -> DataFrame:
    """Cases still open when 1 October of their year passed, from the latest
    states of :func:`case_states_stream`.

    A late row changes its case's state, and with it the closure: the case gets
    another last status, or is no longer in the result.
    """
    now = states.where(F.col("case_id").isNull()).agg(F.max("begindatum").alias("_now"))
    closed_at = F.make_timestamp_ntz(F.col("case_year"), F.lit(10), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    open_cases = states.where(F.col("case_id").isNotNull() & ~is_final(F.col("status")))
    return (attach_one_row(open_cases.withColumn("closed_at", closed_at), now)
            .where((F.col("begindatum") < F.col("closed_at")) & (F.col("closed_at") <= F.col("_now")))
            .select("case_id", F.col("status").alias("last_status"), F.col("begindatum").alias("last_date"),
                    "closed_at"))
