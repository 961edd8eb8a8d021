"""Approximate aggregates and the intake forecast.

Approximate distinct counts use HyperLogLog++ sketches and quantiles use
Greenwald-Khanna summaries: both merge partial results from every task, so
a large institution never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.operators.applications import with_pattern
from intakeflow.operators.common import attach_one_row, join_null_safe
from intakeflow.schema import INSTITUTION


def approx_students_per_institution(events: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct non-null students per institution and registered year."""
    return (events.groupBy(INSTITUTION, "schooljaar")
            .agg(F.approx_count_distinct("bsnhash", rsd=relative_error).alias("students_approx")))


def duration_quantiles(apps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of application duration per institution; the
    rank error is at most n / ``accuracy``."""
    q = F.percentile_approx("application_duration_days", [0.25, 0.5, 0.75], accuracy)
    return (apps.where(F.col("application_duration_days").isNotNull())
            .groupBy(INSTITUTION)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(INSTITUTION, "n", F.col("_q")[0].cast("int").alias("p25"),
                    F.col("_q")[1].cast("int").alias("p50"),
                    F.col("_q")[2].cast("int").alias("p75")))


def _smoothed(child_enrolled, child_n, parent_rate, strength):
    return (child_enrolled + F.lit(strength) * parent_rate) / (child_n + F.lit(strength))


def enrolment_model(train: DataFrame, strength: float = 20.0) -> dict:
    """Hierarchically smoothed enrolment probabilities.

    Levels: overall -> pattern -> institution x pattern -> institution x
    programme x pattern.  Each level's rate is shrunk toward its parent with
    ``strength`` pseudo-applications, so small groups borrow strength from
    larger ones.  Only applications with a known outcome (non-null flag)
    train the model.  Returns the rate tables (small aggregated frames).
    """
    t = with_pattern(train).where(F.col("is_enrolled").isNotNull()).withColumn(
        "_y", F.col("is_enrolled").cast("double"))
    overall = t.agg(F.avg("_y").alias("p_all"))
    pattern = (attach_one_row(t.groupBy("pattern_type").agg(F.sum("_y").alias("_e"),
                                                            F.count(F.lit(1)).alias("_n")), overall)
               .select("pattern_type", _smoothed(F.col("_e"), F.col("_n"), F.col("p_all"),
                                                 strength).alias("p_pattern")))
    inst = (t.groupBy(INSTITUTION, "pattern_type")
            .agg(F.sum("_y").alias("_e"), F.count(F.lit(1)).alias("_n"))
            .join(F.broadcast(pattern), "pattern_type")
            .select(INSTITUTION, "pattern_type",
                    _smoothed(F.col("_e"), F.col("_n"), F.col("p_pattern"), strength)
                    .alias("p_inst")))
    prog = (t.groupBy(INSTITUTION, "opleidingcode", "pattern_type")
            .agg(F.sum("_y").alias("_e"), F.count(F.lit(1)).alias("_n"))
            .transform(lambda d: join_null_safe(d, inst, [INSTITUTION, "pattern_type"]))
            .select(INSTITUTION, "opleidingcode", "pattern_type",
                    _smoothed(F.col("_e"), F.col("_n"), F.col("p_inst"), strength)
                    .alias("p_prog")))
    return {"overall": overall, "pattern": pattern, "institution": inst, "programme": prog}


def _join_level(apps: DataFrame, table: DataFrame, keys) -> DataFrame:
    """Left join on null-safe keys; the table's keys are renamed first so the
    join stays unambiguous when both sides come from the same input."""
    renamed = table.withColumnsRenamed({k: f"_m_{k}" for k in keys})
    cond = [apps[k].eqNullSafe(renamed[f"_m_{k}"]) for k in keys]
    return apps.join(renamed, cond, "left").drop(*[f"_m_{k}" for k in keys])


def score_applications(apps: DataFrame, model: dict) -> DataFrame:
    """Enrolment probability of each application: the most specific level of
    the model that knows it."""
    a = with_pattern(apps)
    a = _join_level(a, model["programme"], [INSTITUTION, "opleidingcode", "pattern_type"])
    a = _join_level(a, model["institution"], [INSTITUTION, "pattern_type"])
    a = _join_level(a, F.broadcast(model["pattern"]), ["pattern_type"])
    a = attach_one_row(a, model["overall"])
    return (a.withColumn("p_enrolled", F.coalesce("p_prog", "p_inst", "p_pattern", "p_all"))
            .drop("p_prog", "p_inst", "p_pattern", "p_all"))


def intake_forecast(apps: DataFrame, target_year: int, history_years: int = 3,
                    year_column: str = "schooljaar_afgeleid", strength: float = 20.0) -> DataFrame:
    """Expected intake per institution and programme for ``target_year``.

    The model learns from the ``history_years`` school years before the
    target (by ``year_column``, the repaired year by default, since the
    registered year is often 0) and scores every application of the target
    year.  Where the target year's outcomes are known, the actual enrolments
    are reported next to the forecast for back-testing.
    """
    year = F.col(year_column)
    train = apps.where((year < target_year) & (year >= target_year - history_years))
    model = enrolment_model(train, strength)
    scored = score_applications(apps.where(year == target_year), model)
    return (scored.groupBy(INSTITUTION, "opleidingcode")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.sum("p_enrolled").alias("expected_enrolments"),
                 F.count_if(F.col("is_enrolled")).alias("actual_enrolments"))
            .withColumn("schooljaar", F.lit(target_year))
            .select("schooljaar", INSTITUTION, "opleidingcode", "applications",
                    "expected_enrolments", "actual_enrolments"))


def brier_score(scored: DataFrame) -> DataFrame:
    """Mean squared error of ``p_enrolled`` against the known outcome."""
    known = scored.where(F.col("is_enrolled").isNotNull())
    return known.agg(F.avg(F.pow(F.col("p_enrolled") - F.col("is_enrolled").cast("double"), 2))
                     .alias("brier"), F.count(F.lit(1)).alias("n"))
