"""Season monitoring: delivery checks, reused chains and the forecast backtest."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from intakeflow.operators import monitoring
from intakeflow.plans import queries as q
from intakeflow.schema import INSTITUTION
from intakeflow.sources.tables import load_events, table_path
from tests.builders import day, events, ts
from tests.comparison import assert_same_rows, duck


def test_delivery_verdicts(spark):
    def row(seq, code, student, year=2025, postcode="1234", programme="25100"):
        return dict(event_seq=seq, bsnhash=student, schooljaar=year, opleidingcode=programme,
                    instellingserkenningscode=code, postcodecijfers=postcode, status="SUBMITTED",
                    createdat=ts(f"{year or 2025}-01-10T00:00:00"),
                    startmoment=day(f"{year or 2025}-08-01"))

    stored = events(spark, [row(1, "A", "s1", 2024), row(2, "A", "s1", 2024),
                            row(3, "B", "s2", 2024), row(4, "D", "s3", 2024),
                            row(5, "C", "s4", 2023)])
    new = events(spark, [row(1, "A", "s1"), row(2, "A", None, postcode="12", programme=None),
                         row(3, "C", "s5"), row(4, "D", "s3", None), row(5, "D", "s6", 0),
                         row(6, None, "s7")])
    got = {r[0]: tuple(r)[1:] for r in
           monitoring.validate_delivery(new, stored, 2024).collect()}
    assert got == {
        "A": (2, 2, 1, 1, 0.0, 50.0, 50.0, "present"),
        "B": (0, 1, 0, 1, None, None, None, "absent"),
        "C": (1, 0, 1, 0, 0.0, 0.0, 0.0, "new"),
        "D": (2, 1, 2, 1, 100.0, 0.0, 0.0, "year_missing"),
        None: (1, 0, 1, 0, 0.0, 0.0, 0.0, "new"),
    }


def test_delivery_counts_every_good_line(spark, odd_dir):
    checked = q.validate_delivery(spark, odd_dir)
    assert checked.agg(F.sum("new_events")).first()[0] == \
        q.ingest_yearly_extract(spark, odd_dir).count()
    assert checked.count() == checked.select(INSTITUTION).distinct().count()


def test_recycled_chains_list_years_and_programmes(spark):
    def row(seq, chain, year, programme):
        return dict(event_seq=seq, ketenid=chain, schooljaar=year, opleidingcode=programme,
                    instellingserkenningscode="A", createdat=ts(f"{year}-01-10T00:00:00"),
                    startmoment=day(f"{year}-08-01"))

    log = events(spark, [row(1, "k1", 2023, "25123"), row(2, "k1", 2024, "25123.0"),
                         row(3, "k2", 2024, "25123"), row(4, "k2", 2024, " 25124"),
                         row(5, "k3", 2024, "25123"), row(6, "k3", 2024, "X1")])
    chains = monitoring.recycled_chains(monitoring.application_chains(log))
    got = {r.ketenid: (r.years, r.programmes) for r in chains.collect()}
    assert got == {"k1": ([2023, 2024], [25123]), "k2": ([2024], [25123, 25124])}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_backtest_counts_and_quality(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = q.forecast_backtest(spark, data_dir).cache()
    assert_same_rows(result, duck(data_dir), monitoring.FORECAST_BACKTEST_COUNTS_SQL,
                     [INSTITUTION, "opleidingcode", "known", "actual", "last_year"])
    error, naive, least = result.agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))),
        F.sum(F.abs(F.col("last_year") - F.col("actual"))), F.min("forecast")).first()
    assert error <= naive and least >= 0


def test_backtest_ignores_later_rows(spark, sf0001):
    """Rows created on or after the forecast's date, or undated ones, change
    neither the forecast nor the known applications."""
    log = load_events(spark, table_path(sf0001, "status_events"))
    as_of = "2024-04-01 00:00:00"
    past = log.where(F.col("createdat") < F.lit(as_of).cast("timestamp_ntz"))
    columns = [INSTITUTION, "opleidingcode", "known", "forecast"]

    def forecast(events):
        rows = monitoring.forecast_backtest(events, 2024, as_of).select(*columns).collect()
        return {tuple(r)[:2]: tuple(r)[2:] for r in rows}

    whole, seen = forecast(log), forecast(past)
    assert {k: v for k, v in whole.items() if k in seen} == seen
    assert all(v == (0, 0.0) for k, v in whole.items() if k not in seen)
