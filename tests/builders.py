"""Small hand-made event tables for tests (all rows invented)."""

from __future__ import annotations

import datetime as dt

from intakeflow.schema import EVENT_COLUMNS, EVENT_SCHEMA


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def events(spark, rows):
    """Rows as dicts; missing columns are null."""
    data = [tuple(r.get(c) for c in EVENT_COLUMNS) for r in rows]
    return spark.createDataFrame(data, EVENT_SCHEMA)


def six_rows(spark):
    """Two students, three applications, all in school year 2024."""
    spec = [
        (1, "s1", "1", "X", "2024-01-08", "SUBMITTED"),
        (2, "s1", "2", "Y", "2024-01-15", "SUBMITTED"),
        (3, "s1", "1", "X", "2024-01-15", "OFFERED"),
        (4, "s1", "1", "X", "2024-01-22", "ENROLLED"),
        (5, "s2", "1", "X", "2024-01-08", "SUBMITTED"),
        (6, "s2", "1", "X", "2024-01-22", "REJECTED"),
    ]
    rows = [dict(event_seq=s, bsnhash=b, schooljaar=2024, opleidingcode=p,
                 instellingserkenningscode=i, begindatum=ts(d + "T10:00:00"), status=st,
                 statussource="STUDENT", leertrajectmbo="BOL")
            for s, b, p, i, d, st in spec]
    return events(spark, rows)
