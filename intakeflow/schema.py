"""Column names and types of the event log and the lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The status log, in the column order of a delivered extract (event_seq first).
EVENT_FIELDS = [
    ("event_seq", T.LongType()),
    ("bsnhash", T.StringType()),
    ("ketenid", T.StringType()),
    ("schooljaar", T.IntegerType()),
    ("opleidingcode", T.StringType()),
    ("instellingserkenningscode", T.StringType()),
    ("onderwijsaanbiedercode", T.StringType()),
    ("onderwijslocatiecode", T.StringType()),
    ("status", T.StringType()),
    ("statussource", T.StringType()),
    ("begindatum", T.TimestampNTZType()),
    ("createdat", T.TimestampNTZType()),
    ("startmoment", T.DateType()),
    ("postcodecijfers", T.StringType()),
    ("leertrajectmbo", T.StringType()),
    ("leeftijdscategorie", T.StringType()),
    ("version", T.IntegerType()),
    ("createdby", T.StringType()),
    ("lastmodifiedby", T.StringType()),
    ("caketenid", T.StringType()),
]
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])
EVENT_COLUMNS = [n for n, _ in EVENT_FIELDS]
# Every column of a delivered event except our own row-order column.
EVENT_PAYLOAD_COLUMNS = EVENT_COLUMNS[1:]

PROGRAMME_SCHEMA = T.StructType([
    T.StructField("Opleidingcode", T.IntegerType(), True),
    T.StructField("Opleidingsnaam", T.StringType(), True),
])
INSTITUTION_SCHEMA = T.StructType([
    T.StructField("BRIN", T.StringType(), True),
    T.StructField("school", T.StringType(), True),
])
VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
AREA_SCHEMA = T.StructType([
    T.StructField("postcode", T.IntegerType(), True),
    T.StructField("aantal_inwoners", T.IntegerType(), True),
    T.StructField("geometry", T.ArrayType(T.ArrayType(T.ArrayType(VERTEX))), True),
])

# Application and student-year keys.  Nulls are values of their own.
APP_KEYS = ["bsnhash", "schooljaar", "opleidingcode", "instellingserkenningscode"]
SY_KEYS = ["bsnhash", "schooljaar"]
INSTITUTION = "instellingserkenningscode"


class MissingColumnsError(ValueError):
    """Raised when an operator's input lacks columns it needs."""


def require_columns(df: DataFrame, columns, operator: str) -> None:
    """Fail early, naming every missing column, before a plan is built."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(
            f"{operator} needs column(s) {', '.join(missing)}; input has {', '.join(df.columns)}")


def conform_events(df: DataFrame) -> DataFrame:
    """Cast known event columns to their declared types, keep unknown ones.

    Missing optional audit columns are added as nulls so that every operator
    sees one schema.  A cast that is already the right type is free.
    """
    from pyspark.sql import functions as F

    required = ["event_seq", "bsnhash", "schooljaar", "opleidingcode",
                "instellingserkenningscode", "status", "begindatum"]
    require_columns(df, required, "conform_events")
    out = []
    present = set(df.columns)
    for name, dtype in EVENT_FIELDS:
        if name in present:
            col = F.col(name)
            if df.schema[name].dataType != dtype:
                col = col.cast(dtype)
            out.append(col.alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    extra = [F.col(c) for c in df.columns if c not in dict(EVENT_FIELDS)]
    return df.select(*out, *extra)
