"""Delivered yearly extracts: CSV text lines to typed status events.

An extract arrives as rows ``(file_name, line_no, line)``.  Line 1 of each
file is its header and names the fields, so fields are matched by name, not
by position.  Parsing runs as column expressions on every line in parallel;
the per-file header is joined on ``file_name`` (one row per file).

A line is good when it has as many fields as its header, is not blank, is
not a repeat of the header, and every non-null value parses.  Bad lines
(other than blanks and repeated headers) go to a quarantine table with the
reason, never to the events.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intakeflow.functions.datetime import parse_date, parse_timestamp
from intakeflow.operators.common import attach_one_row, materialise
from intakeflow.schema import EVENT_FIELDS, EVENT_PAYLOAD_COLUMNS

# Splits on commas outside double quotes.
CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
NULL_TOKENS = ("", "NA", "NULL")

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


@dataclass
class ExtractResult:
    """Typed good lines, quarantined bad lines and per-file line counts."""

    events: DataFrame
    quarantine: DataFrame
    file_counts: DataFrame


def _strip(c: Column) -> Column:
    """Remove surrounding white space of any kind (blanks, tabs, line breaks)."""
    return F.regexp_replace(c, r"\A\s+|\s+\z", "")


def _clean_field(f: Column) -> Column:
    t = _strip(f)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    unquoted = F.when(quoted, F.regexp_replace(F.substring(t, 2, F.length(t) - 2), '""', '"')) \
        .otherwise(t)
    u = _strip(unquoted)
    return F.when(u.isin(*NULL_TOKENS), F.lit(None)).otherwise(u)


def _typed(name, dtype, raw: Column) -> Column:
    kind = dtype.typeName()
    if kind in ("integer", "long"):
        return F.when(raw.rlike(INTEGER_TEXT), raw.try_cast(dtype))
    if kind == "timestamp_ntz":
        return parse_timestamp(raw)
    if kind == "date":
        return parse_date(raw)
    return raw


def _computed_once(df: DataFrame, exprs: dict) -> DataFrame:
    """Add columns that later steps may reference many times.

    The values pass through a one-row ``inline``, a generator the optimizer
    does not look through, so filters and projections above it refer to the
    computed columns instead of copying their (regex-heavy) expressions.
    No data moves: it is a per-row projection.
    """
    packed = F.struct(*[c.alias(n) for n, c in exprs.items()])
    return df.select("*", F.inline(F.array(packed)))


def ingest_extract(lines: DataFrame) -> ExtractResult:
    """Parse extract lines into events typed as the status log.

    ``lines`` needs ``file_name``, ``line_no`` and ``line``.  Copies of a
    (file, line number) are read once.  The events keep ``file_name`` and
    ``line_no``; ``event_seq`` is left null (see :func:`merge_extract`).
    """
    lines = lines.dropDuplicates(["file_name", "line_no"])
    headers = (lines.where(F.col("line_no") == 1)
               .select("file_name", F.col("line").alias("_header_line"),
                       F.transform(F.split("line", ","), lambda h: F.trim(h)).alias("_header"))
               # Where each column stands, found once for a file; 0 when it is missing.
               .withColumn("_places", F.array(*[F.array_position("_header", name) for name in EVENT_PAYLOAD_COLUMNS])))
    # Lines of a file whose first line is missing have no header to read them by.
    body = lines.where(F.col("line_no") > 1).join(headers, "file_name", "left")
    blank = F.trim("line") == ""
    repeated_header = F.coalesce(F.trim("line") == F.trim("_header_line"), F.lit(False))
    body = body.where(~blank & ~repeated_header)
    # Lines without quotes (nearly all) need no per-field work: one pass
    # removes the white space around every separator and at both ends, and a
    # plain comma split follows.  Only quoted lines take the quote-aware
    # pattern and the per-field unquoting (a lambda, evaluated row by row).
    quoted = F.transform(F.split("line", CSV_SPLIT, -1), _clean_field)
    plain = F.split(_strip(F.regexp_replace("line", r"\s*,\s*", ",")), ",", -1)
    fields = F.when(F.col("line").contains('"'), quoted).otherwise(plain)
    body = _computed_once(body, {"_fields": fields})
    raw_cols = {}
    for i, name in enumerate(EVENT_PAYLOAD_COLUMNS):
        place = F.col("_places")[i].cast("int")
        value = F.when(place > 0, F.try_element_at("_fields", place))
        raw_cols[f"_raw_{name}"] = F.when(~value.isin(*NULL_TOKENS), value)
    body = _computed_once(body, raw_cols)
    typed_cols, bad_tests = {}, []
    for name, dtype in EVENT_FIELDS[1:]:
        raw = F.col(f"_raw_{name}")
        typed = _typed(name, dtype, raw)
        typed_cols[name] = typed
        if dtype.typeName() != "string":
            bad_tests.append((name, raw.isNotNull() & typed.isNull()))
    # One short step for each parsed column runs faster than one long step for all.
    for name, _ in bad_tests:
        body = _computed_once(body, {name: typed_cols.pop(name)})
    body = body.withColumns(typed_cols)
    count_ok = F.size("_fields") == F.size("_header")
    reason = F.when(F.col("_header").isNull(), "no_header").when(~count_ok, F.concat(F.lit("field_count:"), F.size("_fields").cast("string"),
                                        F.lit("/"), F.size("_header").cast("string")))
    for name, _ in bad_tests:
        typed_test = F.col(f"_raw_{name}").isNotNull() & F.col(name).isNull()
        reason = reason.when(typed_test, F.lit(f"unparsable:{name}"))
    body = body.withColumn("_reason", reason)
    good = body.where(F.col("_reason").isNull())
    events = good.select("file_name", "line_no",
                         F.lit(None).cast("long").alias("event_seq"),
                         *[F.col(n) for n in EVENT_PAYLOAD_COLUMNS])
    quarantine = body.where(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_reason").alias("reason"))
    counted = (body.groupBy("file_name")
               .agg(F.count_if(F.col("_reason").isNull()).alias("good_lines"),
                    F.count_if(F.col("_reason").isNotNull()).alias("bad_lines")))
    file_counts = (lines.select("file_name").distinct().join(counted, "file_name", "left")
                   .fillna(0, ["good_lines", "bad_lines"]))
    return ExtractResult(events=events, quarantine=quarantine, file_counts=file_counts)


def read_extract_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stored extract lines (Parquet with file_name, line_no, line).

    A missing path is an error; an empty table gives a warning.
    """
    from intakeflow.sources.tables import _exists

    if not _exists(spark, path):
        raise FileNotFoundError(f"no such extract: {path}")
    df = spark.read.parquet(path).select("file_name", "line_no", "line")
    if not df.limit(1).take(1):
        warnings.warn(f"extract {path} holds no lines", stacklevel=2)
    return df


def _row_key(df: DataFrame) -> Column:
    """SHA-256 of every payload column (everything but event_seq).  Values are
    compared as text, which keeps the microseconds of timestamps."""
    values = F.struct(*[F.col(c).cast("string").alias(c) for c in EVENT_PAYLOAD_COLUMNS])
    return F.sha2(F.to_json(values).cast("binary"), 256)


# Lines per numbering block: the within-block window holds at most this many
# rows, however large one file is.
NUMBERING_BLOCK_LINES = 1 << 16


def number_in_file_order(df: DataFrame, name: str, start: Column,
                         block_lines: int = NUMBERING_BLOCK_LINES) -> DataFrame:
    """Number rows consecutively from ``start + 1`` in (file_name, line_no)
    order; (file_name, line_no) must be unique.

    Lines are cut into fixed blocks of line numbers.  The rows per (file,
    block) form a small table (files + lines / block size rows) whose
    running total gives each block's offset; within a block a window
    numbers at most ``block_lines`` rows.  One huge file is thus
    spread over many tasks, and the numbering is a pure function of the
    data, so a recomputed partition gets the same numbers.
    """
    block = F.floor(F.col("line_no") / F.lit(block_lines)).cast("long")
    blocked = df.withColumn("_block", block)
    counts = blocked.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("file_name", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file_name", "_block",
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("file_name", "_block").orderBy("line_no"))
    return (blocked.join(offsets, ["file_name", "_block"])
            .withColumn(name, (start + F.col("_offset") + within).cast("long"))
            .drop("_block", "_offset"))


# A delivery covers a few school years.  Up to this many are named in the filter.
NAMED_YEARS = 50


def _of_years(stored: DataFrame, years: DataFrame) -> DataFrame:
    """The stored events of the given school years; null is a year of its own.

    Named years reach the scan, which skips files and row groups of other years.
    """
    found = [row["schooljaar"] for row in years.limit(NAMED_YEARS + 1).collect()]
    if len(found) > NAMED_YEARS:
        years = F.broadcast(years)
        return stored.join(years, stored["schooljaar"].eqNullSafe(years["schooljaar"]), "left_semi")
    wanted = F.col("schooljaar").isin([year for year in found if year is not None])
    return stored.where(wanted | F.col("schooljaar").isNull() if None in found else wanted)


def merge_extract(stored: DataFrame, extract_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events of an extract that the stored log lacks, with new event_seq.

    An extract event is added unless an equal event (all columns but
    event_seq) is stored or was added from an earlier line.  Only stored
    rows of the extract's school years can match, so the stored side is
    narrowed to those years first (a partition filter on a log partitioned
    by school year).  New ``event_seq`` values continue after the largest
    stored one, consecutively in (file_name, line_no) order.  Returns
    ``(merged, added)``; loading the same extract again adds nothing.
    """
    # The parsed extract feeds two branches; store it once.
    ext = materialise(extract_events.drop("event_seq")
                      .withColumn("_key", _row_key(extract_events)))
    # The earliest line of each distinct event, found in one aggregation
    # (partial aggregation first, so many copies of one event cost little).
    payload = [c for c in ext.columns if c not in ("_key", "file_name", "line_no")]
    first = (ext.groupBy("_key")
             .agg(F.min(F.struct("file_name", "line_no", *payload)).alias("_first"))
             .select("_key", "_first.*"))
    relevant = _of_years(stored, ext.select("schooljaar").distinct())
    stored_keys = relevant.select(_row_key(relevant).alias("_key"))
    # The keys are as many as the stored events, so they are never broadcast.
    new = first.join(stored_keys.hint("merge"), "_key", "left_anti").drop("_key")
    top = stored.agg(F.coalesce(F.max("event_seq"), F.lit(0)).alias("_top"))
    # Numbering goes over its input twice, so the largest number comes in afterwards.
    added = (attach_one_row(number_in_file_order(new, "event_seq", F.lit(0)), top)
             .withColumn("event_seq", F.col("event_seq") + F.col("_top")).drop("_top"))
    merged = stored.unionByName(added.select(*stored.columns), allowMissingColumns=False)
    return merged, added
