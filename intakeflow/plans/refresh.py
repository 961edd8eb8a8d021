"""A modelling table that a new delivery brings up to date in part.

The table is kept in parts: a part holds the student-years of one registered
school year whose student ids fall into the same bucket.  Its folder has::

    rows/table_version=<version>/table_part=<part>/   the rows of a part, as of a version
    parts/<version>/                                  the version that is current for each part

A delivery writes new versions of the parts it touches, then a new list of
parts.  Readers follow the newest complete list, so a run that stops halfway
changes nothing, and a rerun starts from the same table.  Files of other parts
stay as they are; nothing is deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.operators.common import join_null_safe, materialise
from intakeflow.operators.context import student_context
from intakeflow.operators.enrich import enriched_events
from intakeflow.schema import EVENT_COLUMNS, SY_KEYS
from intakeflow.sources.extract import merge_extract

# Where an added event was delivered.
ORIGIN = ["file_name", "line_no"]


def _part(buckets: int) -> Column:
    year = F.coalesce(F.col("schooljaar").cast("string"), F.lit("none"))
    return F.concat(F.lit("y"), year, F.lit("-b"), F.pmod(F.xxhash64("bsnhash"), F.lit(buckets)).cast("string"))


def _newest_version(spark: SparkSession, path: str) -> str | None:
    """The newest version whose list of parts is complete."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "parts", "*", "_SUCCESS"))
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return max((f.getPath().getParent().getName() for f in files.globStatus(pattern) or []), default=None)


def _next_version(current: str | None) -> str:
    number = int(current[1:].split("-")[0]) + 1 if current else 1
    return f"v{number:06d}-{uuid.uuid4().hex[:8]}"


def _current_parts(spark: SparkSession, path: str) -> dict[str, str]:
    """The current version of each part: one entry per school year and bucket."""
    parts = spark.read.schema("part string, version string").parquet(
        os.path.join(path, "parts", _newest_version(spark, path)))
    return {row["part"]: row["version"] for row in parts.collect()}


def _read_parts(spark: SparkSession, path: str, parts: dict[str, str]) -> DataFrame:
    """The rows of the given parts; no other file is opened."""
    rows = os.path.join(path, "rows")
    folders = [os.path.join(rows, f"table_version={version}", f"table_part={part}") for part, version in parts.items()]
    return spark.read.option("basePath", rows).parquet(*folders).drop("table_version", "table_part")


def _placed(rows: DataFrame, buckets: int) -> DataFrame:
    """The rows brought together by part: a small part gets one file, a large one several."""
    return rows.withColumn("table_part", _part(buckets)).hint("rebalance", "table_part")


def _write(spark: SparkSession, path: str, version: str, placed: DataFrame,
           kept: dict[str, str], renewed: list[str] | None = None) -> None:
    """Write a version's rows, and then the list of parts that makes them current."""
    folder = os.path.join(path, "rows", f"table_version={version}")
    placed.write.partitionBy("table_part").parquet(folder)
    if renewed is None:
        # The folders tell the parts, so no row is read again.
        files = spark.read.parquet(folder).inputFiles()
        renewed = sorted({os.path.basename(os.path.dirname(file)).removeprefix("table_part=") for file in files})
    _write_list(spark, path, version, kept | dict.fromkeys(renewed, version))


def _write_list(spark: SparkSession, path: str, version: str, parts: dict[str, str]) -> None:
    spark.createDataFrame(sorted(parts.items()), "part string, version string").coalesce(1).write.parquet(
        os.path.join(path, "parts", version))


def create_table(events: DataFrame, programmes: DataFrame, institutions: DataFrame, path: str,
                 buckets: int = 16) -> None:
    """Write the modelling table of ``events`` to ``path``, a new folder.

    ``buckets`` is the number of parts for each registered school year; the later
    deliveries need the same number.
    """
    spark = events.sparkSession
    # Columns that depend on one event only are added last, so they are not moved.
    placed = enriched_events(_placed(student_context(events.select(*EVENT_COLUMNS)), buckets), programmes, institutions)
    rows = placed.withColumns(
        {"file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("int"),
         "refreshed_by": F.lit(None).cast("string")})
    _write(spark, path, _next_version(None), rows, {})


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows.  ``refreshed`` is true for the student-years that the last
    delivery touched; ``event_seq`` is null, and ``file_name`` and ``line_no`` are
    set, for events that a delivery added."""
    rows = _read_parts(spark, path, _current_parts(spark, path))
    refreshed = F.coalesce(F.col("refreshed_by") == _newest_version(spark, path), F.lit(False))
    return rows.withColumns({"refreshed": refreshed,
                             "event_seq": F.when(F.col("file_name").isNull(), F.col("event_seq"))}).drop("refreshed_by")


def refresh_table(delivered: DataFrame, programmes: DataFrame, institutions: DataFrame, path: str,
                  buckets: int = 16) -> None:
    """Take the new events of a delivery into the table at ``path``.

    Only student-years with new events are computed again; the other rows of
    their parts are copied, and parts without new events are not read for it.
    Taking in the same delivery again adds nothing.  One refresh may run at a time.
    """
    spark = delivered.sparkSession
    current = _current_parts(spark, path)
    version = _next_version(_newest_version(spark, path))
    _, added = merge_extract(_read_parts(spark, path, current).select(*EVENT_COLUMNS), delivered)
    added = materialise(added.select(*EVENT_COLUMNS, *ORIGIN))
    touched = materialise(added.select(*SY_KEYS).distinct())
    renewed = [row["part"] for row in touched.select(_part(buckets).alias("part")).distinct().collect()]
    if not renewed:
        _write_list(spark, path, version, current)
        return
    new = added
    copied = None
    known = {part: current[part] for part in renewed if part in current}
    if known:
        stored = _read_parts(spark, path, known)
        # The context goes over these rows several times; stored once, the parts are not searched for them each time.
        again = materialise(join_null_safe(stored, touched, SY_KEYS, "left_semi").select(*added.columns))
        new = again.unionByName(added)
        copied = join_null_safe(stored, touched, SY_KEYS, "left_anti")
    rows = enriched_events(student_context(new), programmes, institutions).withColumn("refreshed_by", F.lit(version))
    rows = rows.unionByName(copied) if copied is not None else rows
    _write(spark, path, version, _placed(rows, buckets), current, renewed)
