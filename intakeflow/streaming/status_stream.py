"""Running status counts and open applications over a stream of events."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from intakeflow.functions.status import is_final
from intakeflow.schema import APP_KEYS, EVENT_SCHEMA, INSTITUTION
from intakeflow.sources.tables import path_exists


def read_event_stream(spark: SparkSession, source: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of the status log: those that arrive in the folder ``source``,
    or ``source`` itself when it is one file."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isFile():
        # Streams read folders; the name leaves out the other files in this one.
        return reader.option("pathGlobFilter", path.getName()).parquet(os.path.dirname(source))
    return reader.parquet(source)


def _batch_writer(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch replayed after a failure is written to a new attempt folder
        # beside the earlier one.  A replay carries the same rows (same
        # offsets, same state version), and readers keep one value per key
        # and batch, so nothing is ever deleted or overwritten.
        attempt = f"a{uuid.uuid4().hex}"
        batch.write.parquet(os.path.join(output_dir, f"batch_id={batch_id}",
                                         f"attempt={attempt}"))
    return write


def run_to_folder(agg: DataFrame, output_dir: str, checkpoint: str, available_now: bool,
                  query_name: str) -> StreamingQuery:
    """Start a stream that writes the changed rows of each batch to its own folder
    (see :func:`read_latest`).  An empty first one lets readers find the columns
    before anything has arrived."""
    spark = agg.sparkSession
    first = os.path.join(output_dir, "batch_id=-1", "attempt=a0")
    if not path_exists(spark, first):
        spark.createDataFrame([], agg.schema).write.parquet(first)
    writer = (agg.writeStream.outputMode("update")
              .foreachBatch(_batch_writer(output_dir))
              .option("checkpointLocation", checkpoint)
              .queryName(query_name))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest(spark: SparkSession, output_dir: str, keys, values) -> DataFrame:
    """Latest value per key over all written batches (an aggregation, so
    each key's history is reduced with partial aggregation)."""
    written = spark.read.parquet(output_dir)
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_v")
    return (written.groupBy(*keys).agg(latest)
            .select(*keys, *[F.col("_v")[v].alias(v) for v in values]))


def status_counts_stream(events: DataFrame, output_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running event counts per institution, registered year and status."""
    agg = (events.groupBy(INSTITUTION, "schooljaar", "status")
           .agg(F.count(F.lit(1)).alias("events")))
    return run_to_folder(agg, output_dir, checkpoint, available_now, "status_counts")


def open_applications_stream(events: DataFrame, output_dir: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Latest event per application, kept as streaming state.

    The latest event is the one with the largest begindatum, ties to the
    largest event_seq; undated events count only when none is dated.  A late
    row replaces the application's latest event when it is later in that
    order, whenever it arrives.
    """
    rank = F.struct(F.col("begindatum").isNotNull().alias("dated"), F.col("begindatum"),
                    F.col("event_seq"), F.col("status"))
    agg = events.groupBy(*APP_KEYS).agg(F.max(rank).alias("latest"))
    flat = agg.select(*APP_KEYS, F.col("latest.status").alias("latest_status"),
                      F.col("latest.begindatum").alias("latest_begindatum"),
                      F.col("latest.event_seq").alias("latest_event_seq"))
    return run_to_folder(flat, output_dir, checkpoint, available_now, "open_applications")


def open_applications_summary(latest_per_app: DataFrame) -> DataFrame:
    """Per institution: applications and those whose latest status is open."""
    return (latest_per_app.groupBy(INSTITUTION)
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_if(~is_final(F.col("latest_status"))).alias("open_applications")))


# Reference SQL (DuckDB dialect, tables as views): the final results the
# streams must reach over the whole log.
STREAM_STATUS_COUNTS_SQL = """
SELECT instellingserkenningscode, schooljaar, status, count(*) AS events
FROM status_events GROUP BY 1, 2, 3
"""

STREAM_OPEN_APPLICATIONS_SQL = """
WITH latest AS (
  SELECT instellingserkenningscode,
         arg_max_null(status, (begindatum IS NOT NULL, begindatum, event_seq)) AS st
  FROM status_events GROUP BY bsnhash, schooljaar, opleidingcode, instellingserkenningscode)
SELECT instellingserkenningscode, count(*) AS applications,
       count(*) FILTER (WHERE coalesce(st NOT IN ('ENROLLED', 'WITHDRAWN', 'REJECTED'), true))
         AS open_applications
FROM latest GROUP BY 1
"""
