"""Loading delivered extracts into the stored event log.

``ingest`` parses a delivery and writes its typed events (partitioned by
registered school year), its quarantined lines and its per-file line
counts.  ``load_into_log`` adds the delivery's new events to a stored log:
only rows not already stored are appended, so only the partitions of the
school years they belong to receive files, and a rerun after a stop (or a
second delivery of the same files) adds nothing.  Every run appends the
files it saw to a manifest.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.operators.common import materialise
from intakeflow.schema import EVENT_COLUMNS
from intakeflow.sources.extract import ingest_extract, merge_extract
from intakeflow.sources.tables import output_exists, write_partitioned


@dataclass
class LoadReport:
    added_rows: int
    manifest_path: str


def ingest(lines: DataFrame, output_dir: str) -> None:
    """Write ``events`` (partitioned by school year), ``quarantine`` and
    ``file_counts`` of one delivery under ``output_dir``."""
    result = ingest_extract(lines)
    write_partitioned(result.events, os.path.join(output_dir, "events"))
    result.quarantine.write.parquet(os.path.join(output_dir, "quarantine"))
    result.file_counts.write.parquet(os.path.join(output_dir, "file_counts"))


def load_into_log(spark: SparkSession, lines: DataFrame, log_path: str,
                  manifest_path: str) -> LoadReport:
    """Append the delivery's new events to the log at ``log_path``.

    The log is Parquet partitioned by ``schooljaar``.  New rows are appended
    (existing files are never rewritten), so only the partitions of their
    school years change.  The manifest gets one row per delivered file with
    its good, bad and added line counts.
    """
    result = ingest_extract(lines)
    stored = spark.read.parquet(log_path) if output_exists(spark, log_path) else \
        result.events.limit(0).drop("file_name", "line_no")
    stored = stored.select(*EVENT_COLUMNS)
    _, added = merge_extract(stored, result.events)
    # The new rows are stored before the log changes: recomputing them
    # after the append (a lost executor, an evicted cache) would compare
    # against the grown log and find nothing new.
    added = materialise(added)
    n_added = added.count()
    if n_added:
        added.select(*EVENT_COLUMNS).write.mode("append").partitionBy("schooljaar") \
            .parquet(log_path)
    per_file = added.groupBy("file_name").agg(F.count(F.lit(1)).alias("added_lines"))
    manifest = (result.file_counts.join(per_file, "file_name", "left")
                .select("file_name", "good_lines", "bad_lines",
                        F.coalesce("added_lines", F.lit(0)).cast("long").alias("added_lines"),
                        F.current_timestamp().alias("loaded_at")))
    manifest.write.mode("append").parquet(manifest_path)
    return LoadReport(added_rows=n_added, manifest_path=manifest_path)
