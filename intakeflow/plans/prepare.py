"""Preparation job: raw status log to the enriched and with-context tables.

Both outputs are Parquet partitioned by registered school year.  An output
that already exists (with its success marker) is skipped, so a rerun after a
stop writes only what is missing.  ``force`` recomputes both tables into a
new run folder under ``output_dir`` and returns its paths; earlier outputs
are never deleted or replaced.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from intakeflow.operators.context import with_context
from intakeflow.operators.enrich import enriched_events, warn_on_duplicate_keys
from intakeflow.sources.tables import (load_events, load_institutions, load_programmes,
                                       output_exists, path_exists, table_path,
                                       write_partitioned)


@dataclass
class PrepareResult:
    enriched_path: str
    context_path: str
    written: list


def enriched_table(spark: SparkSession, data_dir: str, strict_keys: bool = False) -> DataFrame:
    events = load_events(spark, table_path(data_dir, "status_events"))
    programmes = load_programmes(spark, table_path(data_dir, "programmes"))
    institutions = load_institutions(spark, table_path(data_dir, "institutions"))
    warn_on_duplicate_keys(programmes, institutions, strict=strict_keys)
    return enriched_events(events, programmes, institutions)


def _new_run_folder(output_dir: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(output_dir, f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def _finished_run(spark: SparkSession, output_dir: str, name: str) -> str | None:
    """Newest run folder that holds table ``name`` with its success marker:
    its name, "" for ``output_dir`` itself, None when there is none."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        os.path.join(output_dir, "run-*", name, "_SUCCESS"))
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = [f.getPath().getParent().getParent().getName() for f in files.globStatus(pattern) or []]
    if runs:
        return max(runs)
    return "" if output_exists(spark, os.path.join(output_dir, name)) else None


def prepare(spark: SparkSession, data_dir: str, output_dir: str, force: bool = False,
            strict_keys: bool = False) -> PrepareResult:
    """Write ``enriched`` and ``with_context`` under ``output_dir``.

    The with-context table is computed from the stored enriched table, so a
    rerun that only lacks it does not recompute the enrichment.  A table goes
    to a new folder ``run-<UTC time>-<id>`` when it is forced or when files of
    an unfinished write are in its place.  Later runs return the newest
    finished tables, and write a with-context table again only when it is older
    than the enriched one.
    """
    written = []

    def write(table, run: str, name: str) -> str:
        """Write to the run's folder, or to a new one when the place is taken."""
        if path_exists(spark, os.path.join(output_dir, run, name)):
            run = os.path.basename(_new_run_folder(output_dir))
        path = os.path.join(output_dir, run, name)
        write_partitioned(table, path)
        written.append(path)
        return run

    enriched = None if force else _finished_run(spark, output_dir, "enriched")
    if enriched is None:
        new = os.path.basename(_new_run_folder(output_dir)) if force else ""
        enriched = write(enriched_table(spark, data_dir, strict_keys), new, "enriched")
    context = None if force else _finished_run(spark, output_dir, "with_context")
    if context is None or context < enriched:
        stored = spark.read.parquet(os.path.join(output_dir, enriched, "enriched"))
        context = write(with_context(stored), enriched, "with_context")
    return PrepareResult(os.path.join(output_dir, enriched, "enriched"),
                         os.path.join(output_dir, context, "with_context"), written)
