"""Readers and writers."""

from intakeflow.sources.tables import (DuplicateKeyError, load_areas, load_events,
                                       load_institutions, load_programmes,
                                       read_delimited, read_prepared, table_path,
                                       write_delimited, write_partitioned)

__all__ = [
    "DuplicateKeyError", "load_areas", "load_events", "load_institutions",
    "load_programmes", "read_delimited", "read_prepared", "table_path",
    "write_delimited", "write_partitioned",
]
