"""The status log read as a stream.

New delivery files land in a folder; each micro-batch updates running
aggregates.  Results are written by ``foreachBatch`` into one folder per
batch id (overwritten if a batch is replayed), and read back as the latest
row per key.  With the checkpoint folder, a restarted query resumes at the
first unfinished batch: nothing is counted twice.
"""

from intakeflow.streaming.status_stream import (open_applications_stream, read_latest,
                                                status_counts_stream)

__all__ = ["open_applications_stream", "read_latest", "status_counts_stream"]
