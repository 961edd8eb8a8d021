"""Status vocabulary of the application log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank of each known status; higher is further in the funnel.  Matching is
# exact and case-sensitive; anything else ranks 0.
STATUS_RANKS = {
    "ENROLLED": 6,
    "OFFERED": 5,
    "RECEIVED": 4,
    "SUBMITTED": 3,
    "WITHDRAWN": 2,
    "REJECTED": 1,
}
# Display labels of the known statuses.
STATUS_LABELS = {
    "ENROLLED": "Enrolled",
    "OFFERED": "Offered",
    "RECEIVED": "Received",
    "SUBMITTED": "Submitted",
    "WITHDRAWN": "Withdrawn",
    "REJECTED": "Rejected",
}
# Statuses that end an application.
FINAL_STATUSES = ["ENROLLED", "WITHDRAWN", "REJECTED"]


def status_numeric(status: Column) -> Column:
    expr = None
    for name, rank in STATUS_RANKS.items():
        expr = F.when(status == name, rank) if expr is None else expr.when(status == name, rank)
    return expr.otherwise(0).cast("int")


def status_label(status: Column, other: str | None = None) -> Column:
    """Title-case label for the six known statuses; ``other`` for the rest."""
    expr = None
    for name, label in STATUS_LABELS.items():
        expr = F.when(status == name, label) if expr is None else expr.when(status == name, label)
    return expr.otherwise(F.lit(other).cast("string"))


def is_final(status: Column) -> Column:
    """True only for an exact final status; false for others and for null."""
    return F.coalesce(status.isin(*FINAL_STATUSES), F.lit(False))
