"""Column expressions shared by the operators.  All run inside whole-stage
code generation: no Python UDF is involved."""

from intakeflow.functions.calendar import (academic_month, academic_week, day_of,
                                           month_label, week_of_year)
from intakeflow.functions.postcode import (postcode_first_number, postcode_four,
                                           valid_postcode)
from intakeflow.functions.schoolyear import (created_school_year, repaired_school_year,
                                             repaired_school_year_simple,
                                             start_school_year)
from intakeflow.functions.status import (FINAL_STATUSES, STATUS_LABELS, STATUS_RANKS,
                                         is_final, status_label, status_numeric)
from intakeflow.functions.text import na_text, whole_number

__all__ = [
    "academic_month", "academic_week", "day_of", "month_label", "week_of_year",
    "postcode_first_number", "postcode_four", "valid_postcode",
    "created_school_year", "repaired_school_year", "repaired_school_year_simple",
    "start_school_year", "FINAL_STATUSES", "STATUS_LABELS", "STATUS_RANKS",
    "is_final", "status_label", "status_numeric", "na_text", "whole_number",
]
