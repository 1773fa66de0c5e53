"""Column expressions used inside the table jobs; all are Spark built-ins."""

from labtrail.functions.lists import distinct_list, first_row_by
from labtrail.functions.text import loose_in, name_in
from labtrail.functions.times import cutoff, day_bound, days_between, month_start
from labtrail.functions.uuids import uuid_bin_to_text, uuid_text_to_bin

__all__ = [
    "cutoff",
    "day_bound",
    "days_between",
    "distinct_list",
    "first_row_by",
    "loose_in",
    "month_start",
    "name_in",
    "uuid_bin_to_text",
    "uuid_text_to_bin",
]
