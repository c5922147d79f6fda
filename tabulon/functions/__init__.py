"""Column expressions shared by the jobs."""

from .fields import (FIELD_BLANKS, cast_columns, field_at, is_digits, parse_whole_number,
                     split_fields, strip_blanks)
from .time import (epoch_hour_start, epoch_to_date, epoch_to_timestamp, format_epoch,
                   month_start, year_of)

__all__ = [
    "FIELD_BLANKS", "cast_columns", "field_at", "is_digits", "parse_whole_number",
    "split_fields", "strip_blanks",
     "epoch_hour_start", "epoch_to_date",
    "epoch_to_timestamp", "format_epoch", "month_start", "year_of",
]
