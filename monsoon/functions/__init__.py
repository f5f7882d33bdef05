"""Scalar Column functions: parsing landed text, calendar labels, flags and rounding."""

from monsoon.functions.calendar import calendar_labels, week_ending_sunday, weekday_label
from monsoon.functions.flags import combine_flags, format_flags, merge_flags
from monsoon.functions.numeric import round_half_even, round_measures
from monsoon.functions.parsing import (
    is_missing_text,
    is_non_numeric_text,
    parse_local_time,
    parse_number,
    trim_space,
)

__all__ = [
    "calendar_labels",
    "combine_flags",
    "format_flags",
    "is_missing_text",
    "is_non_numeric_text",
    "merge_flags",
    "parse_local_time",
    "parse_number",
    "round_half_even",
    "round_measures",
    "trim_space",
    "week_ending_sunday",
    "weekday_label",
]
