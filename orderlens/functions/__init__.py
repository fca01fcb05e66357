"""Column expressions shared by the operators: text, numbers and time."""

from orderlens.functions.numeric import coerce_double, round_half_even, safe_rate
from orderlens.functions.text import lower_text, strip_text
from orderlens.functions.timecols import days_between, parse_text_timestamp, week_start

__all__ = [
    "coerce_double",
    "days_between",
    "lower_text",
    "parse_text_timestamp",
    "round_half_even",
    "safe_rate",
    "strip_text",
    "week_start",
]
