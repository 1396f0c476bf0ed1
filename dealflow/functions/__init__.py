"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from dealflow.functions.text import strip, norm, is_blank
from dealflow.functions.timestamps import (
    parse_crm_timestamp,
    parse_sheet_date,
    floor_days,
    seconds_between,
)
from dealflow.functions.rounding import round_half_even, round_binary

__all__ = [
    "strip", "norm", "is_blank",
    "parse_crm_timestamp", "parse_sheet_date", "floor_days", "seconds_between",
    "round_half_even", "round_binary",
]
