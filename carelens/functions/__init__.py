"""Column expressions shared by the operators (all built-in Spark functions)."""

from carelens.functions.columns import (
    CHECK, CROSS, as_code, blank_to_null, check_mark, days_between, month_start,
    pct_half_up, round_half_up, trimmed, yes_no,
)

__all__ = [
    "CHECK", "CROSS", "as_code", "blank_to_null", "check_mark", "days_between",
    "month_start", "pct_half_up", "round_half_up", "trimmed", "yes_no",
]
