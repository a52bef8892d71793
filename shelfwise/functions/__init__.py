"""Column expressions shared by the operators."""

from shelfwise.functions.columns import (
    K,
    as_double,
    calendar_days,
    exact_sum,
    is_true,
    latest_or_missing,
    midnight,
    safe_ratio,
    sort_keys,
    stable_sum,
)

__all__ = [
    "K",
    "as_double",
    "calendar_days",
    "exact_sum",
    "is_true",
    "latest_or_missing",
    "midnight",
    "safe_ratio",
    "sort_keys",
    "stable_sum",
]
