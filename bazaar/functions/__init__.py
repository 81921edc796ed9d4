"""Column expressions shared by the operators; all run inside the JVM."""

from bazaar.functions.expressions import (
    blank_to_null,
    category_label,
    latest_per_key,
    payment_code,
    payment_label,
    period_label,
    ratio_half_up,
    round_half_up,
    seconds_between,
    trim_lower,
    trim_upper,
)

__all__ = [
    "blank_to_null", "category_label", "latest_per_key", "payment_code", "payment_label", "period_label",
    "ratio_half_up", "round_half_up", "seconds_between", "trim_lower", "trim_upper",
]
