"""Column expressions shared by the operators: pattern matching, exact
threshold tests, the counter reset rule and report number formatting."""

from counterwatch.functions.columns import (
    CLASS_BITS,
    AMOUNT,
    matches,
    micros_to_seconds,
    plain_number,
    reset_delta,
    round2,
    scaled_greater,
    spike_value,
)

__all__ = [
    "CLASS_BITS",
    "AMOUNT",
    "matches",
    "micros_to_seconds",
    "plain_number",
    "reset_delta",
    "round2",
    "scaled_greater",
    "spike_value",
]
