"""Column expressions: tolerant number parsing and exact rounding."""

from regiostat.functions.numbers import (
    is_integer_text,
    is_number_text,
    mean_half_up,
    ratio_half_up,
    round_half_up,
    to_decimal,
    to_integer,
    to_number,
    truncated,
)

__all__ = [
    "is_integer_text",
    "is_number_text",
    "mean_half_up",
    "ratio_half_up",
    "round_half_up",
    "to_decimal",
    "to_integer",
    "to_number",
    "truncated",
]
