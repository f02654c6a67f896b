"""Column expressions: cell cleaning, typing and money arithmetic."""

from tillroll.functions.text import (
    MONEY,
    NULL_TOKENS,
    WHITESPACE,
    clean_cell,
    day_fails,
    exact_sum,
    fold_key,
    fold_text,
    number_fails,
    revenue,
    strip_cell,
    to_day,
    to_number,
)

__all__ = [
    "MONEY",
    "NULL_TOKENS",
    "WHITESPACE",
    "clean_cell",
    "day_fails",
    "exact_sum",
    "fold_key",
    "fold_text",
    "number_fails",
    "revenue",
    "strip_cell",
    "to_day",
    "to_number",
]
