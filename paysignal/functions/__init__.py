"""Column-level building blocks: amounts, calendar months and text features."""

from paysignal.functions.amounts import parse_amount
from paysignal.functions.months import add_months_ym, month_index, year_month
from paysignal.functions.text import (
    clean_tokens,
    decode_escapes,
    raw_tokens,
    strip_escapes_and_digits,
    surface_features,
    words,
)

__all__ = [
    "add_months_ym",
    "clean_tokens",
    "decode_escapes",
    "month_index",
    "parse_amount",
    "raw_tokens",
    "strip_escapes_and_digits",
    "surface_features",
    "words",
    "year_month",
]
