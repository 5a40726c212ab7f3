"""Column expressions shared by the operators."""

from tidemark.functions.compare import differs, fields, n_differ, same
from tidemark.functions.text import double_text, joined_key, null_safe_key, utc_text, value_text
from tidemark.functions.time import from_ms, instant, midnight, utc_date, week_of

__all__ = [
    "differs",
    "double_text",
    "fields",
    "from_ms",
    "instant",
    "joined_key",
    "midnight",
    "n_differ",
    "null_safe_key",
    "same",
    "utc_date",
    "utc_text",
    "value_text",
    "week_of",
]
