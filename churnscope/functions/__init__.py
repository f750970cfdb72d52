"""Column expressions shared by the operators: null tokens, trimming, number,
money and date parsing, and safe arithmetic. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from churnscope.functions.arith import mean, pct, ratio
from churnscope.functions.parse import (
    is_valid_date_text, parse_date, parse_decimal, parse_display_value, parse_money,
    parse_month, parse_number, parse_timestamp, parse_whole,
)
from churnscope.functions.text import (
    NULL_TOKENS, descending_text_key, is_plain_number, map_null_tokens,
    pack_text, packed_text, title_case, trim_ws, unpack_text,
)

__all__ = [
    "NULL_TOKENS", "descending_text_key", "is_plain_number", "is_valid_date_text",
    "map_null_tokens", "mean", "pack_text", "packed_text", "parse_date", "parse_decimal",
    "parse_display_value", "parse_money", "parse_month", "parse_number",
    "parse_timestamp", "parse_whole", "pct", "ratio", "title_case", "trim_ws", "unpack_text",
]
