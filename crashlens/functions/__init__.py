"""Column expressions shared by the operators and analyses."""
from crashlens.functions.parsing import (
    NULL_TOKENS,
    is_finite,
    is_null_token,
    null_if_token,
    parse_number,
    truncate_to_int,
)
from crashlens.functions.predicates import contains_any, flag, relative_excess_flag

__all__ = [
    "NULL_TOKENS",
    "contains_any",
    "flag",
    "is_finite",
    "is_null_token",
    "null_if_token",
    "parse_number",
    "relative_excess_flag",
    "truncate_to_int",
]
