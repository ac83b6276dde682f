"""Parsing of numbers and missing-value tokens in landed text columns.

Raw crash files carry numbers as text. A value is missing when, after trimming
white space, it is empty or one of the usual missing-value spellings. A number
is trimmed text that is a plain decimal (sign, fraction and exponent allowed)
or an infinity; anything else (``1_000``, ``12a``, ``yes``) is not a number.
All of this stays inside JVM expressions, so it runs in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings read as missing after trimming: the empty string and these tokens.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "<NA>",
    "#N/A",
    "#NA",
)

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An infinity in any case, with an optional sign.
INFINITY_PATTERN = r"(?i)^[+-]?inf(inity)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed from both ends before a value is checked.
WHITE_SPACE = " \t\n\r\f\v"


def trimmed(c: Column | str) -> Column:
    """The value with leading and trailing white space removed."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_null_token(c: Column | str) -> Column:
    """True when the value is null or a missing-value token (never null itself)."""
    t = trimmed(c)
    return F.coalesce(t.isin(*NULL_TOKENS), F.lit(True))


def null_if_token(c: Column | str) -> Column:
    """The raw text unchanged, or null when it is a missing-value token."""
    return F.when(~is_null_token(c), _col(c))


def is_number_text(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number or an infinity; false for null."""
    t = trimmed(c)
    return F.coalesce(t.rlike(DECIMAL_PATTERN) | t.rlike(INFINITY_PATTERN), F.lit(False))


def parse_number(c: Column | str) -> Column:
    """Parse text to double; missing tokens and text that is not a number give null."""
    t = trimmed(c)
    inf = F.lit(float("inf"))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")).when(
        t.rlike(INFINITY_PATTERN), F.when(t.startswith("-"), -inf).otherwise(inf)
    )


def is_finite(c: Column | str) -> Column:
    """True for a non-null value that is neither infinite nor NaN."""
    x = _col(c)
    return F.coalesce(
        ~F.isnan(x) & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf"))), F.lit(False)
    )


def truncate_to_int(c: Column | str) -> Column:
    """Parse text as a number and truncate it toward zero; non-finite gives null."""
    return parse_number(c).try_cast("int")
