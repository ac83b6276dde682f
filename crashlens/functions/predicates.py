"""Two-valued flags and text predicates.

A comparison with a missing value is false here, never null: flags are
coalesced before they are negated or grouped on, so rows with missing inputs
land on the "false" side instead of vanishing.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(cond: Column) -> Column:
    """The condition with null turned to false."""
    return F.coalesce(cond, F.lit(False))


def relative_excess_flag(excess: Column, limit: Column, tolerance: float = 0.10) -> Column:
    """True when excess / limit is strictly above the tolerance.

    A zero limit counts any positive excess (the ratio is +infinity); a missing
    excess or limit gives false, and so does NaN (which Spark orders above
    every number).
    """
    ratio = F.try_divide(excess, limit)
    ratio_flag = F.when(limit == 0, ~F.isnan(excess) & (excess > 0)).otherwise(
        ~F.isnan(ratio) & (ratio > tolerance)
    )
    return flag(ratio_flag)


def contains_any(c: Column, words: Sequence[str], ignore_case: bool = False) -> Column:
    """True when the text contains any of the words; null text gives false."""
    pattern = "|".join(re.escape(w) for w in words)
    if ignore_case:
        pattern = "(?i)" + pattern
    return flag(c.rlike(pattern))
