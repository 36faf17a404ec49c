"""Money held as text.

Bills carry amounts as decimal text (``'1234.50'``), sometimes padded with
spaces and sometimes not a number at all (``'N/A'``, ``'1,204.00'``).  Text is a
number when, after trimming spaces, it is an optional minus sign, digits and
optionally a point followed by digits.  Everything else parses to null so that
sums stay exact decimals and never fail on one bad row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
MONEY_TYPE = "decimal(38,2)"


def is_money(text: Column) -> Column:
    """True for valid money text, false for invalid text, null for null."""
    return F.trim(text).rlike(MONEY_PATTERN)


def parse_money(text: Column) -> Column:
    """Exact decimal amount, or null for null and invalid text.

    An amount too large for ``decimal(38,2)`` also gives null rather than
    failing the whole job.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(MONEY_PATTERN), trimmed.try_cast(MONEY_TYPE))


def money_sum(text: Column) -> Column:
    """Exact sum of the valid amounts; null when none is valid."""
    return F.sum(parse_money(text)).cast(MONEY_TYPE)
