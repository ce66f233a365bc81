"""Strict integer parsing.

Casting text to a number in Spark accepts white space, signs and, for some
types, decimals; the parsers here accept only what their format allows and
return NULL for everything else, so a reject reason can be derived from it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def unsigned_bigint(tok: Column) -> Column:
    """ASCII digits (leading zeros allowed) below 2**63 as bigint, else NULL."""
    return F.when(tok.rlike(r"\A[0-9]+\z"), tok.try_cast("bigint"))


def signed_int32(tok: Column) -> Column:
    """Optional '-' then ASCII digits within the 32-bit range as int, else NULL."""
    return F.when(tok.rlike(r"\A-?[0-9]+\z"), tok.try_cast("int"))


def fits_int32(value: Column) -> Column:
    """True when an integral value lies in the signed 32-bit range."""
    return value.between(INT32_MIN, INT32_MAX)
