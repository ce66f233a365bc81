"""Compact JSON text for records.

``to_json`` writes each control character without a short escape as
``\\u00XX`` with upper-case hex digits.  Records here are written with
lower-case hex digits, so those nine escapes are lowered.  A backslash
that is itself escaped (an even run of backslashes) is left alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters whose \u00XX escape contains a letter: U+000B, U+000E,
# U+000F and U+001A to U+001F (U+000A and U+000C have short escapes).
_UPPER_HEX_ESCAPES = ["000B", "000E", "000F", "001A", "001B", "001C", "001D", "001E", "001F"]


def compact_json(record: Column) -> Column:
    """One-line JSON object of a struct, nulls written as ``null``."""
    out = F.to_json(record, {"ignoreNullFields": "false"})
    lowered = out
    for code in _UPPER_HEX_ESCAPES:
        lowered = F.regexp_replace(
            lowered, r"(?<!\\)((?:\\\\)*)\\u" + code, "$1\\\\u" + code.lower()
        )
    return F.when(out.contains("\\u00"), lowered).otherwise(out)
