"""Status-message times.

``createdAt`` is text such as ``Mar 4, 2026 1:05:09 PM`` in UTC, with
English month abbreviations and a 12-hour clock.  The zone is appended to
the text before parsing, so the instant does not depend on the session
time zone; days are taken from the epoch, for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CREATED_AT_PATTERN = "MMM d, yyyy h:mm:ss a"


def parse_created_at(text: Column) -> Column:
    """Timestamp of a ``createdAt`` text read as UTC; NULL when unparsable."""
    return F.try_to_timestamp(
        F.concat(text, F.lit(" +0000")), F.lit(CREATED_AT_PATTERN + " Z")
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))

