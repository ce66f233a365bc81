"""Whitespace tokens.

A token is a maximal run of characters other than ASCII white space:
space, tab, LF, VT, FF and CR.  Java's ``\\s`` class is exactly that set,
so the split runs inside the JVM with no Python involved.  Unicode spaces
such as U+3000 stay inside tokens; case and punctuation are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = r"\s+"
ASCII_SPACE_ONLY = r"\A\s+\z"


def tokens(text: Column | str, pattern: str = ASCII_SPACE) -> Column:
    """Array of the tokens of ``text`` in order; empty tokens are dropped.

    ``split`` keeps a leading empty string for leading white space and
    trailing empty strings at the end, so those are removed.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(col, pattern, -1), "")


def token_count(text: Column | str) -> Column:
    """Number of whitespace tokens in ``text``."""
    return F.size(tokens(text))


def is_space_only(text: Column | str) -> Column:
    """True for a non-empty value made only of ASCII white space."""
    col = F.col(text) if isinstance(text, str) else text
    return col.rlike(ASCII_SPACE_ONLY)
