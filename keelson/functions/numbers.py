"""Strict integer parsing: an optional '-' and ASCII digits, within the target type's range.

``try_cast`` alone would accept surrounding white space, a '+' sign or other spellings, and a
plain ``cast`` raises under ANSI mode, so the text is matched first and cast second. ``\\z`` is
used rather than ``$`` because ``$`` also matches before a final line terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"\A-?[0-9]+\z"
DIGITS_TEXT = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(c: Column | str, allow_sign: bool = True) -> Column:
    """BIGINT value of the text, or null when it is not an integer in BIGINT range."""
    text = _col(c)
    pattern = INTEGER_TEXT if allow_sign else DIGITS_TEXT
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def strict_int(c: Column | str, allow_sign: bool = True) -> Column:
    """INT value of the text, or null when it is not an integer in INT range."""
    text = _col(c)
    pattern = INTEGER_TEXT if allow_sign else DIGITS_TEXT
    return F.when(text.rlike(pattern), text.try_cast("int"))
