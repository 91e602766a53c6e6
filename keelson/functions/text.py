"""Text expressions with the exact semantics the jobs promise.

Words are what ``String.split(" ")`` yields on the JVM: the line is cut at every single space,
trailing empty pieces are dropped, leading and inner empty pieces are kept as the empty word, an
empty line is one empty word and a line of only spaces has no word. Spark's ``split`` keeps the
trailing empty pieces, so the trailing spaces are removed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point from U+0000 to U+0020: the characters the JVM's String.trim() strips.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x00, 0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020 (spaces, tabs, CR, other controls)."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def is_blank(c: Column | str) -> Column:
    """True when the text has no character above U+0020."""
    return trim_control(c) == F.lit("")


def split_words(c: Column | str) -> Column:
    """ARRAY<STRING> of the space-separated words of a line (see the module docstring)."""
    line = _col(c)
    without_trailing = F.rtrim(line)  # removes trailing U+0020 only
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(without_trailing == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(without_trailing, " ", -1))
    )


def word_total(c: Column | str) -> Column:
    """Number of words of a line, without building the array."""
    line = _col(c)
    without_trailing = F.rtrim(line)
    spaces_inside = F.length(without_trailing) - F.length(F.replace(without_trailing, F.lit(" "), F.lit("")))
    return (
        F.when(line == F.lit(""), F.lit(1))
        .when(without_trailing == F.lit(""), F.lit(0))
        .otherwise(spaces_inside + F.lit(1))
        .cast("bigint")
    )


def append_marker(c: Column | str, marker: str) -> Column:
    """The text followed by ``marker``; a null text stays null."""
    return F.concat(_col(c), F.lit(marker))
