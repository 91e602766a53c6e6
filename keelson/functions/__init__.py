"""Column expressions shared by the jobs. All run inside the JVM, so they stay in generated code."""

from keelson.functions.numbers import strict_int, strict_long
from keelson.functions.text import (
    CONTROL_AND_SPACE,
    append_marker,
    is_blank,
    split_words,
    trim_control,
    word_total,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "append_marker",
    "is_blank",
    "split_words",
    "strict_int",
    "strict_long",
    "trim_control",
    "word_total",
]
