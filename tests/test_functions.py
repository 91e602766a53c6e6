"""Column expressions on small rows built here, including odd ones."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from keelson.functions.numbers import strict_int, strict_long
from keelson.functions.text import CONTROL_AND_SPACE, is_blank, split_words, trim_control, word_total
from keelson.sources.gateway import digits_at_most, search_term, without_final_cr


def _java_split(line: str) -> list[str]:
    """Brute-force model of splitting at single spaces and dropping trailing empty pieces."""
    if line == "":
        return [""]
    pieces = line.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


# Made-up lines with odd spacing, tabs, CR and non-ASCII text.
LINES = ["a b  ", " a  b", "", "  ", "\t", "a\tb c\r", "x", " ", "a  ", "ñ b", "日本 語 ", " , "]


def test_split_words_matches_model(spark) -> None:
    df = spark.createDataFrame([(x,) for x in LINES], "line string")
    got = [r[0] for r in df.select(split_words("line")).collect()]
    assert got == [_java_split(x) for x in LINES]


def test_split_words_examples(spark) -> None:
    df = spark.createDataFrame([("a b  ",), (" a  b",), ("",), ("  ",), (None,)], "line string")
    got = [r[0] for r in df.select(split_words("line")).collect()]
    assert got == [["a", "b"], ["", "a", "", "b"], [""], [], None]


def test_word_total_matches_split(spark) -> None:
    df = spark.createDataFrame([(x,) for x in LINES], "line string")
    rows = df.select(F.size(split_words("line")), word_total("line")).collect()
    assert all(a == b for a, b in rows)


def test_trim_and_blank(spark) -> None:
    values = ["\t a \r", "\x00x\x1f", " ", "", " a", "a b"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(trim_control("s"), is_blank("s")).collect()
    assert [r[0] for r in rows] == [v.strip(CONTROL_AND_SPACE) for v in values]
    assert [r[1] for r in rows] == [v.strip(CONTROL_AND_SPACE) == "" for v in values]


@pytest.mark.parametrize(
    "text,as_long,as_int",
    [
        ("18", 18, 18),
        ("-5", -5, -5),
        ("007", 7, 7),
        ("+5", None, None),
        (" 18", None, None),
        ("18\n", None, None),
        ("18\r", None, None),
        ("x12", None, None),
        ("", None, None),
        ("2147483648", 2147483648, None),
        ("9223372036854775808", None, None),
        ("n/a", None, None),
    ],
)
def test_strict_integers(spark, text, as_long, as_int) -> None:
    row = spark.createDataFrame([(text,)], "s string").select(strict_long("s"), strict_int("s")).first()
    assert (row[0], row[1]) == (as_long, as_int)


@pytest.mark.parametrize("limit", [0, 7, 10, 99, 255, 2**31 - 1, 2**63 - 1])
def test_digits_at_most_is_exact(limit) -> None:
    pattern = re.compile(r"\A" + digits_at_most(limit) + r"\Z")
    for value in list(range(0, 1100)) + [limit - 1, limit, limit + 1, limit * 10 + 3]:
        if value < 0:
            continue
        assert bool(pattern.match(str(value))) == (value <= limit), value
        assert bool(pattern.match("00" + str(value))) == (value <= limit), value


@pytest.mark.parametrize(
    "url,term",
    [
        ("/s?q=abc&page=2", "abc"),
        ("/s?page=2&q=x%20y", "x%20y"),
        ("/s?q=", ""),
        ("/s?q=&x=1", ""),
        ("/s?xq=1", None),
        ("/s?a=q=1", None),
        ("/s", None),
        ("/s?x=1?q=2", None),
        ("/s?q=café&q=second", "café"),
        ("/s?Q=up", None),
    ],
)
def test_search_term(spark, url, term) -> None:
    row = spark.createDataFrame([(url,)], "url string").select(search_term(F.col("url"))).first()
    assert row[0] == term


def test_without_final_cr(spark) -> None:
    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("\r",), ("a",), ("",)], "s string")
    assert [r[0] for r in df.select(without_final_cr(F.col("s"))).collect()] == ["a", "a\r", "", "a", ""]
