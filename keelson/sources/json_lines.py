"""JSON lines: one object per line, typed strictly, with a quarantine for everything else.

Each line is parsed once into a VARIANT. A line is a record when it holds exactly one JSON object
(white space around it allowed); empty lines are skipped; every other line is quarantined. The
object is then cast once to a struct of sub-values laid out like the record (keys matched
case-sensitively), and each sub-value is taken only when its JSON kind is the expected one: a
number where text is expected (or the other way round) gives null instead of being coerced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON's insignificant white space: space, tab, line feed, carriage return.
JSON_SPACE = " \t\n\r"

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Where the person record's values sit in the object; every leaf is kept as a raw JSON value.
PERSON_LAYOUT = "struct<id variant, name variant, age variant, address struct<city variant, zip variant>, tags variant>"


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def json_integer(v: Column) -> Column:
    """BIGINT of a JSON integer value in range, else null."""
    return F.when(_kind(v).isin(*_INTEGER_KINDS), F.try_variant_get(v, "$", "bigint"))


def json_string(v: Column) -> Column:
    """The text of a JSON string value (escapes decoded), else null."""
    return F.when(_kind(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def json_integer_or_digits(v: Column) -> Column:
    """A JSON integer, or a JSON string of decimal digits read as that number, else null."""
    text = json_string(v)
    from_text = F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))
    return F.coalesce(json_integer(v), from_text)


def json_string_array(v: Column) -> Column:
    """ARRAY<STRING> of a JSON array of strings (nulls allowed, possibly empty), else null."""
    return F.when(_kind(v).isin("ARRAY<STRING>", "ARRAY<VOID>"), F.try_variant_get(v, "$", "array<string>"))


# Follows the line in the array it is parsed in. Any value after the first moves it out of place.
_AFTER_LINE = "\u2403 end of line \u2403"


def with_json_object(df: DataFrame, line: str = "line", layout: str | None = None) -> DataFrame:
    """Add ``_json`` (VARIANT, null unless the line is exactly one JSON object) and ``is_empty``.

    With ``layout`` (a struct type whose leaves are ``variant``) also add ``_fields``, the object
    cast to that struct. An object that repeats a name is ambiguous and counts as no object.
    """
    # The parser ignores what follows the first value, so the line is parsed as the first element
    # of an array whose second element is known.
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col(line), F.lit(f',"{_AFTER_LINE}"]')))
    # Filters are not pushed below a generator, so each line is parsed once.
    once = df.select("*", F.inline(F.array(F.struct(parsed.alias("_parsed")))))
    alone = F.try_variant_get("_parsed", "$[1]", "string") == F.lit(_AFTER_LINE)
    is_object = F.btrim(F.col(line), F.lit(JSON_SPACE)).startswith("{") & alone
    value = F.try_variant_get("_parsed", "$[0]", "variant")
    out = once.withColumn("_json", F.when(is_object, value)).withColumn("is_empty", F.col(line) == F.lit("")).drop("_parsed")
    if layout:
        out = out.withColumn("_fields", F.try_variant_get(F.col("_json"), "$", layout))
    return out


def split_json_records(
    df: DataFrame,
    fields: dict[str, Column],
    layout: str,
    keep: Sequence[str] = ("line_id",),
    line: str = "line",
) -> tuple[DataFrame, DataFrame]:
    """(records: ``keep`` + ``fields`` computed from ``F.col('_fields')``, quarantine: ``keep`` + ``line``)."""
    staged = with_json_object(df, line, layout)
    records = staged.where(F.col("_json").isNotNull()).select(*keep, *[e.alias(n) for n, e in fields.items()])
    quarantine = staged.where(F.col("_json").isNull() & ~F.col("is_empty")).select(*keep, line)
    return records, quarantine


def person_fields() -> dict[str, Column]:
    """The person record: id, name, age, address.city/zip and tags, from ``_fields``."""
    s = F.col("_fields")
    return {
        "id": json_integer(s["id"]),
        "name": json_string(s["name"]),
        "age": json_integer_or_digits(s["age"]),
        "city": json_string(s["address"]["city"]),
        "zip": json_string(s["address"]["zip"]),
        "tags": json_string_array(s["tags"]),
    }
