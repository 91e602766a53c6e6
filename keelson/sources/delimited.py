"""Comma-separated lines without quoting, parsed into typed records with a quarantine.

A line is cut at every comma. It is good when it has exactly as many pieces as the schema has
fields and every typed piece parses; pieces are trimmed of leading and trailing characters up to
U+0020 first. Integers must be an optional '-' and digits within the column type's range. The
schema comes from a dataclass (fixed at development time) or from a list of fields built at run
time. Everything happens in one projection, so Catalyst prunes what a query does not use.
"""

from __future__ import annotations

import re
import dataclasses
import typing
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.numbers import strict_int, strict_long
from keelson.functions.text import trim_control

# Python annotations understood by fields_of(); Annotated[int, "int"] narrows to 32 bits.
_PY_TO_SPARK = {int: "bigint", str: "string"}


@dataclasses.dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "bigint", "int" or "string"


def fields_of(record_class: type) -> list[Field]:
    """Fields of a dataclass in declaration order, typed from its annotations."""
    hints = typing.get_type_hints(record_class, include_extras=True)
    out = []
    for f in dataclasses.fields(record_class):
        hint = hints[f.name]
        if typing.get_origin(hint) is typing.Annotated:
            base, *extra = typing.get_args(hint)
            out.append(Field(f.name, str(extra[0])))
        else:
            out.append(Field(f.name, _PY_TO_SPARK[hint]))
    return out


def _typed(piece: Column, kind: str) -> Column:
    if kind == "bigint":
        return strict_long(piece)
    if kind == "int":
        return strict_int(piece)
    if kind == "string":
        return piece
    raise ValueError(f"unsupported field kind {kind!r}")


def with_parsed_fields(df: DataFrame, fields: Sequence[Field], line: str = "line", sep: str = ",") -> DataFrame:
    """Add one typed column per field and a boolean ``good``; fields are null on bad lines."""
    pieces = F.split(F.col(line), re.escape(sep), -1)
    staged = df.withColumn("_pieces", pieces)
    good_shape = F.size(F.col("_pieces")) == F.lit(len(fields))
    typed = {}
    for i, field in enumerate(fields):
        piece = F.when(good_shape, trim_control(F.col("_pieces")[i]))
        typed[field.name] = _typed(piece, field.kind)
    parsed = staged.select(*df.columns, good_shape.alias("_shape"), *[v.alias(k) for k, v in typed.items()])
    good = F.col("_shape")
    for field in fields:
        if field.kind != "string":
            good = good & F.col(field.name).isNotNull()
    return parsed.withColumn("good", F.coalesce(good, F.lit(False))).drop("_shape")


def split_records(
    df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ("line_id",), line: str = "line"
) -> tuple[DataFrame, DataFrame]:
    """(records: ``keep`` + the typed fields of good lines, quarantine: ``keep`` + ``line``)."""
    parsed = with_parsed_fields(df, fields, line)
    records = parsed.where("good").select(*keep, *[f.name for f in fields])
    quarantine = parsed.where(~F.col("good")).select(*keep, line)
    return records, quarantine


def leading_integer(line: Column) -> Column:
    """BIGINT of the untrimmed text before the first comma (whole line if none), else null."""
    return strict_long(F.substring_index(line, ",", 1))
