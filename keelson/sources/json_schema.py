"""JSON lines of unknown shape: find the fields and their types, then load them as a typed table.

One aggregation merges the types of all objects; a field that stands in a single line counts like any
other. A second pass reads the objects with the merged type, stores them next to the quarantined
lines, and counts the values of each field on the way. Only the schema itself reaches the driver.

Types: integers within 64 bits are BIGINT, other numbers DOUBLE, and a field that holds values of
several kinds, or none, is STRING (objects and arrays are then kept as JSON text).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from keelson.sources.json_lines import with_json_object
from keelson.sources.outcomes import read_outcome, store_outcomes
from keelson.sources.tables import literal_table

NAMES = {LongType: "BIGINT", DoubleType: "DOUBLE", BooleanType: "BOOLEAN", ArrayType: "ARRAY", StructType: "STRUCT"}
QUARANTINE = {"line_id": "quarantined_line_id", "line": "quarantined_line"}


@dataclass(frozen=True)
class JsonField:
    """A field by its JSON Pointer, with its type and its place in the record (and in the one around it)."""

    pointer: str
    type: str
    places: tuple[int, ...]

    def value(self, record: Column) -> Column:
        for place in self.places:
            record = record.getField(f"f{place}")
        return record


@dataclass(frozen=True)
class LoadedJson:
    """``fields`` has a row per field: ``field``, ``type`` and ``filled``, its number of non-null values."""

    fields: DataFrame
    records: DataFrame
    quarantine: DataFrame


def _settled(kind: DataType) -> DataType:
    """The column type for a merged one."""
    if isinstance(kind, StructType) and kind.fields:
        return StructType([StructField(f.name, _settled(f.dataType)) for f in kind.fields])
    if isinstance(kind, ArrayType):
        return ArrayType(_settled(kind.elementType))
    if isinstance(kind, (DecimalType, DoubleType)):
        return DoubleType()
    return kind if isinstance(kind, (LongType, BooleanType)) else StringType()


def merged_type(objects: DataFrame, value: str = "_json") -> StructType:
    """The type that all JSON objects in a VARIANT column fit, with exact numbers and mixed kinds still marked as such."""
    text = objects.agg(F.schema_of_variant_agg(value)).first()[0]
    if not text.startswith("OBJECT<"):
        return StructType([])
    ddl = text.replace("OBJECT<", "STRUCT<")
    return objects.sparkSession.range(0).select(F.expr(f"CAST(NULL AS {ddl})").alias("t")).schema["t"].dataType


def _fields(kind: StructType, pointer: str = "", places: tuple[int, ...] = ()) -> Iterator[JsonField]:
    for i, field in enumerate(kind.fields):
        own = f"{pointer}/{field.name.replace('~', '~0').replace('/', '~1')}"
        settled = field.dataType if isinstance(field.dataType, StructType) else _settled(field.dataType)
        yield JsonField(own, NAMES.get(type(settled), "STRING"), (*places, i))
        if isinstance(field.dataType, StructType):
            yield from _fields(field.dataType, own, (*places, i))


def _renamed(kind: DataType, named: bool, taken: tuple[str, ...] = ()) -> DataType:
    """Field names as in the JSON, but distinct in any case, or (unless ``named``) numbered."""
    if isinstance(kind, ArrayType):
        return ArrayType(_renamed(kind.elementType, named))
    if not isinstance(kind, StructType):
        return kind
    out: list[StructField] = []
    used = {name.lower() for name in taken}
    for i, field in enumerate(kind.fields):
        name = field.name if named else f"f{i}"
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        out.append(StructField(name, _renamed(field.dataType, named)))
    return StructType(out)


def load_json_table(lines: DataFrame, folder: str) -> LoadedJson:
    """Store the JSON objects among ``lines`` (``line_id``, ``line``) in ``folder``, a column per outermost field.

    Names that differ only in case, or that the quarantine uses, get underscores appended. Lines that
    are neither empty nor one JSON object are quarantined.
    """
    spark: SparkSession = lines.sparkSession
    parsed = with_json_object(lines)
    merged = merged_type(parsed)
    fields = list(_fields(merged))
    typed = _settled(merged) if merged.fields else StructType([StructField("_none", StringType())])
    record = F.try_variant_get("_json", "$", _ddl(typed)).cast(_renamed(typed, named=False))
    kept = parsed.where(F.col("_json").isNotNull() | ~F.col("is_empty")).select(
        F.col("_json").isNotNull().alias("is_record"), record.alias("record"), *[F.col(c).alias(n) for c, n in QUARANTINE.items()]
    )
    counts = Observation()
    kept = kept.observe(counts, F.count(F.lit(1)).alias("rows"), *[F.count(f.value(F.col("record"))).alias(f"n{i}") for i, f in enumerate(fields)])
    named = _renamed(typed, named=True, taken=(*QUARANTINE.values(), "outcome"))
    columns = [F.col("record").getField(f"f{i}").cast(f.dataType).alias(f.name) for i, f in enumerate(named.fields)]
    names = [f.name for f in named.fields]
    store_outcomes(kept.select("is_record", *QUARANTINE.values(), *columns), F.col("is_record"), _quoted(names), list(QUARANTINE.values()), folder)
    found = [(f.pointer, f.type, counts.get[f"n{i}"]) for i, f in enumerate(fields)]
    quarantine = read_outcome(spark, folder, "quarantine", list(QUARANTINE.values())).withColumnsRenamed({n: c for c, n in QUARANTINE.items()})
    records = read_outcome(spark, folder, "record", _quoted(names if merged.fields else []))
    return LoadedJson(literal_table(spark, found, "field STRING, type STRING, filled BIGINT"), records, quarantine)


def _quoted(names: list[str]) -> list[str]:
    return ["`" + n.replace("`", "``") + "`" for n in names]


def _ddl(kind: DataType) -> str:
    """The type as SQL text; unlike ``simpleString`` it quotes field names."""
    if isinstance(kind, StructType):
        return "STRUCT<" + ", ".join(f"{_quoted([f.name])[0]}: {_ddl(f.dataType)}" for f in kind.fields) + ">"
    return f"ARRAY<{_ddl(kind.elementType)}>" if isinstance(kind, ArrayType) else kind.simpleString()
