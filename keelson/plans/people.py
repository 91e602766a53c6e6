"""Jobs over the person import files: comma-separated lines and JSON lines.

Both sources are parsed by JVM expressions (split/trim/strict casts, and one VARIANT parse per
JSON line), never by per-row Python. Malformed lines go to a quarantine table next to the
records where the job's purpose is loading.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable
from typing import Annotated

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators.aggregates import count_by_key
from keelson.operators.ordering import top_k
from keelson.operators.rows import map_partitions as map_batches
from keelson.session import new_output_folder
from keelson.sources import sinks
from keelson.sources.delimited import Field, fields_of, leading_integer, split_records, with_parsed_fields
from keelson.sources.json_schema import load_json_table
from keelson.sources.json_lines import PERSON_LAYOUT, person_fields, split_json_records, with_json_object
from keelson.sources.outcomes import read_outcome, store_outcomes
from keelson.sources.tables import read_table


@dataclasses.dataclass
class Person:
    """A person record of the comma-separated import files, fields in file order."""

    id: int
    name: str
    age: Annotated[int, "int"]


# DuckDB definitions of good comma-separated person lines, shared by the job statements below.
CSV_PEOPLE_SQL = r"""
WITH pieces AS (
  SELECT line_id, line, string_split(line, ',') AS p FROM person_lines),
trimmed AS (
  SELECT line_id, line, len(p) = 3 AS shape,
         regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
         regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
         regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3
  FROM pieces),
typed AS (
  SELECT line_id, line, shape, f1, f2, f3,
         CASE WHEN shape AND regexp_full_match(f1, '-?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS id,
         CASE WHEN shape AND regexp_full_match(f3, '-?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS age
  FROM trimmed),
csv AS (
  SELECT line_id, id, f2 AS name, age FROM typed WHERE id IS NOT NULL AND age IS NOT NULL)
"""

# DuckDB definitions of JSON person records.
JSON_PEOPLE_SQL = r"""
WITH parsed AS (
  SELECT line_id, line, TRY_CAST(line AS JSON) AS j FROM person_json),
objects AS (
  SELECT line_id, j FROM parsed WHERE json_type(j) = 'OBJECT'),
json_people AS (
  SELECT line_id,
         CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.id' AS BIGINT) END AS id,
         CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j->>'$.name' END AS name,
         CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.age' AS BIGINT)
              WHEN json_type(j, '$.age') = 'VARCHAR' AND regexp_full_match(j->>'$.age', '[0-9]+')
                THEN TRY_CAST(j->>'$.age' AS BIGINT) END AS age,
         CASE WHEN json_type(j, '$.address.city') = 'VARCHAR' THEN j->>'$.address.city' END AS city,
         CASE WHEN json_type(j, '$.address.zip') = 'VARCHAR' THEN j->>'$.address.zip' END AS zip
  FROM objects)
"""


def csv_people(lines: DataFrame) -> DataFrame:
    """Good comma-separated person lines as (line_id, id, name, age); other lines dropped."""
    records, _ = split_records(lines, fields_of(Person))
    return records


def json_people(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(person records of JSON-object lines, quarantine of non-empty non-object lines)."""
    return split_json_records(lines, person_fields(), PERSON_LAYOUT)


PERSON_CONFLICTING_IDS_SQL = (
    CSV_PEOPLE_SQL
    + """SELECT id, count(DISTINCT (name, age)) AS versions, count(*) AS lines
FROM csv GROUP BY id HAVING count(DISTINCT (name, age)) >= 2"""
)


def person_conflicting_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids that the comma-separated source lists with two or more (name, age) versions.

    Counted per (id, name, age) first, then per id, so each level combines partially.
    """
    people = csv_people(read_table(spark, root, "person_lines"))
    versions = people.groupBy("id", "name", "age").agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("id").agg(F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("lines"))
    return per_id.where(F.col("versions") >= 2)


PERSON_IMPORT_HISTORY_SQL = (
    CSV_PEOPLE_SQL
    + """, marked AS (
  SELECT *, row_number() OVER w > 1 AND name = lag(name) OVER w AND age = lag(age) OVER w AS same
  FROM csv WINDOW w AS (PARTITION BY id ORDER BY line_id))
SELECT id, row_number() OVER v AS version, name, age, line_id AS first_line_id, lead(line_id) OVER v AS next_line_id
FROM marked WHERE NOT same WINDOW v AS (PARTITION BY id ORDER BY line_id)"""
)


def person_import_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each person's record in the comma-separated imports, and the line that ended it.

    A line that repeats the one before it begins no version; values that return later begin a new one.
    """
    by_line = Window.partitionBy("id").orderBy("line_id")
    people = csv_people(read_table(spark, root, "person_lines"))
    record = F.struct("name", "age")
    changes = people.withColumn("before", F.lag(record).over(by_line)).where(~F.col("before").eqNullSafe(record))
    return changes.select(
        "id",
        F.row_number().over(by_line).cast("bigint").alias("version"),
        "name",
        "age",
        F.col("line_id").alias("first_line_id"),
        F.lead("line_id").over(by_line).alias("next_line_id"),
    )


PERSON_UNKNOWN_IDS_SQL = (
    CSV_PEOPLE_SQL
    + """SELECT id, count(*) AS lines FROM csv
WHERE id NOT IN (SELECT id FROM person) GROUP BY id"""
)


def person_unknown_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids of good comma-separated lines that the person table does not know, with line counts."""
    per_id = count_by_key(csv_people(read_table(spark, root, "person_lines")), "id", "lines")
    known = read_table(spark, root, "person").select("id")
    return per_id.join(known, "id", "left_anti")


MAP_PARTITIONS_SQL = "SELECT line_id, line || '~' AS value FROM person_lines"


def map_partitions(spark: SparkSession, root: str, setup: Callable[[], str] | None = None) -> DataFrame:
    """Each person line with '~' appended, computed a whole Arrow batch at a time.

    ``setup`` (called once per partition, also an empty one) returns the resource the batches
    use; by default it just prepares the marker. Callers pass their own costly setup here.
    """
    lines = read_table(spark, root, "person_lines").select("line_id", "line")

    def default_setup() -> str:
        return "~"

    def transform(marker: str, batch: pa.RecordBatch) -> pa.RecordBatch:
        value = pc.binary_join_element_wise(batch.column("line"), pa.scalar(marker), "")
        return pa.RecordBatch.from_arrays([batch.column("line_id"), value], names=["line_id", "value"])

    return map_batches(lines, setup or default_setup, transform, "line_id BIGINT, value STRING")


PARTITION_SINK_SQL = "SELECT line_id, line FROM person_json"


def partition_sink(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write person JSON lines to a folder store, one connection per partition; read it back."""
    target = folder or new_output_folder(spark, "partition_sink")
    lines = read_table(spark, root, "person_json").select("line_id", "line")
    sinks.send_partitions(lines, sinks.parquet_files(spark, target, lines.schema))
    return sinks.read_parquet_files(spark, target, lines.schema)


JSON_SCAN_SQL = (
    JSON_PEOPLE_SQL
    + """SELECT p.line_id, p.id, p.name, p.age, p.city, p.zip,
       CASE WHEN json_type(o.j, '$.tags') = 'ARRAY'
             AND list_bool_and(list_transform(CAST(json_extract(o.j, '$.tags') AS JSON[]),
                               lambda x: json_type(x) IN ('VARCHAR', 'NULL')))
              IS NOT FALSE
            THEN CAST(o.j->'$.tags' AS VARCHAR[]) END AS tags
FROM json_people p JOIN objects o USING (line_id)"""
)


def load_people_json(spark: SparkSession, root: str, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse person JSON lines; store records and quarantine in one pass; return both, read back."""
    fields = person_fields()
    parsed = with_json_object(read_table(spark, root, "person_json"), layout=PERSON_LAYOUT).select(
        "line_id", "line", "_json", "is_empty", *[e.alias(n) for n, e in fields.items()]
    )
    kept = parsed.where(F.col("_json").isNotNull() | ~F.col("is_empty"))
    target = out or new_output_folder(spark, "json_scan")
    record_cols = ["line_id", *fields]
    store_outcomes(kept, F.col("_json").isNotNull(), record_cols, ["line_id", "line"], target)
    records = read_outcome(spark, target, "record", record_cols)
    return records, read_outcome(spark, target, "quarantine", ["line_id", "line"])


def json_scan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed person records from JSON lines (the stored records table)."""
    return load_people_json(spark, root, out)[0]


def person_json_fields(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The fields that person JSON lines turn out to have, with types and counts; ``out`` gets them as a table."""
    lines = read_table(spark, root, "person_json").select("line_id", "line")
    return load_json_table(lines, out or new_output_folder(spark, "person_json_fields")).fields


PEOPLE_JSON_AGE_GROUPS_SQL = JSON_PEOPLE_SQL + "SELECT age, count(*) AS gg FROM json_people GROUP BY age"

AGE_GROUPS_SPARK_SQL = "SELECT age, count(*) AS gg FROM {view} GROUP BY age"


def people_json_age_groups(spark: SparkSession, root: str, view: str = "people", out: str | None = None) -> DataFrame:
    """Records per age (null its own group), grouped by a SQL statement over a named view.

    The records and the quarantined lines are stored first; the view is the stored records.
    """
    records, _ = load_people_json(spark, root, out)
    records.createOrReplaceTempView(view)
    return spark.sql(AGE_GROUPS_SPARK_SQL.format(view=view))


PEOPLE_JSON_AGE_PLUS_TEN_SQL = JSON_PEOPLE_SQL + "SELECT line_id, name, age + 10 AS addage FROM json_people"


def people_json_age_plus_ten(spark: SparkSession, root: str) -> DataFrame:
    """Each JSON person's name with the age plus ten (null age stays null)."""
    records, _ = json_people(read_table(spark, root, "person_json"))
    return records.select("line_id", "name", (F.col("age") + F.lit(10)).alias("addage"))


PEOPLE_JSON_OLDER_THAN_SQL = JSON_PEOPLE_SQL + "SELECT line_id, name, age FROM json_people WHERE age > 19"


def people_json_older_than(spark: SparkSession, root: str, age: int = 19) -> DataFrame:
    """JSON persons older than ``age``; a null age never qualifies."""
    records, _ = json_people(read_table(spark, root, "person_json"))
    return records.where(F.col("age") > F.lit(age)).select("line_id", "name", "age")


PEOPLE_TEXT_BY_CLASS_SQL = (
    CSV_PEOPLE_SQL
    + """SELECT line_id, id, name, 'id: ' || id || repeat('-', 18) || 'Name: ' || name AS value FROM csv"""
)

BY_CLASS_SPARK_SQL = (
    "SELECT line_id, id, name, concat('id: ', CAST(id AS STRING), repeat('-', 18), 'Name: ', name) AS value "
    "FROM {view}"
)


def parse_people_text(spark: SparkSession, root: str, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed :class:`Person` records of the comma-separated lines and their quarantine, stored in one pass."""
    fields = fields_of(Person)
    parsed = with_parsed_fields(read_table(spark, root, "person_lines"), fields)
    target = out or new_output_folder(spark, "people_text")
    record_cols = ["line_id", *[f.name for f in fields]]
    store_outcomes(parsed, F.col("good"), record_cols, ["line_id", "line"], target)
    records = read_outcome(spark, target, "record", record_cols)
    return records, read_outcome(spark, target, "quarantine", ["line_id", "line"])


def people_text_by_class(spark: SparkSession, root: str, view: str = "person_records") -> DataFrame:
    """Parse lines with the fixed :class:`Person` schema, then query and format them in SQL."""
    records, _ = parse_people_text(spark, root)
    records.createOrReplaceTempView(view)
    return spark.sql(BY_CLASS_SPARK_SQL.format(view=view))


PEOPLE_TEXT_BY_SCHEMA_SQL = r"""
WITH pieces AS (SELECT line_id, string_split(line, ',') AS p FROM person_lines),
t AS (
  SELECT line_id, len(p) = 3 AS shape,
         regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
         regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
         regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3
  FROM pieces),
good AS (
  SELECT line_id, f1 AS id, f2 AS name,
         CASE WHEN regexp_full_match(f3, '-?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS age
  FROM t WHERE shape)
SELECT line_id, id, name, age, 'Name: ' || name AS value FROM good WHERE age IS NOT NULL"""


def runtime_fields(spec: str) -> list[Field]:
    """Fields from a run-time description such as ``"id:string,name:string,age:int"``."""
    out = []
    for part in spec.split(","):
        name, kind = part.split(":")
        out.append(Field(name.strip(), kind.strip()))
    return out


def people_text_by_schema(
    spark: SparkSession, root: str, spec: str = "id:string,name:string,age:int", out: str | None = None
) -> DataFrame:
    """Parse lines with a schema built at run time (id kept as text); store records and quarantine."""
    fields = runtime_fields(spec)
    parsed = with_parsed_fields(read_table(spark, root, "person_lines"), fields)
    parsed = parsed.withColumn("value", F.concat(F.lit("Name: "), F.col("name")))
    target = out or new_output_folder(spark, "people_text_by_schema")
    record_cols = ["line_id", *[f.name for f in fields], "value"]
    store_outcomes(parsed, F.col("good"), record_cols, ["line_id", "line"], target)
    return read_outcome(spark, target, "record", record_cols)


TOP_N_SQL = """
SELECT (row_number() OVER (ORDER BY id DESC, line, line_id))::INT AS rank, id, line_id, line
FROM (SELECT line_id, line,
             CASE WHEN regexp_full_match(split_part(line, ',', 1), '-?[0-9]+')
                  THEN TRY_CAST(split_part(line, ',', 1) AS BIGINT) END AS id
      FROM person_lines)
WHERE id IS NOT NULL QUALIFY rank <= 3"""


def top_n(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` whole lines with the largest leading integer id (one global top list)."""
    lines = read_table(spark, root, "person_lines")
    qualified = lines.select(leading_integer(F.col("line")).alias("id"), "line_id", "line").where(
        F.col("id").isNotNull()
    )
    ranked = top_k(qualified, [F.col("id").desc(), F.col("line").asc(), F.col("line_id").asc()], n)
    return ranked.select("rank", "id", "line_id", "line")


PERSON_SOURCE_UNION_SQL = (
    CSV_PEOPLE_SQL.rstrip()
    + ","
    + JSON_PEOPLE_SQL.replace("WITH parsed", "parsed", 1)
    + """SELECT 'csv' AS source, line_id, id, name, age::BIGINT AS age FROM csv
UNION ALL SELECT 'json', line_id, id, name, age FROM json_people"""
)


def person_source_union(spark: SparkSession, root: str) -> DataFrame:
    """Person rows of both import sources, tagged with their source, duplicates kept."""
    csv = csv_people(read_table(spark, root, "person_lines")).select(
        F.lit("csv").alias("source"), "line_id", "id", "name", F.col("age").cast("bigint").alias("age")
    )
    records, _ = json_people(read_table(spark, root, "person_json"))
    js = records.select(F.lit("json").alias("source"), "line_id", "id", "name", "age")
    return csv.unionByName(js)


PERSON_SOURCE_INTERSECT_SQL = (
    CSV_PEOPLE_SQL.rstrip()
    + ","
    + JSON_PEOPLE_SQL.replace("WITH parsed", "parsed", 1)
    + """SELECT id FROM csv INTERSECT SELECT id FROM json_people WHERE id IS NOT NULL"""
)


def person_source_intersect(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids present in both import sources (nulls ignored): the sources' intersection.

    ``intersect`` would shuffle every id occurrence and deduplicate after the semi join; here
    each side is deduplicated first (partially, before its shuffle), and the semi join reuses
    the partitioning of those distinct ids.
    """
    csv_ids = csv_people(read_table(spark, root, "person_lines")).select("id").distinct()
    records, _ = json_people(read_table(spark, root, "person_json"))
    json_ids = records.select("id").where(F.col("id").isNotNull()).distinct()
    return csv_ids.join(json_ids, "id", "left_semi")
