"""One record per person out of the master table and both kinds of import files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.plans.people import CSV_PEOPLE_SQL, JSON_PEOPLE_SQL, load_people_json, parse_people_text
from keelson.session import new_output_folder
from keelson.sources import sinks
from keelson.sources.tables import read_table

PERSON_REGISTRY_LOAD_SQL = (
    CSV_PEOPLE_SQL.rstrip()
    + ","
    + JSON_PEOPLE_SQL.replace("WITH parsed", "parsed", 1).rstrip()
    + r""",
records AS (
  SELECT 3 AS trust, 0 AS line_id, id, name, age::BIGINT AS age, city FROM person
  UNION ALL SELECT 2, line_id, id, name, age, city FROM json_people
  UNION ALL SELECT 1, line_id, id, name, age, NULL FROM csv)
SELECT id,
       first(name ORDER BY trust DESC, line_id DESC, name DESC) FILTER (regexp_matches(name, '[^\x00-\x20]')) AS name,
       first(age ORDER BY trust DESC, line_id DESC, age DESC) FILTER (age IS NOT NULL) AS age,
       first(city ORDER BY trust DESC, line_id DESC, city DESC) FILTER (regexp_matches(city, '[^\x00-\x20]')) AS city,
       count(DISTINCT trust)::INT AS sources
FROM records WHERE id IS NOT NULL GROUP BY id"""
)


def merged_people(master: DataFrame, exports: DataFrame, imports: DataFrame) -> DataFrame:
    """One row per id; each field comes from the first of the three sources that has a value for it.

    Within a source the record of the largest ``line_id`` counts. A text of nothing but spaces and
    control characters is no value.
    """
    # Each source has a bit of its own, the largest for the most trusted.
    records = (
        master.select(F.lit(4).alias("trust"), F.lit(0).cast("bigint").alias("line_id"), "id", "name", F.col("age").cast("bigint"), "city")
        .unionByName(exports.select(F.lit(2).alias("trust"), "line_id", "id", "name", "age", "city"))
        .unionByName(
            imports.select(F.lit(1).alias("trust"), "line_id", "id", "name", F.col("age").cast("bigint"), F.lit(None).cast("string").alias("city"))
        )
    )

    def best(field: str, has_value: Column) -> Column:
        return F.max(F.when(has_value, F.struct("trust", "line_id", field)))[field].alias(field)

    return records.where("id IS NOT NULL").groupBy("id").agg(
        best("name", F.col("name").rlike(r"[^\x00-\x20]")),
        best("age", F.col("age").isNotNull()),
        best("city", F.col("city").rlike(r"[^\x00-\x20]")),
        F.bit_count(F.bit_or("trust")).alias("sources"),
    )


def load_registry(spark: SparkSession, root: str, store: sinks.Store, quarantine: str | None = None) -> None:
    """Send the merged records to ``store``; rejected lines of both imports stay under ``quarantine``."""
    rejected = quarantine or new_output_folder(spark, "registry_imports")
    exports, _ = load_people_json(spark, root, f"{rejected}/json")
    imports, _ = parse_people_text(spark, root, f"{rejected}/text")
    sinks.send_partitions(merged_people(read_table(spark, root, "person"), exports, imports), store)


def person_registry_load(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load the registry into a folder of Parquet files and return what it holds."""
    target = folder or new_output_folder(spark, "person_registry")
    columns = "id BIGINT, name STRING, age BIGINT, city STRING, sources INT"
    load_registry(spark, root, sinks.parquet_files(spark, target, spark.createDataFrame([], columns).schema))
    return sinks.read_parquet_files(spark, target, columns)
