"""Jobs over the ``person`` master table and the ``score`` course results.

``score.person_id`` is skewed: one person holds a large share of the rows. Every per-person
aggregate here combines partially before its shuffle, and joins against ``score`` are written
so that adaptive execution may split the hot key (see :mod:`keelson.operators.joins`).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.text import trim_control
from keelson.operators.aggregates import (
    Reducer,
    count_by_key,
    gather_sorted,
    reduce_all,
    reduce_by_key,
    sum_all,
    sum_by_key,
)
from keelson.operators.joins import apply_to_cogroups, drop_long_list
from keelson.operators.joins import cogroup as cogroup_tables
from keelson.operators.joins import full_join_flagged, inner_join, left_join_flagged, right_join_flagged
from keelson.operators.layout import balance_by_key
from keelson.operators.layout import checkpointed as checkpoint_table
from keelson.operators.layout import compact as compact_table
from keelson.operators.layout import partition_profile as profile_partitions
from keelson.operators.layout import route_by_key as route_rows
from keelson.operators.layout import with_partition_id
from keelson.operators.metrics import write_observed
from keelson.operators.ordering import first_k_positions, sort_into_ranges, top_k, zip_by_position
from keelson.plans.people import JSON_PEOPLE_SQL, json_people
from keelson.session import new_output_folder
from keelson.sources import jdbc, sinks
from keelson.sources.tables import read_table

GROUP_SCORES_BY_PERSON_SQL = """
SELECT person_id, list(score ORDER BY score NULLS FIRST) AS scores FROM score GROUP BY person_id"""


def group_scores_by_person(spark: SparkSession, root: str) -> DataFrame:
    """Every score of each person id as one sorted list (repeats and nulls kept)."""
    return gather_sorted(read_table(spark, root, "score"), "person_id", "score", "scores")


SCORE_TOTAL_BY_PERSON_SQL = "SELECT person_id, sum(score)::BIGINT AS total FROM score GROUP BY person_id"


def score_total_by_person(spark: SparkSession, root: str) -> DataFrame:
    """64-bit sum of the scores of each person id."""
    return sum_by_key(read_table(spark, root, "score"), "person_id", "score", "total")


COUNT_SCORES_BY_PERSON_SQL = "SELECT person_id, count(*) AS cnt FROM score GROUP BY person_id"


def count_scores_by_person(spark: SparkSession, root: str) -> DataFrame:
    """Score rows per person id."""
    return count_by_key(read_table(spark, root, "score"), "person_id")


COUNT_SCORE_VALUES_SQL = "SELECT course, score, count(*) AS cnt FROM score GROUP BY course, score"


def count_score_values(spark: SparkSession, root: str) -> DataFrame:
    """How often each (course, score) pair occurs."""
    return count_by_key(read_table(spark, root, "score"), ["course", "score"])


DISTINCT_SCORE_ROWS_SQL = "SELECT DISTINCT person_id, course, score, recorded_at FROM score"


def distinct_score_rows(spark: SparkSession, root: str) -> DataFrame:
    """The score table without exact repeated rows."""
    return read_table(spark, root, "score").select("person_id", "course", "score", "recorded_at").distinct()


SCORE_SUM_SQL = "SELECT sum(score)::BIGINT AS total FROM score"


def score_sum(spark: SparkSession, root: str) -> DataFrame:
    """All non-null scores added into one 64-bit total."""
    return sum_all(read_table(spark, root, "score"), "score", "total")


SCORE_TOTAL_WITH_SEED_SQL = "SELECT (20 + coalesce(sum(score), 0))::BIGINT AS total FROM score"


def score_total_with_seed(spark: SparkSession, root: str, seed: int = 20, out: str | None = None) -> DataFrame:
    """Copy the score table and total its scores in the same pass, starting from ``seed``.

    The seed is added once to the observed sum, not once per task.
    """
    target = out or new_output_folder(spark, "score_copy")
    metrics = write_observed(
        read_table(spark, root, "score"),
        {"total": F.lit(seed).cast("bigint") + F.coalesce(F.sum(F.col("score").cast("bigint")), F.lit(0))},
        target,
    )
    return spark.createDataFrame([(int(metrics["total"]),)], "total BIGINT")


COURSE_SCORE_STATS_SQL = """
SELECT course, count(*) AS rows, count(score) AS scored, avg(score) AS avg_score,
       min(score) AS min_score, max(score) AS max_score, count(DISTINCT person_id) AS persons
FROM score GROUP BY course"""


def course_score_stats(spark: SparkSession, root: str) -> DataFrame:
    """Row count, scored rows, mean/min/max score and distinct persons of every course."""
    scores = read_table(spark, root, "score")
    return scores.groupBy("course").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("score").alias("scored"),
        F.avg("score").alias("avg_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.count_distinct("person_id").alias("persons"),
    )


FIRST_ROW_SQL = "SELECT id, name, updated_at FROM person ORDER BY updated_at, id LIMIT 1"


def first_row(spark: SparkSession, root: str) -> DataFrame:
    """The person updated earliest (ties broken by id)."""
    person = read_table(spark, root, "person").select("id", "name", "updated_at")
    return top_k(person, [F.col("updated_at"), F.col("id")], 1).drop("rank")


PREVIEW_SQL = """
SELECT (row_number() OVER (ORDER BY id) - 1)::INT AS pos, id, name FROM person
QUALIFY pos < 20"""


def preview(spark: SparkSession, root: str, rows: int = 20) -> DataFrame:
    """The leading ``rows`` persons by id with their 0-based position."""
    person = read_table(spark, root, "person").select("id", "name")
    return first_k_positions(person, [F.col("id")], rows).select("pos", "id", "name")


SORT_BY_KEY_SQL = """
SELECT row_number() OVER (ORDER BY person_id DESC NULLS LAST, course ASC, recorded_at ASC,
                                   score ASC NULLS FIRST) - 1 AS pos,
       person_id, course, score, recorded_at
FROM score"""


def score_order() -> list:
    """Person id descending (nulls last), then course, recorded_at, score (nulls first)."""
    return [
        F.col("person_id").desc_nulls_last(),
        F.col("course").asc(),
        F.col("recorded_at").asc(),
        F.col("score").asc_nulls_first(),
    ]


def sort_by_key(spark: SparkSession, root: str, partitions: int = 3, out: str | None = None) -> DataFrame:
    """Score rows sorted by person id descending into ``partitions`` ordered range partitions.

    Written so that reading the part files in name order gives the global order; ``pos`` is the
    global 0-based position.
    """
    scores = read_table(spark, root, "score").select("person_id", "course", "score", "recorded_at")
    ordered = sort_into_ranges(scores, score_order(), partitions, "pos")
    target = out or new_output_folder(spark, "sort_by_key")
    ordered.select("pos", "person_id", "course", "score", "recorded_at").write.parquet(target)
    return spark.read.parquet(target)


ROUTE_BY_KEY_SQL = "SELECT id, (((id % 3) + 3) % 3)::INT AS pid FROM person"


def route_by_key(spark: SparkSession, root: str, partitions: int = 3) -> DataFrame:
    """Persons placed in partition ``id mod 3``, with the partition that actually holds them."""
    person = read_table(spark, root, "person").select("id")
    return with_partition_id(route_rows(person, "id", partitions), "pid")


def score_balanced_partitions(spark: SparkSession, root: str, partitions: int = 16) -> DataFrame:
    """Where each person's score rows lie when all are spread evenly, a person's rows together."""
    routed = balance_by_key(read_table(spark, root, "score").select("person_id"), "person_id", partitions)
    placed = count_by_key(with_partition_id(routed), ["person_id", "pid"], "person_rows")
    totals = placed.groupBy("pid").agg(F.sum("person_rows").alias("partition_rows"))  # one row per partition
    return placed.join(F.broadcast(totals), "pid").select("person_id", "person_rows", "pid", "partition_rows")


PARTITION_PROFILE_SQL = """
SELECT coalesce((((person_id % 16) + 16) % 16)::INT, 0) AS pid, count(*) AS cnt FROM score GROUP BY 1"""


def partition_profile(spark: SparkSession, root: str, partitions: int = 16) -> DataFrame:
    """Rows per partition after routing score rows by person id: exposes hot keys."""
    scores = read_table(spark, root, "score").select("person_id")
    return profile_partitions(route_rows(scores, "person_id", partitions))


COMPACT_SQL = "SELECT id, name FROM person"


def compact(spark: SparkSession, root: str, partitions: int = 2) -> DataFrame:
    """The person table merged into at most ``partitions`` partitions without a shuffle."""
    return compact_table(read_table(spark, root, "person").select("id", "name"), partitions)


CHECKPOINTED_SQL = COUNT_SCORES_BY_PERSON_SQL


def checkpointed(spark: SparkSession, root: str) -> DataFrame:
    """Score rows per person, counted from a copy saved to the reliable checkpoint folder."""
    saved = checkpoint_table(read_table(spark, root, "score").select("person_id"))
    return count_by_key(saved, "person_id")


ROW_SINK_SQL = "SELECT id, name FROM person"


def row_sink(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Send every person row to a folder sink from the executors, then read back what it holds."""
    target = folder or new_output_folder(spark, "row_sink")
    people = read_table(spark, root, "person").select("id", "name")
    sinks.send_rows(people, sinks.line_files(spark, target))
    return sinks.read_line_files(spark, target, people.schema)


CUSTOM_REDUCE_BY_KEY_SQL = SCORE_TOTAL_BY_PERSON_SQL


def custom_reduce_by_key(spark: SparkSession, root: str, reducer: Reducer = np.add) -> DataFrame:
    """Per person id, the non-null scores combined by the caller's function; by default their sum."""
    scores = read_table(spark, root, "score").select("person_id", F.col("score").cast("bigint"))
    return reduce_by_key(scores, "person_id", "score", reducer, "total")


CUSTOM_REDUCE_ALL_SQL = """
SELECT 'sum' AS reducer, sum(score)::BIGINT AS value FROM score UNION ALL SELECT 'max', max(score)::BIGINT FROM score"""

SUM_AND_MAX = {"sum": np.add, "max": np.maximum}


def custom_reduce_all(spark: SparkSession, root: str, reducers: Mapping[str, Reducer] = SUM_AND_MAX) -> DataFrame:
    """All non-null scores combined to one value by each of the caller's functions."""
    scores = read_table(spark, root, "score").select(F.col("score").cast("bigint"))
    results = [reduce_all(scores, "score", f).select(F.lit(name).alias("reducer"), "value") for name, f in reducers.items()]
    return reduce(DataFrame.unionAll, results)


PERSON_SCORE_PAIRS_SQL = "SELECT person_id, score FROM score"


def person_score_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The score table as pairs of a key, the person id, and a value; null ids are a key of their own."""
    return read_table(spark, root, "score").select("person_id", "score")


COURSE_STANDINGS_SQL = r"""
WITH best AS (
  SELECT upper(regexp_replace(course, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS course, person_id, max(score) AS best
  FROM score WHERE person_id IS NOT NULL AND score IS NOT NULL GROUP BY 1, 2)
SELECT b.course, b.person_id, p.name, b.best, rank() OVER (PARTITION BY b.course ORDER BY b.best DESC) AS place,
       count(*) OVER (PARTITION BY b.course) AS persons
FROM best b LEFT JOIN person p ON p.id = b.person_id"""


def best_results(spark: SparkSession, root: str) -> DataFrame:
    """Each person's highest score in each course, courses compared in upper case and without surrounding blanks."""
    course = F.upper(trim_control(F.col("course"))).alias("course")
    scores = read_table(spark, root, "score").where("person_id is not null and score is not null")
    return scores.groupBy(course, "person_id").agg(F.max("score").alias("best"))


def course_standings(spark: SparkSession, root: str) -> DataFrame:
    """Persons ranked within each course by their best result; equal results share a place.

    There are few courses but many persons, so places come from the number of persons per result
    rather than from sorting a course's persons in one task.
    """
    best = best_results(spark, root)
    results = best.groupBy("course", "best").agg(F.count(F.lit(1)).alias("n"))
    course_rows = Window.partitionBy("course")
    better = course_rows.orderBy(F.desc("best")).rowsBetween(Window.unboundedPreceding, -1)
    places = results.select(
        "course", "best", (F.coalesce(F.sum("n").over(better), F.lit(0)) + 1).alias("place"), F.sum("n").over(course_rows).alias("persons")
    )
    names = read_table(spark, root, "person").select(F.col("id").alias("person_id"), "name")
    ranked = best.join(places, ["course", "best"]).join(names, "person_id", "left")
    return ranked.select("course", "person_id", "name", "best", "place", "persons")


COURSE_PAIRS_SQL = r"""
WITH best AS (
  SELECT upper(regexp_replace(course, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS course, person_id, max(score) AS best
  FROM score WHERE person_id IS NOT NULL AND score IS NOT NULL GROUP BY 1, 2)
SELECT a.course AS course_a, b.course AS course_b, count(*) AS persons,
       CASE WHEN min(a.best) < max(a.best) AND min(b.best) < max(b.best) THEN corr(a.best, b.best) END AS correlation
FROM best a JOIN best b ON a.person_id = b.person_id AND a.course < b.course GROUP BY ALL"""


def course_pairs(spark: SparkSession, root: str) -> DataFrame:
    """For every two courses, how many persons have results in both, and how these go together.

    A person has one result per course by then, so each adds at most one row per pair of courses.
    """
    best = best_results(spark, root)
    a, b = (best.select("person_id", F.col("course").alias(f"course_{n}"), F.col("best").alias(n)) for n in "ab")
    differ = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    both = a.join(b, "person_id").where("course_a < course_b").groupBy("course_a", "course_b")
    return both.agg(F.count(F.lit(1)).alias("persons"), F.when(differ, F.corr("a", "b")).alias("correlation"))


LATEST_SCORES_SQL = r"""
WITH known AS (
  SELECT person_id, upper(regexp_replace(course, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS code, score, recorded_at
  FROM score WHERE person_id IS NOT NULL AND score IS NOT NULL)
SELECT person_id, code AS course, score, recorded_at FROM known
QUALIFY row_number() OVER (PARTITION BY person_id, code ORDER BY recorded_at DESC, score DESC) = 1"""


def load_latest_scores(delivery: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Bring a database table of everyone's latest result per course up to date with one delivery of score rows.

    Deliveries may come in any order and repeatedly: an older result never replaces a newer one.
    """
    course = F.upper(trim_control(F.col("course"))).alias("course")
    known = delivery.where("person_id is not null and score is not null")
    latest = known.groupBy("person_id", course).agg(F.max(F.struct("recorded_at", "score")).alias("last"))
    rows = latest.select("person_id", "course", "last.score", "last.recorded_at")
    types = "course VARCHAR(200)"  # a text type that databases can compare
    jdbc.keep_largest(rows, url, table, ["person_id", "course"], ["recorded_at", "score"], properties, types)


COLLECT_ROWS_SQL = "SELECT id, name FROM person WHERE id < 1000000100000"


def collect_rows(spark: SparkSession, root: str, below: int = 1000000100000) -> DataFrame:
    """Persons with ``id < below``, handed to the calling program (returned as a small frame).

    Ids are unique, so the condition bounds the result.
    """
    person = read_table(spark, root, "person").select("id", "name")
    rows = person.where(F.col("id") < F.lit(below)).collect()
    return spark.createDataFrame(rows, "id BIGINT, name STRING")


JOIN_INNER_SQL = "SELECT p.id, p.name, s.course, s.score FROM person p JOIN score s ON p.id = s.person_id"


def join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Each person paired with each of their score rows."""
    person = read_table(spark, root, "person").select("id", "name")
    scores = read_table(spark, root, "score").select("person_id", "course", "score")
    return inner_join(person, scores, "id", "person_id").select("id", "name", "course", "score")


JOIN_LEFT_SQL = """
SELECT p.id, p.name, s.course, s.score, s.person_id IS NOT NULL AS matched
FROM person p LEFT JOIN score s ON p.id = s.person_id"""


def join_left(spark: SparkSession, root: str) -> DataFrame:
    """Every person with their score rows; persons without any appear once, unmatched."""
    person = read_table(spark, root, "person").select("id", "name")
    scores = read_table(spark, root, "score").select("person_id", "course", "score")
    joined = left_join_flagged(person, scores, "id", "person_id", "matched")
    return joined.select("id", "name", "course", "score", "matched")


JOIN_RIGHT_SQL = """
SELECT s.person_id, p.name, s.course, s.score, p.id IS NOT NULL AS matched
FROM person p RIGHT JOIN score s ON p.id = s.person_id"""


def join_right(spark: SparkSession, root: str) -> DataFrame:
    """Every score row with its person's name; unknown persons give a null name, unmatched."""
    person = read_table(spark, root, "person").select("id", "name")
    scores = read_table(spark, root, "score").select("person_id", "course", "score")
    joined = right_join_flagged(person, scores, "id", "person_id", "matched")
    return joined.select("person_id", "name", "course", "score", "matched")


JOIN_FULL_SQL = """
SELECT coalesce(p.id, s.person_id) AS id, p.name, s.course, s.score,
       p.id IS NOT NULL AS in_person, s.recorded_at IS NOT NULL AS in_score
FROM person p FULL JOIN score s ON p.id = s.person_id"""


def join_full(spark: SparkSession, root: str) -> DataFrame:
    """Persons and score rows joined, keeping the unmatched rows of both sides."""
    person = read_table(spark, root, "person").select("id", "name")
    scores = read_table(spark, root, "score").select("person_id", "course", "score")
    joined = full_join_flagged(person, scores, "id", "person_id", "_key", "in_person", "in_score")
    return joined.select(F.col("_key").alias("id"), "name", "course", "score", "in_person", "in_score")


COGROUP_SQL = """
WITH n AS (SELECT id, list(name ORDER BY name NULLS FIRST) AS names FROM person GROUP BY id),
     s AS (SELECT person_id, list(score ORDER BY score NULLS FIRST) AS scores FROM score GROUP BY person_id)
SELECT coalesce(n.id, s.person_id) AS id, coalesce(n.names, []::VARCHAR[]) AS names,
       coalesce(s.scores, []::INTEGER[]) AS scores
FROM n FULL JOIN s ON n.id IS NOT DISTINCT FROM s.person_id"""


def cogroup(spark: SparkSession, root: str) -> DataFrame:
    """Per person id, all names and all scores side by side (no cross product)."""
    person = read_table(spark, root, "person").select("id", "name")
    scores = read_table(spark, root, "score").select("person_id", "score")
    return cogroup_tables(person, scores, "id", "name", "person_id", "score", "id", "names", "scores")


CUSTOM_COGROUP_SQL = """
WITH known AS (SELECT person_id, score, recorded_at FROM score WHERE score IS NOT NULL),
steps AS (
  SELECT *, score > lag(score) OVER w AS rises, row_number() OVER w AS place
  FROM known WINDOW w AS (PARTITION BY person_id ORDER BY recorded_at, score)),
runs AS (SELECT *, sum(CASE WHEN rises THEN 0 ELSE 1 END) OVER (PARTITION BY person_id ORDER BY place) AS run FROM steps),
longest AS (SELECT person_id, max(n) AS rise FROM (SELECT person_id, run, count(*) AS n FROM runs GROUP BY ALL) GROUP BY person_id),
counts AS (SELECT person_id, count(*) AS scores FROM score GROUP BY person_id)
SELECT coalesce(p.id, c.person_id) AS id, p.name, coalesce(c.scores, 0) AS scores, coalesce(l.rise, 0) AS rise
FROM person p FULL JOIN counts c ON p.id IS NOT DISTINCT FROM c.person_id
LEFT JOIN longest l ON c.scores > 0 AND l.person_id IS NOT DISTINCT FROM c.person_id"""


def longest_rise(key: int | None, people: pa.Table, scores: pa.Table) -> pa.Table:
    """One row: the person's name, number of scores, and the longest run of rising results."""
    known = scores.filter(pc.is_valid(scores["score"])) if scores["score"].null_count else scores
    rise = len(known)
    if rise > 1:
        order = pc.sort_indices(known, [("recorded_at", "ascending"), ("score", "ascending")]).to_numpy()
        results = known["score"].to_numpy()[order]
        breaks = np.flatnonzero(np.concatenate(([True], results[1:] <= results[:-1], [True])))
        rise = int(np.diff(breaks).max())
    names = people["name"].to_pylist() or [None]
    return pa.table({"id": [key], "name": [names[0]], "scores": [len(scores)], "rise": [rise]})


def custom_cogroup(
    spark: SparkSession,
    root: str,
    function: Callable[[int | None, pa.Table, pa.Table], pa.Table] = longest_rise,
    schema: str = "id BIGINT, name STRING, scores BIGINT, rise BIGINT",
) -> DataFrame:
    """What the caller's function makes of each person's rows in both tables."""
    people, results = read_table(spark, root, "person"), read_table(spark, root, "score")
    return apply_to_cogroups(people, results, "id", "person_id", function, schema)


BLOCKED_PERSON_SCORES_SQL = (
    JSON_PEOPLE_SQL
    + """, blocked AS (
  SELECT id FROM json_people JOIN objects USING (line_id)
  WHERE id IS NOT NULL AND json_type(j, '$.tags') = 'ARRAY' AND list_contains(CAST(j->'$.tags' AS VARCHAR[]), 'blocked'))
SELECT person_id, course, score, recorded_at FROM score
WHERE person_id IS NULL OR person_id NOT IN (SELECT id FROM blocked)"""
)


def blocked_person_scores(spark: SparkSession, root: str, tag: str = "blocked") -> DataFrame:
    """Score rows of all persons but those whom a JSON export marks with ``tag``."""
    people, _ = json_people(read_table(spark, root, "person_json"))
    blocked = people.where(F.array_contains("tags", tag)).select("id")
    scores = read_table(spark, root, "score").select("person_id", "course", "score", "recorded_at")
    return drop_long_list(scores, "person_id", blocked, "id")


ORPHAN_SCORES_SQL = """
SELECT person_id, course, score, recorded_at FROM score s
WHERE person_id IS NULL OR NOT EXISTS (SELECT 1 FROM person p WHERE p.id = s.person_id)"""


def orphan_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score rows whose person id is null or unknown."""
    scores = read_table(spark, root, "score").select("person_id", "course", "score", "recorded_at")
    person = read_table(spark, root, "person").select("id")
    return scores.join(person, scores["person_id"] == person["id"], "left_anti")


PERSON_SCORE_SUMMARY_SQL = """
SELECT p.id, p.name, coalesce(a.scores, 0) AS scores, a.avg_score, a.best
FROM person p LEFT JOIN (
  SELECT person_id, count(score) AS scores, avg(score) AS avg_score, max(score) AS best
  FROM score GROUP BY person_id) a ON a.person_id = p.id"""

# The same statement in Spark SQL, run over the two tables registered as views.
PERSON_SCORE_SUMMARY_SPARK_SQL = """
SELECT p.id, p.name, coalesce(a.scores, 0) AS scores, a.avg_score, a.best
FROM {person} p LEFT JOIN (
  SELECT person_id, count(score) AS scores, avg(score) AS avg_score, max(score) AS best
  FROM {score} WHERE person_id IS NOT NULL GROUP BY person_id) a ON a.person_id = p.id"""


def person_score_summary(
    spark: SparkSession, root: str, person_view: str = "person", score_view: str = "score"
) -> DataFrame:
    """Per person: number, mean and best of their non-null scores, via SQL over named views.

    Scores are aggregated per person before the join, so the hot person is one row by then.
    """
    read_table(spark, root, "person").createOrReplaceTempView(person_view)
    read_table(spark, root, "score").createOrReplaceTempView(score_view)
    return spark.sql(PERSON_SCORE_SUMMARY_SPARK_SQL.format(person=person_view, score=score_view))


ZIP_TABLES_SQL = """
SELECT l.id, r.id AS paired_id
FROM (SELECT id, row_number() OVER (ORDER BY id) AS i FROM person) l
JOIN (SELECT id, row_number() OVER (ORDER BY updated_at, id) AS i FROM person) r USING (i)"""


def zip_tables(spark: SparkSession, root: str) -> DataFrame:
    """The i-th person by id paired with the i-th person by update time; unequal lengths fail."""
    person = read_table(spark, root, "person")
    left = person.select("id")
    right = person.select(F.col("id").alias("paired_id"), "updated_at")
    return zip_by_position(
        left, [F.col("id")], ["id"], right, [F.col("updated_at"), F.col("paired_id")], ["paired_id"]
    )


PERSON_SCORE_JOIN_ONE_SQL = """
SELECT p.id, p.name, p.age, p.city, p.updated_at, s.person_id, s.course, s.score, s.recorded_at
FROM person p JOIN score s ON p.id = s.person_id AND p.id = 1000000004242"""

JOIN_ONE_SPARK_SQL = """
SELECT p.id, p.name, p.age, p.city, p.updated_at, s.person_id, s.course, s.score, s.recorded_at
FROM {person} p JOIN {score} s ON p.id = s.person_id AND p.id = :person_id"""


def join_one_person(
    spark: SparkSession,
    person: DataFrame,
    scores: DataFrame,
    person_id: int,
    person_view: str = "person",
    score_view: str = "score",
) -> DataFrame:
    """SQL join of a person table and a score table restricted to one id in the join condition.

    The constant condition is pushed into both scans (including a JDBC query), so only that
    person's rows leave the database.
    """
    person.createOrReplaceTempView(person_view)
    scores.createOrReplaceTempView(score_view)
    statement = JOIN_ONE_SPARK_SQL.format(person=person_view, score=score_view)
    return spark.sql(statement, args={"person_id": person_id})


PROJECT_TABLES = ["gateway_lines", "text_lines", "person_lines", "person_json", "person", "score", "blocklist"]

TABLE_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS cnt FROM {name}" for name in PROJECT_TABLES
)


def table_row_counts(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Row count of every table of the project (Parquet answers from file footers)."""
    counts = [
        read_table(spark, root, name).agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(name).alias("table_name"), "cnt")
        for name in (tables or PROJECT_TABLES)
    ]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out
