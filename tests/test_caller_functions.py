"""Functions that the caller passes in, and operators for lists, routes and results of any size. Rows are made up."""

from __future__ import annotations

import random
import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelson.operators import aggregates, joins, ordering, rows
from keelson.plans.scores import longest_rise


@pytest.mark.parametrize("reducer", [min, lambda a, b: a if a < b else b, np.minimum])
def test_reducers_of_two_values(spark, reducer) -> None:
    df = spark.range(5000).select((F.col("id") % 3).alias("k"), (F.col("id") + 7).alias("v"))
    assert aggregates.reduce_all(df, "v", reducer).first()[0] == 7
    assert sorted(map(tuple, aggregates.reduce_by_key(df, "k", "v", reducer).collect())) == [(0, 7), (1, 8), (2, 9)]


def test_a_hot_key_is_shuffled_once_per_task(spark) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        df = spark.range(0, 20_000, 1, 4).select(F.lit(1).alias("k"), F.col("id").alias("v"))
        reduced = aggregates.reduce_by_key(df, "k", "v", np.add)
        node = reduced._jdf.queryExecution().executedPlan()
        reduced.collect()
        while node.nodeName() != "Exchange":  # down through the finished plan
            inner = {"AdaptiveSparkPlan": "finalPhysicalPlan", "ShuffleQueryStage": "plan"}.get(node.nodeName())
            node = getattr(node, inner)() if inner else node.children().apply(0)
        assert reduced.first()["value"] == sum(range(20_000))
        assert node.metrics().apply("shuffleRecordsWritten").value() == 4
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_cogroups_hold_null_and_one_sided_keys(spark) -> None:
    left = spark.createDataFrame([(1, "a"), (None, "n"), (None, "m"), (2, "b")], "k bigint, name string")
    right = spark.createDataFrame([(1, 10), (1, 10), (3, 5), (None, 7)], "id bigint, v int")

    def sizes(key, names: pa.Table, values: pa.Table) -> pa.Table:
        return pa.table({"n": [len(names)], "v": [len(values)], "k": [key]})

    got = joins.apply_to_cogroups(left, right, "k", "id", sizes, "k bigint, n int, v int")
    assert {tuple(r) for r in got.collect()} == {(1, 1, 2), (2, 1, 0), (3, 0, 1), (None, 2, 1)}


@pytest.mark.parametrize("size", ["1", "3", "10000"])
def test_cogroups_whose_rows_spread_over_batches(spark, size) -> None:
    # Made-up rows: repeated ones, null keys and values, keys of one side only, and one key with a fifth of the rows.
    draw = random.Random(5)
    sides = [[(draw.choice([None, "", "hot", "hot", *letters]), draw.choice([None, 1, 2])) for _ in range(60)] for letters in ("abcde", "cdefg")]
    left, right = spark.createDataFrame(sides[0], "k string, v int"), spark.createDataFrame(sides[1], "k string, v int")

    def rows_of(key, ours: pa.Table, theirs: pa.Table) -> pa.Table:
        assert {*ours["k"].to_pylist(), *theirs["k"].to_pylist()} == {key}
        sums = [sum(v or 0 for v in rows["v"].to_pylist()) for rows in (ours, theirs)]
        return pa.table({"key": [key], "n": [len(ours)], "m": [len(theirs)], "a": [sums[0]], "b": [sums[1]]})[: key != "a"]

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    try:
        got = joins.apply_to_cogroups(left, right, "k", "k", rows_of, "key string, n int, m int, a int, b long", rows_at_once=2).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    groups = {k: [[v or 0 for x, v in rows if x == k] for rows in sides] for k in {k for rows in sides for k, _ in rows} - {"a"}}
    assert sorted(map(str, map(tuple, got))) == sorted(str((k, len(a), len(b), sum(a), sum(b))) for k, (a, b) in groups.items())
    assert joins.apply_to_cogroups(left.limit(0), right.limit(0), "k", "k", rows_of, "key string").collect() == []


def test_cogroups_return_the_rows_of_many_keys_together(spark) -> None:
    df = spark.range(0, 5000, 1, 1)
    got = joins.apply_to_cogroups(df, df, "id", "id", lambda key, a, b: pa.table({"id": [key], "n": [len(a) + len(b)]}), "id long, n long")
    node = got._jdf.queryExecution().executedPlan()
    assert sorted(map(tuple, got.collect())) == [(i, 2) for i in range(5000)]
    while "InArrow" not in node.nodeName():  # down through the finished plan
        node = node.finalPhysicalPlan() if node.nodeName() == "AdaptiveSparkPlan" else node.children().apply(0)
    assert node.metrics().apply("pythonDataReceived").value() < 100 * 5000  # an Arrow batch for each key takes more


@pytest.mark.parametrize(
    ("results", "rise"), [([], 0), ([None], 0), ([None, 4], 1), ([3, 3, None, 4, 5, 1], 3), ([5, 4, 3], 1), ([1, 2, 3], 3)]
)
def test_longest_rise(results, rise) -> None:
    n = len(results)
    scores = pa.table({"score": pa.array(results[::-1], pa.int32()), "recorded_at": pa.array(range(n, 0, -1), pa.timestamp("us"))})
    got = longest_rise(None, pa.table({"name": pa.array([], pa.string())}), scores)
    assert got.to_pylist() == [{"id": None, "name": None, "scores": n, "rise": rise}]


def test_flat_map_gives_none_one_or_many_rows(spark) -> None:
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, None), (4, "c"), (4, "c")], "id int, text string")
    got = rows.flat_map(df, F.col("text"), lambda t: [(w, len(w)) for w in (t or "").split()], "word string, n int")
    assert sorted(map(tuple, got.collect())) == [(1, "a b", "a", 1), (1, "a b", "b", 1), (4, "c", "c", 1), (4, "c", "c", 1)]


def test_flat_map_returns_the_rows_of_many_values_together(spark) -> None:
    got = rows.flat_map(spark.range(0, 10_000, 1, 1), F.col("id"), lambda i: [(i,)] * (i % 3), "copy long")
    node = got._jdf.queryExecution().executedPlan()
    assert sorted(r["copy"] for r in got.collect()) == [i for i in range(10_000) for _ in range(i % 3)]
    while not node.nodeName().startswith("ArrowEvalPython"):
        node = node.children().apply(0)
    assert node.metrics().apply("pythonDataReceived").value() < 100 * 10_000  # an Arrow array for each value takes more


def test_flat_map_keeps_types_and_odd_rows(spark) -> None:
    # Made-up rows: nulls, repeated ids, a text without rows, and a time that is a local one in Python.
    df = spark.sql("""SELECT * FROM VALUES (1, 'a', TIMESTAMP '2024-03-01 10:00:00'), (1, NULL, NULL), (NULL, '', NULL), (NULL, '', NULL)
        AS t(id, text, at)""")

    def function(value) -> list[tuple | None]:
        return [(np.int64(len(value.text)), 5, value.at), None] if value.text is not None else []

    got = rows.flat_map(df, F.struct("text", "at"), function, "n int, word string, at2 timestamp", values_at_once=3).drop("at")
    want = [(1, "a", 1, "5", df.first()["at"]), (1, "a", None, None, None)] + [(None, "", 0, "5", None), (None, "", None, None, None)] * 2
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert rows.flat_map(df.where("id > 1"), F.col("text"), lambda t: [(t,)], "word string").collect() == []


@pytest.mark.parametrize("most_bits", [1, 1 << 30])
def test_long_list_keeps_what_is_not_listed(spark, most_bits) -> None:
    df = spark.range(30_000).select(F.when(F.col("id") % 100 > 0, F.col("id") % 9000).alias("k"), "id")
    listing = spark.range(0, 8000, 2).select(F.col("id").alias("entry")).unionAll(spark.sql("select null union all select 4L"))
    got = joins.drop_long_list(df, "k", listing, "entry", most_bits)
    want = joins.drop_listed(df, "k", listing, "entry")
    assert got.columns == df.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_long_list_moves_candidates_only(spark) -> None:
    df, listing = spark.range(1_000_000), spark.range(500_000, 2_000_000).select(F.col("id").alias("entry"))
    seen = joins.drop_long_list(df, "id", listing, "entry")
    assert seen.count() == 500_000
    stay = seen._jdf.queryExecution().optimizedPlan().children().apply(0).toString()
    assert "LeftAnti" not in stay  # the branch for surely unlisted rows has no join with the list


def test_rows_come_in_order_piece_by_piece(spark) -> None:
    df = spark.range(10_000).select((F.xxhash64("id") % 1000).alias("h"), "id")
    got = [tuple(r) for r in ordering.rows_in_order(df, [F.col("h"), F.col("id")], rows_at_once=1500)]
    assert got == sorted(got) and len(got) == 10_000
    assert list(ordering.rows_in_order(df.where("id < 0"), [F.col("id")])) == []
