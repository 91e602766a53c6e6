"""Operators on small rows built here, including nulls, repeats and empty input."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelson.operators import aggregates, joins, metrics, ordering, rows
from keelson.sources.tables import read_table


def _set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


NAMES = [(0, "aa"), (1, "a"), (2, "b"), (3, "c")]
NAMES_REPEATED = [(0, "aa"), (1, "a"), (1, "b"), (2, "dd"), (3, "c")]
SCORES = [(1, 100), (2, 200), (3, 300), (4, 400)]


@pytest.fixture
def names(spark):
    return spark.createDataFrame(NAMES, "k int, name string")


@pytest.fixture
def scores(spark):
    return spark.createDataFrame(SCORES, "sk int, score int")


def test_inner_join_repeated_keys_multiply(spark, scores) -> None:
    left = spark.createDataFrame(NAMES_REPEATED, "k int, name string")
    got = _set(joins.inner_join(left, scores, "k", "sk").select("k", "name", "score"))
    assert got == sorted([(1, "a", 100), (1, "b", 100), (2, "dd", 200), (3, "c", 300)], key=repr)


def test_left_right_full_joins(names, scores) -> None:
    left = _set(joins.left_join_flagged(names, scores, "k", "sk").select("k", "name", "score", "matched"))
    assert left == sorted([(0, "aa", None, False), (1, "a", 100, True), (2, "b", 200, True), (3, "c", 300, True)], key=repr)
    right = _set(joins.right_join_flagged(names, scores, "k", "sk").select("sk", "name", "score", "matched"))
    assert right == sorted([(1, "a", 100, True), (2, "b", 200, True), (3, "c", 300, True), (4, None, 400, False)], key=repr)
    full = _set(joins.full_join_flagged(names, scores, "k", "sk", "key", "l", "r").select("key", "name", "score", "l", "r"))
    assert full == sorted(
        [(0, "aa", None, True, False), (1, "a", 100, True, True), (2, "b", 200, True, True), (3, "c", 300, True, True), (4, None, 400, False, True)],
        key=repr,
    )


def test_null_keys_match_each_other(spark) -> None:
    left = spark.createDataFrame([(None, "x"), (1, None)], "k int, name string")
    right = spark.createDataFrame([(None, 5), (2, 6)], "sk int, score int")
    assert _set(joins.inner_join(left, right, "k", "sk").select("name", "score")) == [("x", 5)]
    flagged = _set(joins.left_join_flagged(left, right, "k", "sk").select("k", "name", "score", "matched"))
    # a matched partner and a missing one differ by the flag even though both show null values
    assert flagged == sorted([(None, "x", 5, True), (1, None, None, False)], key=repr)


def test_cogroup_keeps_repeats_and_nulls(spark) -> None:
    students = spark.createDataFrame([("1", "zhangsan"), ("2", "lisi"), ("2", "wangwu"), ("3", "maliu")], "k string, name string")
    marks = spark.createDataFrame(
        [("1", "100"), ("2", "90"), ("3", "80"), ("1", "100"), ("2", "60"), ("3", "50"), ("4", None), ("4", "1"), ("4", "1")],
        "k string, mark string",
    )
    got = {r["k"]: (r["names"], r["marks"]) for r in joins.cogroup(students, marks, "k", "name", "k", "mark", "k", "names", "marks").collect()}
    assert got == {
        "1": (["zhangsan"], ["100", "100"]),
        "2": (["lisi", "wangwu"], ["60", "90"]),
        "3": (["maliu"], ["50", "80"]),
        "4": ([], [None, "1", "1"]),
    }


def test_gather_sorted(spark) -> None:
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4), ("d", 5), ("d", 6), ("a", None), ("a", 1), (None, 7)], "k string, v int")
    got = {r["k"]: r["vs"] for r in aggregates.gather_sorted(df, "k", "v", "vs").collect()}
    assert got == {"a": [None, 1, 1, 2], "b": [3], "c": [4], "d": [5, 6], None: [7]}


def test_drop_listed(spark) -> None:
    words = spark.createDataFrame([("world",), ("stone",), ("haha",), ("hello",), ("aaab",), (None,), ("hello ",)], "value string")
    listing = spark.createDataFrame([("helloxasxt",), ("hello",), (None,), ("hello",)], "entry string")
    got = sorted((r[0] for r in joins.drop_listed(words, "value", listing, "entry").collect()), key=repr)
    assert got == sorted(["world", "stone", "haha", "aaab", None, "hello "], key=repr)


def test_sums_are_wide_and_null_on_empty(spark) -> None:
    big = spark.createDataFrame([(2147483647,), (1,)], "v int")
    assert aggregates.sum_all(big, "v").first()[0] == 2147483648
    empty = spark.createDataFrame([], "v int")
    assert aggregates.sum_all(empty, "v").first()[0] is None
    assert ordering.top_k(empty, [F.col("v")], 1).count() == 0


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.one_of(st.none(), st.integers(-50, 50))), max_size=60))
def test_reduce_by_key_matches_brute_force(spark, pairs) -> None:
    df = spark.createDataFrame(pairs, "k bigint, v bigint").repartition(3)
    got = {r["k"]: r["total"] for r in aggregates.reduce_by_key(df, "k", "v", np.add, "total").collect()}
    expected: dict = defaultdict(lambda: None)
    for k, v in pairs:
        expected.setdefault(k, None)
        if v is not None:
            expected[k] = (expected[k] or 0) + v
    assert got == dict(expected)


def test_gap_free_index_ignores_input_split(spark) -> None:
    base = spark.range(0, 500).select(((F.col("id") * 7919) % 500).alias("key"), F.col("id").alias("payload"))
    for parts in (1, 7):
        indexed = ordering.with_gap_free_index(base.repartition(parts), [F.col("key")], ["key"], "idx")
        assert sorted((r["key"], r["idx"]) for r in indexed.collect()) == [(i, i) for i in range(500)]


def test_index_of_named_rows(spark) -> None:
    df = spark.createDataFrame([("zhangsan", 0), ("lisi", 1), ("wangwu", 2)], "value string, pos bigint")
    got = sorted(tuple(r) for r in ordering.with_gap_free_index(df, [F.col("pos")], ["value"], "idx").collect())
    assert got == [("lisi", 1), ("wangwu", 2), ("zhangsan", 0)]


def test_zip_pairs_and_fails_on_unequal_lengths(spark) -> None:
    names = spark.createDataFrame([("zhangsan", 0), ("lisi", 1), ("wangwu", 2)], "name string, pos bigint")
    scores = spark.createDataFrame([(100, 0), (200, 1), (300, 2)], "score int, pos bigint")
    zipped = ordering.zip_by_position(names, [F.col("pos")], ["name"], scores, [F.col("pos")], ["score"])
    assert sorted(tuple(r) for r in zipped.collect()) == [("lisi", 200), ("wangwu", 300), ("zhangsan", 100)]
    longer = spark.createDataFrame([(100, 0), (200, 1), (300, 2), (400, 3)], "score int, pos bigint")
    with pytest.raises(Exception, match="different lengths"):
        ordering.zip_by_position(names, [F.col("pos")], ["name"], longer, [F.col("pos")], ["score"]).count()


def test_ranked_order_ties_do_not_depend_on_partitions(spark) -> None:
    words = [("hello", 4), ("stone", 2), ("world", 1), ("haha", 1), ("aa", 1), ("ab", 1)]  # tied counts
    for parts in (1, 7):
        df = spark.createDataFrame(words, "word string, cnt bigint").repartition(parts)
        ranked = ordering.sort_into_ranges(df, [F.col("cnt").desc(), F.col("word")], 3, "pos")
        assert [r["word"] for r in ranked.orderBy("pos").collect()] == ["hello", "stone", "aa", "ab", "haha", "world"]


def test_sort_into_ranges_layout(spark) -> None:
    df = spark.range(0, 300, 1, 5).select(((F.col("id") * 37) % 300).alias("v"))
    ranged = ordering.sort_into_ranges(df, [F.col("v").desc()], 3, "pos")
    parts = ranged.rdd.glom().map(lambda rows: [(r["pos"], r["v"]) for r in rows]).collect()
    assert len(parts) == 3
    flat = [x for p in parts for x in p]
    assert [p for p, _ in flat] == list(range(300))
    assert [v for _, v in flat] == list(range(299, -1, -1))


def test_union_with_itself_keeps_every_row_twice(spark) -> None:
    df = spark.createDataFrame([(1,), (2,), (2,)], "v int")
    assert sorted(r[0] for r in df.unionByName(df).collect()) == [1, 1, 2, 2, 2, 2]


def test_map_partitions_sets_up_once_per_partition(spark) -> None:
    calls = tempfile.mkdtemp(prefix="keelson-setup-")

    def setup() -> str:
        open(os.path.join(calls, uuid.uuid4().hex), "w").close()
        return "~"

    def transform(marker: str, batch: pa.RecordBatch) -> pa.RecordBatch:
        import pyarrow.compute as pc

        return pa.RecordBatch.from_arrays([pc.binary_join_element_wise(batch.column(0), marker, "")], names=["v"])

    df = spark.range(0, 25_003, 1, 4).where(F.col("id") < 25_000).select(F.col("id").cast("string").alias("s"))
    df = df.repartition(5, F.when(F.col("s") == "0", 0).otherwise(1))  # partitions 2..4 stay empty
    out = rows.map_partitions(df, setup, transform, "v string")
    assert out.count() == 25_000
    assert len(os.listdir(calls)) == out.rdd.getNumPartitions() == 5


def test_observed_metrics_add_the_seed_once(spark) -> None:
    df = spark.range(5, 9, 1, 4).select(F.col("id").alias("v"))
    total = {"total": F.lit(20) + F.coalesce(F.sum("v"), F.lit(0))}
    assert metrics.write_observed(df, total, tempfile.mkdtemp() + "/out")["total"] == 46
    empty = df.where("v < 0")
    assert metrics.write_observed(empty, total, tempfile.mkdtemp() + "/out")["total"] == 20


def test_gap_free_index_keeps_the_table_spread(spark, capsys) -> None:
    df = spark.range(0, 20_000, 1, 4).select((F.col("id") * 7 % 20_000).alias("v"))
    indexed = ordering.with_gap_free_index(df, [F.col("v")], ["v"], "idx", num_partitions=4)
    per_partition = indexed.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_partition) == 4 and max(r["count"] for r in per_partition) < 10_000
    assert sorted(r["idx"] for r in indexed.collect()) == list(range(20_000))
    indexed.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    # the only single-partition step is the running sum over one row per partition
    assert final_plan.count("SinglePartition") == 1 and "BroadcastHashJoin" in final_plan


def test_small_listing_is_broadcast_without_a_hint(spark, sf001, capsys) -> None:
    lines = read_table(spark, sf001, "text_lines")
    joins.drop_listed(lines, "line", read_table(spark, sf001, "blocklist"), "entry").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_reduce_all_takes_any_function(spark) -> None:
    df = spark.range(1, 1001).select(F.when(F.col("id") % 7 > 0, F.col("id")).alias("v")).repartition(5)
    assert aggregates.reduce_all(df, "v", np.minimum).first()[0] == 1
    assert aggregates.reduce_all(df, "v", np.vectorize(lambda a, b: max(a, b))).first()[0] == 1000
    assert aggregates.reduce_all(df.where("v < 0"), "v", np.add).collect() == [(None,)]
