"""Small worked examples of the basic operations, on rows built here."""

from __future__ import annotations

import types

import pytest
from pyspark.sql import functions as F

from keelson.operators import aggregates, ordering
from keelson.plans.corpus import count_words, words
from keelson.plans.people import json_people
from keelson.session import SharedFolderMissing, shared_folder


def test_count_by_key_and_by_value(spark) -> None:
    pairs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d"), (4, "e")], "k int, v string")
    assert dict(aggregates.count_by_key(pairs, "k").collect()) == {1: 1, 2: 1, 3: 1, 4: 2}
    assert sorted(tuple(r) for r in aggregates.count_by_value(pairs).collect()) == [
        (1, "a", 1), (2, "b", 1), (3, "c", 1), (4, "d", 1), (4, "e", 1)
    ]


def test_distinct_and_reduce(spark) -> None:
    values = spark.createDataFrame([(v,) for v in [1, 2, 3, 3, 4, 4]], "value int")
    assert sorted(r[0] for r in values.distinct().collect()) == [1, 2, 3, 4]
    five = spark.createDataFrame([(v,) for v in range(1, 6)], "value int")
    assert aggregates.sum_all(five, "value").first()[0] == 15


def test_take_and_first(spark) -> None:
    letters = spark.createDataFrame([("c", 2), ("a", 0), ("d", 3), ("b", 1)], "value string, pos bigint")
    taken = ordering.first_k_positions(letters, [F.col("pos")], 3).orderBy("pos")
    assert [r["value"] for r in taken.collect()] == ["a", "b", "c"]
    assert ordering.top_k(letters, [F.col("pos")], 1).first()["value"] == "a"


def test_word_pairs_counted(spark) -> None:
    lines = spark.createDataFrame([("hello world",), ("hello stone",), ("hello haha",), ("hello stone",)], "line string")
    assert words(lines).count() == 8
    assert dict(count_words(lines).collect()) == {"hello": 4, "stone": 2, "world": 1, "haha": 1}


def test_json_people_age_operations(spark) -> None:
    lines = ['{"name":"zhangsan","age":20}', '{"name":"lisi"}', '{"name":"wangwu","age":18}', '{"name":"wangwu","age":18}']
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    records, _ = json_people(df)
    groups = {r["age"]: r["gg"] for r in records.groupBy("age").agg(F.count(F.lit(1)).alias("gg")).collect()}
    assert groups == {None: 1, 18: 2, 20: 1}
    plus_ten = sorted((r[0], r[1]) for r in records.select("name", F.col("age") + 10).collect())
    assert plus_ten == [("lisi", None), ("wangwu", 28), ("wangwu", 28), ("zhangsan", 30)]
    assert [r["name"] for r in records.where(F.col("age") > 19).collect()] == ["zhangsan"]


def test_shared_folder_is_required_on_a_cluster() -> None:
    conf = types.SimpleNamespace(get=lambda key, default=None: default, set=lambda *a: None)
    context = types.SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    cluster_session = types.SimpleNamespace(conf=conf, sparkContext=context)
    with pytest.raises(SharedFolderMissing):
        shared_folder(cluster_session)
    named = types.SimpleNamespace(get=lambda key, default=None: "hdfs:///shared/ck/" if key == "spark.checkpoint.dir" else default)
    assert shared_folder(types.SimpleNamespace(conf=named, sparkContext=context)) == "hdfs:///shared/ck"
