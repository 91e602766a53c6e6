"""Joins, co-grouping, indexing and set operations against brute-force Python on random inputs."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelson.operators import joins, ordering

KEYS = st.one_of(st.none(), st.integers(0, 3))
VALUES = st.one_of(st.none(), st.integers(0, 5))
PAIRS = st.lists(st.tuples(KEYS, VALUES), max_size=12)
SETTINGS = settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frames(spark, left, right):
    return (
        spark.createDataFrame(left, "k int, a int").repartition(2),
        spark.createDataFrame(right, "rk int, b int").repartition(3),
    )


@SETTINGS
@given(PAIRS, PAIRS)
def test_full_join_matches_model(spark, left, right) -> None:
    l_df, r_df = _frames(spark, left, right)
    got = Counter(
        tuple(r) for r in joins.full_join_flagged(l_df, r_df, "k", "rk", "key", "in_l", "in_r").select("key", "a", "b", "in_l", "in_r").collect()
    )
    expected = Counter()
    right_keys = {k for k, _ in right}
    left_keys = {k for k, _ in left}
    for k, a in left:
        partners = [b for rk, b in right if rk == k]  # None == None: null keys meet
        for b in partners:
            expected[(k, a, b, True, True)] += 1
        if k not in right_keys:
            expected[(k, a, None, True, False)] += 1
    for k, b in right:
        if k not in left_keys:
            expected[(k, None, b, False, True)] += 1
    assert got == expected


@SETTINGS
@given(PAIRS, PAIRS)
def test_cogroup_matches_model(spark, left, right) -> None:
    l_df, r_df = _frames(spark, left, right)
    got = {r["key"]: (r["as"], r["bs"]) for r in joins.cogroup(l_df, r_df, "k", "a", "rk", "b", "key", "as", "bs").collect()}
    groups: dict = defaultdict(lambda: ([], []))
    for k, a in left:
        groups[k][0].append(a)
    for k, b in right:
        groups[k][1].append(b)

    def nulls_first(values):
        return sorted(values, key=lambda v: (v is not None, v if v is not None else 0))

    assert got == {k: (nulls_first(a), nulls_first(b)) for k, (a, b) in groups.items()}


@SETTINGS
@given(st.lists(st.integers(-1000, 1000), unique=True, max_size=40), st.integers(1, 5))
def test_gap_free_index_matches_sorted_positions(spark, values, parts) -> None:
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(parts)
    got = {r["v"]: r["idx"] for r in ordering.with_gap_free_index(df, [F.col("v")], ["v"], "idx").collect()}
    assert got == {v: i for i, v in enumerate(sorted(values))}


@SETTINGS
@given(st.lists(KEYS, max_size=15), st.lists(KEYS, max_size=15))
def test_union_and_intersect_match_model(spark, left, right) -> None:
    l_df = spark.createDataFrame([(k,) for k in left], "k int")
    r_df = spark.createDataFrame([(k,) for k in right], "k int")
    assert Counter(r[0] for r in l_df.unionByName(r_df).collect()) == Counter(left) + Counter(right)
    assert sorted((r[0] for r in l_df.intersect(r_df).collect()), key=repr) == sorted(set(left) & set(right), key=repr)
