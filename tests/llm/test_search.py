"""Search and vector links against brute force."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from keelson.llm import search, vectors


@pytest.mark.parametrize("shard_rows,frequent,block", [(1000, 1000, 256), (40, 8, 8), (40, 1, 16), (7, 30, 4)])
def test_best_matches_equal_brute_force(spark, shard_rows, frequent, block) -> None:
    rng = np.random.default_rng(1)
    texts = {i: " ".join(f"w{min(int(x), 60)}" for x in rng.pareto(0.6, rng.integers(1, 40))) for i in range(150)}
    texts |= {150 + i: texts[7] for i in range(20)}  # more copies than are asked for
    terms = {i: Counter(t.split()) for i, t in texts.items()}
    mean = sum(sum(c.values()) for c in terms.values()) / len(terms)
    df = Counter(t for c in terms.values() for t in c)
    queries = {1: "w0 w5 w60", 2: texts[7], 3: "unknown", 4: None, 5: "w3 w3", 6: ""} | {10 + i: texts[i] for i in range(40)}
    docs = spark.createDataFrame([*texts.items(), (500, None), (501, ""), (None, "w0")], "doc_id long, text string")
    asked = spark.createDataFrame([*queries.items()], "query_id long, text string")
    found = search.top_k(docs, asked, k=5, shard_rows=shard_rows, frequent=frequent, block=block, batch=8).collect()
    for q, text in queries.items():
        scores = {}
        for i, c in terms.items():
            length = sum(c.values())
            parts = [n * math.log1p((170 - df[t] + 0.5) / (df[t] + 0.5)) * c[t] * 2.2 / (c[t] + 1.2 * (0.25 + 0.75 * length / mean)) for t, n in Counter((text or "").split()).items() if t in c]
            if parts:
                scores[i] = round(sum(parts), 9)
        best = sorted(scores, key=lambda i: (-scores[i], i))[:5]
        rows = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["doc_id"] for r in rows] == best
        assert [r["score"] for r in rows] == pytest.approx([scores[i] for i in best])


def test_each_text_is_split_into_terms_once(spark) -> None:
    docs = spark.createDataFrame([(1, "a b"), (2, "")], "doc_id long, text string")
    terms = search._terms(docs, "doc_id", "text")
    assert [r["id"] for r in terms.collect()] == [1]
    assert terms._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_few_documents_are_left_to_merge_however_many_shards(spark) -> None:
    rng = np.random.default_rng(4)
    texts = [(i, " ".join(f"w{x}" for x in rng.integers(0, 50, 12))) for i in range(3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    asked = docs.where("doc_id < 20").withColumnRenamed("doc_id", "query_id")
    found = search.candidates(docs, asked, k=2, shard_rows=20, frequent=20, block=8, first_rows=20)
    assert 20 * 2 <= found.count() <= 20 * 2 * 40  # 150 shards would hand on two each


def test_search_of_and_in_an_empty_table(spark) -> None:
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = some.withColumnRenamed("doc_id", "query_id")
    assert search.top_k(none, asked).count() == 0
    assert search.top_k(some, none.withColumnRenamed("doc_id", "query_id")).count() == 0
    assert [tuple(r)[:3] for r in search.top_k(some, asked).collect()] == [(1, 1, 1)]


@pytest.mark.parametrize("block_rows", [20, 1024])
def test_vector_links_equal_brute_force(spark, block_rows) -> None:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    points = [(centres[k % 12] + rng.normal(size=16) * 0.12).tolist() for k in range(200)]
    rows = [(k, p, k % 2) for k, p in enumerate(points)] + [(200 + k, points[k], k % 2) for k in range(30)]
    odd = [(300, None, 0), (301, [], 0), (302, [0.0] * 16, 0), (303, [float("nan")] * 16, 0), (304, [None, *points[0][1:]], 0), (305, points[0], None), (306, [1.0, 2.0], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = np.array([p for _, p, _ in rows]) / np.linalg.norm([p for _, p, _ in rows], axis=1, keepdims=True)
    labels = np.array([y for *_, y in rows])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    ids = np.array([k for k, *_ in rows])
    root = ids.copy()
    for _ in range(len(ids)):
        root = np.minimum(root, np.where(near, root, 10**6).min(axis=1))
    wanted = {int(i): (int(n), int(r)) for i, n, r in zip(ids, near.sum(axis=1), root, strict=True)} | {i: (0, i) for i, *_ in odd}
    found = vectors.vector_links(df, words=4, block_rows=block_rows).collect()
    assert {r["id"]: (r["n_links"], r["component_id"]) for r in found} == wanted
    assert near.sum() > 200 and vectors.vector_links(df.limit(0)).count() == 0
