"""Estimating jobs checked against exact answers computed here by brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import duckdb
import pytest

from keelson.plans import corpus, gateway
from oracle import duckdb_rows


def _java_words(line: str) -> list[str]:
    if line == "":
        return [""]
    pieces = line.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_approx_top_words_bounds(spark, request, folder) -> None:
    root = request.getfixturevalue(folder)
    lines = duckdb.sql(f"SELECT line FROM '{root}/text_lines.parquet'").fetchall()
    exact = Counter(w for (line,) in lines for w in _java_words(line))
    total = sum(exact.values())
    got = {r["word"]: r["est_cnt"] for r in corpus.approx_top_words(spark, root).collect()}
    for word, cnt in exact.items():
        if cnt >= 0.01 * total:
            assert word in got, word
        if cnt < 0.005 * total:
            assert word not in got, word
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.001 * total


def _requests(root: str) -> list[tuple]:
    sql = gateway.REQUESTS_SQL + "SELECT CAST(ts_utc AS DATE) AS day, user_id, split_part(url, '?', 1) AS path, latency_ms FROM requests"
    return duckdb_rows(root, sql)[1]


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_daily_users_within_five_percent(spark, request, folder) -> None:
    root = request.getfixturevalue(folder)
    users: dict = defaultdict(set)
    counts: Counter = Counter()
    for day, user, _, _ in _requests(root):
        if user is not None:
            users[day].add(user)
            counts[day] += 1
    got = {r["day"]: (r["requests"], r["users"]) for r in gateway.gateway_daily_users_approx(spark, root).collect()}
    assert set(got) == set(users)
    for day, (requests, estimate) in got.items():
        assert requests == counts[day]
        assert abs(estimate - len(users[day])) <= 0.05 * len(users[day])


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_latency_quantiles_within_rank_tolerance(spark, request, folder) -> None:
    root = request.getfixturevalue(folder)
    per_path: dict = defaultdict(list)
    for _, _, path, latency in _requests(root):
        per_path[path].append(latency)
    got = {r["path"]: r for r in gateway.gateway_latency_quantiles_approx(spark, root).collect()}
    assert set(got) == set(per_path)
    for path, values in per_path.items():
        values.sort()
        n = len(values)
        row = got[path]
        assert row["requests"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= slack, (path, name)
