"""Shared beginnings and repairs of conversations against brute force. All turns are made up for the tests."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from keelson.llm import conversation_repair, jobs
from keelson.llm.conversation_repair import AT_END, costs_before, trace

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int, conv string"
FORKS = "of bigint, base bigint, turns int"


def table(spark, rows):
    return spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)


def conversations(n: int, seed: int) -> list[tuple]:
    """Few distinct texts, so that beginnings are shared."""
    draw = random.Random(seed)
    return [
        (c, t, draw.choice(["user", "assistant"]), draw.choice(["Yes.", "No?", "é"]))
        for c in range(n)
        for t in range(draw.choice([1, 2, 3, 5]))
    ]


def trie(rows: list[tuple], forks: list[tuple]) -> list[tuple]:
    own: dict = {}
    for c, t, role, text in rows:
        own.setdefault(c, []).append(((t is not None, t or 0), role or "", text or ""))
    turns = {c: [(r, x) for _, r, x in sorted(v, key=lambda v: v[0])] for c, v in own.items()}
    whole = dict(turns)
    for c, base, n in forks:
        whole[c] = turns.get(base, [])[:n] + turns.get(c, [])[n:]
    members: dict = {}
    for c, s in whole.items():
        for d in range(len(s) + 1):
            members.setdefault(tuple(s[:d]), []).append(c)
    out = []
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        leaves = sum(not any(len(x) == len(m) + 1 and x[: len(m)] == m for x in members) for m in below)
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        ends = ",".join(str(c) for c in sorted(convs) if len(whole[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(m) == len(node) + 1 for m in below)
        out.append((min(convs), len(node), parent, len(convs), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def found(df):
    return sorted(map(tuple, df.collect()), key=lambda r: r[:2])


def test_prefixes_of_forks(spark):
    rows = conversations(40, 1) + [(50, None, "user", None), (50, None, None, None), (50, 7, "user", "Yes.")]
    # A longer head than the base has, an unknown base, a conversation of another one's turns only.
    forks = [(c, c - c % 10, c % 4) for c in range(40)] + [(50, 999, 1), (60, 0, 2)]
    got = jobs.shared_prefixes(table(spark, rows), spark.createDataFrame(forks, FORKS))
    assert found(got) == trie(rows, forks)


def test_prefixes_without_forks(spark):
    rows = conversations(15, 2)
    none = spark.createDataFrame([], FORKS)
    assert found(jobs.shared_prefixes(table(spark, rows), none)) == trie(rows, [])
    assert jobs.shared_prefixes(table(spark, []), none).isEmpty()


def cheapest(kinds: str) -> tuple[int, str]:
    """The least cost and, of equal ones, the first letters, by trying changes in order of cost."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, letters, i, last = heapq.heappop(heap)
        if i == len(kinds) and last in ("", "a"):
            return cost, letters
        if (i, last) in done:
            continue
        done.add((i, last))
        wanted = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 3, letters + "I", i, wanted))
        if i < len(kinds):
            kind, extra = kinds[i].lower(), 3 * kinds[i].isupper()
            heapq.heappush(heap, (cost + 4, letters + "D", i + 1, last))
            if kind != "d":
                heapq.heappush(heap, (cost + 3 + extra, letters + "R", i + 1, wanted))
            if kind == wanted or (kind == "s" and not last):
                heapq.heappush(heap, (cost + extra, letters + "K", i + 1, kind))
    raise AssertionError


@pytest.mark.parametrize("seed", range(200))
def test_cheapest_changes(seed):
    draw = random.Random(seed)
    kinds = "".join(draw.choices("suaxdSUAX", [1, 4, 4, 1, 2, 1, 1, 1, 1], k=draw.randrange(1, 12)))
    letters, cost, _, _ = trace(kinds, AT_END, 0, True)
    assert (cost, letters) == cheapest(kinds)
    cut = draw.randrange(len(kinds) + 1)
    behind = costs_before(kinds[cut:], AT_END)
    guessed = costs_before(kinds[:cut], AT_END)
    assert costs_before(kinds[:cut], behind, (AT_END, guessed)) == costs_before(kinds, AT_END)


def test_stretches_agree_with_the_whole(spark):
    draw = random.Random(5)
    whole = {c: "".join(draw.choices("suaxdU", k=n)) for c, n in enumerate([1, 4, 5, 40, 41, 90])}
    whole[9] = "x" * 60  # costs that never settle, so every stretch waits for the next one
    whole[None] = "uau"
    turns = spark.createDataFrame([(c, i, k) for c, kinds in whole.items() for i, k in enumerate(kinds)], "conv bigint, place bigint, kind string")
    changes = conversation_repair.find_changes(turns, stretch=5).orderBy("stretch").collect()
    for c, kinds in whole.items():
        own = [r for r in changes if r["conv"] == c]
        letters, cost, _, _ = trace(kinds, AT_END, 0, True)
        assert ("".join(r["letters"] for r in own), sum(r["cost"] for r in own)) == (letters, cost)


def test_repairs(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 1, "user", "Why?"),
        (1, 4, "assistant", "It is so"),
        (2, None, None, None),
        (3, 0, "user", "One."),
        (3, 1, "user", "Two."),
        (4, None, "user", "Hm."),
        (4, 3, "assistant", " \t"),
    ]
    got = {r["conv_id"]: r for r in jobs.conversation_repairs(table(spark, rows)).collect()}
    faults = {c: tuple(r)[1:8] for c, r in got.items()}
    assert faults == {
        1: (2, 0, 1, 1, 1, 7, "KKDK"),
        2: (0, 1, 0, 0, 0, 4, "D"),
        3: (0, 0, 0, 0, 1, 3, "KR"),
        4: (0, 1, 0, 0, 0, 7, "KDI"),
    }
    texts = {1: "system:Be brief.\nuser:Why?\nassistant:It is so", 2: "", 3: "user:One.\nassistant:Two.", 4: "user:Hm.\nassistant:"}
    assert {c: r["repaired_sha256"] for c, r in got.items()} == {c: hashlib.sha256(t.encode()).hexdigest() for c, t in texts.items()}
    assert jobs.conversation_repairs(table(spark, [])).isEmpty()


def test_gaps_across_stretches(spark):
    n = conversation_repair.STRETCH + 3
    turns = spark.range(n).select(F.lit(1).alias("conv"), F.col("id").alias("place"), (F.col("id") * 2).alias("turn"), F.lit("u").alias("initial"), F.lit(None).cast("string").alias("fault"))
    row = conversation_repair.fault_counts(turns).first()
    assert (row["gaps"], row["illegal"]) == (n - 1, n - 1)
