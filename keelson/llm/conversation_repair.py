"""Finding and repairing broken conversations with the fewest changes.

A sound conversation may start with a system turn; after it user and assistant turns alternate, and
an assistant turn is the last. Turns without text and repeated turns must go. Every change has a
cost, and the cheapest series of changes is a shortest path through the turns: a Viterbi search with
four states, run from the end to the start.

Conversations are cut into stretches of turns that are searched at once. A stretch does not know the
costs behind it, so it starts from a guess. Then each stretch gets the true costs of its successor
and is searched again, but only until the costs differ from the earlier ones by a constant, as from
there on all decisions stay the same. This repeats until nothing changes, which takes one
or two passes nearly always, and never more than there are stretches. With the costs known, the
changes are traced from start to end.

Changes are deleting a turn (D), inserting an empty one (I), keeping it (K), or giving it another
role (R). Among equally cheap series the alphabetically first is taken.

Defined results for odd input: a null role or text is empty. Turns without a number come first;
turns of equal number are ordered by role, then text. Turns are repeated if 128-bit hashes
of role and text agree. Turns without a conversation form one. An empty table gives no rows.
"""

from __future__ import annotations

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.rows import column, text_or_empty
from keelson.llm.turns import STRETCH, in_order
from keelson.session import ensure_checkpoint_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
DELETE, INSERT, RENAME, TRUNCATED = 4, 3, 3, 3

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
WANTED = ("u", "u", "a", "u")
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
AT_END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, ...]


def _level(costs: Costs) -> Costs:
    """Costs less the one of the last state: equal for costs that differ only by a constant."""
    return tuple(c - costs[-1] for c in costs)


def _kept_as(state: int, kind: str) -> int | None:
    """The state after a turn that stays as it is, if it may."""
    role = kind.lower()
    return AFTER[role] if role == WANTED[state] or (role == "s" and state == START) else None


@cache
def _before(kind: str, costs: Costs) -> Costs:
    """Costs of each state before a turn, from those behind it. Few levelled costs exist, so most are looked up."""
    extra = TRUNCATED if kind.isupper() else 0
    best = []
    for state in range(4):
        options = [DELETE + costs[state]]
        if kind != "d":
            options.append(RENAME + extra + costs[AFTER[WANTED[state]]])
            if (kept := _kept_as(state, kind)) is not None:
                options.append(extra + costs[kept])
        best.append(min(options))
    user, assistant = min(best[USER], INSERT + best[ASSISTANT]), min(best[ASSISTANT], INSERT + best[USER])
    return min(best[START], INSERT + user), min(best[SYSTEM], INSERT + user), user, assistant


@cache
def _change(kind: str, costs: Costs, state: int) -> tuple[tuple[str, ...], str, str | None, int, int]:
    """At one turn: roles inserted before it, its letter, its new role if any, the state after it, and the cost."""
    here, inserted, spent = _before(kind, costs), [], 0
    extra = TRUNCATED if kind.isupper() else 0
    while True:
        role = WANTED[state]
        if DELETE + costs[state] == here[state]:
            return tuple(inserted), "D", None, state, spent + DELETE
        if INSERT + here[AFTER[role]] == here[state]:
            inserted.append(ROLES[role])
            state, spent = AFTER[role], spent + INSERT
            continue
        kept = _kept_as(state, kind)
        if kept is not None and extra + costs[kept] == here[state]:
            return tuple(inserted), "K", None, kept, spent + extra
        return tuple(inserted), "R", ROLES[role], AFTER[role], spent + RENAME + extra


def costs_before(kinds: str, behind: Costs, earlier: tuple[Costs, Costs] | None = None) -> Costs:
    """Levelled costs before a stretch. ``earlier`` holds those behind and before it in the last pass."""
    old = earlier[0] if earlier else None
    for kind in reversed(kinds):
        if behind == old:
            return earlier[1]
        behind = _level(_before(kind, behind))
        old = old and _level(_before(kind, old))
    return behind


def trace(kinds: str, behind: Costs, state: int, last: bool) -> tuple[str, int, int, list[dict]]:
    """The changes in a stretch entered in ``state``: letters, cost, the state after it, and each turn's part."""
    known = [behind]
    for kind in reversed(kinds[1:]):
        known.append(_level(_before(kind, known[-1])))
    letters, cost, steps = [], 0, []
    for kind, costs in zip(kinds, reversed(known), strict=True):
        inserted, letter, role, state, spent = _change(kind, costs, state)
        letters.append("I" * len(inserted) + letter)
        cost += spent
        steps.append({"inserted": inserted, "change": letter, "role": role})
    missing = []
    while last and state in (SYSTEM, USER):
        missing.append(ROLES[WANTED[state]])
        state = AFTER[WANTED[state]]
    if missing:
        steps.append({"inserted": missing, "change": None, "role": None})
    return "".join(letters) + "I" * len(missing), cost + INSERT * len(missing), state, steps


def examined(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every turn in order with its first ``fault`` (blank, duplicate, truncated or null) and ``kind``, a letter for the search."""
    role, text = text_or_empty(role_col), text_or_empty(text_col)
    given = turns.select(column(conv_col).alias("conv"), column(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    hashed = given.withColumns({"h1": F.xxhash64("role", "text"), "h2": F.xxhash64(F.lit(1), "role", "text")})
    keep = ["turn", "role", "text", "h1", "h2"]
    placed = in_order(hashed, [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], keep)
    same = ["conv", "h1", "h2"]
    repeated = placed.groupBy(*same).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = repeated.select(F.col("conv").alias("c"), F.col("h1").alias("x1"), F.col("h2").alias("x2"), "first")
    met = F.col("conv").eqNullSafe(F.col("c")) & (F.col("h1") == F.col("x1")) & (F.col("h2") == F.col("x2"))
    end = F.right(F.btrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("place") > F.col("first"), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    marked = placed.join(firsts, met, "left").select("conv", "place", "turn", "role", "text", initial.alias("initial"), fault.alias("fault"))
    return marked.withColumn("kind", kind)


def _costs_udf(kinds: Column, behind: Column, old_behind: Column, old_before: Column) -> Column:
    @F.arrow_udf("array<int>")
    def searched(texts: pa.Array, new: pa.Array, old: pa.Array, before: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), new.to_pylist(), old.to_pylist(), before.to_pylist(), strict=True)
        return pa.array([costs_before(k, tuple(n), (tuple(o), tuple(b)) if b else None) for k, n, o, b in rows], pa.list_(pa.int32()))

    return searched(kinds, behind, old_behind, old_before)


def _with_costs(stretches: DataFrame) -> DataFrame:
    """``behind``: the levelled costs behind each stretch, right for all of them."""
    guess = F.array(*map(F.lit, AT_END))
    none = F.lit(None).cast("array<int>")
    now = stretches.select("*", guess.alias("behind"), _costs_udf(F.col("kinds"), guess, none, none).alias("before")).checkpoint()
    short, now = now.where("n_stretches = 1"), now.where("n_stretches > 1")
    while True:
        following = now.select(F.col("conv").alias("c"), (F.col("stretch") - 1).alias("s"), F.col("before").alias("actual"))
        joined = now.join(following, F.col("conv").eqNullSafe(F.col("c")) & (F.col("stretch") == F.col("s")), "left").drop("c", "s")
        joined = joined.withColumn("actual", F.coalesce("actual", "behind")).checkpoint()
        if joined.where("actual <> behind").isEmpty():
            return short.unionByName(now).drop("before")
        stay = joined.where("actual = behind").drop("actual")
        again = _costs_udf(F.col("kinds"), F.col("actual"), F.col("behind"), F.col("before"))
        moved = joined.where("actual <> behind").withColumn("before", again).drop("behind").withColumnRenamed("actual", "behind")
        now = stay.unionByName(moved).checkpoint()


def _with_entries(stretches: DataFrame) -> DataFrame:
    """``entry``: the state in which the trace enters each stretch."""

    @F.arrow_udf("array<int>")
    def ends(kinds: pa.Array, behind: pa.Array) -> pa.Array:
        rows = zip(kinds.to_pylist(), behind.to_pylist(), strict=True)
        return pa.array([[trace(k, tuple(b), state, False)[2] for state in range(4)] for k, b in rows], pa.list_(pa.int32()))

    def passed(batches):
        conv, state = None, START
        for batch in batches:
            entries = []
            for of, stretch, after in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if stretch == 0 or of != conv:
                    conv, state = of, START
                entries.append(state)
                state = after[state]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(entries, pa.int32())], ["c", "s", "entry"])

    # One row for thousands of turns, streamed in order.
    several = stretches.where("n_stretches > 1").select("conv", "stretch", ends(F.col("kinds"), F.col("behind")).alias("after"))
    kind = stretches.schema["conv"].dataType.simpleString()
    entries = several.repartition("conv").sortWithinPartitions("conv", "stretch").mapInArrow(passed, f"c {kind}, s bigint, entry int")
    joined = stretches.join(entries, F.col("conv").eqNullSafe(F.col("c")) & (F.col("stretch") == F.col("s")), "left").drop("c", "s")
    return joined.withColumn("entry", F.coalesce("entry", F.lit(START)))


def find_changes(turns: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """The cheapest changes for turns of :func:`examined`, a row per stretch: ``letters``, ``cost`` and ``steps``."""
    ensure_checkpoint_dir(turns.sparkSession)
    pieces = turns.groupBy("conv", F.floor(F.col("place") / stretch).alias("stretch")).agg(F.sort_array(F.collect_list(F.struct("place", "kind"))).alias("own"))
    pieces = pieces.select("conv", "stretch", F.array_join("own.kind", "").alias("kinds"))
    counts = pieces.groupBy(F.col("conv").alias("c")).agg(F.count(F.lit(1)).alias("n_stretches"))
    pieces = pieces.join(counts, F.col("conv").eqNullSafe(F.col("c"))).drop("c")

    @F.arrow_udf("letters string, cost bigint, steps array<struct<inserted:array<string>,change:string,role:string>>")
    def traced(kinds: pa.Array, behind: pa.Array, entry: pa.Array, last: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in (kinds, behind, entry, last)), strict=True)
        found = [trace(k, tuple(b), e, end) for k, b, e, end in rows]
        step = pa.struct([("inserted", pa.list_(pa.string())), ("change", pa.string()), ("role", pa.string())])
        kind = pa.struct([("letters", pa.string()), ("cost", pa.int64()), ("steps", pa.list_(step))])
        return pa.array([{"letters": a, "cost": c, "steps": s} for a, c, _, s in found], kind)

    ready = _with_entries(_with_costs(pieces))
    last = F.col("stretch") == F.col("n_stretches") - 1
    changes = ready.select("conv", "stretch", traced(F.col("kinds"), F.col("behind"), F.col("entry"), last).alias("found"))
    return changes.select("conv", "stretch", "found.*", (F.col("stretch") * stretch).alias("from_place")).checkpoint()


def repaired(turns: DataFrame, changes: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv``, ``place``, ``part`` (the order among turns of one place), ``role`` and ``text``."""
    steps = changes.select(F.col("conv").alias("c"), "from_place", F.posexplode("steps").alias("at", "step"))
    steps = steps.select("c", (F.col("from_place") + F.col("at")).alias("p"), "step")
    joined = steps.join(turns, F.col("conv").eqNullSafe(F.col("c")) & (F.col("place") == F.col("p")), "left")
    added = F.transform("step.inserted", lambda role: F.struct(role.alias("role"), F.lit("").alias("text")))
    own = F.array(F.struct(F.coalesce("step.role", "role").alias("role"), F.col("text")))
    stays = F.when(F.col("step.change").isin("K", "R"), own).otherwise(F.slice(own, 1, 0))
    lines = joined.select(F.col("c").alias("conv"), F.col("p").alias("place"), F.posexplode(F.concat(added, stays)).alias("part", "line"))
    return lines.select("conv", "place", "part", "line.*")


def fault_counts(turns: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, turns of each fault, and neighbours whose roles may not follow each other."""
    # The last turn of a stretch also opens the next one, so that neighbours meet in one window.
    at = F.col("place")
    shared = turns.select("conv", "place", "turn", "initial", "fault", F.explode(F.sequence(F.floor(at / STRETCH), F.floor((at + 1) / STRETCH))).alias("stretch"))
    before = Window.partitionBy("conv", "stretch").orderBy("place")
    seen = shared.select("*", F.lag("initial").over(before).alias("initial_before"), F.lag("turn").over(before).alias("turn_before"))
    own = seen.where(F.floor(at / STRETCH) == F.col("stretch"))
    pair = F.concat("initial_before", "initial")
    distinct = F.count_if(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before")))
    return own.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - distinct, F.lit(0)).alias("gaps"),
        *[F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if(F.col("initial_before").isNotNull() & ~pair.isin("su", "ua", "au")).alias("illegal"),
    )
