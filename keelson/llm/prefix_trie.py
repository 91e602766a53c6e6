"""Which beginnings conversations share: a trie of their turns, for reusing work on common prefixes.

A conversation may be a fork: it starts with some turns of another one and goes on with its own.
Such conversations are never rebuilt. The fingerprint of a sequence of turns is a polynomial of the
turns' hashes modulo a prime, so those of two pieces combine into that of the whole: the base's
beginning, plus the own part moved to where it goes on. Only fingerprints, lengths and references
to stored turns travel.

Prefixes of equal length and fingerprint form a node. They are the same turns for certain: within
every node all members must refer to one last turn and one parent, and turns that share a hash must
have the same role and text. Should either fail, all is computed again with other hashes.

A node's smallest member also is the smallest of a stretch of nodes below it. So sums over a subtree
are sums over its members, without a walk from level to level.

Defined results for odd input: turns without a number come first, and turns of equal number are
ordered by a hash of their content. A null role or text is empty. Repeated turns are turns. Turns
without a conversation belong to none and are left out. An empty table gives no nodes, not even a
root. A fork of an unknown conversation has its own turns only; of several forks of one conversation
the first by base and length counts.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.rows import column, text_or_empty
from keelson.llm.turns import in_order, running_sums
from keelson.session import ensure_checkpoint_dir

PRIME = (1 << 31) - 1  # products of two remainders fit 64 bits
PARTS = range(4)
NODE = ["depth", "f1", "f2"]


def _powers(exponent: Column, seed: int) -> Column:
    """An array of four random bases, each to the power ``exponent`` (negative ones too) modulo the prime."""
    bases = np.random.default_rng(seed).integers(PRIME // 2, PRIME, len(PARTS)).tolist()

    @F.arrow_udf("array<bigint>")
    def raised(exponents: pa.Array) -> pa.Array:
        left = exponents.to_numpy(zero_copy_only=False).astype(np.int64) % (PRIME - 1)  # by Fermat's theorem
        out, square = np.ones((len(left), len(bases)), np.int64), np.array(bases, np.int64)
        while left.any():
            out = np.where((left & 1)[:, None] == 1, out * square % PRIME, out)
            left, square = left >> 1, square * square % PRIME
        return pa.ListArray.from_arrays(np.arange(len(left) + 1, dtype=np.int32) * len(bases), out.ravel())

    return raised(exponent)


def _remainder(x: Column) -> Column:
    return F.pmod(x, F.lit(PRIME))


def _key(parts: list[Column], names: tuple[str, str]) -> list[Column]:
    """Four remainders as two numbers."""
    return [(parts[2 * i] * (1 << 31) + parts[2 * i + 1]).alias(n) for i, n in enumerate(names)]


def _same_content(turns: DataFrame) -> bool:
    """Whether turns of equal hash have equal role and text."""
    repeated = turns.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = turns.join(repeated, ["h1", "h2"], "left_semi").groupBy("h1", "h2")
    ends = met.agg(*[f(c).alias(f"{c}_{n}") for c in ("role", "text") for n, f in (("lo", F.min), ("hi", F.max))])
    return ends.where("role_lo <> role_hi or text_lo <> text_hi").isEmpty()


def prefixes(
    turns: DataFrame, forks: DataFrame, seed: int, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """A row per conversation and depth from 0: its prefix's fingerprint, the parent's, and the last turn's hash and length."""
    content = turns.where(column(conv_col).isNotNull()).select(
        column(conv_col).alias("conv"), column(turn_col).alias("turn"), text_or_empty(role_col).alias("role"), text_or_empty(text_col).alias("text")
    )
    hashed = content.select(
        "*", F.xxhash64(F.lit(seed), "role", "text").alias("h1"), F.xxhash64(F.lit(~seed), "role", "text").alias("h2"), F.char_length("text").alias("chars")
    )
    if not _same_content(hashed):
        return prefixes(turns, forks, seed + 1, conv_col, turn_col, role_col, text_col)
    placed = in_order(hashed, [F.col("turn").asc_nulls_first(), F.col("h1"), F.col("h2")], ["h1", "h2", "chars"])
    halves = [F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(PRIME)) for h in ("h1", "h2") for shift in (0, 32)]
    powers = placed.withColumn("power", _powers(F.col("place"), seed))
    terms = powers.select("*", *[_remainder(_remainder(halves[i]) * F.get("power", F.lit(i))).alias(f"t{i}") for i in PARTS]).drop("power")
    own = running_sums(terms, "conv", "place", **{f"s{i}": F.col(f"t{i}") for i in PARTS}).checkpoint()

    lengths = own.groupBy("conv").agg(F.count(F.lit(1)).alias("n_own"))
    first = forks.groupBy(column(forks.columns[0]).alias("conv")).agg(F.min(F.struct(*map(column, forks.columns[1:]))).alias("fork"))
    first = first.select("conv", F.col("fork").getField(forks.columns[1]).alias("base"), F.col("fork").getField(forks.columns[2]).cast("long").alias("cut"))
    convs = lengths.join(first, "conv", "full").where("conv is not null").withColumns({"n_own": F.coalesce("n_own", F.lit(0)), "cut": F.coalesce("cut", F.lit(0))})
    of_base = lengths.select(F.col("conv").alias("base"), F.col("n_own").alias("n_base"))
    convs = convs.join(of_base, "base", "left").withColumn("head", F.least("cut", F.coalesce("n_base", F.lit(0))))
    # What precedes the fork in the conversation itself goes; what precedes it in the base comes.
    for name, whose, length in (("gone", "conv", F.least("cut", "n_own")), ("come", "base", F.col("head"))):
        at = own.select(F.col("conv").alias("_conv"), F.col("place").alias("_place"), *[F.col(f"s{i}").alias(f"{name}{i}") for i in PARTS])
        convs = convs.join(at, (F.col(whose) == F.col("_conv")) & (length - 1 == F.col("_place")), "left").drop("_conv", "_place")
    nothing = {f"{name}{i}": F.coalesce(f"{name}{i}", F.lit(0)) for name in ("gone", "come") for i in PARTS}
    length = F.col("head") + F.greatest(F.col("n_own") - F.col("cut"), F.lit(0))
    convs = convs.withColumns(nothing | {"length": length, "move": _powers(F.col("head") - F.col("cut"), seed)}).drop("n_own", "n_base").checkpoint()

    unknown = F.lit(None).cast("long")
    zero = F.lit(0).cast("long")
    roots = convs.select("conv", zero.alias("depth"), zero.alias("f1"), zero.alias("f2"), unknown.alias("p1"), unknown.alias("p2"), zero.alias("h1"), zero.alias("h2"), F.lit(0).alias("chars"), "length")
    rest = ["h1", "h2", "chars", "length"]
    wanted = convs.where("head > 0").select("conv", "base", "length", F.explode(F.sequence(F.lit(1).cast("long"), "head")).alias("depth"))
    stored = own.withColumnRenamed("conv", "base").withColumn("depth", F.col("place") + 1)
    heads = wanted.join(stored, ["base", "depth"]).select(
        "conv",
        "depth",
        *_key([_remainder(F.col(f"s{i}")) for i in PARTS], ("f1", "f2")),
        *_key([_remainder(F.col(f"s{i}") - F.col(f"t{i}")) for i in PARTS], ("p1", "p2")),
        *rest,
    )

    def moved(i: int, total: Column) -> Column:
        return _remainder(F.col(f"come{i}") + _remainder(total - F.col(f"gone{i}")) * F.get("move", F.lit(i)))

    tails = own.join(convs.drop("base"), "conv").where("place >= cut").select(
        "conv",
        (F.col("place") - F.col("cut") + F.col("head") + 1).alias("depth"),
        *_key([moved(i, F.col(f"s{i}")) for i in PARTS], ("f1", "f2")),
        *_key([moved(i, F.col(f"s{i}") - F.col(f"t{i}")) for i in PARTS], ("p1", "p2")),
        *rest,
    )
    return roots.unionByName(heads).unionByName(tails).checkpoint()


def prefix_trie(turns: DataFrame, forks: DataFrame, **columns: str) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and where each conversation ends.

    ``forks`` holds a conversation, its base, and how many turns of the base replace as many of its
    own at the start, in this order. ``columns`` names those of ``turns`` as in :func:`prefixes`.

    Nodes: ``depth``, ``f1``, ``f2`` (the key), ``conv``, the smallest member; ``parent_conv``, its
    parent's; ``n_convs``, ``n_children``, ``n_leaves`` below or at it; ``saved``, the characters not
    read again in its subtree if every node's last turn is read once. Ends: the key and ``conv``.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    for seed in count(1, 1000):
        members = prefixes(turns, forks, seed, **columns)
        checked = ["p1", "p2", "h1", "h2"]
        nodes = members.groupBy(*NODE).agg(
            F.min("conv").alias("conv"),
            F.count(F.lit(1)).alias("n_convs"),
            F.max("chars").alias("chars"),
            *[f(c).alias(n + c) for c in checked for n, f in (("", F.min), ("other_", F.max))],
        )
        nodes = nodes.checkpoint()
        if nodes.where(" or ".join(f"{c} <> other_{c}" for c in checked)).isEmpty():
            break
    below = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("f1"), F.col("p2").alias("f2")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(below, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    saved = (F.col("n_convs") - 1) * F.col("chars")
    nodes = running_sums(nodes.select(*NODE, "p1", "p2", "conv", "n_convs", "n_children", saved.alias("own")), "conv", "depth", upto=F.col("own")).checkpoint()
    # What a conversation adds to every node it passes: all nodes of which it is the smallest member.
    held = nodes.groupBy("conv").agg(F.sum("own").alias("held"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"))
    sums = members.join(held, "conv").groupBy(*NODE).agg(F.sum("held").alias("held"), F.sum("leaves").alias("n_leaves"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("f1").alias("p1"), F.col("f2").alias("p2"), F.col("conv").alias("parent_conv"))
    full = nodes.join(sums, NODE).join(parents, ["depth", "p1", "p2"], "left")
    above = F.col("upto") - F.col("own")
    result = full.select(*NODE, "conv", "parent_conv", "n_convs", "n_children", "n_leaves", (F.col("held") - above).alias("saved"))
    return result, members.where("depth = length").select(*NODE, "conv")
