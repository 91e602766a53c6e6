"""Turns of conversations in order, also of conversations too long for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.ordering import with_gap_free_index

STRETCH = 4096  # neighbouring places that one task looks at together


def in_order(turns: DataFrame, order: list[Column], keep: list[str]) -> DataFrame:
    """``conv`` and ``keep`` columns, with ``place``: the turn's 0-based place in its conversation.

    The whole table is sorted into ranges and numbered, so a long conversation spreads over tasks.
    Rows without a conversation are one conversation.
    """
    numbered = with_gap_free_index(turns, [F.col("conv").asc_nulls_first(), *order], ["conv", *keep], "at")
    firsts = numbered.groupBy("conv").agg(F.min("at").alias("first")).withColumnRenamed("conv", "of")
    return numbered.join(firsts, F.col("conv").eqNullSafe(F.col("of"))).select("conv", *keep, (F.col("at") - F.col("first")).alias("place"))


def running_sums(rows: DataFrame, key: str, place: str, **values: Column) -> DataFrame:
    """``rows`` with the sum of each value over the row and all rows of its key at smaller places.

    Sums run within stretches of places first, then over the totals of the stretches, so that no
    task sorts all rows of a key.
    """
    staged = rows.select("*", F.floor(F.col(place) / STRETCH).alias("_stretch"), *[v.alias(f"_{n}") for n, v in values.items()])
    within = Window.partitionBy(key, "_stretch").orderBy(place)
    sums = staged.select("*", *[F.sum(f"_{n}").over(within).alias(f"_own_{n}") for n in values])
    before = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = staged.groupBy(key, "_stretch").agg(*[F.sum(f"_{n}").alias(f"_{n}") for n in values])
    carried = totals.select(F.col(key).alias("_key"), F.col("_stretch").alias("_of"), *[F.sum(f"_{n}").over(before).alias(f"_carried_{n}") for n in values])
    # The first stretch has nothing before it, and most keys have no other.
    joined = sums.join(carried.where("_of > 0"), F.col(key).eqNullSafe(F.col("_key")) & (F.col("_stretch") == F.col("_of")), "left")
    total = {n: F.col(f"_own_{n}") + F.coalesce(F.col(f"_carried_{n}"), F.lit(0)) for n in values}
    return joined.select(*rows.columns, *[c.alias(n) for n, c in total.items()])


def joined_digests(items: DataFrame, key: list[str], order: list[str], text: Column, separator: str, name: str) -> DataFrame:
    """Per key the SHA-256 of its texts in order, joined by ``separator``.

    Texts are joined within sorted ranges first, so a key's rows are gathered by many tasks and only
    the pieces meet.
    """
    ranged = items.select(*key, *order, text.alias("_text")).repartitionByRange(*key, *order)
    own = ranged.groupBy(*key, F.spark_partition_id().alias("_part")).agg(F.sort_array(F.collect_list(F.struct(*order, "_text"))).alias("_own"))
    pieces = own.select(*key, "_part", F.array_join("_own._text", separator).alias("_piece"))
    whole = pieces.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("_part", "_piece"))).alias("_all"))
    return whole.select(*key, F.sha2(F.array_join("_all._piece", separator), 256).alias(name))
