"""Keyed joins, co-grouping and list filtering with explicit null and presence semantics.

Keys match null-safely (a null key on one side meets a null key on the other), as pair joins do.
Outer joins report which side was present through boolean flags, so a matched row whose value
happens to be null can be told from a missing partner.

Skew: one key may hold a large share of one side. Outer joins whose preserved side cannot be
split by adaptive execution are built from an inner join (which adaptive skew handling may split
on either side) plus anti joins against the *distinct* keys of the other side, so the hot key is
collapsed by a partial aggregate before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelson.operators.aggregates import gather_sorted
from keelson.operators.layout import checkpointed

BITMAP_BITS = 1 << 15  # of one value of bitmap_construct_agg


def _keyed(df: DataFrame, key: str, side: str) -> DataFrame:
    """Add a never-null form of ``key``: ``_<side>n`` (is it null) and ``_<side>v`` (null filled).

    Joining on both with plain equality matches null with null and nothing else, and unlike
    ``eqNullSafe`` it lets a distinct-key probe reuse its own aggregation partitioning for the
    join. Keys must have a type that an integer casts to (numbers, text).
    """
    filler = F.lit(0).cast(df.schema[key].dataType)
    return df.withColumn(f"_{side}n", F.col(key).isNull()).withColumn(f"_{side}v", F.coalesce(F.col(key), filler))


_KEY_COLUMNS = ["_ln", "_lv", "_rn", "_rv"]


def _same_key() -> Column:
    return (F.col("_ln") == F.col("_rn")) & (F.col("_lv") == F.col("_rv"))


def _probe(df: DataFrame, key: str, side: str) -> DataFrame:
    """The distinct keys of ``df`` in never-null form (a partial aggregate collapses hot keys)."""
    return _keyed(df.select(key), key, side).select(f"_{side}n", f"_{side}v").distinct()


def _nulls_for(df: DataFrame, schema_of: DataFrame) -> DataFrame:
    for field in schema_of.schema.fields:
        df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
    return df


def inner_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Every (left row, right row) pair with equal keys, nulls equal; repeats multiply."""
    joined = _keyed(left, left_key, "l").join(_keyed(right, right_key, "r"), _same_key(), "inner")
    return joined.drop(*_KEY_COLUMNS)


def left_join_flagged(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, flag: str = "matched"
) -> DataFrame:
    """All left rows with their partners; ``flag`` is false for left rows without a partner.

    Written as inner join + (left anti distinct right keys) so a right-side hot key is never
    buffered whole in one sort-merge task; the left side's shuffle is shared by both branches.
    """
    keyed_left = _keyed(left, left_key, "l")
    pairs = keyed_left.join(_keyed(right, right_key, "r"), _same_key(), "inner").drop(*_KEY_COLUMNS)
    lonely = keyed_left.join(_probe(right, right_key, "r"), _same_key(), "left_anti").drop("_ln", "_lv")
    lonely = _nulls_for(lonely, right)
    return pairs.withColumn(flag, F.lit(True)).unionByName(lonely.withColumn(flag, F.lit(False)))


def right_join_flagged(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, flag: str = "matched"
) -> DataFrame:
    """All right rows with their partners; ``flag`` is false when the left side has none.

    The right side is the preserved, streamed side of a left outer join, which adaptive
    execution may split when one of its keys is hot.
    """
    marked = _keyed(left, left_key, "l").withColumn("_present", F.lit(True))
    joined = _keyed(right, right_key, "r").join(marked, _same_key(), "left").drop(*_KEY_COLUMNS)
    return joined.withColumn(flag, F.coalesce(F.col("_present"), F.lit(False))).drop("_present")


def full_join_flagged(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    key: str,
    left_flag: str = "in_left",
    right_flag: str = "in_right",
) -> DataFrame:
    """Pairs, plus unmatched rows of both sides; ``key`` holds whichever side's key is present.

    Put the side that may have a hot key on the right: it is the streamed side of an outer join,
    which adaptive execution can split. The left rows without a partner are found by an anti join
    against the distinct right keys.
    """
    right_rows = right_join_flagged(left, right, left_key, right_key, left_flag)
    right_rows = right_rows.withColumn(right_flag, F.lit(True)).withColumn(key, F.coalesce(F.col(right_key), F.col(left_key)))
    lonely = _keyed(left, left_key, "l").join(_probe(right, right_key, "r"), _same_key(), "left_anti").drop("_ln", "_lv")
    lonely = _nulls_for(lonely, right).withColumn(key, F.col(left_key))
    return right_rows.unionByName(lonely.withColumn(left_flag, F.lit(True)).withColumn(right_flag, F.lit(False)))


def _split_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """(``_kn`` is-null flag, ``_kv`` key with null replaced, ``_v``): a key that is never null."""
    filler = F.lit(0).cast(df.schema[key].dataType)
    return df.select(
        F.col(key).isNull().alias("_kn"), F.coalesce(F.col(key), filler).alias("_kv"), F.col(value).alias("_v")
    )


def cogroup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    left_value: str,
    right_key: str,
    right_value: str,
    key: str,
    left_name: str,
    right_name: str,
) -> DataFrame:
    """One row per key of either side with both sides' values as sorted arrays, nulls first.

    Each side is gathered on its own first (one row per key), so the final full join is
    one-to-one and never forms a cross product. The key travels as (is-null flag, key with
    null filled in), which keeps null a key of its own and lets the join use plain equality on
    the columns both sides are already partitioned by: no shuffle beyond the aggregations.
    Keys must have a type that an integer casts to (numbers, text). A side without rows for a
    key gives ``[]``.
    """
    left_keyed = _split_key(left, left_key, left_value).select(F.struct("_kn", "_kv").alias("_k"), "_v")
    right_keyed = _split_key(right, right_key, right_value).select(F.struct("_kn", "_kv").alias("_k"), "_v")
    lg = gather_sorted(left_keyed, "_k", "_v", left_name)
    rg = gather_sorted(right_keyed, "_k", "_v", right_name)
    joined = lg.join(rg, "_k", "full")
    left_type = left.schema[left_value].dataType.simpleString()
    right_type = right.schema[right_value].dataType.simpleString()
    return joined.select(
        F.when(~F.col("_k._kn"), F.col("_k._kv")).alias(key),
        F.coalesce(F.col(left_name), F.array().cast(f"array<{left_type}>")).alias(left_name),
        F.coalesce(F.col(right_name), F.array().cast(f"array<{right_type}>")).alias(right_name),
    )


def drop_listed(df: DataFrame, column: str, listing: DataFrame, entry: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals no non-null ``entry`` of ``listing``.

    Equality is exact (case, spaces and Unicode form all count). Null entries block nothing and
    repeated entries change nothing. Spark broadcasts the listing if it is small in bytes, so the
    large side is then not shuffled.
    """
    listed = listing.where(F.col(entry).isNotNull()).select(F.col(entry).alias("_entry"))
    return df.join(listed, df[column] == listed["_entry"], "left_anti")


def drop_long_list(df: DataFrame, column: str, listing: DataFrame, entry: str, most_bits: int = 1 << 30) -> DataFrame:
    """:func:`drop_listed` for a list that no worker can hold, while only few rows of ``df`` are shuffled.

    A bitmap with a bit for the hash of every entry is broadcast: 16 bits an entry, and ``most_bits``
    (128 MB) at the most. Rows whose bit is not set surely are not listed and stay where they are.
    The others, about one unlisted row in sixteen among them, are joined with the list itself. A
    longer list makes more rows take that way, and the result stays the same.
    """
    listed = checkpointed(listing.where(F.col(entry).isNotNull()).select(F.col(entry).cast(df.schema[column].dataType).alias("_entry")).distinct())
    maps = max(1, min(most_bits, 16 * listed.count()) // BITMAP_BITS + 1)

    def bit(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(maps * BITMAP_BITS))

    bits = listed.select(bit(F.col("_entry")).alias("_bit"))
    bitmaps = bits.groupBy(F.expr(f"_bit div {BITMAP_BITS}").alias("_map")).agg(F.bitmap_construct_agg(F.col("_bit") % BITMAP_BITS).alias("_bits"))
    placed = df.select("*", bit(F.col(column)).alias("_bit")).withColumn("_map", F.expr(f"_bit div {BITMAP_BITS}"))
    byte = F.conv(F.hex(F.substr("_bits", F.expr(f"CAST(_bit % {BITMAP_BITS} div 8 AS INT) + 1"), F.lit(1))), 16, 10).cast("int")
    maybe = F.coalesce(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1, F.lit(False))
    seen = placed.join(F.broadcast(bitmaps), "_map", "left").select(*df.columns, maybe.alias("_maybe"))
    candidates = seen.where("_maybe").drop("_maybe")
    return seen.where("not _maybe").drop("_maybe").unionAll(candidates.join(listed, F.col(column) == F.col("_entry"), "left_anti"))


def _of_each_key(function: Callable[[object, pa.Table, pa.Table], pa.Table], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """``function(key, left rows, right rows)`` for batches in order of ``_key`` whose rows fill ``_left`` or ``_right``."""
    last, key, lefts, rights = None, None, [], []  # rows of a key may go on in the next batch
    for batch in batches:
        if not len(batch):
            continue
        keys, is_left = batch["_key"], batch["_left"].is_valid()
        left = pa.Table.from_struct_array(batch["_left"].filter(is_left))
        right = pa.Table.from_struct_array(batch["_right"].filter(batch["_right"].is_valid()))
        codes = pa.concat_arrays([keys[:1] if last is None else last, keys]).dictionary_encode("encode").indices.to_numpy()
        bounds = [0, *np.flatnonzero(np.diff(codes)).tolist(), len(keys)]
        before = np.concatenate(([0], np.cumsum(is_left.to_numpy(zero_copy_only=False)))).tolist()  # left rows before each row
        for i, (start, end) in enumerate(pairwise(bounds)):
            if i:
                yield function(key, pa.concat_tables(lefts), pa.concat_tables(rights))
                lefts, rights = [], []
            if i or last is None:
                key = keys[start].as_py()
            lefts.append(left.slice(before[start], before[end] - before[start]))
            rights.append(right.slice(start - before[start], end - start - len(lefts[-1])))
        last = keys[-1:]
    if lefts:
        yield function(key, pa.concat_tables(lefts), pa.concat_tables(rights))


def apply_to_cogroups(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    function: Callable[[object, pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    rows_at_once: int = 1000,
) -> DataFrame:
    """``function(key, left rows, right rows)`` for every key of either side, null being one.

    A side without rows arrives as an empty table. All rows of a key must be seen together, so they
    meet in one Python worker: the largest key of both sides has to fit its memory. Select only the
    columns that the function needs. Columns are taken by name and cast to the types of ``schema``.
    Keys can have any type but a nested one.

    Both sides are shuffled and sorted as one table, so that Python gets many keys in each Arrow batch and
    returns about ``rows_at_once`` rows in one; for small keys, batches of their own cost more than the work.
    """
    result = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = to_arrow_schema(result)

    def together(made: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        for _, alike in groupby(made, lambda rows: rows.schema):
            yield from pa.concat_tables(alike).select(columns.names).cast(columns).combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, count = [], 0
        for rows in _of_each_key(function, batches):
            made.append(rows)
            count += max(1, len(rows))
            if count >= rows_at_once:
                yield from together(made)
                made, count = [], 0
        yield from together(made)

    def side(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.select(F.col(key).alias("_key"), F.struct("*").alias(name))

    both = side(left, left_key, "_left").unionByName(side(right, right_key, "_right"), allowMissingColumns=True)
    return both.repartition("_key").sortWithinPartitions("_key").mapInArrow(run, result)
