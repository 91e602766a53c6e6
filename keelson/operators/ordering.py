"""Global order: gap-free row indexes, range-ordered output and ordered top-k.

A DataFrame promises no row order, so every positional operation here takes explicit ordering
columns. Nothing here moves a whole table into one task: the index is computed from per-partition
counts of a range-partitioned copy, and top-k keeps k rows per task before merging.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from keelson.session import ensure_checkpoint_dir

_LOCAL_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row number in its low 33 bits


def _ranged_and_frozen(
    df: DataFrame, order: list[Column], keep: Sequence[str], partitions: int | None
) -> DataFrame:
    """Range-partition and sort on ``order``, tag rows with partition and local place, checkpoint.

    The checkpoint goes to the reliable folder, so every later pass (and a recomputation after
    a lost executor) sees the very same split.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    tagged = ranged.sortWithinPartitions(*order).select(
        *keep,
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS))).alias("_local"),
    )
    return tagged.checkpoint(eager=True)


def _offsets(frozen: DataFrame) -> DataFrame:
    """Rows before each partition: one row per partition, a bound that does not grow with the data."""
    counts = frozen.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_part", F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"))


def with_gap_free_index(
    df: DataFrame,
    order_by: Sequence[Column],
    keep: Sequence[str],
    name: str = "idx",
    num_partitions: int | None = None,
) -> DataFrame:
    """``keep`` columns plus ``name``: the 0-based position of each row in ``order_by`` order.

    Positions run 0..n-1 without gaps. ``order_by`` should be unique for positions to repeat
    between runs. Steps: range-partition and sort on the ordering (a sampled, balanced shuffle;
    no single task receives the table), tag each row with its partition and its place inside it,
    checkpoint that narrow copy, count rows per partition, turn the counts into running offsets
    and broadcast them back (their size is the partition count, not the data size).
    """
    frozen = _ranged_and_frozen(df, list(order_by), keep, num_partitions)
    joined = frozen.join(F.broadcast(_offsets(frozen)), "_part")
    return joined.select(*keep, (F.col("_offset") + F.col("_local")).alias(name))


def sort_into_ranges(
    df: DataFrame,
    order_by: Sequence[Column],
    partitions: int | None,
    position: str = "pos",
) -> DataFrame:
    """All rows in ``partitions`` range partitions, each sorted, in key order, with global positions.

    ``partitions=None`` lets the session's shuffle settings choose the count. Reading partition
    0, 1, ... in order gives the global order: the broadcast join streams the checkpointed
    partitions in their saved, sorted order.
    """
    keep = df.columns
    frozen = _ranged_and_frozen(df, list(order_by), keep, partitions)
    joined = frozen.join(F.broadcast(_offsets(frozen)), "_part")
    return joined.select((F.col("_offset") + F.col("_local")).alias(position), *keep)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank: str = "rank", rank_type: str = "int") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order with their 1-based rank.

    Planned as TakeOrderedAndProject: each task keeps its own best k, then k x tasks rows merge.
    """
    order = list(order_by)
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast(rank_type))


def first_k_positions(df: DataFrame, order_by: Sequence[Column], k: int, position: str = "pos") -> DataFrame:
    """Like :func:`top_k` but numbered from 0, as a positional preview."""
    order = list(order_by)
    best = df.orderBy(*order).limit(k)
    return best.withColumn(position, (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


def zip_by_position(
    left: DataFrame,
    left_order: Sequence[Column],
    left_keep: Sequence[str],
    right: DataFrame,
    right_order: Sequence[Column],
    right_keep: Sequence[str],
) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` (each in its own order).

    Both sides get a gap-free index and are joined on it. Unequal lengths raise ``ValueError``
    instead of silently dropping the surplus rows.
    """
    li = with_gap_free_index(left, left_order, left_keep, "_pos")
    ri = with_gap_free_index(right, right_order, right_keep, "_pos")
    if (n := li.count()) != (m := ri.count()):  # counts checkpointed rows
        raise ValueError(f"zip: the two inputs have different lengths, {n} and {m}")
    return li.join(ri, "_pos").drop("_pos")


def rows_in_order(df: DataFrame, order_by: Sequence[Column], rows_at_once: int = 200_000) -> Iterator[Row]:
    """Every row of ``df`` in order, for a calling program that cannot hold them all.

    The table is sorted into ranges of about ``rows_at_once`` rows, which are fetched one by one, each
    when the program has taken the rows before it. Rows that the order does not tell apart share a range.
    """
    order = list(order_by)
    ranges = -(-df.count() // rows_at_once)
    yield from df.repartitionByRange(max(ranges, 1), *order).sortWithinPartitions(*order).toLocalIterator()
