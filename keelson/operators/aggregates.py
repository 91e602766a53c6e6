"""Keyed aggregation: counts, sums, gathered value lists and caller-supplied reducers.

All of these aggregate partially on the map side before the shuffle, so a key holding a large
share of the rows costs one partial row per task rather than all its rows in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def count_by_key(df: DataFrame, keys: str | Sequence[str], name: str = "cnt") -> DataFrame:
    """One row per distinct key (null is a key of its own) with its row count."""
    return df.groupBy(*_names(keys)).agg(F.count(F.lit(1)).alias(name))


def count_by_value(df: DataFrame, name: str = "cnt") -> DataFrame:
    """One row per distinct whole row, with how often it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, keys: str | Sequence[str], value: str, name: str = "total") -> DataFrame:
    """Per key, the 64-bit sum of the non-null values; null when a key has only nulls."""
    return df.groupBy(*_names(keys)).agg(F.sum(F.col(value).cast("bigint")).alias(name))


def sum_all(df: DataFrame, value: str, name: str = "total") -> DataFrame:
    """One row: the 64-bit sum of every non-null value (null when there is none)."""
    return df.agg(F.sum(F.col(value).cast("bigint")).alias(name))


def gather_sorted(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """One row per key with every value of that key in an array sorted ascending, nulls first.

    Repeated values and nulls are kept. Rows are first counted per (key, value), so a hot key
    travels through the shuffles as one run per distinct value; only the final array is expanded.
    """
    runs = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_copies"))
    lists = runs.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_copies").alias("n")))).alias("_runs")
    )
    expanded = F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["v"], r["n"].cast("int"))))
    return lists.select(F.col(key), expanded.alias(name))


Reducer = np.ufunc | Callable[[Any, Any], Any]


def reduce_by_key(df: DataFrame, key: str, value: str, reducer: Reducer, name: str = "value") -> DataFrame:
    """Combine the non-null values of each key, two at a time, with a function of the caller.

    ``reducer(a, b)`` takes two values and returns one (``min``, ``lambda a, b: a * b``). A numpy
    function such as ``np.add`` does the same to whole arrays and is much faster. Neither order nor
    grouping of the values may matter to it. A key with null values only gives null, and null is a
    key of its own.

    Each task first reduces what it reads, so a hot key is shuffled as one value per task. The
    values of a key then meet in one partition and are reduced once more.
    """
    pairs = df.select(F.col(key), F.col(value).alias(name))

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        combine = reducer if isinstance(reducer, np.ufunc) else np.frompyfunc(reducer, 2, 1)
        # Each part is over twice as large as the next, so a value is looked at again only a few times.
        parts: list[pa.RecordBatch] = []
        for batch in batches:
            parts.append(_reduced(batch, combine))
            while len(parts) > 1 and len(parts[-2]) <= 2 * len(parts[-1]):
                parts.append(_reduced(pa.concat_batches([parts.pop(-2), parts.pop()]), combine))
        if parts:
            yield _reduced(pa.concat_batches(parts), combine)

    return pairs.mapInArrow(per_task, pairs.schema).repartition(key).mapInArrow(per_task, pairs.schema)


def reduce_all(df: DataFrame, value: str, reducer: Reducer, name: str = "value") -> DataFrame:
    """One row: all non-null values combined as in :func:`reduce_by_key`; null if there is none."""
    all_rows = df.select(F.lit(0).alias("_all"), value).unionAll(df.sparkSession.sql("SELECT 0, NULL"))
    return reduce_by_key(all_rows, "_all", value, reducer, name).select(name)


def _reduced(batch: pa.RecordBatch, combine: np.ufunc) -> pa.RecordBatch:
    """One row per key. Neighbours of equal key are combined, in rounds, until each key has one value."""
    keys, values = batch.columns
    codes = keys.dictionary_encode("encode").indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    codes, rows = codes[order], order
    known = values.is_valid().to_numpy(zero_copy_only=False)[order]
    firsts = np.flatnonzero(np.diff(codes, prepend=-1))
    left, at = codes[known], values.take(pa.array(order[known])).to_numpy(zero_copy_only=False).copy()
    while len(left) and (again := left[1:] == left[:-1]).any():
        starts = np.flatnonzero(np.diff(left, prepend=-1))
        place = np.arange(len(left)) - np.repeat(starts, np.diff(starts, append=len(left)))
        merged = np.flatnonzero((place % 2 == 0)[:-1] & again)
        at[merged] = combine(at[merged], at[merged + 1])
        left, at = left[place % 2 == 0], at[place % 2 == 0]
    result = np.zeros(len(firsts), at.dtype)
    empty = np.ones(len(firsts), bool)
    result[left], empty[left] = at, False
    return pa.record_batch([keys.take(pa.array(rows[firsts])), pa.array(result, values.type, mask=empty)], batch.schema.names)
