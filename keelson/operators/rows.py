"""Per-partition Python work for callers whose logic has no Column form.

``map_partitions`` runs a costly ``setup`` once per partition (also for an empty one) and then
transforms Arrow record batches with the resource it returned, so per-row Python never runs and
a partition streams through in batches instead of being buffered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.conversion import ArrowTableToRowsConversion, LocalDataToArrowConversion
from pyspark.sql.types import ArrayType, StructType


def map_partitions(
    df: DataFrame,
    setup: Callable[[], Any],
    transform: Callable[[Any, pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    teardown: Callable[[Any], None] | None = None,
) -> DataFrame:
    """Apply ``transform(resource, batch)`` to every batch, with ``resource = setup()`` per partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resource = setup()
        try:
            for batch in batches:
                yield transform(resource, batch)
        finally:
            if teardown is not None:
                teardown(resource)

    return df.mapInArrow(run, schema)


def flat_map(
    df: DataFrame,
    value: Column,
    function: Callable[[Any], Iterable[tuple]],
    schema: StructType | str,
    values_at_once: int = 200,
) -> DataFrame:
    """Each row of ``df`` before every row that ``function`` returns for its value; none if it returns none.

    Only the value travels to Python. The rows made of ``values_at_once`` values come back together as one
    Arrow array, which costs far less than an array for each value and keeps little in memory.
    """
    given = df.select(value.alias("value")).schema
    made = StructType().add("rows", ArrayType(StructType.fromDDL(schema) if isinstance(schema, str) else schema))

    def rows_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), values_at_once):
                part = pa.table([batch.slice(start, values_at_once)], ["value"])
                values = ArrowTableToRowsConversion.convert(part, given, return_as_tuples=True)
                results = LocalDataToArrowConversion.convert([(list(function(v)),) for (v,) in values], made, False)
                yield results["rows"].combine_chunks()

    return df.select("*", F.inline(F.arrow_udf(rows_of, made["rows"].dataType)(value)))
