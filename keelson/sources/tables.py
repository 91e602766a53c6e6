"""Reading named Parquet tables from a folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; columns and filters applied later are pushed into the scan."""
    return spark.read.parquet(table_path(root, name))


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small table written out in code.

    Meant for lookup lists of fixed, known size; anything that grows with the data belongs in
    a stored table instead.
    """
    return spark.createDataFrame(list(rows), schema)


def sliced_list(spark: SparkSession, values: Sequence, kind: str, slices: int, name: str = "value") -> DataFrame:
    """``pos`` and value of each element of a list, in ``slices`` partitions that hold contiguous, equal parts."""
    n = len(values)
    table = literal_table(spark, list(enumerate(values)), f"pos BIGINT, `{name}` {kind}")
    # Slice i begins at floor(i * n / slices), so this is the last i that begins at or before pos.
    part = F.floor(((F.col("pos") + 1) * slices - 1) / F.lit(max(n, 1))).cast("int")
    return table.repartitionById(slices, part)
