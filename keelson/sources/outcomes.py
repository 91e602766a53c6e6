"""Storing a parse in one pass: records and quarantine as two partitions of one table.

Writing records and quarantine separately would scan and parse the input twice. Instead every
row is written once into ``<folder>/outcome=record`` or ``<folder>/outcome=quarantine``; the two
readers select their partition, so each read touches only its own files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def store_outcomes(
    parsed: DataFrame, good: Column, record_cols: Sequence[str], quarantine_cols: Sequence[str], folder: str
) -> None:
    """Write each row of ``parsed`` once, under ``outcome=record`` when ``good`` else ``quarantine``."""
    columns = list(dict.fromkeys([*record_cols, *quarantine_cols]))
    outcome = F.when(good, F.lit("record")).otherwise(F.lit("quarantine")).alias("outcome")
    parsed.select(*columns, outcome).write.partitionBy("outcome").parquet(folder)


def read_outcome(spark: SparkSession, folder: str, outcome: str, cols: Sequence[str]) -> DataFrame:
    """The stored rows of one outcome with ``cols``; the partition filter prunes the other files."""
    return spark.read.parquet(folder).where(F.col("outcome") == F.lit(outcome)).select(*cols)
