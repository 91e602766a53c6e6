"""Idempotent per-batch table writes for ``foreachBatch`` sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def overwrite_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing whatever an earlier attempt of that batch wrote."""
    df.write.mode("overwrite").parquet(batch_folder(table, batch_id))


def latest_per_key(stored: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """For each key, the values written by the newest batch that updated it."""
    newest = F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_latest")
    return stored.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in value_cols])


def merging_updates(table: str, keys: list[str], value_cols: list[str], every: int) -> Callable[[DataFrame, int], None]:
    """A batch writer for values that later batches update; the table stays as small as its current values.

    Every ``every``-th batch stores the newest values of all keys instead of its own updates, which
    makes all earlier folders superfluous. They are removed one such batch later, when that folder
    is surely complete and a reader that listed the old ones has long finished. Folders of earlier
    runs are left alone.
    """
    made: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        merges = batch_id > 0 and batch_id % every == 0
        if merges:
            earlier = batch.sparkSession.read.parquet(table).where(F.col("batch_id") < batch_id)
            batch = latest_per_key(earlier.unionByName(batch.withColumn("batch_id", F.lit(batch_id))), keys, value_cols)
        overwrite_batch(batch, table, batch_id)
        if merges:
            for old in [b for b in made if b < batch_id - every]:
                _remove_folder(batch.sparkSession, batch_folder(table, old))
                made.remove(old)
        made.append(batch_id)

    return write


def _remove_folder(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def per_batch(write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap ``write`` so the micro-batch is computed once even when it feeds several outputs."""

    def run(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            write(kept, batch_id)
        finally:
            kept.unpersist()

    return run
