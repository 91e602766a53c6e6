"""Running word counts over corpus lines that arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelson.functions.text import split_words
from keelson.streaming.batches import latest_per_key, merging_updates


def start_word_counts(
    lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, line: str = "line", merge_every: int = 50
) -> StreamingQuery:
    """Keep per-word totals in the state store; write the words updated by each batch.

    State holds one row per distinct word. Progress and state live in ``checkpoint``, so a
    restart continues where the last committed batch ended. Every ``merge_every``-th batch stores
    the totals of all words, after which older updates are removed.
    """
    counts = lines.select(F.explode(split_words(F.col(line))).alias("word")).groupBy("word").count()
    counts = counts.withColumnRenamed("count", "cnt")
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merging_updates(table, ["word"], ["cnt"], merge_every))
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current total of every word: the newest update written for it."""
    return latest_per_key(spark.read.parquet(table), ["word"], ["cnt"])
