"""Gateway log streams: continuous parsing with quarantine, and windowed status counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelson.sources.gateway import RECORD_COLUMNS, requests, with_request_fields
from keelson.streaming.batches import overwrite_batch, per_batch


def start_parse(
    lines: DataFrame, records: str, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Parse each arriving batch; append records to ``records`` and bad lines to ``quarantine``.

    The raw lines are kept while both are written: matching them again costs less than keeping all fields.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(requests(batch).select(*RECORD_COLUMNS), records, batch_id)
        malformed = with_request_fields(batch).where(~F.col("well_formed"))
        overwrite_batch(malformed.select("line_id", "line"), quarantine, batch_id)

    writer = lines.select("line_id", "received_at", "line").writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch(write))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_parsed(spark: SparkSession, records: str) -> DataFrame:
    return spark.read.parquet(records).select(*RECORD_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return spark.read.parquet(quarantine).select("line_id", "line")


def start_status_windows(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    window: str = "5 minutes",
    lateness: str = "10 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Requests per (event-time window, status); lines later than ``lateness`` may be dropped.

    The watermark trails the largest event time of earlier batches by ``lateness``, so a line
    is dropped only when it is older than that, and state for windows behind the watermark is
    removed: state stays bounded by the lateness allowance. A window is appended to ``table`` once,
    when it closes; until then its count is in the state only.
    """
    counts = (
        requests(lines)
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", window).alias("w"), "status")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(F.col("w.start").alias("window_start"), "status", "cnt")
    )
    writer = (
        counts.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: overwrite_batch(batch, table, batch_id))
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_status_windows(spark: SparkSession, table: str, checkpoint: str) -> DataFrame:
    """Count of every (window_start, status): closed windows from the table, open ones from the state.

    Meant for a stopped stream; while it runs, a window may close between the two reads.
    """
    closed = spark.read.parquet(table).select("window_start", "status", "cnt")
    state = spark.read.format("statestore").load(checkpoint)
    open_windows = state.select(F.col("key.window.start").alias("window_start"), "key.status", F.col("value.count").alias("cnt"))
    return closed.unionByName(open_windows)
