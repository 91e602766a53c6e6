"""A lasting archive of distinct gateway requests, divided by day and loaded delivery by delivery."""

from __future__ import annotations

import datetime as dt
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.layout import persisted
from keelson.plans.gateway import REQUESTS_SQL
from keelson.session import new_output_folder
from keelson.sources.gateway import RECORD_COLUMNS, utc_day, with_request_fields, without_final_cr
from keelson.sources.tables import read_table

GATEWAY_ARCHIVE_LOAD_SQL = (
    REQUESTS_SQL
    + """SELECT ts_utc::DATE AS day, line_id, event_time, node, client_ip, user_id, method, url, status, bytes,
       latency_ms, agent, received_at
FROM requests QUALIFY row_number() OVER (PARTITION BY body ORDER BY received_at, line_id) = 1"""
)


def add_delivery(lines: DataFrame, archive: str) -> None:
    """Append the requests that ``archive`` lacks; put malformed lines in its quarantine.

    Deliveries are added in the order they were received. What an earlier or an interrupted load
    has stored is not stored again, so a delivery can be loaded any number of times.
    """
    parsed = with_request_fields(lines).drop("node").withColumnRenamed("node_in_line", "node")
    # Lines are compared by 128 bits of hash. Malformed ones have no time of their own, so they go by arrival.
    body, at = without_final_cr(F.col("line")), F.when(F.col("well_formed"), F.col("event_time")).otherwise(F.col("received_at"))
    hashes = [F.xxhash64(body).alias("h1"), F.xxhash64(F.lit(1), body).alias("h2")]
    # Only what the archive stores is kept for the later passes; the text of a well-formed line is all in its fields.
    text = F.when(~F.col("well_formed"), F.col("line")).alias("line")
    parsed = parsed.select(utc_day(at).alias("day"), *hashes, *RECORD_COLUMNS, text, "well_formed")
    first_copy = F.min(F.struct("received_at", "line_id", *[c for c in RECORD_COLUMNS if c not in ("received_at", "line_id")]))
    with persisted(parsed) as kept:
        requests = kept.where("well_formed").groupBy("day", "h1", "h2").agg(first_copy.alias("r")).select("day", "h1", "h2", "r.*")
        malformed = kept.where(~F.col("well_formed")).select("day", "line_id", "line")
        # Equal lines are of one day, so only the delivery's own days are searched for copies.
        days = [r["day"] for r in kept.select("day").distinct().collect()]
        _add_new(requests, f"{archive}/requests", ["day", "h1", "h2"], days)
        _add_new(malformed, f"{archive}/quarantine", ["day", "line_id"], days)


def _add_new(rows: DataFrame, folder: str, key: list[str], days: list[dt.date]) -> None:
    """Append the rows whose key the table in ``folder``, divided by day, does not hold yet."""
    spark = rows.sparkSession
    spark.createDataFrame([], rows.schema).write.mode("append").partitionBy("day").parquet(folder)  # makes a missing table
    stored = spark.read.schema(rows.schema).parquet(folder).where(F.col("day").isin(days))
    rows.join(stored.select(*key), key, "left_anti").write.mode("append").partitionBy("day").parquet(folder)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    return spark.read.parquet(f"{archive}/requests").select("day", *RECORD_COLUMNS)


def gateway_archive_load(
    spark: SparkSession, root: str, limits: list[dt.datetime] | None = None, archive: str | None = None
) -> DataFrame:
    """Load the log in deliveries that end at ``limits`` of ``received_at`` (default: thirds of its time)."""
    log = read_table(spark, root, "gateway_lines")
    target = archive or new_output_folder(spark, "gateway_archive")
    if limits is None:
        first, last = log.agg(F.min("received_at"), F.max("received_at")).first()
        limits = [first + (last - first) * i / 3 for i in (1, 2)] if first else []
    for start, end in pairwise([None, *limits, None]):
        delivery = log if start is None else log.where(F.col("received_at") >= F.lit(start))
        add_delivery(delivery if end is None else delivery.where(F.col("received_at") < F.lit(end)), target)
    return read_archive(spark, target)
