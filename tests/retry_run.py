"""Runs sinks and observed metrics while every partition's first task attempt fails midway.

Started in its own process by ``test_retries.py`` because only a fresh session can allow task
retries (``local[N,maxFailures]``). Prints one JSON object with what the sinks and metrics hold.
"""

from __future__ import annotations

import json
import operator
import os
import sys
import tempfile
from collections import Counter

from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from keelson.operators.metrics import Measure, write_measured, write_observed
from keelson.sources import sinks


def fail_first_attempt(value: int, position: int) -> int:
    ctx = TaskContext.get()
    if ctx.attemptNumber() == 0 and position == 50:  # after some rows of the partition went out
        raise RuntimeError("injected failure of a first attempt")
    return value


def count_length(lengths: Counter, row: dict) -> Counter:
    lengths[len(row["line"])] += 1
    return lengths


def main() -> None:
    folder = tempfile.mkdtemp(prefix="keelson-retry-")
    spark = (
        SparkSession.builder.master("local[4,3]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", folder + "/ck")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    rows = spark.range(0, 400, 1, 4).select(
        F.col("id"), (F.col("id") % 100).alias("pos"), F.concat(F.lit("n"), F.col("id")).alias("name")
    )
    flaky_id = F.udf(fail_first_attempt, "bigint")
    flaky = rows.select(flaky_id("id", "pos").alias("id"), "name")
    sinks.send_rows(flaky, sinks.line_files(spark, folder + "/rows"))
    held_rows = sinks.read_line_files(spark, folder + "/rows", "id BIGINT, name STRING")
    lines = flaky.select(F.col("id").alias("line_id"), F.col("name").alias("line"))
    sinks.send_partitions(lines, sinks.parquet_files(spark, folder + "/parts", lines.schema))
    held_parts = sinks.read_parquet_files(spark, folder + "/parts", "line_id BIGINT, line STRING")
    lengths = Measure(Counter, count_length, operator.add)
    measured = write_measured(lines, sinks.parquet_files(spark, folder + "/measured", lines.schema), lengths)
    observed = write_observed(flaky, {"n": F.count(F.lit(1)), "total": F.lit(20) + F.sum("id")}, folder + "/copy")
    print(
        json.dumps(
            {
                "row_sink": held_rows.count(),
                "row_sink_distinct": held_rows.distinct().count(),
                "partition_sink": held_parts.count(),
                "partition_sink_distinct": held_parts.distinct().count(),
                "lengths": sorted(measured.items()),
                "observed_n": observed["n"],
                "observed_total": observed["total"],
                "copy": spark.read.parquet(folder + "/copy").count(),
            }
        )
    )
    spark.stop()


if __name__ == "__main__":
    main()
