"""Streams over files written here in arrival order, stopped and restarted from their checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter


from keelson.streaming import gateway as gateway_streams
from keelson.streaming import words as word_streams

LINES = ["a b  ", " a  b", "", "  ", "b c", "a\tb", "c c c", "", "z"]


def _arrive(spark, rows, schema, folder) -> None:
    for row in rows:  # one file per arrival, written one after another
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(folder)


def _expected_words(lines):
    out = Counter()
    for line in lines:
        if line == "":
            out[""] += 1
            continue
        pieces = line.split(" ")
        while pieces and pieces[-1] == "":
            pieces.pop()
        out.update(pieces)
    return dict(out)


def test_word_counts_survive_restart(spark) -> None:
    base = tempfile.mkdtemp(prefix="keelson-stream-")
    schema = "line_id bigint, line string"
    rows = list(enumerate(LINES))
    for batch in (rows[:4], rows[4:]):
        _arrive(spark, batch, schema, f"{base}/in")
        source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/in")
        word_streams.start_word_counts(source, f"{base}/table", f"{base}/ck").awaitTermination()
    got = {r["word"]: r["cnt"] for r in word_streams.read_word_counts(spark, f"{base}/table").collect()}
    assert got == _expected_words(LINES)


def test_old_updates_are_merged(spark) -> None:
    base = tempfile.mkdtemp(prefix="keelson-merge-")
    schema = "line_id bigint, line string"
    rows = list(enumerate(LINES + LINES[:4]))
    for batch in (rows[:3], rows[3:]):  # batches 0 to 2, then 3 to 12
        _arrive(spark, batch, schema, f"{base}/in")
        source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/in")
        word_streams.start_word_counts(source, f"{base}/table", f"{base}/ck", merge_every=2).awaitTermination()
    got = {r["word"]: r["cnt"] for r in word_streams.read_word_counts(spark, f"{base}/table").collect()}
    assert got == _expected_words(LINES + LINES[:4])
    kept = sorted(int(f.split("=")[1]) for f in os.listdir(f"{base}/table") if f.startswith("batch_id="))
    assert kept == [0, 1, 2, 10, 11, 12]  # the first run's, and those since the last merge but one


def _line(ts: dt.datetime, status: int) -> str:
    stamp = ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}Z"
    return f'{stamp} gw-a01 10.0.0.1 u=- "GET /x HTTP/1.1" {status} 10 5ms "t"'


def test_parse_stream_writes_each_line_once_across_restart(spark) -> None:
    base = tempfile.mkdtemp(prefix="keelson-pstream-")
    t0 = dt.datetime(2026, 1, 1, 0, 0, 0)
    lines = [_line(t0, 200), "broken", _line(t0, 500) + "\r", "", _line(t0, 404)]
    schema = "line_id bigint, node string, path string, received_at timestamp, line string"
    rows = [(i, "gw-a01", "p", t0, line) for i, line in enumerate(lines)]
    for batch in (rows[:2], rows[2:]):
        _arrive(spark, batch, schema, f"{base}/in")
        source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/in")
        gateway_streams.start_parse(source, f"{base}/rec", f"{base}/bad", f"{base}/ck").awaitTermination()
    parsed = sorted(r["line_id"] for r in gateway_streams.read_parsed(spark, f"{base}/rec").collect())
    bad = sorted(r["line_id"] for r in gateway_streams.read_quarantine(spark, f"{base}/bad").collect())
    assert parsed == [0, 2, 4] and bad == [1, 3]


def test_status_windows_count_within_lateness(spark) -> None:
    base = tempfile.mkdtemp(prefix="keelson-wstream-")
    t0 = dt.datetime(2026, 1, 1, 0, 0, 0)
    minutes = [0, 1, 6, 30, 25, 2, 31]  # 2 arrives 28 minutes behind the newest line: may be dropped
    schema = "line_id bigint, node string, path string, received_at timestamp, line string"
    rows = [(i, "gw-a01", "p", t0, _line(t0 + dt.timedelta(minutes=m), 200)) for i, m in enumerate(minutes)]
    for batch in (rows[:3], rows[3:]):
        _arrive(spark, batch, schema, f"{base}/in")
        source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/in")
        gateway_streams.start_status_windows(source, f"{base}/table", f"{base}/ck").awaitTermination()
    got = {(r["window_start"], r["status"]): r["cnt"] for r in gateway_streams.read_status_windows(spark, f"{base}/table", f"{base}/ck").collect()}
    closed = [(r["window_start"], r["status"]) for r in spark.read.parquet(f"{base}/table").collect()]
    assert len(closed) == len(set(closed)) and set(closed) < set(got)  # some closed, each appended once
    assert gateway_streams.read_status_windows(spark, f"{base}/table", f"{base}/ck").count() == len(got)

    def w(m: int) -> dt.datetime:
        return t0 + dt.timedelta(minutes=m)

    assert got[(w(0), 200)] in (2, 3)
    assert got[(w(5), 200)] == 1 and got[(w(25), 200)] == 1 and got[(w(30), 200)] == 2
