"""Parsers and sinks on small rows built here; malformed inputs below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from keelson.plans import people
from keelson.plans.people import Person
from keelson.sources import sinks
from keelson.sources.delimited import Field, fields_of, split_records, with_parsed_fields
from keelson.sources.gateway import requests, with_request_fields
from keelson.sources.json_lines import PERSON_LAYOUT, person_fields, split_json_records

GOOD = '2026-02-03T11:22:33.456Z gw-a02 10.20.4.17 u=2000000040 "GET /api/v1/cart?q=x HTTP/1.1" 200 1834 37ms "AppShell/3.9 (iOS 19.1)"'


def _gateway(spark, lines):
    return spark.createDataFrame([(i, "gw-x", line) for i, line in enumerate(lines)], "line_id bigint, node string, line string")


def test_gateway_well_formed_and_fields(spark) -> None:
    lines = [
        GOOD,
        GOOD + "\r",
        GOOD + "\r\r",
        GOOD.replace("u=2000000040", "u=-"),
        GOOD.replace("2026-02-03", "2026-02-30"),
        GOOD[:60],
        "",
        GOOD.replace(" 200 ", " 99999999999 "),
        GOOD.replace("gw-a02 ", "gw-a02  "),
        GOOD.replace('"AppShell/3.9 (iOS 19.1)"', '"a"b"'),
        GOOD.replace(" 200 ", " 2147483647 "),
        "\x00\x1b[0m junk",
    ]
    parsed = with_request_fields(_gateway(spark, lines)).orderBy("line_id").collect()
    assert [r["well_formed"] for r in parsed] == [True, True, False, True, False, False, False, False, False, False, True, False]
    first = parsed[0]
    assert first["event_time"] == dt.datetime(2026, 2, 3, 11, 22, 33, 456000)
    assert (first["node_in_line"], first["client_ip"], first["user_id"], first["method"]) == ("gw-a02", "10.20.4.17", 2000000040, "GET")
    assert (first["url"], first["status"], first["bytes"], first["latency_ms"]) == ("/api/v1/cart?q=x", 200, 1834, 37)
    assert first["agent"] == "AppShell/3.9 (iOS 19.1)"
    assert parsed[3]["user_id"] is None
    assert requests(_gateway(spark, lines)).count() == 4


def test_person_csv_by_class(spark) -> None:
    assert fields_of(Person) == [Field("id", "bigint"), Field("name", "string"), Field("age", "int")]
    lines = ["1,zhansan,18", "x,a,1", "1,a", "1,a, 18", "\t2 , lisi ,19\r", "", "3,,20", "4,a,b,5", "5,a,2147483648", "-6,b,-1"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    records, quarantine = split_records(df, fields_of(Person))
    got = {r["line_id"]: (r["id"], r["name"], r["age"]) for r in records.collect()}
    assert got == {0: (1, "zhansan", 18), 3: (1, "a", 18), 4: (2, "lisi", 19), 6: (3, "", 20), 9: (-6, "b", -1)}
    assert sorted(r["line_id"] for r in quarantine.collect()) == [1, 2, 5, 7, 8]


def test_json_records_and_quarantine(spark) -> None:
    lines = [
        '{"id": 1, "name": "a\\u00eb", "age": "42", "tags": [], "address": {"city": "X"}}',
        '{"id": "2", "name": 5, "age": 4.5, "tags": ["a", 1]}',
        "  {\"id\": 3}  ",
        '{"id": 4',
        "",
        "[1]",
        '{"id": 5} x',
        '{"age": null, "address": {"city": "Y", "zip": "07"}, "tags": ["t", null]}',
        '{"ID": 9, "Name": "upper", "address": 5}',
        '{"id": 1} {"id": 2}',
        '{"id": 1}garbage}',
        '{"id": 1}, {"id": 2}',
        '{"id": 1}] {}',
        '{"id": 1, "id": 2}',
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    records, quarantine = split_json_records(df, person_fields(), PERSON_LAYOUT)
    got = {r["line_id"]: tuple(r)[1:] for r in records.collect()}
    assert got[0] == (1, "aë", 42, "X", None, [])
    assert got[1] == (None, None, None, None, None, None)
    assert got[2] == (3, None, None, None, None, None)
    assert got[7] == (None, None, None, "Y", "07", ["t", None])
    assert got[8] == (None, None, None, None, None, None)
    assert sorted(got) == [0, 1, 2, 7, 8]
    assert sorted(r["line_id"] for r in quarantine.collect()) == [3, 5, 6, 9, 10, 11, 12, 13]


def test_json_lines_are_parsed_once(spark, sf0001, capsys) -> None:
    people.people_json_older_than(spark, sf0001).explain()
    assert capsys.readouterr().out.lower().count("parsejson") == 1


def test_separator_is_taken_literally(spark) -> None:
    df = spark.createDataFrame([(1, "7|ann|30")], "line_id bigint, line string")
    row = with_parsed_fields(df, fields_of(people.Person), sep="|").first()
    assert (row["id"], row["name"], row["age"], row["good"]) == (7, "ann", 30, True)


def _recording_store(log: str, fail_on_close: bool = False) -> sinks.Store:
    """Every call on a connection leaves a file in ``log``; made here so that it travels with the task."""

    class Recorder:
        def __init__(self) -> None:
            self.key, self.rows = uuid.uuid4().hex, 0
            self.note("open")

        def note(self, event: str) -> None:
            with open(f"{log}/{event}-{self.key}", "x"):
                pass

        def send(self, row: object) -> None:
            self.rows += getattr(row, "num_rows", 1)

        def commit(self) -> int:
            self.note("commit")
            return self.rows

        def close(self) -> None:
            self.note("close")
            if fail_on_close:
                raise OSError("connection lost")

    def publish(receipts: list) -> None:
        with open(f"{log}/published", "x") as out:
            out.write(str(sum(receipts)))

    return sinks.Store(Recorder, publish)


def _events(log: str, event: str) -> set[str]:
    return {f.split("-")[1] for f in os.listdir(log) if f.startswith(event + "-")}


@pytest.mark.parametrize("send", [sinks.send_rows, sinks.send_partitions])
def test_one_connection_per_partition_empty_ones_included(spark, send) -> None:
    log = tempfile.mkdtemp(prefix="keelson-connections-")
    send(spark.range(0, 3, 1, 5), _recording_store(log))  # three rows in five partitions
    assert len(_events(log, "open")) == 5
    assert _events(log, "open") == _events(log, "commit") == _events(log, "close")
    with open(f"{log}/published") as f:
        assert f.read() == "3"


def test_error_on_close_fails_the_job(spark) -> None:
    log = tempfile.mkdtemp(prefix="keelson-connections-")
    with pytest.raises(Exception, match="connection lost"):
        sinks.send_rows(spark.range(3), _recording_store(log, fail_on_close=True))
    assert "published" not in os.listdir(log)


def test_folder_shows_only_published_files(spark) -> None:
    folder = tempfile.mkdtemp(prefix="keelson-sink-")
    store = sinks.line_files(spark, folder)
    attempts = [store.connect(), store.connect()]
    attempts[0].send(Row(id=1, name="a"))  # an attempt that died after one row
    attempts[0].close()
    for row in (Row(id=1, name="a"), Row(id=2, name=None)):
        attempts[1].send(row)
    store.publish([attempts[1].commit()])
    attempts[1].close()
    back = sinks.read_line_files(spark, folder, "id BIGINT, name STRING")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a"), (2, None)]


def test_parquet_files_round_trip(spark) -> None:
    folder = tempfile.mkdtemp(prefix="keelson-psink-")
    df = spark.range(0, 1000, 1, 7).select(F.col("id").alias("line_id"), F.concat(F.lit("l"), F.col("id")).alias("line"))
    sinks.send_partitions(df, sinks.parquet_files(spark, folder, df.schema))
    back = sinks.read_parquet_files(spark, folder, df.schema)
    assert back.count() == 1000 and back.distinct().count() == 1000
    assert len(sinks.committed_files(spark, folder)) == 7
