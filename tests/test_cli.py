"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

from keelson.__main__ import jobs, main


def test_jobs_are_discovered() -> None:
    found = jobs()
    assert {"word_count", "join_full", "gateway_parse", "json_scan", "top_n"} <= set(found)
    assert "join_one_person" not in found
    assert "parse_log" not in found and "load_people_json" not in found  # these return two tables


def test_runs_a_job_into_a_folder(spark, sf0001, capsys) -> None:
    out = os.path.join(tempfile.mkdtemp(prefix="keelson-cli-"), "top")
    assert main(["top_n", sf0001, "--out", out, "--show", "3"]) == 0
    assert spark.read.parquet(out).count() == 3
    assert "rank" in capsys.readouterr().out


def test_lists_jobs(capsys) -> None:
    assert main(["list"]) == 0
    assert "word_count:" in capsys.readouterr().out
