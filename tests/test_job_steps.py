"""What jobs must do besides returning the right rows: storage, layout and accounting."""

from __future__ import annotations

import glob
import math
import os
import tempfile
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from keelson.plans import archive, corpus, gateway, people, scores
from keelson.sources.tables import read_table


def _out() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="keelson-job-"), "out")


def _part_files(folder: str) -> list[str]:
    return sorted(glob.glob(os.path.join(folder, "part-*.parquet")))


def test_sort_by_key_writes_three_ordered_ranges(spark, sf0001) -> None:
    out = _out()
    result = scores.sort_by_key(spark, sf0001, out=out)
    files = _part_files(out)
    assert len(files) == 3
    positions = [p for f in files for p in pq.read_table(f, columns=["pos"]).column("pos").to_pylist()]
    assert positions == list(range(read_table(spark, sf0001, "score").count()))
    assert result.count() == len(positions)


def test_ranking_is_written_in_rank_order(spark, sf0001) -> None:
    out = _out()
    corpus.ranked_word_count(spark, sf0001, out=out)
    ranks = [r for f in _part_files(out) for r in pq.read_table(f, columns=["rank"]).column("rank").to_pylist()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_word_counts_are_stored(spark, sf0001) -> None:
    out = _out()
    counts = corpus.word_count(spark, sf0001, out=out)
    assert _part_files(out) and counts.agg(F.sum("cnt")).first()[0] > 0


def test_routing_and_layout_jobs(spark, sf0001) -> None:
    assert scores.route_by_key(spark, sf0001).rdd.getNumPartitions() == 3
    spread = gateway.rebalance(spark, sf0001)
    assert spread.rdd.getNumPartitions() == 64
    held = spread.groupBy(F.spark_partition_id().alias("p")).count()
    assert held.count() == 64 and held.agg(F.max("count") - F.min("count")).first()[0] <= 1
    assert corpus.map_partitions_with_index(spark, sf0001).rdd.getNumPartitions() == 4
    compacted = scores.compact(spark, sf0001)
    assert compacted.rdd.getNumPartitions() <= 2


def test_gateway_parse_accounts_for_every_row(spark, sf0001) -> None:
    out = _out()
    records, quarantine = gateway.parse_log(spark, sf0001, out=out)
    total = read_table(spark, sf0001, "gateway_lines").count()
    assert records.count() + quarantine.count() == total
    assert records.join(quarantine, "line_id").count() == 0
    assert quarantine.where(F.col("line") == "").count() > 0


def test_json_scan_quarantines_non_objects(spark, sf0001) -> None:
    records, quarantine = people.load_people_json(spark, sf0001, out=_out())
    lines = read_table(spark, sf0001, "person_json")
    empty = lines.where(F.col("line") == "").count()
    assert records.count() + quarantine.count() + empty == lines.count()


def test_people_text_quarantine(spark, sf0001) -> None:
    records, quarantine = people.parse_people_text(spark, sf0001, out=_out())
    assert records.count() + quarantine.count() == read_table(spark, sf0001, "person_lines").count()


def test_observed_counts_come_with_a_copy(spark, sf0001) -> None:
    out = _out()
    n = gateway.observed_line_count(spark, sf0001, out=out).first()["n"]
    assert n == read_table(spark, sf0001, "gateway_lines").count() == spark.read.parquet(out).count()
    seeded_out = _out()
    total = scores.score_total_with_seed(spark, sf0001, out=seeded_out).first()["total"]
    copied = spark.read.parquet(seeded_out)
    assert total == 20 + copied.agg(F.sum("score")).first()[0]
    assert copied.count() == read_table(spark, sf0001, "score").count()


def test_cached_count_releases_its_copy(spark, sf0001) -> None:
    rows = gateway.cached_line_count(spark, sf0001).collect()
    assert [r["pass"] for r in rows] == [1, 2] and rows[0]["cnt"] == rows[1]["cnt"]
    assert rows[0]["cnt"] == read_table(spark, sf0001, "gateway_lines").count()


def test_sinks_hold_each_row_once(spark, sf0001) -> None:
    folder = _out()
    held = scores.row_sink(spark, sf0001, folder=folder)
    assert held.count() == held.select("id").distinct().count() == read_table(spark, sf0001, "person").count()
    pfolder = _out()
    stored = people.partition_sink(spark, sf0001, folder=pfolder)
    assert stored.count() == read_table(spark, sf0001, "person_json").count()


def test_parsers_by_schema_and_age_groups_store_quarantine(spark, sf0001) -> None:
    out = _out()
    records = people.people_text_by_schema(spark, sf0001, out=out)
    quarantine = spark.read.parquet(out).where("outcome = 'quarantine'")
    assert records.count() + quarantine.count() == read_table(spark, sf0001, "person_lines").count()
    json_out = _out()
    groups = people.people_json_age_groups(spark, sf0001, out=json_out)
    stored = spark.read.parquet(json_out)
    assert groups.agg(F.sum("gg")).first()[0] == stored.where("outcome = 'record'").count()
    lines = read_table(spark, sf0001, "person_json")
    assert stored.count() + lines.where(F.col("line") == "").count() == lines.count()


def test_archive_loaded_again_stays_the_same(spark, sf0001) -> None:
    folder = _out()
    log = read_table(spark, sf0001, "gateway_lines")
    archive.add_delivery(log, folder)
    once = archive.read_archive(spark, folder).count(), spark.read.parquet(f"{folder}/quarantine").count()
    archive.add_delivery(log, folder)
    assert once == (archive.read_archive(spark, folder).count(), spark.read.parquet(f"{folder}/quarantine").count())
    assert min(once) > 0


def test_search_index_matches_plain_count(spark, sf0001) -> None:
    lines = read_table(spark, sf0001, "text_lines").select("path", "line").collect()
    counts = Counter()
    for r in lines:
        text = unicodedata.normalize("NFC", (r["line"] or "").lower())
        kept = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text)
        counts.update((term, r["path"]) for term in kept.split(" ") if term)
    files, with_term = len({r["path"] for r in lines}), Counter(term for term, _ in counts)
    got = {(r["term"], r["path"]): (r["cnt"], r["weight"]) for r in corpus.corpus_search_index(spark, sf0001).collect()}
    assert {k: v[0] for k, v in got.items()} == counts
    assert all(abs(w - n * math.log(files / with_term[term])) < 1e-9 for (term, _), (n, w) in got.items())
