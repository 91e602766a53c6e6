"""Line dedup, near copies, languages and identifiers, against brute force on small rows."""

from __future__ import annotations

import itertools
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from keelson.llm import components, identifiers, language, line_dedup, simhash


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("frequent_keys", [1, 5000])
def test_line_dedup_matches_brute_force(spark, frequent_keys) -> None:
    rng = random.Random(4)
    lines = ["common line here", "COMMON line here ", "another shared line", "short", "", "ünïcode Line shared", *[f"own line {k:08d}" for k in range(40)]]
    texts = {i: "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 12))) for i in range(60)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    holders: dict[str, set[int]] = {}
    for i, text in texts.items():
        for line in text.split("\n"):
            holders.setdefault(line.strip().lower(), set()).add(i)
    gone = {i: sum(len(k := x.strip().lower()) >= 10 and min(holders[k]) < i for x in t.split("\n")) for i, t in texts.items()}
    found = line_dedup.repeated_line_bitmaps(df, frequent_keys=frequent_keys)
    assert {r["id"]: r["n_dropped"] for r in found.collect()} == {i: n for i, n in gone.items() if n}


def test_line_dedup_odd_rows(docs, no_docs) -> None:
    left = line_dedup.drop_repeated_lines(docs)
    assert left.columns == docs.columns and left.count() == docs.count()
    text = {r["doc_id"]: r["text"] for r in left.collect()}
    assert text[1].endswith("documents.\nshort") and "STANDS" not in text[2] and text[3] == "" and text[4] is None
    assert text[None].startswith("This line") and text[9] and text[8] == ""
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_fingerprint_definition() -> None:
    for text in ["", None, "one", "One two", "a b c d e é\x0b f", "x " * 500]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) & (1 << 64) - 1 == bits


@pytest.mark.parametrize("max_bits", [1, 2])
@pytest.mark.parametrize("crowded", [1, 32])
def test_close_fingerprints_connect_what_brute_force_does(spark, max_bits, crowded) -> None:
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for seed in list(prints)[:8]:
        for _ in range(12):
            prints.add(seed ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    group = {p: p for p in prints}
    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= max_bits:
            old, new = group[a], group[b]
            group.update({p: new for p, g in group.items() if g == old})
    edges = simhash.close_fingerprints(spark.createDataFrame([(s,) for s in signed.values()], "fp long"), max_bits, crowded)
    roots = {r["node"]: r["root"] for r in components.connected_components(edges).collect()}
    for a, b in itertools.combinations(prints, 2):
        together = roots.get(signed[a], signed[a]) == roots.get(signed[b], signed[b])
        assert together == (group[a] == group[b])


def test_components_of_a_long_chain(spark) -> None:
    chain = spark.range(0, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    apart = spark.createDataFrame([(1000, 1001), (1001, 1000), (7, 7), (None, 3)], "a long, b long")
    roots = {r["node"]: r["root"] for r in components.connected_components(chain.unionAll(apart)).collect()}
    assert roots == {k: 0 for k in range(301)} | {1000: 1000, 1001: 1000}


def test_near_copies_leave_one_row_each(docs, no_docs) -> None:
    left = simhash.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert [r["doc_id"] for r in left.orderBy("doc_id").collect()] == [None, 1, 2, 3, 4, 7, 9, 10]
    assert simhash.drop_near_copies(no_docs).count() == 0


def test_near_copies_of_rows_with_text_ids(docs) -> None:
    named = docs.withColumn("doc_id", F.concat(F.lit("a"), F.col("doc_id").cast("string")))
    left = simhash.drop_near_copies(named)
    assert {r["doc_id"] for r in left.collect()} == {None, "a1", "a10", "a2", "a3", "a4", "a7", "a9"}


@pytest.mark.parametrize("missing", ["de", "en", "es", "fr"])
def test_languages_never_learned_are_rejected(spark, sf001, missing) -> None:
    rows = spark.read.parquet(f"{sf001}/documents.parquet").where("text is not null and lang is not null").select("text", "lang").collect()
    held = rows[::5]
    learned = [r for k, r in enumerate(rows) if k % 5 and r["lang"] != missing]
    model = language.fit([r["text"] for r in learned], [r["lang"] for r in learned])
    accepted = {True: [], False: []}
    for r in held:
        accepted[r["lang"] == missing].append(model.predict(r["text"])[2])
    assert sum(accepted[True]) <= 0.1 * len(accepted[True])
    assert sum(accepted[False]) >= 0.99 * len(accepted[False])
    assert model.predict("5² ½ Ⅷ") == ("und", 0.0, False)


def test_language_on_held_out_texts(spark, docs, no_docs) -> None:
    rng = random.Random(2)
    parts = {"aa": ["ka", "tor", "win", "esh"], "bb": ["lu", "mié", "dar", "oño"], "cc": ["kat", "wor", "inn", "sche"]}
    rows = [(k, " ".join("".join(rng.choices(parts[y], k=3)) for _ in range(30)), y) for k in range(600) for y in [rng.choice([*parts])]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(df.where("doc_id < 400"), rows_per_language=100)
    right = [model.predict(text)[0] == y for k, text, y in rows if k >= 400]
    assert sum(right) / len(right) > 0.97
    assert model.predict(None) == model.predict("12 + 3!") == ("und", 0.0, False)
    kept = language.keep_known_languages(docs, language.train(docs))
    assert kept.columns == docs.columns and not {4, 5, 6} & {r["doc_id"] for r in kept.collect()}
    assert language.train(no_docs).predict("some words") == ("und", 0.0, False)


FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_standard_identifiers_match_their_patterns() -> None:
    rng = random.Random(9)
    for _ in range(4000):
        text = "".join(rng.choice(rng.choice(["a@.b-", "0123.", "+1 ()-", "é x"])) for _ in range(rng.randint(0, 40)))
        found = identifiers.standard_spans(text)
        for kind, form in FORMS.items():
            spans = [m.span() for m in re.finditer(form, text)]
            if kind == "ip":
                spans = [s for s in spans if all(int(p) <= 255 for p in text[slice(*s)].split("."))]
            if kind == "phone":
                spans = [s for s in spans if 8 <= len(re.sub("[^0-9]", "", text[slice(*s)])) <= 15]
            assert [s[1:] for s in found if s[0] == kind] == spans, text


def test_contexts_discover_identifiers_of_other_forms(spark, docs, no_docs) -> None:
    """Numbers below are made up for the test."""
    known = [(k, f"some words, my phone: +1 (555) 010-{k:04d} and more words") for k in range(40)]
    df = spark.createDataFrame([*known, (99, "as said, my phone: 555-0177-x9 or the year 2024-2025"), (100, None)], "doc_id long, text string")
    patterns = identifiers.learn_patterns(df)
    assert set(patterns.kinds.values()) == {"phone"}
    masked = {r["doc_id"]: r["m"] for r in identifiers.mask_identifiers(df, patterns).withColumnRenamed("text", "m").collect()}
    assert masked[99] == "as said, my phone: [PHONE] or the year 2024-2025" and masked[100] is None
    assert masked[3] == "some words, my phone: [PHONE] and more words"
    plain = identifiers.learn_patterns(docs)
    row = identifiers.mask_identifiers(docs.where("doc_id = 10"), plain).first()["text"]
    assert row == "write to [EMAIL] or [PHONE], host [IP], card [CARD]"
    assert identifiers.learn_patterns(no_docs).kinds == {}


def test_rare_contexts_count_in_a_large_corpus(spark) -> None:
    """Addresses and numbers below are made up for the test."""
    many = spark.range(0, 400, 1, 8).selectExpr("id doc_id", "array_join(transform(sequence(1, 1000), k -> concat('my mail: u', id, '.', k, '@example.org')), '\n') text")
    few = [(k, f"my badge: +1 (555) 010-{k:04d}") for k in range(1000, 1006)]
    df = many.unionAll(spark.createDataFrame([*few, (2000, "my badge: 555-0177-x9")], "doc_id long, text string"))
    patterns = identifiers.learn_patterns(df)
    assert patterns.kinds == {"my mail: ": "email", "mail: ": "email", "my badge: ": "phone", "badge: ": "phone"}
    found = identifiers.with_identifiers(df.where("doc_id = 2000"), patterns).first()["identifiers"]
    assert [tuple(f) for f in found] == [("phone", 10, 21, False)]


def test_copies_of_a_miss_count_once(spark) -> None:
    """Numbers below are made up for the test."""
    known = [(k, f"my phone: +1 (555) 010-{k:04d}") for k in range(100)]
    copies = [(k, "my phone: none") for k in range(1000, 3000)]
    df = spark.createDataFrame([*known, *copies, (9999, "my phone: 555-0177-x9")], "doc_id long, text string").repartition(8)
    patterns = identifiers.learn_patterns(df)
    assert patterns.kinds == {"my phone: ": "phone", "phone: ": "phone"}
    assert identifiers.mask_identifiers(df.where("doc_id = 9999"), patterns).first()["text"] == "my phone: [PHONE]"
    different = df.withColumn("text", F.when(F.col("text").endswith("none"), F.concat("text", F.lit(" in row "), "doc_id")).otherwise(F.col("text")))
    assert identifiers.learn_patterns(different).kinds == {}


def test_long_words_are_contexts_and_columns_are_replaced(spark) -> None:
    """Numbers below are made up for the test."""
    word = "Telefonverbindungsnummernverzeichnis" * 3
    known = [(k, f"{word}: +1 (555) 010-{k:04d}", 0) for k in range(20)]
    df = spark.createDataFrame([*known, (99, f"see {word}: 555-0177-x9", 0)], "doc_id long, text string, identifiers int")
    patterns = identifiers.learn_patterns(df)
    assert patterns.kinds == {f"{word}: ": "phone"}
    found = identifiers.with_identifiers(df, patterns)
    assert found.columns == df.columns
    assert [f["kind"] for f in found.where("doc_id = 99").first()["identifiers"]] == ["phone"]


def test_values_in_groups_of_digits_are_found_whole(spark) -> None:
    """Numbers below are made up for the test."""
    known = [(k, f"my phone: +1 (555) 010-{k:04d}\nmy card: {card}") for k, card in enumerate(_cards(60))]
    cases = {
        "my phone: 0207 946 0958 or later": "my phone: [PHONE] or later",
        "my phone: 020 7946 0958.": "my phone: [PHONE].",
        "my phone: (020) 7946 0958, 5 rooms": "my phone: [PHONE], 5 rooms",
        "my phone: 0 20 79 46 09 58 5th floor": "my phone: [PHONE] 5th floor",
        "my phone: 020 7946 0958 10.0.0.1": "my phone: [PHONE] [IP]",
        "my phone: 020 7946 0958\n2024": "my phone: [PHONE]\n2024",
        "my phone: 12 or 7946": "my phone: 12 or 7946",
        "my card: 3782 822463 10005 is mine": "my card: [CARD] is mine",
    }
    df = spark.createDataFrame([*known, *enumerate(cases, 1000)], "doc_id long, text string")
    patterns = identifiers.learn_patterns(df)
    assert patterns.kinds == {"my phone: ": "phone", "phone: ": "phone", "my card: ": "card", "card: ": "card"}
    masked = {r["doc_id"]: r["text"] for r in identifiers.mask_identifiers(df.where("doc_id >= 1000"), patterns).collect()}
    assert [masked[k] for k in range(1000, 1000 + len(cases))] == [*cases.values()]


def _cards(count: int) -> list[str]:
    """Made-up card numbers of 16 digits that pass the check sum."""
    stems = [f"4111 1111 {k:04d} 111" for k in range(count)]
    return [next(c for d in range(10) if identifiers.standard_spans(c := f"{stem}{d}")) for stem in stems]
