"""Packing, token counts, SentencePiece and ORC files, against the libraries and brute force."""

from __future__ import annotations

import os
import random
import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelson.llm import packing, pieces, sections, token_store
from keelson.llm.tokens import ByteTokens, WordTokens

SIGNS = ["ab ", " \n\ta'sé.,!1Ωß́ ‍<|>", "the andingerouion ", "İıŁłǅÀß­¼²ªµ·'sdtremvl. \x1d\x85ŉ", "=-*.  "]


def _odd_texts(count: int) -> list[str]:
    rng = random.Random(6)
    made = ["".join(rng.choices(rng.choice(SIGNS), k=rng.randint(1, 40))) for _ in range(count)]
    return ["", " ", " " * 40 + "x", "日本 語", "<0x0A> <s> </s>", "\x00 a", "a" * 3000, "🙂👩‍👩‍👧", *made]


@pytest.mark.parametrize("kind,file", [(ByteTokens, "byte_bpe_50k.json"), (WordTokens, "word_bpe_49k.json")])
def test_ids_equal_the_library(tokenizers, kind, file) -> None:
    path = os.path.join(tokenizers, file)
    encode, library = kind(path).encoder(), Tokenizer.from_file(path)
    for text in [*_odd_texts(2000), "<|endoftext|> x<|endoftext|>y"]:
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_texts_encoded_together_equal_the_library(tokenizers) -> None:
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    encode, library = WordTokens(path).batch_encoder(), Tokenizer.from_file(path)
    texts = [*_odd_texts(2000), None, "<|endoftext|> x<|endoftext|>y", "日本 語", ""]
    ids, ends = encode(pa.array(texts, pa.string()).slice(1))
    assert [part.tolist() for part in np.split(ids, ends)] == [*(library.encode(t or "", add_special_tokens=False).ids for t in texts[1:]), []]
    assert [len(x) for x in encode(pa.array([], pa.string()))] == [0, 0]


def test_pieces_equal_the_library(spark, tokenizers, docs) -> None:
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    model, library = pieces.PieceModel.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    encode = model.encoder()
    for text in _odd_texts(5000):
        assert encode(text).tolist() == library.encode(text), repr(text)
    for row in docs.select("text", pieces.encoded_column(F.col("text"), model).alias("c")).collect():
        ids = library.encode(row["text"] or "", add_eos=True)
        assert row["c"]["ids"] == ids and row["c"]["decoded"] == library.decode(ids)


def test_plan_places_every_piece_without_gaps() -> None:
    for seed in range(150):
        rng = random.Random(seed)
        capacity = rng.choice([10, 64, 1024])
        counts: dict[int, int] = defaultdict(int)
        for _ in range(rng.choice([0, 1, 5, 100, 2000])):
            counts[rng.choice([rng.randint(1, capacity), capacity // 2, capacity // 3])] += rng.choice([1, 7])
        filled, given = defaultdict(list), defaultdict(int)
        for rule in packing.plan(counts, capacity):
            assert rule.first == given[rule.length]
            given[rule.length] = rule.last
            for k in range(rule.last - rule.first):
                filled[rule.sequence + k // rule.each].append((rule.offset + k % rule.each * rule.length, rule.length))
        assert given == counts
        for placed in filled.values():
            ends = np.cumsum([n for _, n in sorted(placed)])
            assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= capacity
        rooms: list[int] = []  # the same by one piece at a time, from the longest down, where least room remains
        for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
            room = min((r for r in rooms if r >= length), default=capacity)
            if room in rooms:
                rooms.remove(room)
                rooms.append(room - length)
            else:
                rooms.append(capacity - length)
        assert len(filled) <= len(rooms) * 1.01 + 1


def test_packed_ids_are_the_documents(tokenizers, docs, no_docs) -> None:
    tokens = ByteTokens(os.path.join(tokenizers, "byte_bpe_50k.json"))
    packed = packing.pack(packing.token_pieces(docs, tokens, 2, capacity=64), ["doc_id", "piece"], capacity=64)
    rows = packed.where("doc_id is not null and doc_id <> 9").orderBy("doc_id", "start").collect()
    whole = defaultdict(bytes)
    for r in rows:
        assert r["start"] * 4 == len(whole[r["doc_id"]]) and r["length"] * 4 == len(r["ids"])
        whole[r["doc_id"]] += r["ids"]
    encode = tokens.encoder()
    for r in docs.where("doc_id is not null and doc_id <> 9").collect():
        assert np.frombuffer(whole[r["doc_id"]], "<u4").tolist() == [*encode(r["text"] or "").tolist(), 2]
    assert packing.pack(packing.token_pieces(no_docs, tokens, 2), ["doc_id", "piece"]).count() == 0


@pytest.mark.parametrize("rule", sections.RULES)
def test_line_counts_add_up(tokenizers, docs, rule) -> None:
    tokens = ByteTokens(os.path.join(tokenizers, "byte_bpe_50k.json"))
    totals = {r[0]: r[1] for r in sections.count_lines(docs, tokens, rule=rule).groupBy("doc_id").agg(F.sum("n_tokens")).collect()}
    encode = tokens.encoder()
    for r in docs.where("doc_id <> 9").collect():
        assert totals[r["doc_id"]] == len(encode(r["text"] or ""))


def test_crossing_tokens_follow_the_rule(spark, tokenizers) -> None:
    starts, ends, borders = np.array([0, 2, 7]), np.array([2, 7, 9]), np.array([3, 3, 9])
    assert [sections.attribute(starts, ends, borders, r).tolist() for r in sections.RULES] == [[2, 0, 1], [1, 0, 2], [1, 0, 2]]
    tokens = ByteTokens(os.path.join(tokenizers, "byte_bpe_50k.json"))
    df = spark.createDataFrame([(1, "a title", None), (2, None, "body text here")], "doc_id int, title string, body string")
    counts = sorted((r["doc_id"], r["field"], r["n_tokens"]) for r in sections.count_fields(df, ["title", "body"], tokens).collect())
    assert counts == [(1, 0, 3), (1, 1, 0), (2, 0, 1), (2, 1, 3)]


def test_long_batches_are_encoded_in_parts(monkeypatch) -> None:
    monkeypatch.setattr(token_store, "TEXT_BYTES", 10)
    texts = pa.array(["a" * 4, None, "b" * 30, "", "c" * 7, "d"])
    assert pa.concat_arrays(token_store._parts(texts)).equals(texts)
    assert len(token_store._parts(texts)) == 3 and [len(p) for p in token_store._parts(texts[:0])] == [0]


def test_token_files_round_trip(spark, tokenizers, docs, no_docs) -> None:
    tokens = WordTokens(os.path.join(tokenizers, "word_bpe_49k.json"))
    folder = tempfile.mkdtemp(prefix="keelson-tokens-")
    token_store.write_tokens(docs, f"{folder}/some", tokens, 2)
    encode = tokens.encoder()
    wanted, start = [], 0
    for r in docs.orderBy("doc_id").collect():
        ids = np.append(encode(r["text"] or ""), np.uint32(2)).astype("<u4")
        wanted.append((r["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    stored = token_store.read_tokens(spark, f"{folder}/some")
    assert sorted(map(tuple, token_store.with_starts(stored).collect()), key=lambda r: r[1]) == wanted
    one = token_store.read_tokens(spark, f"{folder}/some", [3])
    assert [r["doc_id"] for r in one.collect()] == [3]
    token_store.write_tokens(no_docs, f"{folder}/none", tokens, 2)
    assert token_store.with_starts(token_store.read_tokens(spark, f"{folder}/none")).count() == 0
