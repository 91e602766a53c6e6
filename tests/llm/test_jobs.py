"""The jobs over whole tables against plain Python versions and the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from keelson.llm import jobs

KIND_FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(params=["odd"])
def root(request) -> str:
    return request.getfixturevalue(request.param)


def texts(spark, root) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()}


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ids_crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def library(tokenizers: str, name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers, name))
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


def test_repeated_lines(spark, root) -> None:
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    docs = texts(spark, root)
    for i, text in docs.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text in docs.items():
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or i == min(holders[key(x)])]
        want[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert {r[0]: tuple(r)[1:4] for r in jobs.documents_without_repeated_lines(spark, root).collect()} == want


def passes_luhn(digits: str) -> bool:
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_identifiers_of_standard_form(spark, root) -> None:
    want = {}
    for i, text in texts(spark, root).items():
        spans, counts = [], []
        for kind, form in KIND_FORMS.items():
            found = []
            for m in re.finditer(form, text):
                digits = re.sub("[^0-9]", "", m[0])
                fits = {
                    "email": True,
                    "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and passes_luhn(digits),
                    "phone": 8 <= len(digits) <= 15,
                }
                if fits[kind]:
                    found.append(f"{kind}:{m.start()}:{m.end()}")
            spans += found
            counts.append(len(found))
        want[i] = (*counts, sha(",".join(spans)))
    assert {r[0]: tuple(r)[1:6] for r in jobs.document_identifiers(spark, root).collect()} == want


def test_packed_pieces(spark, root, tokenizers) -> None:
    tokenizer = library(tokenizers, "byte_bpe_50k.json")
    places, pieces = defaultdict(list), defaultdict(list)
    for r in jobs.packed_documents(spark, root).collect():
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append(r)
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    total = 0
    for i, text in texts(spark, root).items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        total += len(ids)
        own, at = sorted(pieces[i], key=lambda r: r["piece"]), 0
        for k, r in enumerate(own):
            assert (r["piece"], r["start"], r["ids_crc32"]) == (k, at, ids_crc(ids[at : at + r["length"]]))
            at += r["length"]
        assert at == len(ids) and all(r["length"] == 1024 for r in own[1:])
    assert len(places) <= 1.05 * total / 1024 + 1


def test_fingerprints(spark, root) -> None:
    prints = {}
    for i, text in texts(spark, root).items():
        words = re.findall("[^\x20\x09-\x0d]+", lower(text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    ids = sorted(prints)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if group[a] != group[b] and (prints[a] ^ prints[b]).bit_count() <= 2:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in jobs.document_fingerprints(spark, root).collect()}
    assert got == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_line_tokens(spark, root, tokenizers) -> None:
    tokenizer = library(tokenizers, "byte_bpe_50k.json")
    counted = Counter()
    for r in jobs.line_token_counts(spark, root).collect():
        counted[r["doc_id"]] += r["n_tokens"]
    assert counted == Counter({i: len(tokenizer.encode(t, add_special_tokens=False).ids) for i, t in texts(spark, root).items()})


def test_piece_ids(spark, root, tokenizers) -> None:
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizers, "piece_bpe_32k.model"))
    want = {}
    for i, text in texts(spark, root).items():
        ids = model.encode(text, add_eos=True)
        want[i] = (len(ids), sha(" ".join(map(str, ids))), sha(model.decode(ids)))
    assert {r[0]: tuple(r)[1:4] for r in jobs.piece_round_trip(spark, root).collect()} == want


def test_stored_tokens(spark, root, tokenizers) -> None:
    tokenizer = library(tokenizers, "word_bpe_49k.json")
    want, at = {}, 0
    for i, text in sorted(texts(spark, root).items()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        want[i] = (at, len(ids), ids_crc(ids))
        at += len(ids)
    assert {r[0]: tuple(r)[1:4] for r in jobs.stored_token_ranges(spark, root).collect()} == want


def test_languages(spark, root) -> None:
    docs = texts(spark, root)
    langs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    got = {r["doc_id"]: r for r in jobs.document_languages(spark, root).collect()}
    assert {i: r["held_out"] for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in docs}
    assert all((r["lang_pred"] == "und") == (re.search(r"[^\W\d_]", docs[i]) is None) and 0 <= r["score"] <= 1 for i, r in got.items())
    held = [r["lang_pred"] == langs[i] for i, r in got.items() if r["held_out"] and langs[i] and r["lang_pred"] != "und"]
    assert sum(held) >= 0.97 * len(held)


def test_close_embeddings(spark, root) -> None:
    table = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    name = next(f for f in table[0].__fields__ if isinstance(table[0][f], list))
    unit = {}
    for r in table:
        vector = np.array([np.nan if v is None else v for v in r[name] or [0.0]], np.float64)
        norm = np.linalg.norm(vector)
        if r["label"] is not None and np.isfinite(norm) and norm > 0:
            unit[r["vec_id"]] = (r["label"], vector / norm)
    links = {r["vec_id"]: set() for r in table}
    ids = sorted(unit)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if unit[a][0] == unit[b][0] and unit[a][1] @ unit[b][1] >= 0.93:
                links[a].add(b)
                links[b].add(a)
    want = {}
    for i in sorted(links):
        if i not in want:
            reach, new = {i}, [i]
            while new:
                new = [x for x in links[new.pop()] - reach if not reach.add(x)] + new
            want |= {x: i for x in reach}
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in jobs.close_embeddings(spark, root).collect()}
    assert got == {i: (len(links[i]), want[i], want[i] == i) for i in links}
