"""Finding personal identifiers in text, by their form and by the words around them.

E-mail addresses, IP addresses, payment cards and phone numbers of standard form are found first.
They are the seeds of a bootstrap: the words that stand before many different seeds become
patterns; each pattern's occurrences in the corpus are gathered, and patterns and the values after
them form a graph. Scores travel between both sides: a pattern is as good as the values that follow
it (an occurrence followed by plain words counts as a miss), and a value is as good as its best
pattern. Patterns that end up with a high score also mark values of a form unknown before: those
with at least four digits, which may stand in groups set apart by single spaces.

A pattern must stand before at least ``min_seeds`` different seeds, however large the corpus.
Patterns stay in a table and meet the texts in joins, so any number of them can be tried and used.

Defined results for odd input: a null text holds nothing. Repeated rows count once as evidence: a
pattern is judged by the different values after it, and by the different plain words after it in
each different text. With no seed at all, only the forms are used.
"""

from __future__ import annotations

import hashlib
import re
import string
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.rows import column, packed
from keelson.session import ensure_checkpoint_dir, new_output_folder

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"(?<!\S)[^\s\d]+[^\S\n]")
CONTEXT = re.compile(r"(?<!\S)(?:[^\s\d]+[^\S\n]){1,2}\Z")
NEXT = re.compile(r"\S*")
HOLDS_DIGIT = re.compile(r"(?<=[^\S\n])[^\s\d]*\d")
# One word, and from a digit on over single spaces to further groups that begin and end with a digit.
VALUE = re.compile(r"(?:[\w+(][\w.@+()-]*)?\w(?:(?<=\d)\)?[ \xa0]\(?\d(?:[\w.()-]*\d)?(?!\w))*")

FILTER_BITS = 1 << 25

Span = tuple[str, int, int]


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Looks left and right of each '@', so that long runs of letters are read once only."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield "email", start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def _addresses(text: str) -> Iterator[Span]:
    for run in DOTTED.finditer(text):
        parts = run[0].split(".")
        at = run.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k : k + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in four)):
                yield "ip", at, end
            at = end + 1


def standard_spans(text: str | None) -> list[Span]:
    """(kind, start, end) in code points, by kind and then start."""
    if not text:
        return []
    spans = [*_emails(text), *_addresses(text)]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append(("card", m.start(), m.end()))
    if "+" in text:
        spans += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


@dataclass(frozen=True)
class Patterns:
    """Trusted contexts: a table of the literal words before an identifier, ``context``, and the ``kind`` that follows."""

    contexts: DataFrame

    @property
    def kinds(self) -> dict[str, str]:
        """All of them at once, to look at."""
        return {r["context"]: r["kind"] for r in self.contexts.collect()}


def _contexts(text: str, at: int) -> set[str]:
    """The one and the two whole words before a place."""
    size = 64
    while size < at and len(text[at - size : at].split()) < 3:  # the first one may be cut
        size *= 2
    words = CONTEXT.search(text[max(0, at - size) : at])
    return {words[0], words[0][re.search(r"\S+\s\Z", words[0]).start() :]} if words else set()


def _value_end(text: str, at: int, standard: list[int]) -> int | None:
    """Where the value of any form that begins at a place ends: before the next of the ``standard`` starts."""
    found = VALUE.match(text, at)
    k = bisect_right(standard, at)
    if found and k < len(standard) and standard[k] < found.end():
        gap = max(text.rfind(blank, at, standard[k]) for blank in " \xa0")
        found = VALUE.match(text, at, gap) if gap > at else found
    return found.end() if found and sum(map(str.isdigit, found[0])) >= 4 else None


def all_spans(text: str | None, revealed: list[Span]) -> list[Span]:
    """Standard spans, and those of the revealed ones that overlap none before them."""
    spans = standard_spans(text)
    taken = sorted((s, e) for _, s, e in spans)
    for kind, start, end in revealed:
        if all(e <= start or s >= end for s, e in taken):
            spans.append((kind, start, end))
            taken.append((start, end))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def _evidence(docs: DataFrame, text_col: str) -> DataFrame:
    """(context, kind, value) of the standard identifiers, for the one and two words before each."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in map(pa.StringScalar.as_py, batch.column(0)):
                for kind, start, end in standard_spans(text):
                    rows += [(context, kind, text[start:end]) for context in _contexts(text, start)]
            yield _batch(rows, ["context", "kind", "value"], [pa.string()] * 3)

    return docs.select(column(text_col).cast("string")).mapInArrow(seeds, "context string, kind string, value string")


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _filter(hashes: DataFrame) -> bytes:
    """A Bloom filter of strings by their ``hash``. Its size is fixed: of more strings, it rules out less."""
    bit = hashes.select(F.pmod("hash", F.lit(FILTER_BITS)).alias("bit"))
    words = bit.groupBy(F.expr("bit div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("word")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, "<i8")
    bits[words["at"].to_numpy()] = words["word"].to_numpy()
    return bits.tobytes()


def _may_hold(bits: bytes, string: str) -> bool:
    bit = xxhash.xxh64_intdigest(string.encode(), 42) % FILTER_BITS
    return bool(bits[bit >> 3] >> (bit & 7) & 1)


def _followers(docs: DataFrame, text_col: str, contexts: DataFrame) -> DataFrame:
    """(context, value, n): what follows each context in different texts, null for plain words; summed per batch.

    The filter lets some other words pass as contexts, too.
    """
    known = _filter(contexts.select(F.xxhash64("context").alias("hash")))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            passed: dict[str, bool] = {}
            for text in filter(None, map(pa.StringScalar.as_py, batch.column(0))):
                standard = {start: end for _, start, end in standard_spans(text)}
                starts = sorted(standard)
                missed = set()
                before, end = "", -1
                for found in WORD.finditer(text):
                    word, at = found[0], found.end()
                    if word not in passed:
                        passed[word] = _may_hold(known, word)
                    if passed[word]:  # two words are a context only if the second alone is one
                        value_end = standard.get(at) or _value_end(text, at, starts)
                        both = [before + word] if found.start() == end and _may_hold(known, before + word) else []
                        for context in [word, *both]:
                            if value_end:
                                counts[context, text[at:value_end]] = 1
                            else:
                                missed.add((context, NEXT.match(text, at)[0]))
                    before, end = word, at
                counts.update((context, None) for context, _ in missed)
            yield _batch([(*k, n) for k, n in counts.items()], ["context", "value", "n"], [pa.string()] * 2 + [pa.int64()])

    return docs.select(column(text_col).cast("string")).distinct().mapInArrow(counted, "context string, value string, n bigint")


def learn_patterns(docs: DataFrame, text_col: str = "text", min_seeds: int = 5, trust: float = 0.9, rounds: int = 3) -> Patterns:
    """Bootstrap the contexts that reliably announce an identifier."""
    ensure_checkpoint_dir(docs.sparkSession)
    seeds = _evidence(docs, text_col).distinct().checkpoint()
    by_context = seeds.groupBy("context", "kind").agg(F.count(F.lit(1)).alias("seeds"))
    # Of the kinds that one context announces, the most frequent is taken.
    main = by_context.where(F.col("seeds") >= min_seeds).groupBy("context").agg(F.max_by("kind", F.struct("seeds", "kind")).alias("kind"))
    contexts = main.checkpoint()
    if contexts.isEmpty():
        return Patterns(contexts)

    # A value counts once for its context, plain words in each text.
    counted = F.when(F.col("value").isNull(), F.sum("n")).otherwise(F.lit(1))
    followers = _followers(docs, text_col, contexts).groupBy("context", "value").agg(counted.alias("n"))
    graph = followers.join(contexts, "context", "left_semi").checkpoint()
    known = seeds.select("value").distinct().withColumn("seed", F.lit(1.0))
    edges = graph.where("value is not null").select("context", "value")
    totals = graph.groupBy("context").agg(F.sum("n").alias("total"))
    values = edges.select("value").distinct().join(known, "value", "left").select("value", F.coalesce("seed", F.lit(0.0)).alias("score"))
    for _ in range(rounds):
        earned = edges.join(values, "value").groupBy("context").agg(F.sum("score").alias("earned"))
        judged = earned.join(totals, "context").select("context", (F.col("earned") / (F.col("total") + 0.5)).alias("trust")).checkpoint()
        offers = edges.join(judged, "context").groupBy("value").agg(F.max("trust").alias("offer"))
        values = values.join(offers, "value").select("value", F.greatest("score", "offer").alias("score")).checkpoint()
    return Patterns(contexts.join(judged.where(F.col("trust") >= trust), "context").select("context", "kind").checkpoint())


def _revealed(docs: DataFrame, text_col: str, patterns: Patterns) -> DataFrame:
    """Each row as ``row``, its ``text``, and ``revealed``: what follows trusted contexts in it, by place."""

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in filter(None, map(pa.StringScalar.as_py, batch.column(0))):
                starts = sorted(start for _, start, _ in standard_spans(text))
                places = ((m.start(), _contexts(text, m.start())) for m in HOLDS_DIGIT.finditer(text))
                found = [(context, at, end) for at, before in places if before and (end := _value_end(text, at, starts)) for context in before]
                key = hashlib.sha256(text.encode()).hexdigest() if found else None
                rows += [(key, *f) for f in found]
            yield _batch(rows, ["key", "context", "start", "end"], [pa.string()] * 2 + [pa.int64()] * 2)

    text = column(text_col).cast("string")
    if patterns.contexts.isEmpty():
        return packed(docs, text=text, revealed=F.lit(None).cast("array<struct<start:bigint,end:bigint,words:int,kind:string>>"))
    places = docs.select(text).mapInArrow(values, "key string, context string, start bigint, end bigint").join(patterns.contexts, "context")
    # Where both contexts of a place are trusted, the shorter one names the kind.
    place = F.struct("start", "end", F.length("context").alias("words"), "kind")
    # Stored first, so that its size is known: the texts themselves are moved only if it is large.
    folder = new_output_folder(docs.sparkSession, "revealed")
    places.groupBy("key").agg(F.sort_array(F.collect_set(place)).alias("revealed")).write.parquet(folder)
    return packed(docs, text=text, key=F.sha2(text, 256)).join(docs.sparkSession.read.parquet(folder), "key", "left")


def _spans(text: pa.StringScalar, revealed: pa.ListScalar) -> list[Span]:
    return all_spans(text.as_py(), [(r["kind"], r["start"], r["end"]) for r in revealed.as_py() or []])


def with_identifiers(docs: DataFrame, patterns: Patterns, text_col: str = "text", into: str = "identifiers") -> DataFrame:
    """Adds an array of ``kind``, ``start``, ``end`` and ``standard`` (found by its form) to each row.

    A column named ``into`` is replaced.
    """

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint,standard:boolean>>")
    def of_texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind_of = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("standard", pa.bool_())]))
        for texts, revealed in batches:
            rows = []
            for text, more in zip(texts, revealed, strict=True):
                standard = set(standard_spans(text.as_py())) if more.is_valid else None
                rows.append([{"kind": k, "start": s, "end": e, "standard": standard is None or (k, s, e) in standard} for k, s, e in _spans(text, more)])
            yield pa.array(rows, kind_of)

    others = [F.col("row").getField(c).alias(c) for c in docs.columns if c != into]
    return _revealed(docs, text_col, patterns).select(*others, of_texts("text", "revealed").alias(into))


def mask_identifiers(docs: DataFrame, patterns: Patterns, text_col: str = "text") -> DataFrame:
    """The rows with every identifier in the text replaced by its kind in brackets; null stays null."""

    @F.arrow_udf("string")
    def of_texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, revealed in batches:
            yield pa.array([mask(t.as_py(), _spans(t, more)) for t, more in zip(texts, revealed, strict=True)], pa.string())

    masked = of_texts("text", "revealed")
    return _revealed(docs, text_col, patterns).select(*[(masked if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns])


def mask(text: str | None, spans: list[Span]) -> str | None:
    """Spans may overlap (a card number inside a phone number); what they cover is replaced once."""
    if not spans:
        return text
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
