"""Token counts of the sections of a text, or of several fields, that are encoded as one.

Encoding each section alone would cut tokens at its borders and count too many. So the whole text
is encoded once, each token's character span is derived from the bytes it stands for, and spans are
joined to the sections by their borders. A token that crosses a border goes by an explicit rule:

* ``first``: to the section with its first character;
* ``last``: to the section with its last character;
* ``most``: to the section with most of its characters, and of equal ones to the earliest.

The counts of a text always add up to its number of tokens.

Defined results for odd input: a null or empty text has one empty section without tokens. Empty
sections have none either. Repeated rows are counted each on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.rows import column, text_or_empty
from keelson.llm.tokens import ByteTokens

RULES = ("first", "last", "most")


def token_spans(text: str, ids: np.ndarray, byte_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character of each token, and the one after its last; both hold it if a token is part of a character."""
    ends = np.cumsum(byte_lengths[ids])
    starts = ends - byte_lengths[ids]
    if text.isascii():
        return starts, ends
    leads = (np.frombuffer(text.encode("utf-8", "replace"), np.uint8) & 0xC0) != 0x80
    character = np.cumsum(leads) - 1
    return character[starts], character[ends - 1] + 1


def attribute(starts: np.ndarray, ends: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section; section k ends before character ``borders[k]``."""
    first = np.searchsorted(borders, starts, side="right")
    last = np.searchsorted(borders, ends - 1, side="right")
    owner = {"first": first, "last": last}.get(rule)
    if owner is None:
        owner = first.copy()
        edges = np.concatenate(([0], borders))
        for token in np.flatnonzero(last > first):
            sections = np.arange(first[token], last[token] + 1)
            shares = np.minimum(edges[sections + 1], ends[token]) - np.maximum(edges[sections], starts[token])
            owner[token] = sections[shares.argmax()]
    return np.bincount(owner, minlength=len(borders))


def section_counts_column(text: Column, lengths: Column, tokens: ByteTokens, rule: str = "first") -> Column:
    """Tokens of each section of a text, given the sections' lengths in characters, which add up to the text's."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    @F.arrow_udf("array<bigint>")
    def of_texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encode, byte_lengths = tokens.encoder(), tokens.lengths()
        for texts, sections in batches:
            rows = []
            for t, s in zip(texts, sections, strict=True):
                text = t.as_py() or ""
                spans = token_spans(text, encode(text), byte_lengths)
                rows.append(attribute(*spans, np.cumsum(s.values.to_numpy(zero_copy_only=False), dtype=np.int64), rule))
            yield pa.array(rows, pa.list_(pa.int64()))

    return of_texts(text, lengths)


def count_lines(docs: DataFrame, tokens: ByteTokens, id_col: str = "doc_id", text_col: str = "text", rule: str = "first") -> DataFrame:
    """``doc_id``, ``line`` (from 0), its ``length`` in characters and ``n_tokens``; a line break belongs to the line it ends."""
    text = text_or_empty(text_col)
    lines = F.split(text, "\n")
    lengths = F.transform(lines, lambda line, k: F.char_length(line) + F.when(k < F.size(lines) - 1, 1).otherwise(0))
    return _exploded(docs, text, lengths, "line", tokens, id_col, rule)


def count_fields(docs: DataFrame, fields: list[str], tokens: ByteTokens, id_col: str = "doc_id", separator: str = "\n", rule: str = "first") -> DataFrame:
    """The same for several text columns that are encoded as one; ``field`` is the place in ``fields``.

    The separator belongs to the field before it. A null field is empty.
    """
    text = F.concat_ws(separator, *map(text_or_empty, fields))
    breaks = [len(separator)] * (len(fields) - 1) + [0]
    lengths = F.array(*[F.char_length(text_or_empty(f)) + n for f, n in zip(fields, breaks, strict=True)])
    return _exploded(docs, text, lengths, "field", tokens, id_col, rule)


def _exploded(docs: DataFrame, text: Column, lengths: Column, name: str, tokens: ByteTokens, id_col: str, rule: str) -> DataFrame:
    sized = docs.select(column(id_col).alias("doc_id"), text.alias("text"), lengths.alias("lengths"))
    counted = sized.select("doc_id", "lengths", section_counts_column(F.col("text"), F.col("lengths"), tokens, rule).alias("counts"))
    rows = counted.select("doc_id", F.posexplode(F.arrays_zip("lengths", "counts")).alias(name, "section"))
    return rows.select("doc_id", name, F.col("section.lengths").alias("length"), F.col("section.counts").alias("n_tokens"))
