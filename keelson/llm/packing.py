"""Packing tokenised documents into sequences of fixed length, with as few sequences as possible.

Documents longer than a sequence are cut into full pieces; only the first piece may be shorter. The
rest is bin packing, and as lengths are whole numbers up to the capacity, the whole corpus is
described by how many pieces have each length. That table has as many rows as a sequence has
tokens, whatever the size of the corpus, so the plan is made from it in one place:

* pieces above a third of the capacity fit at most twice into a sequence; from the longest down,
  each takes the longest partner that still fits;
* shorter pieces, from the longest down, go where the least room remains after them.

Equal pieces are handled together, so the plan is a short list of rules "pieces number a to b of
length n go to sequences from s on, at offset o". Pieces are numbered in the cluster, by ranges of
(length, document, piece), and look up their rule in the broadcast plan.

Defined results for odd input: a null or empty text is a document of the end token only. Repeated
rows are packed each on their own. An empty table needs no sequence.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.rows import column
from keelson.llm.tokens import ByteTokens
from keelson.operators.ordering import with_gap_free_index


class Rule(NamedTuple):
    """Pieces ``first`` to ``last`` (exclusive) of one length: ``each`` per sequence, side by side from ``offset`` on."""

    length: int
    first: int
    last: int
    each: int
    sequence: int
    offset: int


class Bins(NamedTuple):
    """``count`` sequences with equal room, numbered from ``sequence`` on."""

    sequence: int
    count: int


def plan(counts: Mapping[int, int], capacity: int) -> list[Rule]:
    """Rules that place every piece, given how many there are of each length."""
    left = {n: c for n, c in counts.items() if c}
    given = dict.fromkeys(left, 0)
    rules: list[Rule] = []
    rooms: dict[int, list[Bins]] = {}
    sequences = 0

    def place(length: int, each: int, bins: Bins, offset: int, pieces: int) -> None:
        rules.append(Rule(length, given[length], given[length] + pieces, each, bins.sequence, offset))
        given[length] += pieces
        left[length] -= pieces
        if room := capacity - offset - each * length:
            rooms.setdefault(room, []).append(bins)

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        fits = bisect.bisect_right(large, capacity - longest)
        partner = large[fits - 1] if fits else None
        if partner == longest and left[longest] == 1:
            partner = large[fits - 2] if fits > 1 else None
        if partner is None:
            bins = Bins(sequences, left[longest])
            place(longest, 1, bins, 0, bins.count)
        elif partner == longest:
            bins = Bins(sequences, left[longest] // 2)
            place(longest, 2, bins, 0, 2 * bins.count)
        else:
            bins = Bins(sequences, min(left[longest], left[partner]))
            rules.append(Rule(longest, given[longest], given[longest] + bins.count, 1, sequences, 0))
            given[longest] += bins.count
            left[longest] -= bins.count
            place(partner, 1, bins, longest, bins.count)
        sequences += bins.count
        large = [n for n in large if left[n]]

    for length in sorted((n for n in left if left[n]), reverse=True):
        while left[length]:
            room = min((r for r in rooms if r >= length), default=None)
            if room is None:
                room, added = capacity, -(-left[length] // (capacity // length))
                rooms[room] = [Bins(sequences, added)]
                sequences += added
            bins = rooms[room].pop()
            if not rooms[room]:
                del rooms[room]
            each = min(room // length, left[length])
            full = min(bins.count, left[length] // each)
            place(length, each, Bins(bins.sequence, full), capacity - room, full * each)
            if full < bins.count:  # sequences with the same room that were not needed, or not in full
                rooms.setdefault(room, []).append(Bins(bins.sequence + full, bins.count - full))
    return rules


def pack(pieces: DataFrame, order_by: list[str], length_col: str = "length", capacity: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece goes.

    ``order_by`` names columns that tell pieces of equal length apart.
    """
    spark = pieces.sparkSession
    order = [column(length_col), *[column(c) for c in order_by]]
    placed = with_gap_free_index(pieces, order, pieces.columns, "_place")
    counts = {r[0]: r[1] for r in placed.groupBy(column(length_col)).agg(F.count(F.lit(1))).collect()}
    if wrong := [n for n in counts if n is None or not 0 < n <= capacity]:
        raise ValueError(f"lengths must be from 1 to {capacity}, not {wrong[:3]}")
    before, shorter = {}, 0
    for length in sorted(counts):
        before[length] = shorter
        shorter += counts[length]
    rules = [(r.length, before[r.length] + r.first, before[r.length] + r.last, r.each, r.sequence, r.offset) for r in plan(counts, capacity)]
    schema = "_length long, _first long, _last long, _each long, _sequence long, _offset long"
    table = F.broadcast(spark.createDataFrame(rules, schema))
    at = F.col("_place")
    joined = placed.join(table, (column(length_col).cast("long") == F.col("_length")) & (at >= F.col("_first")) & (at < F.col("_last")))
    number = at - F.col("_first")
    return joined.select(
        *[column(c) for c in pieces.columns],
        (F.col("_sequence") + F.floor(number / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + number % F.col("_each") * F.col("_length")).alias("offset"),
    )


def pieces_column(text: Column, tokens: ByteTokens, end_id: int, capacity: int = 1024) -> Column:
    """For each text an array of ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit)."""

    @F.arrow_udf("array<struct<piece:int,start:bigint,length:bigint,ids:binary>>")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]))
        encode = tokens.encoder()
        for texts in batches:
            rows = []
            for text in texts:
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows.append([{"piece": k, "start": a, "length": b - a, "ids": ids[a:b].tobytes()} for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))])
            yield pa.array(rows, kind)

    return of_texts(text)


def token_pieces(docs: DataFrame, tokens: ByteTokens, end_id: int, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024) -> DataFrame:
    """One row per piece of every document: its id, ``piece``, ``start``, ``length`` and ``ids``."""
    pieces = pieces_column(column(text_col).cast("string"), tokens, end_id, capacity)
    return docs.select(column(id_col).alias("doc_id"), F.inline(pieces))
