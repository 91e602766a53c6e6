"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set if it is set in more than half of the hashes (XXH64, seed 42) of the
document's word shingles. Documents whose fingerprints differ in at most ``max_bits`` bits are
linked, and linked documents form a group.

Copies share a fingerprint, so only distinct fingerprints are compared. They are cut into
``max_bits + 2`` blocks: two that are close enough agree in at least two blocks, so joining on
every pair of blocks finds all of them, and the bit distance of each candidate is then checked. A
pair of blocks that very many fingerprints share would yield all pairs among them. Such buckets
go another exact way: fingerprints that differ in up to two bits have a common value one bit away
from both, and at most 65 fingerprints meet at such a value.

Defined results for odd input: a null or wordless text has fingerprint zero and is linked like any
other. Rows without an id are linked but never name a group. Repeated rows are members of one group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import connected_components
from keelson.llm.rows import column, packed, text_or_empty
from keelson.session import ensure_checkpoint_dir

HASH_SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The signed 64-bit fingerprint of one text.

    Bytes methods lower-case A-Z only and split at ASCII white space only, as wanted here.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[s:e], HASH_SEED) for s, e in spans), np.uint64, len(words) - width + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    @F.arrow_udf("long")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return of_texts(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def close_fingerprints(distinct: DataFrame, max_bits: int = 2, crowded: int = 32) -> DataFrame:
    """Edges (a, b) that connect all fingerprints ``fp`` at most ``max_bits`` (1 or 2) bits apart."""
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    size = 64 // (max_bits + 2)
    cuts = [(i * size, 64 if i == max_bits + 1 else (i + 1) * size) for i in range(max_bits + 2)]

    def agree_on(pair: tuple[tuple[int, int], ...]) -> Column:
        mask = sum(((1 << (end - start)) - 1) << start for start, end in pair)
        return F.col("fp").bitwiseAND(F.lit(_signed(mask)).cast("long"))

    keys = [F.struct(F.lit(k).alias("blocks"), agree_on(pair).alias("value")) for k, pair in enumerate(combinations(cuts, 2))]
    buckets = distinct.select("fp", F.inline(F.array(*keys)))
    key = ["blocks", "value"]
    shared = buckets.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sized = buckets.join(shared, key).checkpoint()
    few = sized.where(F.col("n") <= crowded)
    other = few.select(*key, F.col("fp").alias("b"))
    candidates = few.select(*key, F.col("fp").alias("a")).join(other, key).where("a < b")
    near = candidates.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b")

    many = sized.where(F.col("n") > crowded).select("fp").distinct()
    flips = [F.lit(_signed(flip)).cast("long") for flip in [0, *(1 << i for i in range(64))]]
    meeting = many.select("fp", F.explode(F.array(*[F.col("fp").bitwiseXOR(f) for f in flips])).alias("at"))
    if max_bits == 1:  # neighbours of one bit are each other's meeting point
        meeting = meeting.join(many.select(F.col("fp").alias("at")), "at", "left_semi")
    groups = meeting.groupBy("at").agg(F.collect_list("fp").alias("met")).where(F.size("met") > 1)
    starred = groups.select(F.array_min("met").alias("a"), F.explode("met").alias("b")).where("a < b")
    return near.unionAll(starred)


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``id``, ``tag`` (a hash of the text), ``fp`` and ``root`` of every row; rows of one group share ``root``, a fingerprint."""
    ensure_checkpoint_dir(docs.sparkSession)
    text = column(text_col).cast("string")
    prints = docs.select(column(id_col).alias("id"), F.xxhash64(text_or_empty(text_col)).alias("tag"), fingerprint_column(text, shingle).alias("fp"))
    prints = prints.checkpoint()
    roots = connected_components(close_fingerprints(prints.select("fp").distinct(), max_bits))
    joined = prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
    return joined.select("id", "tag", "fp", F.coalesce("root", "fp").alias("root"))


def with_group_ids(groups: DataFrame) -> DataFrame:
    """``groups`` with ``component_id``, the smallest id of the group."""
    ensure_checkpoint_dir(groups.sparkSession)
    groups = groups.checkpoint()
    smallest = groups.groupBy("root").agg(F.min("id").alias("component_id")).checkpoint()
    return groups.join(smallest, "root").drop("root")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each group, unchanged: that with the smallest id (ids before nulls)."""
    groups = simhash_groups(docs, id_col, text_col, shingle, max_bits)
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "tag")).alias("kept"))
    nothing = F.lit(0).cast(groups.schema["id"].dataType)
    kept = first.select("kept.no_id", F.coalesce("kept.id", nothing).alias("id"), "kept.tag")
    no_id, known = column(id_col).isNull(), F.coalesce(column(id_col), nothing)
    rows = packed(docs, no_id=no_id, id=known, tag=F.xxhash64(text_or_empty(text_col)))
    key = ["no_id", "id", "tag"]
    # Rows that repeat both id and text are told apart by nothing; one of them stays.
    return rows.join(kept, key, "left_semi").dropDuplicates(key).select("row.*")
