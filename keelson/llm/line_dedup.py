"""Removing lines that other documents already hold.

A line's key is the line without surrounding white space and with A-Z lower-cased. A key found in
several documents stays only in the document with the smallest id; short keys always stay.

Only 128-bit hashes of the keys travel. They are range-partitioned and sorted by document and
position, so that one streaming pass over each partition sees the first document of every key
first. The few most frequent keys would fill whole partitions; their first document comes from a
pre-aggregated count instead and is broadcast (at most ``frequent_keys`` rows). What goes back to
the documents is a run-length bitmap of the lines to keep, never text.

Defined results for odd input: a null or empty text is one empty line. A row without an id keeps
all its lines and does not count as a holder. Repeated rows are one document and get the same
decision. An empty table gives an empty table.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.rows import column, packed, text_or_empty
from keelson.session import ensure_checkpoint_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line as it is compared: stripped, with A-Z (and no other letter) in lower case."""
    stripped = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(stripped) == F.char_length(stripped)
    translated = F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(ascii_only, F.lower(stripped)).otherwise(translated)


def _line_hashes(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """(id, tag, pos, h1, h2) of every line long enough to be compared."""
    text = text_or_empty(text_col)
    lines = docs.where(column(id_col).isNotNull()).select(
        column(id_col).alias("id"), F.xxhash64(text).alias("tag"), F.posexplode(F.split(text, "\n")).alias("pos", "line")
    )
    long_enough = lines.where(F.char_length(F.btrim("line", F.lit(WHITE_SPACE))) >= min_chars)
    keyed = long_enough.select("id", "tag", "pos", line_key(F.col("line")).alias("key"))
    return keyed.select("id", "tag", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def repeated_line_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, frequent_keys: int = 5000
) -> DataFrame:
    """Which lines each document keeps, for the documents that lose any.

    Returns ``id``, ``tag`` (a hash of the text), ``n_dropped`` and ``keep``: the bitmap of kept
    lines, run-length encoded as structs of ``start`` and ``length``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashes = _line_hashes(docs, id_col, text_col, min_chars).checkpoint()
    key = ["h1", "h2"]
    frequent = (
        hashes.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"))
        .orderBy(F.desc("n"), *key)
        .limit(frequent_keys)
        .select(*key, "first_id")
    )
    marked = hashes.join(F.broadcast(frequent), key, "left")
    # A key of one document only has that document as its first, so nothing of it is dropped.
    in_frequent = marked.where(F.col("first_id") != F.col("id")).select("id", "tag", "pos")
    ranged = marked.where(F.col("first_id").isNull()).drop("first_id").repartitionByRange(*key)
    by_document = Window.partitionBy(*key).orderBy("id", "pos").rowsBetween(Window.unboundedPreceding, 0)
    streamed = ranged.select("id", "tag", "pos", F.first("id").over(by_document).alias("first_id"))
    in_others = streamed.where(F.col("first_id") != F.col("id")).select("id", "tag", "pos")
    dropped = in_frequent.unionAll(in_others).groupBy("id", "tag").agg(F.sort_array(F.collect_set("pos")).alias("gone"))
    return dropped.select("id", "tag", F.size("gone").cast("long").alias("n_dropped"), _kept_runs(F.col("gone")).alias("keep"))


def _kept_runs(gone: Column) -> Column:
    """Runs of kept lines between the sorted dropped positions; the last run is open-ended."""
    begins = F.concat(F.array(F.lit(0)), F.transform(gone, lambda p: p + 1))
    ends = F.concat(gone, F.array(F.lit(2**31 - 1)))
    runs = F.zip_with(begins, ends, lambda b, e: F.struct(b.alias("start"), (e - b).alias("length")))
    return F.filter(runs, lambda r: r["length"] > 0)


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 10,
    count_cols: tuple[str, str] | None = None,
) -> DataFrame:
    """The documents with the kept lines of ``text_col`` joined again; nothing else changes.

    ``count_cols`` names two extra columns: lines before dropping, and lines dropped.
    """
    bitmaps = repeated_line_bitmaps(docs, id_col, text_col, min_chars)
    text = text_or_empty(text_col)
    rows = packed(docs, id=column(id_col), tag=F.xxhash64(text))
    # The bitmaps are far smaller than the texts, so they are the side to build a hash table from.
    joined = rows.join(bitmaps.hint("shuffle_hash"), ["id", "tag"], "left")
    old = F.col("row").getField(text_col)
    lines = F.split(F.coalesce(old, F.lit("")), "\n")
    kept = F.flatten(F.transform("keep", lambda r: F.slice(lines, r["start"] + 1, r["length"])))
    new = F.when(F.col("keep").isNull(), old).otherwise(F.array_join(kept, "\n"))
    out = [new.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns]
    if count_cols:
        out.append(F.size(lines).cast("long").alias(count_cols[0]))
        out.append(F.coalesce("n_dropped", F.lit(0).cast("long")).alias(count_cols[1]))
    return joined.select(*out)
