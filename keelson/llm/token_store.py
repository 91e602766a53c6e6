"""Token ids in ORC files, ordered by document.

Each file holds a range of document ids in ascending order. ORC stores the ids run-length encoded
in stripes that can be read in parallel, with an index of the smallest and largest document id of
every few thousand rows and a Bloom filter on top, so that a look-up of single documents reads
little more than the rows it returns.

Defined results for odd input: a null or empty text has the end id only. Rows without a document id
come first. Repeated ids are kept, next to each other in no promised order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.rows import column
from keelson.llm.tokens import WordTokens

SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"
TEXT_BYTES = 16 << 20  # encoded at once


def ids_column(text: Column, tokens: WordTokens, end_id: int) -> Column:
    @F.arrow_udf("array<int>")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = tokens.batch_encoder()
        for texts in batches:
            found = []
            for part in _parts(texts):
                ids, ends = encode(part)
                ids, ends = np.insert(ids, ends, end_id), np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
                found.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32))))
            yield pa.concat_arrays(found)

    return of_texts(text)


def _parts(texts: pa.Array) -> list[pa.Array]:
    """Slices of about ``TEXT_BYTES``, or single longer texts."""
    read = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    return [texts.slice(a, b - a) for a, b in pairwise([0, *(np.flatnonzero(np.diff(read // TEXT_BYTES)) + 1), len(texts)])]


def write_tokens(docs: DataFrame, folder: str, tokens: WordTokens, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and store the ids in ``folder``, which must be new."""
    texts = docs.select(column(id_col).cast("long").alias("doc_id"), column(text_col).cast("string").alias("text"))
    # Texts are dealt out before they are encoded: finding the ranges reads all rows once more.
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ids = ordered.select("doc_id", ids_column(F.col("text"), tokens, end_id).alias("ids"))
    ids = ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")
    options = {
        "compression": "zstd",
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": "0.01",
        "orc.create.index": "true",
        "orc.row.index.stride": "1000",
    }
    ids.write.options(**options).orc(folder)


def read_tokens(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids``, of all documents or of some."""
    stored = spark.read.schema(SCHEMA).orc(folder)
    return stored if doc_ids is None else stored.where(F.col("doc_id").isin(doc_ids))


def with_starts(stored: DataFrame) -> DataFrame:
    """For each stored document ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    Files are ranges of documents, so a document's start is the total of the files before its own
    and a running total within it. Only the totals of the files meet in one task.
    """

    @F.arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        values, ends = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:], strict=False)], pa.int64())

    rows = stored.select("doc_id", "n_tokens", checksum("ids").alias("ids_crc32"), F.col("_metadata.file_path").alias("file"))
    totals = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_file = Window.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("within", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0))).join(F.broadcast(before), "file")
    return placed.select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
