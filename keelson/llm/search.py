"""Exact top-k search by BM25 over an inverted index that leaves out blocks of documents by their maxima.

The terms of all documents are stored once, and so are the weighed terms of all queries. Tasks take
the stored documents in shards of bounded size and read the queries in batches, so neither side is
copied or shuffled. A shard keeps posting lists by term. Those of its most frequent terms are laid
out as a matrix with the maximum of each block of documents. The maxima, and the exact sums of all other terms,
bound what any document of a block can score; blocks are visited from the highest bound on, and a
query leaves out those that cannot reach its k-th best score so far. Documents of like words and
size share blocks, which keeps the bounds tight. Term weights use document counts of the whole
table, so the shards' best merge exactly.

The table is searched in parts chosen by chance, each ``GROWTH`` - 1 times as large as all before it
together. Queries enter a part with the k-th best score of the earlier ones. So about
``GROWTH`` * k documents for each query are left to merge after a part, however many shards it has.

Terms are runs of letters, digits and underscores in lower case, compared by a 64-bit hash.

Defined results for odd input: a null or empty text is found by no query, and an empty query finds
nothing. Equal scores are ordered by document id. Repeated rows are found as often as they occur;
queries of equal id are searched for as one text. Rows without an id are left out. An empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.rows import column, ranges
from keelson.session import new_output_folder
from keelson.sources.sinks import full_uri, stored_batches

TERM = re.compile(r"\w+")
K1, B = 1.2, 0.75
SLACK = 1 - 1e-3  # more than single precision can be wrong by; what passes is scored again in double
GROWTH = 4
SMALL_GROUPS = {"parquet.block.size": str(8 << 20)}  # bytes that a reader holds at once
ASKED = "query_id long, terms array<long>, weights array<double>, least float"
FOUND = "query_id long, doc_id long, score double"


def _terms(table: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, terms, times): the different terms of each text, in order of their hashes."""

    @F.arrow_udf("terms array<bigint>, times array<int>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            terms, times = [], []
            for t in texts:
                counts = Counter(TERM.findall((t.as_py() or "").lower()))
                hashes = np.fromiter(map(xxhash.xxh64_intdigest, counts), np.uint64, len(counts)).view(np.int64)
                order = hashes.argsort()
                terms.append(hashes[order])
                times.append(np.fromiter(counts.values(), np.int32, len(counts))[order])
            yield pa.StructArray.from_arrays([pa.array(terms, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int32()))], ["terms", "times"])

    # A filter on what a deterministic function returns would be moved below it, and every text be read twice.
    counted = counted.asNondeterministic()
    rows = table.where(column(id_col).isNotNull())
    found = rows.select(column(id_col).cast("long").alias("id"), counted(column(text_col).cast("string")).alias("found"))
    return found.select("id", "found.*").where(F.size("terms") > 0)


def _gathered(batches: Iterable[pa.RecordBatch], rows: int, terms: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows, or fewer if these hold ``terms`` terms."""
    held, n_rows, n_terms = [], 0, 0
    for batch in batches:
        for at in range(0, len(batch), max(1, rows // 4)):
            part = batch.slice(at, max(1, rows // 4))
            held.append(part)
            n_rows, n_terms = n_rows + len(part), n_terms + len(part["terms"].flatten())
            if n_rows >= rows or n_terms >= terms:
                full, held, n_rows, n_terms = [pa.Table.from_batches(held)], [], 0, 0
                yield full.pop()  # nothing here keeps the rows while they are used
    if n_rows:
        yield pa.Table.from_batches(held)


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values, and where each row's begin and end."""
    whole = lists.combine_chunks()
    return whole.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(whole.value_lengths().to_numpy())])


def _groups(points: np.ndarray, count: int = 8, rounds: int = 4) -> np.ndarray:
    """A group of like rows for each row, by k-means on their directions."""
    points = points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
    centres = points[np.random.default_rng(2).permutation(len(points))[:count]]
    for _ in range(rounds):
        own = (points @ centres.T).argmax(axis=1)
        centres = np.stack([points[own == g].mean(axis=0) if (own == g).any() else centres[g] for g in range(len(centres))])
    return (points @ centres.T).argmax(axis=1)


class _Shard:
    """Posting lists of some documents, with block maxima for the ``frequent`` most frequent terms."""

    def __init__(self, docs: pa.Table, mean_length: float, k: int, frequent: int, block: int):
        kept = _first_copies(docs, k)
        if len(kept) < len(docs):
            docs = docs.take(pa.array(kept))
        terms, self.ends = _flat(docs["terms"])
        times, sizes = _flat(docs["times"])[0].astype(np.float64), np.diff(self.ends)
        lengths = np.add.reduceat(times, self.ends[:-1])
        self.ids, self.k, self.block = docs["id"].to_numpy(), k, block
        self.scores = times * (K1 + 1) / (times + K1 * (1 - B + B * np.repeat(lengths, sizes) / mean_length))
        # Terms are numbered from the most frequent on, so that those looked up most lie together.
        coded = pa.array(terms).dictionary_encode()
        codes, values = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        counts, by_value = np.bincount(codes, minlength=len(values)), np.argsort(values)
        by_count = np.argsort(-counts, kind="stable")
        number = np.empty(len(values), np.int32)
        number[by_count] = np.arange(len(values))
        self.terms, self.number, self.places = values[by_value], number[by_value], number[codes]
        frequent = min(frequent, len(values))
        del terms, times, coded, codes

        doc, dense = np.repeat(np.arange(len(docs), dtype=np.int32), sizes), self.places < frequent
        main = self.places < min(frequent, 256)
        likeness = np.zeros((len(docs), min(frequent, 256)), np.float32)
        likeness[doc[main], self.places[main]] = self.scores[main]
        self.order = np.lexsort((sizes, _groups(likeness)))
        spot = np.empty(len(docs), np.int32)
        spot[self.order] = np.arange(len(docs))
        self.blocks = np.zeros((-(-len(docs) // block), frequent, block), np.float32)
        at = spot[doc[dense]]
        self.blocks[at // block, self.places[dense], at % block] = self.scores[dense]
        self.maxima = self.blocks.max(axis=2)

        rest = np.flatnonzero(~dense)
        rest = rest[np.argsort(self.places[rest], kind="stable")]
        self.listed, self.list_scores = spot[doc[rest]], self.scores[rest]
        self.lists = np.concatenate([np.zeros(frequent + 1, np.int64), np.cumsum(counts[by_count[frequent:]])])

    def search(self, queries: pa.Table) -> pa.Table:
        """The k best documents for each query, without those that score below the query's ``least``."""
        _, row, spot, terms = self._close(queries)
        return self._ranked(queries["query_id"].to_numpy(), row, self.order[spot], *terms)

    def with_least(self, queries: pa.Table) -> pa.Table:
        """The queries with the score of their k-th best document here, which those of a larger table can't fall below."""
        queries = queries.append_column("least", pa.array(np.zeros(len(queries), np.float32)))
        return queries.set_column(queries.num_columns - 1, "least", pa.array(self._close(queries)[0]))

    def _close(self, queries: pa.Table) -> tuple:
        """Each query's k-th best score, all pairs of query and place that may be among the k best, and the queries' terms."""
        asked, ends = _flat(queries["terms"])
        weights, query = _flat(queries["weights"])[0], np.repeat(np.arange(len(queries)), np.diff(ends))
        places = np.searchsorted(self.terms, asked).clip(max=len(self.terms) - 1)
        here = self.terms[places] == asked
        places, weights, query = self.number[places[here]], weights[here], query[here]
        ends = np.searchsorted(query, np.arange(len(queries) + 1))

        n_blocks, n_frequent, block = self.blocks.shape
        rest = np.zeros((len(queries), n_blocks * block), np.float32)
        dense = places < n_frequent
        cells = query[dense] * n_frequent + places[dense]
        matrix = np.bincount(cells, weights[dense], len(queries) * n_frequent).astype(np.float32).reshape(len(queries), n_frequent)
        for q, (a, b) in enumerate(zip(ends, ends[1:], strict=False)):
            own = places[a:b]
            sizes = self.lists[own + 1] - self.lists[own]
            at = ranges(self.lists[own], sizes)
            rest[q] = np.bincount(self.listed[at], np.repeat(weights[a:b], sizes) * self.list_scores[at], rest.shape[1])

        bounds = matrix @ self.maxima.T + rest.reshape(len(queries), n_blocks, block).max(axis=2)
        best, least = np.zeros((len(queries), self.k), np.float32), np.maximum(queries["least"].to_numpy() * np.float32(SLACK), np.float32(1e-30))
        close: list[tuple[np.ndarray, ...]] = []
        for b in np.argsort(-bounds.sum(axis=0)):
            rows = np.flatnonzero(bounds[:, b] >= least)
            scores = matrix[rows] @ self.blocks[b] + rest[rows, b * block : (b + 1) * block]
            high = scores.max(axis=1, initial=0) >= least[rows]
            rows, scores = rows[high], scores[high]
            best[rows] = np.partition(np.hstack([best[rows], scores]), block, axis=1)[:, block:]
            least[rows] = np.maximum(best[rows].min(axis=1) * SLACK, least[rows])
            row, spot = np.nonzero(scores >= least[rows][:, None])
            close.append((rows[row], b * block + spot, scores[row, spot]))
        row, spot, score = (np.concatenate(x) for x in zip(*close, strict=True))
        left = np.flatnonzero(score >= least[row])
        left = left[np.argsort(row[left], kind="stable")]
        return best.min(axis=1), row[left], spot[left], (places, weights, ends)

    def _ranked(self, query_ids, row, doc, places, weights, ends) -> pa.Table:
        """The k best of the documents left, by sums in double precision that are equal for equal terms."""
        found, weight = [], np.zeros(len(self.terms))
        edges = np.searchsorted(row, np.arange(len(query_ids) + 1))
        for q in np.unique(row):
            own, docs = slice(ends[q], ends[q + 1]), doc[edges[q] : edges[q + 1]]
            np.add.at(weight, places[own], weights[own])
            sizes = self.ends[docs + 1] - self.ends[docs]
            at, of = ranges(self.ends[docs], sizes), np.repeat(np.arange(len(docs)), sizes)
            scores = np.bincount(of, weight[self.places[at]] * self.scores[at], len(docs))
            weight[places[own]] = 0
            first = np.lexsort((self.ids[docs], -scores))[: self.k]
            found.append((np.full(len(first), query_ids[q]), self.ids[docs[first]], scores[first]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, ["query_id", "doc_id", "score"])


def _first_copies(docs: pa.Table, k: int) -> list[int]:
    """Rows without those that have ``k`` equal ones of smaller id: these can't be among the k best."""
    (terms, ends), (times, _) = _flat(docs["terms"]), _flat(docs["times"])
    seen: Counter = Counter()
    kept = []
    for row in np.argsort(docs["id"].to_numpy(), kind="stable"):
        own = slice(ends[row], ends[row + 1])
        content = xxhash.xxh3_128_digest(terms[own].tobytes() + times[own].tobytes())
        seen[content] += 1
        if seen[content] <= k:
            kept.append(row)
    return kept


def candidates(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_rows: int = 8_000,
    frequent: int = 1500,
    block: int = 256,
    batch: int = 512,
    first_rows: int = 1000,
) -> DataFrame:
    """``query_id``, ``doc_id`` and ``score`` of the ``k`` best documents for each query, and some others."""
    spark = docs.sparkSession
    index, first, asked, found = (new_output_folder(spark, f"search-{part}") for part in ("index", "first", "queries", "found"))
    chance = (F.pmod(F.xxhash64("id"), F.lit(1 << 30)) + 1) / (1 << 30)
    parted = _terms(docs, id_col, text_col).withColumn("part", F.floor(-F.log(float(GROWTH), chance)).cast("int"))
    parted.write.partitionBy("part").options(**SMALL_GROUPS).parquet(index)
    indexed = spark.read.schema(parted.schema).parquet(index)
    length = F.aggregate("times", F.lit(0).cast("long"), lambda total, n: total + n)
    size = F.size("terms")
    n_docs, mean_length, large = indexed.agg(F.count(F.lit(1)), F.avg(length), F.percentile_approx(size, 0.97)).first()
    # Only terms that are asked for need their document count.
    pairs = _terms(queries, "query_id", "text").select("id", F.inline(F.arrays_zip("terms", "times"))).withColumnsRenamed({"terms": "term", "times": "n"})
    counts = indexed.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("docs"))
    idf = F.log1p((F.lit(n_docs) - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    weighed = pairs.join(counts, "term").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("term", (F.col("n") * idf).alias("weight")))).alias("t"))
    weighed = weighed.select(F.col("id").alias("query_id"), F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))
    # Documents of many terms are found most often, so some of them tell how well a match must score at least.
    indexed.where(size >= (large or 0)).drop("part").limit(first_rows).write.options(**SMALL_GROUPS).parquet(first)
    first_uri = full_uri(spark, first)

    def build(some: pa.Table) -> _Shard:
        return _Shard(some, mean_length, k, frequent, block)

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for part in _gathered(batches, batch, 1000 * batch):
            shard = shard or build(pa.Table.from_batches(stored_batches(first_uri, first_rows)))
            yield from shard.with_least(part).to_batches()

    def searching(asked_uri: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in map(build, _gathered(batches, shard_rows, 500 * shard_rows)):
                for part in _gathered(stored_batches(asked_uri, batch), batch, 1000 * batch):
                    yield from shard.search(part).to_batches()
                del shard  # before the next one is built

        return search

    asking = weighed.mapInArrow(bounded, ASKED)
    smallest = max(0, math.ceil(math.log(max(n_docs, 1) / shard_rows, GROWTH)))
    for part in range(smallest, -1, -1):
        asking.write.options(**SMALL_GROUPS).parquet(f"{asked}/{part}")
        rows = indexed.where(F.col("part") >= part if part == smallest else F.col("part") == part).drop("part")
        shards = math.ceil(n_docs / GROWTH**part / shard_rows)
        hits = rows.coalesce(max(1, shards)).mapInArrow(searching(full_uri(spark, f"{asked}/{part}")), FOUND)
        hits.write.parquet(f"{found}/{part}")
        so_far = spark.read.schema(FOUND).parquet(*(f"{found}/{p}" for p in range(part, smallest + 1)))
        reached = _ranked(so_far, k).where(F.col("rank") == k).select("query_id", F.col("score").cast("float").alias("reached"))
        known = spark.read.schema(ASKED).parquet(f"{asked}/{part}").join(reached, "query_id", "left")
        asking = known.select("query_id", "terms", "weights", F.greatest("least", "reached").alias("least"))
    return so_far


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(docs: DataFrame, queries: DataFrame, k: int = 10, **options: str | int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents for each query.

    ``queries`` has the columns ``query_id`` and ``text``. A task holds one shard of ``shard_rows``
    documents and one ``batch`` of queries at a time. All queries are first compared with ``first_rows``
    documents, whose scores let the shards leave out more; the result is the same for any number of them. ``options`` are those of ``candidates``.
    """
    return _ranked(candidates(docs, queries, k, **options), k).select("query_id", "rank", "doc_id", "score")
