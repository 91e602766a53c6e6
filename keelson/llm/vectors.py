"""Links between vectors of equal label whose cosine reaches a threshold.

The candidates come from an inverted multi-index. Each vector is scaled to length one and cut in
two halves; each half has its own codebook, and the pairs of nearest codewords form a grid of cells.
A vector's search visits, in any order, all cells that can hold a vector close enough: the distance
to the border between two codewords bounds that to a cell from below, so the recall of the search
is complete. Every candidate is then verified by its cosine in double precision.

The codebooks are fitted on a bounded sample; all vectors are indexed. Copies of a vector are
searched for once. A crowded row of the grid is cut into blocks of at most about ``block_rows``
vectors, and blocks are compared with each other in separate tasks that return a count and one
connecting link per vector, never all pairs.

Defined results for odd input: a vector that is null, empty or zero, or holds a null or non-finite
component, links with nothing, and so does one without a label. Vectors of different lengths do
not link. Rows that repeat a vector and its id count as copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import connected_components
from keelson.llm.rows import column
from keelson.session import ensure_checkpoint_dir

Codebooks = dict[int, tuple[np.ndarray, np.ndarray]]


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of tiny or huge numbers stay finite
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _codewords(points: np.ndarray, count: int, rounds: int = 10, seed: int = 5) -> np.ndarray:
    """k-means."""
    distinct = np.unique(points, axis=0)
    words = distinct[np.random.default_rng(seed).permutation(len(distinct))[:count]]
    for _ in range(rounds):
        nearest = _distances(points, words).argmin(axis=1)
        words = np.stack([points[nearest == k].mean(axis=0) if (nearest == k).any() else words[k] for k in range(len(words))])
    return np.unique(words, axis=0)


def _distances(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distances."""
    return (points**2).sum(axis=1)[:, None] - 2 * points @ words.T + (words**2).sum(axis=1)


def _least_distances(points: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest codeword, and a lower bound of its squared distance to anything nearest to each codeword."""
    squared = _distances(points, words)
    nearest = squared.argmin(axis=1)
    between = np.sqrt(np.maximum(_distances(words, words), 1e-12))
    beyond = (squared - squared.min(axis=1)[:, None]) / (2 * between[nearest])
    return nearest, np.maximum(beyond - 1e-9, 0) ** 2


def fit_codebooks(vectors: DataFrame, words: int, sample_rows: int) -> Codebooks:
    """Two codebooks for each length of vectors, from at most ``sample_rows`` vectors chosen by a hash."""
    rows = vectors.select("vector").orderBy(F.xxhash64("vector")).limit(sample_rows).collect()
    by_length: dict[int, list] = {}
    for row in rows:
        by_length.setdefault(len(row["vector"]), []).append(row["vector"])
    books = {}
    for length, found in by_length.items():
        points = _unit(np.array(found, np.float64))
        books[length] = (_codewords(points[:, : length // 2], words), _codewords(points[:, length // 2 :], words))
    return books


def _halves(points: np.ndarray, books: Codebooks) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    length = points.shape[1]
    first, second = books.get(length) or (np.zeros((1, length // 2)), np.zeros((1, length - length // 2)))
    return _least_distances(points[:, : length // 2], first), _least_distances(points[:, length // 2 :], second)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _rows_visited(classes: DataFrame, books: Codebooks, reach: float) -> DataFrame:
    """(id, row, own) of each vector for every row of the grid that its search visits."""

    @F.arrow_udf("array<struct<row:int,own:boolean>>")
    def visited(vectors: pa.Array) -> pa.Array:
        rows: list = [None] * len(vectors)
        lengths = np.diff(vectors.offsets.to_numpy())
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            points = _unit(vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length))
            (nearest, least), _ = _halves(points, books)
            for k, own, near in zip(at, nearest, least <= reach, strict=True):
                rows[k] = [{"row": int(r), "own": bool(r == own)} for r in np.flatnonzero(near)]
        return pa.array(rows, pa.list_(pa.struct([("row", pa.int32()), ("own", pa.bool_())])))

    return classes.select("id", "label", "copies", "vector", F.inline(visited("vector")))


def _compare(books: Codebooks, threshold: float, reach: float):
    """Compare a block of searching vectors with a block of indexed ones."""

    def links(searching: pa.Table, indexed: pa.Table) -> pa.Table:
        if not len(searching) or not len(indexed):
            return pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        a_ids, b_ids = (t["id"].to_numpy() for t in (searching, indexed))
        a, b = (_unit(np.stack(t["vector"].to_numpy(zero_copy_only=False)).astype(np.float64)) for t in (searching, indexed))
        (_, rows), (_, columns) = _halves(a, books)
        (b_rows, _), (b_columns, _) = _halves(b, books)
        copies = indexed["copies"].to_numpy()
        found = np.zeros((len(a), len(b)), bool)
        for cell in np.unique(b_columns):
            members = np.flatnonzero(b_columns == cell)
            visitors = np.flatnonzero(rows[:, b_rows[0]] + columns[:, cell] <= reach)
            found[np.ix_(visitors, members)] = a[visitors] @ b[members].T >= threshold
        found &= a_ids[:, None] != b_ids
        count = found @ copies
        # The smallest id that links within these two blocks lead to connects as well as the links themselves.
        a_roots, b_roots = a_ids.copy(), b_ids.copy()
        some_a, some_b = np.flatnonzero(found.any(axis=1)), np.flatnonzero(found.any(axis=0))
        near = found[np.ix_(some_a, some_b)]
        most = np.iinfo(np.int64).max
        while len(some_a):
            new_a = np.minimum(a_roots[some_a], np.where(near, b_roots[some_b], most).min(axis=1))
            new_b = np.minimum(b_roots[some_b], np.where(near, new_a[:, None], most).min(axis=0))
            if (new_a == a_roots[some_a]).all() and (new_b == b_roots[some_b]).all():
                break
            a_roots[some_a], b_roots[some_b] = new_a, new_b
        ids = np.concatenate([a_ids[some_a], b_ids[some_b]])
        counts = np.concatenate([count[some_a], np.zeros(len(some_b), np.int64)]).astype(np.int64)
        return pa.table({"id": ids, "links": counts, "root": np.concatenate([a_roots[some_a], b_roots[some_b]])})

    return links


def vector_links(
    table: DataFrame,
    threshold: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    words: int = 8,
    sample_rows: int = 10_000,
    block_rows: int = 1024,
) -> DataFrame:
    """``id``, ``n_links`` (other rows linked directly) and ``component_id`` (the smallest id reachable) of every row."""
    ensure_checkpoint_dir(table.sparkSession)
    reach = 2 - 2 * threshold + 1e-9  # squared distance of two vectors of length one at that cosine
    vector = column(vector_col).cast("array<double>")
    key = ["label", "h1", "h2"]
    able = _usable(vector) & column(label_col).isNotNull() & column(id_col).isNotNull()
    rows = table.select(
        column(id_col).alias("id"),
        F.when(able, F.struct(column(label_col), F.size(vector))).alias("label"),
        F.xxhash64(vector).alias("h1"),
        F.xxhash64(F.lit(1), vector).alias("h2"),
        F.when(able, vector).alias("vector"),
    )
    usable = rows.where("label is not null")
    classes = usable.groupBy(*key).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector")).checkpoint()
    books = fit_codebooks(classes, words, sample_rows)

    visits = _rows_visited(classes, books, reach)
    cell = ["label", "row"]
    # How many blocks each row of the grid needs, on the side that searches and on the indexed one.
    sizes = visits.groupBy(*cell).agg(
        F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("a_blocks"), F.ceil(F.count_if("own") / block_rows).cast("int").alias("b_blocks")
    )
    dealt = visits.join(sizes.where("b_blocks > 0"), cell).checkpoint()
    turn = F.xxhash64("id", F.lit("block"))

    def blocks(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each vector goes to its own block, once for every block of the other side."""
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other)
        return side.select(*cell, "id", "copies", "vector", F.pmod(turn, f"{own}_blocks").cast("int").alias(own), every)

    group = [*cell, "a", "b"]
    searching, indexed = blocks(dealt, "a", "b"), blocks(dealt.where("own"), "b", "a")
    pairs = searching.groupBy(*group).cogroup(indexed.groupBy(*group))
    found = pairs.applyInArrow(_compare(books, threshold, reach), "id long, links long, root long").checkpoint()

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found, "id", "root").withColumnRenamed("node", "id")
    whole = classes.join(links, "id", "left").join(roots, "id", "left")
    whole = whole.select(*key, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "id").alias("component_id")).checkpoint()
    joined = rows.drop("vector").join(whole, key, "left")
    return joined.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
