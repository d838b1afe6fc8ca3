"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are cut into blocks. A block keeps one list for each dimension, sorted
by value. A query walks all lists at once from the side where its own component
gains most, scores every vector that it meets in full, and stops when the best
score that an unseen vector could still have is below its k-th result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 512
FIRST_DEPTH = 32
HITS = "query_id long, vec_id long, score long"


class SortedLists:
    """The lists of one block of vectors, and the search in them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.rising = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.rising, axis=0)

    def search(self, query: np.ndarray, k: int, skip: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than ``skip``; among equal scores the smaller id goes first."""
        n = len(self.ids)
        used = np.flatnonzero(query)
        up = query[used] > 0
        seen = np.zeros(n, bool)
        scores = np.zeros(n, self.vectors.dtype)
        allowed = np.ones(n, bool) if skip is None else self.ids != skip
        done, depth = 0, min(n, max(FIRST_DEPTH, k))
        while True:
            top = self.rising[n - depth : n - done, used[up]]
            low = self.rising[done:depth, used[~up]]
            new = np.zeros(n, bool)
            new[top.ravel()] = True
            new[low.ravel()] = True
            new = np.flatnonzero(new & ~seen)
            seen[new] = True
            scores[new] = self.vectors[new] @ query
            found = np.flatnonzero(seen & allowed)
            if depth < n:
                edge = np.where(up, self.values[n - depth, used], self.values[depth - 1, used])
                best_unseen = edge @ query[used]
                if len(found) >= k and np.partition(scores[found], len(found) - k)[len(found) - k] > best_unseen:
                    break
                done, depth = depth, min(n, depth * 4)
                continue
            found = np.flatnonzero(allowed)  # every list is read; a query of zeros scores 0 with all
            break
        if len(found) > k:
            least = np.partition(scores[found], len(found) - k)[len(found) - k]
            found = found[scores[found] >= least]
        best = found[np.lexsort((self.ids[found], -scores[found]))][:k]
        return self.ids[best], scores[best]


def quantized(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is null, NaN or infinite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~F.coalesce(bad, F.lit(True)), F.transform(wide, lambda x: F.floor(x * scale)))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    reach = float(np.abs(values).max(initial=0)) ** 2 * max(1, values.shape[1])
    return values.astype(np.float64) if reach < 2**53 else values  # floating point is exact there, and faster


def _search(key: tuple, blocks: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(blocks).combine_chunks()
    asks = table.column("asks").to_numpy(zero_copy_only=False)
    ids = table.column("id").to_numpy()
    vectors = _matrix(table.column("vector").combine_chunks())
    lists = SortedLists(ids[~asks], vectors[~asks])
    for query_id, query in zip(ids[asks], vectors[asks]):
        found, scores = lists.search(query, k, int(query_id))
        if len(found):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), query_id)), pa.array(found), pa.array(scores.astype(np.int64))],
                names=["query_id", "vec_id", "score"],
            )


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the highest inner product for each query row.

    ``vector_col`` holds arrays of whole numbers whose inner products fit a long. Queries are the rows where
    ``is_query`` holds; candidates are all rows with another id. Ties go to the smaller id, and a query with fewer
    than k candidates returns them all. Rows with a null id or vector take no part, and vectors meet only those of
    their own length. Rows that repeat an id and vector count once. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    ).where("id is not null and vector is not null and size(vector) > 0").distinct()
    sizes = rows.agg(F.count("*"), F.count_if("asks")).first()
    n_blocks, n_asking = (max(1, -(-n // size)) for n, size in zip(sizes, (BLOCK_VECTORS, BLOCK_QUERIES)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    columns = ["id", "vector", F.size("vector").alias("width")]
    asked = rows.where("asks").select(*columns, F.lit(True).alias("asks"), block(n_asking).alias("q")).select("*", every(n_blocks).alias("b"))
    searched = rows.select(*columns, F.lit(False).alias("asks"), block(n_blocks).alias("b")).select("*", every(n_asking).alias("q"))

    def search(key: tuple, blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _search(key, blocks, k)

    hits = asked.unionByName(searched).groupBy("width", "q", "b").applyInArrow(search, HITS)
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("low"), "vec_id"))), 1, k)
    return (
        hits.groupBy("query_id").agg(best.alias("best"))
        .select("query_id", F.posexplode("best").alias("at", "hit"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.low")).alias("score"))
    )
