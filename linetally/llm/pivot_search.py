"""Exact top-k inner products by pivot tables.

For every vector the distances to many pivots are computed once. With the distance to the origin, which is
a pivot too, they fix where the vector lies in the space that the pivots span, and how far off it: the
table keeps these. Two vectors are at least as far apart as their places in that space and their distances
off it, a greater lower bound than any single pivot gives, and with the norms it bounds their inner product
from above. Candidates are evaluated in the order of that bound until the next one is below the k-th best
score: the rest cannot matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.llm.storage import saved

#: Pivots, the vectors they are chosen from, and the most vectors that one task holds. Fewer pivots than about
#: three quarters of the components rule out little where vectors point in all directions alike.
PIVOTS, PIVOT_SAMPLE, CHUNK_ROWS = 48, 2_000, 1 << 16
#: Candidates evaluated before the first check of the bound, and queries whose bounds are computed together.
FIRST_LOOK, QUERY_BLOCK = 64, 32
_EXACT = float(2**53)


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors far from each other: each next pivot is the farthest from those chosen."""
    if not len(sample):
        return sample
    chosen, nearest = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


class PivotTable(NamedTuple):
    """Vectors by their place in the pivots' space and their distance off it."""

    place: np.ndarray
    off: np.ndarray

    def most(self, other: PivotTable) -> np.ndarray:
        """The greatest inner product that each vector here can have with each of the other table."""
        bound = self.place @ other.place.T
        bound += self.off[:, None] * other.off
        return bound


def axes(pivots: np.ndarray) -> np.ndarray:
    """Orthonormal axes of the space that the pivots and the origin span."""
    if not pivots.size:
        return np.zeros((pivots.shape[-1], 0))
    _, size, rows = np.linalg.svd(pivots, full_matrices=False)
    return rows[size > 1e-9 * max(size[0], 1e-300)].T


def pivot_table(vectors: np.ndarray, pivot_axes: np.ndarray) -> PivotTable:
    place = vectors @ pivot_axes
    norms = (vectors**2).sum(axis=1)
    # The share of the norm covers what rounding may take from the distance.
    return PivotTable(place, np.sqrt(np.maximum(norms - (place**2).sum(axis=1), 0) + 1e-9 * norms))


def _matrix(rows: pa.Array, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    sizes = np.diff(rows.offsets.to_numpy())
    inside = np.arange(width) < sizes[:, None]
    out[inside] = rows.flatten().to_numpy()
    return out


def search(query: np.ndarray, own_id: int, bound: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids and scores of the k best candidates, ties to the smaller id, and how many were evaluated."""
    bound[ids == own_id] = -np.inf
    evaluated = 0
    found_ids, found, look = np.zeros(0, np.int64), np.zeros(0), FIRST_LOOK
    left = np.arange(len(ids))
    while len(left):
        if len(left) > look:
            order = np.argpartition(-bound[left], look)
            now, left = left[order[:look]], left[order[look:]]
        else:
            now, left = left, left[:0]
        now = now[bound[now] > -np.inf]
        evaluated += len(now)
        found_ids, found = np.append(found_ids, ids[now]), np.append(found, vectors[now] @ query)
        best = np.lexsort((found_ids, -found))[:k]
        found_ids, found = found_ids[best], found[best]
        if len(found) == k:
            left = left[bound[left] >= found[-1] - 0.5]
        look *= 2
    return found_ids, found, evaluated


def top_products(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id",
                 vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """(query_id, rank, id, score): each query's k best inner products over all other vectors.

    Components count as floor(scale * x). Rows with a null id, a null vector or a component that is
    null or not finite take no part; a shorter vector counts as filled up with zeros. Of rows that share
    an id only the one with the smallest vector counts. Scores must stay below 2^53.

    Each task holds one chunk of the vectors with its pivot table and streams all queries past it.
    """
    spark = vectors.sparkSession
    fine = F.forall(vector_column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    scaled = F.transform(vector_column, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    rows = saved(vectors.where(F.col(id_column).isNotNull() & fine).select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), scaled.alias("v")), "vectors")
    count, width, most = rows.agg(F.count("*"), F.max(F.size("v")), F.max(F.array_max(F.transform("v", F.abs)))).first()
    if count and width and width * float(most or 0) ** 2 >= _EXACT:
        raise ValueError("components are too large for exact scores")
    width = int(width or 0)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).select("v").toArrow()["v"].combine_chunks()
    pivot_axes = axes(choose_pivots(_matrix(sample, width)))
    chunks = max(1, -(-count // CHUNK_ROWS), min(spark.sparkContext.defaultParallelism, count // 1024))
    held = rows.select(F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk"), F.lit(False).alias("asks"), "id", "v")
    asked = rows.where("asks").select(F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"), "asks", "id", "v")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, ready, last = [], [], None, None
        for batch in batches:
            asks, own, matrix = batch.column(1).to_numpy(zero_copy_only=False), batch.column(2).to_numpy(), _matrix(batch.column(3), width)
            ids.append(own[~asks])
            parts.append(matrix[~asks])
            if not asks.any():
                continue
            if ready is None:
                # Rows come by id, then by vector.
                held_ids, firsts = np.unique(np.concatenate(ids), return_index=True)
                candidates = np.concatenate(parts)[firsts]
                ready = pivot_table(candidates, pivot_axes), held_ids, candidates
            asked_ids = own[asks]
            new = np.append(asked_ids[0] != last, asked_ids[1:] != asked_ids[:-1])
            last = asked_ids[-1]
            queries = matrix[asks][new]
            places, out = pivot_table(queries, pivot_axes), []
            for at in range(0, len(queries), QUERY_BLOCK):
                block = slice(at, at + QUERY_BLOCK)
                bounds = PivotTable(places.place[block], places.off[block]).most(ready[0])
                out += [(q, *search(v, q, bound, *ready[1:], k)) for q, v, bound in zip(asked_ids[new][block].tolist(), queries[block], bounds, strict=True)]
            if not out:
                continue
            sizes = [len(x[1]) for x in out]
            yield pa.record_batch([
                pa.array(np.repeat(np.array([x[0] for x in out], np.int64), sizes)), pa.array(np.concatenate([x[1] for x in out])),
                pa.array(np.concatenate([x[2] for x in out]).astype(np.int64))], ["query_id", "id", "score"])

    met = held.unionByName(asked).repartitionById(chunks, "chunk").sortWithinPartitions("asks", "id", "v")
    found = met.mapInArrow(run, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")
