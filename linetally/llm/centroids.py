"""Clustering vectors around centroids, with a filter in rotated coordinates.

The principal axes of all vectors give a rotation. For each vector its leading rotated coordinates and
the length of the rest are stored once. For a vector and a centroid, the squared distance between their
leading coordinates plus the squared difference of their rest lengths is never above their squared
distance, so most centroids are ruled out by that bound; the others are compared in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.storage import saved

#: Rotated coordinates that are stored, and the most vectors that a task compares at a time.
LEADING, CHUNK_ROWS = 16, 1 << 13
#: Components beyond this could bring a squared distance out of 64 bits.
LARGEST = 1 << 27
#: Stored coordinates are 32-bit floats: the bound is off by at most this share of the squared lengths.
ROUNDING = 2.0**-20


class Clusters(NamedTuple):
    """Each vector's cluster, and what is known of every cluster (one row for each)."""

    members: DataFrame
    centroids: DataFrame


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The axes along which the vectors spread most, as rows, the widest first.

    Each task sums products of components; the driver gets one number for each pair of components.
    """
    size = width + 1

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = np.column_stack([_matrix(batch.column(0), width).astype(float), np.ones(batch.num_rows)])
            total += rows.T @ rows
        yield pa.record_batch([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("v").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(size * size)
    for cell, value in cells:
        total[cell] = value
    total = total.reshape(size, size)
    count = max(total[-1, -1], 1.0)
    mean = total[-1, :-1] / count
    return np.linalg.eigh(total[:-1, :-1] / count - np.outer(mean, mean))[1].T[::-1]


def rotated(vectors: np.ndarray, axes: np.ndarray, leading: int) -> np.ndarray:
    """The leading rotated coordinates of each vector, and in the last column the length of the rest."""
    turned = vectors @ axes.T
    return np.column_stack([turned[:, :leading], np.linalg.norm(turned[:, leading:], axis=1)])


def nearest(vectors: np.ndarray, short: np.ndarray, centroids: np.ndarray, short_centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the smallest number where several are, and the squared distance.

    `short` holds what `rotated` gives for the vectors, `short_centroids` for the centroids.
    """
    own, other = (short**2).sum(axis=1)[:, None], (short_centroids**2).sum(axis=1)
    bound = own + other - 2 * (short @ short_centroids.T) - ROUNDING * (own + other)
    rows = np.arange(len(vectors))
    first = bound.argmin(axis=1)
    reached = ((vectors - centroids[first]) ** 2).sum(axis=1)
    left = bound <= reached[:, None]
    left[rows, first] = True
    row, number = np.nonzero(left)
    distance = ((vectors[row] - centroids[number]) ** 2).sum(axis=1)
    # Pairs come by row, then by centroid; a stable sort keeps the smallest number among equal distances.
    order = np.lexsort((distance, row))
    best = order[np.searchsorted(row, rows)]
    return number[best], distance[best]


def cluster(vectors: DataFrame, count: int, rounds: int, start_order: Column, width: int, id_column: str = "vec_id",
            vector_column: str = "embedding", scale: int = 256, leading: int = LEADING) -> Clusters:
    """Assign every vector to one of `count` centroids and move these to their vectors' mean, `rounds` times.

    Components count as floor(scale * x). Only vectors of `width` components take part, none of them
    null or not finite. Centroids start as the vectors that come first by `start_order` (nulls last,
    then by components) and move to the componentwise floor of the mean; one without vectors stays.
    After the last round all vectors are assigned once more. Repeated rows count every time. Fewer
    vectors than `count` give as many centroids as there are vectors; an empty table gives none.
    Scaled components of 2^27 or more are an error, as distances would not fit 64 bits.

    `members` has the id, `cluster` and the squared `distance`; `centroids` has `cluster`, its
    components `center`, its `members` and their summed distance `inertia`. A round moves one row for
    each task and centroid, whatever the number of vectors.
    """
    spark = vectors.sparkSession
    numbers = F.transform(vector_column, lambda x: x.cast("double"))
    fine = (F.size(vector_column) == width) & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(numbers, lambda x: F.floor(x * scale))
    inside = F.forall(F.transform(numbers, lambda x: F.abs(x * scale)), lambda x: x < LARGEST)
    checked = F.when(inside, whole).otherwise(F.raise_error(F.lit("a component is too large for exact distances")))
    rows = saved(vectors.where(fine).select(F.col(id_column).alias("id"), start_order.alias("start"), checked.cast("array<int>").alias("v")), "vectors")
    id_type = dict(rows.dtypes)["id"]
    starts = rows.orderBy(F.asc_nulls_last("start"), "v").limit(count).select("v").collect()
    centroids = np.array([r.v for r in starts], np.int64).reshape(len(starts), width)
    axes = principal_axes(rows, width)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = rotated(_matrix(batch.column(1), width).astype(float), axes, leading).astype(np.float32)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(short.ravel()), short.shape[1]).cast(pa.list_(pa.float32()))
            yield pa.record_batch([*batch.columns, lists], ["id", "v", "short"])

    held = saved(rows.select("id", "v").mapInArrow(shorten, f"id {id_type}, v array<int>, short array<float>"), "rotated")

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        short_centroids = rotated(centroids.astype(float), axes, leading)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(at, CHUNK_ROWS)
                matrix = _matrix(part.column(1), width).astype(np.int64)
                short = part.column(2).flatten().to_numpy().reshape(len(matrix), -1).astype(float)
                yield part.column(0), matrix, *nearest(matrix, short, centroids, short_centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), width + 1), np.int64)
        for _, matrix, numbers, _ in assigned(batches):
            for number in np.unique(numbers):
                mine = matrix[numbers == number]
                total[number, :-1] += mine.sum(axis=0)
                total[number, -1] += len(mine)
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, numbers, distance in assigned(batches):
            yield pa.record_batch([ids, pa.array(numbers.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    for _ in range(rounds if len(centroids) else 0):
        cells = held.mapInArrow(sums, "cell long, value long").groupBy("cell").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
        total = {cell: int(value) for cell, value in cells}
        moved = centroids.copy()
        for number in range(len(centroids)):
            *summed, size = (total[number * (width + 1) + i] for i in range(width + 1))
            if size:
                moved[number] = [s // size for s in summed]
        centroids = moved
    found = saved(held.mapInArrow(members, f"`{id_column}` {id_type}, cluster int, distance long"), "members")
    sizes = found.groupBy("cluster").agg(F.count("*").alias("members"), F.sum(F.col("distance").cast("decimal(38,0)")).cast("long").alias("inertia"))
    centers = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, center array<long>")
    known = centers.join(sizes, "cluster", "left").fillna(0, ["members", "inertia"])
    return Clusters(found, known)
