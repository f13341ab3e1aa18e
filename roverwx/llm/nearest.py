"""Nearest neighbours of a set of query vectors by a block matrix join.

Vectors are rounded to one byte per component.  The products of a tile of
queries with a tile of rows give the distances of the rounded vectors, and how
far each vector was moved by rounding bounds the error of every distance.
Only pairs that may belong to the nearest within these bounds are measured on
the original vectors, and a heap per query keeps the best of them, so the
result is exact.

The queries go to all tasks in blocks of limited size, and each task multiplies
them with its own rows; what is shuffled in the end are the few nearest rows
that every task found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roverwx.session import stored

#: Bytes of query vectors that every worker holds at a time.
BLOCK_BYTES = 32 << 20
#: Queries and rows of one product tile, and pairs that are measured together.
QUERIES, ROWS, PAIRS = 1024, 2048, 1 << 16
#: Components that are multiplied together: sums of so many products of bytes are exact in single precision.
COMPONENTS = 1024


class Tile:
    """Vectors of equal length with their rounded form."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.unit = np.abs(vectors).max(axis=1, initial=0) / 127
        rounded = np.rint(vectors / self.unit[:, None])
        self.codes = rounded.astype(np.int8)
        moved = vectors - rounded * self.unit[:, None]
        self.squares = np.square(rounded).sum(axis=1) * self.unit ** 2
        # The second part covers what is lost in the sums themselves.
        self.error = np.sqrt(np.square(moved).sum(axis=1)) + 1e-6 * np.sqrt(self.squares)

    def part(self, start: int, size: int) -> Tile:
        some = object.__new__(Tile)
        some.__dict__ = {name: values[start:start + size] for name, values in self.__dict__.items()}
        return some

    def distances(self, rows: Tile) -> tuple[np.ndarray, np.ndarray]:
        """Distance of each of these vectors to each of ``rows``, rounded, and its greatest error."""
        products = np.zeros((len(self.ids), len(rows.ids)))
        for at in range(0, self.codes.shape[1], COMPONENTS):
            products += self.codes[:, at:at + COMPONENTS].astype(np.float32) @ rows.codes[:, at:at + COMPONENTS].T.astype(np.float32)
        squares = self.squares[:, None] + rows.squares - 2 * self.unit[:, None] * rows.unit * products
        return np.sqrt(np.maximum(squares, 0)), self.error[:, None] + rows.error


def tiles_of(ids: np.ndarray, vectors: pa.Array) -> dict[int, Tile]:
    """The vectors by their number of components."""
    lengths, values = vectors.value_lengths().to_numpy(zero_copy_only=False), vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    return {int(n): Tile(ids[lengths == n], values[starts[lengths == n][:, None] + np.arange(n)]) for n in np.unique(lengths)}


def without_spare_copies(tile: Tile, most: int) -> Tile:
    """Of equal vectors, those with the ``most`` + 1 smallest ids: no others can be among the ``most`` nearest of a query."""
    same = np.unique(np.ascontiguousarray(tile.vectors).view(f"V{tile.vectors.itemsize * tile.vectors.shape[1]}").ravel(), return_inverse=True)[1]
    order = np.lexsort((tile.ids, same))
    starts = np.flatnonzero(np.diff(same[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff([*starts, len(order)]))
    some = np.sort(order[place <= most])
    return tile if len(some) == len(order) else Tile(tile.ids[some], tile.vectors[some])


class Nearest:
    """The nearest rows so far of each query of a tile, in heaps with the farthest on top."""

    def __init__(self, queries: Tile, most: int):
        self.queries, self.most = queries, most
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        self.reach = np.full(len(queries.ids), np.inf)

    def meet(self, rows: Tile) -> None:
        for start in range(0, len(self.queries.ids), QUERIES):
            queries = self.queries.part(start, QUERIES)
            found, error = queries.distances(rows)
            found[queries.ids[:, None] == rows.ids] = np.inf
            reach = self.reach[start:start + QUERIES]
            if len(rows.ids) > self.most:
                reach = np.minimum(reach, np.partition(found + error, self.most - 1, axis=1)[:, self.most - 1])
            near, row = np.nonzero((found - error <= reach[:, None]) & (found < np.inf))
            for at in range(0, len(near), PAIRS):
                self.measure(start + near[at:at + PAIRS], row[at:at + PAIRS], rows)

    def measure(self, near: np.ndarray, row: np.ndarray, rows: Tile) -> None:
        exact = np.sqrt(np.square(self.queries.vectors[near] - rows.vectors[row]).sum(axis=1))
        for query, distance, row_id in zip(near.tolist(), exact.tolist(), rows.ids[row].tolist()):
            heap, found = self.heaps[query], (-distance, -row_id)
            if len(heap) < self.most:
                heappush(heap, found)
            elif found > heap[0]:
                heappushpop(heap, found)
            if len(heap) == self.most:
                self.reach[query] = -heap[0][0]

    def rows(self) -> Iterator[tuple[int, int, float]]:
        for query, heap in zip(self.queries.ids.tolist(), self.heaps):
            for distance, row in heap:
                yield query, -row, -distance


def nearest_rows(vectors: DataFrame, queries: Column, most: int = 10, key: str = "vec_id", vector: str = "embedding",
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``most`` nearest rows of each row for which ``queries`` holds, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), the key of the row found and
    ``score``, its distance; of equally near rows the smaller key comes first.
    Queries are compared with all rows of other keys and of as many
    components.  Vectors that are null, empty or zero or hold a null or
    non-finite component take no part, nor do rows without key.  A query whose
    key is repeated is searched once, by its least vector; as rows to be
    found, repeated rows count each time.
    """
    sc = vectors.sparkSession.sparkContext
    numbers = F.col(vector)
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = vectors.filter(F.col(key).isNotNull() & usable).select(F.col(key).cast("long").alias("id"), numbers.alias("v"), queries.alias("asks"))
    asking = rows.filter("asks").groupBy("id").agg(F.min("v").alias("v"))
    blocks = -(-(asking.agg(F.sum(F.size("v") * 8)).first()[0] or 0) // block_bytes)

    def search(asked: Broadcast[dict[int, Tile]], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = {n: Nearest(tile, most) for n, tile in asked.value.items()}
        for batch in batches:
            for n, tile in tiles_of(batch["id"].to_numpy(), batch["v"]).items():
                if n in nearest:
                    tile = without_spare_copies(tile, most)
                    for start in range(0, len(tile.ids), ROWS):
                        nearest[n].meet(tile.part(start, ROWS))
        for some in nearest.values():
            query, row, distance = zip(*some.rows()) if any(some.heaps) else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(row, pa.int64()), pa.array(distance, pa.float64())], ["query_id", "id", "score"])

    found = rows.select(F.col("id").alias("query_id"), "id", F.lit(0.0).alias("score")).limit(0)
    for block in range(blocks):
        held = asking.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        asked = sc.broadcast(tiles_of(held["id"].to_numpy(), held["v"].combine_chunks()))
        answer = rows.select("id", "v").mapInArrow(partial(search, asked), "query_id long, id long, score double")
        if blocks > 1:
            answer = stored(answer, "nearest")
            asked.destroy()
        found = found.union(answer) if block else answer
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= most).select("query_id", "rank", F.col("id").alias(key), "score")
