"""The most similar rows of a table of sparse unit vectors, compared in blocks.

Vectors with like positions lie in the same block. Each block is first compared
with itself, which gives every vector a similarity that its final neighbours must
reach. A vector can't be more similar to any vector of another block than to that
block's largest weights, so blocks that stay below are skipped. The others meet as
matrix products, of which each vector keeps its first ``k``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.session import job_dir

#: Vectors in a block at least, and blocks at most. The blocks' largest weights are sent to every task.
BLOCK_VECTORS, BLOCKS = 1000, 1000

#: Digits that decide the order of similarities.
DIGITS = 9

_BLOCK = "block long, ids array<int>, sizes array<int>, positions array<int>, weights array<double>"
_FOUND = "game_id int, similar_game_id int, cosine double"


def _matrix(row: dict, width: int) -> np.ndarray:
    """A block's vectors as the rows of a dense matrix."""
    out = np.zeros((len(row["ids"]), width))
    out[np.repeat(np.arange(len(row["ids"])), row["sizes"]), row["positions"]] = row["weights"]
    return out


def _first(cosines: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """For each row the places of its first ``k`` columns by cosine, then id, without itself; and the last one's cosine."""
    rounded = np.where(own[:, None] == ids[None, :], -np.inf, np.round(cosines, DIGITS))
    order = np.lexsort((np.broadcast_to(ids, rounded.shape), -rounded), axis=1)[:, :k]
    last = np.take_along_axis(rounded, order[:, -1:], 1)[:, 0] if order.shape[1] == k else np.full(len(own), -np.inf)
    return order, last


def _found(own: np.ndarray, ids: np.ndarray, cosines: np.ndarray, order: np.ndarray) -> pa.RecordBatch:
    row = np.repeat(np.arange(len(own)), order.shape[1])
    column = order.ravel()
    other = own[row] != ids[column]
    row, column = row[other], column[other]
    columns = [own[row].astype(np.int32), ids[column].astype(np.int32), cosines[row, column]]
    return pa.record_batch([pa.array(c) for c in columns], ["game_id", "similar_game_id", "cosine"])


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors of like positions packed together, at most ``size`` in a row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                features = part.column("features")
                flat = features.flatten()
                columns = [
                    [part.column("place")[0].as_py()], [part.column("game_id").to_pylist()],
                    [features.value_lengths().to_pylist()], [flat.field("idx").to_pylist()], [flat.field("w").to_pylist()],
                ]
                types = [pa.int64(), *[pa.list_(pa.int32())] * 3, pa.list_(pa.float64())]
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["block", "ids", "sizes", "positions", "weights"]
                )

    ordered = vectors.withColumn("like", F.transform("features", lambda e: e["idx"]))
    ordered = ordered.repartitionByRange("like", "game_id").sortWithinPartitions("like", "game_id")
    return ordered.select("game_id", "features", F.monotonically_increasing_id().alias("place")).mapInArrow(pack, _BLOCK)


def most_similar(vectors: DataFrame, k: int = 10, size: int | None = None) -> DataFrame:
    """``(game_id, rank, similar_game_id, cosine)``: the ``k`` other vectors nearest to each one.

    The order is by cosine, rounded to 9 decimals, then id. Empty vectors have no
    neighbours and are none. ``vectors`` holds one unit vector per game.
    """
    spark = vectors.sparkSession
    vectors = vectors.where(F.size("features") > 0)
    counts = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.array_max(F.transform("features", lambda e: e["idx"]))).alias("last")).first()
    size = size or max(BLOCK_VECTORS, -(-counts.n // BLOCKS))
    width = (counts.last or 0) + 1
    path = job_dir(spark, "vector-blocks")
    _blocks(vectors, size).write.parquet(path)
    blocks = spark.read.schema(_BLOCK).parquet(path)

    def largest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.record_batch(
                    [pa.array([row["block"]]), pa.array([_matrix(row, width).max(axis=0).tolist()])], ["block", "largest"]
                )

    bounds = sorted((r.block, r.largest) for r in blocks.mapInArrow(largest, "block long, largest array<double>").collect())
    names = np.array([b for b, _ in bounds], np.int64)
    ceilings = np.array([w for _, w in bounds]).reshape(len(bounds), width)

    def compare_inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The blocks that each block must meet: those that may hold a nearer vector than it has itself."""
        for batch in batches:
            for row in batch.to_pylist():
                own, ids = _matrix(row, width), np.array(row["ids"])
                _, last = _first(own @ own.T, ids, ids, k)
                near = (own @ ceilings.T >= last[:, None] - 10.0**-DIGITS).any(axis=0) | (names == row["block"])
                met = names[near]
                yield pa.record_batch([pa.array(np.full(len(met), row["block"])), pa.array(met)], ["block", "met"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                left, right = row["one"], row["other"]
                own, ids = np.array(left["ids"]), np.array(right["ids"])
                cosines = _matrix(left, width) @ _matrix(right, width).T
                yield _found(own, ids, cosines, _first(cosines, own, ids, k)[0])

    pairs = blocks.mapInArrow(compare_inside, "block long, met long")
    packed = F.struct("ids", "sizes", "positions", "weights")
    one = blocks.select("block", packed.alias("one"))
    other = blocks.select(F.col("block").alias("met"), packed.alias("other"))
    meetings = pairs.join(one, "block").join(other, "met").select("one", "other").repartition(
        max(len(bounds), spark.sparkContext.defaultParallelism)
    )
    order = Window.partitionBy("game_id").orderBy(F.round("cosine", DIGITS).desc(), "similar_game_id")
    return (
        meetings.mapInArrow(compare, _FOUND)
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("game_id", "rank", "similar_game_id", "cosine")
    )
