"""A quality score for texts by voting of their nearest labelled neighbours.

Texts become counts of hashed byte triplets. A bounded sample of labelled texts
gives the weights and the latent-semantic axes; its vectors and labels go to
every task, which compares each text with all of them, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.batches import text_slices
from ludex.sources.tables import read_table

#: Labelled texts that the model is fitted on at most, and of each label at most half of them.
FIT_ROWS = 3000

#: Hashed triplets, latent axes, and neighbours that vote.
FEATURES = 2048
AXES = 64
NEIGHBOURS = 25

#: Share of good votes from which a text counts as good.
GOOD = 0.7


@dataclass(frozen=True)
class Neighbours:
    """Labelled texts in latent-semantic space. ``prior`` is the score of a text without features."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among each row's nearest labelled vectors."""
        if not len(self.labels):
            return np.full(len(counts), self.prior)
        likeness = np.maximum(_unit(_weighed(counts, self.weights) @ self.axes) @ self.vectors.T, 0)
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        votes = np.take_along_axis(likeness, nearest, 1) ** 4
        score = (votes * self.labels[nearest]).sum(1) + 1e-6 * self.prior
        return np.clip(score / (votes.sum(1) + 1e-6), 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _weighed(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * weights)


def _main_axes(rows: np.ndarray, steps: int = 30) -> np.ndarray:
    """The leading right singular vectors of ``rows`` by subspace iteration, without a square matrix of all features."""
    axes = np.random.default_rng(0).standard_normal((rows.shape[1], 2 * AXES)).astype(np.float32)
    for _ in range(steps):
        axes = np.linalg.qr(rows.T @ (rows @ axes))[0]
    _, _, turn = np.linalg.svd(rows @ axes, full_matrices=False)
    return np.ascontiguousarray((axes @ turn.T)[:, :AXES], np.float32)


def triplet_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How often each hashed byte triplet occurs in each text."""
    texts = len(bounds) - 1
    if len(data) < 3:
        return np.zeros((texts, FEATURES), np.float32)
    wide = data.astype(np.uint32)
    triplet = (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]
    bucket = (triplet * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)
    text = np.repeat(np.arange(texts), np.diff(bounds))
    inside = text[:-2] == text[2:]
    cells = text[:-2][inside] * FEATURES + bucket[inside]
    return np.bincount(cells, minlength=texts * FEATURES).reshape(texts, FEATURES).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = FIT_ROWS) -> Neighbours:
    """Fit on at most ``rows`` labelled texts, chosen by a hash of their ids, half of each label where there are enough.

    Rows without id, label or text are left out. Without any row, every text scores 0.5.
    """
    order = F.xxhash64("doc_id")
    known = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    chosen = known.where("label = 0").orderBy(order).limit(rows // 2).unionByName(
        known.where("label = 1").orderBy(order).limit(rows // 2)
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in text_slices(batches):
            counts = triplet_counts(data, bounds)
            packed = pa.array([row.tobytes() for row in counts], pa.binary())
            yield pa.record_batch([part.column("doc_id"), part.column("label"), packed], ["doc_id", "label", "counts"])

    sample = (
        docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
        .mapInArrow(count, "doc_id long, label int, counts binary").orderBy("doc_id", "label", "counts").toArrow()
    )
    marks = sample.column("label").to_numpy().astype(np.float32)
    if not len(marks):
        empty = np.zeros((0, AXES), np.float32)
        return Neighbours(np.ones(FEATURES, np.float32), np.zeros((FEATURES, AXES), np.float32), empty, marks, 0.5)
    known = np.empty((len(marks), FEATURES), np.float32)
    for row, packed in zip(known, sample.column("counts")):
        row[:] = np.frombuffer(packed.as_buffer(), np.float32)
    del sample
    weights = (np.log((1 + len(marks)) / (1 + np.count_nonzero(known, axis=0))) + 1).astype(np.float32)
    for row in known:  # in place, as the driver may be small
        row[:] = _weighed(row[None], weights)[0]
    axes = _main_axes(known)
    return Neighbours(weights, axes, _unit(known @ axes).astype(np.float32), marks, float(marks.mean()))


def score_texts(docs: DataFrame, model: Neighbours, name: str = "score") -> DataFrame:
    """The input with a score from 0 to 1 in the new column ``name``; a text without triplets gets the prior.

    A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in docs.columns if c != name]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in text_slices(batches):
            scores = shared.value.scores(triplet_counts(data, bounds)).astype(np.float64)
            yield pa.record_batch([*part.columns, pa.array(scores)], [*rest, name])

    schema = docs.select(*rest).schema.add(name, "double")
    return docs.select(*rest).mapInArrow(work, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all ids that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and class, from labels outside the held-out quarter."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit(docs, labels.where(~held_out()))
    return score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
