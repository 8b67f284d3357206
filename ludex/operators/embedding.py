"""Text embeddings for chunks and questions.

The default model is feature hashing of lower-cased word tokens (Weinberger
et al., ICML 2009): term counts in a fixed number of buckets, L2 normalised.
It runs on Arrow batches: Spark partitions the texts, and each task turns a few
of them at a time into Python strings, so that its memory does not grow with full
batches of long texts. The vectors need no fitted state, so an
index can be updated file by file; retrieval weights them by inverse
document frequency computed from the index itself (:func:`idf_weights`).
Any other model can be supplied as a function from a text column to an
``array<float>`` column, for example one built with
``pyspark.ml.functions.predict_batch_udf``.
"""

import math
from collections.abc import Callable
from typing import Optional

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Embedder = Callable[[Column], Column]
DEFAULT_DIM = 256

#: Texts held as Python strings at once.
TEXTS_AT_ONCE = 64


def hashing_embedder(dim: int = DEFAULT_DIM) -> Embedder:
    """A function mapping a text column to its hashed vector of ``dim`` floats.

    Features are the lower-cased words and adjacent word pairs; each bucket
    holds ``1 + ln(count)`` so repeated words do not swamp the rest.
    """
    word = regex.compile(r"\w+")

    def embed_one(text: Optional[str]) -> np.ndarray:
        v = np.zeros(dim, dtype=np.float32)
        if text:
            words = word.findall(text.lower())
            grams = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
            for g in grams:
                v[xxhash.xxh64_intdigest(g.encode("utf-8")) % dim] += 1.0
            nz = v > 0
            v[nz] = 1.0 + np.log(v[nz])
        norm = float(np.linalg.norm(v))
        return v / norm if norm > 0 else v

    @F.arrow_udf("array<float>")
    def embed(texts: pa.Array) -> pa.Array:
        vectors = np.empty((len(texts), dim), dtype=np.float32)
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            for i, text in enumerate(texts.slice(first, TEXTS_AT_ONCE).to_pylist(), first):
                vectors[i] = embed_one(text)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * dim), pa.array(vectors.ravel()))

    return embed


def embed_column(df: DataFrame, text_col: str, out_col: str = "embedding", embedder: Optional[Embedder] = None) -> DataFrame:
    """Add ``out_col`` with the embedding of ``text_col``."""
    model = embedder or hashing_embedder()
    return df.withColumn(out_col, model(F.col(text_col)))


def position_counts(vectors: DataFrame, col: str = "embedding", *keys: str) -> DataFrame:
    """``position, chunks``: how many rows use each vector position; position -1 counts all rows, -2 - n those of n positions.

    Counts of parts of a table add up to those of the whole. ``keys`` are counted apart.
    """
    used = F.filter(
        F.transform(col, lambda x, i: F.when(x != 0, i)), lambda i: i.isNotNull()
    )
    positions = F.concat(F.array(F.lit(-1), -2 - F.size(col)), used)
    return vectors.select(*keys, F.explode(positions).alias("position")).groupBy(*keys, "position").agg(
        F.count(F.lit(1)).alias("chunks")
    )


def idf_weights(counts: DataFrame) -> list[float]:
    """``ln((1 + N) / (1 + df)) + 1`` for each vector position, from the counts of :func:`position_counts`.

    As many numbers as a vector has positions reach the driver.
    """
    found = {r.position: r.chunks for r in counts.collect()}
    dim = max((-2 - position for position in found if position < -1), default=0)
    return [math.log((1 + found[-1]) / (1 + found.get(i, 0))) + 1 for i in range(dim)]


def with_weighted_unit(df: DataFrame, vector: str, idf: str, out: str) -> DataFrame:
    """Add ``out``: ``idf * vector`` scaled to unit length (a zero vector stays zero).

    The weighted vector and its length are separate columns, so each is
    computed once per row rather than once per element.
    """
    w = F.zip_with(F.col(vector), F.col(idf), lambda x, y: x.cast("double") * y)
    weighted = df.withColumn("_w", w)
    normed = weighted.withColumn(
        "_n", F.sqrt(F.aggregate(F.col("_w"), F.lit(0.0).cast("double"), lambda acc, x: acc + x * x))
    )
    unit = F.when(F.col("_n") > 0, F.transform(F.col("_w"), lambda x: x / F.col("_n"))).otherwise(F.col("_w"))
    return normed.withColumn(out, unit).drop("_w", "_n")
