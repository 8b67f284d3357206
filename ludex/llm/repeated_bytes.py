"""Removal of byte strings that occur in more than one place, by refining suffix buckets.

Suffixes start in buckets of equal first bytes. Sorting them on the bucket
numbers of two offsets, their own and a later one, gives the buckets of twice
the length, whose numbers the next step uses in the same way, until a bucket
holds the suffixes that share the whole length looked for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import repeats
from ludex.llm.hashing import BYTE_VALUES, Substrings, mix
from ludex.sources.tables import read_table

#: Bytes of a repeated string, and of the q-grams that serve as minimisers.
LENGTH = 400
MINIMISER = 128

#: Bytes that suffixes of one initial bucket share.
FIRST_BUCKETS = 50


def _numbered(keys: np.ndarray) -> np.ndarray:
    """A bucket number for each key by sorting, or -1 where the key occurs once."""
    _, bucket, size = np.unique(keys, return_inverse=True, return_counts=True)
    return np.where(size[bucket] > 1, bucket, -1)


def refined_suffixes(packed: pa.Array, anchors: np.ndarray, windows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """String and offset of each suffix whose first ``k`` bytes another suffix shares."""
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    sizes = windows + k - 1
    begins = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(sizes)), sizes)
    left = (begins + sizes)[row] - np.arange(len(data))

    length = min(FIRST_BUCKETS, k)
    buckets = np.full(len(data), -1)
    at = np.flatnonzero(left >= length)
    grams = Substrings(BYTE_VALUES[data]).all(length)[at] ^ mix(anchors.view(np.uint64))[row[at]]
    buckets[at] = _numbered(grams)
    while length < k:
        step = min(length, k - length)
        at = np.flatnonzero((buckets >= 0) & (left >= length + step))
        at = at[buckets[at + step] >= 0]
        refined = np.full(len(data), -1)
        refined[at] = _numbered(buckets[at] * len(data) + buckets[at + step])
        buckets, length = refined, length + step
    found = np.flatnonzero(buckets >= 0)
    return row[found], found - begins[row[found]]


def remove_repeated_bytes(
    docs: DataFrame, length: int = LENGTH, minimiser: int = MINIMISER, characters: bool = False
) -> DataFrame:
    """Remove every UTF-8 byte covered by a string of ``length`` bytes that also starts anywhere else.

    Strings are judged on the input, may overlap and never cross texts. Returns
    ``doc_id, rest, n_bytes, n_removed, n_spans, kept``: ``kept`` holds the
    remaining bytes, where a cut can split a character unless ``characters`` asks
    for the rest of such characters to go as well, ``n_spans`` counts maximal
    removed runs, ``rest`` holds the input's other columns. A NULL text counts as
    empty. Ids must be unique; a row without one keeps all its bytes.
    """
    spans = repeats.repeated_spans(
        docs, repeats.BYTES, length, minimiser, lambda packed, anchors, n: refined_suffixes(packed, anchors, n, length)
    )

    def work(spans, data, bounds):
        removed, runs, kept = [], [], []
        for i, found in enumerate(spans):
            text = data[bounds[i] : bounds[i + 1]]
            if found.is_valid:
                gone = repeats.covered(found, length, len(text))
                removed.append(int(gone.sum()))
                runs.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
                text = text[~gone]
                if characters:
                    text = np.frombuffer(text.tobytes().decode(errors="ignore").encode(), np.uint8)
            else:
                removed.append(0)
                runs.append(0)
            kept.append(text.tobytes())
        return pa.array(np.diff(bounds)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())

    return repeats.cut(docs, spans, "n_bytes long, n_removed long, n_spans long, kept binary", work)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many bytes lie in repeated 400-byte strings, a digest of what is left, and its text.

    Characters that a cut has split show as replacement marks in the text.
    """
    kept = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return kept.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text.alias("text")
    )
