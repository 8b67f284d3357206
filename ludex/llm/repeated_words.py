"""Removal of word passages that occur in more than one place.

Consecutive windows of words that share a minimiser form a super-k-mer. Each
one travels to its minimiser's bucket as a single packed string; there, sorting
the windows of all strings counts every window exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import repeats
from ludex.llm.hashing import Substrings, word_spans
from ludex.sources.tables import read_table

#: Words in a window, and in the q-grams that serve as minimisers.
WINDOW = 35
MINIMISER = 8


def sorted_windows(packed: pa.Array, anchors: np.ndarray, windows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """String and offset of each window that occurs at least twice in the same bucket."""
    words = np.frombuffer(b"".join(packed.to_pylist()), np.uint64)
    begins = np.concatenate([[0], np.cumsum(windows + k - 1)[:-1]])
    row = np.repeat(np.arange(len(windows)), windows)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = begins[row] + offset
    window, bucket = Substrings(words).at(at, at + k), anchors[row]
    order = np.lexsort((window, bucket))
    same = (np.diff(window[order]) == 0) & (np.diff(bucket[order]) == 0)
    twice = np.zeros(len(row), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return row[twice], offset[twice]


def remove_repeated_words(docs: DataFrame, window: int = WINDOW, minimiser: int = MINIMISER) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts anywhere else.

    Words are runs of anything but ASCII white space and stay unchanged. Windows
    are judged on the input and never cross texts. Returns ``doc_id, rest,
    n_words, n_removed, kept``: ``kept`` holds the remaining words joined by one
    space, ``rest`` the input's other columns. A NULL or empty text has no
    words. Ids must be unique; a row without one keeps all its words.
    """
    spans = repeats.repeated_spans(
        docs, repeats.WORDS, window, minimiser, lambda packed, anchors, n: sorted_windows(packed, anchors, n, window)
    )

    def work(spans, data, bounds):
        starts, ends, first = word_spans(data, bounds)
        removed, kept = [], []
        raw = data.tobytes()
        for i, found in enumerate(spans):
            a, b = first[i], first[i + 1]
            if found.is_valid:
                gone = repeats.covered(found, window, b - a)
                left = np.flatnonzero(~gone) + a
                removed.append(int(gone.sum()))
                kept.append(b" ".join([raw[x:y] for x, y in zip(starts[left].tolist(), ends[left].tolist())]))
            else:
                removed.append(0)
                kept.append(b" ".join(raw[bounds[i] : bounds[i + 1]].split()))
        texts = pa.array(kept, pa.binary()).cast(pa.string())
        return pa.array(np.diff(first)), pa.array(removed, pa.int64()), texts

    return repeats.cut(docs, spans, "n_words long, n_removed long, kept string", work)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in repeated 35-word windows, and a digest of what is left."""
    kept = remove_repeated_words(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
