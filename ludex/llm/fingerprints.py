"""Document fingerprints that stay alike when a text is edited.

A text's overlapping byte triplets are hashed into buckets and counted. The
fingerprint states for every bucket in which quarter of all counts it lies, and
the length on a logarithmic scale. The difference of two fingerprints adds up
how far their quarters and lengths are apart, and is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.batches import text_slices

BUCKETS = 128

#: Difference of two buckets by how many quarters they are apart; of lengths per step, up to a limit.
_APART = np.array([0, 1, 2, 6])
_LENGTH_STEPS = 16

#: Difference at which two fingerprints count as unrelated.
UNRELATED = 200


def digests(data: np.ndarray, bounds: np.ndarray) -> list[str]:
    """One hexadecimal fingerprint per text: two digits for the length, two bits for each bucket."""
    texts = len(bounds) - 1
    counts = np.zeros((texts, BUCKETS), np.int64)
    if len(data) >= 3:
        wide = data.astype(np.uint32)
        triplet = (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]
        bucket = (triplet * np.uint32(0x9E3779B1)) >> np.uint32(25)
        text = np.repeat(np.arange(texts), np.diff(bounds))
        inside = text[:-2] == text[2:]
        cells = text[:-2][inside] * BUCKETS + bucket[inside]
        counts = np.bincount(cells, minlength=texts * BUCKETS).reshape(texts, BUCKETS)
    ranked = np.sort(counts, axis=1)
    quarter = sum((counts > ranked[:, [BUCKETS * i // 4 - 1]]).astype(np.uint8) for i in (1, 2, 3))
    packed = (quarter.reshape(texts, -1, 4) << np.array([6, 4, 2, 0], np.uint8)).sum(2).astype(np.uint8)
    length = np.round(np.log1p(np.diff(bounds)) * 8).astype(np.uint8)
    return [row.tobytes().hex() for row in np.column_stack([length, packed])]


def with_fingerprints(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column, as ``{text column: new column}``.

    The text columns themselves are dropped. Equal texts have equal fingerprints;
    NULL counts as empty.
    """
    rest = [c for c in rows.columns if c not in texts and c not in texts.values()]
    rows = rows.select(*rest, *texts)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [d for _, data, bounds in text_slices([batch], column) for d in digests(data, bounds)] for column in texts
            ]
            columns = [*(batch.column(c) for c in rest), *(pa.array(f, pa.string()) for f in found)]
            yield pa.record_batch(columns, [*rest, *texts.values()])

    schema = rows.select(*rest).schema
    for name in texts.values():
        schema = schema.add(name, "string")
    return rows.mapInArrow(work, schema)


def _bytes(values: pd.Series) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(values)), np.uint8).reshape(len(values), -1)


def difference(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Difference of fingerprints given as rows of bytes, from 0 to ``UNRELATED``."""
    shift = np.array([6, 4, 2, 0], np.uint8)
    quarters = lambda x: ((x[:, 1:, None] >> shift) & 3).astype(np.int8)
    buckets = _APART[np.abs(quarters(left) - quarters(right))].sum((1, 2))
    lengths = np.abs(left[:, 0].astype(int) - right[:, 0])
    return np.minimum(buckets + np.minimum(lengths, _LENGTH_STEPS), UNRELATED)


def likeness(left: str, right: str) -> Column:
    """Likeness of two fingerprint columns, 1 for equal ones and 0 for unrelated ones."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        if a.empty:
            return pd.Series([], dtype=float)
        return pd.Series(1 - difference(_bytes(a), _bytes(b)) / UNRELATED)

    return compare(left, right)
