"""Texts of Arrow batches as flat byte buffers, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 2_000_000


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield ``(rows, data, bounds)``: text i of the rows is ``data[bounds[i]:bounds[i + 1]]``; NULL is empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield (
                batch.slice(first, last - first),
                data[bounds[first] : bounds[last]],
                bounds[first : last + 1] - bounds[first],
            )
            first = last
