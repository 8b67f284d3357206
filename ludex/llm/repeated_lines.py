"""Removal of lines that stand in several documents, such as menus, notices and footers.

Lines are compared by a key: the line without white space at its ends, A-Z in
lower case. Keys travel as 128-bit hashes. A first pass counts the documents of
each key, a second one finds the places of the keys that occur too often, and
each text is put together again from the lines at all other places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.batches import text_slices
from ludex.llm.hashing import BYTE_VALUES, Substrings, lower_ascii, mix
from ludex.llm.storage import stored
from ludex.sources.tables import read_table

#: Code points that a key needs to count as repeated, and documents that it must stand in.
LEAST_CHARS = 10
DOCUMENTS = 2

_SECOND_VALUES = mix(BYTE_VALUES)


def split_lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts with a newline after each, the starts and ends of their lines, and each text's first line."""
    data = np.insert(data, bounds[1:], 10)
    ends = np.flatnonzero(data == 10)
    starts = np.append(0, ends[:-1] + 1)
    return data, starts, ends, np.searchsorted(starts, bounds + np.arange(len(bounds)))


def line_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Index and two hashes of each line whose key has at least ``least`` code points."""
    solid = np.flatnonzero((data != 32) & ((data < 9) | (data > 13)))
    begin, end = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    line = np.flatnonzero(begin < end)
    begin, end = solid[begin[line]], solid[end[line] - 1] + 1
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    long = points[end] - points[begin] >= least
    line, begin, end = line[long], begin[long], end[long]
    data = lower_ascii(data)
    return line, *(Substrings(values[data]).at(begin, end).view(np.int64) for values in (BYTE_VALUES, _SECOND_VALUES))


def _keys(docs: DataFrame, least: int) -> DataFrame:
    """One row for each line with a long enough key: its document, its place and its hashes."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches):
            data, starts, ends, first = split_lines(data, bounds)
            line, high, low = line_keys(data, starts, ends, least)
            text = np.searchsorted(first, line, "right") - 1
            columns = [*(rows.column(c).take(pa.array(text)) for c in ("doc_id", "version")), *map(pa.array, (line - first[text], high, low))]
            yield pa.record_batch(columns, ["doc_id", "version", "line", "high", "low"])

    return docs.select("doc_id", "version", "text").mapInArrow(
        work, "doc_id long, version long, line long, high long, low long"
    )


def remove_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, documents: int = DOCUMENTS) -> DataFrame:
    """Drop the lines whose key stands in at least ``documents`` documents, except in the one with the smallest id.

    Returns ``doc_id, rest, n_lines, n_dropped, kept``: lines before dropping,
    dropped lines, and the other lines joined by newlines; ``rest`` holds the
    input's other columns. A NULL or empty text is one empty line. Rows that share
    an id are one document. A row without an id keeps all its lines and counts
    for no other document.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    docs = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.xxhash64("text").alias("version"),
        (F.struct(*rest) if rest else F.struct(F.lit(0).alias("none"))).alias("rest"),
    )
    keys = _keys(docs.where("doc_id IS NOT NULL"), least_chars)
    holders = F.min("doc_id") != F.max("doc_id") if documents == 2 else F.count_distinct("doc_id") >= documents
    repeated = stored(
        keys.groupBy("high", "low").agg(F.min("doc_id").alias("first"), holders.alias("often")).where("often").drop("often"),
        "repeated-lines",
    )
    dropped = (
        keys.join(repeated, ["high", "low"])
        .where("doc_id > first")
        .groupBy("doc_id", "version")
        .agg(F.collect_list("line").alias("dropped"))
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches):
            data, starts, ends, first = split_lines(data, bounds)
            places = rows.column("dropped")
            gone = np.zeros(len(starts), bool)
            text = np.repeat(np.arange(rows.num_rows), places.fill_null([]).value_lengths().to_numpy(zero_copy_only=False))
            gone[first[text] + places.flatten().to_numpy(zero_copy_only=False).astype(np.int64)] = True
            kept = []
            for begin, end in zip(first, first[1:]):
                if gone[begin:end].any():
                    lines = np.flatnonzero(~gone[begin:end]) + begin
                    kept.append(b"\n".join(data[starts[i] : ends[i]].tobytes() for i in lines))
                else:
                    kept.append(data[starts[begin] : ends[end - 1]].tobytes())
            counts = np.add.reduceat(gone, first[:-1], dtype=np.int64)
            columns = [rows.column("doc_id"), rows.column("rest"), pa.array(np.diff(first)), pa.array(counts)]
            yield pa.record_batch(
                [*columns, pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "rest", "n_lines", "n_dropped", "kept"]
            )

    schema = f"doc_id long, rest {docs.schema['rest'].dataType.simpleString()}, n_lines long, n_dropped long, kept string"
    return docs.join(dropped.hint("shuffle_hash"), ["doc_id", "version"], "left").mapInArrow(work, schema)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its lines, how many of them other documents hold first, and a digest of what is left."""
    kept = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
