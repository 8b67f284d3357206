"""Windows of a fixed length that occur more than once in a collection of texts.

A text is a sequence of symbols: bytes, or words. Every window of ``k`` symbols
has a minimiser, the q-gram with the smallest hash in it (the leftmost on ties).
Equal windows have equal minimisers at equal places, so only windows whose
minimiser occurs elsewhere can repeat. Consecutive windows with the same
minimiser form a run, kept as one row. The steps are:

1. count minimisers and keep the runs of those that occur at least twice;
2. a run whose whole string occurs elsewhere repeats in all its windows;
3. the distinct strings of the other minimisers travel to their minimiser's
   bucket, where a caller's function finds the single windows that repeat;
4. minimisers with more than ``BUCKET_STRINGS`` distinct strings, such as a
   phrase quoted in very many contexts, send groups of windows under their own
   hashes instead, which spreads them evenly and finds the same windows.

Counts combine before each shuffle, and no step needs all rows of a key in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.batches import text_slices
from ludex.llm.hashing import BYTE_VALUES, Substrings, word_spans
from ludex.llm.storage import stored

#: Distinct strings that may share a bucket; the windows of fuller ones are dealt in groups.
BUCKET_STRINGS = 200

#: Parts that a group of windows is divided into where a minimiser is crowded.
DIVIDE = 4

#: Bytes of strings judged at once; a bucket is never divided.
JUDGED_BYTES = 1_000_000

_RUNS = "doc_id long, start int, windows int, anchor long, whole long"
_STRINGS = "doc_id long, start int, windows int, anchor long, strings long, copies long, packed binary"
_SPANS = "doc_id long, start int, windows int"


@dataclass(frozen=True)
class Symbols:
    """How texts become symbols: ``read`` gives all symbols of a slice and each text's first one."""

    read: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    dtype: type
    values: Callable[[np.ndarray], np.ndarray]


def _read_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_spans(data, bounds)
    return Substrings(BYTE_VALUES[data]).at(starts, ends), first


BYTES = Symbols(lambda data, bounds: (data, bounds), np.uint8, lambda data: BYTE_VALUES[data])
WORDS = Symbols(_read_words, np.uint64, lambda words: words)


def sliding_minimum(hashes: np.ndarray, width: int) -> np.ndarray:
    """Index of the smallest hash in every ``width`` consecutive ones, the leftmost on ties."""
    n = len(hashes)
    if n < width:
        return np.zeros(0, np.int64)
    packed = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = packed
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[: n - width + 1], ahead[width - 1 : n])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def find_runs(values: np.ndarray, first: np.ndarray, k: int, q: int) -> tuple[np.ndarray, ...]:
    """Text index, start, number of windows, minimiser hash and string hash of each run of a slice."""
    strings = Substrings(values)
    grams = strings.all(q)
    anchors = sliding_minimum(grams, k - q + 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(anchors)]
    whole = np.arange(len(anchors)) + k <= first[1:][text]
    at = np.flatnonzero(whole)
    if not len(at):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (np.diff(anchors[at]) != 0)
    new[1:] |= np.diff(text[at]) != 0
    heads = np.flatnonzero(new)
    start = at[heads]
    windows = np.diff(np.append(heads, len(at)))
    return (
        text[start],
        start - first[text[start]],
        windows,
        grams[anchors[start]].view(np.int64),
        strings.at(start, start + windows + k - 1).view(np.int64),
    )


def _runs(docs: DataFrame, symbols: Symbols, k: int, q: int, anchors_only: bool) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches):
            read, first = symbols.read(data, bounds)
            text, start, windows, anchor, whole = find_runs(symbols.values(read), first, k, q)
            if anchors_only:
                yield pa.record_batch([pa.array(anchor)], ["anchor"])
            else:
                ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
                columns = [ids[text], start.astype(np.int32), windows.astype(np.int32), anchor, whole]
                yield pa.record_batch([pa.array(c) for c in columns], ["doc_id", "start", "windows", "anchor", "whole"])

    return docs.select("doc_id", "text").mapInArrow(work, "anchor long" if anchors_only else _RUNS)


def _strings(docs: DataFrame, wanted: DataFrame, symbols: Symbols, k: int) -> DataFrame:
    """The packed symbols of the wanted runs."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches):
            read, first = symbols.read(data, bounds)
            read = np.ascontiguousarray(read, symbols.dtype)
            runs = rows.column("runs")
            text = np.repeat(np.arange(rows.num_rows), runs.value_lengths().to_numpy(zero_copy_only=False))
            flat = runs.flatten()
            start, windows = flat.field("start").to_numpy(), flat.field("windows").to_numpy()
            begin = first[text] + start
            packed = [read[b:e].tobytes() for b, e in zip(begin, begin + windows + k - 1)]
            ids = rows.column("doc_id").take(pa.array(text))
            columns = [ids, *(flat.field(c) for c in ("start", "windows", "anchor", "strings", "copies")), pa.array(packed, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "start", "windows", "anchor", "strings", "copies", "packed"])

    per_text = wanted.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows", "anchor", "strings", "copies")).alias("runs")
    )
    return (
        docs.select("doc_id", "text")
        .join(per_text.hint("shuffle_hash"), "doc_id")
        .mapInArrow(work, _STRINGS)
    )


def _portions(buckets: pa.Table) -> Iterator[pa.Table]:
    """Whole buckets of a sorted table, about ``JUDGED_BYTES`` at a time."""
    sizes = np.cumsum(pc.binary_length(buckets.column("packed")).to_numpy())
    heads = np.flatnonzero(np.diff(buckets.column("anchor").to_numpy())) + 1
    before = sizes[heads - 1] // JUDGED_BYTES
    cuts = heads[np.diff(before, prepend=0) > 0].tolist()
    for first, end in zip([0, *cuts], [*cuts, len(buckets)]):
        yield buckets.slice(first, end - first)


def _by_bucket(strings: DataFrame, repeated: Callable, k: int) -> DataFrame:
    """Apply ``repeated`` to whole buckets, many at a time, as they arrive sorted by minimiser."""

    def found(table: pa.Table) -> pa.RecordBatch:
        packed = table.column("packed").combine_chunks()
        start, windows, copies = (table.column(c).to_numpy() for c in ("start", "windows", "copies"))
        row, offset = repeated(packed, table.column("anchor").to_numpy(), windows)
        single = copies[row] == 1
        row, offset = row[single], offset[single]
        ids = table.column("doc_id").to_numpy()[row]
        return _spans(ids, start[row] + offset)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            anchors = held.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut and held.nbytes > JUDGED_BYTES:
                yield from map(found, _portions(held.slice(0, cut)))
                held = held.slice(cut)
        if held is not None:
            yield from map(found, _portions(held))

    return strings.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(work, _SPANS)


def _spans(ids: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Consecutive windows of a text as one span."""
    order = np.lexsort((at, ids))
    ids, at = ids[order], at[order]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(ids) != 0) | (np.diff(at) > 1)
    heads = np.flatnonzero(new)
    columns = [ids[heads], at[heads].astype(np.int32), np.diff(np.append(heads, len(at))).astype(np.int32)]
    return pa.record_batch([pa.array(c) for c in columns], ["doc_id", "start", "windows"])


def _divided(strings: DataFrame, symbols: Symbols, k: int, q: int, size: int) -> DataFrame:
    """Cut each string's windows into groups of ``size`` by their distance from the minimiser.

    ``whole`` hashes the string that spans a group's windows, ``shared`` the part
    that all windows at such distances have in common.
    """
    names = ["doc_id", "start", "windows", "copies", "anchor", "whole", "shared", "packed"]
    types = [pa.int64(), pa.int32(), pa.int32(), *[pa.int64()] * 4, pa.binary()]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {c: [] for c in names}
            for row in batch.to_pylist():
                read = np.frombuffer(row["packed"], symbols.dtype)
                hashed = Substrings(symbols.values(read))
                minimiser = int(np.argmax(hashed.all(q).view(np.int64) == row["anchor"]))
                group = (minimiser - np.arange(row["windows"])) // size
                heads = np.flatnonzero(np.append(True, np.diff(group) != 0))
                windows = np.diff(np.append(heads, row["windows"]))
                ends = heads + windows + k - 1
                common = minimiser - group[heads] * size
                columns["start"] += (row["start"] + heads).tolist()
                columns["windows"] += windows.tolist()
                columns["whole"] += hashed.at(heads, ends).view(np.int64).tolist()
                columns["shared"] += hashed.at(common, common - size + 1 + k).view(np.int64).tolist()
                columns["packed"] += [read[b:e].tobytes() for b, e in zip(heads, ends)]
                for c in ("doc_id", "copies", "anchor"):
                    columns[c] += [row[c]] * len(heads)
            yield pa.record_batch([pa.array(columns[c], t) for c, t in zip(names, types)], names)

    return strings.select("doc_id", "start", "windows", "copies", "anchor", "packed").mapInArrow(
        work, "doc_id long, start int, windows int, copies long, anchor long, whole long, shared long, packed binary"
    )


def _by_groups(strings: DataFrame, symbols: Symbols, k: int, q: int) -> DataFrame:
    """Repeated windows of crowded minimisers, judged in groups.

    If the string that spans a group occurs again, all its windows repeat. If the
    part they share doesn't, none does. Only other groups are divided further, so
    a passage quoted in many contexts gives each text a few rows for its ends. One
    group of each repeated string goes on with them, as texts that share only some
    of its windows are compared with it.
    """
    sizes = [1]
    while sizes[-1] * DIVIDE <= k - q:
        sizes.append(sizes[-1] * DIVIDE)
    found = []
    for size in reversed(sizes):
        groups = stored(_divided(strings, symbols, k, q, size), "window-groups")
        # Groups of strings already known to repeat have nothing to find among themselves.
        shared = groups.groupBy("anchor", "shared").agg(F.count("*").alias("n"), F.min("copies").alias("fewest"))
        whole = groups.groupBy("anchor", "whole").agg(
            F.count("*").alias("again"), F.min(F.struct("doc_id", "start")).alias("one")
        )
        judged = stored(
            groups.join(shared.where("n > 1 AND fewest = 1").select("anchor", "shared"), ["anchor", "shared"])
            .join(whole.where("again > 1"), ["anchor", "whole"], "left"),
            "judged-groups",
        )
        found.append(judged.where("again IS NOT NULL AND copies = 1").select("doc_id", "start", "windows"))
        strings = judged.where("again IS NULL OR (doc_id = one.doc_id AND start = one.start)").withColumn(
            "copies", F.coalesce("again", "copies")
        )
    return reduce(DataFrame.unionByName, found)


def repeated_spans(docs: DataFrame, symbols: Symbols, k: int, q: int, repeated: Callable) -> DataFrame:
    """Spans ``(doc_id, start, windows)`` of windows of ``k`` symbols that also start anywhere else.

    ``repeated(packed, anchors, windows)`` gets the strings of whole buckets and
    returns the string and the offset of each window that occurs twice in them.
    Spans of one text may touch. ``doc_id`` must be unique; a NULL text has no windows.
    """
    docs = docs.where("doc_id IS NOT NULL")
    common = stored(
        _runs(docs, symbols, k, q, True).groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"),
        "repeated-minimisers",
    )
    runs = stored(_runs(docs, symbols, k, q, False).join(common, "anchor"), "repeated-runs")
    distinct = stored(
        runs.groupBy("anchor", "whole").agg(
            F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "windows")).alias("one")
        ),
        "distinct-runs",
    )
    copied = runs.join(distinct.where("copies > 1").select("anchor", "whole"), ["anchor", "whole"]).select(
        "doc_id", "start", "windows"
    )
    contested = stored(
        distinct.groupBy("anchor").agg(F.count("*").alias("strings"), F.min("copies").alias("fewest"))
        .where("strings > 1 AND fewest = 1").select("anchor", "strings"),
        "contested-minimisers",
    )
    wanted = distinct.join(contested, "anchor").select("one.*", "anchor", "strings", "copies")
    strings = stored(_strings(docs, wanted, symbols, k), "contested-strings")
    few = F.col("strings") <= BUCKET_STRINGS
    return stored(
        copied.unionByName(_by_bucket(strings.where(few), repeated, k)).unionByName(
            _by_groups(strings.where(~few), symbols, k, q)
        ),
        "repeated-spans",
    )


def covered(spans: pa.Scalar, k: int, n: int) -> np.ndarray:
    """Which of a text's ``n`` symbols lie in a window of its spans."""
    if not spans.is_valid:
        return np.zeros(n, bool)
    starts, windows = (spans.values.field(c).to_numpy() for c in ("start", "windows"))
    opened = np.bincount(np.minimum(starts, n), minlength=n + 1)
    closed = np.bincount(np.minimum(starts + windows + k - 1, n), minlength=n + 1)
    return np.cumsum(opened - closed)[:n] > 0


def cut(docs: DataFrame, spans: DataFrame, result: str, work: Callable) -> DataFrame:
    """Join each text with its spans and let ``work`` make the ``result`` columns from a slice.

    The input's other columns stay as they are, in the struct ``rest``.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    per_text = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    narrow = docs.select("doc_id", "text", (F.struct(*rest) if rest else F.struct(F.lit(0).alias("none"))).alias("rest"))
    schema = f"doc_id long, rest {narrow.schema['rest'].dataType.simpleString()}, {result}"

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in result.split(", ")]
        for rows, data, bounds in text_slices(batches):
            columns = work(rows.column("spans"), data, bounds)
            yield pa.record_batch([rows.column("doc_id"), rows.column("rest"), *columns], ["doc_id", "rest", *names])

    return narrow.join(per_text.hint("shuffle_hash"), "doc_id", "left").mapInArrow(each, schema)
