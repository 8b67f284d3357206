"""Phrases whose words stand together more often than chance explains.

Every word starts a path of up to five words. Sorted, these paths spell an
acyclic automaton: each state is a phrase, and its weight is the number of paths
through it, which is how often the phrase occurs. Shards count their own paths
first. Ranges of the sorted paths then go to tasks of their own, where the shards'
weights are added and the automaton is built step by step: a state is complete
once the next path leaves it. Only states on the border of a range have parts of
their weight elsewhere; these parts are added at the end.

The first step of a path is the language, so its state weighs all words of that
language. To score a phrase, its two parts are looked up in the same automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.llm.batches import text_slices
from ludex.llm.hashing import BYTE_VALUES, Substrings
from ludex.llm.storage import stored
from ludex.sources.tables import read_table

#: Words of the longest phrase, occurrences that a phrase needs, and phrases kept for each language.
WORDS = 5
LEAST = 100
TOP = 2000

#: Language of texts that name none.
UNKNOWN = "und"

#: Paths that are added up at once.
STEP = 200_000

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\f\r"))
_GAPS = _BREAKS | np.isin(np.arange(256), list(b" \t"))

#: A-Z in lower case. A zero byte ends each word of a path, so that a phrase sorts right before
#: the longer ones it begins; zero bytes of a text become tabs, which no word holds.
_PATH_BYTES = np.arange(256, dtype=np.uint8)
_PATH_BYTES[65:91] += 32
_PATH_BYTES[0] = 9


def word_paths(data: np.ndarray, bounds: np.ndarray, longest: int) -> tuple[np.ndarray, ...]:
    """The words' bytes, the start and end of the path from each word, and the word's text."""
    data = np.insert(data, bounds[1:], 10)
    gap = _GAPS[data]
    after = np.append(True, gap[:-1])
    starts, ends = np.flatnonzero(~gap & after), np.flatnonzero(gap & ~after)
    text = np.searchsorted(bounds + np.arange(len(bounds)), starts, "right") - 1
    piece = np.cumsum(_BREAKS[data])[starts]
    last = np.minimum(np.arange(len(starts)) + longest, np.searchsorted(piece, piece, "right")) - 1
    written = ~gap | ~after
    words = np.where(gap, 0, _PATH_BYTES[data])[written].astype(np.uint8)
    close = np.cumsum(ends - starts + 1)
    return words, close - (ends - starts + 1), close[last], text


def _gathered(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """Byte strings ``data[begin:end]``, which may overlap."""
    offsets = np.append(0, np.cumsum(end - begin))
    at = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], end - begin)
    return pa.Array.from_buffers(
        pa.string(), len(begin), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at])]
    )


def _shard_paths(docs: DataFrame, longest: int) -> DataFrame:
    """``path, weight``: the paths of each shard, each once."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches):
            words, begin, end, text = word_paths(data, bounds, longest)
            paths = pa.table({"lang": rows.column("lang").take(pa.array(text)), "words": _gathered(words, begin, end)})
            counted = paths.group_by(["lang", "words"], use_threads=False).aggregate([([], "count_all")])
            counted = counted.sort_by([("lang", "ascending"), ("words", "ascending")]).combine_chunks()
            for batch in counted.to_batches():
                yield pa.record_batch([batch.column(c) for c in ("lang", "words", "count_all")], ["lang", "words", "weight"])

    paths = docs.select("lang", "text").mapInArrow(work, "lang string, words string, weight long")
    return paths.select(F.concat("lang", "words").alias("path"), "weight")


class _Union:
    """Adds the weights of sorted paths and hands out each state once no path leads through it any more."""

    def __init__(self, longest: int, least: int):
        self.least = least
        #: The state of each level that the last path leads through, and its weight so far.
        self.open: list[tuple[bytes, int] | None] = [None] * (longest + 1)
        #: The range's first path, whose states may have weight in the range before.
        self.border: bytes | None = None

    def add(self, paths: pa.Array, weights: np.ndarray) -> pa.RecordBatch:
        """States that these paths complete, if they are heavy enough or on the range's border."""
        offsets = np.frombuffer(paths.buffers()[1], np.int32)[paths.offset : paths.offset + len(paths) + 1].astype(np.int64)
        data = np.frombuffer(paths.buffers()[2], np.uint8)
        if self.border is None:
            self.border = data[offsets[0] : offsets[1]].tobytes()
        closes = np.flatnonzero(data[: offsets[-1]] == 0) + 1
        first = np.searchsorted(closes, offsets, "right")
        hashed = Substrings(BYTE_VALUES[data])
        found = []
        for level, before in enumerate(self.open):
            row = np.flatnonzero(np.diff(first) > level)
            if not len(row):
                found.append(before)
                self.open[level] = None
                continue
            end = closes[first[row] + level]
            state = hashed.at(offsets[row], end)
            heads = np.flatnonzero(np.append(True, state[1:] != state[:-1]))
            sums = np.add.reduceat(weights[row], heads)

            def named(i: int) -> tuple[bytes, int]:
                return data[offsets[row[heads[i]]] : end[heads[i]]].tobytes(), int(sums[i])

            if before and named(0)[0] == before[0]:
                sums[0] += before[1]
            else:
                found.append(before)
            if row[-1] == len(paths) - 1:
                self.open[level] = named(len(heads) - 1)
                sums = sums[:-1]
            else:
                self.open[level] = None
            found += [named(i) for i in np.flatnonzero((sums >= self.least) | (np.arange(len(sums)) == 0))]
        return self._states([x for x in found if x and (x[1] >= self.least or self.border.startswith(x[0]))])

    def close(self) -> pa.RecordBatch:
        """The states of the last path, which may have weight in the next range."""
        return self._states([x for x in self.open if x])

    @staticmethod
    def _states(found: list[tuple[bytes, int]]) -> pa.RecordBatch:
        paths, weights = zip(*found) if found else ((), ())
        columns = [pa.array(paths, pa.binary()).cast(pa.string()), pa.array(weights, pa.int64())]
        return pa.record_batch(columns, ["path", "weight"])


def _in_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Paths and weights of many batches together."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= STEP:
            yield pa.concat_arrays([b.column(0) for b in held]), np.concatenate([b.column(1).to_numpy() for b in held])
            held, rows = [], 0
    if rows:
        yield pa.concat_arrays([b.column(0) for b in held]), np.concatenate([b.column(1).to_numpy() for b in held])


def phrase_counts(docs: DataFrame, longest: int = WORDS, least: int = LEAST) -> DataFrame:
    """``path, weight`` of each language and of its phrases that occur at least ``least`` times.

    A path is the language in hexadecimal digits and the phrase's words, each ended by a zero byte.
    """
    lang = F.concat(F.hex(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN))), F.lit("\0"))

    def union(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = _Union(longest, least)
        for paths, weights in _in_steps(batches):
            yield states.add(paths, weights)
        yield states.close()

    sorted_paths = (
        _shard_paths(docs.select(lang.alias("lang"), "text"), longest).repartitionByRange("path").sortWithinPartitions("path")
    )
    states = sorted_paths.mapInArrow(union, "path string, weight long")
    is_lang = F.instr("path", "\0") == F.length("path")
    return states.groupBy("path").agg(F.sum("weight").alias("weight")).where((F.col("weight") >= least) | is_lang)


def collocations(
    docs: DataFrame, longest: int = WORDS, least: int = LEAST, top: int = TOP, contained: int = 100
) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    Texts are split into pieces at ``.,;:!?`` and line ends, and into words at
    spaces and tabs, with A-Z in lower case; no phrase crosses a piece. A phrase of
    two to ``longest`` words that occurs ``a >= least`` times is cut in two. Its
    score is ``floor(1000 * a * n / (l * r))``, for ``l`` and ``r`` occurrences of
    the parts and ``n`` words of the language, at the cut where that is least. A phrase goes
    if a longer one that holds it occurs at least ``contained`` percent as often.

    Returns ``lang, rank, phrase, a, l, r, n, score``, by score, then ``a``, then
    phrase. A NULL text is empty; texts without a language are ``und``.
    """
    counts = stored(phrase_counts(docs, longest, least), "phrase-counts")
    steps = F.split("path", "\0")
    candidates = counts.select(
        "path", F.col("weight").alias("a"), steps[0].alias("lang"), F.slice(steps, 2, longest).alias("words")
    ).withColumn("words", F.filter("words", lambda w: w != ""))
    candidates = candidates.where(F.size("words") > 1)

    def path(words):
        return F.concat(F.concat_ws("\0", "lang", words), F.lit("\0"))

    inner = [
        F.when(start + size - 1 <= F.size("words"), path(F.slice("words", start, size)))
        for size in range(2, longest)
        for start in range(1, longest - size + 2)
    ]
    longer = (
        candidates.select("a", "path", F.explode(F.array(F.lit(None).cast("string"), *inner)).alias("inner"))
        .where("inner IS NOT NULL AND inner != path")
        .groupBy(F.col("inner").alias("path"))
        .agg(F.max("a").alias("longer"))
    )
    kept = F.col("longer").isNull() | (100 * F.col("longer") < contained * F.col("a"))
    candidates = candidates.join(longer, "path", "left").where(kept).drop("longer")

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.select(
        "path", "a", "lang", "cut",
        path(F.slice("words", F.lit(1), F.col("cut"))).alias("left"),
        path(F.slice("words", F.col("cut") + 1, F.size("words"))).alias("right"),
        F.concat("lang", F.lit("\0")).alias("root"),
    )
    for part, weight in (("left", "l"), ("right", "r"), ("root", "n")):
        cuts = cuts.join(counts.select(F.col("path").alias(part), F.col("weight").alias(weight)), part)
    a, l, r, n = (F.col(c).cast("decimal(18,0)") for c in "alrn")
    scored = cuts.withColumn("over", a * n * 1000).withColumn("under", l * r).withColumn("score", F.expr("over div under"))
    least_cut = F.min(F.struct("score", "cut", "l", "r", "n")).alias("least")
    phrase = F.expr("substring(path, length(lang) + 2, length(path) - length(lang) - 2)")
    for written, meant in (("\0", " "), ("\t", "\0")):
        phrase = F.replace(phrase, F.lit(written), F.lit(meant))
    scored = scored.groupBy("path", "a", "lang").agg(least_cut).select(
        F.decode(F.unhex("lang"), "utf-8").alias("lang"),
        phrase.alias("phrase"),
        "a", "least.l", "least.r", "least.n", "least.score",
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language in the table ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
