"""Packing of tokenised documents into sequences of a fixed capacity.

The packing is planned on the table of lengths, which has one row per length
however many documents there are. Large lengths are rounded up within groups of
equal cardinality (linear grouping), and the few sizes left are combined into
configurations that fill a sequence best. Actual lengths then take the places
of their group, and small ones go where they fit best. The plan maps ranges of
"the n-th piece of length l" to places, so every piece finds its own.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.llm.storage import stored
from ludex.sources.tables import read_table

#: Tokens of a sequence, and the id that ends a document.
CAPACITY = 4096
END = 1

#: Lengths above this share of the capacity are grouped; there are so many groups.
LARGE = 1 / 8
GROUPS = 48

#: Words, and word pieces, whose ids a task surely remembers; it holds at most twice as many.
REMEMBERED = 300_000

#: Pieces of one length that are numbered together, on average at most.
NUMBERED_TOGETHER = 500

#: Rules of the vocabularies whose words are looked up one by one: how texts are normalised, and how words are split.
_NORMALISED = ["NFC", "Replace", "Lowercase"]
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: Visible characters that are letters of their own in composed form, and the vocabulary's split for them.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
#: The vocabulary's letter for each byte: its own if that is visible, else the next from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_LETTERS = {b: b for b in _VISIBLE} | {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*_VISIBLE}))}
_SPACE = re.compile(r"[ \t\n\r\x0b\x0c]+")
#: Characters at which ``str.split`` cuts but the vocabulary does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


class Recent(dict):
    """Values of a function for the keys asked for lately; rare keys are forgotten first."""

    def __init__(self, function: Callable[[str], bytes]):
        self.function = function
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def _splits_words(tokenizer) -> bool:
    """Whether a vocabulary has the rules by which a text's ids are those of its words in turn."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    normalizer, splitter = (json.loads(x.__getstate__()) for x in (tokenizer.normalizer, tokenizer.pre_tokenizer))
    steps = splitter.get("pretokenizers", [])
    return (
        [x["type"] for x in normalizer.get("normalizers", [])] == _NORMALISED
        and [x["type"] for x in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": _SPLIT}
        and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"]
        and all(x.content.startswith("<|") for x in tokenizer.get_added_tokens_decoder().values())
    )


class WordIds:
    """Token ids of texts, as little-endian 32-bit numbers.

    Where no token crosses white space, the ids of words are remembered. A
    vocabulary with other rules than those encodes each text as a whole.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.words = Recent(self.of_word)
        self.pieces = Recent(self.merged)
        self.by_words = _splits_words(self.tokenizer)

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def merged(self, piece: str) -> bytes:
        """Ids of a piece that needs no further normalising or splitting."""
        letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_LETTERS)
        return b"".join([token.id.to_bytes(4, "little") for token in self.tokenizer.model.tokenize(letters)])

    def of_word(self, word: str) -> bytes:
        if _PLAIN.fullmatch(word) and "<|" not in word:
            return b"".join([self.pieces[piece] for piece in _PIECES.findall(word.lower())])
        return self.encode(word)

    def of_text(self, text: str | None) -> bytes:
        text = text or ""
        if not self.by_words:
            return self.encode(text)
        unusual = any(c in text for c in _SEPARATORS)
        words = filter(None, _SPACE.split(text)) if unusual else text.split()
        known = self.words
        return b"".join([known[word] for word in words])


_loaded: dict[str, WordIds] = {}


def tokenize(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every text with the end id, cut into pieces of ``capacity`` only where longer.

    Returns ``doc_id, piece, start, length, ids``; ``ids`` holds little-endian
    32-bit numbers. A NULL or empty text has the end id alone.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _loaded.setdefault(vocabulary, None) or WordIds(vocabulary)
        _loaded[vocabulary] = words
        end, step = np.array([END], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                owner, number, pieces = [], [], []
                for i, text in enumerate(part.column("text")):
                    ids = words.of_text(text.as_py()) + end
                    for k, at in enumerate(range(0, len(ids), step)):
                        owner.append(i)
                        number.append(k)
                        pieces.append(ids[at : at + step])
                number = np.array(number, np.int32)
                length = np.array([len(p) // 4 for p in pieces], np.int64)
                columns = [
                    part.column("doc_id").take(pa.array(owner, pa.int64())),
                    pa.array(number), pa.array(number.astype(np.int64) * capacity), pa.array(length), pa.array(pieces, pa.binary()),
                ]
                yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, piece int, start long, length long, ids binary")


def _fullest(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each size fill the capacity best, by dynamic programming over the total."""
    came: dict[int, tuple[int, int]] = {0: (-1, 0)}
    for i, size in enumerate(sizes):
        for total in sorted(came):
            for n in range(1, min(left[i], (capacity - total) // size) + 1):
                came.setdefault(total + n * size, (i, n))
    counts, total = [0] * len(sizes), max(came)
    while total:
        i, n = came[total]
        counts[i] += n
        total -= n * sizes[i]
    return counts


class _Plan:
    """Sequences as intervals of equal filling, and the places given to each length so far."""

    def __init__(self) -> None:
        self.next = 0
        self.ranks: dict[int, int] = defaultdict(int)
        self.places: list[tuple[int, int, int, int, int]] = []  # length, first rank, per sequence, sequence, offset

    def put(self, length: int, each: int, base: int, sequences: int, offset: int) -> None:
        self.places.append((length, self.ranks[length], each, base, offset))
        self.ranks[length] += each * sequences


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Each row ``(length, first rank, per sequence, sequence, offset)`` holds from
    its first rank to that of the next row of the same length: consecutive
    pieces take ``per sequence`` places from ``offset`` on, then the next sequence.
    """
    plan = _Plan()
    large = sorted((length for length in counts if length > capacity * LARGE), reverse=True)
    groups: list[list[list[int]]] = []  # runs [length, pieces] of each group, the longest first
    share = -(-sum(counts[x] for x in large) // GROUPS) if large else 1
    room = 0
    for length in large:
        left = counts[length]
        while left:
            if not room:
                groups.append([])
                room = share
            n = min(left, room)
            groups[-1].append([length, n])
            left, room = left - n, room - n
    sizes = [g[0][0] for g in groups]
    remaining = [sum(n for _, n in g) for g in groups]
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, sequences)

    while any(remaining):
        open_ = [i for i, n in enumerate(remaining) if n]
        config = _fullest([sizes[i] for i in open_], [remaining[i] for i in open_], capacity)
        config = [(i, n) for i, n in zip(open_, config) if n]
        times = min(remaining[i] // n for i, n in config)
        filled = [(plan.next, times, 0)]
        plan.next += times
        for i, n in config:
            remaining[i] -= n * times
            for _ in range(n):
                split = []
                for base, sequences, used in filled:
                    while sequences:
                        run = groups[i][0]
                        m = min(sequences, run[1])
                        plan.put(run[0], 1, base, m, used)
                        split.append((base, m, used + run[0]))
                        base, sequences, run[1] = base + m, sequences - m, run[1] - m
                        if not run[1]:
                            groups[i].pop(0)
                filled = split
        for base, sequences, used in filled:
            gaps[capacity - used].append((base, sequences))

    free = sorted(g for g in gaps if g)
    for length in sorted((x for x in counts if x <= capacity * LARGE), reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(free, length)
            if at == len(free):
                sequences = -(-left // (capacity // length))
                gaps[capacity].append((plan.next, sequences))
                insort(free, capacity)
                plan.next += sequences
                continue
            gap = free[at]
            base, sequences = gaps[gap].pop()
            each = min(gap // length, left)
            m = min(sequences, left // each)
            plan.put(length, each, base, m, capacity - gap)
            left -= each * m
            for free_now, rest in ((gap - each * length, (base, m)), (gap, (base + m, sequences - m))):
                if free_now and rest[1]:
                    if not gaps[free_now] and free_now not in free:
                        insort(free, free_now)
                    gaps[free_now].append(rest)
            if not gaps[gap]:
                free.remove(gap)
    return np.array(sorted(plan.places), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset``; sequences have no gaps before their end.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; its
    other columns stay, but earlier places in columns of these two names are replaced. Equal rows take places of their own. The driver sees one
    row per length only.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.sparkContext.broadcast(plan_packing(counts, capacity))
    buckets = -(-sum(counts.values()) // NUMBERED_TOGETHER) or 1
    dealt = pieces.withColumn("sequence_id", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = stored(
        dealt.groupBy("length", "sequence_id").agg(F.count("*").alias("offset")).withColumn(
            "offset",
            F.sum("offset").over(Window.partitionBy("length").orderBy("sequence_id")) - F.col("offset"),
        ),
        "length-offsets",
    )
    inside = Window.partitionBy("length", "sequence_id").orderBy("doc_id", "piece")
    ranked = (
        dealt.join(before, ["length", "sequence_id"])
        .withColumn("offset", F.col("offset") + F.row_number().over(inside) - 1)
        .select(*pieces.columns, "sequence_id", "offset")
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("offset").to_numpy()
            row = table[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            ahead, inner = np.divmod(rank - row[:, 1], row[:, 2])
            columns = dict(zip(batch.schema.names, batch.columns))
            columns |= {"sequence_id": pa.array(row[:, 3] + ahead), "offset": pa.array(row[:, 4] + inner * length)}
            yield pa.record_batch(list(columns.values()), list(columns))

    return ranked.mapInArrow(work, ranked.schema)


def packed_sequences(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The place of every document's tokens in sequences of 4096; ``vocabulary`` defaults to the one in TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenize(read_table(spark, data_dir, "documents"), vocabulary)
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces")
    return pack(pieces)
