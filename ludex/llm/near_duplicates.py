"""Near-duplicate documents by circulant MinHash with exact confirmation.

A document is the set of its distinct word shingles. One permutation scatters
the shingles over a ring; a second one, shifted by one place for each
coordinate, gives the whole signature. Bands of the signature bring likely pairs
together, and full sets decide.

Documents with equal sets form a class with one representative. A band's bucket
may hold very many near copies, so its members are compared with one central
member first. Buckets that this leaves in several components are searched
exactly: two sets that are similar enough share one of their rarest shingles,
and only documents of different components that do are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.llm.batches import text_slices
from ludex.llm.graphs import components
from ludex.llm.hashing import BYTE_VALUES, Substrings, lower_ascii, mix, word_spans
from ludex.llm.storage import stored
from ludex.sources.tables import read_table

#: Words of a shingle, and the similarity in per cent from which documents are linked.
SHINGLE = 5
SIMILAR = 80

#: Bands and coordinates in a band: a pair at 80 per cent is missed once in 30,000 times.
BANDS = 26
ROWS = 5


def shingle_sets(data: np.ndarray, bounds: np.ndarray, shingle: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer words than a shingle count as one."""
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, bounds)
    words = Substrings(Substrings(BYTE_VALUES[data]).at(starts, ends))
    grams = words.all(shingle)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= shingle:
            sets.append(np.unique(grams[a : b - shingle + 1]))
        else:
            sets.append(words.at(np.array([a]), np.array([b])) if b > a else np.zeros(0, np.uint64))
    return sets


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """Circulant MinHash signatures of non-empty sets."""
    places = (mix(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    begins = np.cumsum([0] + [len(s) for s in sets[:-1]])
    found = np.empty((len(sets), coordinates), np.uint32)
    for shift in range(coordinates):
        x = places + np.uint32(shift)
        x *= np.uint32(0x9E3779B1)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x85EBCA77)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE3D)
        found[:, shift] = np.minimum.reduceat(x, begins)
    return found


def _signed(docs: DataFrame, shingle: int) -> DataFrame:
    """Set size, a 128-bit digest of the set and the hash of each band."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches, limit=1_000_000):
            sets = shingle_sets(data, bounds, shingle)
            sizes = np.array([len(s) for s in sets])
            bands = np.zeros((len(sets), BANDS), np.uint64)
            if sizes.any():
                rows_ = signatures([s for s in sets if len(s)], BANDS * ROWS).reshape(-1, BANDS, ROWS)
                hashes = np.zeros(rows_.shape[:2], np.uint64)
                for i in range(ROWS):
                    hashes = mix(hashes + rows_[:, :, i] + np.uint64(1))
                bands[sizes > 0] = hashes
            digests = b"".join(hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets)
            digests = np.frombuffer(digests, np.int64).reshape(-1, 2)
            listed = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel())
            yield pa.record_batch(
                [rows.column("doc_id"), pa.array(sizes), pa.array(digests[:, 0].copy()), pa.array(digests[:, 1].copy()), listed],
                ["doc_id", "n_shingles", "high", "low", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        work, "doc_id long, n_shingles long, high long, low long, bands array<bigint>"
    )


def _sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """Full sets of the wanted documents."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches):
            yield pa.record_batch(
                [rows.column("doc_id"), pa.array([s.tobytes() for s in shingle_sets(data, bounds, shingle)], pa.binary())],
                ["id", "shingles"],
            )

    return docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(work, "id long, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= similar * (len(both) - shared))
            yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(work, "a long, b long")


def _pair(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _rare_pairs(sets: DataFrame, left_over: DataFrame, similar: int) -> DataFrame:
    """Pairs of different components that share a shingle rare enough for them to be similar."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, packed in enumerate(batch.column("shingles")):
                one = np.frombuffer(packed.as_buffer(), np.int64)
                columns = [np.full(len(one), batch.column(c)[i].as_py()) for c in ("id", "component")]
                yield pa.record_batch(
                    [*map(pa.array, columns), pa.array(np.full(len(one), len(one))), pa.array(one)],
                    ["id", "component", "size", "shingle"],
                )

    shingles = stored(
        sets.join(left_over, "id").select("id", "component", "shingles")
        .mapInArrow(spread, "id long, component long, size long, shingle long"),
        "spread-shingles",
    )
    # A shingle of one document joins nothing, but takes a place among the rarest.
    often = stored(shingles.groupBy("shingle").agg(F.count("*").alias("documents")).where("documents > 1"), "shared-shingles")
    own = Window.partitionBy("id")
    longest = F.col("size") - F.ceil(F.col("size") * similar / 100) + 1
    rare = stored(
        shingles.join(often, "shingle")
        .withColumn("place", F.row_number().over(own.orderBy("documents", "shingle")) + F.col("size") - F.count("*").over(own))
        .where(F.col("place") <= longest)
        .select("id", "component", "size", "shingle", "place"),
        "rare-shingles",
    )
    mixed = stored(
        rare.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most"))
        .where("least < most").select("shingle"),
        "mixed-shingles",
    )
    rare = stored(rare.join(mixed, "shingle"), "rare-shingles")
    x, y = rare.alias("x"), rare.alias("y")
    needed = F.ceil((F.col("x.size") + F.col("y.size")) * similar / (100 + similar))
    return x.join(
        y,
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.component") < F.col("y.component"))
        & (F.col("x.place") <= F.col("x.size") - needed + 1)
        & (F.col("y.place") <= F.col("y.size") - needed + 1),
    ).select(*_pair("x.id", "y.id")).distinct()


def find_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, similar: int = SIMILAR) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``similar`` per cent.

    Words are split at ASCII white space and A-Z lower-cased. Returns ``doc_id,
    n_shingles, component_id, kept``: ``component_id`` is the smallest id reachable by
    links, and that document is kept. A NULL, empty or blank text has no shingles and
    is linked with nothing, and neither is a row without an id, which is kept with a
    NULL component. Other ids must be unique.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(_signed(docs, shingle), "signatures")
    nameless = signed.where("doc_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    signed = signed.where("doc_id IS NOT NULL")
    classes = stored(
        signed.where("n_shingles > 0").groupBy("high", "low").agg(F.min("doc_id").alias("id")), "equal-sets"
    )
    members = stored(signed.drop("bands").join(classes, ["high", "low"], "left").drop("high", "low"), "set-members")

    first = members.where("doc_id = id").select("doc_id").distinct()
    places = signed.join(first, "doc_id").select(F.col("doc_id").alias("id"), F.posexplode("bands").alias("band", "value"))
    places = stored(places, "band-places")
    buckets = stored(
        places.groupBy("band", "value").agg(F.count("*").alias("members")).where("members > 1"), "band-buckets"
    )
    together = stored(places.join(buckets, ["band", "value"]), "bucket-members")
    # A member of many full buckets is close to many others, so it is the one to compare with.
    central = stored(together.groupBy("id").agg(F.sum("members").alias("reach")), "bucket-reach")
    centres = stored(
        together.join(central, "id").groupBy("band", "value").agg(F.max(F.struct("reach", "id"))["id"].alias("centre")),
        "bucket-centres",
    )
    sets = stored(_sets(docs, central.select(F.col("id").alias("doc_id")), shingle), "shingle-sets")
    pairs = together.join(centres, ["band", "value"]).where("id <> centre").select(*_pair("id", "centre")).distinct()
    links = stored(_confirmed(pairs, sets, similar), "near-links")

    named = together.join(components(links).withColumnRenamed("node", "id"), "id", "left")
    named = stored(named.withColumn("component", F.coalesce("component", "id")), "named-members")
    open_ = stored(
        named.groupBy("band", "value").agg(F.min("component").alias("least"), F.max("component").alias("most"))
        .where("least < most").select("band", "value"),
        "open-buckets",
    )
    left_over = stored(named.join(open_, ["band", "value"]).select("id", "component").distinct(), "open-members")
    more = _confirmed(stored(_rare_pairs(sets, left_over, similar), "rare-pairs"), sets, similar)
    groups = components(links.unionByName(more)).withColumnRenamed("node", "id")
    named = members.join(groups, "id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id"),
    )
    return named.withColumn("kept", F.col("doc_id") == F.col("component_id")).unionByName(nameless)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their three-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, similar=85)
