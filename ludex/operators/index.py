"""A searchable chunk index on Parquet that is updated in parts.

Chunks lie in buckets by rulebook. A bucket is never rewritten: an update writes
the buckets of changed rulebooks anew, next to the others, and lists for every
bucket which snapshot holds it. Layout below an index root::

    snapshots/<id>/bucket=<n>/  chunks with their embeddings, of the buckets that this update touched
    statistics/<id>/            per bucket and vector position, the chunks that use it; position -1 counts all
    buckets/<id>/               every bucket of the index: the snapshot that holds it and its number of chunks
    manifests/<id>/             one row per indexed file: path, rulebook, time, SHA-256
    extracted/<id>/             pages and errors of a supplied extractor, for the files that this update read
    commits/                    one row per publication: snapshot, version of its inputs, time

The commit row comes last, and readers take the latest one. A job stopped at any
point leaves the previous state current; a rerun computes the same snapshot id (a
hash of the parent id and the file fingerprints) and finishes it. Only new and
changed files are embedded.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import documents as docs
from ludex.operators.embedding import Embedder, embed_column, position_counts

log = logging.getLogger(__name__)

INDEX_COLUMNS = ("chunk_id", "game_slug", "source_file", "page", "chunk_index", "text", "content_hash", "embedding")
CHUNK_SCHEMA = (
    "chunk_id string, game_slug string, source_file string, page int, chunk_index int, text string, "
    "content_hash string, embedding array<float>"
)
MANIFEST_SCHEMA = "path string, game_slug string, source_file string, modification_time timestamp, sha256 string"
COMMIT_SCHEMA = "snapshot string, version string, committed_at timestamp"
BUCKET_SCHEMA = "bucket int, snapshot string, chunks long, of int"
STATISTICS_SCHEMA = "bucket int, position int, chunks long"

#: Bytes of rulebook files that a bucket of a new index should hold, and how many buckets it may have.
BUCKET_BYTES = 64_000_000
BUCKETS = (16, 50_000)


@dataclass
class IndexState:
    """A published state. ``buckets`` lists ``(bucket, snapshot, chunks)`` for those that hold chunks, ``of`` counts all."""

    spark: SparkSession
    root: str
    snapshot: str | None
    manifest: DataFrame
    version: str | None = None
    buckets: list[tuple[int, str, int]] = field(default_factory=list)
    of: int = 0

    @property
    def total(self) -> int:
        return sum(n for *_, n in self.buckets)

    @property
    def chunks(self) -> DataFrame:
        """All chunks of the index."""
        return self.read({b for b, *_ in self.buckets})

    def read(self, wanted: set[int]) -> DataFrame:
        """The chunks of some buckets."""
        paths = [f"{self.root}/snapshots/{sid}/bucket={b}" for b, sid, _ in self.buckets if b in wanted]
        if not paths:
            return self.spark.createDataFrame([], CHUNK_SCHEMA)
        return self.spark.read.schema(CHUNK_SCHEMA).parquet(*paths)

    def asked(self, questions: DataFrame) -> DataFrame:
        """The chunks of the buckets that hold the questions' rulebooks."""
        if not self.buckets:
            return self.chunks
        return self.read({r[0] for r in questions.select(bucket_of("game_slug", self.of)).distinct().collect()})

    def position_counts(self) -> DataFrame:
        """Chunks that use each vector position, and all chunks as position -1, from the stored statistics."""
        if not self.buckets:
            return self.spark.createDataFrame([], "position int, chunks long")
        live = self.spark.createDataFrame([(b, sid) for b, sid, _ in self.buckets], "bucket int, snapshot string")
        paths = [f"{self.root}/statistics/{sid}" for sid in {sid for _, sid, _ in self.buckets}]
        stored = self.spark.read.schema(STATISTICS_SCHEMA).parquet(*paths)
        stored = stored.withColumn("snapshot", F.regexp_extract(F.col("_metadata.file_path"), "/statistics/([^/]+)/", 1))
        return stored.join(live, ["bucket", "snapshot"]).groupBy("position").agg(F.sum("chunks").alias("chunks"))


def bucket_of(slug: str, of: int) -> Column:
    return F.pmod(F.xxhash64(slug), F.lit(of)).cast("int").alias("bucket")


def current_state(spark: SparkSession, root: str) -> IndexState:
    """The published state; an empty index when nothing is published."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/commits")
        latest = commits.agg(F.max_by(F.struct("snapshot", "version"), "committed_at")).first()[0]
    except AnalysisException:
        latest = None
    if latest is None:
        return IndexState(spark, root, None, spark.createDataFrame([], MANIFEST_SCHEMA))
    sid = latest["snapshot"]
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/manifests/{sid}")
    buckets = spark.read.schema(BUCKET_SCHEMA).parquet(f"{root}/buckets/{sid}").collect()
    live = [(b.bucket, b.snapshot, b.chunks) for b in buckets if b.chunks]
    return IndexState(spark, root, sid, manifest, latest["version"], live, buckets[0].of if buckets else 0)


def current_fingerprints(owned: DataFrame) -> DataFrame:
    """Manifest rows for the registered files of one listing."""
    return owned.select(
        "path", "game_slug", "source_file", "modification_time", docs.sha256_hex(F.col("content")).alias("sha256")
    )


def snapshot_id(parent: str | None, fingerprints: DataFrame) -> str:
    """Deterministic id from the parent id and an order-independent digest of the fingerprints."""
    digest = fingerprints.agg(
        F.coalesce(F.bit_xor(F.xxhash64("path", "game_slug", "sha256")), F.lit(0)).alias("x"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    return "s" + _sha16(f"{parent or 'root'}:{digest['x']}:{digest['n']}")


def _sha16(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def embed_chunks(chunks: DataFrame, embedder: Embedder | None = None) -> DataFrame:
    return embed_column(chunks, "text", "embedding", embedder).select(*INDEX_COLUMNS)


def commit(spark: SparkSession, root: str, sid: str, version: str | None = None) -> None:
    """Make a written snapshot the current one; ``version`` names the state of the inputs that it covers."""
    row = spark.createDataFrame([(sid, version, datetime.now(timezone.utc))], COMMIT_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{root}/commits")


def write_snapshot(spark: SparkSession, root: str, sid: str, chunks: DataFrame, of: int) -> list[tuple[int, str, int]]:
    """Write the chunks of some buckets and their statistics; returns the buckets written."""
    path = f"{root}/snapshots/{sid}"
    placed = chunks.select(*INDEX_COLUMNS, bucket_of("game_slug", of))
    placed.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
    written = spark.read.schema(f"{CHUNK_SCHEMA}, bucket int").parquet(path)
    position_counts(written, "embedding", "bucket").write.mode("overwrite").parquet(f"{root}/statistics/{sid}")
    statistics = spark.read.schema(STATISTICS_SCHEMA).parquet(f"{root}/statistics/{sid}")
    return [(r.bucket, sid, r.chunks) for r in statistics.where("position = -1").collect()]


def publish(
    spark: SparkSession, root: str, sid: str, buckets: list[tuple[int, str, int]], of: int, fingerprints: DataFrame,
    version: str | None = None,
) -> None:
    """Write the manifest and the list of all buckets, then make them the current state."""
    fingerprints.write.mode("overwrite").parquet(f"{root}/manifests/{sid}")
    listed = spark.createDataFrame([(*b, of) for b in buckets] or [(0, sid, 0, of)], BUCKET_SCHEMA)
    listed.coalesce(1).write.mode("overwrite").parquet(f"{root}/buckets/{sid}")
    commit(spark, root, sid, version)


def read_pages(spark: SparkSession, root: str, sid: str, owned: DataFrame, extractor: docs.Extractor | None) -> DataFrame:
    """The pages for one snapshot; those of a supplied extractor are stored, so that no file is read twice.

    Files that the extractor fails on stay in the manifest, with no chunks, and are tried again once they change.
    """
    if extractor is None:
        return docs.extract_pages(owned)
    path = f"{root}/extracted/{sid}"
    docs.extracted_pages(owned, extractor).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    failed = stored.where("error IS NOT NULL").count()
    if failed:
        log.warning("%d rulebook files could not be read; their errors are in %s", failed, path)
    return stored.where("error IS NULL").select("game_slug", "source_file", "page", "text")


def build_index(
    spark: SparkSession, root: str, owned: DataFrame, embedder: Embedder | None = None, version: str | None = None,
    buckets: int | None = None, extractor: docs.Extractor | None = None,
) -> tuple[str, DataFrame]:
    """Full build: chunk and embed every registered file of the listing, publish snapshot and manifest."""
    fingerprints = current_fingerprints(owned)
    sid = snapshot_id(current_state(spark, root).snapshot, fingerprints)
    if buckets is None:
        size = owned.agg(F.sum(F.octet_length("content"))).first()[0] or 0
        buckets = min(max(size // BUCKET_BYTES, BUCKETS[0]), BUCKETS[1])
    chunks = embed_chunks(docs.chunk_pages(read_pages(spark, root, sid, owned, extractor)), embedder)
    publish(spark, root, sid, write_snapshot(spark, root, sid, chunks, buckets), buckets, fingerprints, version)
    return sid, current_state(spark, root).chunks


@dataclass
class ReindexReport:
    files_new: int
    files_changed: int
    files_unchanged: int
    files_removed: int
    chunks_deleted: int
    chunks_embedded: int
    chunks_total: int


@dataclass
class _Update:
    """A written snapshot that is not published yet."""

    sid: str
    fingerprints: DataFrame
    buckets: list[tuple[int, str, int]]
    report: ReindexReport


def write_update(
    spark: SparkSession, state: IndexState, owned: DataFrame, embedder: Embedder | None = None,
    extractor: docs.Extractor | None = None,
) -> _Update | None:
    """Write the buckets that differ between the index and the files of ``owned``; None if no file does.

    In those buckets, chunks of changed and removed files are deleted before the new
    chunks are upserted by id. The index stays as it is until the update is published.
    """
    fingerprints = current_fingerprints(owned)
    diff = docs.manifest_diff(state.manifest, fingerprints).persist()
    try:
        counts = {r["status"]: r["n"] for r in diff.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
        changes = [counts.get(status, 0) for status in ("new", "changed", "unchanged", "removed")]
        if not (changes[0] or changes[1] or changes[3]):
            return None
        differing = diff.where("status != 'unchanged'").select("path")
        # A file that went to another rulebook touches the buckets of both.
        slugs = (side.join(differing, "path", "left_semi").select("game_slug") for side in (state.manifest, fingerprints))
        old_slugs, new_slugs = slugs
        touched = {r[0] for r in old_slugs.union(new_slugs).select(bucket_of("game_slug", state.of)).distinct().collect()}
        kept = docs.delete_files(state.read(touched), diff)
        sid = snapshot_id(state.snapshot, fingerprints)
        fresh = docs.chunk_pages(read_pages(spark, state.root, sid, owned.join(differing, "path", "left_semi"), extractor))
        written = write_snapshot(
            spark, state.root, sid, docs.upsert_chunks(kept, embed_chunks(fresh, embedder)), state.of
        )
        others = [b for b in state.buckets if b[0] not in touched]
        deleted = state.total - sum(n for *_, n in others) - kept.count()
        buckets = others + written
        report = ReindexReport(*changes, deleted, fresh.count(), sum(n for *_, n in buckets))
        return _Update(sid, fingerprints, buckets, report)
    finally:
        diff.unpersist()


def incremental_reindex(
    spark: SparkSession, root: str, owned: DataFrame, embedder: Embedder | None = None, full: bool = False,
    version: str | None = None, extractor: docs.Extractor | None = None,
) -> ReindexReport:
    """Bring the index to the files of ``owned``, embedding only new and changed files.

    Only buckets of rulebooks with such files are written. With nothing changed no
    snapshot is written. With ``full``, or if there is no index yet, every file is
    embedded. ``version`` is stored with the commit.
    """
    state = current_state(spark, root)
    if full or not state.of:
        diff = docs.manifest_diff(state.manifest, current_fingerprints(owned))
        counts = {r["status"]: r["n"] for r in diff.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
        build_index(spark, root, owned, embedder, version, extractor=extractor)
        total = current_state(spark, root).total
        changes = [counts.get(status, 0) for status in ("new", "changed", "unchanged", "removed")]
        return ReindexReport(*changes, state.total, total, total)
    update = write_update(spark, state, owned, embedder, extractor)
    if update is None:
        if version != state.version:
            commit(spark, root, state.snapshot, version)
        return ReindexReport(0, 0, state.manifest.count(), 0, 0, 0, state.total)
    publish(spark, root, update.sid, update.buckets, state.of, update.fingerprints, version)
    return update.report
