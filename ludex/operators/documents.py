"""Rulebook files to page-cited chunks.

Files arrive as rows of a binary-file listing (``path, modification_time,
length, content``), as ``spark.read.format("binaryFile")`` gives them. Each
step is row-local (decode, split, tokenize, window, hash) or a join with the
small registry, so extraction and chunking scale with the number of files and
never gather a document in one place beyond its own row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.text import has_content, sha256_hex, short_hash, token_count, tokens, window_starts

CHUNK_TOKENS = 500
CHUNK_OVERLAP = 50
PAGE_BREAK = "\\f"
CHUNK_COLUMNS = ("chunk_id", "game_slug", "source_file", "page", "chunk_index", "text", "tokens", "content_hash")


def file_name(path_col: str = "path"):
    """The part of a path after its last '/'."""
    return F.regexp_extract(F.col(path_col), r"([^/]*)$", 1)


def resolve_registry(registry: DataFrame, games: DataFrame) -> DataFrame:
    """Registry rows with the default file name and the catalog game they name."""
    names = games.select(F.col("game_id").alias("catalog_id"), F.col("name").alias("game_name"))
    distinct_rows = registry.select("slug", "filename", "display_name", "catalog_id").distinct()
    return distinct_rows.join(names, "catalog_id", "left").select(
        "slug",
        F.coalesce("filename", F.concat("slug", F.lit(".pdf"))).alias("filename"),
        "display_name",
        "catalog_id",
        "game_name",
        F.col("game_name").isNotNull().alias("in_catalog"),
    )


def registry_files(registry: DataFrame) -> DataFrame:
    """Distinct ``(slug, filename)`` of the registry, a missing file name meaning ``<slug>.pdf``."""
    return registry.select(
        "slug", F.coalesce("filename", F.concat("slug", F.lit(".pdf"))).alias("filename")
    ).distinct()


def listing(files: DataFrame, listed_at=None) -> DataFrame:
    """One listing of the folder: the given ``listed_at``, or the latest one."""
    if listed_at is None:
        listed_at = files.agg(F.max("listed_at")).first()[0]
    return files.filter(F.col("listed_at") == F.lit(listed_at))


def listing_times(files: DataFrame) -> list:
    """The distinct listing times, oldest first (one value per listing)."""
    return [r[0] for r in files.select("listed_at").distinct().orderBy("listed_at").collect()]


def duplicate_slugs(resolved: DataFrame) -> DataFrame:
    return (
        resolved.groupBy("slug")
        .agg(F.count_distinct("filename").alias("files"))
        .filter(F.col("files") > 1)
        .select("slug")
    )


def registry_audit(resolved: DataFrame, listed: DataFrame) -> DataFrame:
    """``(kind, subject)`` findings: unregistered and missing files, bad and duplicate slugs."""
    names = listed.select(file_name().alias("name")).distinct()
    registered = resolved.select(F.col("filename").alias("name")).distinct()
    unregistered = names.filter(F.lower("name").endswith(".pdf")).join(registered, "name", "left_anti")
    missing = registered.join(names, "name", "left_anti")
    bad = resolved.select("slug").distinct().filter(F.col("slug").rlike(r"(?U)[\p{Lu}\s]"))
    return (
        unregistered.select(F.lit("unregistered_file").alias("kind"), F.col("name").alias("subject"))
        .unionByName(missing.select(F.lit("missing_file").alias("kind"), F.col("name").alias("subject")))
        .unionByName(bad.select(F.lit("bad_slug").alias("kind"), F.col("slug").alias("subject")))
        .unionByName(duplicate_slugs(resolved).select(F.lit("duplicate_slug").alias("kind"), F.col("slug").alias("subject")))
        .distinct()
    )


def fingerprint(files: DataFrame) -> DataFrame:
    """SHA-256 of every listed file's bytes, with its time and length."""
    return files.select("listed_at", "path", "modification_time", "length", sha256_hex(F.col("content")).alias("sha256"))


def registered_files(resolved: DataFrame, listed: DataFrame) -> DataFrame:
    """Listed files that belong to a slug: name equal to a resolved filename, slug not duplicated."""
    owners = resolved.join(duplicate_slugs(resolved), "slug", "left_anti").select(
        F.col("slug").alias("game_slug"), F.col("filename").alias("source_file")
    ).distinct()
    return listed.withColumn("source_file", file_name()).join(owners, "source_file")


def decodable(content) -> F.Column:
    return F.is_valid_utf8(content.cast("string"))


def undecodable_files(owned: DataFrame) -> DataFrame:
    """Registered files whose bytes are not valid UTF-8; they give no pages."""
    return owned.filter(~decodable(F.col("content"))).select("path", "game_slug", "source_file")


def extract_pages(owned: DataFrame) -> DataFrame:
    """One row per non-blank form-feed separated page, numbered from 1 counting blank pages."""
    text = F.col("content").cast("string")
    parts = owned.filter(decodable(F.col("content"))).select(
        "game_slug", "source_file", F.posexplode(F.split(text, PAGE_BREAK, -1)).alias("pos", "text")
    )
    return parts.filter(has_content(F.col("text"))).select(
        "game_slug", "source_file", (F.col("pos") + 1).cast("int").alias("page"), "text"
    )


#: Turns a file's bytes into the texts of its pages, in order.
Extractor = Callable[[bytes], Iterable[str | None]]


def extracted_pages(owned: DataFrame, extractor: Extractor) -> DataFrame:
    """``game_slug, source_file, path, page, text, error``: pages read by a supplied extractor, such as a PDF reader.

    Files reach the extractor one at a time. Pages are numbered from 1, counting
    those without text, which give no row. A file that the extractor fails on,
    or that has no bytes, gives one row with the ``error`` and no page, whatever
    pages came before, so that a broken file neither stops the job nor leaves half a
    rulebook. Characters that UTF-8 can't hold become question marks.
    """

    def read(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in files:
            for slug, name, path, content in batch.itertuples(index=False):
                try:
                    texts = enumerate(extractor(bytes(content)), 1)
                    pages = [(i, text.encode("utf-8", "replace").decode(), None) for i, text in texts if text]
                except Exception as error:
                    pages = [(None, None, f"{type(error).__name__}: {error}")]
                found = pd.DataFrame(pages, columns=["page", "text", "error"]).astype({"page": "Int32"})
                yield found.assign(game_slug=slug, source_file=name, path=path)

    found = owned.select("game_slug", "source_file", "path", "content").mapInPandas(
        read, "game_slug string, source_file string, path string, page int, text string, error string"
    )
    return found.where(F.col("error").isNotNull() | has_content(F.col("text")))


def page_token_counts(pages: DataFrame) -> DataFrame:
    return pages.select("game_slug", "page", token_count(F.col("text")).cast("int").alias("tokens"))


def chunk_pages(pages: DataFrame, size: int = CHUNK_TOKENS, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Overlapping token windows within each page, with ids and 16-digit content hashes."""
    tokenised = pages.select("game_slug", "source_file", "page", tokens(F.col("text")).alias("toks"))
    windows = tokenised.select(
        "game_slug", "source_file", "page", "toks",
        F.posexplode(window_starts(F.size("toks"), size, overlap)).alias("chunk_index", "start"),
    )
    chunked = windows.select(
        "game_slug", "source_file", "page", F.col("chunk_index").cast("int").alias("chunk_index"),
        F.slice("toks", F.col("start") + 1, size).alias("window"),
    )
    text = F.array_join("window", " ")
    return chunked.select(
        F.concat_ws(":", "game_slug", F.col("page").cast("string"), F.col("chunk_index").cast("string")).alias("chunk_id"),
        "game_slug", "source_file", "page", "chunk_index",
        text.alias("text"),
        F.size("window").cast("int").alias("tokens"),
        short_hash(text).alias("content_hash"),
    )


def index_stats(chunks: DataFrame) -> DataFrame:
    """Chunks, distinct pages and mean tokens per slug, plus one overall row '*'."""
    per_slug = chunks.groupBy("game_slug").agg(
        F.count(F.lit(1)).alias("chunks"), F.count_distinct("page").alias("pages"), F.avg("tokens").alias("avg_tokens")
    )
    overall = chunks.agg(
        F.count(F.lit(1)).alias("chunks"),
        F.count_distinct("game_slug", "page").alias("pages"),
        F.avg("tokens").alias("avg_tokens"),
    ).filter(F.col("chunks") > 0).select(F.lit("*").alias("game_slug"), "chunks", "pages", "avg_tokens")
    return per_slug.unionByName(overall)


def rulebook_status(resolved: DataFrame, listed: DataFrame, chunks: DataFrame) -> DataFrame:
    """``ready`` for each slug with chunks; for the others, the first reason why there are none."""
    indexed = chunks.groupBy("game_slug").agg(F.count_distinct("page").alias("pages"), F.count(F.lit(1)).alias("chunks"))
    duplicated = duplicate_slugs(resolved).withColumn("duplicated", F.lit(True))
    files = listed.select(file_name().alias("filename"), decodable(F.col("content")).alias("readable"))
    found = resolved.join(files, "filename", "left").groupBy("slug").agg(F.max("readable").alias("readable"))
    status = (
        F.when(F.col("chunks") > 0, "ready")
        .when(F.col("duplicated"), "duplicate_slug")
        .when(F.col("readable").isNull(), "missing_file")
        .when(~F.col("readable"), "unreadable")
        .otherwise("no_text")
    )
    return (
        found.join(duplicated, "slug", "left")
        .join(indexed.withColumnRenamed("game_slug", "slug"), "slug", "left")
        .select(
            F.col("slug").alias("game_slug"), status.alias("status"),
            *(F.coalesce(c, F.lit(0)).alias(c) for c in ("pages", "chunks")),
        )
    )


def rulebook_coverage(games: DataFrame, resolved: DataFrame, chunks: DataFrame) -> DataFrame:
    """Catalog games with a registered rulebook and with indexed chunks, as counts and shares."""
    registered = resolved.filter(F.col("in_catalog")).select(F.col("catalog_id").alias("game_id")).distinct()
    indexed_slugs = chunks.select(F.col("game_slug").alias("slug")).distinct()
    indexed = (
        resolved.filter(F.col("in_catalog")).join(indexed_slugs, "slug", "left_semi")
        .select(F.col("catalog_id").alias("game_id")).distinct()
    )
    flags = (
        games.select("game_id").distinct()
        .join(registered.withColumn("r", F.lit(1)), "game_id", "left")
        .join(indexed.withColumn("i", F.lit(1)), "game_id", "left")
    )
    return flags.agg(
        F.count(F.lit(1)).alias("games"),
        F.count("r").alias("registered_games"),
        F.count("i").alias("indexed_games"),
    ).select(
        "games", "registered_games", "indexed_games",
        F.try_divide(F.col("indexed_games").cast("double"), F.col("games").cast("double")).alias("indexed_share"),
    )


def manifest_diff(manifest: DataFrame, current: DataFrame) -> DataFrame:
    """``new`` / ``changed`` / ``unchanged`` / ``removed`` per path, by SHA-256 and rulebook slug, never by time."""
    m = manifest.select("path", F.col("game_slug").alias("m_slug"), F.col("sha256").alias("m_sha"))
    c = current.select("path", F.col("game_slug").alias("c_slug"), F.col("sha256").alias("c_sha"))
    joined = m.join(c, "path", "full_outer")
    status = (
        F.when(F.col("m_sha").isNull(), "new")
        .when(F.col("c_sha").isNull(), "removed")
        .when((F.col("m_sha") == F.col("c_sha")) & F.col("m_slug").eqNullSafe(F.col("c_slug")), "unchanged")
        .otherwise("changed")
    )
    return joined.select("path", F.coalesce("c_slug", "m_slug").alias("game_slug"), status.alias("status"))


def delete_files(index: DataFrame, diff: DataFrame) -> DataFrame:
    """Drop every chunk of a changed or removed file (by file, so shortened files leave nothing stale)."""
    gone = diff.filter(F.col("status").isin("changed", "removed")).select(file_name().alias("source_file"))
    return index.join(gone, "source_file", "left_anti")


def upsert_chunks(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old chunks whose id is not among the new ones, plus all new chunks; idempotent."""
    return old.join(new.select("chunk_id"), "chunk_id", "left_anti").unionByName(new)
