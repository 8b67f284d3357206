"""Rulebook jobs: registry, fingerprints, pages, chunks, the index and question answering."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import documents as docs
from ludex.operators import index as idx
from ludex.operators import retrieval as ret
from ludex.operators.embedding import Embedder, embed_column, idf_weights
from ludex.plans.catalog_jobs import GAME_TABLE_SQL, _input_key, games
from ludex.session import job_dir
from ludex.sources.tables import read_table, table_version, write_table

log = logging.getLogger(__name__)


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rulebook_registry")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rulebook_files")


def resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.resolve_registry(_registry(spark, data_dir), games(spark, data_dir, "name"))


def owned_files(spark: SparkSession, data_dir: str, which: str = "latest") -> DataFrame:
    """Registered files of the earliest or latest listing."""
    files = _files(spark, data_dir)
    times = docs.listing_times(files)
    at = (times[0] if which == "earliest" else times[-1]) if times else None
    listed = docs.listing(files, at) if at is not None else files.limit(0)
    return docs.registered_files(docs.registry_files(_registry(spark, data_dir)), listed)


def pages(spark: SparkSession, data_dir: str, which: str = "latest") -> DataFrame:
    return docs.extract_pages(owned_files(spark, data_dir, which))


def chunks(spark: SparkSession, data_dir: str, which: str = "latest") -> DataFrame:
    return docs.chunk_pages(pages(spark, data_dir, which))


# ---------------------------------------------------------------------------
# SQL statements of the same results (DuckDB dialect), used as checks.

RESOLVE_REGISTRY_SQL = f"""
SELECT r.slug, coalesce(r.filename, r.slug || '.pdf') AS filename, r.display_name, r.catalog_id,
       g.name AS game_name, g.name IS NOT NULL AS in_catalog
FROM (SELECT DISTINCT slug, filename, display_name, catalog_id FROM rulebook_registry) r
LEFT JOIN ({GAME_TABLE_SQL}) g ON g.game_id = r.catalog_id
"""

FILE_FINGERPRINT_SQL = """
SELECT listed_at, path, modification_time, length, sha256(content) AS sha256 FROM rulebook_files
"""

_LATEST_NAMES_SQL = """
(SELECT DISTINCT regexp_extract(path, '([^/]*)$', 1) AS name FROM rulebook_files
 WHERE listed_at = (SELECT max(listed_at) FROM rulebook_files))
"""

REGISTRY_AUDIT_SQL = f"""
WITH res AS ({RESOLVE_REGISTRY_SQL}), names AS {_LATEST_NAMES_SQL}
SELECT DISTINCT kind, subject FROM (
  SELECT 'unregistered_file' AS kind, name AS subject FROM names
   WHERE lower(name) LIKE '%.pdf' AND name NOT IN (SELECT filename FROM res)
  UNION ALL SELECT 'missing_file', filename FROM res WHERE filename NOT IN (SELECT name FROM names)
  UNION ALL SELECT 'bad_slug', slug FROM res WHERE regexp_matches(slug, '[A-Z\\s]')
  UNION ALL SELECT 'duplicate_slug', slug FROM res GROUP BY slug HAVING count(DISTINCT filename) > 1
)
"""



# Unicode White_Space characters, for RE2 whose \s covers ASCII only.
_WS = r"\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_TOKEN_SQL = f"[^{_WS}]+"
_CONTENT_SQL = f"[^{_WS}]"


def _owned_sql(which: str) -> str:
    """Registered files of the earliest (``min``) or latest (``max``) listing."""
    return f"""
    (SELECT l.path, l.modification_time, l.content, o.game_slug, o.source_file
     FROM (SELECT * FROM rulebook_files WHERE listed_at = (SELECT {which}(listed_at) FROM rulebook_files)) l
     JOIN (SELECT DISTINCT slug AS game_slug, filename AS source_file FROM ({RESOLVE_REGISTRY_SQL}) r
           WHERE slug NOT IN (SELECT slug FROM ({RESOLVE_REGISTRY_SQL}) r2 GROUP BY slug HAVING count(DISTINCT filename) > 1)) o
       ON regexp_extract(l.path, '([^/]*)$', 1) = o.source_file)
    """


def _pages_sql(owned: str) -> str:
    return f"""
    SELECT game_slug, source_file, CAST(page AS INTEGER) AS page, ps[page] AS text FROM (
      SELECT game_slug, source_file, ps, unnest(generate_series(1, len(ps))) AS page FROM (
        SELECT game_slug, source_file, string_split(t, chr(12)) AS ps FROM (
          SELECT game_slug, source_file, try(decode(content)) AS t FROM {owned} o
        ) d WHERE t IS NOT NULL
      ) p
    ) x WHERE regexp_matches(ps[page], '{_CONTENT_SQL}')
    """


def _chunks_sql(owned: str) -> str:
    return f"""
    SELECT game_slug || ':' || page || ':' || chunk_index AS chunk_id, game_slug, source_file, page, chunk_index,
           array_to_string(w, ' ') AS text, CAST(len(w) AS INTEGER) AS tokens,
           substr(sha256(array_to_string(w, ' ')), 1, 16) AS content_hash
    FROM (
      SELECT game_slug, source_file, page, CAST(start // 450 AS INTEGER) AS chunk_index,
             list_slice(toks, start + 1, start + 500) AS w
      FROM (
        SELECT *, unnest(generate_series(0, greatest(len(toks) - 51, 0), 450)) AS start FROM (
          SELECT game_slug, source_file, page, regexp_extract_all(text, '{_TOKEN_SQL}') AS toks FROM ({_pages_sql(owned)}) pg
        ) t
      ) s
    ) c
    """


EXTRACT_PAGES_SQL = _pages_sql(_owned_sql("max"))

TOKEN_COUNT_SQL = f"""
SELECT game_slug, page, CAST(len(regexp_extract_all(text, '{_TOKEN_SQL}')) AS INTEGER) AS tokens FROM ({EXTRACT_PAGES_SQL}) p
"""

CHUNK_PAGES_SQL = _chunks_sql(_owned_sql("max"))

INDEX_STATS_SQL = f"""
SELECT game_slug, CAST(count(*) AS BIGINT) AS chunks, CAST(count(DISTINCT page) AS BIGINT) AS pages, avg(tokens) AS avg_tokens
FROM ({CHUNK_PAGES_SQL}) c GROUP BY game_slug
UNION ALL
SELECT '*', CAST(count(*) AS BIGINT), CAST(count(DISTINCT (game_slug, page)) AS BIGINT), avg(tokens)
FROM ({CHUNK_PAGES_SQL}) c HAVING count(*) > 0
"""

MANIFEST_DIFF_SQL = f"""
SELECT coalesce(l.path, e.path) AS path, coalesce(l.game_slug, e.game_slug) AS game_slug,
       CASE WHEN e.path IS NULL THEN 'new' WHEN l.path IS NULL THEN 'removed'
            WHEN sha256(e.content) = sha256(l.content) THEN 'unchanged' ELSE 'changed' END AS status
FROM {_owned_sql('min')} e FULL OUTER JOIN {_owned_sql('max')} l ON e.path = l.path
"""

_GONE_SQL = f"""(SELECT regexp_extract(path, '([^/]*)$', 1) FROM ({MANIFEST_DIFF_SQL}) d WHERE status IN ('changed', 'removed'))"""

INDEX_DELETE_SQL = f"""
SELECT chunk_id, game_slug, source_file, page, content_hash FROM ({_chunks_sql(_owned_sql('min'))}) c
WHERE source_file NOT IN {_GONE_SQL}
"""

INDEX_UPSERT_SQL = f"""
WITH fresh AS (
  SELECT chunk_id, game_slug, source_file, page, content_hash FROM ({_chunks_sql(
      f"(SELECT * FROM {_owned_sql('max')} o WHERE path IN (SELECT path FROM ({MANIFEST_DIFF_SQL}) d WHERE status IN ('new', 'changed')))"
  )}) c
)
SELECT * FROM ({INDEX_DELETE_SQL}) k WHERE chunk_id NOT IN (SELECT chunk_id FROM fresh)
UNION ALL SELECT * FROM fresh
"""

RULEBOOK_COVERAGE_SQL = f"""
WITH res AS ({RESOLVE_REGISTRY_SQL}),
g AS (SELECT DISTINCT game_id FROM ({GAME_TABLE_SQL}) x),
reg AS (SELECT DISTINCT catalog_id AS game_id FROM res WHERE in_catalog),
idx AS (SELECT DISTINCT catalog_id AS game_id FROM res
        WHERE in_catalog AND slug IN (SELECT game_slug FROM ({CHUNK_PAGES_SQL}) c))
SELECT CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE g.game_id IN (SELECT game_id FROM reg)) AS BIGINT) AS registered_games,
       CAST(count(*) FILTER (WHERE g.game_id IN (SELECT game_id FROM idx)) AS BIGINT) AS indexed_games,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE g.game_id IN (SELECT game_id FROM idx)) AS DOUBLE) / count(*) END
         AS indexed_share
FROM g
"""

# ---------------------------------------------------------------------------
# Jobs


def resolve_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct registry row with its file name and catalog game."""
    return resolved(spark, data_dir)


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregistered and missing files, badly formed and duplicated slugs, for the latest listing."""
    return docs.registry_audit(docs.registry_files(_registry(spark, data_dir)), docs.listing(_files(spark, data_dir)))


def file_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256 and time of every listed file."""
    return docs.fingerprint(_files(spark, data_dir))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank pages of every registered file of the latest listing; undecodable files are reported."""
    owned = owned_files(spark, data_dir)
    skipped = docs.undecodable_files(owned)
    report = f"{job_dir(spark, 'extract_pages')}/skipped_files"
    write_table(skipped, report)
    n = spark.read.parquet(report).count()
    if n:
        log.warning("%d rulebook files are not valid UTF-8 and gave no pages; listed in %s", n, report)
    return docs.extract_pages(owned)


def token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace-separated token count of each extracted page."""
    return docs.page_token_counts(pages(spark, data_dir))


def chunk_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """500-token windows with 50 overlap within each page, with ids and hashes."""
    return chunks(spark, data_dir)


def index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk count, pages and mean chunk size per rulebook and overall."""
    return docs.index_stats(chunks(spark, data_dir))


def embed_chunks(spark: SparkSession, data_dir: str, embedder: Embedder | None = None) -> DataFrame:
    """An embedding for every chunk and every question, tagged by kind; ``embedder`` can bring a model of its own."""
    c = chunks(spark, data_dir).select(F.lit("chunk").alias("kind"), F.col("chunk_id").alias("id"), "text")
    q = (
        read_table(spark, data_dir, "ask_requests")
        .dropDuplicates(["request_id"])
        .filter(F.col("question").isNotNull())
        .select(F.lit("question").alias("kind"), F.col("request_id").cast("string").alias("id"), F.col("question").alias("text"))
    )
    return embed_column(c.unionByName(q), "text", embedder=embedder).select("kind", "id", "embedding")


def _fresh_index_root(spark: SparkSession, name: str) -> str:
    return job_dir(spark, name)


def index_rulebooks(
    spark: SparkSession, data_dir: str, embedder: Embedder | None = None, extractor: docs.Extractor | None = None
) -> DataFrame:
    """Full index build over the latest listing: new snapshot, then its manifest.

    ``extractor`` reads the pages of files in another form than text, such as PDF.
    """
    root = _fresh_index_root(spark, "rulebook_index_build")
    owned = owned_files(spark, data_dir)
    sid, written = idx.build_index(spark, root, owned, embedder, extractor=extractor)
    files = idx.current_state(spark, root).manifest.count()
    log.info("indexed %d files into %d chunks (snapshot %s)", files, written.count(), sid)
    return written


def rulebook_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many catalog games have a registered rulebook and how many can be asked about."""
    return docs.rulebook_coverage(games(spark, data_dir, "name"), resolved(spark, data_dir), chunks(spark, data_dir))


def manifest_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every registered file between the earlier and the later listing."""
    earlier = idx.current_fingerprints(owned_files(spark, data_dir, "earliest"))
    later = idx.current_fingerprints(owned_files(spark, data_dir, "latest"))
    return docs.manifest_diff(earlier, later)


def _earlier_index(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    root = _fresh_index_root(spark, "rulebook_index_history")
    _, written = idx.build_index(spark, root, owned_files(spark, data_dir, "earliest"))
    return root, written


def index_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier index without the chunks of files changed or removed since."""
    _, earlier = _earlier_index(spark, data_dir)
    kept = docs.delete_files(earlier, manifest_diff(spark, data_dir))
    return kept.select("chunk_id", "game_slug", "source_file", "page", "content_hash")


def index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pruned earlier index with the chunks of new and changed files upserted by id."""
    _, earlier = _earlier_index(spark, data_dir)
    diff = manifest_diff(spark, data_dir)
    kept = docs.delete_files(earlier, diff)
    changed = diff.filter(F.col("status").isin("new", "changed")).select("path")
    fresh = docs.chunk_pages(docs.extract_pages(owned_files(spark, data_dir, "latest").join(changed, "path", "left_semi")))
    cols = ["chunk_id", "game_slug", "source_file", "page", "content_hash"]
    return docs.upsert_chunks(kept.select(*cols), fresh.select(*cols))


def incremental_reindex(spark: SparkSession, data_dir: str, full: bool = False) -> DataFrame:
    """From the earlier listing's index to the later listing, embedding only new and changed files."""
    root, _ = _earlier_index(spark, data_dir)
    report = idx.incremental_reindex(spark, root, owned_files(spark, data_dir, "latest"), full=full)
    return spark.createDataFrame(
        [tuple(vars(report).values())],
        "files_new bigint, files_changed bigint, files_unchanged bigint, files_removed bigint, "
        "chunks_deleted bigint, chunks_embedded bigint, chunks_total bigint",
    )


def published_state(spark: SparkSession, data_dir: str) -> idx.IndexState:
    """The serving index for ``data_dir``, brought up to date whenever its listings or registry change."""
    version = table_version(spark, data_dir, ["rulebook_registry", "rulebook_files"])
    root = job_dir(spark, "rulebook_index", _input_key(data_dir))
    state = idx.current_state(spark, root)
    if state.snapshot is None or state.version != version:
        idx.incremental_reindex(spark, root, owned_files(spark, data_dir), version=version)
        state = idx.current_state(spark, root)
    return state


def published_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """All chunks of the serving index."""
    return published_state(spark, data_dir).chunks


def _questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ask_requests")


def validate_ask_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slug known and indexed, question length, chunk count; one row per request."""
    return ret.validate_questions(_questions(spark, data_dir), _registry(spark, data_dir), chunks(spark, data_dir)).drop(
        "question"
    )


def _validated_and_retrieved(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    state = published_state(spark, data_dir)
    questions = _questions(spark, data_dir)
    index = state.asked(questions)
    validated = ret.validate_questions(questions, _registry(spark, data_dir), index)
    return validated, ret.retrieve(validated, index, idf=idf_weights(state.position_counts()))


def retrieve_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest chunks of its own rulebook for every valid question."""
    _, retrieved = _validated_and_retrieved(spark, data_dir)
    return retrieved.drop("question")


def build_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grounded prompt of every valid question."""
    _, retrieved = _validated_and_retrieved(spark, data_dir)
    return ret.build_prompts(retrieved)


def answer_with_sources(spark: SparkSession, data_dir: str, answerer: ret.Answerer | None = None) -> DataFrame:
    """An answer citing pages, or the fixed refusal, for every valid question; ``answerer`` can bring a language model."""
    validated, retrieved = _validated_and_retrieved(spark, data_dir)
    return ret.answers(validated, retrieved, answerer)


def ask_batch(spark: SparkSession, data_dir: str, answerer: ret.Answerer | None = None) -> DataFrame:
    """Serve the whole question table: validate, retrieve, answer; write and return the responses."""
    validated, retrieved = _validated_and_retrieved(spark, data_dir)
    out = f"{job_dir(spark, 'ask_batch')}/responses"
    write_table(ret.ask_responses(validated, ret.answers(validated, retrieved, answerer)), out)
    return spark.read.parquet(out)


def ask_refreshed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the serving index to the later listing, part by part, and answer all questions from it.

    A serving index that does not exist yet starts from the earlier listing. One
    that does is never set back, so that other readers keep the rules they have.
    """
    root = job_dir(spark, "rulebook_index", _input_key(data_dir))
    if idx.current_state(spark, root).snapshot is None:
        idx.build_index(spark, root, owned_files(spark, data_dir, "earliest"), version="earlier listing")
    return ask_batch(spark, data_dir).select("request_id", "errors", "answer", "sources")


def reindex_after_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """A recovery drill: what the index holds after an update that stopped before its manifest and was run again."""
    root, _ = _earlier_index(spark, data_dir)
    later = owned_files(spark, data_dir, "latest")
    idx.write_update(spark, idx.current_state(spark, root), later)  # stops here: nothing is published
    idx.incremental_reindex(spark, root, later)
    state = idx.current_state(spark, root)
    stored = state.chunks.select(F.lit("chunk").alias("kind"), F.col("chunk_id").alias("id"), F.col("content_hash").alias("hash"))
    return stored.unionByName(state.manifest.select(F.lit("file").alias("kind"), F.col("path").alias("id"), F.col("sha256").alias("hash")))


def _trial_index(
    spark: SparkSession, data_dir: str, questions: DataFrame, embedder: Embedder | None
) -> tuple[DataFrame, list[float] | None]:
    """Chunks for test questions with the weights of the index: the serving index, or one built with another model."""
    if embedder is None:
        state = published_state(spark, data_dir)
        return state.asked(questions), idf_weights(state.position_counts())
    return idx.build_index(spark, job_dir(spark, "rulebook_index_trial"), owned_files(spark, data_dir), embedder)[1], None


def retrieval_hit_rate(
    spark: SparkSession, data_dir: str, k: int = ret.DEFAULT_TOP_K, embedder: Embedder | None = None
) -> DataFrame:
    """How often the ``k`` chunks nearest to a test question hold the page that it was written from."""
    questions = read_table(spark, data_dir, "rulebook_questions")
    index, idf = _trial_index(spark, data_dir, questions, embedder)
    return ret.hit_rate(questions, index, k, embedder, idf)


def eval_answers(
    spark: SparkSession, data_dir: str, k: int = ret.DEFAULT_TOP_K, embedder: Embedder | None = None,
    answerer: ret.Answerer | None = None,
) -> DataFrame:
    """How often test questions are answered from the page that they were written from, by rulebook and overall.

    Meant for comparing answer generators, and for finding rulebooks that are served
    badly. Each question is answered once; both kinds of rows count the stored judgements.
    """
    questions = read_table(spark, data_dir, "rulebook_questions")
    index, idf = _trial_index(spark, data_dir, questions, embedder)
    asked = ret.test_questions(questions, index, k)
    out = f"{job_dir(spark, 'eval_answers')}/judged"
    write_table(ret.judged_answers(asked, ret.retrieve(asked.drop("written_from"), index, embedder, idf, k), answerer), out)
    return ret.answer_quality(spark.read.parquet(out))


def rulebook_status(spark: SparkSession, data_dir: str, which: str = "latest") -> DataFrame:
    """Whether questions about each registered rulebook can be answered and, if not, why."""
    files = _files(spark, data_dir)
    times = docs.listing_times(files)
    listed = docs.listing(files, times[0 if which == "earliest" else -1]) if times else files.limit(0)
    return docs.rulebook_status(docs.registry_files(_registry(spark, data_dir)), listed, chunks(spark, data_dir, which))
