"""Streams against their batch jobs (several batches, a stop and a restart) and index maintenance laws."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from ludex.operators import documents as docs
from ludex.operators import index as idx
from ludex.operators.embedding import position_counts
from ludex.plans import catalog_jobs as cj
from ludex.plans import recommender_jobs as rj
from ludex.plans import rulebook_jobs as rb
from ludex.plans import stream_jobs as sj
from ludex.streaming import profiles, ratings
from ludex.streaming.tables import file_stream, run_to_end


def _split_files(spark, data_dir: str, table: str, parts: int) -> list[str]:
    """Write ``table`` as ``parts`` Parquet files, each in its own staging folder."""
    staging = tempfile.mkdtemp(prefix=f"{table}-parts-")
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    df.repartition(parts).write.parquet(f"{staging}/all")
    return sorted(f"{staging}/all/{f}" for f in os.listdir(f"{staging}/all") if f.endswith(".parquet"))


def _rows(df, cols):
    return Counter(tuple(str(r[c]) for c in cols) for r in df.collect())


def test_ratings_stream_survives_restart(spark, small):
    files = _split_files(spark, small, "reviews_raw", 6)
    inbox = tempfile.mkdtemp(prefix="inbox-")
    state = tempfile.mkdtemp(prefix="ratings-state-")
    schema = spark.read.parquet(files[0]).schema
    catalog = cj.clean_catalog(spark, small)
    for start, stop in ((0, 3), (3, 6)):
        for f in files[start:stop]:
            os.link(f, f"{inbox}/{os.path.basename(f)}")
        query = ratings.start(file_stream(spark, inbox, "*.parquet", schema, 1), catalog, f"{state}/table", f"{state}/ck")
        run_to_end(query)
    cols = ["user_id", "game_id", "rating", "implicit_strength"]
    assert _rows(ratings.read_table(spark, f"{state}/table"), cols) == _rows(cj.build_ratings(spark, small), cols)
    assert spark.read.parquet(f"{state}/table").select("batch").distinct().count() == 6


def test_profile_stream_matches_batch(spark, small):
    files = _split_files(spark, small, "user_profiles", 4)
    inbox = tempfile.mkdtemp(prefix="inbox-")
    for f in files:
        os.link(f, f"{inbox}/{os.path.basename(f)}")
    state = tempfile.mkdtemp(prefix="profiles-state-")
    schema = spark.read.parquet(files[0]).schema
    run_to_end(profiles.start(file_stream(spark, inbox, "*.parquet", schema, 1), f"{state}/table", f"{state}/ck"))
    cols = ["user_name", "saved_at", "liked_game_ids", "saves"]
    assert _rows(profiles.read_table(spark, f"{state}/table"), cols) == _rows(rj.latest_user_profiles(spark, small), cols)


def test_request_stream_answers_each_request_once(spark, small):
    cols = ["request_id", "cold_start", "errors", "invalid_game_ids", "game_ids", "scores"]
    streamed = sj.stream_recommend_requests(spark, small)
    assert streamed.count() == streamed.select("request_id").distinct().count()
    assert _rows(streamed, cols) == _rows(rj.recommend_batch(spark, small), cols)


def test_ask_stream_matches_batch(spark, small):
    streamed = sj.stream_ask_requests(spark, small)
    cols = ["request_id", "game_slug", "valid", "errors", "answer"]
    assert _rows(streamed, cols) == _rows(rb.ask_batch(spark, small), cols)


def test_incremental_index_equals_full_rebuild(spark, small):
    root = f"{tempfile.mkdtemp(prefix='index-')}/idx"
    earlier = rb.owned_files(spark, small, "earliest")
    later = rb.owned_files(spark, small, "latest")
    _, first = idx.build_index(spark, root, earlier)
    old_embeddings = {r.chunk_id: (r.content_hash, tuple(r.embedding)) for r in first.collect()}
    report = idx.incremental_reindex(spark, root, later)
    state = idx.current_state(spark, root)
    cols = ["chunk_id", "game_slug", "source_file", "page", "chunk_index", "text", "content_hash"]
    full = docs.chunk_pages(docs.extract_pages(later))
    assert _rows(state.chunks, cols) == _rows(full, cols)
    diff = {r.status: r.n for r in rb.manifest_diff(spark, small).groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert (report.files_new, report.files_changed, report.files_removed) == (
        diff.get("new", 0), diff.get("changed", 0), diff.get("removed", 0)
    )
    assert report.chunks_total == full.count()
    changed = {r.path for r in rb.manifest_diff(spark, small).filter("status = 'unchanged'").collect()}
    kept_files = {docs_name for docs_name in (p.rsplit("/", 1)[-1] for p in changed)}
    for r in state.chunks.filter(F.col("source_file").isin(list(kept_files))).collect():
        assert old_embeddings[r.chunk_id] == (r.content_hash, tuple(r.embedding))
    again = idx.incremental_reindex(spark, root, later)
    assert (again.files_new, again.files_changed, again.files_removed, again.chunks_embedded) == (0, 0, 0, 0)
    assert again.files_unchanged == later.count() and again.chunks_total == report.chunks_total
    assert idx.current_state(spark, root).snapshot == state.snapshot


def test_index_follows_removed_files_and_renamed_rulebooks(spark, small):
    root = f"{tempfile.mkdtemp(prefix='index-')}/idx"
    owned = rb.owned_files(spark, small)
    idx.build_index(spark, root, owned)
    renamed = owned.withColumn("game_slug", F.concat(F.lit("new-"), "game_slug"))
    for listing in (renamed, owned.limit(0), owned):
        idx.incremental_reindex(spark, root, listing)
        cols = ["chunk_id", "game_slug", "content_hash"]
        assert _rows(idx.current_state(spark, root).chunks, cols) == _rows(docs.chunk_pages(docs.extract_pages(listing)), cols)


def test_an_update_writes_only_the_buckets_of_changed_files(spark, small):
    root = f"{tempfile.mkdtemp(prefix='index-')}/idx"
    owned = rb.owned_files(spark, small).persist()
    idx.build_index(spark, root, owned, buckets=8)
    before = idx.current_state(spark, root)
    path = before.chunks.join(before.manifest, "source_file").select("path").first()[0]
    edited = F.when(F.col("path") == path, F.encode(F.lit("one new page"), "utf-8")).otherwise(F.col("content"))
    changed = owned.withColumn("content", edited)
    report = idx.incremental_reindex(spark, root, changed)
    after = idx.current_state(spark, root)
    assert (report.files_changed, report.chunks_embedded) == (1, 1)
    assert len(set(after.buckets) - set(before.buckets)) == 1 and len(before.buckets) > 2
    cols = ["chunk_id", "game_slug", "content_hash"]
    assert _rows(after.chunks, cols) == _rows(docs.chunk_pages(docs.extract_pages(changed)), cols)
    assert report.chunks_total == after.total == after.chunks.count()
    stored = _rows(after.position_counts(), ["position", "chunks"])
    assert stored == _rows(position_counts(after.chunks), ["position", "chunks"])
    asked = after.chunks.limit(1).select("game_slug")
    assert after.asked(asked).join(asked, "game_slug").count() == after.chunks.join(asked, "game_slug").count()
    owned.unpersist()


def test_a_stopped_update_leaves_no_trace(spark, small):
    stored = rb.reindex_after_restart(spark, small)
    chunks, later = rb.chunks(spark, small), idx.current_fingerprints(rb.owned_files(spark, small))
    assert _rows(stored.where("kind = 'chunk'"), ["id", "hash"]) == _rows(chunks, ["chunk_id", "content_hash"])
    assert _rows(stored.where("kind = 'file'"), ["id", "hash"]) == _rows(later, ["path", "sha256"])


def test_hit_rate_equals_a_plain_count(spark, small):
    row = rb.retrieval_hit_rate(spark, small).first()
    questions = spark.read.parquet(f"{small}/rulebook_questions.parquet").collect()
    chunks = rb.chunks(spark, small).collect()
    pages = {(c.game_slug, c.page) for c in chunks}
    counted = [q for q in questions if (q.question or "").strip() and (q.game_slug, q.page) in pages]
    assert (row.k, row.questions, row.skipped) == (4, len(counted), len(questions) - len(counted))
    per_book = Counter(c.game_slug for c in chunks)
    per_page = Counter((c.game_slug, c.page) for c in chunks)
    by_chance = sum(min(1, 4 * per_page[q.game_slug, q.page] / per_book[q.game_slug]) for q in counted) / len(counted)
    assert row.hit_rate == row.hits / row.questions
    assert row.questions < 100 or row.hit_rate >= by_chance + 0.2


def test_rulebook_status_names_the_first_reason(spark, small, odd):
    for folder in (small, odd):
        rows = rb.rulebook_status(spark, folder).collect()
        registry = spark.read.parquet(f"{folder}/rulebook_registry.parquet")
        assert len(rows) == registry.select("slug").distinct().count()
        ready = {r.game_slug: (r.chunks, r.pages) for r in rows if r.status == "ready"}
        stats = {r.game_slug: (r.chunks, r.pages) for r in rb.index_stats(spark, folder).collect() if r.game_slug != "*"}
        assert ready == stats
        audit = {(r.kind, r.subject) for r in rb.registry_audit(spark, folder).collect()}
        for r in rows:
            assert r.status == "ready" or (r.status == "duplicate_slug") == (("duplicate_slug", r.game_slug) in audit)


def test_questions_use_the_refreshed_index(spark, small):
    cols = ["request_id", "errors", "answer"]
    assert _rows(rb.ask_refreshed_index(spark, small), cols) == _rows(rb.ask_batch(spark, small), cols)
    latest = rb.chunks(spark, small)
    assert _rows(rb.published_index(spark, small), ["chunk_id", "content_hash"]) == _rows(latest, ["chunk_id", "content_hash"])


def test_rerun_after_stop_before_manifest(spark, small):
    root = f"{tempfile.mkdtemp(prefix='index-')}/idx"
    earlier = rb.owned_files(spark, small, "earliest")
    later = rb.owned_files(spark, small, "latest")
    idx.build_index(spark, root, earlier)
    before = idx.current_state(spark, root).snapshot
    sid = idx.snapshot_id(before, idx.current_fingerprints(later))
    # A stopped run left a partial snapshot folder and no manifest.
    spark.createDataFrame([("partial",)], "chunk_id string").write.parquet(f"{root}/snapshots/{sid}/bucket=3")
    assert idx.current_state(spark, root).snapshot == before
    idx.incremental_reindex(spark, root, later)
    cols = ["chunk_id", "content_hash"]
    assert idx.current_state(spark, root).snapshot == sid
    assert _rows(idx.current_state(spark, root).chunks, cols) == _rows(docs.chunk_pages(docs.extract_pages(later)), cols)


def test_retrieval_stays_inside_the_rulebook(spark, small):
    hits = rb.retrieve_top_k(spark, small).collect()
    assert hits
    validated = {r.request_id: r for r in rb.validate_ask_requests(spark, small).collect()}
    per_request = Counter(r.request_id for r in hits)
    for r in hits:
        assert r.chunk_id.startswith(f"{r.game_slug}:")
        assert validated[r.request_id].valid and validated[r.request_id].game_slug == r.game_slug
    for rid, n in per_request.items():
        assert n <= validated[rid].top_k_chunks <= 8
    for a in rb.answer_with_sources(spark, small).collect():
        assert all(s.chunk_id.startswith(f"{a.game_slug}:") and len(s.excerpt) <= 200 for s in a.sources)
        assert a.refused == (a.answer == "I could not find that in the rulebook.")


def test_stream_job_reads_a_folder_table(spark, small):
    folder = tempfile.mkdtemp(prefix="tables-")
    spark.read.parquet(f"{small}/user_profiles.parquet").repartition(3).write.parquet(f"{folder}/user_profiles.parquet")
    streamed = sj.stream_profile_upserts(spark, folder, files_per_batch=1)
    cols = ["user_name", "saved_at", "liked_game_ids", "saves"]
    assert _rows(streamed, cols) == _rows(rj.latest_user_profiles(spark, small), cols)
