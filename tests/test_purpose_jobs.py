"""Jobs built by purpose (no fixed output): laws every result must keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from ludex.operators import recommend as rec
from ludex.plans import catalog_jobs as cj
from ludex.plans import profile_jobs as pj
from ludex.plans import recommender_jobs as rj
from ludex.plans import rulebook_jobs as rb


def test_saved_profile_recommendations_keep_session_rules(spark, small):
    recs = rj.recommend_saved_profiles(spark, small).collect()
    assert recs
    games = {g.game_id: g for g in cj.games(spark, small).collect()}
    latest = {p.user_name: p for p in rj.latest_user_profiles(spark, small).collect()}
    per_user: dict[str, list] = {}
    for r in recs:
        per_user.setdefault(r.user_name, []).append(r)
    for user, rows in per_user.items():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        liked = {x for x in latest[user].liked_game_ids if x is not None}
        assert all(r.cold_start == (len(liked) < 3) for r in rows)
        scores = [r.score for r in rows]
        assert scores == sorted(scores, reverse=True)
        for r in rows:
            g = games[r.game_id]
            assert r.game_id not in liked
            assert g.min_players <= 2 <= g.max_players and g.playing_time is not None and g.playing_time <= 90


@pytest.mark.parametrize("job", [rj.cold_start_recommend, rj.rank_by_content])
def test_best_games_are_found_without_a_row_for_each_candidate(spark, small, monkeypatch, job):
    monkeypatch.setattr(rec, "candidates", None)
    assert job(spark, small).count()


def test_saved_profiles_of_names_that_read_as_numbers_stay_apart(spark, small):
    model = rj.serving_model(spark, small)
    ids = [g.game_id for g in model.games.select("game_id").orderBy("game_id").limit(2).collect()]
    saved = spark.createDataFrame([("7", ids[:1]), ("007", ids[1:]), ("seven", ids)], "user_name string, liked_game_ids array<int>")
    validated = rec.validate_requests(rj.profile_requests(saved), model.games)
    found = rec.recommend(validated, model.games, model.vectors, model.factors)
    assert {r.request_id for r in found.select("request_id").distinct().collect()} == {"7", "007", "seven"}


def test_reasons_are_present_for_every_recommendation(spark, small):
    reasons = rj.recommend_reason(spark, small)
    hybrid = rj.hybrid_recommend(spark, small)
    assert reasons.count() == hybrid.count()
    assert reasons.filter(F.col("reason").isNull() | (F.length("reason") == 0)).count() == 0


def test_prompts_hold_question_and_cited_pages(spark, small):
    prompts = {r.request_id: r for r in rb.build_prompt(spark, small).collect()}
    retrieved = rb.retrieve_top_k(spark, small).collect()
    questions = {r.request_id: r.question for r in spark.read.parquet(f"{small}/ask_requests.parquet").collect()}
    assert prompts
    for r in retrieved:
        p = prompts[r.request_id]
        assert f"[page {r.page}]" in p.prompt and p.prompt.startswith(f"A player asks: {questions[r.request_id]}")


def test_embeddings_have_one_length_and_unit_norm(spark, small):
    rows = rb.embed_chunks(spark, small).collect()
    kinds = {r.kind for r in rows}
    assert kinds == {"chunk", "question"}
    lengths = {len(r.embedding) for r in rows}
    assert len(lengths) == 1
    for r in rows:
        norm = sum(x * x for x in r.embedding)
        assert abs(norm - 1.0) < 1e-5 or norm == 0.0


def test_eda_report_counts_agree_with_jobs(spark, small):
    report = pj.eda_report(spark, small)
    rows = {(r.section, r.item, r.key): r.value for r in report.collect()}
    for r in pj.table_profile(spark, small).collect():
        assert rows[("table_rows", r.table_name, None)] == r.row_count
    for r in pj.matrix_sparsity(spark, small).collect():
        assert abs(rows[("sparsity", r.scope, None)] - r.sparsity) < 1e-12
    for r in cj.top_rated(spark, small).collect():
        assert rows[("top_rated", r.name, str(r.rank))] == r.bayes_average
    pair = pj.player_slice_stats(spark, small).first()
    assert (rows[("two_player", "share", None)], rows[("two_player", "avg_playing_time", None)]) == (pair.share, pair.avg_playing_time)


def test_retrieval_finds_the_chunk_a_question_quotes(spark, small):
    """A question quoting a chunk's opening words finds that chunk among the default four."""
    from ludex.operators import retrieval as ret

    index = rb.published_index(spark, small)
    chunks = index.select("chunk_id", "game_slug", "text").collect()
    # Questions made up for the test from the first twelve words of each chunk.
    asks = spark.createDataFrame(
        [(i, c.game_slug, " ".join(c.text.split(" ")[:12]) + "?", 4) for i, c in enumerate(chunks)],
        "request_id long, game_slug string, question string, top_k_chunks int",
    )
    registry = spark.createDataFrame([(c.game_slug,) for c in chunks], "slug string").distinct()
    validated = ret.validate_questions(asks, registry, index)
    hits: dict[int, set] = {}
    for r in ret.retrieve(validated, index).collect():
        hits.setdefault(r.request_id, set()).add(r.chunk_id)
    correct = sum(1 for i, c in enumerate(chunks) if c.chunk_id in hits.get(i, set()))
    assert correct >= 0.8 * len(chunks)


def test_rulebook_jobs_take_a_model(spark, tiny):
    """A small model in batches, loaded once per worker: the shares of three letters."""
    import numpy as np
    from pyspark.ml.functions import predict_batch_udf

    def load():
        return lambda texts: np.array([[t.count(c) / max(len(t), 1) for c in "aei"] for t in texts], np.float32)

    model = predict_batch_udf(load, return_type=ArrayType(FloatType()), batch_size=64)
    expected = lambda text: [np.float32(text.count(c) / len(text)) for c in "aei"]
    assert all(r.embedding == expected(r.text) for r in rb.index_rulebooks(spark, tiny, model).collect())
    assert all(len(r.embedding) == 3 for r in rb.embed_chunks(spark, tiny, model).collect())
