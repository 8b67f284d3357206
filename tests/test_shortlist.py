"""The games left for exact scoring give the same recommendations as all candidates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ludex.operators import recommend as rec

RESULT = ["request_id", "rank", "game_id", "score", "als_score", "content_score"]


def sparse(*weights):
    return [(i, float(w)) for i, w in enumerate(weights) if w]


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up games with ties, equal factors and missing values, and requests of every mode."""
    games, vectors, factors = [], [], []
    for i in range(1, 121):
        bayes = None if i % 17 == 0 else float(i % 5)
        times = None if i % 23 == 0 else 30 + i % 4 * 30
        games.append((i, f"game {i}", None if i % 29 == 0 else 1 + i % 2, 2 + i % 4, times, i % 3 == 0, bayes, ["tag"]))
        if i % 13:
            vectors.append((i, sparse(i % 2, i % 3, 0, i % 7 / 7) if i % 11 else []))
        if i % 6:
            factors.append((i, [0.1 * (i % 4), 0.3, -0.2 * (i % 9)] if i < 100 else [0.1, 0.1, 0.1]))
    requests = []
    for i, (liked, mode) in enumerate((x, m) for x in ([1], [2, 3], [4, 5, 7], [6, 12, 18], [13, 26, 39], list(range(20, 60))) for m in rec.MODES):
        requests.append((i, liked, 2 + i % 2, 60 + 30 * (i % 3), mode, (50, 10, 50, 1)[i % 4]))
    vector = "array<struct<idx:int,w:double>>"
    return (
        spark.createDataFrame(requests, "request_id long, liked_game_ids array<int>, players int, max_duration_minutes int, mode string, top_k int"),
        spark.createDataFrame(
            games, "game_id int, name string, min_players int, max_players int, playing_time int, is_cooperative boolean, "
            "bayes_average double, mechanics array<string>",
        ),
        spark.createDataFrame(vectors, f"game_id int, features {vector}"),
        spark.createDataFrame(factors, "id int, features array<float>"),
    )


def ranked(tables, with_factors=True):
    requests, games, vectors, factors = tables
    valid = rec.validate_requests(requests, games).filter("valid")
    rows = rec.rank_requests(valid, games, vectors, factors if with_factors else None)
    return sorted(map(str, rows.select(RESULT).collect()))


@pytest.mark.parametrize("with_factors", [True, False])
def test_shortlist_keeps_every_recommendation(tables, monkeypatch, with_factors):
    found = ranked(tables, with_factors)
    monkeypatch.setattr(rec, "score_promising", lambda *model: rec.score_requests(*model)[1])  # join all candidates instead
    assert any("als_score=0." in r for r in found) and any("als_score=None" in r for r in found)
    assert found == ranked(tables, with_factors) and len(found) > 200


def test_no_requests_and_no_games(tables):
    requests, games, vectors, factors = tables
    valid = rec.validate_requests(requests, games).filter("valid")
    assert rec.rank_requests(valid.limit(0), games, vectors, factors).count() == 0
    assert rec.rank_requests(valid, games.limit(0), vectors, factors).count() == 0


@pytest.mark.parametrize("block_bytes", [5_000, rec.GAME_BLOCK_BYTES])
@pytest.mark.parametrize("warm, cold", [([(w, 1 - w) for w in (0.0, 0.3, 1.0)], [rec.COLD_WEIGHTS]), ([(0, 1)], [(1, 0)])])
def test_blocks_and_weights_rank_like_all_candidates(tables, monkeypatch, block_bytes, warm, cold):
    monkeypatch.setattr(rec, "GAME_BLOCK_BYTES", block_bytes)
    requests, *model = tables
    valid = rec.validate_requests(requests, tables[1]).filter("valid")
    few, (_, every) = rec.score_promising(valid, *model, warm, cold), rec.score_requests(valid, *model)
    assert few.count() < every.count()
    for a, b in warm:
        best = [
            sorted(map(str, rec.top_k_per_request(
                rec.blend(scored, (a, b), cold[0]), "score").select(RESULT).collect())) for scored in (few, every)
        ]
        assert best[0] == best[1] and len(best[0]) > 200


def test_requests_may_have_text_ids(tables):
    requests, games, vectors, factors = tables
    named = requests.withColumn("request_id", F.format_string("user %d", "request_id"))
    found = ranked((named, games, vectors, factors))
    assert found == sorted(r.replace("request_id=", "request_id='user ").replace(", rank", "', rank") for r in ranked(tables))


def test_candidates_are_found_in_many_tasks(spark, tables):
    """Requests are so small that one task would take them all."""
    requests, games, *_ = tables
    valid = rec.validate_requests(requests, games).filter("valid")
    assert rec.candidates(valid, games).rdd.getNumPartitions() >= 2 * spark.sparkContext.defaultParallelism
