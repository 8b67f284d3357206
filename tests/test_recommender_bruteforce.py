"""Recommender jobs against a brute-force numpy version built from the SQL-checked inputs.

The game table, vocabulary, scaled features, validated requests and session
candidates come from their SQL statements (each checked separately); vectors,
profiles, scores, blending and ranking are then recomputed here row by row.
"""

from __future__ import annotations

import numpy as np
import pytest

from ludex.plans import catalog_jobs as cj
from ludex.plans import recommender_jobs as rj
from tests.oracle import duckdb_rows


def _frame(sql: str, data_dir: str) -> list[dict]:
    cols, rows = duckdb_rows(sql, data_dir)
    return [dict(zip(cols, r)) for r in rows]


class Reference:
    """Brute-force content, collaborative and popularity scores for every candidate."""

    def __init__(self, data_dir: str):
        games = {g["game_id"]: g for g in _frame(cj.GAME_TABLE_SQL, data_dir)}
        vocab = _frame(rj.TAG_VOCABULARY_SQL, data_dir)
        scaled = {r["game_id"]: r for r in _frame(rj.SCALE_NUMERIC_FEATURES_SQL, data_dir)}
        m = sum(1 for v in vocab if v["kind"] == "mechanic")
        c = sum(1 for v in vocab if v["kind"] == "category")
        pos = {(v["kind"], v["tag"]): v["idx"] + (0 if v["kind"] == "mechanic" else m) for v in vocab}
        self.dim = m + c + 3
        self.vectors = {}
        for gid, g in games.items():
            v = np.zeros(self.dim)
            for tag in g["mechanics"]:
                v[pos[("mechanic", tag)]] = 1.0
            for tag in g["categories"]:
                v[pos[("category", tag)]] = 1.0
            s = scaled[gid]
            v[m + c:] = [s["avg_weight_scaled"], s["playing_time_scaled"], s["bayes_average_scaled"]]
            n = np.linalg.norm(v)
            self.vectors[gid] = v / n if n > 0 else v
        self.games = games
        _, factor_rows = duckdb_rows("SELECT id, features FROM item_factors", data_dir)
        self.factors = {i: np.asarray(f, dtype=np.float32).astype(np.float64) for i, f in factor_rows}
        self.validated = {r["request_id"]: r for r in _frame(rj.VALIDATE_RECOMMEND_REQUESTS_SQL, data_dir)}
        _, liked_rows = duckdb_rows("SELECT DISTINCT request_id, liked_game_ids FROM recommend_requests", data_dir)
        self.liked = {rid: sorted({x for x in (ids or []) if x is not None}) for rid, ids in liked_rows}
        self.candidates: dict[int, list[int]] = {}
        for rid, gid in duckdb_rows(rj.SESSION_CANDIDATES_SQL, data_dir)[1]:
            self.candidates.setdefault(rid, []).append(gid)

    def scores(self, rid: int) -> dict[int, dict]:
        liked = self.liked[rid]
        profile = np.mean([self.vectors[g] for g in liked], axis=0)
        pnorm = np.linalg.norm(profile)
        with_f = [self.factors[g] for g in liked if g in self.factors]
        mean_f = np.mean(with_f, axis=0) if with_f else None
        out = {}
        for gid in self.candidates.get(rid, []):
            v = self.vectors[gid]
            content = float(profile @ v / pnorm) if pnorm > 0 and np.any(v) else 0.0
            als = float(mean_f @ self.factors[gid]) if mean_f is not None and gid in self.factors else None
            out[gid] = {"content": content, "als_raw": als, "bayes": self.games[gid]["bayes_average"]}
        for key, src, dst in (("pop", "bayes", "popularity"), ("als", "als_raw", "als_norm")):
            vals = [s[src] for s in out.values() if s[src] is not None]
            lo, hi = (min(vals), max(vals)) if vals else (None, None)
            for s in out.values():
                x = s[src]
                s[dst] = 0.0 if x is None else (0.5 if hi == lo else (x - lo) / (hi - lo))
        n_liked = self.validated[rid]["n_liked"]
        for s in out.values():
            if n_liked < 3:
                s["score"], s["als_score"] = 0.7 * s["content"] + 0.3 * s["popularity"], None
            else:
                s["score"], s["als_score"] = 0.6 * s["als_norm"] + 0.4 * s["content"], s["als_norm"]
        return out

    def ranked(self, rid: int, key: str) -> list[int]:
        sc = self.scores(rid)

        def order(gid):
            b = sc[gid]["bayes"]
            return (-round(sc[gid][key], 9), b is None, -(b or 0.0), gid)

        return sorted(sc, key=order)[: self.validated[rid]["top_k"]]


@pytest.fixture(scope="module", params=["tiny", "small", "odd"])
def case(request):
    folder = request.getfixturevalue(request.param)
    return folder, Reference(folder)


def test_encode_games_matches(spark, case):
    folder, ref = case
    rows = rj.encode_games(spark, folder).collect()
    assert len(rows) == len(ref.games)
    for r in rows:
        dense = np.zeros(ref.dim)
        for e in r.features:
            dense[e.idx] = e.w
        assert np.allclose(dense, ref.vectors[r.game_id], atol=1e-12), r.game_id
        assert [e.idx for e in r.features] == sorted(e.idx for e in r.features)


def test_scores_match(spark, case):
    folder, ref = case
    als = {(r.request_id, r.game_id): r for r in rj.score_als(spark, folder).collect()}
    pop = {(r.request_id, r.game_id): r.popularity for r in rj.popularity_score(spark, folder).collect()}
    valid = [rid for rid, v in ref.validated.items() if v["valid"]]
    expected_pairs = {(rid, g) for rid in valid for g in ref.candidates.get(rid, [])}
    assert set(als) == expected_pairs
    for rid in valid:
        for gid, s in ref.scores(rid).items():
            got = als[(rid, gid)]
            if s["als_raw"] is None:
                assert got.als_raw is None
            else:
                assert got.als_raw == pytest.approx(s["als_raw"], abs=1e-9)
            assert got.als_norm == pytest.approx(s["als_norm"], abs=1e-9)
            assert pop[(rid, gid)] == pytest.approx(s["popularity"], abs=1e-12)


def test_hybrid_ranking_matches(spark, case):
    folder, ref = case
    rows = rj.hybrid_recommend(spark, folder).collect()
    got: dict[int, list] = {}
    for r in rows:
        got.setdefault(r.request_id, []).append(r)
    for rid, v in ref.validated.items():
        if not v["valid"]:
            assert rid not in got
            continue
        expected = ref.ranked(rid, "score")
        mine = sorted(got.get(rid, []), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, len(expected) + 1))
        assert [r.game_id for r in mine] == expected, rid
        sc = ref.scores(rid)
        for r in mine:
            assert r.score == pytest.approx(sc[r.game_id]["score"], abs=1e-9)
            assert r.content_score == pytest.approx(sc[r.game_id]["content"], abs=1e-9)
            assert r.cold_start == (v["n_liked"] < 3)
            assert r.game_id not in ref.liked[rid]


def test_rank_by_content_and_cold_start(spark, case):
    folder, ref = case
    content = {}
    for r in rj.rank_by_content(spark, folder).collect():
        content.setdefault(r.request_id, []).append(r)
    cold = {}
    for r in rj.cold_start_recommend(spark, folder).collect():
        cold.setdefault(r.request_id, []).append(r)
    for rid, v in ref.validated.items():
        if not v["valid"]:
            continue
        assert [r.game_id for r in sorted(content.get(rid, []), key=lambda r: r.rank)] == ref.ranked(rid, "content")
        if v["n_liked"] < 3:
            assert [r.game_id for r in sorted(cold.get(rid, []), key=lambda r: r.rank)] == ref.ranked(rid, "score")
        else:
            assert rid not in cold


def test_profile_vectors_and_similarity(spark, case):
    folder, ref = case
    profiles: dict[int, dict[int, float]] = {}
    for r in rj.request_profile_vectors(spark, folder).collect():
        profiles.setdefault(r.request_id, {})[r.idx] = r.w
    for rid, v in ref.validated.items():
        if not v["valid"]:
            assert rid not in profiles
            continue
        mean = np.mean([ref.vectors[g] for g in ref.liked[rid]], axis=0)
        dense = np.zeros(ref.dim)
        for i, w in profiles.get(rid, {}).items():
            dense[i] = w
        assert np.allclose(dense, mean, atol=1e-12)
    for r in rj.game_similarity(spark, folder).collect():
        assert r.game_a < r.game_b
        assert r.cosine == pytest.approx(float(ref.vectors[r.game_a] @ ref.vectors[r.game_b]), abs=1e-9)


def test_recommend_batch_rows(spark, case):
    folder, ref = case
    batch = {r.request_id: r for r in rj.recommend_batch(spark, folder).collect()}
    assert set(batch) == set(ref.validated)
    for rid, v in ref.validated.items():
        r = batch[rid]
        assert r.errors == v["errors"]
        if not v["valid"]:
            assert r.cold_start is None and r.recommendations is None and r.game_ids is None
            continue
        assert r.game_ids == ref.ranked(rid, "score")
        assert [x.rank for x in r.recommendations] == list(range(1, len(r.game_ids) + 1))
        assert all(x.reason for x in r.recommendations)
        assert r.scores == [x.score for x in r.recommendations]


def test_fold_in_solves_normal_equations(spark, case):
    folder, ref = case
    y = np.stack(list(ref.factors.values()))
    gram = y.T @ y
    for r in rj.fold_in_user_factors(spark, folder).collect():
        liked = [ref.factors[g] for g in ref.liked[r.request_id] if g in ref.factors]
        yl = np.stack(liked)
        a = gram + yl.T @ yl + 0.1 * len(liked) * np.eye(y.shape[1])
        assert np.allclose(a @ np.asarray(r.factor), 2.0 * yl.sum(axis=0), atol=1e-6)


def test_bucketed_candidate_join_matches_broadcast(spark, small, monkeypatch):
    from ludex.operators import recommend as rec

    cols = ["request_id", "rank", "game_id"]
    broadcast = sorted(tuple(r) for r in rj.hybrid_recommend(spark, small).select(*cols).collect())
    monkeypatch.setattr(rec, "GAME_BROADCAST_BYTES", 10)
    monkeypatch.setattr(rec, "GAME_BUCKET_ROWS", 100)
    bucketed = sorted(tuple(r) for r in rj.hybrid_recommend(spark, small).select(*cols).collect())
    assert bucketed == broadcast
