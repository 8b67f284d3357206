"""Similar games compared with all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from ludex.operators.similar import most_similar
from ludex.plans import recommender_jobs


def plain(rows, k):
    width = 1 + max((e[0] for _, v in rows for e in v), default=0)
    rows = [(g, v) for g, v in rows if v]
    matrix = np.zeros((len(rows), width))
    for i, (_, v) in enumerate(rows):
        for idx, w in v:
            matrix[i, idx] = w
    out = {}
    for i, (game, _) in enumerate(rows):
        cosines = matrix @ matrix[i]
        near = sorted((-round(c, 9), g) for c, (g, _) in zip(cosines, rows) if g != game)
        out |= {(game, r): (g, -c) for r, (c, g) in enumerate(near[:k], 1)}
    return out


def assert_equal(found, expected):
    got = {(r.game_id, r.rank): (r.similar_game_id, r.cosine) for r in found}
    assert got.keys() == expected.keys()
    for key, (game, cosine) in expected.items():
        assert got[key][0] == game and abs(got[key][1] - cosine) < 1e-8


@pytest.mark.parametrize("size", [3, 40])
def test_neighbours_equal_all_pairs(spark, size):
    """Made-up vectors: few positions, many ties, some empty."""
    rng = np.random.default_rng(2)
    rows = []
    for game in range(150):
        idx = sorted(rng.choice(12, rng.integers(0, 4), replace=False).tolist())
        rows.append((game, [(i, 1 / len(idx) ** 0.5) for i in idx]))
    vectors = spark.createDataFrame(rows, "game_id int, features array<struct<idx:int,w:double>>")
    assert_equal(most_similar(vectors, 5, size).collect(), plain(rows, 5))
    few = vectors.where("size(features) > 0").limit(3)
    assert most_similar(few, 5).count() == 6 and most_similar(vectors.limit(0)).count() == 0


def test_similar_games_of_the_catalog(spark, tiny):
    rows = [(r.game_id, [tuple(e) for e in r.features]) for r in recommender_jobs.encode_games(spark, tiny).collect()]
    assert_equal(recommender_jobs.similar_games(spark, tiny).collect(), plain(rows, 10))
