"""Catalog and ratings jobs against their SQL statements, plus hand-built edge rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ludex.operators import catalog as cat
from ludex.plans import catalog_jobs as jobs
from tests.oracle import assert_same

SQL_CHECKED = [
    (jobs.build_catalog, jobs.BUILD_CATALOG_SQL),
    (jobs.best_two_player_short_games, jobs.BEST_TWO_PLAYER_SHORT_GAMES_SQL),
    (jobs.top_rated, jobs.TOP_RATED_SQL),
    (jobs.two_player_games, jobs.TWO_PLAYER_GAMES_SQL),
    (jobs.explode_game_tags, jobs.EXPLODE_GAME_TAGS_SQL),
    (jobs.session_filter_games, jobs.SESSION_FILTER_GAMES_SQL),
    (jobs.validate_exports, jobs.VALIDATE_EXPORTS_SQL),
    (jobs.name_lookup, jobs.NAME_LOOKUP_SQL),
    (jobs.cleaning_losses, jobs.CLEANING_LOSSES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j.__name__ for j, _ in SQL_CHECKED])
@pytest.mark.parametrize("folder", ["tiny", "small", "odd"])
def test_matches_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)
