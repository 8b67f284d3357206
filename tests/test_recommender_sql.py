"""Recommender jobs that SQL can state, against their SQL statements."""

from __future__ import annotations

import pytest

from ludex.plans import recommender_jobs as jobs
from tests.oracle import assert_same

SQL_CHECKED = [
    (jobs.validate_recommend_requests, jobs.VALIDATE_RECOMMEND_REQUESTS_SQL),
    (jobs.invalid_liked_ids, jobs.INVALID_LIKED_IDS_SQL),
    (jobs.session_candidates, jobs.SESSION_CANDIDATES_SQL),
    (jobs.popularity_score, jobs.POPULARITY_SCORE_SQL),
    (jobs.tag_vocabulary, jobs.TAG_VOCABULARY_SQL),
    (jobs.scale_numeric_features, jobs.SCALE_NUMERIC_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j.__name__ for j, _ in SQL_CHECKED])
@pytest.mark.parametrize("folder", ["tiny", "small", "odd"])
def test_matches_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)
