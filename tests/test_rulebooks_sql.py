"""Rulebook jobs that SQL can state, against their SQL statements."""

from __future__ import annotations

import pytest

from ludex.plans import rulebook_jobs as jobs
from tests.oracle import assert_same

SQL_CHECKED = [
    (jobs.resolve_registry, jobs.RESOLVE_REGISTRY_SQL),
    (jobs.registry_audit, jobs.REGISTRY_AUDIT_SQL),
    (jobs.file_fingerprint, jobs.FILE_FINGERPRINT_SQL),
    (jobs.extract_pages, jobs.EXTRACT_PAGES_SQL),
    (jobs.token_count, jobs.TOKEN_COUNT_SQL),
    (jobs.chunk_pages, jobs.CHUNK_PAGES_SQL),
    (jobs.index_stats, jobs.INDEX_STATS_SQL),
    (jobs.manifest_diff, jobs.MANIFEST_DIFF_SQL),
    (jobs.index_delete, jobs.INDEX_DELETE_SQL),
    (jobs.index_upsert, jobs.INDEX_UPSERT_SQL),
    (jobs.rulebook_coverage, jobs.RULEBOOK_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j.__name__ for j, _ in SQL_CHECKED])
@pytest.mark.parametrize("folder", ["tiny", "small", "odd"])
def test_matches_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)
