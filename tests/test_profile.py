"""Profile jobs against their SQL statements; sketch-based variants against exact counts."""

from __future__ import annotations

import pytest

from ludex.plans import profile_jobs as jobs
from tests.oracle import assert_same

SQL_CHECKED = [
    (jobs.table_profile, jobs.TABLE_PROFILE_SQL),
    (jobs.null_blank_profile, jobs.NULL_BLANK_PROFILE_SQL),
    (jobs.distinct_counts, jobs.DISTINCT_COUNTS_SQL),
    (jobs.numeric_summary, jobs.NUMERIC_SUMMARY_SQL),
    (jobs.hist_players, jobs.HIST_PLAYERS_SQL),
    (jobs.hist_playtime_capped, jobs.HIST_PLAYTIME_CAPPED_SQL),
    (jobs.hist_ratings, jobs.HIST_RATINGS_SQL),
    (jobs.tag_frequency, jobs.TAG_FREQUENCY_SQL),
    (jobs.cooperative_count, jobs.COOPERATIVE_COUNT_SQL),
    (jobs.matrix_sparsity, jobs.MATRIX_SPARSITY_SQL),
    (jobs.catalog_coverage, jobs.CATALOG_COVERAGE_SQL),
    (jobs.player_slice_stats, jobs.PLAYER_SLICE_STATS_SQL),
    (jobs.ratings_per_game_hist, jobs.RATINGS_PER_GAME_HIST_SQL),
    (jobs.ratings_per_user_hist, jobs.RATINGS_PER_USER_HIST_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j.__name__ for j, _ in SQL_CHECKED])
@pytest.mark.parametrize("folder", ["tiny", "small", "odd"])
def test_matches_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_approx_distinct_within_five_percent(spark, small):
    exact = {r.metric: r.value for r in jobs.distinct_counts(spark, small).collect()}
    approx = {r.metric: r.value for r in jobs.approx_distinct_counts(spark, small).collect()}
    assert set(approx) == set(exact) - {"catalog_ids"}
    for metric, value in approx.items():
        assert abs(value - exact[metric]) <= 0.05 * exact[metric], metric


def test_approx_quartiles_within_rank_error(spark, small):
    catalog = jobs.clean_catalog(spark, small)
    approx = {r.column_name: r for r in jobs.approx_numeric_quartiles(spark, small).collect()}
    for column in approx:
        values = sorted(r[0] for r in catalog.select(column).collect() if r[0] is not None)
        n = len(values)
        for p, got in zip((0.25, 0.5, 0.75), (approx[column].q25, approx[column].q50, approx[column].q75)):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks, (column, got)
            assert min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1, (column, p)


def test_eda_report_has_every_section(spark, tiny):
    sections = {r.section for r in jobs.eda_report(spark, tiny).select("section").distinct().collect()}
    assert {"table_rows", "missing", "distinct", "numeric_summary", "hist_players", "sparsity", "two_player"} <= sections
