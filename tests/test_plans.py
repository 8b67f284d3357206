"""Physical plan shapes the jobs rely on, read from ``explain`` output."""

from __future__ import annotations

import contextlib
import io

from ludex.plans import catalog_jobs as cj
from ludex.plans import recommender_jobs as rj
from ludex.plans import rulebook_jobs as rb


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_catalog_slice_prunes_columns_and_never_shuffles(spark, small):
    text = plan_text(cj.two_player_games(spark, small))
    assert "Exchange" not in text
    scan = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "description" not in scan and "boardgamemechanic" not in scan


def test_rating_cleaning_semi_joins_by_broadcast(spark, small):
    text = plan_text(cj.build_ratings(spark, small))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    assert "ReadSchema: struct<user:string,rating:string,ID:string>" in text


def test_recommendations_rank_with_group_limit_and_no_python_per_row(spark, small):
    text = plan_text(rj.hybrid_recommend(spark, small))
    assert "WindowGroupLimit" in text
    assert "BroadcastHashJoin" in text
    assert "EvalPython" not in text and "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_retrieval_joins_by_rulebook_and_limits_per_question(spark, small):
    text = plan_text(rb.retrieve_top_k(spark, small))
    assert "WindowGroupLimit" in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_retrieval_ranks_chunks_without_their_texts(spark, small):
    steps = plan_text(rb.retrieve_top_k(spark, small)).split("\n\n")
    ranking = [step for step in steps if ") WindowGroupLimit" in step.split("Input")[0] and "Input" in step]
    assert ranking and not any(", text#" in step for step in ranking)


def test_one_listing_per_game_reads_only_what_the_choice_needs(spark, small):
    text = plan_text(cj.best_two_player_short_games(spark, small))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans and not any("boardgame" in line or "averageweight" in line for line in scans)
