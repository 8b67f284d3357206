"""Changed tables give new results, late requests are answered, and unsupported questions are refused."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from ludex.functions.numbers import read_number
from ludex.functions.tags import parse_tag_list_quote_aware
from ludex.operators.retrieval import extractive_answers
from ludex.plans import catalog_jobs, recommender_jobs
from ludex.streaming import requests


def test_saved_artifacts_follow_their_tables(spark, tiny, tmp_path):
    for name in ("games_raw", "item_factors", "recommend_requests"):
        shutil.copyfile(f"{tiny}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    before = recommender_jobs.serving_artifacts(spark, str(tmp_path))
    assert recommender_jobs.serving_artifacts(spark, str(tmp_path)) == before
    spark.read.parquet(f"{tiny}/games_raw.parquet").limit(3).toPandas().to_parquet(f"{tmp_path}/games_raw.parquet")
    assert recommender_jobs.serving_artifacts(spark, str(tmp_path)) != before


def test_content_jobs_need_no_item_factors(spark, tiny, tmp_path):
    for name in ("games_raw", "recommend_requests"):
        shutil.copyfile(f"{tiny}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    for job in (
        "tag_vocabulary", "scale_numeric_features", "validate_recommend_requests", "invalid_liked_ids", "session_candidates",
        "request_profile_vectors", "rank_by_content", "popularity_score", "cold_start_recommend", "similar_games",
    ):
        getattr(recommender_jobs, job)(spark, str(tmp_path)).limit(1).collect()


def test_long_tag_lists_are_read(spark):
    """Made-up tags, one with an escaped quote."""
    tags = [f"Tag, number {i}" for i in range(5000)]
    df = spark.createDataFrame([(str(tags),), (str(tags)[:-1],), ("['it\\'s', \"b\"]",)], "t string")
    read = [r[0] for r in df.select(parse_tag_list_quote_aware(F.col("t"))).collect()]
    assert read[0] == tags and len(read[1]) == 10_000 and read[2] == ["it's", "b"]


def test_a_very_late_request_is_answered_once(spark, tmp_path):
    """Made-up requests in three files; the last file holds one a month late and a retry."""
    for i, rows in enumerate([[(1, 40)], [(2, 41)], [(3, 1), (1, 40)]]):
        df = spark.createDataFrame(rows, "request_id long, day int")
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    arriving = spark.readStream.schema("request_id long, day int").option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    for _ in range(2):  # the second run starts again from the checkpoint
        requests.start(arriving, lambda b: b, f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
    rows = requests.read_answers(spark, f"{tmp_path}/out", "request_id long, day int").collect()
    assert sorted(r.request_id for r in rows) == [1, 2, 3]


def test_answers_quote_the_matching_sentence_or_refuse(spark):
    text = "Players draw cards. " * 40 + "The dragon token blocks every bridge. Then score."
    rows = [(1, "Does the dragon token block a bridge?"), (2, "What is the capital of Portugal?")]
    hits = spark.createDataFrame(rows, "request_id long, question string").select(
        "request_id", F.lit("g").alias("game_slug"), "question", F.lit(1).alias("rank"), F.lit(7).alias("page"),
        F.lit("c").alias("chunk_id"), F.lit(text).alias("text"), F.lit(0.4).alias("score"),
    )
    answers = {r.request_id: r for r in extractive_answers(hits).collect()}
    assert answers[1].answer == "According to page 7: The dragon token blocks every bridge."
    assert answers[2].refused and not answers[2].sources


def test_values_that_only_look_like_numbers_or_lists(spark):
    df = spark.createDataFrame([(x,) for x in ("7f", "0x1p3", "inf", " 6.5 ", ".5", "1e2")], "t string")
    assert [r[0] for r in df.select(read_number("t")).collect()] == [None, None, None, 6.5, 0.5, 100.0]
    lists = spark.createDataFrame([("['a, b', \"c's\"]",), ("['a'] junk",), ("[]",), (None,)], "t string")
    assert [r[0] for r in lists.select(parse_tag_list_quote_aware(F.col("t"))).collect()] == [["a, b", "c's"], ["a] junk"], [], []]


def test_sample_does_not_depend_on_files(spark, tiny, tmp_path):
    raw = spark.read.parquet(f"{tiny}/reviews_raw.parquet")
    raw.repartition(3).write.parquet(f"{tmp_path}/reviews_raw.parquet")
    one, other = (catalog_jobs.sample_ratings(spark, d, fraction=0.1).collect() for d in (tiny, str(tmp_path)))
    assert sorted(map(str, one)) == sorted(map(str, other)) and one
