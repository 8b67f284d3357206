"""Streaming jobs over the tables of a data folder.

Each job reads its input table as a file stream (``files_per_batch`` files per
micro-batch when the table is a folder of files), runs until the available
input is processed, and returns the table the stream keeps. Progress lives in
a checkpoint folder below the shared checkpoint folder, so rerunning with the
same ``state_dir`` resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex.operators import retrieval as ret
from ludex.operators.embedding import idf_weights
from ludex.plans.catalog_jobs import clean_catalog
from ludex.plans.recommender_jobs import recommend_batch_from, serving_model
from ludex.plans.rulebook_jobs import published_state
from ludex.session import job_dir
from ludex.sources.tables import read_table
from ludex.streaming import profiles, ratings, requests
from ludex.streaming.tables import file_stream, run_to_end

RESPONSE_SCHEMA = (
    "request_id bigint, cold_start boolean, errors array<string>, invalid_game_ids array<int>, "
    "game_ids array<int>, scores array<double>"
)
RESPONSE_COLUMNS = ("request_id", "cold_start", "errors", "invalid_game_ids", "game_ids", "scores")
ASK_SCHEMA = (
    "request_id bigint, game_slug string, valid boolean, errors array<string>, answer string, "
    "sources array<struct<page:int,chunk_id:string,excerpt:string>>, refused boolean"
)


def _stream_of(spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None) -> DataFrame:
    """The table as a file stream, whether it is one Parquet file or a folder of part files."""
    static = read_table(spark, data_dir, table)
    files = static.inputFiles()
    name = f"{table}.parquet"
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}"):
        return file_stream(spark, data_dir, name, static.schema, files_per_batch)
    return file_stream(spark, f"{data_dir.rstrip('/')}/{name}", "*.parquet", static.schema, files_per_batch)


def stream_reviews_to_ratings(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw reviews into the ratings table; returns the merged table after the input is drained."""
    state = state_dir or job_dir(spark, "stream_ratings")
    query = ratings.start(
        _stream_of(spark, data_dir, "reviews_raw", files_per_batch), clean_catalog(spark, data_dir),
        f"{state}/table", f"{state}/checkpoint",
    )
    run_to_end(query)
    return ratings.read_table(spark, f"{state}/table")


def stream_profile_upserts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream saved profiles into the current profile table."""
    state = state_dir or job_dir(spark, "stream_profiles")
    query = profiles.start(
        _stream_of(spark, data_dir, "user_profiles", files_per_batch), f"{state}/table", f"{state}/checkpoint"
    )
    run_to_end(query)
    return profiles.read_table(spark, f"{state}/table")


def stream_recommend_requests(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Answer recommendation requests as they arrive, each request once."""
    state = state_dir or job_dir(spark, "stream_recommend")
    model = serving_model(spark, data_dir, encode=True)

    def answer(batch: DataFrame) -> DataFrame:
        return recommend_batch_from(spark, batch, model).drop("recommendations")

    query = requests.start(
        _stream_of(spark, data_dir, "recommend_requests", files_per_batch), answer,
        f"{state}/table", f"{state}/checkpoint",
    )
    run_to_end(query)
    return requests.read_answers(spark, f"{state}/table", RESPONSE_SCHEMA).select(*RESPONSE_COLUMNS)


def stream_ask_requests(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Answer rulebook questions as they arrive, each request once."""
    state = state_dir or job_dir(spark, "stream_ask")
    state_of_index = published_state(spark, data_dir)
    idf = idf_weights(state_of_index.position_counts())
    registry = read_table(spark, data_dir, "rulebook_registry")

    def answer(batch: DataFrame) -> DataFrame:
        index = state_of_index.asked(batch)
        validated = ret.validate_questions(batch, registry, index)
        return ret.ask_responses(validated, ret.answers(validated, ret.retrieve(validated, index, idf=idf)))

    query = requests.start(
        _stream_of(spark, data_dir, "ask_requests", files_per_batch), answer,
        f"{state}/table", f"{state}/checkpoint",
    )
    run_to_end(query)
    return requests.read_answers(spark, f"{state}/table", ASK_SCHEMA)
