"""Catalog and ratings jobs: cleaning, slices, lookups and the preprocessing run."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import catalog as cat
from ludex.operators import names
from ludex.operators import profiling as prof
from ludex.operators import ratings as rat
from ludex.session import job_dir
from ludex.sources import json as js
from ludex.sources.tables import read_table, write_table

#: What a choice of games by players and time reads.
SESSION_COLUMNS = ("name", "min_players", "max_players", "playing_time", "bayes_average")

# ---------------------------------------------------------------------------
# Shared inputs


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.build_catalog(read_table(spark, data_dir, "games_raw"))


def games(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The clean catalog with one row per game id, with all columns or the id and the named ones."""
    return cat.game_table(clean_catalog(spark, data_dir), columns)


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rat.build_ratings(read_table(spark, data_dir, "reviews_raw"), clean_catalog(spark, data_dir))


# ---------------------------------------------------------------------------
# SQL statements of the same results (DuckDB dialect), used as checks.

# Lenient number reading: trimmed text as a decimal number, NaN as NULL; ints keep the integer part.
def _num(c: str) -> str:
    return f"(CASE WHEN NOT isnan(TRY_CAST(trim({c}) AS DOUBLE)) THEN TRY_CAST(trim({c}) AS DOUBLE) END)"


def _int(c: str) -> str:
    return f"TRY_CAST(trunc({_num(c)}) AS INTEGER)"


def _tags(c: str) -> str:
    t = f"trim({c})"
    return (
        f"(CASE WHEN {t} IS NULL OR {t} IN ('', '[]') THEN []::VARCHAR[] ELSE "
        rf"string_split_regex(replace(regexp_replace({t}, '^\[|\]$', '', 'g'), '''', ''), ',\s*') END)"
    )


BUILD_CATALOG_SQL = f"""
SELECT * FROM (
  SELECT
    {_int('id')} AS game_id,
    trim(name) AS name,
    least(greatest({_int('minplayers')}, 1), 20) AS min_players,
    least(greatest({_int('maxplayers')}, 1), 20) AS max_players,
    {_int('playingtime')} AS playing_time,
    coalesce({_int('minplaytime')}, {_int('playingtime')}) AS min_play_time,
    coalesce({_int('maxplaytime')}, {_int('playingtime')}) AS max_play_time,
    {_num('averageweight')} AS avg_weight,
    {_num('average')} AS avg_rating,
    {_num('bayesaverage')} AS bayes_average,
    {_int('usersrated')} AS num_ratings,
    {_int('yearpublished')} AS year_published,
    {_tags('boardgamemechanic')} AS mechanics,
    {_tags('boardgamecategory')} AS categories,
    list_contains({_tags('boardgamemechanic')}, 'Cooperative Game') AS is_cooperative,
    {_tags('boardgamedesigner')} AS designers,
    {_tags('boardgamepublisher')} AS publishers
  FROM games_raw
) WHERE game_id IS NOT NULL AND length(name) > 0
  AND (year_published IS NULL OR year_published BETWEEN 1900 AND 2026)
"""

GAME_TABLE_SQL = f"""
SELECT * FROM ({BUILD_CATALOG_SQL}) c
QUALIFY row_number() OVER (PARTITION BY game_id
  ORDER BY num_ratings DESC NULLS LAST, avg_rating DESC NULLS LAST, name DESC) = 1
"""

BUILD_RATINGS_BODY_SQL = f"""
SELECT "user", max(rating) AS rating, game_id FROM (
  SELECT "user", {_num('rating')} AS rating, {_int('ID')} AS game_id FROM reviews_raw
) r
WHERE "user" IS NOT NULL AND rating IS NOT NULL AND game_id IN (SELECT game_id FROM ({BUILD_CATALOG_SQL}) c)
GROUP BY "user", game_id
"""

BEST_TWO_PLAYER_SHORT_GAMES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bayes_average DESC NULLS LAST, game_id) AS INTEGER) AS rank,
       game_id, name, playing_time, bayes_average
FROM ({GAME_TABLE_SQL}) g
WHERE min_players <= 2 AND 2 <= max_players AND playing_time <= 90
QUALIFY rank <= 10
"""

TOP_RATED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bayes_average DESC NULLS LAST, game_id) AS INTEGER) AS rank,
       game_id, name, bayes_average, num_ratings
FROM ({BUILD_CATALOG_SQL}) c
QUALIFY rank <= 20
"""

TWO_PLAYER_GAMES_SQL = f"""
SELECT game_id, name, min_players, max_players, playing_time
FROM ({BUILD_CATALOG_SQL}) c WHERE min_players <= 2 AND 2 <= max_players
"""

NAME_LOOKUP_SQL = f"""
SELECT CAST(game_id AS VARCHAR) AS game_id_text, name, CAST(rank AS INTEGER) AS rank FROM (
  SELECT game_id, name, row_number() OVER (ORDER BY bayes_average DESC NULLS LAST, game_id) AS rank
  FROM ({BUILD_CATALOG_SQL}) c
  QUALIFY rank <= 5000
) QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY rank) = 1
"""

EXPLODE_GAME_TAGS_SQL = f"""
SELECT DISTINCT game_id, kind, tag FROM (
  SELECT game_id, 'mechanic' AS kind, unnest(mechanics) AS tag FROM ({BUILD_CATALOG_SQL}) c
  UNION ALL SELECT game_id, 'category', unnest(categories) FROM ({BUILD_CATALOG_SQL}) c
  UNION ALL SELECT game_id, 'designer', unnest(designers) FROM ({BUILD_CATALOG_SQL}) c
  UNION ALL SELECT game_id, 'publisher', unnest(publishers) FROM ({BUILD_CATALOG_SQL}) c
)
"""

SESSION_FILTER_GAMES_SQL = f"""
SELECT game_id, name, playing_time, is_cooperative, bayes_average
FROM ({GAME_TABLE_SQL}) g
WHERE min_players <= 2 AND 2 <= max_players AND playing_time <= 90
"""

VALIDATE_EXPORTS_SQL = f"""
WITH g AS (SELECT count(*) AS games_rows,
                  count(*) FILTER (WHERE min_players <= 2 AND max_players >= 2) AS two_player_games
           FROM ({BUILD_CATALOG_SQL}) c),
     r AS (SELECT count(*) AS ratings_rows, count(DISTINCT game_id) AS rated_games
           FROM ({BUILD_RATINGS_BODY_SQL}) x)
SELECT 'games_rows' AS "check", CAST(games_rows AS BIGINT) AS value, CAST(20000 AS BIGINT) AS threshold,
       games_rows >= 20000 AS passed FROM g
UNION ALL SELECT 'two_player_games', CAST(two_player_games AS BIGINT), CAST(0 AS BIGINT), two_player_games > 0 FROM g
UNION ALL SELECT 'ratings_rows', CAST(ratings_rows AS BIGINT), CAST(0 AS BIGINT), ratings_rows > 0 FROM r
UNION ALL SELECT 'rated_games', CAST(rated_games AS BIGINT), CAST(1000 AS BIGINT), rated_games > 1000 FROM r
"""

PREPROCESS_JOB_SQL = VALIDATE_EXPORTS_SQL

CLEANING_LOSSES_SQL = f"""
WITH g AS (
  SELECT CASE WHEN {_int('id')} IS NULL THEN 'game_id' WHEN coalesce(trim(name), '') = '' THEN 'name'
    WHEN {_int('yearpublished')} NOT BETWEEN 1900 AND 2026 THEN 'year_published' ELSE 'kept' END AS reason FROM games_raw
), r AS (
  SELECT "user", {_int('ID')} AS game_id, CASE WHEN "user" IS NULL THEN 'user' WHEN {_num('rating')} IS NULL THEN 'rating'
    WHEN {_int('ID')} IS NULL THEN 'game_id'
    WHEN {_int('ID')} NOT IN (SELECT game_id FROM ({BUILD_CATALOG_SQL}) c) THEN 'not_in_catalog' ELSE 'kept' END AS reason
  FROM reviews_raw
), x AS (
  SELECT 'games_raw' AS table_name, reason FROM g
  UNION ALL SELECT 'reviews_raw', CASE WHEN reason = 'kept' AND row_number() OVER (PARTITION BY reason, "user", game_id) > 1
    THEN 'repeated' ELSE reason END FROM r
), reasons(table_name, reason) AS (VALUES ('games_raw', 'game_id'), ('games_raw', 'name'), ('games_raw', 'year_published'),
  ('games_raw', 'kept'), ('reviews_raw', 'user'), ('reviews_raw', 'rating'), ('reviews_raw', 'game_id'),
  ('reviews_raw', 'not_in_catalog'), ('reviews_raw', 'repeated'), ('reviews_raw', 'kept'))
SELECT table_name, reason, count(x.reason) AS rows,
       count(x.reason) / nullif(sum(count(x.reason)) OVER (PARTITION BY table_name), 0) AS share
FROM reasons LEFT JOIN x USING (table_name, reason) GROUP BY table_name, reason
"""

# ---------------------------------------------------------------------------
# Jobs


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed 17-column games table from the raw catalog export."""
    return clean_catalog(spark, data_dir)


def build_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One implicit-feedback rating per user and catalog game."""
    return clean_ratings(spark, data_dir)


def best_two_player_short_games(
    spark: SparkSession, data_dir: str, players: int = 2, max_minutes: int = 90, k: int = 10
) -> DataFrame:
    """The ``k`` best-rated games for ``players`` players taking at most ``max_minutes``."""
    fits = cat.supports_players(players) & (F.col("playing_time") <= max_minutes)
    top = cat.top_games(games(spark, data_dir, *SESSION_COLUMNS).filter(fits), k)
    return top.select("rank", "game_id", "name", "playing_time", "bayes_average")


def top_rated(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` best catalog rows by Bayesian average."""
    return cat.top_games(clean_catalog(spark, data_dir), k).select(
        "rank", "game_id", "name", "bayes_average", "num_ratings"
    )


def two_player_games(spark: SparkSession, data_dir: str, players: int = 2) -> DataFrame:
    """Every catalog row playable by exactly ``players`` players."""
    return clean_catalog(spark, data_dir).filter(cat.supports_players(players)).select(
        "game_id", "name", "min_players", "max_players", "playing_time"
    )


def name_lookup_rows(catalog: DataFrame, k: int = 5000) -> DataFrame:
    """``(game_id_text, name, rank)`` of the ``k`` best rows, one per id at its best rank."""
    top = cat.top_games(catalog, k)
    return top.groupBy("game_id").agg(F.min(F.struct("rank", "name")).alias("b")).select(
        F.col("game_id").cast("string").alias("game_id_text"), F.col("b.name").alias("name"), F.col("b.rank").alias("rank")
    )


def name_lookup(spark: SparkSession, data_dir: str, k: int = 5000) -> DataFrame:
    """Id-to-name lookup of the best-rated games, also written as one JSON object in rank order."""
    rows = name_lookup_rows(clean_catalog(spark, data_dir), k)
    js.write_lookup_json(rows, f"{job_dir(spark, 'name_lookup')}/game_lookup.json")
    return rows


def parse_tags_quote_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog's tag lists parsed with quotes respected."""
    return cat.parse_tags_quote_aware(read_table(spark, data_dir, "games_raw"))


def explode_game_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct tag of every game as a row, by kind."""
    return cat.explode_tags(clean_catalog(spark, data_dir))


def session_filter_games(
    spark: SparkSession, data_dir: str, players: int = 2, max_duration: int = 90, mode: str = "any"
) -> DataFrame:
    """Games fitting one session's players, time limit and mode."""
    return cat.session_filter(games(spark, data_dir, *SESSION_COLUMNS, "is_cooperative"), players, max_duration, mode).select(
        "game_id", "name", "playing_time", "is_cooperative", "bayes_average"
    )


def search_game_names(spark: SparkSession, data_dir: str, q: str = "the") -> DataFrame:
    """Games whose name contains ``q``, ignoring case."""
    return cat.search_names(games(spark, data_dir, "name"), q)


def search_game_names_fuzzy(spark: SparkSession, data_dir: str, q: str = "embr harbor") -> DataFrame:
    """Games whose name holds ``q`` or something close to it, best match first, so that typos still find the game."""
    return cat.search_names_fuzzy(games(spark, data_dir, "name", "bayes_average"), q)


def repair_game_ids(spark: SparkSession, data_dir: str, tolerance: float = names.TOLERANCE) -> DataFrame:
    """Catalog games nearest by name to the titles that reviews and rulebooks use without a catalog id.

    A title's ``distance`` is its least number of single-character edits to a whole
    name, at most ``tolerance`` of its length. ``reviews`` and ``rulebooks`` count the rows a repair would regain.
    """
    reviews, registry = (read_table(spark, data_dir, t) for t in ("reviews_raw", "rulebook_registry"))
    catalog = games(spark, data_dir, "name")
    titles = names.titles_without_game(reviews, registry, catalog)
    return names.repair_ids(titles, catalog, tolerance).select("title", "game_id", "name", "distance", "reviews", "rulebooks")


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw rows each cleaning rule drops, and how many stay."""
    raw = [read_table(spark, data_dir, name) for name in ("games_raw", "reviews_raw")]
    return prof.cleaning_losses(*raw, clean_catalog(spark, data_dir))


def sample_ratings(spark: SparkSession, data_dir: str, fraction: float = 0.001, seed: int = 42) -> DataFrame:
    """A seeded Bernoulli sample of raw reviews; equal rows are numbered and drawn one by one.

    Values and number alone decide, so the sample does not depend on files or partitions.
    """
    raw = read_table(spark, data_dir, "reviews_raw")
    equal = raw.groupBy("user", "rating", "ID", F.xxhash64(*raw.columns).alias("_values")).agg(F.count("*").alias("_n"))
    numbered = equal.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    return rat.sample_reviews(numbered, fraction, seed, key=[F.col("_values"), F.col("_copy")])


def preview_exports(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the clean games and ratings tables by key, as JSON texts."""
    games_rows = cat.preview_rows(clean_catalog(spark, data_dir), ["game_id", "name"], n)
    ratings_rows = cat.preview_rows(clean_ratings(spark, data_dir), ["user_id", "game_id"], n)
    return games_rows.select(F.lit("games_features").alias("table_name"), "row").unionByName(
        ratings_rows.select(F.lit("ratings_implicit").alias("table_name"), "row")
    )


def validate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-count checks of the clean games and ratings tables."""
    return prof.validate_exports(clean_catalog(spark, data_dir), clean_ratings(spark, data_dir))


def _input_key(data_dir: str) -> str:
    return hashlib.sha256(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]


def preprocess(
    spark: SparkSession,
    games_raw: DataFrame,
    reviews_raw: DataFrame,
    output_dir: str,
    lookup_size: int = 5000,
    **thresholds: int,
) -> DataFrame:
    """Clean both inputs, replace the Parquet tables, validate them as written, publish the lookup.

    ``output_dir`` is a folder owned by the job (see :func:`ludex.session.job_dir`);
    every output below it is replaced on rerun, so the same input gives the
    same tables. Validation reads the written tables back rather than recomputing
    the plans. An input without valid ratings still writes an empty table with
    its schema.
    """
    games_path, ratings_path = f"{output_dir}/games_features", f"{output_dir}/ratings_implicit"
    write_table(cat.build_catalog(games_raw), games_path)
    written_games = spark.read.parquet(games_path)
    write_table(rat.build_ratings(reviews_raw, written_games), ratings_path)
    written_ratings = spark.read.parquet(ratings_path)
    js.write_lookup_json(name_lookup_rows(written_games, lookup_size), f"{output_dir}/game_lookup.json")
    return prof.validate_exports(written_games, written_ratings, **thresholds)


def preprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preprocessing run over the raw tables of ``data_dir``; returns one row per check.

    Outputs go to the job's folder for this input below the shared checkpoint
    folder, so a rerun replaces exactly the previous run's tables.
    """
    out = job_dir(spark, "preprocess", _input_key(data_dir))
    checks = preprocess(
        spark, read_table(spark, data_dir, "games_raw"), read_table(spark, data_dir, "reviews_raw"), out
    )
    return spark.createDataFrame(checks.collect(), checks.schema)
