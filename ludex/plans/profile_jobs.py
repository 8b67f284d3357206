"""Exploratory profile jobs over the raw and clean catalog and review tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex.operators import profiling as prof
from ludex.operators import ratings as rat
from ludex.plans.catalog_jobs import (
    BUILD_CATALOG_SQL,
    BUILD_RATINGS_BODY_SQL,
    _int,
    _num,
    clean_catalog,
    clean_ratings,
)
from ludex.sources.csv import CATALOG_CSV_COLUMNS, REVIEW_COLUMNS
from ludex.session import job_dir
from ludex.sources.tables import read_table, write_table


def _raw_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "games_raw")


def _raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews as the jobs read them: ``user, rating, ID``."""
    return read_table(spark, data_dir, "reviews_raw").select(*REVIEW_COLUMNS)


# ---------------------------------------------------------------------------
# SQL statements of the same results (DuckDB dialect), used as checks.

_GAMES_RAW_SCHEMA = ",".join(f"{c}:string" for c in CATALOG_CSV_COLUMNS)
_REVIEWS_SCHEMA = "user:string,rating:string,ID:string"
_FEATURES_SCHEMA = (
    "game_id:int,name:string,min_players:int,max_players:int,playing_time:int,min_play_time:int,"
    "max_play_time:int,avg_weight:double,avg_rating:double,bayes_average:double,num_ratings:int,"
    "year_published:int,mechanics:array<string>,categories:array<string>,is_cooperative:boolean,"
    "designers:array<string>,publishers:array<string>"
)
_RATINGS_SCHEMA = "user_id:bigint,game_id:int,rating:double,implicit_strength:double"

TABLE_PROFILE_SQL = f"""
SELECT 'games_raw' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 18 AS column_count,
       '{_GAMES_RAW_SCHEMA}' AS schema FROM games_raw
UNION ALL SELECT 'reviews_raw', CAST(count(*) AS BIGINT), 3, '{_REVIEWS_SCHEMA}' FROM reviews_raw
UNION ALL SELECT 'games_features', CAST(count(*) AS BIGINT), 17, '{_FEATURES_SCHEMA}' FROM ({BUILD_CATALOG_SQL}) c
UNION ALL SELECT 'ratings_implicit', CAST(count(*) AS BIGINT), 4, '{_RATINGS_SCHEMA}' FROM ({BUILD_RATINGS_BODY_SQL}) r
"""


def _missing(table: str, col: str) -> str:
    quoted = f'"{col}"'
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {quoted} IS NULL OR trim({quoted}) = '') AS BIGINT) AS missing, "
        f"CAST(count(*) AS BIGINT) AS rows FROM {table}"
    )


NULL_BLANK_PROFILE_SQL = "\nUNION ALL ".join(
    [_missing("games_raw", c) for c in CATALOG_CSV_COLUMNS] + [_missing("reviews_raw", c) for c in REVIEW_COLUMNS]
)

_IN_CATALOG_SQL = f"""(SELECT * FROM reviews_raw WHERE {_int('ID')} IN (SELECT game_id FROM ({BUILD_CATALOG_SQL}) c))"""


def _distinct_null(c: str) -> str:
    return f'(count(DISTINCT "{c}") + max(CASE WHEN "{c}" IS NULL THEN 1 ELSE 0 END))'


DISTINCT_COUNTS_SQL = f"""
SELECT 'raw_users' AS metric, CAST({_distinct_null('user')} AS BIGINT) AS value FROM reviews_raw
UNION ALL SELECT 'raw_games', CAST({_distinct_null('ID')} AS BIGINT) FROM reviews_raw
UNION ALL SELECT 'catalog_users', CAST(coalesce({_distinct_null('user')}, 0) AS BIGINT) FROM {_IN_CATALOG_SQL} m
UNION ALL SELECT 'catalog_games', CAST(coalesce({_distinct_null('ID')}, 0) AS BIGINT) FROM {_IN_CATALOG_SQL} m
UNION ALL SELECT 'catalog_ids', CAST(count(DISTINCT game_id) AS BIGINT) FROM ({BUILD_CATALOG_SQL}) c
UNION ALL SELECT 'rated_users', CAST(count(DISTINCT "user") AS BIGINT) FROM ({BUILD_RATINGS_BODY_SQL}) r
UNION ALL SELECT 'rated_games', CAST(count(DISTINCT game_id) AS BIGINT) FROM ({BUILD_RATINGS_BODY_SQL}) r
"""

_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM ({BUILD_CATALOG_SQL}) c"
    for c in prof.SUMMARY_COLUMNS
)
_NAMES_SQL = ", ".join(f"('{c}')" for c in prof.SUMMARY_COLUMNS)

NUMERIC_SUMMARY_SQL = f"""
SELECT n.column_name, CAST(count(v.value) AS BIGINT) AS n, avg(v.value) AS mean, stddev_samp(v.value) AS stddev,
       min(v.value) AS min, quantile_cont(v.value, 0.25) AS q25, quantile_cont(v.value, 0.5) AS q50,
       quantile_cont(v.value, 0.75) AS q75, max(v.value) AS max
FROM (VALUES {_NAMES_SQL}) n(column_name)
LEFT JOIN (SELECT * FROM ({_VALUES_SQL}) x WHERE value IS NOT NULL) v ON v.column_name = n.column_name
GROUP BY n.column_name
"""

HIST_PLAYERS_SQL = f"""
WITH v AS (
  SELECT 'min_players' AS column_name, min_players AS x FROM ({BUILD_CATALOG_SQL}) c
  UNION ALL SELECT 'max_players', max_players FROM ({BUILD_CATALOG_SQL}) c
), counts AS (
  SELECT column_name, CAST(least(x, 10) AS INTEGER) AS bin, count(*) AS n FROM v WHERE x BETWEEN 1 AND 11 GROUP BY 1, 2
), grid AS (
  SELECT column_name, CAST(b AS INTEGER) AS bin FROM (VALUES ('min_players'), ('max_players')) t(column_name),
         generate_series(1, 10) s(b)
)
SELECT g.column_name, g.bin, g.bin AS lower, g.bin + 1 AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counts c ON c.column_name = g.column_name AND c.bin = g.bin
"""


def _equal_width_sql(values_sql: str, n_bins: int) -> str:
    return f"""
WITH v AS ({values_sql}),
s AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
grid AS (
  SELECT CAST(b AS INTEGER) AS bin, lo, hi, (hi - lo) / {n_bins} AS width FROM s,
         generate_series(1, CASE WHEN lo = hi THEN 1 ELSE {n_bins} END) t(b)
  WHERE lo IS NOT NULL
),
counts AS (
  SELECT CASE WHEN s.lo = s.hi THEN 1 ELSE CAST(least(floor((x - s.lo) / ((s.hi - s.lo) / {n_bins})) + 1, {n_bins}) AS INTEGER) END AS bin,
         count(*) AS n
  FROM v, s GROUP BY 1
)
SELECT g.bin,
       CASE WHEN lo = hi THEN lo ELSE lo + (g.bin - 1) * width END AS lower,
       CASE WHEN lo = hi THEN lo ELSE lo + g.bin * width END AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counts c ON c.bin = g.bin
"""


HIST_PLAYTIME_CAPPED_SQL = _equal_width_sql(
    f"SELECT CAST(least(playing_time, 180) AS DOUBLE) AS x FROM ({BUILD_CATALOG_SQL}) c WHERE playing_time IS NOT NULL", 30
)
HIST_RATINGS_SQL = _equal_width_sql(
    f"SELECT x FROM (SELECT {_num('rating')} AS x FROM reviews_raw) r WHERE x IS NOT NULL", 20
)

TAG_FREQUENCY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, mechanic) AS INTEGER) AS rank, mechanic, count FROM (
  SELECT mechanic, CAST(count(*) AS BIGINT) AS count FROM (
    SELECT unnest(mechanics) AS mechanic FROM ({BUILD_CATALOG_SQL}) c
  ) t GROUP BY mechanic
) QUALIFY rank <= 30
"""

COOPERATIVE_COUNT_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE is_cooperative) AS BIGINT) AS cooperative_games, CAST(count(*) AS BIGINT) AS games
FROM ({BUILD_CATALOG_SQL}) c
"""

MATRIX_SPARSITY_SQL = f"""
SELECT scope, rows, users, games,
       CASE WHEN users * games > 0 THEN 1.0 - CAST(rows AS DOUBLE) / (CAST(users AS DOUBLE) * CAST(games AS DOUBLE)) END AS sparsity
FROM (
  SELECT 'all' AS scope, CAST(count(*) AS BIGINT) AS rows, CAST({_distinct_null('user')} AS BIGINT) AS users,
         CAST({_distinct_null('ID')} AS BIGINT) AS games FROM reviews_raw
  UNION ALL
  SELECT 'in_catalog', CAST(count(*) AS BIGINT), CAST(coalesce({_distinct_null('user')}, 0) AS BIGINT),
         CAST(coalesce({_distinct_null('ID')}, 0) AS BIGINT) FROM {_IN_CATALOG_SQL} m
)
"""

CATALOG_COVERAGE_SQL = f"""
SELECT raw_rows, matched_rows, CASE WHEN raw_rows > 0 THEN CAST(matched_rows AS DOUBLE) / raw_rows END AS share
FROM (SELECT CAST(count(*) AS BIGINT) AS raw_rows FROM reviews_raw) a,
     (SELECT CAST(count(*) AS BIGINT) AS matched_rows FROM {_IN_CATALOG_SQL} m) b
"""

PLAYER_SLICE_STATS_SQL = f"""
SELECT 2 AS players, CAST(count(*) FILTER (WHERE min_players <= 2 AND 2 <= max_players) AS BIGINT) AS games,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE min_players <= 2 AND 2 <= max_players) AS DOUBLE) / count(*) END AS share,
       avg(CASE WHEN min_players <= 2 AND 2 <= max_players THEN playing_time END) AS avg_playing_time
FROM ({BUILD_CATALOG_SQL}) c
"""

RATINGS_PER_GAME_HIST_SQL = f"""
SELECT ratings_per_game, CAST(count(*) AS BIGINT) AS games FROM (
  SELECT game_id, CAST(count(*) AS BIGINT) AS ratings_per_game FROM ({BUILD_RATINGS_BODY_SQL}) r GROUP BY game_id
) GROUP BY ratings_per_game
"""

RATINGS_PER_USER_HIST_SQL = f"""
SELECT ratings_per_user, CAST(count(*) AS BIGINT) AS users FROM (
  SELECT "user", CAST(count(*) AS BIGINT) AS ratings_per_user FROM ({BUILD_RATINGS_BODY_SQL}) r GROUP BY "user"
) GROUP BY ratings_per_user
"""

# ---------------------------------------------------------------------------
# Jobs


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema and row count of the raw and clean tables."""
    return prof.table_profile(
        {
            "games_raw": _raw_games(spark, data_dir),
            "reviews_raw": _raw_reviews(spark, data_dir),
            "games_features": clean_catalog(spark, data_dir),
            "ratings_implicit": clean_ratings(spark, data_dir),
        }
    )


def null_blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing or blank values per raw column."""
    return prof.null_blank_profile({"games_raw": _raw_games(spark, data_dir), "reviews_raw": _raw_reviews(spark, data_dir)})


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users and games, raw, in the catalog and rated."""
    return prof.distinct_counts(_raw_reviews(spark, data_dir), clean_catalog(spark, data_dir), clean_ratings(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same counts from HyperLogLog++ sketches, for very large review tables."""
    return prof.distinct_counts(
        _raw_reviews(spark, data_dir), clean_catalog(spark, data_dir), clean_ratings(spark, data_dir), approximate=True
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread, extremes and exact quartiles of the main numeric columns."""
    return prof.numeric_summary(clean_catalog(spark, data_dir))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of the main numeric columns."""
    return prof.approx_quartiles(clean_catalog(spark, data_dir))


def hist_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum player counts on the integer edges 1 to 11."""
    return prof.integer_histogram(clean_catalog(spark, data_dir), ("min_players", "max_players"), 1, 11)


def hist_playtime_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playing time capped at 180 minutes in 30 equal-width bins."""
    return prof.capped_playtime_histogram(clean_catalog(spark, data_dir))


def hist_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable raw ratings in 20 equal-width bins."""
    return prof.rating_histogram(_raw_reviews(spark, data_dir))


def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 most frequent mechanics."""
    return prof.tag_frequency(clean_catalog(spark, data_dir))


def cooperative_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.cooperative_count(clean_catalog(spark, data_dir))


def matrix_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparsity of the user-by-game review matrix, all reviews and catalog reviews."""
    return prof.matrix_sparsity(_raw_reviews(spark, data_dir), clean_catalog(spark, data_dir))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of raw reviews that refer to a catalog game."""
    return prof.catalog_coverage(_raw_reviews(spark, data_dir), clean_catalog(spark, data_dir))


def player_slice_stats(spark: SparkSession, data_dir: str, players: int = 2) -> DataFrame:
    """Size, share and mean playing time of the games for ``players`` players."""
    return prof.player_slice_stats(clean_catalog(spark, data_dir), players)


def ratings_per_game_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many games have each number of ratings."""
    return prof.ratings_per_game_hist(clean_ratings(spark, data_dir))


def ratings_per_user_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users have each number of clean ratings: how heavy the heavy raters are."""
    return prof.ratings_per_user_hist(clean_ratings(spark, data_dir))


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploratory profile as ``(section, item, key, value)`` rows.

    The clean catalog and ratings feed most sections, so they are written once
    to the job's folder and every section reads the written tables.
    """
    work = job_dir(spark, "eda_report")
    write_table(clean_catalog(spark, data_dir), f"{work}/games_features")
    catalog = spark.read.parquet(f"{work}/games_features")
    write_table(rat.build_ratings(_raw_reviews(spark, data_dir), catalog), f"{work}/ratings_implicit")
    ratings = spark.read.parquet(f"{work}/ratings_implicit")
    return prof.eda_report(spark, _raw_games(spark, data_dir), _raw_reviews(spark, data_dir), catalog, ratings)
