"""Recommendation jobs: features, candidates, scores, rankings and whole request batches."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import features as feat
from ludex.operators import recommend as rec
from ludex.operators import similar
from ludex.plans.catalog_jobs import GAME_TABLE_SQL, _input_key, games
from ludex.session import job_dir, path_exists
from ludex.sources.tables import read_table, table_version, write_table


SERVING_GAME_COLUMNS = (
    "game_id", "name", "min_players", "max_players", "playing_time", "is_cooperative", "bayes_average",
    "avg_weight", "mechanics", "categories",
)


@dataclass
class ContentModel:
    games: DataFrame
    vocab: DataFrame
    scaler: DataFrame
    vectors: DataFrame


def content_model(spark: SparkSession, data_dir: str) -> ContentModel:
    """Vocabulary, scaler parameters and unit content vectors of the one-row-per-id game table."""
    g = games(spark, data_dir, *SERVING_GAME_COLUMNS)
    vocab = feat.tag_vocabulary(g)
    scaler = feat.scaler_parameters(g)
    vectors = feat.encode_games(g, vocab, feat.scale_numeric_features(g, scaler))
    return ContentModel(g, vocab, scaler, vectors)


def validated_requests(spark: SparkSession, data_dir: str, catalog_games: DataFrame | None = None) -> DataFrame:
    g = catalog_games if catalog_games is not None else serving_model(spark, data_dir).games
    return rec.validate_requests(read_table(spark, data_dir, "recommend_requests"), g)


def _factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_factors")


def scored_candidates(spark: SparkSession, data_dir: str, with_factors: bool = True) -> DataFrame:
    """Every candidate of every valid request with content, collaborative, popularity and blended scores.

    Scoring reads the exported serving artifacts (game table, content vectors,
    item factors), so the content model is computed once per input.
    """
    model = serving_model(spark, data_dir)
    valid = validated_requests(spark, data_dir, model.games).filter("valid")
    _, scored = rec.score_requests(valid, model.games, model.vectors, model.factors if with_factors else None)
    return scored


# ---------------------------------------------------------------------------
# SQL statements of the same results (DuckDB dialect), used as checks.

_REQUESTS_SQL = "(SELECT DISTINCT ON (request_id) * FROM recommend_requests ORDER BY request_id)"

VALIDATE_RECOMMEND_REQUESTS_SQL = f"""
WITH r AS {_REQUESTS_SQL},
ids AS (SELECT DISTINCT game_id FROM ({GAME_TABLE_SQL}) g),
liked AS (SELECT request_id, unnest(list_distinct(liked_game_ids)) AS game_id FROM r),
unknown AS (
  SELECT request_id, list_sort(list(DISTINCT game_id)) AS invalid_game_ids FROM liked
  WHERE game_id NOT IN (SELECT game_id FROM ids) GROUP BY request_id
),
d AS (
  SELECT r.request_id, liked_game_ids,
         coalesce(players, 2) AS players, coalesce(max_duration_minutes, 90) AS max_duration_minutes,
         coalesce(mode, 'any') AS mode, coalesce(top_k, 10) AS top_k,
         CAST(coalesce(len(list_distinct(liked_game_ids)), 0) AS INTEGER) AS n_liked,
         coalesce(u.invalid_game_ids, []::INTEGER[]) AS invalid_game_ids
  FROM r LEFT JOIN unknown u ON u.request_id = r.request_id
),
e AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN liked_game_ids IS NULL OR len(liked_game_ids) = 0 OR len(liked_game_ids) > 50
              OR len(list_filter(liked_game_ids, lambda x: x IS NULL)) > 0 THEN 'liked_game_ids' END,
    CASE WHEN max_duration_minutes NOT BETWEEN 15 AND 600 THEN 'max_duration_minutes' END,
    CASE WHEN mode NOT IN ('any', 'competitive', 'cooperative') THEN 'mode' END,
    CASE WHEN players NOT BETWEEN 1 AND 20 THEN 'players' END,
    CASE WHEN top_k NOT BETWEEN 1 AND 50 THEN 'top_k' END,
    CASE WHEN len(invalid_game_ids) > 0 THEN 'unknown_game_ids' END
  ], lambda x: x IS NOT NULL)) AS errors FROM d
)
SELECT request_id, players, max_duration_minutes, mode, top_k, n_liked, invalid_game_ids, errors,
       len(errors) = 0 AS valid, n_liked < 3 AS cold_start
FROM e
"""

INVALID_LIKED_IDS_SQL = f"""
SELECT request_id, invalid_game_ids FROM ({VALIDATE_RECOMMEND_REQUESTS_SQL}) v WHERE len(invalid_game_ids) > 0
"""

SESSION_CANDIDATES_SQL = f"""
WITH v AS (
  SELECT v.*, r.liked_game_ids FROM ({VALIDATE_RECOMMEND_REQUESTS_SQL}) v
  JOIN {_REQUESTS_SQL} r ON r.request_id = v.request_id WHERE v.valid
)
SELECT v.request_id, g.game_id FROM v JOIN ({GAME_TABLE_SQL}) g
  ON g.min_players <= v.players AND v.players <= g.max_players AND g.playing_time <= v.max_duration_minutes
 AND (v.mode = 'any' OR (v.mode = 'cooperative' AND g.is_cooperative) OR (v.mode = 'competitive' AND NOT g.is_cooperative))
WHERE NOT list_contains(v.liked_game_ids, g.game_id)
"""

POPULARITY_SCORE_SQL = f"""
WITH c AS (
  SELECT s.request_id, s.game_id, g.bayes_average FROM ({SESSION_CANDIDATES_SQL}) s
  JOIN ({GAME_TABLE_SQL}) g ON g.game_id = s.game_id
)
SELECT request_id, game_id,
  CASE WHEN bayes_average IS NULL THEN 0.0
       WHEN max(bayes_average) OVER w = min(bayes_average) OVER w THEN 0.5
       ELSE (bayes_average - min(bayes_average) OVER w) / (max(bayes_average) OVER w - min(bayes_average) OVER w) END
  AS popularity
FROM c WINDOW w AS (PARTITION BY request_id)
"""

TAG_VOCABULARY_SQL = f"""
SELECT kind, tag, games, CAST(row_number() OVER (PARTITION BY kind ORDER BY games DESC, tag) - 1 AS INTEGER) AS idx
FROM (
  SELECT kind, tag, CAST(count(DISTINCT game_id) AS BIGINT) AS games FROM (
    SELECT game_id, 'mechanic' AS kind, unnest(mechanics) AS tag FROM ({GAME_TABLE_SQL}) g
    UNION ALL SELECT game_id, 'category', unnest(categories) FROM ({GAME_TABLE_SQL}) g
  ) t GROUP BY kind, tag
)
"""


def _scaled_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN 0.0 WHEN max({c}) OVER () = min({c}) OVER () THEN 0.5 "
        f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END"
    )


SCALE_NUMERIC_FEATURES_SQL = f"""
SELECT game_id, {_scaled_sql('avg_weight')} AS avg_weight_scaled,
       {_scaled_sql('CAST(playing_time AS DOUBLE)')} AS playing_time_scaled,
       {_scaled_sql('bayes_average')} AS bayes_average_scaled
FROM ({GAME_TABLE_SQL}) g
"""

# ---------------------------------------------------------------------------
# Jobs


def validate_recommend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaults, bounds and unknown liked ids, one row per request."""
    return validated_requests(spark, data_dir).drop("liked_game_ids")


def invalid_liked_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that like games missing from the catalog, with those ids."""
    return rec.invalid_liked_ids(validated_requests(spark, data_dir))


def session_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted, not-yet-liked games for every valid request."""
    g = serving_model(spark, data_dir).games
    valid = validated_requests(spark, data_dir, g).filter("valid")
    side = g.select("game_id", "min_players", "max_players", "playing_time", "is_cooperative")
    return rec.candidates(valid, side).select("request_id", "game_id")


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed mechanic and category vocabularies, as saved with the model artifacts."""
    return spark.read.parquet(f"{serving_artifacts(spark, data_dir)}/vocabulary")


def scale_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaled weight, playing time and Bayes average per game, by the scaler saved with the model artifacts."""
    scaler = spark.read.parquet(f"{serving_artifacts(spark, data_dir)}/scaler")
    return feat.scale_numeric_features(games(spark, data_dir, *feat.SCALED_FEATURES), scaler)


def encode_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unit-length sparse content vector per game."""
    return content_model(spark, data_dir).vectors


def request_profile_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean content vector of each valid request's liked games."""
    model = serving_model(spark, data_dir)
    valid = validated_requests(spark, data_dir, model.games).filter("valid")
    return feat.request_profile_vectors(valid, model.vectors)


def game_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content cosine of every pair of catalog games liked together."""
    model = content_model(spark, data_dir)
    pairs = feat.liked_pairs(read_table(spark, data_dir, "recommend_requests"), model.games)
    return feat.game_similarity(pairs, model.vectors)


def similar_games(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` other games most similar in content to each game, for 'more like this' lists."""
    vectors = spark.read.parquet(f"{serving_artifacts(spark, data_dir)}/content_vectors")
    return similar.most_similar(vectors, k)


def rank_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's candidates ranked by content similarity, first ``top_k``."""
    model = serving_model(spark, data_dir)
    valid = validated_requests(spark, data_dir, model.games).filter("valid")
    scored = rec.score_promising(valid, model.games, model.vectors, None, warm=[(0, 1)], cold=[(1, 0)])
    top = rec.top_k_per_request(scored, "content_score")
    return top.select("request_id", "rank", "game_id", "name", "content_score")


def popularity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-request min-max scaled Bayes average of the candidates."""
    return scored_candidates(spark, data_dir, with_factors=False).select("request_id", "game_id", "popularity")


def score_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collaborative score of each candidate from item factors, raw and scaled per request."""
    return scored_candidates(spark, data_dir).select("request_id", "game_id", "als_raw", "als_norm")


def fold_in_user_factors(spark: SparkSession, data_dir: str, alpha: float = 1.0, reg: float = 0.1) -> DataFrame:
    """Exact implicit-feedback user factors for each valid request's liked games."""
    model = serving_model(spark, data_dir)
    valid = validated_requests(spark, data_dir, model.games).filter("valid")
    return rec.fold_in_factors(feat.liked_games(valid), model.factors, alpha, reg)


def hybrid_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-k per valid request, blending collaborative and content scores; popularity for cold starts."""
    model = serving_model(spark, data_dir)
    valid = validated_requests(spark, data_dir, model.games).filter("valid")
    return rec.rank_requests(valid, model.games, model.vectors, model.factors).select(
        "request_id", "rank", "game_id", "name", "score", "als_score", "content_score", "playing_time",
        "bayes_average", "cold_start",
    )


def cold_start_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations for requests with fewer than three liked games, without item factors."""
    model = serving_model(spark, data_dir)
    cold = validated_requests(spark, data_dir, model.games).filter("valid AND cold_start")
    top = rec.rank_requests(cold, model.games, model.vectors, None)
    return top.select("request_id", "rank", "game_id", "name", "score", "content_score", "popularity")


def recommend_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readable reason for each recommendation of each valid request."""
    model = serving_model(spark, data_dir)
    valid = validated_requests(spark, data_dir, model.games).filter("valid")
    top = rec.with_reasons(rec.rank_requests(valid, model.games, model.vectors, model.factors), valid, model.games)
    return top.select("request_id", "rank", "game_id", "name", "reason")


# ---------------------------------------------------------------------------
# Serving artifacts and batches


def export_serving_artifacts(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the serving game table, vocabulary, scaler parameters, content vectors and blend settings.

    The completion marker is written last, so a stopped export is redone.
    """
    model = content_model(spark, data_dir)
    write_table(model.games.select(*SERVING_GAME_COLUMNS), f"{path}/games")
    write_table(model.vocab, f"{path}/vocabulary")
    write_table(model.scaler, f"{path}/scaler")
    vectors = feat.encode_games(
        model.games, spark.read.parquet(f"{path}/vocabulary"),
        feat.scale_numeric_features(model.games, spark.read.parquet(f"{path}/scaler")),
    )
    write_table(vectors, f"{path}/content_vectors")
    write_table(blend_settings(spark), f"{path}/blend")
    _complete(spark, path)


def _complete(spark: SparkSession, path: str) -> None:
    spark.createDataFrame([("complete",)], "status string").write.mode("overwrite").json(f"{path}/_complete")


def blend_settings(spark: SparkSession) -> DataFrame:
    """Blend weights and the cold-start threshold used at serving time."""
    return spark.createDataFrame(
        [
            ("warm_als", rec.WARM_WEIGHTS[0]), ("warm_content", rec.WARM_WEIGHTS[1]),
            ("cold_content", rec.COLD_WEIGHTS[0]), ("cold_popularity", rec.COLD_WEIGHTS[1]),
            ("cold_start_below", float(rec.COLD_START_BELOW)),
        ],
        "name string, value double",
    )


def serving_artifacts(spark: SparkSession, data_dir: str) -> str:
    """The folder of content artifacts for ``data_dir``, exported once for each state of its catalog."""
    version = table_version(spark, data_dir, ["games_raw"])
    path = job_dir(spark, "serving", f"{_input_key(data_dir)}-{version}")
    if not path_exists(spark, f"{path}/_complete"):
        export_serving_artifacts(spark, data_dir, path)
    return path


def serving_factors(spark: SparkSession, data_dir: str) -> str:
    """The folder of item factors for ``data_dir``, exported once for each state of their table."""
    version = table_version(spark, data_dir, ["item_factors"])
    path = job_dir(spark, "serving_factors", f"{_input_key(data_dir)}-{version}")
    if not path_exists(spark, f"{path}/_complete"):
        write_table(_factors(spark, data_dir).select("id", "features"), f"{path}/item_factors")
        _complete(spark, path)
    return path


@dataclass
class ServingModel:
    """Saved artifacts; the item factors are looked up only by jobs that score with them."""

    games: DataFrame
    vectors: DataFrame
    data_dir: str

    @cached_property
    def factors(self) -> DataFrame:
        spark = self.games.sparkSession
        return spark.read.parquet(f"{serving_factors(spark, self.data_dir)}/item_factors")


def serving_model(spark: SparkSession, data_dir: str, encode: bool = False) -> ServingModel:
    """The saved serving game table, content vectors and item factors for ``data_dir``.

    With ``encode`` the vectors are rebuilt from the saved vocabulary and
    scaler parameters instead of read, as a serving job does for a game
    table that may hold games added after training.
    """
    path = serving_artifacts(spark, data_dir)
    games_table = spark.read.parquet(f"{path}/games")
    if encode:
        vocab = spark.read.parquet(f"{path}/vocabulary")
        scaler = spark.read.parquet(f"{path}/scaler")
        vectors = feat.encode_games(games_table, vocab, feat.scale_numeric_features(games_table, scaler))
    else:
        vectors = spark.read.parquet(f"{path}/content_vectors")
    return ServingModel(games_table, vectors, data_dir)


def recommend_batch_from(
    spark: SparkSession, requests: DataFrame, model: ServingModel, validated: DataFrame | None = None
) -> DataFrame:
    """Validate, score and answer a request table with saved artifacts; one row per request."""
    validated = validated if validated is not None else rec.validate_requests(requests, model.games)
    return rec.responses(validated, rec.recommend(validated, model.games, model.vectors, model.factors))


def recommend_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the whole request table: load artifacts, validate, filter, score, write and return the responses.

    The saved item factors are used as exported; content vectors are encoded
    with the saved vocabulary and scaler parameters. The validated requests (one row per request) are kept in memory while the
    batch is answered, as both the scoring and the response rows read them.
    """
    model = serving_model(spark, data_dir, encode=True)
    requests = read_table(spark, data_dir, "recommend_requests")
    validated = rec.validate_requests(requests, model.games).persist()
    out = f"{job_dir(spark, 'recommend_batch')}/responses"
    try:
        write_table(recommend_batch_from(spark, requests, model, validated), out)
    finally:
        validated.unpersist()
    return spark.read.parquet(out)


def latest_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest saved liked-game list."""
    return rec.latest_profiles(read_table(spark, data_dir, "user_profiles"))


def profile_requests(latest: DataFrame) -> DataFrame:
    """One request per user from the latest profile, session settings left to their defaults."""
    return latest.select(
        F.col("user_name").alias("request_id"),
        "liked_game_ids",
        F.lit(None).cast("int").alias("players"),
        F.lit(None).cast("int").alias("max_duration_minutes"),
        F.lit(None).cast("string").alias("mode"),
        F.lit(None).cast("int").alias("top_k"),
    )


def recommend_saved_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations for every user's latest saved profile with default session settings."""
    model = serving_model(spark, data_dir)
    requests = profile_requests(latest_user_profiles(spark, data_dir))
    validated = rec.validate_requests(requests, model.games)
    return rec.recommend(validated, model.games, model.vectors, model.factors).select(
        F.col("request_id").alias("user_name"), "rank", "game_id", "score", "cold_start"
    )
