"""Hybrid recommendations for whole tables of requests.

A request is a row: liked games, players, a time limit, a mode and ``top_k``.
The plan for a batch is

1. validate and default the requests (invalid ones come back with errors),
2. generate candidates: each request joined with the games its session
   admits. The session filter ``min_players <= p <= max_players`` is turned
   into an equi-join by expanding each game to the player counts it supports
   (at most 20) and each request's mode to the cooperative flags it accepts,
   so the join is a hash join, never a nested loop,
   Where only the best are wanted, requests and games are compared as matrices first,
   which leaves the few games that can be recommended (:mod:`~ludex.operators.shortlist`),
3. score every candidate: content cosine against the request's mean liked
   vector, collaborative dot product against the mean liked item factor, and
   popularity; collaborative and popularity scores are min-max scaled per
   request with per-request window minima and maxima,
4. keep the ``top_k`` per request with ``row_number`` bounded by a literal so
   Spark limits each request's rows before the final sort.

Requests are hash-partitioned by ``request_id`` once; the game side is
broadcast when its size is proven small, so candidates keep that partitioning
and the per-request windows add no further shuffle. Above that bound the game
side is split into hash buckets of game id for an evenly keyed shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType

from ludex.functions.numbers import min_max_scale
from ludex.functions.vectors import dense_dot, sparse_dot_dense
from ludex.operators.features import liked_games, profile_arrays, request_profile_vectors
from ludex.operators.shortlist import shortlisted

MODES = ("any", "competitive", "cooperative")
DEFAULTS = {"players": 2, "max_duration_minutes": 90, "mode": "any", "top_k": 10}
BOUNDS = {"liked": 50, "players": (1, 20), "max_duration_minutes": (15, 600), "top_k": (1, 50)}
WARM_WEIGHTS = (0.6, 0.4)
COLD_WEIGHTS = (0.7, 0.3)
COLD_START_BELOW = 3
MAX_TOP_K = 50
GAME_BROADCAST_BYTES = 200_000_000
GAME_BLOCK_BYTES = 200_000_000
GAME_BUCKET_ROWS = 200_000

#: Pairs of a request and a game's player count that one task compares. A few small requests have millions of candidates.
TASK_PAIRS = 50_000_000

RECOMMENDATION = (
    "struct<rank:int,game_id:int,name:string,score:double,reason:string,als_score:double,"
    "content_score:double,playing_time:int,bayes_average:double>"
)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; retried copies are exact copies."""
    return requests.dropDuplicates(["request_id"])


def _known_liked(liked: Column) -> Column:
    return F.array_distinct(F.filter(liked, lambda x: x.isNotNull()))


def validate_requests(requests: DataFrame, game_ids: DataFrame) -> DataFrame:
    """Defaults, bounds and unknown liked ids for each distinct request.

    ``errors`` lists failed fields in ascending order; ``invalid_game_ids``
    the distinct liked ids missing from the catalog. The unknown-id check is an
    anti-join of exploded likes against the catalog ids.
    """
    req = distinct_requests(requests)
    liked = F.col("liked_game_ids")
    defaulted = req.select(
        "request_id",
        "liked_game_ids",
        F.coalesce("players", F.lit(DEFAULTS["players"])).alias("players"),
        F.coalesce("max_duration_minutes", F.lit(DEFAULTS["max_duration_minutes"])).alias("max_duration_minutes"),
        F.coalesce("mode", F.lit(DEFAULTS["mode"])).alias("mode"),
        F.coalesce("top_k", F.lit(DEFAULTS["top_k"])).alias("top_k"),
        F.coalesce(F.size(_known_liked(liked)), F.lit(0)).cast("int").alias("n_liked"),
    )
    unknown = (
        liked_games(req)
        .join(game_ids.select("game_id"), "game_id", "left_anti")
        .groupBy("request_id")
        .agg(F.array_sort(F.collect_set("game_id")).alias("invalid_game_ids"))
    )
    joined = defaulted.join(unknown, "request_id", "left").withColumn(
        "invalid_game_ids", F.coalesce("invalid_game_ids", F.array().cast("array<int>"))
    )
    lo_p, hi_p = BOUNDS["players"]
    lo_d, hi_d = BOUNDS["max_duration_minutes"]
    lo_k, hi_k = BOUNDS["top_k"]
    bad_liked = (
        liked.isNull()
        | (F.size(liked) == 0)
        | (F.size(liked) > BOUNDS["liked"])
        | F.exists(liked, lambda x: x.isNull())
    )
    checks = [
        ("liked_game_ids", bad_liked),
        ("max_duration_minutes", ~F.col("max_duration_minutes").between(lo_d, hi_d)),
        ("mode", ~F.col("mode").isin(*MODES)),
        ("players", ~F.col("players").between(lo_p, hi_p)),
        ("top_k", ~F.col("top_k").between(lo_k, hi_k)),
        ("unknown_game_ids", F.size("invalid_game_ids") > 0),
    ]
    errors = F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])))
    return joined.select(
        "request_id", "players", "max_duration_minutes", "mode", "top_k", "n_liked", "invalid_game_ids",
        errors.alias("errors"), "liked_game_ids",
    ).withColumn("valid", F.size("errors") == 0).withColumn("cold_start", F.col("n_liked") < COLD_START_BELOW)


def invalid_liked_ids(validated: DataFrame) -> DataFrame:
    return validated.filter(F.size("invalid_game_ids") > 0).select("request_id", "invalid_game_ids")


def serving_games(games: DataFrame, vectors: DataFrame, factors: DataFrame | None) -> DataFrame:
    """The game side of candidate generation: filters' columns, content vector and item factors."""
    side = games.select(
        "game_id", "name", "min_players", "max_players", "playing_time", "is_cooperative", "bayes_average", "mechanics"
    ).join(vectors, "game_id", "left")
    if factors is not None:
        side = side.join(factors.select(F.col("id").alias("game_id"), F.col("features").alias("factors")), "game_id", "left")
    else:
        side = side.withColumn("factors", F.lit(None).cast("array<float>"))
    return side


def _expand_games(side: DataFrame) -> DataFrame:
    """One row per game and player count it supports; games without a playing time never fit."""
    players = F.when(
        F.col("min_players") <= F.col("max_players"), F.sequence("min_players", "max_players")
    ).otherwise(F.array().cast("array<int>"))
    return side.filter(F.col("playing_time").isNotNull()).withColumn("p", F.explode(players))


def _row_bytes(df: DataFrame) -> Column:
    """About how much memory a row takes: 8 bytes for a number, 32 for a text or a nested value."""
    plain = F.lit(32 * len(df.columns))
    arrays = [(f.name, f.dataType.elementType) for f in df.schema if isinstance(f.dataType, ArrayType)]
    width = lambda element: 8 if isinstance(element, NumericType) else 32
    return sum((F.coalesce(F.size(name), F.lit(0)) * width(element) for name, element in arrays), plain).cast("long")


def _accepted_flags(mode: Column) -> Column:
    """Cooperative flags a mode accepts: both for 'any'."""
    return (
        F.when(mode == "cooperative", F.array(F.lit(True)))
        .when(mode == "competitive", F.array(F.lit(False)))
        .otherwise(F.array(F.lit(True), F.lit(False)))
    )


def candidates(valid_requests: DataFrame, game_side: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every admitted, not-yet-liked game for each valid request.

    The join key ``(players, cooperative flag)`` has few values, so it only
    works as a broadcast join: requests stay where they are (partitioned by
    ``request_id``) and each task looks up its games. The broadcast is used
    only after the expanded game side is measured below ``GAME_BROADCAST_BYTES``.
    A larger game side is spread over hash buckets of game id and every
    request is repeated once per bucket, so the shuffle join has many evenly
    sized keys instead of a few huge ones. Requests are dealt to as many tasks as
    their candidates need, since their own size says little about the work.
    """
    games = _expand_games(game_side)
    size = games.agg(F.count("*").alias("rows"), F.sum(_row_bytes(games)).alias("bytes")).first()
    if not partitions:
        pairs = valid_requests.select("request_id").count() * size["rows"]
        spark = valid_requests.sparkSession
        partitions = max(2 * spark.sparkContext.defaultParallelism, -(-pairs // TASK_PAIRS))
        # With the usual number, Spark would keep an earlier shuffle instead, whose small parts it merges into one task.
        partitions += partitions == int(spark.conf.get("spark.sql.shuffle.partitions"))
    reqs = valid_requests.repartition(partitions, "request_id").withColumn("coop", F.explode(_accepted_flags(F.col("mode"))))
    if (size["bytes"] or 0) <= GAME_BROADCAST_BYTES:
        right = F.broadcast(games)
        joined = reqs.join(right, (reqs["players"] == right["p"]) & (reqs["coop"] == right["is_cooperative"]))
    else:
        buckets = -(-size["rows"] // GAME_BUCKET_ROWS)
        left = reqs.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
        right = games.withColumn("game_bucket", F.pmod(F.xxhash64("game_id"), F.lit(buckets)).cast("int"))
        joined = left.join(
            right,
            (left["players"] == right["p"]) & (left["coop"] == right["is_cooperative"]) & (left["bucket"] == right["game_bucket"]),
        ).drop("bucket", "game_bucket")
    return joined.filter(
        (F.col("playing_time") <= F.col("max_duration_minutes"))
        & ~F.array_contains(F.col("liked_game_ids"), F.col("game_id"))
    ).drop("p", "coop")


def request_features(valid_requests: DataFrame, vectors: DataFrame, factors: DataFrame | None, games: DataFrame) -> DataFrame:
    """Per valid request: dense content profile and its length, and the mean liked item factor."""
    profiles = profile_arrays(request_profile_vectors(valid_requests, vectors))
    out = valid_requests.join(profiles, "request_id", "left")
    if factors is not None:
        liked = liked_games(valid_requests)
        liked_factors = liked.join(factors.select(F.col("id").alias("game_id"), "features"), "game_id").groupBy(
            "request_id"
        ).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("game_id", "features"))), lambda e: e["features"]).alias("fs"),
            F.first(F.size("features")).alias("dim"),
        )
        mean = liked_factors.select(
            "request_id",
            F.when(F.size("fs") > 0, _mean_factor(F.col("fs"), F.col("dim"))).alias("liked_factor"),
        )
        out = out.join(mean, "request_id", "left")
    else:
        out = out.withColumn("liked_factor", F.lit(None).cast("array<double>"))
    return out


def liked_mechanics(valid_requests: DataFrame, games: DataFrame) -> DataFrame:
    """Per request, the distinct mechanics of its liked games."""
    return (
        liked_games(valid_requests)
        .join(games.select("game_id", "mechanics"), "game_id")
        .groupBy("request_id")
        .agg(F.array_distinct(F.flatten(F.collect_list("mechanics"))).alias("liked_mechanics"))
    )


def _mean_factor(arrays: Column, dim: Column) -> Column:
    n = F.size(arrays).cast("double")
    return F.transform(
        F.sequence(F.lit(0), dim - 1),
        lambda i: F.aggregate(arrays, F.lit(0.0).cast("double"), lambda acc, v: acc + v[i].cast("double")) / n,
    )


SCORED_COLUMNS = (
    "request_id", "game_id", "name", "playing_time", "bayes_average", "players", "top_k", "n_liked", "cold_start",
)


def score_candidates(cands: DataFrame) -> DataFrame:
    """Content, collaborative and popularity scores per candidate, scaled per request.

    Scores are computed right after the candidate join and the wide request
    and game arrays are dropped, so the per-request windows sort narrow rows.
    Per-request minima and maxima are window aggregates over candidates that
    are already partitioned by request, so no extra shuffle is needed.
    """
    content = F.when(
        (F.col("profile_norm") > 0) & (F.size("features") > 0),
        sparse_dot_dense(F.col("features"), F.col("profile")) / F.col("profile_norm"),
    ).otherwise(F.lit(0.0))
    dot = dense_dot(F.col("liked_factor"), F.col("factors"))
    als_raw = F.when(F.col("liked_factor").isNotNull() & F.col("factors").isNotNull(), dot)
    scored = cands.select(*SCORED_COLUMNS, content.alias("content_score"), als_raw.alias("als_raw"))
    per_request = Window.partitionBy("request_id")
    return (
        scored.withColumn(
            "popularity",
            min_max_scale(
                F.col("bayes_average"), F.min("bayes_average").over(per_request), F.max("bayes_average").over(per_request)
            ),
        )
        .withColumn(
            "als_norm",
            min_max_scale(F.col("als_raw"), F.min("als_raw").over(per_request), F.max("als_raw").over(per_request)),
        )
    )


def blend(scored: DataFrame, warm=WARM_WEIGHTS, cold=COLD_WEIGHTS) -> DataFrame:
    """Warm requests blend collaborative and content scores; cold ones content and popularity."""
    is_cold = F.col("n_liked") < COLD_START_BELOW
    score = F.when(is_cold, cold[0] * F.col("content_score") + cold[1] * F.col("popularity")).otherwise(
        warm[0] * F.col("als_norm") + warm[1] * F.col("content_score")
    )
    return scored.withColumn("score", score).withColumn("als_score", F.when(~is_cold, F.col("als_norm")))


def blend_hits(scored: DataFrame, relevant: DataFrame, weights: Sequence[float], k: int) -> DataFrame:
    """How many relevant games each blend weight brings among the first ``k`` of a request.

    ``relevant`` has distinct pairs of ``request_id, game_id``; requests without a
    relevant candidate don't count. ``scored`` must hold the relevant candidates and
    those that a weight can bring among the first ``k``; they are gathered once for
    each request and ordered there for every weight. Returns
    ``cold_start, weight, requests, hits, precision_at_k, best`` for each kind of
    request and weight, also where no request counts.
    """

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        good = rows["relevant"].to_numpy(bool)
        cold = bool(rows["n_liked"].iloc[0] < COLD_START_BELOW)
        first, second = ("content_score", "popularity") if cold else ("als_norm", "content_score")
        a, b = rows[first].to_numpy(np.float64), rows[second].to_numpy(np.float64)
        average = rows["bayes_average"].fillna(-np.inf).to_numpy(np.float64)
        found = []
        for weight in weights if good.any() else ():
            score = np.round(weight * a + (1 - weight) * b, 9)
            order = np.lexsort((rows["game_id"].to_numpy(), -average, -score))[:k]
            found.append((cold, weight, int(good[order].sum())))
        return pd.DataFrame(found, columns=["cold_start", "weight", "hits"])

    marked = scored.join(relevant.withColumn("relevant", F.lit(True)), ["request_id", "game_id"], "left").select(
        "request_id", "game_id", "n_liked", "als_norm", "content_score", "popularity", "bayes_average",
        F.coalesce("relevant", F.lit(False)).alias("relevant"),
    )
    hits = marked.groupBy("request_id").applyInPandas(count, "cold_start boolean, weight double, hits bigint")
    totals = hits.groupBy("cold_start", "weight").agg(F.count(F.lit(1)).alias("requests"), F.sum("hits").alias("hits"))
    settings = scored.sparkSession.createDataFrame(
        [(cold, float(w)) for cold in (False, True) for w in weights], "cold_start boolean, weight double"
    )
    most = Window.partitionBy("cold_start").orderBy(F.col("hits").desc(), "weight")
    return settings.join(totals, ["cold_start", "weight"], "left").fillna(0, ["requests", "hits"]).select(
        "cold_start", "weight", "requests", "hits",
        F.try_divide(F.col("hits").cast("double"), (F.col("requests") * k).cast("double")).alias("precision_at_k"),
        (F.row_number().over(most) == 1).alias("best"),
    )


def top_k_per_request(df: DataFrame, score: str, k_col: str = "top_k") -> DataFrame:
    """The first ``top_k`` rows of each request by score, then Bayes average, then id.

    The literal bound lets Spark plan a per-group limit ahead of the final sort.
    """
    order = Window.partitionBy("request_id").orderBy(
        F.col(score).desc(), F.col("bayes_average").desc_nulls_last(), F.col("game_id").asc()
    )
    ranked = df.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter((F.col("rank") <= MAX_TOP_K) & (F.col("rank") <= F.col(k_col)))


def reason(players: Column) -> Column:
    """A short reason: up to three mechanics shared with the liked games, then the session fit."""
    liked = F.coalesce(F.col("liked_mechanics"), F.array().cast("array<string>"))
    mechanics = F.coalesce(F.col("mechanics"), F.array().cast("array<string>"))
    shared = F.slice(F.array_sort(F.array_intersect(mechanics, liked)), 1, 3)
    fit = F.format_string("plays with %d in %d minutes", players, F.col("playing_time"))
    prefix = F.when(F.size(shared) > 0, F.concat(F.lit("shares "), F.array_join(shared, ", "), F.lit(" with games you like; ")))
    return F.concat(F.coalesce(prefix, F.lit("")), fit)


def with_reasons(top: DataFrame, valid_requests: DataFrame, games: DataFrame) -> DataFrame:
    """Attach reasons to ranked rows; tag lists are joined only onto the top rows."""
    return (
        top.join(liked_mechanics(valid_requests, games), "request_id", "left")
        .join(games.select("game_id", "mechanics"), "game_id", "left")
        .withColumn("reason", reason(F.col("players")))
        .drop("liked_mechanics", "mechanics")
    )


def score_requests(
    valid: DataFrame, games: DataFrame, vectors: DataFrame, factors: DataFrame | None, partitions: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Request-side features and the scored, blended candidates of valid requests."""
    feats = request_features(valid, vectors, factors, games)
    side = serving_games(games, vectors, factors)
    scored = blend(score_candidates(candidates(feats, side, partitions)))
    return feats, scored


def score_promising(
    valid: DataFrame,
    games: DataFrame,
    vectors: DataFrame,
    factors: DataFrame | None,
    warm: Sequence[tuple[float, float]] = (WARM_WEIGHTS,),
    cold: Sequence[tuple[float, float]] = (COLD_WEIGHTS,),
    also: DataFrame | None = None,
) -> DataFrame:
    """Scores of the candidates that can be among the first ``top_k`` of a request for any of the given weights.

    They are found by comparing requests and catalog as matrices, in blocks of
    about ``GAME_BLOCK_BYTES``, and have the same scores as among all candidates.
    Candidates among the pairs ``also`` are scored as well.
    """
    feats = request_features(valid, vectors, factors, games)
    side = serving_games(games, vectors, factors)
    size = side.agg(F.sum(_row_bytes(side))).first()[0] or 0
    pairs = shortlisted(feats, side, warm, cold, COLD_START_BELOW, max(1, -(-size // GAME_BLOCK_BYTES)))
    if also is not None:
        pairs = pairs.unionByName(also.select("request_id", "game_id")).distinct()
    cands = pairs.join(feats, "request_id").join(F.broadcast(side) if size <= GAME_BROADCAST_BYTES else side, "game_id").where(
        F.col("players").between(F.col("min_players"), F.col("max_players"))
        & (F.col("playing_time") <= F.col("max_duration_minutes"))
        & F.array_contains(_accepted_flags(F.col("mode")), F.col("is_cooperative"))
        & ~F.array_contains("liked_game_ids", F.col("game_id"))
    )
    return blend(score_candidates(cands))


def rank_requests(valid: DataFrame, games: DataFrame, vectors: DataFrame, factors: DataFrame | None) -> DataFrame:
    """The first ``top_k`` candidates of each valid request with their scores."""
    return top_k_per_request(score_promising(valid, games, vectors, factors), "score")


def recommend(validated: DataFrame, games: DataFrame, vectors: DataFrame, factors: DataFrame | None) -> DataFrame:
    """Ranked recommendations (``rank <= top_k``) with reasons for every valid request."""
    valid = validated.filter("valid")
    return with_reasons(rank_requests(valid, games, vectors, factors), valid, games)


def responses(validated: DataFrame, recommended: DataFrame) -> DataFrame:
    """One response row per request; invalid requests carry their errors and NULL results."""
    items = recommended.groupBy("request_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "rank", "game_id", "name", "score", "reason", "als_score", "content_score", "playing_time", "bayes_average"
                )
            )
        ).alias("recommendations")
    )
    empty = F.array().cast(f"array<{RECOMMENDATION}>")
    valid = F.col("valid")
    recs = F.when(valid, F.coalesce("recommendations", empty))
    return validated.join(items, "request_id", "left").select(
        "request_id",
        F.when(valid, F.col("cold_start")).alias("cold_start"),
        "errors",
        "invalid_game_ids",
        F.when(valid, F.transform(recs, lambda r: r["game_id"])).alias("game_ids"),
        F.when(valid, F.transform(recs, lambda r: r["score"])).alias("scores"),
        recs.alias("recommendations"),
    )


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Each user's latest save; ties on time go to the greatest liked list; copies count once."""
    distinct_rows = profiles.select("user_name", "saved_at", "liked_game_ids").distinct()
    return distinct_rows.groupBy("user_name").agg(
        F.max(F.struct("saved_at", "liked_game_ids")).alias("latest"),
        F.count(F.lit(1)).alias("saves"),
    ).select("user_name", "latest.saved_at", "latest.liked_game_ids", "saves")


def item_gram(factors: DataFrame) -> list[list[float]]:
    """``Y'Y`` over all item factors: per-partition Gram matrices summed into one ``d x d`` matrix.

    Only the ``d x d`` result (d is the factor rank) reaches the driver.
    """
    parts = factors.select("features").mapInPandas(_partial_gram, "gram array<double>, d int").collect()
    if not parts:
        return []
    d = parts[0]["d"]
    total = sum(np.asarray(p["gram"], dtype=np.float64) for p in parts).reshape(d, d)
    return total.tolist()


def fold_in_factors(liked: DataFrame, factors: DataFrame, alpha: float = 1.0, reg: float = 0.1) -> DataFrame:
    """Exact implicit-feedback user factors for liked sets (Hu, Koren and Volinsky, 2008).

    ``x = (Y'Y + alpha * sum y y' + reg * n * I)^-1 * (1 + alpha) * sum y`` over
    the ``n`` liked items with factors, preference 1 for each. ``Y'Y`` is
    summed once across all items; each request then solves one small dense
    system in a grouped pandas function over its own liked items.
    """
    gram = np.asarray(item_gram(factors), dtype=np.float64)
    pairs = liked.join(factors.select(F.col("id").alias("game_id"), "features"), "game_id").select("request_id", "features")

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        y = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["features"]])
        n, d = y.shape
        a = gram + alpha * (y.T @ y) + reg * n * np.eye(d)
        x = np.linalg.solve(a, (1.0 + alpha) * y.sum(axis=0))
        return pd.DataFrame({"request_id": [pdf["request_id"].iloc[0]], "factor": [x.tolist()]})

    return pairs.groupBy("request_id").applyInPandas(solve, "request_id bigint, factor array<double>")


def _partial_gram(batches):
    """Sum of ``y y'`` over one partition's factor rows, as a flat array."""
    total = None
    for pdf in batches:
        if len(pdf) == 0:
            continue
        y = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["features"]])
        g = y.T @ y
        total = g if total is None else total + g
    if total is not None:
        yield pd.DataFrame({"gram": [total.ravel().tolist()], "d": [total.shape[0]]})
