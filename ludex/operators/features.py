"""Content features of games: tag vocabularies, scaled numbers and sparse unit vectors.

A game's vector has one position per mechanic, one per category and three
for scaled weight, playing time and Bayes average; it is stored sparse
(``array<struct<idx:int, w:double>>``) and L2-normalised, so a cosine is a dot
product over a game's few non-zero entries. Every step is a join or a
grouping keyed by game or tag; nothing is gathered beyond one game's entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ludex.functions.numbers import min_max_scale
from ludex.functions.vectors import sparse_dot

VOCAB_KINDS = (("mechanic", "mechanics"), ("category", "categories"))
SCALED_FEATURES = ("avg_weight", "playing_time", "bayes_average")
SPARSE_VECTOR = "array<struct<idx:int,w:double>>"


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table (a global aggregate) to every row.

    The one-row side is broadcast, so ``df`` is not shuffled.
    """
    return df.join(F.broadcast(one_row), how="inner", on=F.lit(True))


def tag_vocabulary(games: DataFrame, kinds: tuple[tuple[str, str], ...] = VOCAB_KINDS) -> DataFrame:
    """``(kind, tag, games, idx)``: tags numbered per kind by game count, then tag."""
    per_kind = F.array(
        *[F.struct(F.lit(kind).alias("kind"), F.array_distinct(F.col(col)).alias("tags")) for kind, col in kinds]
    )
    counts = (
        games.select("game_id", F.explode(per_kind).alias("k"))
        .select("game_id", "k.kind", F.explode("k.tags").alias("tag"))
        .groupBy("kind", "tag")
        .agg(F.count_distinct("game_id").alias("games"))
    )
    order = Window.partitionBy("kind").orderBy(F.col("games").desc(), F.col("tag").asc())
    return counts.withColumn("idx", (F.row_number().over(order) - 1).cast("int"))


def scaler_parameters(games: DataFrame, features: tuple[str, ...] = SCALED_FEATURES) -> DataFrame:
    """``(feature, lo, hi)``: minimum and maximum non-NULL value of each feature."""
    stats = games.agg(
        *[F.min(F.col(f).cast("double")).alias(f"{f}_lo") for f in features],
        *[F.max(F.col(f).cast("double")).alias(f"{f}_hi") for f in features],
    )
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"{f}_lo").alias("lo"), F.col(f"{f}_hi").alias("hi")) for f in features])
    return stats.select(F.explode(rows).alias("p")).select("p.*")


def _parameters_wide(params: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """The parameter rows as one row with ``<feature>_lo`` and ``<feature>_hi`` columns."""
    return params.agg(
        *[F.max(F.when(F.col("feature") == f, F.col("lo"))).alias(f"{f}_lo") for f in features],
        *[F.max(F.when(F.col("feature") == f, F.col("hi"))).alias(f"{f}_hi") for f in features],
    )


def scale_numeric_features(
    games: DataFrame, params: DataFrame | None = None, features: tuple[str, ...] = SCALED_FEATURES
) -> DataFrame:
    """Min-max scaled features per game; NULL scales to 0 and a constant feature to 0.5."""
    params = params if params is not None else scaler_parameters(games, features)
    with_params = attach_row(games.select("game_id", *features), _parameters_wide(params, features))
    return with_params.select(
        "game_id",
        *[
            min_max_scale(F.col(f).cast("double"), F.col(f"{f}_lo"), F.col(f"{f}_hi")).alias(f"{f}_scaled")
            for f in features
        ],
    )


def encode_games(
    games: DataFrame,
    vocab: DataFrame,
    scaled: DataFrame,
    kinds: tuple[tuple[str, str], ...] = VOCAB_KINDS,
    features: tuple[str, ...] = SCALED_FEATURES,
) -> DataFrame:
    """One L2-normalised sparse content vector per game; a zero vector stays empty.

    Tag positions come from a join of each game's distinct tags with the
    vocabulary (offset by the sizes of the earlier kinds); the numeric
    positions follow all tags.
    """
    sizes = vocab.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.agg(
        *[F.coalesce(F.max(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(f"n_{k}") for k, _ in kinds]
    )
    offset_of = {}
    running = F.lit(0)
    for k, _ in kinds:
        offset_of[k] = running
        running = running + F.col(f"n_{k}")
    numeric_start = running

    per_kind = F.array(
        *[F.struct(F.lit(kind).alias("kind"), F.array_distinct(F.col(col)).alias("tags")) for kind, col in kinds]
    )
    tags = games.select("game_id", F.explode(per_kind).alias("k")).select(
        "game_id", "k.kind", F.explode("k.tags").alias("tag")
    )
    tag_entries = attach_row(tags.join(vocab.select("kind", "tag", "idx"), ["kind", "tag"]), offsets).select(
        "game_id",
        (F.col("idx") + F.coalesce(*[F.when(F.col("kind") == k, offset_of[k]) for k, _ in kinds])).cast("int").alias("idx"),
        F.lit(1.0).alias("w"),
    )
    numeric = F.array(
        *[F.struct((numeric_start + i).cast("int").alias("idx"), F.col(f"{f}_scaled").alias("w")) for i, f in enumerate(features)]
    )
    numeric_entries = attach_row(scaled, offsets).select("game_id", F.explode(numeric).alias("e")).select("game_id", "e.idx", "e.w")
    entries = tag_entries.unionByName(numeric_entries).filter(F.col("w") != 0)
    vectors = entries.groupBy("game_id").agg(F.array_sort(F.collect_list(F.struct("idx", "w"))).alias("raw"))
    norm = F.sqrt(F.aggregate("raw", F.lit(0.0).cast("double"), lambda acc, e: acc + e["w"] * e["w"]))
    normalised = vectors.withColumn("norm", norm).select(
        "game_id",
        F.transform("raw", lambda e: F.struct(e["idx"].alias("idx"), (e["w"] / F.col("norm")).alias("w"))).alias("features"),
    )
    return games.select("game_id").join(normalised, "game_id", "left").select(
        "game_id", F.coalesce("features", F.array().cast(SPARSE_VECTOR)).alias("features")
    )


def liked_games(requests: DataFrame, *extra: str) -> DataFrame:
    """``(request_id, game_id, *extra)`` for each distinct non-NULL liked id of each request."""
    return requests.select(
        "request_id",
        F.explode(F.array_distinct(F.filter("liked_game_ids", lambda x: x.isNotNull()))).alias("game_id"),
        *extra,
    )


def _ordered_sum(entries, value: str):
    """Sum of ``value`` over a list of structs, added in the list's sorted order.

    Sorting first makes the floating-point result independent of the order in
    which rows reached the aggregation, so it repeats on any partitioning.
    """
    return F.aggregate(F.array_sort(entries), F.lit(0.0).cast("double"), lambda acc, e: acc + e[value])


def request_profile_vectors(requests: DataFrame, vectors: DataFrame) -> DataFrame:
    """``(request_id, idx, w)``: mean of the liked games' vectors over ``n_liked``, non-zero only.

    Each position sums at most ``n_liked`` weights, added in game order.
    """
    liked = liked_games(requests, "n_liked")
    entries = liked.join(vectors, "game_id").select("request_id", "game_id", "n_liked", F.explode("features").alias("e"))
    return (
        entries.groupBy("request_id", F.col("e.idx").alias("idx"))
        .agg(F.collect_list(F.struct("game_id", F.col("e.w").alias("w"))).alias("ws"), F.first("n_liked").alias("n"))
        .select("request_id", "idx", (_ordered_sum(F.col("ws"), "w") / F.col("n")).alias("w"))
        .filter(F.col("w") != 0)
    )


def profile_arrays(profile_vectors: DataFrame) -> DataFrame:
    """Per request, the profile as a dense ``array<double>`` up to its last non-zero position, and its length.

    A dense array gives constant-time lookups when a candidate's sparse vector
    is multiplied with it. A profile has at most as many entries as its liked
    games have non-zero positions, and the array ends at the vocabulary size.
    """
    grouped = profile_vectors.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("idx", "w"))).alias("entries"),
        F.max("idx").alias("last"),
    )
    m = F.map_from_entries(F.col("entries"))
    dense = F.transform(F.sequence(F.lit(0), F.col("last")), lambda i: F.coalesce(F.try_element_at(m, i), F.lit(0.0)))
    norm = F.sqrt(F.aggregate(F.col("entries"), F.lit(0.0).cast("double"), lambda acc, e: acc + e["w"] * e["w"]))
    return grouped.select("request_id", dense.alias("profile"), norm.alias("profile_norm"))


def liked_pairs(requests: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Unordered pairs of distinct catalog games liked together in one request, each once.

    Pairs are formed inside one liked list, so the work per request is
    quadratic in its list length and independent of the catalog.
    """
    liked = liked_games(requests).join(catalog_ids.select("game_id").distinct(), "game_id", "left_semi")
    per_request = liked.groupBy("request_id").agg(F.array_sort(F.collect_set("game_id")).alias("ids"))
    a = per_request.select("request_id", "ids", F.posexplode("ids").alias("i", "game_a"))
    pairs = a.select(
        "game_a", F.explode(F.slice("ids", F.col("i") + 2, F.size("ids"))).alias("game_b")
    )
    return pairs.distinct()


def game_similarity(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Cosine of the unit content vectors of each ``(game_a, game_b)`` pair."""
    va = vectors.select(F.col("game_id").alias("game_a"), F.col("features").alias("fa"))
    vb = vectors.select(F.col("game_id").alias("game_b"), F.col("features").alias("fb"))
    return pairs.join(va, "game_a").join(vb, "game_b").select(
        "game_a", "game_b", sparse_dot(F.col("fa"), F.col("fb")).alias("cosine")
    )
