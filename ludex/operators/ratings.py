"""Cleaning of raw reviews into implicit-feedback ratings, and seeded row selection.

``build_ratings`` filters reviews, keeps those whose game is in the catalog
with a semi-join (a catalog id listed twice can never multiply a review), and
collapses re-ratings and copies with one aggregation keyed by
``(user_id, game_id)``. The aggregation combines map-side, so the one review
shuffle carries at most one row per pair and map task; a game holding a large
share of all reviews spreads across partitions because the pair is the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.numbers import read_int, read_number

RATINGS_COLUMNS = ("user_id", "game_id", "rating", "implicit_strength")


def user_id(user: Column) -> Column:
    """Stable 64-bit user key: XXH64 with seed 42 of the name's UTF-8 bytes, signed.

    Names are taken exactly, so case and spaces matter and ``NA`` is a user.
    """
    return F.xxhash64(user)


def readable_reviews(reviews_raw: DataFrame) -> DataFrame:
    """``user, rating, game_id`` of reviews with a user and a readable rating and id."""
    return reviews_raw.select(
        F.col("user"),
        read_number("rating").alias("rating"),
        read_int("ID").alias("game_id"),
    ).filter(F.col("user").isNotNull() & F.col("rating").isNotNull() & F.col("game_id").isNotNull())


def build_ratings(
    reviews_raw: DataFrame, catalog: DataFrame, strength_scale: float = 10.0, liked_from: float | None = None
) -> DataFrame:
    """One rating per ``(user_id, game_id)`` of a catalog game, keeping the highest.

    ``implicit_strength`` is ``rating / strength_scale``, or with
    ``liked_from`` a binary 1.0 / 0.0 for ratings at or above that value.
    There is no range check, so ratings of 0 or 11 are kept.
    """
    kept = readable_reviews(reviews_raw).join(catalog.select("game_id"), "game_id", "left_semi")
    return (
        kept.groupBy(user_id(F.col("user")).alias("user_id"), "game_id")
        .agg(F.max("rating").alias("rating"))
        .withColumn(
            "implicit_strength",
            F.col("rating") / F.lit(strength_scale)
            if liked_from is None
            else F.when(F.col("rating") >= liked_from, 1.0).otherwise(0.0),
        )
        .select(*RATINGS_COLUMNS)
    )


def uniform_from_key(seed: int, *key: Column) -> Column:
    """A value in ``[0, 1)`` drawn from a hash of the seed and the key columns.

    It depends only on the key, never on partitioning or run, so sampling and
    splitting built on it repeat exactly on any cluster.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11)
    return bits.cast("double") / F.lit(float(1 << 53))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: list[Column]) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by its key."""
    return df.filter(uniform_from_key(seed, *key) < F.lit(fraction))


def sample_reviews(
    reviews_raw: DataFrame, fraction: float = 0.001, seed: int = 42, key: list[Column] | None = None
) -> DataFrame:
    """Seeded Bernoulli sample of raw reviews with the rating read as a number.

    ``key`` identifies a row; a file scan should pass its file name and row
    position so even exact copies of a review are drawn independently. By
    default the row's values are the key.
    """
    key = key if key is not None else [F.col(c) for c in reviews_raw.columns]
    return bernoulli_sample(reviews_raw, fraction, seed, key).select(
        "user", read_number("rating").alias("rating"), "ID"
    )


def holdout_split(ratings: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Label every rating 'train' or 'test', each pair independently by its key."""
    u = uniform_from_key(seed, F.col("user_id"), F.col("game_id"))
    return ratings.withColumn("split", F.when(u < F.lit(test_fraction), "test").otherwise("train"))
