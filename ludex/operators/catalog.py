"""Cleaning and slicing of the game catalog.

``build_catalog`` is one projection and one filter over the raw export: no
shuffle, and every later job reads only the columns it needs. The catalog may
list an id twice; :func:`game_table` keeps one row per id for jobs that need a
key, with a single partial-then-final aggregation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.numbers import clamp, read_int, read_number
from ludex.functions.tags import parse_tag_list, parse_tag_list_quote_aware

COOPERATIVE_MECHANIC = "Cooperative Game"

CATALOG_COLUMNS = (
    "game_id", "name", "min_players", "max_players", "playing_time",
    "min_play_time", "max_play_time", "avg_weight", "avg_rating",
    "bayes_average", "num_ratings", "year_published", "mechanics",
    "categories", "is_cooperative", "designers", "publishers",
)

TAG_KINDS = (
    ("mechanic", "mechanics"),
    ("category", "categories"),
    ("designer", "designers"),
    ("publisher", "publishers"),
)


def build_catalog(
    games_raw: DataFrame,
    min_year: int = 1900,
    max_year: int = 2026,
    min_players: int = 1,
    max_players: int = 20,
    quote_aware: bool = False,
) -> DataFrame:
    """Raw catalog export to the typed 17-column games table.

    Drops rows with no readable id, a blank name, or a known year outside
    ``[min_year, max_year]``. Player counts are clamped (a missing count
    becomes ``min_players``); play-time bounds fall back to ``playingtime``.
    Repeated ids stay separate rows.
    """
    parse = parse_tag_list_quote_aware if quote_aware else parse_tag_list
    playing_time = read_int("playingtime")
    mechanics = parse(F.col("boardgamemechanic"))
    year = F.col("year_published")
    return (
        games_raw.select(
            read_int("id").alias("game_id"),
            F.trim("name").alias("name"),
            clamp(read_int("minplayers"), min_players, max_players).alias("min_players"),
            clamp(read_int("maxplayers"), min_players, max_players).alias("max_players"),
            playing_time.alias("playing_time"),
            F.coalesce(read_int("minplaytime"), playing_time).alias("min_play_time"),
            F.coalesce(read_int("maxplaytime"), playing_time).alias("max_play_time"),
            read_number("averageweight").alias("avg_weight"),
            read_number("average").alias("avg_rating"),
            read_number("bayesaverage").alias("bayes_average"),
            read_int("usersrated").alias("num_ratings"),
            read_int("yearpublished").alias("year_published"),
            mechanics.alias("mechanics"),
            parse(F.col("boardgamecategory")).alias("categories"),
            F.array_contains(mechanics, COOPERATIVE_MECHANIC).alias("is_cooperative"),
            parse(F.col("boardgamedesigner")).alias("designers"),
            parse(F.col("boardgamepublisher")).alias("publishers"),
        )
        .filter(F.col("game_id").isNotNull() & (F.length("name") > 0))
        .filter(year.isNull() | year.between(min_year, max_year))
    )


def game_table(catalog: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``game_id``: the listing with the most ratings, then the best average.

    The name and then the other columns only break exact ties so the choice is
    deterministic. With ``columns`` only those are returned, and nothing else is
    read or parsed but what the choice needs. The aggregation combines map-side,
    so a repeated id costs one small shuffle.
    """
    wanted = [c for c in columns or catalog.columns if c != "game_id"]
    choice = ["num_ratings", "avg_rating", "name"]
    best = F.max(F.struct(*choice, *[c for c in wanted if c not in choice]))
    return catalog.groupBy("game_id").agg(best.alias("g")).select("game_id", *[F.col(f"g.{c}").alias(c) for c in wanted])


def supports_players(players: Column | int) -> Column:
    """True when the game can be played by ``players`` (after clamping)."""
    p = players if isinstance(players, Column) else F.lit(players)
    return (F.col("min_players") <= p) & (p <= F.col("max_players"))


def mode_admits(mode: Column | str) -> Column:
    """Session mode test: 'cooperative', 'competitive' (not cooperative) or 'any'."""
    m = mode if isinstance(mode, Column) else F.lit(mode)
    return (
        (m == "any")
        | ((m == "cooperative") & F.col("is_cooperative"))
        | ((m == "competitive") & ~F.col("is_cooperative"))
    )


def session_filter(games: DataFrame, players: int = 2, max_duration: int = 90, mode: str = "any") -> DataFrame:
    """Games fitting one session; a NULL playing time never fits."""
    return games.filter(
        supports_players(players) & (F.col("playing_time") <= max_duration) & mode_admits(mode)
    )


def ranked_top(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with 1-based ranks.

    ``limit`` after ``orderBy`` plans as a per-partition top-k followed by a
    merge of ``k`` rows per partition, so only ``k`` rows reach the last stage.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def by_bayes_average() -> list[Column]:
    """Best Bayesian average first, NULLs last, then ascending id."""
    return [F.col("bayes_average").desc_nulls_last(), F.col("game_id").asc()]


def top_games(games: DataFrame, k: int, order: list[Column] | None = None) -> DataFrame:
    return ranked_top(games, order or by_bayes_average(), k)


def explode_tags(catalog: DataFrame, kinds: tuple[tuple[str, str], ...] = TAG_KINDS) -> DataFrame:
    """One row per distinct ``(game_id, kind, tag)``.

    All kinds are unpivoted in one pass over the catalog (one ``explode`` of an
    array of per-kind arrays) before the single distinct.
    """
    per_kind = F.array(
        *[
            F.struct(F.lit(kind).alias("kind"), F.array_distinct(F.col(column)).alias("tags"))
            for kind, column in kinds
        ]
    )
    return (
        catalog.select("game_id", F.explode(per_kind).alias("k"))
        .select("game_id", F.col("k.kind").alias("kind"), F.explode("k.tags").alias("tag"))
        .distinct()
    )


def attach_tag_tables(games: DataFrame, mechanics: DataFrame, categories: DataFrame) -> DataFrame:
    """Rebuild sorted, distinct tag arrays from separate ``(game_id, tag)`` tables.

    Tags are grouped per game first, so each join sees one row per game and a
    game with no tag gets an empty array.
    """

    def grouped(tags: DataFrame, name: str) -> DataFrame:
        return tags.groupBy("game_id").agg(F.array_sort(F.collect_set("tag")).alias(name))

    empty = F.array().cast("array<string>")
    return (
        games.select("game_id")
        .join(grouped(mechanics, "mechanics"), "game_id", "left")
        .join(grouped(categories, "categories"), "game_id", "left")
        .select(
            "game_id",
            F.coalesce("mechanics", empty).alias("mechanics"),
            F.coalesce("categories", empty).alias("categories"),
        )
        .withColumn("is_cooperative", F.array_contains("mechanics", COOPERATIVE_MECHANIC))
    )


def parse_tags_quote_aware(games_raw: DataFrame, **catalog_args) -> DataFrame:
    """The four tag lists of each catalog row, parsed with quotes respected."""
    return build_catalog(games_raw, quote_aware=True, **catalog_args).select(
        "game_id", "mechanics", "categories", "designers", "publishers", "is_cooperative"
    )


def split_delimited_tags(df: DataFrame, column: str, key: str = "game_id", delimiter: str = "|") -> DataFrame:
    """One row per distinct ``(key, tag)`` of a delimited text column; tags are kept exactly, empty pieces skipped."""
    pieces = F.split(F.col(column), re.escape(delimiter))
    return df.select(key, F.explode(pieces).alias("tag")).filter(F.length("tag") > 0).distinct()


def preview_rows(df: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``keys``, each as one JSON text (for printing any export)."""
    order = [F.col(k).asc() for k in keys]
    return df.orderBy(*order).limit(n).select(F.to_json(F.struct(*df.columns)).alias("row"))


def search_names(games: DataFrame, query: str, max_distance: int = 0) -> DataFrame:
    """Games whose name contains ``query`` ignoring case (full Unicode case mapping).

    With ``max_distance`` a name within that many single-character edits of
    the whole query also matches, for typos.
    """
    needle = query.strip().lower()
    if not needle:
        return games.select("game_id", "name").limit(0)
    match = F.lower("name").contains(F.lit(needle))
    if max_distance > 0:
        match = match | (F.levenshtein(F.lower("name"), F.lit(needle), max_distance) >= 0)
    return games.filter(match).select("game_id", "name")


def search_names_fuzzy(games: DataFrame, query: str, tolerance: float = 0.25) -> DataFrame:
    """Games with a part of their name within a few single-character edits of ``query``, best first.

    At most ``tolerance`` (below 1) times the trimmed query's length in edits,
    rounded down. Only parts whose length differs from the query's by no more
    than that can be near enough, so only those are compared.
    """
    needle = query.strip().lower()
    edits = int(len(needle) * tolerance)
    name = F.lower("name")
    lengths = F.array(*[F.lit(n) for n in range(max(len(needle) - edits, 1), len(needle) + edits + 1)])
    distances = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))),
        lambda start: F.array_min(F.transform(lengths, lambda n: F.levenshtein(F.substring(name, start, n), F.lit(needle)))),
    )
    found = games.withColumn("distance", F.array_min(distances)).filter(F.lit(bool(needle)) & (F.col("distance") <= edits))
    order = Window.orderBy("distance", F.col("bayes_average").desc_nulls_last(), "game_id")
    return found.select(
        F.lit(query).alias("q"), F.row_number().over(order).cast("int").alias("rank"), "game_id", "name", "distance"
    )
