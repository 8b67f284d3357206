"""Nearest names for a whole table of titles.

Comparing every title with every name would grow with the product of both
tables. Here titles and names meet only where they share a rare piece of text:
one edit changes at most ``q`` of a text's pieces of ``q`` characters, so a name
within ``d`` edits keeps at least one of any ``q * d + 1`` pieces of the title.
The title's rarest pieces among the names are used, so that a common piece such
as ``the`` brings no candidates unless a title has nothing else. The edit
distance then decides about the few pairs that remain, and none is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.numbers import read_int

#: Characters in a piece of text, and edits for each character of a title.
PIECE = 3
TOLERANCE = 0.25


def comparable(name: Column) -> Column:
    """A name as it is compared: without outer white space and in lower case; accents stay."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def _pieces(text: Column, q: int) -> Column:
    """All ``position, piece`` of ``q`` characters, with the text's ends marked by ``q - 1`` more."""
    edge = "\u0001" * (q - 1)
    marked = F.concat(F.lit(edge), text, F.lit(edge))
    return F.transform(
        F.sequence(F.lit(1), F.length(text) + q - 1),
        lambda at: F.struct(at.alias("position"), F.substring(marked, at, q).alias("piece")),
    )


def nearest_names(titles: DataFrame, names: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``title, name_key, distance``: for each title the names at its least edit distance, all ties included.

    ``titles`` has distinct non-empty ``title`` and ``names`` distinct non-empty
    ``name_key``, both in comparable form. At most ``tolerance`` (0 or more, below 1)
    times the title's length in edits is allowed, rounded down; titles without
    such a name give no row.
    """
    if not 0 <= tolerance < 1:
        raise ValueError("tolerance must be at least 0 and below 1")
    # Shorter pieces for a higher tolerance: enough of them must outlast the allowed edits.
    q = max(1, min(PIECE, int(1 / tolerance))) if tolerance else PIECE
    asked = titles.select("title", F.floor(F.length("title") * F.lit(tolerance)).cast("int").alias("allowed"))
    indexed = names.select("name_key", F.explode(_pieces(F.col("name_key"), q)).alias("p")).select("name_key", "p.*")
    frequency = indexed.groupBy("piece").agg(F.count(F.lit(1)).alias("names"))

    rarest = Window.partitionBy("title").orderBy(F.coalesce("names", F.lit(0)), "position")
    chosen = (
        asked.select("title", "allowed", F.explode(_pieces(F.col("title"), q)).alias("p"))
        .select("title", "allowed", "p.*")
        .join(frequency, "piece", "left")
        .withColumn("rarity", F.row_number().over(rarest))
        .where((F.col("rarity") <= q * F.col("allowed") + 1) & F.col("names").isNotNull())
        .select("title", "allowed", "piece", F.col("position").alias("title_position"))
    )
    # An edit moves a piece and changes the length by one place at most.
    near = (F.abs(F.col("position") - F.col("title_position")) <= F.col("allowed")) & (
        F.abs(F.length("name_key") - F.length("title")) <= F.col("allowed")
    )
    pairs = chosen.join(indexed, "piece").where(near).select("title", "allowed", "name_key").distinct()
    measured = pairs.withColumn("distance", F.levenshtein("title", "name_key")).where("distance <= allowed")
    least = Window.partitionBy("title").orderBy("distance")
    return measured.withColumn("place", F.rank().over(least)).where("place = 1").select("title", "name_key", "distance")


def repair_ids(titles: DataFrame, games: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """The catalog games nearest by name to each title, one row with NULLs where none is near enough.

    ``titles`` has a distinct ``title`` in comparable form and any other columns, which are kept.
    """
    keyed = games.select("game_id", "name", comparable(F.col("name")).alias("name_key")).where("name_key != ''")
    found = nearest_names(titles, keyed.select("name_key").distinct(), tolerance).join(keyed, "name_key")
    return titles.join(found.select("title", "game_id", "name", "distance"), "title", "left")


def titles_without_game(reviews_raw: DataFrame, registry: DataFrame, game_ids: DataFrame) -> DataFrame:
    """``title, reviews, rulebooks``: titles that rows without a catalog game use, and how many rows of each kind."""
    used = reviews_raw.select(read_int("ID").alias("game_id"), "name", F.lit(1).alias("review")).unionByName(
        registry.select(F.col("catalog_id").alias("game_id"), F.col("display_name").alias("name"), F.lit(0).alias("review"))
    )
    lost = used.join(game_ids.select("game_id"), "game_id", "left_anti").select(comparable(F.col("name")).alias("title"), "review")
    return lost.where("title != ''").groupBy("title").agg(
        F.sum("review").alias("reviews"), F.sum(1 - F.col("review")).alias("rulebooks")
    )
