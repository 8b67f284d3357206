"""JSON documents: the id-to-name lookup, the rulebook registry and saved user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE_SCHEMA = "user_name string, saved_at timestamp, liked_game_ids array<int>"


def write_lookup_json(rows: DataFrame, path: str) -> None:
    """Write ``(game_id_text, name, rank)`` rows as one UTF-8 JSON object in rank order.

    The lookup is bounded by its size parameter (5,000 by default), so the
    object is assembled in one small group; non-ASCII names are written as is.
    """
    entries = F.array_sort(F.collect_list(F.struct("rank", "game_id_text", "name")))
    as_map = F.map_from_entries(F.transform(entries, lambda e: F.struct(e["game_id_text"], e["name"])))
    obj = rows.agg(F.to_json(as_map).alias("value"))
    obj = obj.select(F.when(F.col("value").isNull(), F.lit("{}")).otherwise(F.col("value")).alias("value"))
    obj.coalesce(1).write.mode("overwrite").text(path)


def read_lookup_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup object back as ``(game_id_text, name)`` rows."""
    return spark.read.text(path).select(
        F.explode(F.from_json("value", "map<string,string>")).alias("game_id_text", "name")
    )


def read_registry_json(
    spark: SparkSession, path: str, multi_line: bool = True, catalog_id: str = "catalog_id"
) -> DataFrame:
    """Registry entries from a JSON array file (or JSON lines when ``multi_line`` is off).

    A missing ``filename`` means ``<slug>.pdf``. ``catalog_id`` is the name that
    the file gives the game's catalog id.
    """
    schema = f"slug string, filename string, display_name string, `{catalog_id}` int"
    raw = spark.read.schema(schema).option("multiLine", str(multi_line).lower()).json(path)
    return raw.withColumnRenamed(catalog_id, "catalog_id").withColumn("filename", F.coalesce("filename", F.concat("slug", F.lit(".pdf"))))


def write_registry_json(registry: DataFrame, path: str) -> None:
    """Write registry rows as JSON lines (one entry per line)."""
    registry.write.mode("overwrite").json(path)


def read_user_profiles_json(spark: SparkSession, path: str) -> DataFrame:
    """Saved liked-game lists, one JSON object per line."""
    return spark.read.schema(PROFILE_SCHEMA).json(path)
