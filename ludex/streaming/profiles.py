"""Keep the current profile of every user while saved liked-game lists stream in.

Each micro-batch appends its distinct rows. Reading merges per user: the save
with the greatest ``saved_at`` (ties to the greatest list) wins and ``saves``
counts distinct rows over all batches, so an older save arriving late never
replaces a newer one and a copy arriving in another batch counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ludex.operators.recommend import latest_profiles
from ludex.streaming.tables import read_batches, write_batch

PROFILE_SCHEMA = "user_name string, saved_at timestamp, liked_game_ids array<int>"


def start(saves: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("user_name", "saved_at", "liked_game_ids").distinct(), table_path, batch_id)

    writer = saves.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current profile table: one row per user."""
    return latest_profiles(read_batches(spark, table_path, PROFILE_SCHEMA))
