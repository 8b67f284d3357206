"""Keep the ratings table current while raw reviews stream in.

Each micro-batch is cleaned exactly as the batch job does (readable rows,
catalog semi-join, highest rating per pair) and appended as its own folder.
Reading the table takes the highest rating per ``(user_id, game_id)`` over
all batches, so a later, lower re-rating never lowers a pair and the result
equals the batch job over everything received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludex.operators.ratings import RATINGS_COLUMNS, build_ratings
from ludex.streaming.tables import read_batches, write_batch

RATINGS_SCHEMA = "user_id bigint, game_id int, rating double, implicit_strength double"


def start(
    reviews: DataFrame, catalog: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream from a streaming DataFrame of raw reviews into ``table_path``."""
    ids = catalog.select("game_id")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(build_ratings(batch, ids), table_path, batch_id)

    writer = reviews.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current ratings: the highest rating seen per pair."""
    rows = read_batches(spark, table_path, RATINGS_SCHEMA)
    return (
        rows.groupBy("user_id", "game_id")
        .agg(F.max("rating").alias("rating"))
        .withColumn("implicit_strength", F.col("rating") / F.lit(10.0))
        .select(*RATINGS_COLUMNS)
    )


def compact(spark: SparkSession, table_path: str, output_path: str) -> None:
    """Write the merged table once, for readers that want a plain snapshot."""
    read_table(spark, table_path).write.mode("overwrite").parquet(output_path)
