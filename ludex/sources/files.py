"""Listings of a rulebook folder, read with Spark's binary-file source.

Each listing is a set of rows ``(path, listed_at, modification_time, length,
content)``; keeping several listings of the same folder in one table lets the
index jobs compare them (new, changed, unchanged, removed files).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_COLUMNS = ("path", "listed_at", "modification_time", "length", "content")


def read_folder_listing(
    spark: SparkSession, folder: str, listed_at: datetime | None = None, file_glob: str = "*"
) -> DataFrame:
    """One row per file of ``folder`` matching ``file_glob``, stamped with the listing time."""
    stamp = listed_at or datetime.now(timezone.utc)
    files = spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(folder)
    return files.select(
        "path",
        F.lit(stamp).cast("timestamp").alias("listed_at"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def append_listing(listing: DataFrame, table_path: str) -> None:
    """Add one listing to a table of listings (rows are never rewritten)."""
    listing.write.mode("append").parquet(table_path)
