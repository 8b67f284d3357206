"""Named Parquet tables in a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_version(spark: SparkSession, folder: str, names: list[str]) -> str:
    """A short text that changes when files of the named tables are added, removed or replaced."""
    paths = [f"{folder.rstrip('/')}/{name}.parquet" for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = F.xxhash64("path", "length", "modificationTime")
    row = files.agg(F.count("*").alias("n"), F.bit_xor(state).alias("state")).first()
    return f"{row['n']}-{(row['state'] or 0) & (2**64 - 1):016x}"


def write_table(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as Snappy Parquet; reruns are idempotent."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)
