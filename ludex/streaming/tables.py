"""Append-only batch tables: one folder per micro-batch, merged by key when read."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder; a replay replaces the same folder."""
    df.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")


def read_batches(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """All batch rows written so far (empty with ``schema`` before the first batch)."""
    try:
        return spark.read.parquet(table_path).drop("batch")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def run_to_end(query: StreamingQuery, timeout_seconds: int | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure if any."""
    if timeout_seconds is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_seconds)
    error = query.exception()
    if error is not None:
        raise error


def file_stream(spark: SparkSession, folder: str, file_glob: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` matching ``file_glob`` as a stream, optionally a few files per batch."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
