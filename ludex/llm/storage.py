"""Intermediate tables, written once to the cluster's shared folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludex.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh shared folder and return the written table.

    This cuts the lineage, so that a lost executor costs a reread and not a
    recomputation, and gives the optimiser the table's true size.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
