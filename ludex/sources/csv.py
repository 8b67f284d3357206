"""Headered CSV exports of the catalog and of reviews.

Reviews carry a free-text comment with commas, doubled quotes and line
breaks, so the reader parses quoted fields across lines (``multiLine``) with
``"`` as its own escape. Such files cannot be split inside, so a large export
should be converted to Parquet once and read from there afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG_CSV_COLUMNS = (
    "id", "name", "yearpublished", "minplayers", "maxplayers", "playingtime",
    "minplaytime", "maxplaytime", "minage", "averageweight", "average",
    "bayesaverage", "usersrated", "boardgamemechanic", "boardgamecategory",
    "boardgamedesigner", "boardgamepublisher", "description",
)
REVIEW_COLUMNS = ("user", "rating", "ID")

_DIALECT = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_csv_strings(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a headered CSV by header name, every column a string, no inference."""
    return spark.read.options(**_DIALECT).option("multiLine", str(multi_line).lower()).csv(path)


def read_catalog_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The raw catalog export with all its columns as strings."""
    return read_csv_strings(spark, path, multi_line)


def read_reviews_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The raw reviews export cut to ``user, rating, ID``; other columns are dropped after parsing."""
    return read_csv_strings(spark, path, multi_line).select(*REVIEW_COLUMNS)


def write_csv_strings(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV in the dialect :func:`read_csv_strings` reads.

    Fields holding a comma, quote or line break are quoted with inner quotes
    doubled; NULL is an empty unquoted field and edge spaces are kept.
    """
    (
        df.write.mode("overwrite")
        .options(**{k: v for k, v in _DIALECT.items() if k not in ("inferSchema", "mode")})
        .option("quoteAll", "false")
        .option("escapeQuotes", "true")
        .option("lineSep", "\n")
        .csv(path)
    )
