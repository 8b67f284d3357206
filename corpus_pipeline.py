"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps;
the last one returns packed sequences. :func:`run` writes every stage as Parquet
below the shared checkpoint folder and reads it again for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import mixing, near_duplicates, packing, quality, repeated_bytes
from ludex.llm.storage import stored
from ludex.sources.tables import read_table

#: Vocabulary of the packed sequences, in the folder that TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"

#: Bytes of a repeated passage, and of its minimisers: nearly all passages of 51 words are longer.
PASSAGE = 200
PASSAGE_MINIMISER = 64


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_table(spark, data_dir, "labels").where(~quality.held_out())
    model = quality.fit(read_table(spark, data_dir, "documents"), labels)
    name = "quality score"
    return quality.score_texts(docs, model, name).where(F.col(name) >= quality.GOOD).drop(name)


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row as a ``document`` beside a ``row`` number of its own, as an id can stand on several rows or be missing."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered-documents")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and so of each repeated row: the one with the smallest id."""
    rows = _numbered(docs)
    groups = near_duplicates.find_near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text")).select(
        F.col("doc_id").alias("row"), "component_id", (F.col("n_shingles") == 0).alias("blank")
    )
    # Blank texts are linked with nothing: they repeat each other only under the same id.
    same_id = F.when(F.col("blank"), F.col("doc_id"))
    group = F.when(same_id.isNull(), F.col("component_id"))
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row"))
    kept = rows.select("row", "document.doc_id").join(groups, "row").groupBy(same_id, group).agg(smallest["row"].alias("row"))
    return rows.join(kept.select("row"), "row", "left_semi").select("document.*")


def without_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long strings that occur elsewhere; a document left empty goes."""
    rows = _numbered(docs).select(
        F.col("row").alias("doc_id"), "document.text", F.col("document").dropFields("text").alias("document")
    )
    cut = repeated_bytes.remove_repeated_bytes(rows, PASSAGE, PASSAGE_MINIMISER, characters=True)
    cut = cut.where("n_removed = 0 OR length(kept) > 0")
    text = F.col("kept").cast("string")
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return cut.select(*(new.get(c, F.col("rest.document")[c]).alias(c) for c in docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    # Rows equal in these three are drawn together, so each such draw is joined once.
    copies = mixing.mix_sources(docs).where("copies > 0").select("doc_id", "source", "size", "copies").distinct().alias("drawn")
    sized = docs.select(F.struct("*").alias("document"), mixing.words("text").alias("size")).alias("docs")
    same = (
        F.col("docs.document.doc_id").eqNullSafe(F.col("drawn.doc_id"))
        & F.col("docs.document.source").eqNullSafe(F.col("drawn.source"))
        & (F.col("docs.size") == F.col("drawn.size"))
    )
    times = F.explode(F.sequence(F.lit(1), F.col("drawn.copies"))).alias("copy")
    return sized.join(copies, same).select("docs.document", times).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 4096: each piece of a document with its ids and its place."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return packing.pack(stored(packing.tokenize(docs, vocabulary), "token-pieces"))


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated strings", without_repeated_strings),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
