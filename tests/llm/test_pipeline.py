"""The stages from documents to sequences, on rows whose ids are repeated or missing."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from ludex.llm import mixing, near_duplicates
from ludex.llm.storage import stored


def through(spark, docs, folder, first=0):
    """What each stage returns, from the given one on."""
    results = {}
    for name, stage in corpus_pipeline.STAGES[first:]:
        results[name] = docs = stored(stage(spark, docs, folder), "stage")
    return results


def texts(docs):
    return Counter((r.doc_id, r.text) for r in docs.select("doc_id", "text").collect())


def prose(rng, n):
    """Invented words."""
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_repeated_rows_count_once(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").where("doc_id < 40")
    results = through(spark, docs.unionByName(docs), tiny)
    kept, cut, mixed = (texts(results[name]) for name in ("near duplicates", "repeated strings", "source mix"))
    assert set(kept.values()) == set(cut.values()) == {1}
    assert {i for i, _ in cut} == {i for i, _ in kept}
    assert max(mixed.values()) <= mixing.MOST_COPIES
    assert results["packing"].where("piece = 0").count() == sum(mixed.values())


def test_different_texts_under_one_id_stay(spark, tiny):
    rng = random.Random(6)
    rows = [(1, prose(rng, 200), "s"), (1, prose(rng, 200), "s"), (2, "", "s"), (2, "", "s"), (3, None, "s")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, source string, n_chars long")
    results = through(spark, docs, tiny, 1)
    assert texts(results["near duplicates"]) == Counter(set((i, t) for i, t, _ in rows))
    assert texts(results["repeated strings"]) == Counter(set((i, t or "") for i, t, _ in rows))


def test_documents_without_id_stay(spark, tiny):
    rng = random.Random(7)
    shared = prose(rng, 100)
    rows = [prose(rng, 200), prose(rng, 150), f"{prose(rng, 90)} {shared}", f"{shared} {prose(rng, 90)}"]
    rows = [(None, t, "s", len(t)) for t in [*rows, rows[0]]] + [(1, prose(rng, 120), "s", 719)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    results = through(spark, docs, tiny, 1)
    assert texts(results["near duplicates"]) == Counter(set((i, t) for i, t, *_ in rows))
    cut = texts(results["repeated strings"])
    assert len(cut) == 5 and not any(shared in t for _, t in cut)
    copies = mixing.mix_sources(results["repeated strings"]).groupBy().sum("copies").first()[0]
    assert results["source mix"].count() == results["packing"].count() == copies

    found = near_duplicates.find_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is None) == sorted(
        (0, len(t.split()) - 4, None, True) for i, t, *_ in rows if i is None
    )
    assert len(found) == len(rows)


def test_passages_of_51_words_go(spark, tiny):
    rng = random.Random(8)
    passage = prose(rng, 51)
    rows = [(i, f"{prose(rng, 80)} {passage} {prose(rng, 80)}", 1265) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    for r in corpus_pipeline.without_repeated_strings(spark, docs, tiny).collect():
        assert passage not in r.text and 950 < r.n_chars == len(r.text) < 965


def test_extra_columns_stay_as_they_are(spark, tiny):
    """Made-up extra columns, named like those that the stages use themselves."""
    extra = {"row": 1, "id": 2, "size": 3, "copy": 4, "offset": 5, "document": 6, "component_id": 7}
    docs = spark.read.parquet(f"{tiny}/documents.parquet").where("doc_id < 60")
    for name, number in extra.items():
        docs = docs.withColumn(name, F.col("doc_id") * 10 + number)
    results = through(spark, docs, tiny)
    for name, _ in corpus_pipeline.STAGES[:-1]:
        rows = results[name].collect()
        assert results[name].columns == docs.columns and rows
        assert all(r[c] == r.doc_id * 10 + number for r in rows for c, number in extra.items())


def test_empty_tables_pass_through(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").limit(0)
    assert all(rows.count() == 0 for rows in through(spark, docs, tiny).values())
