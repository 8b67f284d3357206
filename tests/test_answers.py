"""Answers of a supplied generator, and their evaluation on test questions."""

from __future__ import annotations

import tracemalloc

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ludex.operators import retrieval as ret
from ludex.operators.embedding import DEFAULT_DIM, hashing_embedder
from ludex.plans import rulebook_jobs


def test_only_answers_that_cite_their_excerpts_stand(spark):
    """The replies are made up; each request gets the one of its number."""
    replies = [
        "Draw two cards (page 3).", "See pages 3, 5 and 3.", "Draw two cards.", "It is on page 9.", "Pages 3 and 9 say so.",
        None, ret.REFUSAL + " See page 3.", "[page 5] Shuffle.", "",
    ]
    rows = [(i, "g", f"question {i}", r, f"g:{p}:0", p, 0.5, "text " * 60) for i in range(len(replies)) for r, p in ((1, 5), (2, 3))]
    retrieved = spark.createDataFrame(
        rows, "request_id long, game_slug string, question string, rank int, chunk_id string, page int, score double, text string"
    )

    @F.pandas_udf("string")
    def generate(prompts: pd.Series) -> pd.Series:
        return prompts.str.extract(r"question (\d+)")[0].map(lambda i: replies[int(i)])

    found = {r.request_id: r for r in ret.generated_answers(generate)(retrieved).collect()}
    assert {i for i, r in found.items() if not r.refused} == {0, 1, 7} and len(found) == len(replies)
    assert [s.page for s in found[0].sources] == [3] and [s.page for s in found[1].sources] == [5, 3]
    assert all(r.answer == (ret.REFUSAL if r.refused else replies[i]) and bool(r.sources) != r.refused for i, r in found.items())


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_answer_quality_agrees_with_the_hit_rate(spark, folder, request):
    data = request.getfixturevalue(folder)
    rows = {r.game_slug: r for r in rulebook_jobs.eval_answers(spark, data).collect()}
    total = rows.pop("*")
    rate = rulebook_jobs.retrieval_hit_rate(spark, data).first()
    assert total.questions == rate.questions and total.right_page <= rate.hits
    for column in ("questions", "refused", "right_page"):
        assert total[column] == sum(r[column] for r in rows.values())
    assert all(r.refused + r.right_page <= r.questions for r in rows.values())
    if folder == "tiny":
        assert total.right_page > 0 and total.right_share == total.right_page / total.questions


def test_sources_from_elsewhere_do_not_count(spark, tiny):
    def invented(retrieved):
        source = F.array(F.struct(F.lit(1).alias("page"), F.lit("other:1:0").alias("chunk_id"), F.lit("").alias("excerpt")))
        return retrieved.select("request_id", "game_slug").distinct().select(
            "*", F.lit("Yes.").alias("answer"), source.alias("sources"), F.lit(False).alias("refused")
        )

    rows = rulebook_jobs.eval_answers(spark, tiny, answerer=invented).collect()
    assert rows and all(r.refused == r.questions and r.right_page == 0 for r in rows)
    none = spark.createDataFrame([], "game_slug string, refused boolean, right_page boolean")
    assert [tuple(r) for r in ret.answer_quality(none).collect()] == [("*", 0, 0, 0, None)]


def test_embedding_holds_few_texts_at_once():
    texts = pa.array([f"{i} " + "rules of a made-up game " * 200 for i in range(1000)] + [None, ""])
    embed = hashing_embedder().func
    tracemalloc.start()
    try:
        found = embed(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == len(texts) and {len(v) for v in found} == {DEFAULT_DIM}
    assert found[1000].as_py() == found[1001].as_py() == [0.0] * DEFAULT_DIM
    assert peak < texts.nbytes / 2
