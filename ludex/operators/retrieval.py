"""Rulebook question answering over the chunk index.

Questions are rows of a request table. Retrieval is an equi-join of each
question with the chunks of its own rulebook (the slug filter comes first, so
exact cosine over a few hundred chunks per rulebook needs no approximate
index), then a per-question top-k bounded by a literal so Spark limits rows
per group before the final sort. A rulebook asked about very often is one hot
join key on the question side only; its chunk side is one rulebook, and
adaptive execution splits the skewed question partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.text import has_content
from ludex.functions.vectors import dense_dot
from ludex.operators.embedding import Embedder, embed_column, idf_weights, position_counts, with_weighted_unit

DEFAULT_TOP_K = 4
MAX_TOP_K = 8
QUESTION_LENGTH = (3, 500)
EXCERPT_CHARS = 200
MIN_SUPPORT = 0.05

#: Share of a question's longer words that a passage must hold to support an answer.
MIN_SHARED_WORDS = 0.5
LONGER_WORD = 4

# Instructions for a language model, and the form of its question.
SYSTEM_PROMPT = """You explain the rules of one board game to its players.
Use nothing but the numbered excerpts from its rulebook, and name the page behind each statement.
Keep to what was asked, in a few sentences.
Where the excerpts do not settle the question, reply with exactly this sentence: I could not find that in the rulebook."""
USER_TEMPLATE = """A player asks: {question}

Rulebook excerpts:
{context}"""
REFUSAL = "I could not find that in the rulebook."

SOURCE = "struct<page:int,chunk_id:string,excerpt:string>"


def validate_questions(requests: DataFrame, registry: DataFrame, index: DataFrame) -> DataFrame:
    """Defaults and checks per distinct request: slug known and indexed, question length, chunk count."""
    req = requests.dropDuplicates(["request_id"])
    slugs = registry.select(F.col("slug").alias("game_slug")).distinct().withColumn("registered", F.lit(True))
    indexed = index.select("game_slug").distinct().withColumn("indexed", F.lit(True))
    joined = req.join(slugs, "game_slug", "left").join(indexed, "game_slug", "left")
    slug, q = F.col("game_slug"), F.col("question")
    top_k = F.coalesce(F.col("top_k_chunks"), F.lit(DEFAULT_TOP_K))
    lo, hi = QUESTION_LENGTH
    checks = [
        ("game_slug", slug.isNull() | (F.length(slug) == 0)),
        ("not_indexed", F.col("registered").isNotNull() & F.col("indexed").isNull()),
        ("question", q.isNull() | (F.length(q) < lo) | (F.length(q) > hi)),
        ("top_k_chunks", ~top_k.between(1, MAX_TOP_K)),
        ("unknown_slug", F.col("registered").isNull()),
    ]
    errors = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks])))
    return joined.select(
        "request_id", "game_slug", top_k.cast("int").alias("top_k_chunks"), errors.alias("errors"), "question"
    ).withColumn("valid", F.size("errors") == 0)


def retrieve(
    questions: DataFrame, index: DataFrame, embedder: Embedder | None = None, idf: list[float] | None = None,
    most: int = MAX_TOP_K,
) -> DataFrame:
    """The ``top_k_chunks`` nearest chunks of each valid question's rulebook, ties by chunk id.

    Similarity is the cosine of question and chunk vectors after both are
    weighted by the inverse document frequency of the index, so words that
    occur in most chunks count little. An index keeps the counts behind these
    weights (``idf``); without them they are taken from the chunks given. No
    question gets more than ``most`` chunks. Questions are dealt to all tasks before
    they are embedded, and chunks are ranked without their texts; those of the nearest
    ones are looked up afterwards.
    """
    idf = F.lit(idf if idf is not None else idf_weights(position_counts(index))).cast("array<double>")
    dealt = questions.filter("valid").repartition(2 * questions.sparkSession.sparkContext.defaultParallelism)
    q = embed_column(dealt, "question", "q_embedding", embedder).withColumn("idf", idf)
    q = with_weighted_unit(q, "q_embedding", "idf", "q_unit").select("request_id", "game_slug", "question", "top_k_chunks", "q_unit")
    key = ["game_slug", "chunk_id", "page", "text_hash"]
    hashed = index.withColumn("text_hash", F.xxhash64("text"))
    chunks = with_weighted_unit(hashed.select(*key, "embedding").withColumn("idf", idf), "embedding", "idf", "c_unit").select(*key, "c_unit")
    scored = q.join(chunks, "game_slug").withColumn("score", dense_dot(F.col("q_unit"), F.col("c_unit"))).drop("q_unit", "c_unit")
    order = Window.partitionBy("request_id").orderBy(F.col("score").desc(), F.col("chunk_id").asc())
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("int"))
    nearest = ranked.filter((F.col("rank") <= most) & (F.col("rank") <= F.col("top_k_chunks")))
    texts = hashed.select(*key, "text").dropDuplicates(key)
    return nearest.join(texts, key).select(
        "request_id", "game_slug", "question", "rank", "chunk_id", "page", "score", "text"
    )


def test_questions(questions: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """Questions with content whose rulebook and page have chunks, ready for :func:`retrieve`, and the page they were written from."""
    pages = index.select("game_slug", "page").distinct()
    counted = questions.where(has_content(F.col("question"))).join(pages, ["game_slug", "page"], "left_semi")
    return counted.select(
        F.col("question_id").alias("request_id"), "game_slug", "question", F.lit(k).alias("top_k_chunks"),
        F.lit(True).alias("valid"), F.col("page").alias("written_from"),
    )


def hit_rate(
    questions: DataFrame, index: DataFrame, k: int, embedder: Embedder | None = None, idf: list[float] | None = None
) -> DataFrame:
    """One row: of the questions whose page is indexed, those with a chunk of that page among their first ``k``.

    ``skipped`` counts blank questions and those whose rulebook and page have no chunk.
    """
    asked = test_questions(questions, index, k)
    found = retrieve(asked.drop("written_from"), index, embedder, idf, k).select("request_id", F.col("page").alias("written_from"))
    hits = asked.join(found, ["request_id", "written_from"], "left_semi")
    counts = (
        questions.agg(F.count(F.lit(1)).alias("all_rows"))
        .join(asked.agg(F.count(F.lit(1)).alias("questions")), how="inner", on=F.lit(True))
        .join(hits.agg(F.count(F.lit(1)).alias("hits")), how="inner", on=F.lit(True))
    )
    return counts.select(
        F.lit(k).alias("k"), "questions", (F.col("all_rows") - F.col("questions")).alias("skipped"), "hits",
        F.try_divide(F.col("hits").cast("double"), F.col("questions").cast("double")).alias("hit_rate"),
    )


def build_prompts(retrieved: DataFrame) -> DataFrame:
    """The filled prompt per question: excerpts with their pages, then the question."""
    lines = F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "page", "text"))),
        lambda e: F.format_string("[page %d] %s", e["page"], e["text"]),
    )
    grouped = retrieved.groupBy("request_id", "game_slug", "question").agg(F.array_join(lines, "\n\n").alias("context"))
    template = USER_TEMPLATE.replace("{context}", "%s").replace("{question}", "%s")
    return grouped.select(
        "request_id", "game_slug",
        F.lit(SYSTEM_PROMPT).alias("system_prompt"),
        F.format_string(template, F.col("question"), F.col("context")).alias("prompt"),
    )


Answerer = Callable[[DataFrame], DataFrame]


def _longer_words(text: Column) -> Column:
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(words, lambda w: F.length(w) >= LONGER_WORD))


def best_passage(question: Column, text: Column) -> Column:
    """The sentence that shares most longer words with the question, the first on ties: ``shared, place, passage``."""
    asked = _longer_words(question)
    return F.array_max(
        F.transform(
            F.split(text, r"(?<=[.!?])\s+"),
            lambda s, i: F.struct(
                F.size(F.array_intersect(asked, _longer_words(s))).alias("shared"), (-i).alias("place"), s.alias("passage")
            ),
        )
    )


def extractive_answers(
    retrieved: DataFrame, min_support: float = MIN_SUPPORT, min_shared: float = MIN_SHARED_WORDS
) -> DataFrame:
    """Default answerer: the sentence that fits the question best with its page, or the refusal.

    A question is refused if its best chunk is too unlike it, or if no chunk
    holds enough of its longer words. ``sources`` lists every retrieved chunk in
    rank order with a 200-character excerpt.
    """
    asked = _longer_words(F.col("question"))
    held = F.size(F.array_intersect(asked, _longer_words(F.col("text")))) / F.greatest(F.size(asked), F.lit(1))
    found = retrieved.withColumn("held", held).withColumn("best", best_passage(F.col("question"), F.col("text")))
    grouped = found.groupBy("request_id", "game_slug").agg(
        F.array_sort(F.collect_list(F.struct("rank", "page", "chunk_id", "text"))).alias("hits"),
        F.max("score").alias("score"),
        F.max(F.struct("held", "best.shared", (-F.col("rank")).alias("order"), "page", "best.passage")).alias("top"),
    )
    supported = (F.col("score") >= min_support) & (F.col("top.held") >= min_shared)
    sources = F.transform(
        "hits",
        lambda h: F.struct(h["page"].alias("page"), h["chunk_id"].alias("chunk_id"), F.substring(h["text"], 1, EXCERPT_CHARS).alias("excerpt")),
    )
    answer = F.when(
        supported, F.format_string("According to page %d: %s", F.col("top.page"), F.col("top.passage"))
    ).otherwise(F.lit(REFUSAL))
    return grouped.select(
        "request_id", "game_slug", answer.alias("answer"),
        F.when(supported, sources).otherwise(F.array().cast(f"array<{SOURCE}>")).alias("sources"),
        (~supported).alias("refused"),
    )


#: Turns a column of filled prompts into a column of answers.
Generator = Callable[[Column], Column]

#: ``page 3``, ``pages 3, 4 and 7``, ``p. 3`` or ``[page 3]`` in an answer.
CITATION = r"(?i)\b(?:pages?|pp?\.)\s*(\d{1,9}(?:(?:\s*,\s*(?:and\s+)?|\s+and\s+|\s*&\s*)\d{1,9})*)"


def generated_answers(generate: Generator) -> Answerer:
    """An answerer that puts each question's prompt to a language model and checks the pages that it cites.

    ``generate`` gets the instructions and the question with its excerpts as one
    text. Built with ``pyspark.ml.functions.predict_batch_udf`` it loads its model
    once in each Python worker and answers in batches. An answer stands only if
    it cites a page and all its pages are among the excerpts; ``sources`` are the
    excerpts of those pages. Any other answer, NULL included, becomes the refusal.
    """

    def answer(retrieved: DataFrame) -> DataFrame:
        excerpt = F.struct("rank", "page", "chunk_id", F.substring("text", 1, EXCERPT_CHARS).alias("excerpt"))
        hits = retrieved.groupBy("request_id").agg(F.array_sort(F.collect_list(excerpt)).alias("hits"))
        text = F.concat_ws("\n\n", "system_prompt", "prompt")
        replies = build_prompts(retrieved).select("request_id", "game_slug", generate(text).alias("reply"))
        numbers = F.flatten(F.transform(
            F.regexp_extract_all("reply", F.lit(CITATION), 1), lambda pages: F.regexp_extract_all(pages, F.lit(r"\d+"), 0)
        ))
        cited = replies.withColumn("cited", F.array_distinct(numbers.cast("array<int>"))).join(hits, "request_id")
        known = F.size(F.array_except("cited", F.transform("hits", lambda h: h["page"]))) == 0
        supported = F.coalesce((F.size("cited") > 0) & known & ~F.contains("reply", F.lit(REFUSAL)), F.lit(False))
        sources = F.transform(
            F.filter("hits", lambda h: F.array_contains("cited", h["page"])),
            lambda h: F.struct(h["page"].alias("page"), h["chunk_id"].alias("chunk_id"), h["excerpt"].alias("excerpt")),
        )
        return cited.select(
            "request_id", "game_slug", F.when(supported, F.col("reply")).otherwise(F.lit(REFUSAL)).alias("answer"),
            F.when(supported, sources).otherwise(F.array().cast(f"array<{SOURCE}>")).alias("sources"),
            (~supported).alias("refused"),
        )

    return answer


def judged_answers(asked: DataFrame, retrieved: DataFrame, answerer: Answerer | None = None) -> DataFrame:
    """``game_slug, refused, right_page`` for each test question.

    Only sources among the retrieved chunks count; an answer without one is a
    refusal. ``right_page`` says that a source is from the page that the question was written from.
    """
    answered = answers(asked, retrieved, answerer)
    sources = answered.where(~F.col("refused") & (F.col("answer") != REFUSAL)).select(
        "request_id", F.explode("sources.chunk_id").alias("chunk_id")
    )
    pages = sources.join(retrieved.select("request_id", "chunk_id", "page"), ["request_id", "chunk_id"])
    sourced = pages.groupBy("request_id").agg(F.collect_set("page").alias("pages"))
    return asked.join(sourced, "request_id", "left").select(
        "game_slug", F.col("pages").isNull().alias("refused"),
        F.coalesce(F.array_contains("pages", F.col("written_from")), F.lit(False)).alias("right_page"),
    )


def answer_quality(judged: DataFrame) -> DataFrame:
    """Questions, refusals and answers from the right page for each rulebook, and over all of them as ``*``."""
    counts = [F.count(F.lit(1)).alias("questions"), F.count_if("refused").alias("refused"), F.count_if("right_page").alias("right_page")]
    both = judged.groupBy("game_slug").agg(*counts).unionByName(judged.agg(F.lit("*").alias("game_slug"), *counts))
    return both.withColumn("right_share", F.try_divide(F.col("right_page").cast("double"), F.col("questions").cast("double")))


def answers(validated: DataFrame, retrieved: DataFrame, answerer: Answerer | None = None) -> DataFrame:
    """An answer row for every valid question; a question with no retrieved chunk is refused."""
    answered = (answerer or extractive_answers)(retrieved)
    valid = validated.filter("valid").select("request_id", "game_slug")
    return valid.join(answered.drop("game_slug"), "request_id", "left").select(
        "request_id", "game_slug",
        F.coalesce("answer", F.lit(REFUSAL)).alias("answer"),
        F.coalesce("sources", F.array().cast(f"array<{SOURCE}>")).alias("sources"),
        F.coalesce("refused", F.lit(True)).alias("refused"),
    )


def ask_responses(validated: DataFrame, answered: DataFrame) -> DataFrame:
    """One response per request: errors for invalid ones, answer and sources for valid ones."""
    return validated.join(answered.drop("game_slug"), "request_id", "left").select(
        "request_id", "game_slug", "valid", "errors", "answer", "sources", "refused"
    )
