"""Operators on small hand-built rows, including odd ones (padding, NULLs, bad numbers, copies)."""

from __future__ import annotations

import hashlib

import pytest
import xxhash
from pyspark.sql import functions as F

from ludex.functions.numbers import clamp, read_int, read_number
from ludex.functions.tags import parse_tag_list, parse_tag_list_quote_aware
from ludex.functions.text import short_hash, token_count
from ludex.operators import catalog as cat
from ludex.operators import documents as docs
from ludex.operators import profiling as prof
from ludex.operators import ratings as rat
from ludex.operators import recommend as rec
from ludex.sources.csv import CATALOG_CSV_COLUMNS


def raw_games(spark, rows):
    """Catalog rows given as dicts; missing columns are NULL."""
    full = [tuple(r.get(c) for c in CATALOG_CSV_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in CATALOG_CSV_COLUMNS))


def test_number_reading(spark):
    df = spark.createDataFrame([("7",), (" 7 ",), ("2.0",), ("2.7",), ("abc",), ("2,5",), ("NaN",), (None,), ("",)], "x string")
    got = [tuple(r) for r in df.select(read_int("x"), read_number("x")).collect()]
    assert got == [(7, 7.0), (7, 7.0), (2, 2.0), (2, 2.7), (None, None), (None, None), (None, None), (None, None), (None, None)]


def test_clamp_players(spark):
    df = spark.createDataFrame([(None,), (0,), (4,), (99,)], "p int")
    assert [r[0] for r in df.select(clamp(F.col("p"), 1, 20)).collect()] == [1, 1, 4, 20]


def test_tag_lists(spark):
    rows = [("['A', 'B']",), (None,), ("",), ("  ",), ("[]",), ("['Deck, Bag']",), ('["Children\'s Game"]',)]
    df = spark.createDataFrame(rows, "s string")
    lenient = [r[0] for r in df.select(parse_tag_list(F.col("s"))).collect()]
    assert lenient == [["A", "B"], [], [], [], [], ["Deck", "Bag"], ['"Childrens Game"']]
    aware = [r[0] for r in df.select(parse_tag_list_quote_aware(F.col("s"))).collect()]
    assert aware == [["A", "B"], [], [], [], [], ["Deck, Bag"], ["Children's Game"]]


def test_catalog_rules(spark):
    rows = [
        {"id": "1", "name": " Alpha ", "yearpublished": None, "playingtime": "60", "minplaytime": None, "maxplaytime": "0",
         "boardgamemechanic": "['Cooperative Game', 'Dice']"},
        {"id": "abc", "name": "Bad id"},
        {"id": "2", "name": "   "},
        {"id": "3", "name": "Old", "yearpublished": "1899"},
        {"id": "4", "name": "Edge", "yearpublished": "1900"},
        {"id": "5", "name": "Edge2", "yearpublished": "2026.0"},
        {"id": "6", "name": "Future", "yearpublished": "2027"},
        {"id": "7", "name": "Zero", "yearpublished": "0"},
        {"id": " 8 ", "name": "Pad", "minplayers": "99", "maxplayers": "2.0"},
    ]
    out = {r.game_id: r for r in cat.build_catalog(raw_games(spark, rows)).collect()}
    assert sorted(out) == [1, 4, 5, 8]
    a = out[1]
    assert a.name == "Alpha" and a.min_play_time == 60 and a.max_play_time == 0
    assert a.is_cooperative and a.min_players == 1 and a.max_players == 1 and a.designers == []
    assert out[8].min_players == 20 and out[8].max_players == 2


def test_game_table_keeps_most_rated_listing(spark):
    rows = [
        {"id": "1", "name": "Old scrape", "usersrated": "10", "average": "7.0"},
        {"id": "1", "name": "New scrape", "usersrated": "12", "average": "6.0"},
        {"id": "1", "name": "New scrape", "usersrated": "12", "average": "6.0"},
        {"id": "2", "name": "Tie", "usersrated": "5", "average": "6.0"},
        {"id": "2", "name": "Tie better", "usersrated": "5", "average": "6.5"},
    ]
    out = {r.game_id: r.name for r in cat.game_table(cat.build_catalog(raw_games(spark, rows))).collect()}
    assert out == {1: "New scrape", 2: "Tie better"}


def test_ratings_cleaning(spark):
    games = cat.build_catalog(raw_games(spark, [{"id": "10", "name": "G"}, {"id": "10", "name": "G copy"}]))
    # Invented reviews for the test, covering dirty values and re-ratings.
    reviews = spark.createDataFrame(
        [(None, "7", "10"), ("u", "NaN", "10"), ("u", "x", "10"), ("u", "11", "10"), ("v", "6", "10"),
         ("v", "9", "10"), ("v", "9", "10"), ("NA", "5", "12.5"), ("NA", "5", " 10 "), ("w", "8", "99")],
        "user string, rating string, ID string",
    )
    out = {(r.user_id, r.game_id): r for r in rat.build_ratings(reviews, games).collect()}
    assert set(out) == {(uid("u"), 10), (uid("v"), 10), (uid("NA"), 10)}
    assert out[(uid("u"), 10)].rating == 11.0
    assert out[(uid("v"), 10)].rating == 9.0 and out[(uid("v"), 10)].implicit_strength == pytest.approx(0.9)


def uid(name: str) -> int:
    """Signed XXH64 with seed 42 of the name's UTF-8 bytes."""
    h = xxhash.xxh64_intdigest(name.encode("utf-8"), seed=42)
    return h - (1 << 64) if h >= 1 << 63 else h


def test_hist_players_edges(spark):
    df = spark.createDataFrame([(1,), (10,), (11,), (12,)], "min_players int")
    rows = {r["bin"]: r["count"] for r in prof.integer_histogram(df, ("min_players",), 1, 11).collect()}
    assert rows[1] == 1 and rows[10] == 2 and sum(rows.values()) == 3 and len(rows) == 10


def test_equal_width_histogram_constant_and_empty(spark):
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert [tuple(r) for r in prof.equal_width_histogram(const, "x", 30).collect()] == [(1, 5.0, 5.0, 2)]
    empty = spark.createDataFrame([], "x double")
    assert prof.equal_width_histogram(empty, "x", 30).count() == 0


def test_sparsity_example(spark):
    reviews = spark.createDataFrame([("a", "7", "1"), ("a", "7", "2"), ("b", "7", "3")], "user string, rating string, ID string")
    games = cat.build_catalog(raw_games(spark, [{"id": i, "name": "g"} for i in ("1", "2", "3")]))
    rows = {r.scope: r.sparsity for r in prof.matrix_sparsity(reviews, games).collect()}
    assert rows["all"] == pytest.approx(0.5) and rows["in_catalog"] == pytest.approx(0.5)


def test_blend_rules(spark):
    df = spark.createDataFrame(
        [(1, 3, 0.5, 1.0, 0.0), (2, 2, 0.0, 0.5, 1.0)], "request_id long, n_liked int, als_norm double, content_score double, popularity double"
    )
    out = {r.request_id: r for r in rec.blend(df).collect()}
    assert out[1].score == pytest.approx(0.7) and out[1].als_score == 0.5
    assert out[2].score == pytest.approx(0.65) and out[2].als_score is None


def test_unknown_liked_id_rejected(spark):
    games = cat.build_catalog(raw_games(spark, [{"id": "1", "name": "g"}]))
    reqs = spark.createDataFrame(
        [(1, [1, 999999999], None, None, None, None), (1, [1, 999999999], None, None, None, None), (2, [1, None], 0, 10, " any", 0)],
        "request_id long, liked_game_ids array<int>, players int, max_duration_minutes int, mode string, top_k int",
    )
    out = {r.request_id: r for r in rec.validate_requests(reqs, games).collect()}
    assert len(out) == 2
    assert out[1].errors == ["unknown_game_ids"] and out[1].invalid_game_ids == [999999999] and out[1].n_liked == 2
    assert out[2].errors == ["liked_game_ids", "max_duration_minutes", "mode", "players", "top_k"]


def test_window_counts(spark):
    pages = spark.createDataFrame(
        [("s", "f", n, " ".join(f"w{i}" for i in range(n))) for n in (1, 500, 501, 950, 951)],
        "game_slug string, source_file string, page int, text string",
    )
    counts = {r.page: r.n for r in docs.chunk_pages(pages).groupBy("page").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {1: 1, 500: 1, 501: 2, 950: 2, 951: 3}
    chunks = docs.chunk_pages(pages).filter("page = 951").orderBy("chunk_index").collect()
    assert [c.tokens for c in chunks] == [500, 500, 51]
    assert chunks[1].text.split()[0] == "w450" and chunks[2].text.split()[0] == "w900"


def test_hash_and_tokens(spark):
    df = spark.createDataFrame([("abc",), ("a b\tc\n d",)], "t string")
    got = [tuple(r) for r in df.select(short_hash(F.col("t")), token_count(F.col("t"))).collect()]
    assert got[0] == ("ba7816bf8f01cfea", 1)
    assert got[1][1] == 4
    assert got[1][0] == hashlib.sha256("a b\tc\n d".encode()).hexdigest()[:16]


def test_pages_skip_blank_and_undecodable(spark):
    files = spark.createDataFrame(
        [("file:/r/a.pdf", bytearray("one\f  \n\ftwo three".encode())), ("file:/r/b.pdf", bytearray(b"\xff\xfe"))],
        "path string, content binary",
    ).withColumn("game_slug", F.lit("a")).withColumn("source_file", docs.file_name())
    pages = [(r.page, r.text) for r in docs.extract_pages(files).orderBy("page").collect()]
    assert pages == [(1, "one"), (3, "two three")]
    assert [r.path for r in docs.undecodable_files(files).collect()] == ["file:/r/b.pdf"]


def test_manifest_diff_by_hash(spark):
    schema = "path string, game_slug string, sha256 string"
    old = spark.createDataFrame([("p1", "a", "h1"), ("p2", "b", "h2"), ("p3", "c", "h3")], schema)
    new = spark.createDataFrame([("p1", "a", "h1"), ("p2", "b", "h9"), ("p4", "d", "h4")], schema)
    status = {r.path: r.status for r in docs.manifest_diff(old, new).collect()}
    assert status == {"p1": "unchanged", "p2": "changed", "p3": "removed", "p4": "new"}


def test_latest_profile_ties(spark):
    from datetime import datetime

    t1, t2 = datetime(2025, 1, 1), datetime(2025, 2, 1)
    rows = [("u", t1, [9]), ("u", t2, [1, 2]), ("u", t2, [1, 2, 0]), ("u", t2, [1, None]), ("u", t2, [1, 2]), ("v", t1, None)]
    df = spark.createDataFrame(rows, "user_name string, saved_at timestamp, liked_game_ids array<int>")
    out = {r.user_name: r for r in rec.latest_profiles(df).collect()}
    assert out["u"].liked_game_ids == [1, 2, 0] and out["u"].saves == 4
    assert out["v"].liked_game_ids is None and out["v"].saves == 1


def test_search_names_unicode(spark):
    games = spark.createDataFrame([(1, "Château Keep"), (2, "Chateau Keep"), (3, "Other")], "game_id int, name string")
    assert [r.game_id for r in cat.search_names(games, " CHÂTEAU ").collect()] == [1]
    assert cat.search_names(games, "   ").count() == 0


def test_empty_inputs(spark):
    empty_games = raw_games(spark, [])
    catalog = cat.build_catalog(empty_games)
    assert catalog.count() == 0 and cat.game_table(catalog).count() == 0
    reviews = spark.createDataFrame([], "user string, rating string, ID string")
    assert rat.build_ratings(reviews, catalog).count() == 0
    assert prof.numeric_summary(catalog).filter("n = 0").count() == 5


def test_exact_quantiles_across_buckets(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    xs = np.round(rng.normal(size=3000), 3).tolist() + [5.0] * 700
    df = spark.createDataFrame([("x", float(v)) for v in xs], "column_name string, value double")
    got = prof.exact_quantiles(df, buckets=16).first()
    want = np.quantile(np.asarray(xs), [0.25, 0.5, 0.75])
    assert [got.q25, got.q50, got.q75] == pytest.approx(list(want), abs=1e-12)


def test_split_delimited_tags(spark):
    df = spark.createDataFrame([(1, "Dice | Cards|Dice |"), (2, None), (3, "Solo")], "game_id int, tags string")
    got = sorted(tuple(r) for r in cat.split_delimited_tags(df, "tags").collect())
    assert got == [(1, " Cards"), (1, "Dice "), (3, "Solo")]


def test_histogram_values_lie_between_the_stated_edges(spark):
    values = [0.0, 11.0] + [i / 100 for i in range(0, 1100, 5)]
    bins = prof.equal_width_histogram(spark.createDataFrame([(v,) for v in values], "x double"), "x", 20).collect()
    for b in bins:
        assert b["count"] == sum(b.lower <= v < b.upper or (b.bin == 20 and v == b.upper) for v in values), b


def test_near_matches_inside_names(spark):
    rows = [(1, "The Ember Harbor", 7.0), (2, "Château Keep", None), (3, "Ember Harbors", 8.0), (4, "Ha", 9.0)]
    games = spark.createDataFrame(rows, "game_id int, name string, bayes_average double")
    found = lambda q: [(r.rank, r.game_id, r.distance) for r in cat.search_names_fuzzy(games, q).orderBy("rank").collect()]
    assert found("embr harbor") == [(1, 3, 1), (2, 1, 1)]
    assert found(" Chateau ") == [(1, 2, 1)]
    assert found("ha") == [(1, 4, 0), (2, 3, 0), (3, 1, 0)] and found("  ") == []


def test_fuzzy_name_search(spark):
    games = spark.createDataFrame([(1, "Azul"), (2, "Azure Keep"), (3, "Catan")], "game_id int, name string")
    assert sorted(r.game_id for r in cat.search_names(games, "catn").collect()) == []
    assert sorted(r.game_id for r in cat.search_names(games, "catn", max_distance=1).collect()) == [3]


def test_binary_strength_and_preview(spark):
    games = cat.build_catalog(raw_games(spark, [{"id": "1", "name": "G"}]))
    reviews = spark.createDataFrame([("a", "8", "1"), ("b", "6", "1")], "user string, rating string, ID string")
    strengths = sorted(r.implicit_strength for r in rat.build_ratings(reviews, games, liked_from=7).collect())
    assert strengths == [0.0, 1.0]
    rows = [r.row for r in cat.preview_rows(games, ["game_id"], 5).collect()]
    assert len(rows) == 1 and '"game_id":1' in rows[0]


def test_question_checks(spark):
    from ludex.operators import retrieval as ret

    registry = spark.createDataFrame([("alpha",), ("beta",)], "slug string")
    index = spark.createDataFrame([("alpha", "alpha:1:0")], "game_slug string, chunk_id string")
    # Made-up questions covering each check.
    asks = spark.createDataFrame(
        [(1, "alpha", "How do I win?", None), (1, "alpha", "How do I win?", None), (2, None, "Why?", 3),
         (3, "", "hi", 0), (4, "Alpha", "x" * 501, 12), (5, "beta", "  ok  ", 8), (6, " alpha", "Fine question", 1)],
        "request_id long, game_slug string, question string, top_k_chunks int",
    )
    out = {r.request_id: r for r in ret.validate_questions(asks, registry, index).collect()}
    assert len(out) == 6
    assert out[1].errors == [] and out[1].top_k_chunks == 4 and out[1].valid
    assert out[2].errors == ["game_slug", "unknown_slug"]
    assert out[3].errors == ["game_slug", "question", "top_k_chunks", "unknown_slug"]
    assert out[4].errors == ["question", "top_k_chunks", "unknown_slug"]
    assert out[5].errors == ["not_indexed"]
    assert out[6].errors == ["unknown_slug"]
