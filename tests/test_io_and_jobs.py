"""Sinks and sources: preprocessing outputs, the lookup JSON, CSV round trips, chunk coverage."""

from __future__ import annotations

import json
import os
import random
import tempfile

from pyspark.sql import functions as F

from ludex.operators import documents as docs
from ludex.plans import catalog_jobs as cj
from ludex.session import job_dir
from ludex.sources.csv import read_reviews_csv, write_csv_strings
from ludex.sources.json import read_lookup_json, write_lookup_json
from ludex.sources.tables import read_table


def test_preprocess_rerun_replaces_outputs(spark, small):
    first = sorted(tuple(r) for r in cj.preprocess_job(spark, small).collect())
    second = sorted(tuple(r) for r in cj.preprocess_job(spark, small).collect())
    assert first == second
    checks = {r[0]: r for r in first}
    assert set(checks) == {"games_rows", "two_player_games", "ratings_rows", "rated_games"}
    out = job_dir(spark, "preprocess", cj._input_key(small))
    games = spark.read.parquet(f"{out}/games_features")
    ratings = spark.read.parquet(f"{out}/ratings_implicit")
    assert games.count() == checks["games_rows"][1] and ratings.count() == checks["ratings_rows"][1]
    assert games.columns == list(cj.cat.CATALOG_COLUMNS)
    lookup = json.loads(spark.read.text(f"{out}/game_lookup.json").first()[0])
    rows = cj.name_lookup_rows(games).orderBy("rank").collect()
    assert list(lookup.items()) == [(r.game_id_text, r.name) for r in rows]


def test_preprocess_without_valid_ratings_writes_empty_table(spark, tiny):
    games = read_table(spark, tiny, "games_raw")
    # Made-up reviews that all fail cleaning.
    reviews = spark.createDataFrame([(None, "7", "1"), ("u", "x", "1")], "user string, rating string, ID string")
    out = tempfile.mkdtemp(prefix="preprocess-")
    checks = {r.check: r for r in cj.preprocess(spark, games, reviews, out).collect()}
    assert checks["ratings_rows"].value == 0 and not checks["ratings_rows"].passed
    empty = spark.read.parquet(f"{out}/ratings_implicit")
    assert empty.count() == 0 and empty.columns == ["user_id", "game_id", "rating", "implicit_strength"]


def test_lookup_json_keeps_rank_order_and_unicode(spark):
    rows = spark.createDataFrame([("2", "Zoë", 2), ("10", "Château", 1), ("3", "Ōkami", 3)], "game_id_text string, name string, rank int")
    path = f"{tempfile.mkdtemp(prefix='lookup-')}/lookup.json"
    write_lookup_json(rows, path)
    text = spark.read.text(path).first()[0]
    assert list(json.loads(text).items()) == [("10", "Château"), ("2", "Zoë"), ("3", "Ōkami")]
    assert "Château" in text
    assert sorted(tuple(r) for r in read_lookup_json(spark, path).collect()) == [("10", "Château"), ("2", "Zoë"), ("3", "Ōkami")]


def test_csv_round_trip_keeps_odd_fields(spark):
    # Made-up review rows for the test: quotes, commas, line breaks and edge spaces.
    rows = [
        ("anna ", "7.5", 'Great, "really" great\nsecond line\r\nthird', "12", "Game"),
        ("NA", "NaN", None, " 7 ", "Other, Revised"),
        ("ßrian", "x", "emoji 🎲", "abc", None),
    ]
    df = spark.createDataFrame(rows, "user string, rating string, comment string, ID string, name string")
    path = f"{tempfile.mkdtemp(prefix='csv-')}/reviews"
    write_csv_strings(df.repartition(2), path)
    back = sorted(tuple(r) for r in read_reviews_csv(spark, path).collect())
    assert back == sorted((u, r, i) for u, r, _, i, _ in rows)


def test_chunks_cover_each_page_in_order(spark):
    rng = random.Random(11)
    pages = []
    for page, n in enumerate([1, 49, 50, 51, 450, 499, 500, 501, 949, 950, 951, 1400, 2000], start=1):
        words = [f"t{rng.randrange(10**6)}" for _ in range(n)]
        seps = [rng.choice([" ", "\t", "\n", "  ", " "]) for _ in range(n)]
        pages.append(("s", "s.pdf", page, "".join(w + s for w, s in zip(words, seps)), words))
    df = spark.createDataFrame([p[:4] for p in pages], "game_slug string, source_file string, page int, text string")
    chunks = {}
    for r in docs.chunk_pages(df).collect():
        chunks.setdefault(r.page, []).append(r)
    for _, _, page, _, words in pages:
        got = sorted(chunks[page], key=lambda r: r.chunk_index)
        rebuilt = []
        for i, c in enumerate(got):
            toks = c.text.split(" ")
            assert len(toks) == c.tokens <= 500
            rebuilt.extend(toks if i == 0 else toks[50:])
            assert c.chunk_id == f"s:{page}:{i}"
        assert rebuilt == words
        assert got[-1].tokens > 50 or len(got) == 1


def test_folder_listing_feeds_pages(spark):
    from datetime import datetime, timezone

    from ludex.sources.files import read_folder_listing

    folder = tempfile.mkdtemp(prefix="rulebooks-")
    with open(os.path.join(folder, "alpha.pdf"), "wb") as f:
        f.write("Setup the board\fPlay in turns\f \f".encode("utf-8"))
    with open(os.path.join(folder, "notes.txt"), "wb") as f:
        f.write(b"\xff not text")
    at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    listing = read_folder_listing(spark, folder, at)
    rows = {r.path.rsplit("/", 1)[-1]: r for r in listing.collect()}
    assert set(rows) == {"alpha.pdf", "notes.txt"}
    assert rows["alpha.pdf"].length == len("Setup the board\fPlay in turns\f \f".encode("utf-8"))
    registry = spark.createDataFrame([("alpha", None)], "slug string, filename string")
    owned = docs.registered_files(docs.registry_files(registry), listing)
    pages = [(r.page, r.text) for r in docs.extract_pages(owned).orderBy("page").collect()]
    assert pages == [(1, "Setup the board"), (2, "Play in turns")]
