"""Nearest names compared with every name."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from ludex.functions.numbers import read_int
from ludex.operators.names import nearest_names
from ludex.plans import catalog_jobs
from ludex.sources.tables import read_table


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(titles, names, tolerance):
    found = set()
    for title in titles:
        distances = {name: edits(title, name) for name in names}
        least = min(distances.values(), default=len(title))
        if least <= int(len(title) * tolerance):
            found |= {(title, name, d) for name, d in distances.items() if d == least}
    return found


@pytest.mark.parametrize("tolerance", [0.0, 0.25, 0.4, 0.9])
def test_no_near_name_is_missed(spark, tolerance):
    """Made-up words of few letters, so that pieces repeat and many distances tie."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abé ") for _ in range(rng.randint(1, 14))).strip() or "a"
    names, titles = {word() for _ in range(150)}, {word() for _ in range(120)}
    names |= {"the long game of the harbour", "the long game of the harbor"}
    titles |= {"teh long game of harbor", "the long game of the harbor", "zzzzzzzz"}
    found = nearest_names(
        spark.createDataFrame([(t,) for t in sorted(titles)], "title string"),
        spark.createDataFrame([(n,) for n in sorted(names)], "name_key string"), tolerance,
    ).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain(titles, names, tolerance)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_titles_without_a_catalog_id_find_their_games(spark, folder, request):
    data = request.getfixturevalue(folder)
    form = lambda text: re.sub(r"^\s+|\s+$", "", text).lower()
    games = {r.game_id: r.name for r in catalog_jobs.games(spark, data, "name").collect()}
    counts: dict = {}
    reviews = read_table(spark, data, "reviews_raw").select(read_int("ID").alias("id"), "name", F.lit(0).alias("kind"))
    books = read_table(spark, data, "rulebook_registry").select("catalog_id", "display_name", F.lit(1))
    for game, name, kind in reviews.union(books).collect():
        if game not in games and name and form(name):
            counts.setdefault(form(name), [0, 0])[kind] += 1
    near = plain(counts, {form(n) for n in games.values()}, 0.25)
    expected = {(t, g, games[g], d, *counts[t]) for t, n, d in near for g in games if form(games[g]) == n}
    expected |= {(t, None, None, None, *n) for t, n in counts.items() if t not in {x[0] for x in near}}
    found = [tuple(r) for r in catalog_jobs.repair_game_ids(spark, data).collect()]
    assert len(found) == len(expected) and set(found) == expected and found
