"""Repeated words and bytes, compared with a plain count of every window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from ludex.llm import repeats
from ludex.llm.repeated_bytes import remove_repeated_bytes
from ludex.llm.repeated_words import remove_repeated_words
from ludex.llm.storage import stored


def plain(texts, k):
    """Symbols left and symbols removed, by counting every window of every sequence."""
    seen = Counter(tuple(t[i : i + k]) for t in texts for i in range(len(t) - k + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - k + 1):
            if seen[tuple(t[i : i + k])] > 1:
                gone[i : i + k] = [True] * k
        out.append(([x for x, g in zip(t, gone) if not g], gone))
    return out


def made_up_texts():
    """Invented texts with copies, edited copies, shared passages, repeats inside a text and odd white space."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage, short = text(150), text(40), text(9)
    rows = [text(rng.randint(0, 120)) for _ in range(30)]
    rows += [base, base, base[:200] + "X" + base[201:], base[50:], base[:-70] + text(5)]
    rows += [f"{text(15)} {passage} {text(15)}" for _ in range(12)]
    rows += [f"{text(15)} {short} {text(15)}" for _ in range(12)]
    rows += [f"{passage} {passage}", "a " * 90, "a" * 150, "", None, "  \t\n ", text(3000), "x y\x0bz\x1fw"]
    return rows


@pytest.mark.parametrize("crowded", [200, 2])
def test_words_equal_a_plain_count(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "BUCKET_STRINGS", crowded)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(rows)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in remove_repeated_words(docs, 10, 3).collect()}
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in rows]
    for i, (kept, gone) in enumerate(plain(words, 10)):
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(gone), sum(gone), " ".join(kept)), i
        assert got[i].rest.spans == "s"


@pytest.mark.parametrize("crowded", [200, 2])
def test_bytes_equal_a_plain_count(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "BUCKET_STRINGS", crowded)
    rows = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in remove_repeated_bytes(docs, 70, 20).collect()}
    for i, (kept, gone) in enumerate(plain([(t or "").encode() for t in rows], 70)):
        runs = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(gone), sum(gone), runs), i
        assert hashlib.sha256(got[i].kept).digest() == hashlib.sha256(bytes(kept)).digest()


def test_parts_of_a_common_passage_are_found(spark, monkeypatch):
    """An invented passage, quoted whole in some texts and cut short somewhere else in each of the others."""
    monkeypatch.setattr(repeats, "BUCKET_STRINGS", 2)
    rng = random.Random(11)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(n))
    passage = text(40)
    quotes = [passage] * 3 + [passage[:-i] for i in range(1, 120, 7)] + [passage[i:] for i in range(1, 120, 7)]
    rows = [f"{text(12)} {quote} {text(12)}" for quote in quotes]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in remove_repeated_bytes(docs, 70, 20).collect()}
    assert got == {i: sum(gone) for i, (_, gone) in enumerate(plain([t.encode() for t in rows], 70))}
    got = {r.doc_id: r.n_removed for r in remove_repeated_words(docs, 14, 3).collect()}
    assert got == {i: sum(gone) for i, (_, gone) in enumerate(plain([t.split() for t in rows], 14))}


def test_a_common_passage_takes_few_rows(spark, monkeypatch):
    """An invented passage quoted in 1000 different contexts."""
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    passage = text(500)
    judged = []

    def counted(df, name):
        table = stored(df, name)
        if name == "judged-groups":
            judged.append(table.count())
        return table

    monkeypatch.setattr(repeats, "stored", counted)
    docs = spark.createDataFrame([(i, text(300) + passage + text(300)) for i in range(1000)], "doc_id long, text string")
    found = remove_repeated_bytes(docs, 200, 64).select("n_removed", "n_spans").collect()
    assert all(500 <= r.n_removed < 510 and r.n_spans == 1 for r in found)
    assert 0 < sum(judged) < 60 * 1000


def test_empty_table_and_rows_without_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_words(empty).count() == remove_repeated_bytes(empty).count() == 0
    text = "word " * 100
    docs = spark.createDataFrame([(None, text), (1, text), (1, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_words(docs).collect())
    assert got == [(0, 0), (1, 100), (1, 100)]


def test_buckets_are_judged_whole_and_few_at_a_time(monkeypatch):
    monkeypatch.setattr(repeats, "JUDGED_BYTES", 100)
    anchors = [anchor for anchor in range(60) for _ in range(anchor % 7 + 1)]
    table = pa.table({"anchor": anchors, "packed": [b"made up...." for _ in anchors]})
    portions = list(repeats._portions(table))
    assert pa.concat_tables(portions) == table and len(portions) > 10
    assert len({a for p in portions for a in set(p["anchor"].to_pylist())}) == sum(len(set(p["anchor"].to_pylist())) for p in portions)
    assert all(11 * len(p) < 100 + 2 * 77 for p in portions)
