"""Collocations compared with a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ludex.llm import phrases


def plain(rows, longest, least, top, contained):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i:j])) for i in range(len(words)) for j in range(i + 1, min(i + longest, len(words)) + 1))
    found = {}
    many = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    for (lang, words), a in many.items():
        inside = (
            (lang, words[i:j]) for i in range(len(words)) for j in range(i + 2, len(words) + 1) if j - i < len(words)
        )
        for key in inside:
            if 100 * a >= contained * f[key]:
                found[key] = None
    for (lang, words), a in many.items():
        if (lang, words) not in found:
            cuts = ((f[lang, words[:k]], f[lang, words[k:]], k) for k in range(1, len(words)))
            found[lang, words] = min((1000 * a * n[lang] // (l * r), k, l, r) for l, r, k in cuts)
    out = []
    for lang in n:
        ranked = sorted(
            (-best[0], -f[l, words], " ".join(words).encode(), best[2], best[3]) for (l, words), best in found.items() if best and l == lang
        )
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(ranked[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest, contained, step, parts", [(5, 100, 200_000, 3), (5, 60, 50, 40), (2, 100, 50, 40), (3, 100, 7, 2)])
def test_collocations_equal_a_plain_count(spark, monkeypatch, longest, contained, step, parts):
    """Invented texts of few words, some with zero bytes, odd white space and accents."""
    monkeypatch.setattr(phrases, "STEP", step)
    rng = random.Random(9)
    words = ["a", "b", "B", "the", "thé", "\x00", "a\x00", "a\x01", "c", "\x1f", "😀", "É"]
    marks = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "\x0b"]
    text = lambda n: "".join(rng.choice(words) + rng.choice(marks) for _ in range(n))
    rows = [(rng.choice(["en", "en", "en", "de", "", "a\x00b", None]), text(rng.randint(0, 60))) for _ in range(120)]
    rows += [("en", "hot phrase of many texts")] * 70 + [("en", None), ("fr", "alone"), ("xx", "..."), ("en", text(4000))]
    docs = spark.createDataFrame([(*r, "p", 1) for r in rows], "lang string, text string, path string, weight int")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = phrases.collocations(docs.repartition(4), longest, 8, 40, contained).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert sorted(map(tuple, got)) == plain(rows, longest, 8, 40, contained)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
