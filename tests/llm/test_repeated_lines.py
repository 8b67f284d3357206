"""Removed lines compared with a plain loop over all lines."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from ludex.llm.repeated_lines import remove_repeated_lines


def plain(rows, documents):
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for doc_id, text in rows:
        if doc_id is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        gone = [
            doc_id is not None and len(key(x)) >= 10 and len(holders[key(x)]) >= documents and min(holders[key(x)]) != doc_id
            for x in lines
        ]
        out.append((doc_id, len(lines), sum(gone), "\n".join(x for x, g in zip(lines, gone) if not g)))
    return out


@pytest.mark.parametrize("documents", [2, 4])
def test_lines_equal_a_plain_loop(spark, documents):
    """Invented texts of few different lines, with odd white space, ids on two rows and ids missing."""
    rng = random.Random(1)
    shared = ["Read more here", "  read MORE here\t", "ÉTÉ à la mer", "été à la mer", "exactly 10", "only nine", "", " ", "\x0bcookie notice\r"]
    texts = ["\n".join(rng.choices(shared, k=rng.randint(1, 6)) + [f"own line number {rng.randint(0, 40)}"]) for _ in range(60)]
    rows = [(i // 2 if i > 50 else i, t) for i, t in enumerate(texts)] + [(70, None), (71, ""), (72, "\n"), (73, "\n\n"), (70, None)]
    rows += [(None, texts[0]), (None, texts[0]), (74, "Read more here\n" * 3000), (-5, "read more here")]
    docs = spark.createDataFrame([(*r, 1, "v") for r in rows], "doc_id long, text string, line int, version string")
    found = remove_repeated_lines(docs.repartition(3), documents=documents).collect()
    got = [(r.doc_id, r.n_lines, r.n_dropped, r.kept) for r in found]
    order = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(got, key=order) == sorted(plain(rows, documents), key=order)
    assert found[0].rest.asDict() == {"line": 1, "version": "v"}


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
