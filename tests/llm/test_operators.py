"""Operators on small tables, compared with plain versions of the same rule."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ludex.llm import licenses, mixing, near_duplicates, packing, quality, vector_links, warc
from ludex.llm.fingerprints import likeness, with_fingerprints
from ludex.llm.graphs import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def read(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def reached(nodes, links):
    """The smallest node reachable from each one."""
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(name[a], name[b])
            if name[a] != low or name[b] != low:
                name[a] = name[b] = low
                changed = True
    return name


def test_components_of_a_chain_a_star_and_a_loop(spark):
    chain = list(range(40))
    random.Random(2).shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(100, i) for i in range(101, 130)] + [(200, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == reached({x for link in links for x in link}, links)


def test_archives_return_every_page(spark, tmp_path):
    """Invented pages: long, empty, NULL, repeated, and one that holds the start of a record itself."""
    long = "".join(random.Random(1).choices("<p>é \r\n", k=60_000))
    html = [long, long, "", None, "x", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb", "x", "0\r\n\r\n"]
    pages = spark.createDataFrame([(i, f"http://h/{i} ", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages.repartition(2), f"{tmp_path}/a")
    got = {r.record_id: r for r in warc.read_archives(spark, f"{tmp_path}/a").collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        payload = (h or "").encode()
        last = max(j for j, x in enumerate(html) if (x or "") == (h or ""))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        r = got[f"<urn:page:{i}:{digest}>"]
        assert r.complete and r.payload_digest == digest
        assert (r.type, r.payload, r.refers_to) == (("response", payload, None) if i == last else ("revisit", None, f"<urn:page:{last}:{digest}>"))


def test_archived_records_have_the_required_headers(spark, tmp_path):
    """Invented pages, two of them equal."""
    pages = spark.createDataFrame([(1, "http://h/1", "a" * 40_000), (2, None, "b"), (3, "http://h/3", "b")], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{tmp_path}/a")
    texts = "".join(gzip.open(f, "rt", newline="").read() for f in tmp_path.glob("a/*.gz"))
    heads = [x.split("\r\n\r\n")[0].split("\r\n") for x in texts.split("WARC/1.1\r\n")[1:]]
    records = [dict(line.split(": ", 1) for line in head) for head in heads]
    assert Counter(r["WARC-Type"] for r in records) == {"response": 2, "revisit": 1, "continuation": 2}
    assert len({r["WARC-Record-ID"] for r in records}) == len(records)
    for r in records:
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", r["WARC-Date"]) and int(r["Content-Length"]) >= 0
        assert ("WARC-Profile" in r) == ("WARC-Refers-To" in r) == (r["WARC-Type"] == "revisit")
        assert ("Content-Type" in r) == (r["WARC-Type"] == "response")


def test_archive_index_of_odd_ids(spark, tmp_path):
    """Invented pages: negative, missing and repeated ids, whole rows repeated, with payloads of several segments."""
    long, other = "x y" * 20_000, "z" * 30_000
    rows = [(-5, long), (-7, long), (3, other), (3, other), (3, "short"), (4, "short"), (None, other), (None, "alone")]
    pages = spark.createDataFrame([(i, "http://h", h) for i, h in rows], "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = warc.archived_pages(spark, str(tmp_path)).collect()
    assert all(r.complete for r in got)
    latest = {long: -5, other: 3, "short": 4}
    expected = Counter((i, len(h), None if latest.get(h, i) == i else latest[h]) for i, h in rows)
    assert Counter((r.page_id, r.payload_bytes, r.refers_to) for r in got) == expected


def test_archive_index(spark, tiny):
    got = {r.page_id: r for r in warc.archived_pages(spark, tiny).collect()}
    for r in read(spark, tiny, "pages").collect():
        assert got[r.page_id].payload_bytes == len((r.html or "").encode()) and got[r.page_id].complete


def test_broken_chunks_have_no_payload():
    assert warc.unchunked(warc.chunked(b"abc" * 3000)) == b"abc" * 3000
    assert warc.unchunked(b"5\r\nab") is None and warc.unchunked(b"zz\r\n") is None and warc.unchunked(b"") is None


def test_fingerprints_tell_edits_from_other_texts(spark, tiny):
    texts = [r.text for r in read(spark, tiny, "documents").where("n_chars > 800").limit(60).collect()]
    rows = [(t, t[: len(t) * 9 // 10], texts[i - 1], "z") for i, t in enumerate(texts)] + [(None, "", "ab", "z")]
    df = with_fingerprints(spark.createDataFrame(rows, "a string, b string, c string, other string"), {"a": "x", "b": "y", "c": "z"})
    got = df.select("other", likeness("x", "x").alias("same"), likeness("x", "y").alias("edited"), likeness("x", "z").alias("apart")).collect()
    assert all(r.same == 1 and 0 <= r.apart <= 1 and r.other == "z" for r in got) and got[-1].edited == 1
    assert np.mean([r.edited > r.apart for r in got[:-1]]) > 0.9


def plain_targets(sizes):
    """Targets by sharing the excess again until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        target = {s: 3 * sizes[s] if s in full else rest * weight[s] / free for s in names}
        above = {s for s in names if s not in full and target[s] > 3 * sizes[s]}
        if not above:
            return target
        full |= above


def test_mix_meets_its_targets(spark, small, odd):
    for folder in (small, odd):
        docs = read(spark, folder, "documents")
        rows = mixing.mix_sources(docs).collect()
        assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.select("doc_id").collect())
        words = {r.doc_id: len(WORD.findall(r.text or "")) for r in docs.collect()}
        sizes, taken, largest = Counter(), Counter(), Counter()
        for r in rows:
            assert r.size == words[r.doc_id] and 0 <= r.taken <= 3 * r.size
            sizes[r.source] += r.size
            taken[r.source] += r.taken
            largest[r.source] = max(largest[r.source], r.size)
        target = plain_targets(sizes)
        for r in rows:
            assert math.isclose(r.target, target[r.source], rel_tol=1e-9) and r.source_size == sizes[r.source]
        assert all(abs(taken[s] - target[s]) <= largest[s] for s in sizes)
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_mix_is_unbiased_and_takes_odd_rows(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 5 + 1), "a" if i % 2 else "b") for i in range(60)], "doc_id long, text string, source string")
    counts = Counter()
    for seed in range(6):
        for r in mixing.mix_sources(docs, seed=seed).collect():
            counts[r.source] += r.copies
    assert counts["b"] < counts["a"] * 2.7
    odd = spark.createDataFrame([(None, None, None), (1, "", None), (1, "", None), (2, "a b", "s"), (2, "a b", "s")], docs.schema)
    assert mixing.mix_sources(odd).count() == 5 and mixing.mix_sources(odd.limit(0)).count() == 0


def test_license_places_and_labels(spark, small):
    docs = read(spark, small, "documents")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    for r in docs.collect():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = []
        for phrase, label in licenses.BASE_PHRASES.items():
            p = phrase.split()
            places += [(i, label) for i in range(len(words)) if words[i] == p[0] and words[i : i + len(p)] == p]
        row = got[r.doc_id]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        starts = [i for i, _ in places]
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert row.base_labels == ",".join(sorted({x for _, x in places})) and 0 <= row.score <= 1
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))


@pytest.mark.parametrize("expression, accepted", [
    ("MIT", True), ("GPL-3.0-only", False), ("MIT OR GPL-3.0-only", True), ("MIT AND GPL-3.0-only", False),
    ("GPL-2.0-only AND MIT OR Apache-2.0", True), ("GPL-2.0-only AND (MIT OR Apache-2.0)", False),
    ("Apache-2.0 WITH LLVM-exception AND MIT", True), ("(MIT", None), ("MIT AND", None), ("", None), (")", None),
])
def test_license_expressions(expression, accepted):
    assert licenses.accepts(licenses.postfix(expression)) is accepted


def shingles(text, k):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    """Invented texts: a large group edited more and more, copies, short and empty texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    base = [word() for _ in range(150)]
    rows = [None, "", "  ", "a", "A", "a b", "a b c", "A b\tc"] + [" ".join(base)] * 3
    for _ in range(150):
        edited = list(base)
        for at in rng.sample(range(150), rng.randint(1, 14)):
            edited[at] = word()
        rows.append(" ".join(edited))
    rows += [" ".join(word() for _ in range(rng.randint(1, 200))) for _ in range(60)]
    sets = [shingles(t, 3) for t in rows]
    links = [(i, j) for i, j in itertools.combinations(range(len(rows)), 2) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    expected = reached(range(len(rows)), links)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    for r in near_duplicates.find_near_duplicates(docs, 3, 85).collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), expected[r.doc_id], expected[r.doc_id] == r.doc_id)
    assert near_duplicates.find_near_duplicates(docs.limit(0)).count() == 0


def test_quality_on_held_out_documents(spark, small, odd):
    scores = {r.doc_id: r for r in quality.quality_scores(spark, small).collect()}
    assert len(scores) == read(spark, small, "documents").count()
    labels = {r.doc_id: r.quality for r in read(spark, small, "labels").collect()}
    for i, r in scores.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
    held = [i for i in labels if i in scores and scores[i].held_out]
    right = [scores[i].predicted == labels[i] for i in held]
    assert np.mean(right) > 0.9
    assert quality.quality_scores(spark, odd).where("score IS NULL").count() == 0
    docs = read(spark, small, "documents")
    assert quality.score_texts(docs, quality.fit(docs, read(spark, small, "labels").limit(0))).where("score <> 0.5").count() == 0


def test_token_ids_equal_those_of_the_plain_tokenizer(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 3)  # forget often
    words = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # made-up texts with unusual white space, separators, end marks and letters
    texts = ["", "a\x1cb c", "a\xa0b c\u3000d \u0301x", "<|endoftext|> x<|endoftext|>y", "I'LL don't 's", "\u0130stanbul \u1e9e \u0178", "one two one three four one"]
    for text in texts * 2:
        assert words.of_text(text) == words.encode(text)


def test_other_vocabularies_encode_whole_texts(tmp_path):
    """A small made-up vocabulary whose tokens cross white space."""
    from tokenizers import Tokenizer, models

    path = f"{tmp_path}/letters.json"
    Tokenizer(models.BPE({"a": 0, " ": 1, "b": 2, "a ": 3, "a b": 4}, [("a", " "), ("a ", "b")])).save(path)
    words = packing.WordIds(path)
    assert np.frombuffer(words.of_text("a bb a"), "<u4").tolist() == [4, 2, 1, 0]


def test_earlier_places_are_replaced(spark):
    pieces = spark.createDataFrame([(i, 0, 3000 - i, 7, "x") for i in range(4)], "doc_id long, piece int, length long, offset long, row string")
    rows = packing.pack(pieces).collect()
    assert [r.offset for r in rows] == [0] * 4 and {r.row for r in rows} == {"x"} and len({r.sequence_id for r in rows}) == 4


def test_packing_is_whole_tight_and_gapless(spark, small):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    docs = read(spark, small, "documents").select("doc_id", "text").limit(300)
    extra = ["I'll don't ’s x'S <|endoftext|>a", "é ̈a ǅ İ ½ª b\x1cc", "", None, "ÀÖ×ß÷ÿŸ 12ab…"]
    docs = docs.unionByName(spark.createDataFrame([(-i, t) for i, t in enumerate(extra, 1)], "doc_id long, text string"))
    pieces = packing.tokenize(docs, vocabulary).cache()
    joined = defaultdict(bytes)
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(joined[r.doc_id]) // 4 and r.length == len(r.ids) // 4 <= 4096
        joined[r.doc_id] += r.ids
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(joined[r.doc_id], "<u4").tolist() == ids, r.text[:80]
    rows = packing.pack(pieces).collect()
    assert len(rows) == pieces.count()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 4096 + 2
    assert packing.pack(pieces.limit(0)).count() == 0


def test_linked_vectors_equal_all_pairs(spark):
    """Invented vectors: tight groups, copies, lone ones and unusable ones."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    rows = [(c + rng.normal(size=16) * 0.08 * np.linalg.norm(c) / 4, i % 3) for i, c in enumerate(centres) for _ in range(40 if i < 2 else 5)]
    rows += [(rng.normal(size=16), i % 3) for i in range(300)] + [rows[0]] * 4
    vectors = [([float(x) for x in np.float32(v)], label) for v, label in rows]
    vectors += [(None, 1), ([], 1), ([0.0] * 16, 1), ([None] * 16, 1), ([float("nan")] * 16, 1), (vectors[0][0], None), ([1.0, 2.0], 1)]
    good = lambda v: v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    links = [
        (i, j) for (i, (v, x)), (j, (w, y)) in itertools.combinations(enumerate(vectors), 2)
        if x == y is not None and good(v) and good(w) and len(v) == len(w)
        and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98
    ]
    degree, expected = Counter(itertools.chain(*links)), reached(range(len(vectors)), links)
    df = spark.createDataFrame([(i, v, x) for i, (v, x) in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    for r in vector_links.link_vectors(df).collect():
        assert (r.n_links, r.component_id) == (degree[r.vec_id], expected[r.vec_id])
    assert vector_links.link_vectors(df.limit(0)).count() == 0


def invented_vectors(spark, direction, pairs, crowd):
    """Pairs at a cosine of 0.981 and one crowd of near copies, all leaning to one direction."""
    rng = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    common = unit(rng.normal(size=64))
    across = lambda n: unit((x := rng.normal(size=(n, 64))) - (x @ common)[:, None] * common)
    first = math.sqrt(direction) * common + math.sqrt(1 - direction) * across(pairs)
    aside = rng.normal(size=first.shape)
    aside = unit(aside - np.einsum("ij,ij->i", aside, first)[:, None] * first)
    second = 0.981 * first + math.sqrt(1 - 0.981**2) * aside
    copies = unit(across(1) + 0.005 * rng.normal(size=(crowd, 64)))
    vectors = np.concatenate([first, second, copies]).astype(np.float32)
    return spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")


def test_audit_sees_lone_pairs_beside_a_crowd(spark):
    rows = invented_vectors(spark, 0.0, 50, 500).selectExpr("vec_id AS id", "label", "embedding AS vector", "1L AS copies")
    crowd = rows.where("id >= 100")
    groups, degrees = crowd.selectExpr("id AS node", "100L AS component"), crowd.selectExpr("id", "499L AS links")
    assert vector_links._audit(rows, groups, degrees) < 0.1


def test_audit_goes_on_until_enough_vectors_have_links(spark):
    """Invented vectors of which one in a hundred has a link, and half of the links are unknown."""
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(24_000, 24)).astype(np.float32)
    vectors[1:240:2] = vectors[0:240:2] * 1.5 + 0.001
    rows = spark.createDataFrame([(i, 1, v.tolist(), 1) for i, v in enumerate(vectors)], "id long, label int, vector array<float>, copies long")
    pairs = rows.where("id < 120").select("id")
    groups, degrees = pairs.selectExpr("id AS node", "id - id % 2 AS component"), pairs.selectExpr("id", "1L AS links")
    assert abs(vector_links._audit(rows, groups, degrees) - 0.5) < 0.05


def test_lone_pairs_are_found_beside_a_crowd(spark):
    pairs = 6000
    found = vector_links.link_vectors(invented_vectors(spark, 0.7, pairs, 1500)).where(f"vec_id >= {pairs} AND vec_id < {2 * pairs}")
    share = found.where(f"component_id = vec_id - {pairs}").count() / pairs
    assert share > 0.98, share
