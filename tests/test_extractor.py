"""Pages and index of rulebooks read by a supplied extractor."""

from __future__ import annotations

from datetime import datetime

from ludex.operators import documents as docs
from ludex.operators import index as idx

FILE = "path string, game_slug string, source_file string, modification_time timestamp, content binary"


def reader(content: bytes):
    """A stand-in for a PDF reader: pages end at '|', and '!' breaks the file there."""
    for page in content.decode("utf-8").split("|"):
        if page == "!":
            raise ValueError("damaged page")
        yield {"none": None, "odd": "half \ud800 character"}.get(page, page)


def files(spark, contents):
    rows = [(f"/{n}.pdf", n, f"{n}.pdf", datetime(2024, 1, 1), c) for n, c in contents.items()]
    return spark.createDataFrame(rows, FILE)


def test_a_broken_file_gives_one_error_and_no_pages(spark):
    """Made-up files, some of them damaged."""
    owned = files(spark, {
        "good": b"first| |none|fourth", "late": b"fine|!|never read", "bytes": b"\xff\xfe", "missing": None, "empty": b"", "odd": b"odd",
    })
    found = {(r.game_slug, r.page): r.text or r.error for r in docs.extracted_pages(owned, reader).collect()}
    assert found.pop(("bytes", None)).startswith("UnicodeDecodeError") and found.pop(("missing", None)).startswith("TypeError")
    assert found == {
        ("good", 1): "first", ("good", 4): "fourth", ("late", None): "ValueError: damaged page", ("odd", 1): "half ? character",
    }
    assert docs.extracted_pages(owned.limit(0), reader).count() == 0


def test_an_index_follows_files_read_by_an_extractor(spark, tmp_path):
    root = str(tmp_path)
    _, built = idx.build_index(spark, root, files(spark, {"a": b"one|two", "b": b"!"}), extractor=reader)
    assert {(r.game_slug, r.page, r.text) for r in built.collect()} == {("a", 1, "one"), ("a", 2, "two")}
    later = files(spark, {"a": b"one|two", "b": b"mended"})
    report = idx.incremental_reindex(spark, root, later, extractor=reader)
    assert (report.files_changed, report.files_unchanged, report.chunks_embedded, report.chunks_total) == (1, 1, 1, 3)
    assert {r.text for r in idx.current_state(spark, root).chunks.collect()} == {"one", "two", "mended"}
