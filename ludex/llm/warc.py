"""Web archives: pages written as WARC records and read back from their segments.

Payloads are sent in chunks, as servers do, and long records are split into
segments. The reader groups continuation records by their origin, orders them by
segment number, verifies the total length and decodes the chunks.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.storage import stored
from ludex.session import job_dir
from ludex.sources.tables import read_table

#: Bytes of a record's block from which it is split, and of a chunk of its payload.
SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4096

#: Bytes from which a repeated payload becomes a revisit.
REVISIT_BYTES = 0

VERSION = b"WARC/1.1\r\n"
_END = b"\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_PARTS = (
    "record_id string, type string, refers_to string, payload_digest string, "
    "origin string, segment int, total_length long, block binary"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in HTTP/1.1 chunks."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body, or NULL if its framing is broken."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        try:
            size = int(body[at:line].split(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            return None
        if size < 0 or line + 2 + size > len(body):
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size


def _records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> Iterator[bytes]:
    """A page's records without the blank lines that end them.

    Their ids hold the payload's digest, so pages that share an id keep records of their own.
    """
    digest = payload_digest(payload)
    name = lambda key, segment="": f"<urn:page:{'' if key is None else key}:{digest}{segment}>"
    common = [f"WARC-Date: {date}", "WARC-Target-URI: " + "".join((url or "urn:none").split())]
    stated = f"WARC-Payload-Digest: sha1:{digest}"
    if refers_to is None:
        block = _HTTP + chunked(payload)
        blocks = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
        first = ["WARC-Type: response", stated, "Content-Type: application/http;msgtype=response"]
        first += ["WARC-Segment-Number: 1"] * (len(blocks) > 1)
    else:
        blocks = [b""]
        first = ["WARC-Type: revisit", stated, f"WARC-Profile: {_SAME_PAYLOAD}", f"WARC-Refers-To: {name(refers_to)}"]
    yield _record([f"WARC-Record-ID: {name(page_id)}", *common, *first], blocks[0])
    for number, block in enumerate(blocks[1:], 2):
        later = ["WARC-Type: continuation", f"WARC-Segment-Origin-ID: {name(page_id)}", f"WARC-Segment-Number: {number}"]
        later += [f"WARC-Segment-Total-Length: {sum(map(len, blocks))}"] * (number == len(blocks))
        yield _record([f"WARC-Record-ID: {name(page_id, f':{number}')}", *common, *later], block)


def _record(fields: list[str], block: bytes) -> bytes:
    return VERSION + "\r\n".join([*fields, f"Content-Length: {len(block)}"]).encode() + _END + block


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write ``pages`` (``page_id, url, html``) as gzipped WARC files into the new folder ``path``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with
    the largest id is a response and the others revisit it. A NULL page counts as empty.
    Repeated rows are archived as often as they occur.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("same"))
    latest = stored(
        pages.where(F.octet_length("html") >= revisit_bytes).groupBy("same")
        .agg(F.max("page_id").alias("latest"), F.count("*").alias("pages")).where("pages > 1").drop("pages"),
        "repeated-payloads",
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500).to_pylist()
                records = [x for r in rows for x in _records(r["page_id"], r["url"], r["html"].encode(), r["refers_to"], date)]
                yield pa.record_batch([pa.array(records, pa.binary())], ["record"])

    (
        pages.join(latest, "same", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))
        .mapInArrow(work, "record binary").select(F.col("record").cast("string"))
        .write.option("lineSep", _END.decode()).option("compression", "gzip").text(path)
    )


def _parsed(fragments: Iterator[bytes]) -> Iterator[dict]:
    """Headers and block of each record; a block that holds the separator itself is put together again."""
    separator, held, need = _END + VERSION, b"", 0
    for fragment in fragments:
        held = held + separator + fragment if held else fragment.removeprefix(VERSION)
        head, blank, block = held.partition(_END)
        if not blank:
            continue
        fields = dict(x.partition(b":")[::2] for x in head.split(b"\r\n"))
        fields = {k.strip().lower().decode(): v.strip().decode("utf-8", "replace") for k, v in fields.items()}
        need = int(fields.get("content-length", 0))
        if len(block) >= need:
            yield fields | {"block": block[:need]}
            held = b""
    if held:
        raise ValueError("the archive ends inside a record")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Whole records of the WARC files in ``path``.

    Returns ``record_id, type`` (``response`` or ``revisit``), ``refers_to``,
    ``payload_digest`` (as the record states it), ``payload`` (NULL for a revisit)
    and ``complete``: whether all segments are there, in their total length, and
    the payload has the stated digest. A record that was archived several times comes
    back as often. Files may be gzipped; plain ones must not be
    split by Spark if a page holds the start of a record.
    """
    lines = spark.read.option("lineSep", (_END + VERSION).decode()).text(path).select(F.col("value").cast("binary"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        schema = pa.schema([
            ("record_id", pa.string()), ("type", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
            ("origin", pa.string()), ("segment", pa.int32()), ("total_length", pa.int64()), ("block", pa.binary()),
        ])
        number = lambda text: int(text) if text else None
        for f in _parsed(v.as_py() for batch in batches for v in batch.column(0)):
            rows.append({
                "record_id": f.get("warc-record-id"), "type": f.get("warc-type"), "refers_to": f.get("warc-refers-to"),
                "payload_digest": f.get("warc-payload-digest", "").removeprefix("sha1:"),
                "origin": f.get("warc-segment-origin-id") or f.get("warc-record-id"),
                "segment": number(f.get("warc-segment-number")), "total_length": number(f.get("warc-segment-total-length")),
                "block": f["block"],
            })
            size += len(f["block"])
            if size > 4_000_000 or len(rows) >= 1000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    parts = stored(lines.mapInArrow(parse, _PARTS), "archive-records")
    # A record can stand in the archive several times: its copies are counted before its segments meet.
    once = parts.where("segment IS NOT NULL").groupBy("origin", "segment").agg(
        F.first(F.struct("record_id", "type", "refers_to", "payload_digest")).alias("record"),
        F.first("total_length", True).alias("total_length"), F.first("block").alias("block"), F.count("*").alias("copies"),
    )
    whole = (
        once.groupBy("origin")
        .agg(
            F.min_by("record", "segment").alias("record"), F.max("total_length").alias("total_length"),
            F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("segments"), F.max("copies").cast("int").alias("copies"),
        )
        .select("record.*", "total_length", "segments", F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("copy"))
        .drop("copy")
    )
    single = parts.where("segment IS NULL").select(
        "record_id", "type", "refers_to", "payload_digest", F.octet_length("block").cast("long").alias("total_length"),
        F.array(F.struct(F.lit(1).alias("segment"), "block")).alias("segments"),
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, complete = [], []
            for row in batch.select(["type", "payload_digest", "total_length", "segments"]).to_pylist():
                numbers = [s["segment"] for s in row["segments"]]
                block = b"".join(s["block"] for s in row["segments"])
                payload = None
                if row["type"] != "revisit":
                    head, _, body = block.partition(_END)
                    payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
                good = numbers == list(range(1, len(numbers) + 1)) and len(block) == row["total_length"]
                payloads.append(payload)
                complete.append(good and (row["type"] == "revisit" or payload is not None and payload_digest(payload) == row["payload_digest"]))
            columns = [batch.column(c) for c in ("record_id", "type", "refers_to", "payload_digest")]
            yield pa.record_batch(
                [*columns, pa.array(payloads, pa.binary()), pa.array(complete, pa.bool_())],
                ["record_id", "type", "refers_to", "payload_digest", "payload", "complete"],
            )

    return single.unionByName(whole).mapInArrow(
        decode, "record_id string, type string, refers_to string, payload_digest string, payload binary, complete boolean"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and return the index of the archive as read back from its files."""
    path = f"{job_dir(spark, 'archives')}/warc"
    write_archives(read_table(spark, data_dir, "pages"), path)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+):", 1).try_cast("long")
    records = stored(
        read_archives(spark, path).select(
            page("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
            "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to"), "complete",
        ),
        "archive-index",
    )
    responses = records.where("record_type = 'response'")
    sizes = responses.groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes").join(sizes, "payload_digest", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "complete"]
    return responses.select(columns).unionByName(revisits.select(columns))
