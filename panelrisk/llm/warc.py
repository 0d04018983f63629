"""Write web pages to WARC archives and read them back.

Each page is an HTTP response with chunked transfer framing.  Long records
are split into segments; on reading, continuation records are grouped by the
identifier of their first record, ordered by segment number and checked
against the stated total length before the framing is undone.  Pages with
the same payload are stored once and otherwise refer to that record.
"""

from __future__ import annotations

import hashlib
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.batches import looked_up, strings

SEGMENT_BYTES = 32 * 1024
CHUNK_BYTES = 8 * 1024
ARCHIVE_BYTES = 16 * 1024 * 1024
REVISIT_BYTES = 100
DATE = "2024-01-01T00:00:00Z"

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_CHUNKED = re.compile(rb"\r\ntransfer-encoding:[^\r]*chunked", re.I)
_FIELD = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)\r\n")


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Transfer framing: chunks preceded by their length in hexadecimal, then an empty one."""
    parts = [b"%x\r\n%b\r\n" % (len(part), part) for part in (payload[i:i + size] for i in range(0, len(payload), size))]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """The payload of a framed body; chunk extensions and trailers are skipped, a broken frame is an error."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = body[end + 2:end + 2 + size]
        if len(part) != size or body[end + 2 + size:end + 4 + size] != b"\r\n":
            raise ValueError("broken chunk")
        parts.append(part)
        at = end + 4 + size


def _record(kind: str, name: str, block: bytes, **fields) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": DATE, **{k.replace("_", "-"): v for k, v in fields.items() if v is not None},
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block


def page_records(page: int, url: str | None, payload: bytes, digest: str, original: int | None, segment_bytes: int = SEGMENT_BYTES) -> list[bytes]:
    """The records of one page without their closing empty lines: a revisit, a response, or a response in segments."""
    name = f"urn:page:{page}"
    fields = {"WARC_Target_URI": re.sub(r"[\x00-\x20]", "", url or "") or None, "WARC_Payload_Digest": f"sha256:{digest}"}
    if original is not None:
        return [_record("revisit", name, _HTTP, **fields, WARC_Refers_To=f"<urn:page:{original}>", WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    block = _HTTP + chunked(payload)
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(parts) == 1:
        return [_record("response", name, block, **fields)]
    out = [_record("response", name, parts[0], **fields, WARC_Segment_Number=1)]
    for k, part in enumerate(parts[1:], 2):
        out.append(_record("continuation", f"{name}:{k}", part, WARC_Segment_Origin_ID=f"<{name}>", WARC_Segment_Number=k,
                           WARC_Segment_Total_Length=len(block) if k == len(parts) else None))
    return out


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write pages (``page_id``, ``url``, ``html``) as gzipped WARC files into the folder ``path``.

    A null page is an empty payload.  Of equal payloads of 100 bytes or more the smallest page id is stored
    and the others become revisits.  Rows without a page id are left out; of rows that repeat one, the one whose
    payload has the smallest digest is written.
    """
    pages = pages.where("page_id is not null").select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    repeated = looked_up(pages.groupBy("page_id").count().where("count > 1").select("page_id"), "repeated-pages", 8)
    if not repeated.isEmpty():
        single = pages.join(repeated, "page_id").groupBy("page_id").agg(F.min_by(F.struct("url", "html"), F.struct(F.sha2("html", 256), "url")).alias("p"))
        pages = pages.join(repeated, "page_id", "left_anti").unionByName(single.select("page_id", "p.url", "p.html"))
    digests = pages.select("page_id", F.sha2("html", 256).alias("digest"), F.octet_length("html").alias("size"))
    long_ones = digests.where(F.col("size") >= REVISIT_BYTES)
    first = long_ones.groupBy("digest").agg(F.min("page_id").alias("original"), F.max("page_id").alias("last")).where("original != last").select("digest", "original")
    again = long_ones.join(first, "digest").where("page_id != original").select("page_id", "digest", "original").distinct()
    again = looked_up(again, "repeated-payloads", 96)  # so that only the finished records are shuffled
    size = digests.agg(F.sum("size")).first()[0] or 0

    def records(batches):
        for batch in batches:
            for page, url, html, digest, original in zip(batch.column("page_id").to_pylist(), batch.column("url").to_pylist(), strings(batch, "html"),
                                                         batch.column("digest").to_pylist(), batch.column("original").to_pylist(), strict=True):
                yield pa.RecordBatch.from_pydict({"record": pa.array(page_records(page, url, html, digest, original, segment_bytes), pa.binary())})

    named = pages.withColumn("digest", F.sha2("html", 256)).join(again, ["page_id", "digest"], "left")
    # the text writer puts the two empty lines that end a record between the raw bytes it is given
    (named.mapInArrow(records, "record binary").select(F.col("record").cast("string").alias("value")).repartition(max(1, math.ceil(size / ARCHIVE_BYTES)))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def _page(name: str | None) -> int | None:
    """The page that a record of this module's archives belongs to."""
    found = re.fullmatch(r"urn:page:(-?\d+)", name or "")
    return int(found[1]) if found else None


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of gzipped WARC files: ``kind, name, url, digest, refers_to, origin, segment, total, block``."""

    def parse(batches):
        import gzip

        for batch in batches:
            for file in strings(batch, "content"):
                data, at, rows = gzip.decompress(file), 0, []
                while at < len(data):
                    head = data.index(b"\r\n\r\n", at) + 2
                    fields = {k.decode().lower(): v.decode() for k, v in _FIELD.findall(data, data.index(b"\r\n", at) + 2, head)}
                    start, size = head + 2, int(fields["content-length"])
                    if data[start + size:start + size + 4] != b"\r\n\r\n":
                        raise ValueError("a record does not end where its length says")
                    of = lambda k: fields[k].strip("<>") if k in fields else None
                    number = lambda k: int(fields[k]) if k in fields else None
                    rows.append((of("warc-type"), of("warc-record-id"), of("warc-target-uri"), of("warc-payload-digest"), of("warc-refers-to"), of("warc-segment-origin-id"),
                                 number("warc-segment-number"), number("warc-segment-total-length"), data[start:start + size]))
                    at = start + size + 4
                if rows:
                    types = [pa.string()] * 6 + [pa.int64()] * 2 + [pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                                     ["kind", "name", "url", "digest", "refers_to", "origin", "segment", "total", "block"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(parse, "kind string, name string, url string, digest string, refers_to string, origin string, segment long, total long, block binary")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages of the archives in ``path``: ``page_id, record_type, payload, payload_digest, refers_to``.

    The payload of a revisit is null and its digest is the stated one.  A missing segment, a wrong total length or
    a payload that differs from its SHA-256 digest is an error.  Archives of other writers can be read too: their records
    have a null ``page_id`` and ``refers_to``, bodies without transfer framing are taken as they are, and other kinds of
    records are passed over.
    """
    records = read_records(spark, path).where("kind IN ('response', 'revisit', 'continuation')")
    split = F.col("segment").isNotNull()
    pieces = records.where(split).select(F.coalesce("origin", "name").alias("name"), "segment", "total", "block", "digest")
    joined = (pieces.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"), F.max("total").alias("total"), F.max("digest").alias("digest"))
              .select(F.lit("response").alias("kind"), "name", "digest", F.lit(None).cast("string").alias("refers_to"), "total", F.col("parts.segment").alias("order"), F.col("parts.block").alias("blocks")))
    whole = records.where(~split).select("kind", "name", "digest", "refers_to", F.octet_length("block").cast("long").alias("total"),
                                         F.array(F.lit(1).cast("long")).alias("order"), F.array("block").alias("blocks"))

    def decode(batches):
        for batch in batches:
            ids, kinds, payloads, digests, refers = [], [], [], [], []
            for kind, name, digest, to, total, order, blocks in zip(*(batch.column(c).to_pylist() for c in ("kind", "name", "digest", "refers_to", "total", "order", "blocks")), strict=True):
                block, payload = b"".join(blocks), None
                if order != list(range(1, len(order) + 1)) or len(block) != total:
                    raise ValueError(f"{name}: a segment is missing")
                stated, digest = digest, (digest or "").removeprefix("sha256:")
                if kind == "response":
                    head, _, payload = block.partition(b"\r\n\r\n")
                    if _CHUNKED.search(head):
                        payload = unchunked(payload)
                    digest = hashlib.sha256(payload).hexdigest()
                    if (stated or "").startswith("sha256:") and stated != f"sha256:{digest}":
                        raise ValueError(f"{name}: the payload differs from its digest")
                ids.append(_page(name))
                kinds.append(kind)
                payloads.append(payload)
                digests.append(digest)
                refers.append(_page(to))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(kinds), pa.array(payloads, pa.binary()), pa.array(digests), pa.array(refers, pa.int64())],
                                             ["page_id", "record_type", "payload", "payload_digest", "refers_to"])

    return whole.unionByName(joined).mapInArrow(decode, "page_id long, record_type string, payload binary, payload_digest string, refers_to long")
