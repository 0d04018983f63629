"""Vector search against all inner products, and archives by a round trip."""

from __future__ import annotations

import gzip
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrisk.llm import warc
from panelrisk.llm.vector_search import top_inner_products


@pytest.mark.parametrize("block_rows", [2048, 16])
def test_top_inner_products_match_all_pairs(spark, block_rows):
    rng = np.random.default_rng(2)
    m = rng.integers(-20, 20, (400, 6)).astype(float)
    m[100:200] = m[0]  # a hot vector with many ties
    rows = [(k, v.tolist()) for k, v in enumerate(m)]
    odd = [(1000, None), (1020, [1.0] * 5), (1040, [None] * 6), (1060, [float("nan")] * 6), (1080, [float("inf")] * 6), (None, [1.0] * 6), rows[20]]
    got = [tuple(r) for r in top_inner_products(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 7, block_rows=block_rows).collect()]
    want = set()
    for q in range(0, 400, 20):
        s = m @ m[q]
        best = [k for k in np.lexsort((np.arange(400), -s)) if k != q][:7]
        want |= {(q, r, int(k), int(s[k])) for r, k in enumerate(best, 1)}
    assert len(got) == len(want) and set(got) == want


def test_few_vectors_give_all_others(spark):
    frame = spark.createDataFrame([(0, [1.0]), (20, [2.0]), (3, [2.0])], "vec_id long, embedding array<double>")
    assert {tuple(r) for r in top_inner_products(frame, F.col("vec_id") % 20 == 0).collect()} == {(0, 1, 3, 2), (0, 2, 20, 2), (20, 1, 3, 4), (20, 2, 0, 2)}
    assert top_inner_products(frame.limit(0), F.lit(True)).count() == 0


def test_archives_return_what_was_written(spark, scratch_dir):
    long, short = "é\r\n\r\nWARC/1.1\r\n" * 9000, "<p>short</p>"  # made up; looks like record headers on purpose
    pages = [(1, "http://a/ b", long), (2, None, long), (3, "u", short), (4, "u", short), (5, "u", None), (6, "u", "x" * 100), (0, "u", "x" * 100), (7, "u", "")]
    folder = os.path.join(scratch_dir, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, segment_bytes=1000)
    kinds = {r["kind"]: r["count"] for r in warc.read_records(spark, folder).groupBy("kind").count().collect()}
    assert kinds["revisit"] == 2 and kinds["response"] == 6 and kinds["continuation"] > 100
    got = {r["page_id"]: r for r in warc.read_pages(spark, folder).collect()}
    assert {i: r["refers_to"] for i, r in got.items() if r["record_type"] == "revisit"} == {2: 1, 6: 0}
    for i, _, html in pages:
        data = (html or "").encode()
        assert got[i]["payload_digest"] == hashlib.sha256(data).hexdigest()
        assert got[i]["record_type"] == "revisit" or bytes(got[i]["payload"]) == data


def test_repeated_pages_and_foreign_archives(spark, scratch_dir):
    """The foreign records are made up for the test."""
    long = "page " * 900
    folder = os.path.join(scratch_dir, "repeated")
    pages = [(1, "u", long), (1, "u", long), (2, "u", long), (2, "u", long), (3, "u", "a"), (3, "u", "b"), (None, "u", "lost")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, segment_bytes=1000)
    got = {r["page_id"]: (r["record_type"], r["refers_to"]) for r in warc.read_pages(spark, folder).collect()}
    assert got == {1: ("response", None), 2: ("revisit", 1), 3: ("response", None)} and warc.read_pages(spark, folder).count() == 3
    assert warc.read_pages(spark, folder).where("page_id = 3").first()["payload"] == min((b"a", b"b"), key=lambda x: hashlib.sha256(x).hexdigest())

    foreign = os.path.join(scratch_dir, "foreign")
    os.mkdir(foreign)
    record = lambda kind, block, extra=b"": b"WARC/1.0\r\nWARC-Type: %b\r\nWARC-Record-ID: <urn:uuid:0-1>\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (kind, extra, len(block), block)
    with gzip.open(os.path.join(foreign, "x.warc.gz"), "wb") as file:
        file.write(record(b"warcinfo", b"software: other\r\n") + record(b"response", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nhello", b"WARC-Payload-Digest: sha1:ABC\r\n"))
    (row,) = warc.read_pages(spark, foreign).collect()
    assert (row["page_id"], row["payload"], row["payload_digest"]) == (None, b"hello", hashlib.sha256(b"hello").hexdigest())
