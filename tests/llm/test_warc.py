"""WARC archives: what is written reads back, in chunks and with revisits."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from listlens.llm.warc import payload_summary, read_archives, write_archives
from listlens.sources.storage import run_folder


def summary(spark, pages, **options) -> dict:
    path = run_folder(spark, "test-warc")
    write_archives(pages, path, **options)
    return {r.page_id: tuple(r)[1:] for r in payload_summary(read_archives(spark, path)).collect()}


def expected(rows: list[tuple]) -> dict:
    first: dict = {}
    out = {}
    for page_id, html in sorted((i, (h or "").encode()) for i, _, h in rows):
        to = first.setdefault(html, page_id) if len(html) >= 100 else page_id
        out[page_id] = (len(html), hashlib.sha256(html).hexdigest(), "response" if to == page_id else "revisit", None if to == page_id else to)
    return out


# Made-up payloads: archive syntax inside a page, characters of several bytes, line ends.
ROWS = [
    (1, "http://a.example/", None), (2, None, ""), (3, "http://a.example/ü x\r\nWARC-Type: y", "é" * 5000), (4, "u", "é" * 5000), (-5, "u", "é" * 5000),
    (6, "u", "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40), (7, "u", "WARC/1.1\r\n"), (8, "u", "WARC/1.1\r\n"), (9, "u", "\r\n\r\n" * 60 + "WARC/1.1\r\n"),
    (10, "u", "\n" * 99), (11, "u", "\n" * 99), (12, "u", "\r" * 100), (13, "u", "\r" * 100),
]


@pytest.mark.parametrize("chunk_bytes", [7, 1000, 1 << 20])
def test_round_trip(spark, chunk_bytes):
    pages = spark.createDataFrame(ROWS, "page_id bigint, url string, html string").withColumn("data", F.lit("clash"))
    assert summary(spark, pages.repartition(3), chunk_bytes=chunk_bytes) == expected(ROWS)


def test_round_trip_of_the_test_pages(spark, tables):
    pages = spark.read.parquet(os.path.join(tables, "pages.parquet"))
    assert summary(spark, pages) == expected([(r.page_id, r.url, r.html) for r in pages.collect()])


def test_empty_table_and_a_missing_chunk(spark):
    pages = spark.createDataFrame(ROWS, "page_id bigint, url string, html string")
    assert summary(spark, pages.limit(0)) == {}
    path = run_folder(spark, "test-warc")
    write_archives(pages, path, chunk_bytes=1000)
    with pytest.raises(Exception, match="missing or damaged"):
        payload_summary(read_archives(spark, path).where("chunk != 2")).collect()


def test_records_follow_the_format(spark):
    path = run_folder(spark, "test-warc")
    write_archives(spark.createDataFrame([(1, "http://a.example/", "x" * 25)], "page_id bigint, url string, html string"), path, chunk_bytes=10)
    files = [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".gz")]
    data = b"".join(gzip.open(f).read() for f in files)
    for _ in range(3):
        head, _, rest = data.partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\nWARC-Type: ")
        size = int(head.partition(b"Content-Length: ")[2].partition(b"\r\n")[0])
        assert rest[size : size + 4] == b"\r\n\r\n"
        data = rest[size + 4 :]
    assert data == b""
