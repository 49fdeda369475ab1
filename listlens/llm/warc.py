"""WARC archives of web pages, written and read as rows of record id and chunk number.

A payload is cut into chunks, so no step after the cut holds a whole record. Each chunk
becomes a WARC record of its own, as the format's record segmentation has it: the first
is a `response`, the others are `continuation` records that name it. SHA-256 digests are
carried from chunk to chunk. A payload that occurred before becomes a `revisit` record.

The archives are written by Spark's text writer, whose commit protocol leaves whole files
only, to any file system that Spark can write to; they are gzip files.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
#: Smaller payloads are stored each time, as a revisit record saves nothing.
LEAST_REVISIT_BYTES = 100

_VERSION = b"WARC/1.1\r\n"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_RECORD_ID = re.compile(rb"<urn:page:(-?\d+)(?::(\d+))?>")


def _record_id(page_id: int, chunk: int = 0) -> str:
    return f"<urn:page:{page_id}:{chunk}>" if chunk else f"<urn:page:{page_id}>"


def chunker(chunk_bytes: int = CHUNK_BYTES) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut payloads into rows of record id and chunk number.

    Takes page_id, url, payload (binary) and refers_to. Gives page_id, url, refers_to,
    chunk (from 0), last, data, n_bytes and digest: size and SHA-256 (bare hex) of the
    payload up to the end of the chunk. An empty payload has one empty chunk, and so has
    one that refers to another page, whose data stay there.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("refers_to", pa.int64()), ("chunk", pa.int64()), ("last", pa.bool_()),
        ("data", pa.binary()), ("n_bytes", pa.int64()), ("digest", pa.string())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            ids, urls, _, others = (column.to_pylist() for column in batch.columns)
            for page_id, url, payload, refers_to in zip(ids, urls, batch.column(2), others, strict=True):
                view = memoryview(payload.as_buffer())
                digest = hashlib.sha256()
                if refers_to is not None:
                    digest.update(view)
                    rows.append((page_id, url, refers_to, 0, True, b"", len(view), digest.hexdigest()))
                    continue
                for chunk, start in enumerate(range(0, max(1, len(view)), chunk_bytes)):
                    data = view[start : start + chunk_bytes]
                    digest.update(data)
                    end = start + len(data)
                    rows.append((page_id, url, None, chunk, end == len(view), data.tobytes(), end, digest.hexdigest()))
                    held += len(data)
                    if held >= 4 * chunk_bytes or len(rows) >= 5000:
                        yield _batch(rows, schema)
                        rows, held = [], 0
        if rows:
            yield _batch(rows, schema)

    return cut


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema.names)


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk as the bytes of a WARC record, without the last line end."""
    for batch in batches:
        records = []
        for row in batch.to_pylist():
            revisit, first = row["refers_to"] is not None, row["chunk"] == 0
            block = _HTTP * first + (b"" if revisit else row["data"])
            url = re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", row["url"] or "")
            kind = "revisit" if revisit else "response" if first else "continuation"
            head = [
                f"WARC-Type: {kind}", f"WARC-Record-ID: {_record_id(row['page_id'], row['chunk'])}", "WARC-Date: 1970-01-01T00:00:00Z",
                f"WARC-Target-URI: {url}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
                f"WARC-Payload-Digest: sha256:{row['digest']}", f"WARC-Payload-Length: {row['n_bytes']}"]
            if revisit:
                head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_record_id(row['refers_to'])}"]
            elif not (first and row["last"]):
                head.append(f"WARC-Segment-Number: {row['chunk'] + 1}")
                head += [] if first else [f"WARC-Segment-Origin-ID: {_record_id(row['page_id'])}"]
            records.append(_VERSION + "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n")
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])


def with_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Add refers_to: the smallest page_id with the same payload, if that is another page.

    Null for payloads of less than least_bytes. Only digests are grouped, and only the
    pages that repeat one are joined back.
    """
    digests = pages.where(F.octet_length("payload") >= least_bytes).select("page_id", F.sha2("payload", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeats = digests.join(firsts, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()
    return pages.join(repeats, "page_id", "left")


def write_archives(pages: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write pages to gzip WARC files in a new folder.

    pages: page_id (unique), url, html (string or binary; null is empty). Rows without a
    page_id can't be named and are left out. The chunks of a page follow each other in a file.
    """
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    cut = chunker(chunk_bytes)
    # The writer ends each row with a line end, the second that closes a record.
    with_revisits(pages).select("page_id", "url", "payload", "refers_to").mapInArrow(
        lambda batches: _records(cut(batches)), "value binary").select(F.col("value").cast("string").alias("value")).write.option(
        "lineSep", "\r\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def _whole_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """Headers and block of each record, from text cut wherever a version line stands.

    Such a line may also stand inside a block, whose declared length tells.
    """
    for piece in pieces:
        if not piece:
            continue
        head, _, block = piece.partition(b"\r\n\r\n")
        headers = dict(line.split(b": ", 1) for line in head.split(b"\r\n"))
        size = int(headers[b"Content-Length"])
        parts, have = [block], len(block)
        while have < size + 4:
            parts.append(_VERSION + next(pieces))
            have += len(parts[-1])
        yield headers, b"".join(parts)[:size]


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("page_id", pa.int64()), ("chunk", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("data", pa.binary()), ("n_bytes", pa.int64()), ("digest", pa.string())])
    rows, held = [], 0
    for headers, block in _whole_records(x.as_py() for batch in batches for x in batch.column(0)):
        page_id, chunk = _RECORD_ID.fullmatch(headers[b"WARC-Record-ID"]).groups()
        refers_to = headers.get(b"WARC-Refers-To")
        rows.append((
            int(page_id), int(chunk or 0), headers[b"WARC-Target-URI"].decode(), headers[b"WARC-Type"].decode(),
            int(_RECORD_ID.fullmatch(refers_to)[1]) if refers_to else None, block if chunk else block.partition(b"\r\n\r\n")[2],
            int(headers[b"WARC-Payload-Length"]), headers[b"WARC-Payload-Digest"].decode().removeprefix("sha256:")))
        held += len(block)
        if held >= 4 * CHUNK_BYTES or len(rows) >= 5000:
            yield _batch(rows, schema)
            rows, held = [], 0
    if rows:
        yield _batch(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of archives that write_archives wrote, a row for each chunk.

    Returns page_id, chunk, url, record_type (response, continuation or revisit),
    refers_to, data (empty for revisits), and n_bytes and digest of the payload up to the
    end of the chunk, as stored.
    """
    lines = spark.read.option("lineSep", _VERSION.decode()).text(path).select(F.col("value").cast("binary").alias("value"))
    return lines.mapInArrow(
        _parse, "page_id bigint, chunk bigint, url string, record_type string, refers_to bigint, data binary, n_bytes bigint, digest string")


def _summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the chunks of each payload as they come."""
    schema = pa.schema([
        ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    current, digest, size, rows = None, hashlib.sha256(), 0, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["chunk"] == 0:
                if current:
                    rows.append(current)
                digest, size = hashlib.sha256(), 0
            digest.update(row["data"])
            size += len(row["data"])
            if row["record_type"] == "revisit":
                current = (row["page_id"], row["n_bytes"], row["digest"], "revisit", row["refers_to"])
            elif (size, digest.hexdigest()) != (row["n_bytes"], row["digest"]):
                raise ValueError(f"page {row['page_id']}: chunk {row['chunk']} is missing or damaged")
            else:
                current = (row["page_id"], size, digest.hexdigest(), "response", None)
        if len(rows) >= 5000:
            yield _batch(rows, schema)
            rows = []
    if current:
        yield _batch([*rows, current], schema)


def payload_summary(records: DataFrame) -> DataFrame:
    """One row per page of read_archives: its size, digest and record type.

    Sizes and digests of responses are computed from the chunks read and compared with
    the stored ones; a missing or damaged chunk is an error. Those of revisits are the
    stored ones of the payload that they refer to. The rows must be as read_archives gives
    them, where the chunks of a page follow each other.
    """
    return records.select("page_id", "chunk", "record_type", "refers_to", "data", "n_bytes", "digest").mapInArrow(
        _summarise, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")
