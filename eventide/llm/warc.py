"""Web archives (WARC 1.1) with a two-level index of captures.

Tasks write compressed archives, one gzip member per record, to a folder that executors share. Of pages
with the same payload one is stored in full and the others refer to it. Captures are then sorted by
reversed-host URL key and cut into compressed blocks; a sparse directory holds the first key of each
block. A lookup searches the directory, opens one block, searches it, and reads only the record's bytes.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.storage import new_folder, stored
from eventide.sources.tables import load

BLOCK_CAPTURES = 3000
LEAST_REVISIT = 100
WRITTEN = "2025-01-01T00:00:00Z"
CAPTURE = "url_key string, page_id long, path string, offset long, length long"


def url_key(url: str | None) -> str:
    """A URL with its host reversed, so that pages of one domain sort together: ``com,example)/path?query``."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url or ""
    rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + ")" + rest.lower()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has the payload's digest and size but not the payload."""
    target = "".join(c for c in url or "" if c > " ")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target}')}>",
        f"WARC-Date: {WRITTEN}", f"WARC-Target-URI: {target}", f"X-Page-ID: {'' if page_id is None else page_id}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}", f"X-Payload-Length: {len(payload)}"]
    body = payload
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"X-Refers-To-Page-ID: {refers_to}"]
        body = b""
    lines += ["Content-Type: text/html", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def read_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and content of one compressed record."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


def shared_file(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path for a location in shared storage (``file:``, ``hdfs:``, ``s3:`` and others)."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _archive_writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, sink, at = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            captures = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                page_id, url, html, refers_to = row
                member = gzip.compress(record_bytes(page_id, url, (html or "").encode(), refers_to), 5, mtime=0)
                if sink is None:
                    system, place = shared_file(path)
                    system.create_dir(place.rpartition("/")[0], recursive=True)
                    sink = system.open_output_stream(place, compression=None)
                sink.write(member)
                captures.append((url_key(url), page_id, path, at, len(member)))
                at += len(member)
            yield _captures(captures)
        if sink is not None:
            sink.close()
    return write


def _captures(rows: Iterable[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 5
    types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                      names=["url_key", "page_id", "path", "offset", "length"])


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return where each is.

    Of equal payloads of at least 100 bytes, the row with the smallest page_id is a response and the
    others revisit it. A retried task writes a new file; only files of finished tasks are listed.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("html"), F.sha2(html, 256).alias("digest"))
    firsts = (rows.filter(F.octet_length("html") >= LEAST_REVISIT).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    refers_to = F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))
    marked = rows.join(firsts, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))
    return stored(marked.mapInArrow(_archive_writer(folder), CAPTURE), "captures")


def _block_writer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def blocks(final: bool) -> Iterator[pa.RecordBatch]:
        while len(held) >= BLOCK_CAPTURES or final and held:
            rows = held[:BLOCK_CAPTURES]
            del held[:BLOCK_CAPTURES]
            packed = gzip.compress("\n".join(map(json.dumps, rows)).encode(), 6, mtime=0)
            yield pa.RecordBatch.from_pydict({"first_key": pa.array([rows[0][0]], pa.string()), "n_captures": pa.array(
                [len(rows)], pa.int64()), "block": pa.array([packed], pa.binary())})
    for batch in batches:
        held.extend(zip(*(c.to_pylist() for c in batch.columns), strict=True))
        yield from blocks(False)
    yield from blocks(True)


def index_captures(captures: DataFrame) -> DataFrame:
    """Compressed blocks of captures in key order: ``first_key``, ``n_captures`` and ``block``.

    The keys are sorted over all tasks. A table of ``first_key`` is the sparse directory.
    """
    in_order = captures.select("url_key", "page_id", "path", "offset", "length").sort("url_key", "page_id")
    return stored(in_order.mapInArrow(_block_writer, "first_key string, n_captures long, block binary"),
                  "capture-index")


def block_captures(block: bytes) -> list[list]:
    """The captures of one block: [url_key, page_id, path, offset, length]."""
    return [json.loads(line) for line in gzip.decompress(block).decode().splitlines()]


def lookup(index: DataFrame, url: str) -> list[tuple[dict[str, str], bytes]]:
    """All records of one URL: binary search in the directory and in its blocks, then range reads."""
    key = url_key(url)
    directory = sorted(r["first_key"] for r in index.select("first_key").distinct().toLocalIterator())
    low, high = max(0, bisect.bisect_left(directory, key) - 1), bisect.bisect_right(directory, key)
    records = []
    for row in index.filter(F.col("first_key").isin(directory[low:high])).toLocalIterator():
        captures = block_captures(row["block"])
        keys = [c[0] for c in captures]
        records += [read_record(_range(*c[2:])) for c in
                    captures[bisect.bisect_left(keys, key):bisect.bisect_right(keys, key)]]
    return records


def _range(path: str, offset: int, length: int) -> bytes:
    system, place = shared_file(path)
    with system.open_input_file(place) as file:
        return file.read_at(length, offset)


def _capture_reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.column(0).to_pylist():
            yield _captures(block_captures(block))


def _record_reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, file = None, None
    for batch in batches:
        rows = []
        for own, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own != path:
                system, place = shared_file(own)
                path, file = own, system.open_input_file(place)
            headers, body = read_record(file.read_at(length, offset))
            if headers["WARC-Type"] == "response" and (
                    f"sha256:{hashlib.sha256(body).hexdigest()}" != headers["WARC-Payload-Digest"]):
                raise ValueError(f"damaged record at {offset} of {own}")
            rows.append((int(headers["X-Page-ID"]) if headers["X-Page-ID"] else None,
                         int(headers["X-Payload-Length"]), headers["WARC-Payload-Digest"].removeprefix("sha256:"),
                         headers["WARC-Type"], int(headers["X-Refers-To-Page-ID"])
                         if "X-Refers-To-Page-ID" in headers else None))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_archives(index: DataFrame) -> DataFrame:
    """Every record that an index lists, read from its place: page_id, ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``refers_to``. A damaged record stops the job."""
    captures = index.select("block").mapInArrow(_capture_reader, CAPTURE)
    near = captures.repartitionByRange("path", "offset").sortWithinPartitions("path", "offset")
    return near.select("path", "offset", "length").mapInArrow(
        _record_reader, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, index the archives, and read every record back through the index.

    Null html counts as an empty payload and a null URL as an empty one. Rows that repeat a page_id are
    each archived, repeated rows as responses. An empty table gives an empty result.
    """
    pages = load(spark, data_dir, "pages")
    captures = write_archives(pages, new_folder(pages, "archives"))
    return read_archives(index_captures(captures))
