"""Web archives: writing pages, and normalising archives that are one gzip stream.

An archive compressed as a single stream can only be read from its start. The
normaliser inflates such a stream once and writes every record as a gzip member of
its own, with an index of the members' places beside it, so that any record can be
read alone.

Of pages with equal payloads of `least_repeat` bytes or more, the one with the
least id is stored whole; the others are `revisit` records that refer to it.

Each task writes files under names of its own and reports them in a table that is
stored before anyone reads on; files of a lost task are in no table. Archives are
closed at `archive_bytes` of payload.

Defined cases: a null page body is an empty payload; a null URL leaves out the
target header; rows that repeat both id and payload of a stored page are stored
whole as well; without pages there are no archives."""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.llm.storage import stored

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def page_record(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A WARC 1.1 record. A revisit keeps digest and length of the payload it leaves out."""
    revisit = refers_to is not None
    body = HTTP_HEAD if revisit else HTTP_HEAD + payload
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{page}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Refers-To", f"<urn:page:{refers_to}>" if revisit else None),
        ("WARC-Profile", PROFILE if revisit else None),
        ("X-Payload-Length", str(len(payload))),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(body))),
    ]
    head = "".join(f"{k}: {v}\r\n" for k, v in headers if v is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + body + b"\r\n\r\n"


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Headers, body and the record's own bytes, for each record of an inflated archive."""
    while first := stream.readline():
        if not first.strip():
            continue
        lines = [first]
        while (line := stream.readline()).strip():
            lines.append(line)
        headers = dict(x.decode("utf-8", "surrogatepass").rstrip("\r\n").split(": ", 1) for x in lines[1:])
        body = stream.read(int(headers["Content-Length"]))
        yield headers, body, b"".join(lines) + b"\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_repeat: int = 100, date: str = "2024-01-01T00:00:00Z", archive_bytes: int = 1 << 28) -> DataFrame:
    """Writes the pages to archives under `folder`, each one gzip stream, and lists
    them (`archive`)."""
    body = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), body.alias("payload"), F.sha2(body, 256).alias("digest"))
    repeats = (
        rows.where(F.octet_length("payload") >= least_repeat)
        .groupBy("digest").agg(F.min("page").alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    refers_to = F.when(F.col("page") != F.col("origin"), F.col("origin")).alias("refers_to")
    rows = rows.join(stored(repeats), "digest", "left").select("page", "url", "payload", "digest", refers_to)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = FileSystem.from_uri(folder)
        files.create_dir(top, recursive=True)
        records = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        while row := next(records, None):
            name, held = f"pages-{uuid.uuid4().hex}.warc.gz", 0
            with files.open_output_stream(f"{top}/{name}", compression=None) as out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1) as stream:
                while row:
                    stream.write(page_record(*row, date))
                    held += len(row[2])
                    row = next(records, None) if held < archive_bytes else None
            yield pa.record_batch([[f"{folder}/{name}"]], ["archive"])

    return stored(rows.mapInArrow(write, "archive string"))


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Rewrites each archive listed in `archive` beside it with one gzip member a
    record, and writes its index. Lists the results: `archive`, `index`."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            files, source = FileSystem.from_uri(path)
            stem = f"{path.removesuffix('.warc.gz')}-{uuid.uuid4().hex[:8]}"
            target, offset, index = FileSystem.from_uri(stem)[1], 0, []
            with files.open_input_stream(source, compression=None) as held, files.open_output_stream(f"{target}.warc.gz", compression=None) as out:
                for headers, _, record in read_records(gzip.GzipFile(fileobj=held)):
                    member = gzip.compress(record, compresslevel=4, mtime=0)
                    out.write(member)
                    index.append(f"{offset}\t{len(member)}\t{headers['WARC-Record-ID']}\n")
                    offset += len(member)
            with files.open_output_stream(f"{target}.idx", compression=None) as out:
                out.write("".join(index).encode())
            yield pa.record_batch([[f"{stem}.warc.gz"], [f"{stem}.idx"]], ["archive", "index"])

    return stored(_one_a_task(archives).mapInArrow(rewrite, "archive string, index string"))


def read_archives(archives: DataFrame, *, id_col: str = "page_id") -> DataFrame:
    """One row per record of normalised archives, each read by its place in the
    index: page id, `payload_bytes`, `payload_digest` (SHA-256), `record_type` and
    `refers_to`. A stored payload is measured, a revisit's is taken from its headers."""
    names = [id_col, "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, index in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            files, path = FileSystem.from_uri(archive)
            with files.open_input_stream(FileSystem.from_uri(index)[1], compression=None) as held:
                places = [line.split("\t") for line in held.read().decode().splitlines()]
            rows = []
            with files.open_input_file(path) as held:
                for offset, length, _ in places:
                    held.seek(int(offset))
                    record = zlib.decompress(held.read(int(length)), wbits=31)
                    rows += [_described(headers, body) for headers, body, _ in read_records(BytesIO(record))]
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = f"`{id_col}` long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return _one_a_task(archives).mapInArrow(read, schema)


def _described(headers: dict[str, str], body: bytes) -> tuple:
    page = int(headers["WARC-Record-ID"][10:-1])
    if headers["WARC-Type"] == "revisit":
        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
        return page, int(headers["X-Payload-Length"]), digest, "revisit", int(headers["WARC-Refers-To"][10:-1])
    payload = body.partition(b"\r\n\r\n")[2]
    return page, len(payload), hashlib.sha256(payload).hexdigest(), "response", None


def _one_a_task(archives: DataFrame) -> DataFrame:
    return archives.repartitionByRange(max(1, archives.count()), "archive")
