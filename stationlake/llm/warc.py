"""WARC archives with an index that is written first and read through.

Every task writes one archive of gzip members under a name of its own and
returns where each record lies. The index of offsets, lengths, URLs and
digests is stored as a table; readers select records there, sort them by
place and fetch neighbouring ones with one ranged read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX_SCHEMA = "page_id long, url string, file string, offset long, length long, payload_digest string"
RECORD_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
GAP_BYTES = 64 << 10  # ranges that are nearer are read as one
RANGE_BYTES = 8 << 20


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, when: str) -> tuple[str, bytes]:
    """The payload's digest and the record as one gzip member. A revisit keeps only the HTTP headers."""
    digest, revisit = _digest(payload), refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Target-URI: {quote(url or '', safe='%/:=&?~#+!$,;@()*[]' + chr(39))}", f"WARC-Date: {when}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return digest, gzip.compress("\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n", 6, mtime=0)


def _headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line), rest


def parse_record(member: bytes) -> tuple[dict[str, str], int, bytes]:
    """A record's WARC headers, the length that its HTTP headers give, and its payload (empty for a revisit)."""
    warc, rest = _headers(gzip.decompress(member))
    http, payload = _headers(rest[:int(warc["Content-Length"])])
    return warc, int(http["Content-Length"]), payload


def write_archives(pages: DataFrame, folder: str, when: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write one record for each row of ``pages`` (page_id, url, html) and return the stored index.

    Of equal payloads of at least ``least_bytes`` bytes the smallest page_id
    is the response and the others revisit it; shorter payloads are all
    responses. A null html is an empty payload. Rows that repeat the smallest
    page_id, and groups without any page_id, are responses. A task that runs
    again writes a new file, and the index names only files of tasks that
    ended well. ``folder`` must be new and visible to every executor.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"))
    # Only payloads that occur again need a first page, so this side stays small.
    first = keyed.where(F.octet_length(payload) >= least_bytes).groupBy("digest").agg(
        F.max("digest").alias("same"), F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("digest", "n")
    rows = keyed.join(first, F.col("digest") == F.col("same"), "left").select(
        "page_id", "url", "html", F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(
            F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/archives", recursive=True)
        name, at, out = f"archives/{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                found = []
                for r in batch.to_pylist():
                    out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                    digest, data = _record(r["page_id"], r["url"], (r["html"] or "").encode(), r["refers_to"], when)
                    out.write(data)
                    found.append((r["page_id"], r["url"], name, at, len(data), digest))
                    at += len(data)
                if found:
                    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)],
                        names=["page_id", "url", "file", "offset", "length", "payload_digest"])
        finally:
            if out:
                out.close()

    rows.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _ranges(places: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Runs of sorted (offset, length) that one read fetches."""
    run: list[tuple[int, int]] = []
    for offset, length in places:
        if run and (offset - sum(run[-1]) > GAP_BYTES or offset + length - run[0][0] > RANGE_BYTES):
            yield run
            run = []
        run.append((offset, length))
    if run:
        yield run


def read_members(store: fs.FileSystem, path: str, places: list[tuple[int, int]]) -> Iterator[bytes]:
    """The compressed records at sorted (offset, length) places of a file."""
    with store.open_input_file(path) as file:
        for run in _ranges(places):
            data = file.read_at(sum(run[-1]) - run[0][0], run[0][0])
            yield from (data[o - run[0][0]:o - run[0][0] + n] for o, n in run)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` (all or a selection of it) names, read back from the archives of ``folder``.

    One row per record: page_id, payload_bytes, payload_digest, record_type
    and refers_to. A response whose payload does not have its stated digest
    raises an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows, found, start = batch.to_pylist(), [], 0
            while start < len(rows):
                stop = next((i for i in range(start, len(rows)) if rows[i]["file"] != rows[start]["file"]), len(rows))
                part = rows[start:stop]
                members = read_members(store, f"{root}/{part[0]['file']}", [(r["offset"], r["length"]) for r in part])
                for r, member in zip(part, members, strict=True):
                    warc, size, payload = parse_record(member)
                    digest, kind = warc["WARC-Payload-Digest"].removeprefix("sha1:"), warc["WARC-Type"]
                    if kind == "response" and _digest(payload) != digest:
                        raise ValueError(f"damaged record at {r['offset']} in {r['file']}")
                    source = warc.get("WARC-Refers-To")
                    found.append((r["page_id"], size, digest, kind, int(source[10:-1]) if source else None))
                start = stop
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            columns = zip(*found, strict=True) if found else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    places = index.select("page_id", "file", "offset", "length")
    # Ranges of places rather than whole files, so that one large archive is read by several tasks.
    return (places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(read, RECORD_SCHEMA))
