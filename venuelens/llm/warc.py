"""WARC archives of web pages, and random access to archives that lack it.

Crawlers often gzip a whole archive as one stream, which can only be read from its
start.  The normaliser inflates such a stream once, writes every record as a gzip
member of its own and notes each member's place in an index beside the archive.  Any
record can then be read alone, and one archive's records by many tasks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.tables import stored

CHUNK = 1 << 20
LEVEL = 3
ID = "urn:page:"
ARCHIVES = "archive string, records long"
INDEX = "archive string, offset long, length long, record_id string, record_type string"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def _storage(uri: str):
    """(file system, path) of a URI: local, or any store that Arrow can open."""
    from pyarrow import fs
    uri = re.sub(r"^file:/+", "/", uri)
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes,
                refers_to: int | None = None) -> bytes:
    """A response record, or a revisit record without payload if ``refers_to`` is given.

    A revisit keeps the HTTP header, whose Content-Length is the full payload's.
    """
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    uri = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{ID}{'' if page_id is None else page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {uri}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{ID}{refers_to}>", "WARC-Profile: "
                 "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC archives, each one gzip stream.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the smallest page_id
    is stored and the others refer to it.  A null html is an empty payload; rows that
    repeat a stored page_id, and equal payloads that only have null ids, are stored
    again.  Returns (archive, records) of the finished archives, which are the only ones
    to read: an attempt that was lost may leave a file that is not listed.
    """
    full = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary")
                        .alias("payload")).withColumn("sha", F.sha1("payload"))
    first = full.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("sha").agg(
        F.min("page_id").alias("first_id"))
    marked = full.join(first, "sha", "left").select("page_id", "url", "payload", F.when(
        F.coalesce(F.col("page_id") != F.col("first_id"), F.col("first_id").isNotNull()),
        F.col("first_id")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _storage(folder)
        name, records = f"{uuid.uuid4().hex}.warc.gz", 0
        deflate = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.astype({"page_id": "Int64", "refers_to": "Int64"}).itertuples():
                    out.write(deflate.compress(warc_record(
                        None if row.page_id is pd.NA else row.page_id, row.url, row.payload,
                        None if row.refers_to is pd.NA else row.refers_to)))
                    records += 1
            out.write(deflate.flush())
        if records:
            yield pd.DataFrame({"archive": [name], "records": [records]})

    store, root = _storage(folder)
    store.create_dir(root, recursive=True)
    return stored(marked.mapInPandas(write, ARCHIVES), "warc-written")


def _header(stream) -> dict[str, str]:
    """Header lines up to the empty line, or {} at the end of the stream."""
    found = {}
    while (line := stream.readline()) not in (b"", b"\r\n"):
        key, _, value = line.decode("utf-8", "replace").partition(":")
        found[key.strip().lower()] = value.strip()
    return found


def normalise_archives(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite each listed archive of ``source`` in ``target`` with one gzip member a record.

    Every archive is inflated once, in pieces of bounded size, whatever gzip members it
    had.  ``<archive>.index.json`` lists the new members, one JSON line each.  Returns
    the new archives like `write_archives`.
    """
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _storage(source)
        place, goal = _storage(target)
        for archive in (a for batch in batches for a in batch["archive"]):
            name, at, lines = f"{uuid.uuid4().hex}.warc.gz", 0, 0
            with store.open_input_stream(f"{root}/{archive}", compression=None) as raw, \
                    gzip.GzipFile(fileobj=raw) as stream, \
                    place.open_output_stream(f"{goal}/{name}", compression=None) as out, \
                    place.open_output_stream(f"{goal}/{name}.index.json") as index:
                while version := stream.readline():
                    head = _header(stream)
                    deflate, start = zlib.compressobj(LEVEL, zlib.DEFLATED, 31), at
                    text = version + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode()
                    at += out.write(deflate.compress(text + b"\r\n"))
                    left = int(head["content-length"]) + 4
                    while left:
                        part = stream.read(min(left, CHUNK))
                        if not part:
                            raise EOFError(f"{archive} ends within a record")
                        left -= len(part)
                        at += out.write(deflate.compress(part))
                    at += out.write(deflate.flush())
                    index.write(json.dumps({
                        "archive": name, "offset": start, "length": at - start,
                        "record_id": head.get("warc-record-id"),
                        "record_type": head.get("warc-type")}).encode() + b"\n")
                    lines += 1
            yield pd.DataFrame({"archive": [name], "records": [lines]})

    place, goal = _storage(target)
    place.create_dir(goal, recursive=True)
    spread = archives.repartition(max(1, archives.count()), "archive")
    return stored(spread.mapInPandas(rewrite, ARCHIVES), "warc-normalised")


def read_index(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the listed archives, from the indexes beside them."""
    lines = archives.sparkSession.read.schema(INDEX).option(
        "pathGlobFilter", "*.index.json").json(folder)
    return lines.join(archives.select("archive"), "archive", "left_semi")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read each record of ``index`` by its own member; see `RECORDS` for the columns.

    A revisit's payload is null; its size and digest are the full payload's.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _storage(folder)
        for batch in batches:
            for archive, members in batch.sort_values(["archive", "offset"]).groupby("archive"):
                rows = []
                with store.open_input_file(f"{root}/{archive}") as file:
                    for offset, length in zip(members["offset"], members["length"]):
                        rows.append(_parsed(gzip.decompress(file.read_at(int(length), int(offset)))))
                yield pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to",
                                                  "payload_bytes", "payload_digest", "payload"]
                                   ).astype({"page_id": "Int64", "refers_to": "Int64"})

    return index.mapInPandas(read, RECORDS)


def _parsed(record: bytes) -> tuple:
    stream = io.BytesIO(record)
    stream.readline()
    head = _header(stream)
    stream.readline()
    http = _header(stream)
    size = int(http["content-length"])
    page, first = (head.get(k, "").strip("<>").removeprefix(ID)
                   for k in ("warc-record-id", "warc-refers-to"))
    stored_here = head["warc-type"] == "response"
    return (int(page) if page else None, head.get("warc-target-uri"), head["warc-type"],
            int(first) if first else None, size,
            head["warc-payload-digest"].removeprefix("sha1:"),
            stream.read(size) if stored_here else None)
