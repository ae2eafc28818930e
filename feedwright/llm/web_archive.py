"""Write web pages as WARC archives and read them back through a two-level capture index.

Archives hold one gzip member per record. The index sorts captures by their URL with the host
reversed, cuts the sorted lines into compressed blocks, and keeps a sparse directory with the first
key of each block. A lookup searches the directory, reads that one block, and then reads only the
bytes of the record.
"""

from __future__ import annotations

import zlib
from base64 import b32encode
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha1
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.session import checkpoint

#: Index lines in a block.
BLOCK = 256
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """The URL in sort order: host labels reversed and comma-separated, then path and query."""
    try:
        parts = urlsplit((url or "").strip())
        host = parts.netloc.rpartition("@")[2].lower()
    except ValueError:
        return quote(url or "")
    name, _, port = host.partition(":")
    tail = quote((parts.path or "/") + (f"?{parts.query}" if parts.query else ""), safe="/?&=%:;,+@~!*'()")
    return quote(",".join(reversed(name.split("."))) + (f":{port}" if port else ""), safe=",:") + ")" + tail


def capture_key(url: str | None, page_id: int | None) -> str:
    """What a capture is sorted and found by. Spaces sort before all characters of a URL key."""
    return f"{url_key(url)} {'-' if page_id is None else f'{page_id:020d}'}"


def _record(page_id: int | None, url: str | None, payload: bytes, response: int | None, date: str) -> bytes:
    """One WARC record; a revisit (`response` given) keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if response is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if response is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=chr(37) + '/:?#[]@!$&()*+,;=~')}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{b32encode(sha1(payload).digest()).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if response is not None:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{response}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(5, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def parse_record(data: bytes) -> dict:
    """Header fields of a WARC record and its payload; `payload` is None in a revisit."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    return fields | {"payload_bytes": length, "payload": payload if fields["WARC-Type"] == "response" else None}


@lru_cache(maxsize=32)
def _opened(path: str):
    files, name = FileSystem.from_uri(path)
    return files.open_input_file(name)


def _read(path: str, offset: int, length: int) -> bytes:
    """Only these bytes of a file in any store that pyarrow reads."""
    file = _opened(path)
    file.seek(offset)
    return file.read(length)


def _created(path: str):
    files, name = FileSystem.from_uri(path)
    files.create_dir(name.rpartition("/")[0], recursive=True)
    return files.open_output_stream(name, compression=None)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of `pages` (page_id, url, html); returns key, file, offset and length.

    Of equal payloads of at least `min_bytes` bytes, the one with the largest page_id is a response
    and the others revisit it; smaller ones are all responses. A null html is an empty payload; rows
    without a page_id are responses. Each run of a task writes a file of its own, so a repeated task
    never touches one that others refer to.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    largest = rows.where(F.octet_length("html") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("first_id"))
    known = rows.join(largest, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") != F.col("first_id"), F.col("first_id")).alias("response")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, file, offset = f"{folder}/pages-{uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            found = []
            for page_id, url, html, response in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                page_id, response = (None if i is None else int(i) for i in (page_id, response))
                data = _gzip(_record(page_id, url, html.encode("utf-8", "surrogatepass"), response, date))
                file = file or _created(path)
                file.write(data)
                found.append((capture_key(url, page_id), path, offset, len(data)))
                offset += len(data)
            yield pd.DataFrame(found, columns=["key", "file", "offset", "length"])
        if file:
            file.close()

    return checkpoint(known.mapInPandas(write, "key string, file string, offset long, length long"))


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Index the captures in sorted parts; returns each part's first key, file and directory position."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines, directory, path, file, offset = [], [], f"{folder}/captures-{uuid4().hex}.idx", None, 0

        def put(block: list[str]) -> None:
            nonlocal file, offset
            data = zlib.compress("\n".join(block).encode())
            file = file or _created(path)
            file.write(data)
            directory.append(f"{block[0].partition(chr(9))[0]}\t{offset}\t{len(data)}")
            offset += len(data)

        for batch in batches:
            lines += ["\t".join(map(str, row)) for row in batch.itertuples(index=False)]
            while len(lines) >= BLOCK:
                put(lines[:BLOCK])
                del lines[:BLOCK]
        if lines:
            put(lines)
        if file:
            data = zlib.compress("\n".join(directory).encode())
            file.write(data)
            file.close()
            yield pd.DataFrame({"first_key": [directory[0].partition("\t")[0]], "file": [path], "offset": [offset], "length": [len(data)]})

    ordered = captures.select("key", "file", "offset", "length").repartitionByRange("key").sortWithinPartitions("key")
    return checkpoint(ordered.mapInPandas(write, "first_key string, file string, offset long, length long"))


@lru_cache(maxsize=4)
def _lines(path: str, offset: int, length: int) -> tuple[list[str], list[list[str]]]:
    """A block or directory: its keys, and the values beside them."""
    rows = [line.split("\t") for line in zlib.decompress(_read(path, offset, length)).decode().split("\n")]
    return [r[0] for r in rows], [r[1:] for r in rows]


def look_up(wanted: DataFrame, index: DataFrame) -> DataFrame:
    """Read the captures of `wanted` (url, page_id) back from the archives.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to for each row that the
    index has, once for each equal capture key there. The first keys of the index parts, one per
    partition, go to every task; a part's directory and blocks are read only where they are needed.
    """
    parts = sorted(tuple(r) for r in index.collect())
    first = [p[0] for p in parts]

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [None if pd.isna(i) else int(i) for i in batch["page_id"]]
            keys = [capture_key(url, i) for url, i in zip(batch["url"], ids, strict=True)]
            yield pd.DataFrame({"key": keys, "part": [max(0, bisect_left(first, k) - (k not in first)) for k in keys]})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, part in batch.itertuples(index=False):
                directory, blocks = _lines(*parts[part][1:])
                keys, captures = _lines(parts[part][1], *map(int, blocks[max(0, bisect_right(directory, key) - 1)]))
                at = bisect_left(keys, key)
                if at < len(keys) and keys[at] == key:
                    file, offset, length = captures[at]
                    record = parse_record(zlib.decompress(_read(file, int(offset), int(length)), 31))
                    own, refers = (record.get(k, "").removeprefix("<urn:page:").removesuffix(">") for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    digest = record["WARC-Payload-Digest"].removeprefix("sha1:")
                    found.append((int(own) if own else None, record["payload_bytes"], digest, record["WARC-Type"], int(refers) if refers else None))
            out = pd.DataFrame(found, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
            yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    routed = wanted.select(F.col("page_id").cast("long"), "url").mapInPandas(route, "key string, part int")
    near = routed.repartitionById(max(1, len(parts)), F.col("part")).sortWithinPartitions("key")
    return near.mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
