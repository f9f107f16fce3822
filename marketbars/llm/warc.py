"""Web archives (WARC 1.1) compressed record by record with a shared Zstandard dictionary.

Every task writes one archive. A dictionary is trained on the first records of the archive and
stored in a skippable frame at its start; after it, each record is a frame of its own, so a reader
can start at any record. Pages with equal payloads are stored once: the page with the smallest
id as a response, the others as revisits that refer to it.

Archives are written through ``pyarrow.fs``, so the folder may be on any storage that all tasks
share. A task that is run again writes a new file; the list of archives names only files of tasks
that ended well.
"""

from __future__ import annotations

import base64
import hashlib
import io
import posixpath
import struct
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.text import utf8
from marketbars.session import materialize, new_run_dir

#: The skippable frame that holds a dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
TRAINING_BYTES = 4 * 1024 * 1024
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP headers of its page but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<{PAGE}{refers_to}>", "WARC-Profile": REVISIT}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archive(out: io.IOBase, records: Iterable[bytes]) -> None:
    """Write records to an archive; without enough records to train on it has no dictionary."""
    records, first, size = iter(records), [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= TRAINING_BYTES:
            break
    dictionary = None
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, first)
    except zstandard.ZstdError:
        compressor = zstandard.ZstdCompressor()
    else:
        compressor = zstandard.ZstdCompressor(dict_data=dictionary)
        data = dictionary.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data)
    for record in first:
        out.write(compressor.compress(record))
    for record in records:
        out.write(compressor.compress(record))


def _frames(source: io.IOBase, decompressor: zstandard.ZstdDecompressor) -> Iterator[bytes]:
    data = source.read(1 << 20)
    while data:
        frame, parts = decompressor.decompressobj(), []
        while data and not frame.eof:
            parts.append(frame.decompress(data))
            data = frame.unused_data or source.read(1 << 20)
        yield b"".join(parts)


def read_archive(source: io.IOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive."""
    start, dictionary = source.read(8), None
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_MAGIC:
        dictionary = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", start)[1]))
    else:
        source.seek(0)
    for record in _frames(source, zstandard.ZstdDecompressor(dict_data=dictionary)):
        head, _, rest = record.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, rest[: int(headers["Content-Length"])]


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def write_pages(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 0, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Archive every page under ``folder`` (by default a new one in the session's shared folder).

    Returns the list of archives: path and records. The payload is the page's html as UTF-8; null
    counts as empty. Payloads of fewer than ``min_revisit_bytes`` bytes are always stored. Of equal
    payloads the smallest page_id is stored; rows that repeat that id are stored as well, and so
    are rows without an id if no row with that payload has one. A null url leaves out the header.
    Other columns are ignored; an empty table gives no archives.
    """
    folder = folder or new_run_dir(pages.sparkSession, "archives")
    rows = pages.select("page_id", "url", utf8("html").alias("payload")).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    stored = F.col("page_id").eqNullSafe(F.col("first_id")) | (F.length("payload") < min_revisit_bytes)
    records = rows.join(first, "digest").select("page_id", "url", "payload", F.when(~stored, F.col("first_id")).alias("refers_to"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = 0

        def encoded() -> Iterator[bytes]:
            nonlocal count
            for batch in batches:
                for row in zip(*batch.columns):
                    count += 1
                    yield encode_record(*(value.as_py() for value in row), date)

        records = encoded()
        head = next(records, None)
        if head is None:
            return
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        with system.open_output_stream(posixpath.join(root, name), compression=None) as out:
            write_archive(out, (r for part in ([head], records) for r in part))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    return materialize(records.mapInArrow(run, "path string, records long"), "archive_list")


def read_pages(archives: DataFrame) -> DataFrame:
    """What the archives say about every page, one row per record.

    Returns page_id, payload_bytes, payload_digest (base32 SHA-1), record_type and refers_to. A
    response's length and digest are taken from its payload, a revisit's from its headers.
    """

    def number(uri: str | None) -> int | None:
        digits = (uri or "").strip("<>").removeprefix(PAGE)
        return int(digits) if digits else None

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string()}
        schema = pa.schema([*names.items(), ("record_type", pa.string()), ("refers_to", pa.int64())])
        for path in (p.as_py() for batch in batches for p in batch.column(0)):
            system, file = _open(path)
            rows = []
            with system.open_input_file(file) as source:
                for headers, block in read_archive(source):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size, digest = len(payload), payload_digest(payload)
                    if headers["WARC-Type"] == "revisit":
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    page, first = number(headers["WARC-Record-ID"]), number(headers.get("WARC-Refers-To"))
                    rows.append((page, size, digest, headers["WARC-Type"], first))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    # With a count of its own, the list is not merged into few tasks, however short it is.
    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(run, schema)
