"""Web pages as WARC archives, and archives back as rows.

Each record is a gzip member of its own, so readers can start at any record.
Pages with equal payloads are stored once: one record is the response, the
others are revisits that name it.

Every task writes files under names of its own and reports them as rows of a
manifest.  The manifest is written to the shared folder when all tasks are
done, and only files that it names count: what a lost or repeated task has
left behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.session import ensure_checkpoint_dir, shared_dir

REVISIT_BYTES = 1000
FILE_BYTES = 1_000_000_000
BATCH_BYTES = 16_000_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"


def _open_uri(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        uri = "file:///" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(key: int | str | None, url: str | None, payload: bytes, refers_to: int | str | None, date: str) -> bytes:
    """One WARC record as a gzip member, named by its key or, without one, by
    a random UUID.  A revisit keeps the HTTP header of
    its page, which tells the payload's length, and leaves out the payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if key is None else f"<urn:page:{key}>",
              "WARC-Date": date, "Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": _sha1(payload)}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe=":/?#[]@!$&'()*+,;=%-._~")
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    fields |= {"WARC-Block-Digest": _sha1(block), "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + END, 6, mtime=0)


def _members(stream: BinaryIO, chunk: int = 1 << 18) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream, each as the pieces it decompresses to."""
    rest = stream.read(chunk)

    def pieces() -> Iterator[bytes]:
        nonlocal rest
        inflate = zlib.decompressobj(wbits=31)
        while not inflate.eof:
            if not rest:
                raise EOFError("the archive ends within a record")
            yield inflate.decompress(rest)
            rest = inflate.unused_data or stream.read(chunk)

    while rest:
        yield pieces()


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """Each record's fields (names in lower case), its block, framed by its
    content length, and whether the block has the digest that its record
    names."""
    for member in _members(stream):
        data = bytearray()
        for piece in member:
            data += piece
        head, _, body = bytes(data).partition(END)
        version, *lines = head.decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError("not a WARC record")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length = int(fields["content-length"])
        if body[length:] != END:
            raise ValueError(f"{fields.get('warc-record-id')}: the block does not end where its length says")
        yield fields, body[:length], fields.get("warc-block-digest", _sha1(body[:length])) == _sha1(body[:length])


def _page_key(urn: str | None) -> int | None:
    return int(urn.strip("<>").rpartition(":")[2]) if urn and urn.startswith("<urn:page:") else None


def write_warc(pages: DataFrame, folder: str | None = None, key: str = "page_id", url: str = "url", html: str = "html",
               date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every row of `pages` as a WARC record and return the manifest
    (path, records, bytes).

    The payload is the html in UTF-8; NULL is empty.  Among equal payloads of
    at least 1000 bytes the row with the largest key is the response, which
    the others revisit.  A NULL url leaves out its field.  A row with a NULL
    key is a response of its own without a page number.  `folder` is a URI that all executors reach; by default a new one
    under the session's shared folder."""
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    folder = f"{folder or shared_dir(spark)}/warc-{uuid.uuid4().hex}"
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    digests = rows.select("key", F.sha1("html").alias("digest"), F.octet_length("html").alias("n")).where(f"n >= {REVISIT_BYTES}")
    repeated = digests.groupBy("digest").agg(F.max("key").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = (digests.drop("n").join(repeated.drop("n"), "digest").where("key != refers_to")
                .groupBy("key", "digest").agg(F.max("refers_to").alias("refers_to")))
    planned = (rows.withColumn("digest", F.sha1("html")).join(revisits, ["key", "digest"], "left")
               # As strings, since pandas turns whole numbers next to NULLs into floats.
               .select(F.col("key").cast("string"), "url", "html", F.col("refers_to").cast("string")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        system, root = _open_uri(folder)
        system.create_dir(root, recursive=True)
        out, files = None, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None or files[-1][2] >= FILE_BYTES:
                    if out:
                        out.close()
                    name = f"{task.partitionId():05d}-{task.taskAttemptId()}-{len(files)}.warc.gz"
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                    files.append([f"{folder}/{name}", 0, 0])
                data = record(row.key, row.url, row.html.encode("utf-8", "replace"), row.refers_to, date)
                out.write(data)
                files[-1][1] += 1
                files[-1][2] += len(data)
        if out:
            out.close()
        yield pd.DataFrame(files, columns=["path", "records", "bytes"])

    return planned.mapInPandas(write, "path string, records long, bytes long").checkpoint()


def read_warc(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives named in column `path`, one task a file,
    read from front to back with one record in memory at a time.

    Returns (page_id, url, record_type, refers_to, payload_bytes,
    payload_digest, intact, payload).  Length and digest (bare lower-case hex
    SHA-1) are those of the full payload, for revisits too; payload is NULL
    for revisits and where `payloads` is false.  intact: the block and the
    payload have the digests that their record names."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "intact", "payload"]
        rows, size = [], 0
        for path in (p for batch in batches for p in batch["path"]):
            system, name = _open_uri(path)
            with system.open_input_stream(name, compression=None) as stream:
                for fields, block, intact in read_records(stream):
                    http, _, payload = block.partition(END)
                    named = fields.get("warc-payload-digest", "")
                    revisit = fields["warc-type"] == "revisit"
                    if revisit:
                        length = next(int(v) for k, _, v in (x.partition(b":") for x in http.split(b"\r\n"))
                                      if k.lower() == b"content-length")
                    else:
                        length, intact = len(payload), intact and named == _sha1(payload)
                    rows.append((_page_key(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
                                 _page_key(fields.get("warc-refers-to")), length,
                                 base64.b32decode(named.partition(":")[2]).hex(), intact,
                                 payload if payloads and not revisit else None))
                    size += len(block) if payloads else 200
                    if size > BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)
                        rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns, dtype=object)

    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
              "intact boolean, payload binary")
    paths = files.select("path")
    return paths.repartition(max(1, paths.count()), "path").mapInPandas(read, schema)
