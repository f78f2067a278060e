"""Web archives: deterministic sharded WARC files from a table of pages, and back.

Records are sorted by page and cut into shards of even size, exactly, wherever the page
numbers lie. Each task writes its shard
as files that are closed when their compressed size reaches a limit, first under
temporary names. A manifest then lists the files of the attempts that succeeded, and
only those get their final names, so a repeated or lost task leaves nothing behind
that a reader would see. The same pages give the same files, byte for byte.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone import session
from kerbstone.llm.common import read_table, stored
from kerbstone.operators.paging import running_totals
from kerbstone.operators.relational import sized_broadcast

REVISIT_BYTES = 1000
# Pages of a shard before compression, and a file after it: a shard makes several files.
SHARD_BYTES = 128 << 20
FILE_BYTES = 8 << 20
# Up to so many digests, 100 bytes each, are sent to every executor; more are joined by a shuffle.
BROADCAST_DIGESTS = 500_000
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 20


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip-compressed WARC record; a revisit names the response and leaves out the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    # A line break or blank would end the address early.
    target = re.sub(r"[\s%]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()),
                    url or f"urn:page:{page_id}")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {DATE}", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{_base32(payload)}", f"WARC-Block-Digest: sha1:{_base32(block)}",
        *([] if refers_to is None else [f"WARC-Refers-To: <urn:page:{refers_to}>",
                                        f"WARC-Profile: {PROFILE}"]),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def with_responses(pages: DataFrame) -> DataFrame:
    """``page_id, url, html`` and ``refers_to``, the page whose response holds an equal payload.

    Of equal payloads of at least 1000 bytes the largest page is the response. Null
    pages count as empty.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    long_ones = pages.where(F.octet_length("html") >= REVISIT_BYTES)
    shared = long_ones.groupBy(F.sha1("html").alias("digest")).agg(
        F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    digest = F.when(F.octet_length("html") >= REVISIT_BYTES, F.sha1("html"))
    # Where the shared digests are few, the payloads need not travel to meet them.
    shared = sized_broadcast(stored(shared, "digests"), BROADCAST_DIGESTS)
    return pages.withColumn("digest", digest).join(shared, "digest", "left").select(
        "page_id", "url", "html",
        F.when(F.col("response") != F.col("page_id"), F.col("response")).alias("refers_to"))


def _last_start(starts: list[int], value: Column) -> Column:
    """The place of the last of the ascending ``starts`` that is not above ``value``, by halving."""
    steps = [1 << i for i in reversed(range(len(starts).bit_length()))]
    known = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<long>")
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(-1), lambda at, step: F.when(
        F.get(known, at + step) <= value, at + step).otherwise(at))


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES,
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``page_id, url, html`` as WARC files into a new ``folder``; return its manifest.

    The manifest has ``file, records, bytes``. Null addresses become ``urn:page:<id>``.
    Rows that repeat a page_id are records of their own; rows with a null page_id are refused.
    """
    spark = pages.sparkSession
    if pages.where("page_id IS NULL").limit(1).count():
        raise ValueError("pages without page_id cannot be archived")
    size = F.coalesce(F.octet_length("html"), F.lit(0)) + 500
    shard = F.floor((F.col("upto") - F.col("total")) / shard_bytes)
    starts = [r[0] for r in running_totals(pages, "page_id", size).groupBy(shard.alias("shard")).agg(
        F.min("page_id").alias("first")).orderBy("shard").select("first").collect()]
    ordered = with_responses(pages).withColumn("shard", _last_start(starts, F.col("page_id"))).repartitionById(
        max(1, len(starts)), "shard").sortWithinPartitions("page_id", "url", "html")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/_temporary", recursive=True)
        written, out, shard, part = [], None, None, 0

        def close() -> None:
            out.close()
            written[-1]["bytes"] = size

        for batch in batches:
            for page_id, url, html, refers_to, of in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or of != shard or size >= file_bytes:
                    if out is not None:
                        close()
                    part, shard, size = (part + 1 if of == shard else 0), of, 0
                    temporary = f"_temporary/{uuid.uuid4().hex}"
                    written.append({"file": f"pages-{of:05d}-{part:05d}.warc.gz",
                                    "temporary": temporary, "records": 0})
                    out = store.open_output_stream(f"{root}/{temporary}", compression=None)
                data = record(page_id, url, html.encode(), refers_to)
                out.write(data)
                size += len(data)
                written[-1]["records"] += 1
        if out is not None:
            close()
        yield pa.RecordBatch.from_pylist(written, pa.schema([
            ("file", pa.string()), ("temporary", pa.string()), ("records", pa.int64()),
            ("bytes", pa.int64())]))

    # Storing the list settles which attempt of each task counts.
    listed = stored(ordered.mapInArrow(
        write, "file string, temporary string, records long, bytes long"), "archives")

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                temporary, final = f"{root}/{row['temporary']}", f"{root}/{row['file']}"
                # An earlier attempt of this task may have moved the file already.
                if store.get_file_info(temporary).type == fs.FileType.File:
                    store.move(temporary, final)
                elif store.get_file_info(final).size != row["bytes"]:
                    raise FileNotFoundError(temporary)
            yield batch.select(["file", "records", "bytes"])

    listed.mapInArrow(publish, "file string, records long, bytes long").write.json(
        f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("file string, records long, bytes long").json(f"{folder}/manifest")


def _members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The unpacked gzip members of a file, one at a time."""
    data = b""
    while data := data or stream.read(READ_BYTES):
        unpack, parts = zlib.decompressobj(wbits=31), []
        while not unpack.eof:
            parts.append(unpack.decompress(data))
            data = unpack.unused_data if unpack.eof else stream.read(READ_BYTES)
            if not data and not unpack.eof:
                raise EOFError("the archive ends inside a record")
        yield b"".join(parts)


def _parse(member: bytes) -> dict:
    head, rest = member.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    kind = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if _base32(block) != fields["WARC-Block-Digest"].removeprefix("sha1:") or (
            kind == "response" and _base32(payload) != digest):
        raise ValueError(f"{fields['WARC-Record-ID']}: the digest does not match")
    number = re.compile(r"\d+|-\d+")
    refers = fields.get("WARC-Refers-To")
    return {"page_id": int(number.findall(fields["WARC-Record-ID"].split(":")[-1])[0]),
            "url": fields["WARC-Target-URI"], "record_type": kind,
            "payload": payload if kind == "response" else None,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": base64.b32decode(digest).hex(),
            "refers_to": int(number.findall(refers.split(":")[-1])[0]) if refers else None}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all files in the manifest of ``folder``, with checked digests.

    A revisit has no payload of its own, but the size and digest of the full one.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("refers_to", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows: list[dict] = []
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for member in _members(stream):
                        rows.append(_parse(member))
                        if len(rows) == 100:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = read_manifest(spark, folder)
    return files.select("file").repartition(
        spark.sparkContext.defaultParallelism).mapInArrow(
        read, "page_id long, url string, record_type string, payload binary, payload_bytes long, "
              "payload_digest string, refers_to long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of a folder of tables and read the archives back."""
    archive = session.work_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), archive)
    return read_archives(spark, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
