"""Writing pages as WARC archives and reading them back.

Records are range-sorted by key, so the same pages always give the same files,
byte for byte. Each task writes one range and starts a new file when the
compressed size reaches a limit. A file is written under a temporary name and
renamed when complete; the manifest, written last, names the files that count.
A lost task is simply run again.

Pages with equal payloads are stored once: the one with the smallest key is a
``response``, the others ``revisit`` it. Headers and digests are made anew from
the payload. Each record is a gzip member of its own, as the format asks.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripyard.llm.batches import checkpointed, slices
from tripyard.sources.files import arrow_filesystem

# Payloads below this many bytes are always stored in full.
REVISIT_BYTES = 100
SHARD_BYTES = 64 << 20
FILE_BYTES = 16 << 20
# The tables hold no fetch times; every record carries this one unless told otherwise.
DATE = "1970-01-01T00:00:00Z"
# Keys sampled for each range of the sort.
SAMPLED_KEYS = 200


def _digests(pages: DataFrame, key: str, payload: str) -> DataFrame:
    data = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    return checkpointed(
        pages.select(F.col(key).alias("key"), F.sha2(data, 256).alias("digest"), F.octet_length(data).alias("size"))
    )


def _repeated(digests: DataFrame) -> DataFrame:
    """For every page that shares its payload with another: the key that has the response."""
    first = F.min(F.struct(F.col("key").isNull().alias("unkeyed"), "key"))
    groups = (
        digests.where(F.col("size") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("rows"), first.alias("first"))
        .where("rows > 1")
    )
    keys = digests.select("key", "digest").join(groups, "digest")
    return keys.select("key", "digest", F.col("first.key").alias("refers_to")).distinct()


def _ranges(digests: DataFrame, shard_bytes: int) -> list:
    """Keys that cut the pages into ranges of about ``shard_bytes``.

    They come from the keys with the smallest hashes, so they depend on the
    pages alone and not on how these are spread over tasks.
    """
    shards = 1 + (digests.agg(F.sum("size")).first()[0] or 0) // shard_bytes
    if shards == 1:
        return []
    sample = digests.where("key is not null").orderBy(F.xxhash64("key"), "key", "size").limit(SAMPLED_KEYS * shards)
    rows = sorted((r["key"], r["size"]) for r in sample.select("key", "size").collect())
    filled = np.cumsum([size for _, size in rows])
    at = np.searchsorted(filled, filled[-1] * np.arange(1, shards) / shards)
    return sorted({rows[i][0] for i in at.tolist()})


def _shard(cuts: list) -> Column:
    if not cuts:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("key")))


def record(kind: str, key, url: str | None, payload: bytes, digest: str, refers_to, number: int, date: str) -> bytes:
    """One WARC record with headers made from the payload; a revisit leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{json.dumps(key)} {digest} {number}")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:uuid:{name}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"Page-Key: {json.dumps(key)}",
    ]
    if url is not None:
        safe = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        lines.append(f"WARC-Target-URI: {safe}")
    if kind == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"Refers-To-Page-Key: {json.dumps(refers_to)}")
    return "\r\n".join(lines).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _packed(data: bytes) -> bytes:
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


class _Files:
    """Archive files of one range, each complete before it has its name."""

    def __init__(self, folder: str, limit: int):
        self.filesystem, self.folder = arrow_filesystem(folder)
        self.limit, self.number, self.stream, self.done = limit, 0, None, []

    def add(self, shard: int, data: bytes) -> None:
        if self.stream is None:
            self.name = f"pages-{shard:05d}-{self.number:05d}.warc.gz"
            self.draft = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.stream = self.filesystem.open_output_stream(self.draft, compression=None)
            self.bytes = self.records = 0
            self.number += 1
        self.stream.write(data)
        self.bytes += len(data)
        self.records += 1
        if self.bytes >= self.limit:
            self.close()

    def close(self) -> None:
        if self.stream is None:
            return
        self.stream.close()
        self.stream, target = None, f"{self.folder}/{self.name}"
        if self.filesystem.get_file_info(target).type == FileType.NotFound:
            self.filesystem.move(self.draft, target)
        else:  # another attempt of this task has written the same bytes
            self.filesystem.delete_file(self.draft)
        self.done.append((self.name, self.records, self.bytes))


def _write(folder: str, file_bytes: int, date: str):
    def run(batches):
        files, place, notes, given, number = _Files(folder, file_bytes), (), {}, set(), 0
        for batch in slices(batches, "payload"):
            columns = (batch.column(c).to_pylist() for c in ("shard", "key", "note", "url", "payload", "refers_to"))
            for shard, key, note, url, payload, refers_to in zip(*columns):
                if (key,) != place:
                    place, notes, given, number = (key,), {}, set(), 0
                if note is not None:
                    notes[note] = refers_to
                    continue
                payload = payload or b""
                digest = hashlib.sha256(payload).hexdigest()
                again = digest in notes and (notes[digest] != key or digest in given)
                given.add(digest)
                kind = "revisit" if again else "response"
                files.add(shard, _packed(record(kind, key, url, payload, digest, notes.get(digest), number, date)))
                number += 1
        files.close()
        names, records, sizes = zip(*files.done) if files.done else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(records, pa.int64()), pa.array(sizes, pa.int64())],
            names=["file", "records", "bytes"],
        )

    return run


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    shard_bytes: int = SHARD_BYTES,
    file_bytes: int = FILE_BYTES,
    date: str = DATE,
) -> DataFrame:
    """Write a record per page below ``folder`` and return the manifest.

    The manifest (``file``, ``records``, ``bytes``) is kept as Parquet in
    ``folder/manifest``. A null payload is an empty one. Rows that repeat a key
    and a payload of ``REVISIT_BYTES`` or more are one response and revisits of
    it. ``folder`` must be new and shared by all executors.
    """
    digests = _digests(pages, key, payload)
    shard = _shard(cuts := _ranges(digests, shard_bytes))
    notes = _repeated(digests).withColumnRenamed("digest", "note")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(payload).cast("binary").alias("payload"))
    # A page's notes come before it; pages that share a key are ordered by what they hold.
    sorted_rows = (
        rows.unionByName(notes, allowMissingColumns=True)
        .withColumn("shard", shard)
        .repartitionById(len(cuts) + 1, "shard")
        .sortWithinPartitions("key", F.col("note").isNull(), "note", "url", "payload")
    )
    filesystem, place = arrow_filesystem(folder)
    filesystem.create_dir(place, recursive=True)
    made = sorted_rows.mapInArrow(_write(folder, file_bytes, date), "file string, records long, bytes long")
    made.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def records_in(stream) -> Iterator[bytes]:
    """The records of an archive, one gzip member after the other."""
    left = b""
    while True:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            left = left or stream.read(1 << 20)
            if not left:
                if parts:
                    raise ValueError("the archive ends within a record")
                return
            parts.append(member.decompress(left))
            left = member.unused_data
        yield b"".join(parts)


def parse(data: bytes) -> dict:
    """A record's fields; the digests in its headers must fit its content."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    whole = fields["WARC-Type"] == "response"
    if hashlib.sha256(block).hexdigest() != fields["WARC-Block-Digest"].removeprefix("sha256:") or (
        whole and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest)
    ):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {
        "key": fields["Page-Key"],
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": fields.get("Refers-To-Page-Key"),
        "payload": payload if whole else None,
    }


RECORD = (
    "key string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, "
    "payload binary"
)
KEYS = ("key", "refers_to")


def read_archives(spark: SparkSession, folder: str, key_type: str = "long", payloads: bool = True) -> DataFrame:
    """The records of all files in the manifest, one row each.

    Columns: ``key``, ``url``, ``record_type``, ``payload_bytes``,
    ``payload_digest``, ``refers_to`` and, if asked for, ``payload`` (null for
    revisits). A damaged record fails the job and is named.
    """
    manifest = spark.read.parquet(f"{folder}/manifest").select("file")
    tasks = max(1, min(manifest.count(), 100_000))
    columns = RECORD if payloads else RECORD.removesuffix(", payload binary")
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def run(batches):
        filesystem, place = arrow_filesystem(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                held, size = [], 0
                with filesystem.open_input_stream(f"{place}/{name}", compression=None) as stream:
                    for data in records_in(stream):
                        held.append(parse(data))
                        size += len(data)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    read = manifest.repartition(tasks).mapInArrow(run, columns)
    # Keys stand in the headers as JSON values.
    plain = {c: F.get_json_object(F.concat(F.lit('{"k":'), c, F.lit("}")), "$.k").cast(key_type) for c in KEYS}
    return read.withColumns(plain)
