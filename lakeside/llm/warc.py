"""Web archives: a deterministic sharded WARC writer with revisit records, and a reader."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import math
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.session import cut_lineage, new_output_dir, read_table

#: Shards of a small archive; larger ones get one for each `shard_bytes` of payload.
LEAST_SHARDS = 48
_RECORDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, file string"
_FILES = "file string, shard int, records bigint, bytes bigint"


def write_archive(
    pages: DataFrame,
    root: str,
    date: str = "1970-01-01T00:00:00Z",
    revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    shard_bytes: int = 1 << 30,
) -> DataFrame:
    """Write each row of `pages(page_id, url, html)` as a WARC record under `root`; returns the manifest.

    Equal pages give equal files, whatever the cluster. Records are sorted by
    payload digest and falling `page_id` and dealt into equal ranges of
    digests, a shard to a task. A shard's files roll over at `file_bytes`
    compressed. Each record is a gzip member of its own with new HTTP headers,
    payload and block digests. `date` is written as the time of capture.

    Of equal payloads of at least `revisit_bytes`, that with the largest
    `page_id` becomes a response and the others revisits that name it. Payloads
    whose copies would fill a shard alone are resolved beforehand, and their
    copies spread over all shards without the payload.

    A task writes under a temporary name and renames when a file is whole. The
    manifest, written last, names the files of the archive: readers go by it,
    so what a lost task leaves behind is never read. NULL html is an empty
    payload; a NULL `page_id` sorts lowest, NULL urls are written as empty.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select("page_id", "url", F.sha1(html).alias("digest"), F.octet_length(html).cast("bigint").alias("size"), html.alias("payload"))
    sizes = cut_lineage(
        records.groupBy("digest", "size").agg(F.max("page_id").alias("head"), F.count("*").alias("rows"))
    )
    total = sizes.agg(F.sum(F.col("size") * F.col("rows"))).first()[0] or 0
    shards = max(LEAST_SHARDS, math.ceil(total / shard_bytes))
    filling = (F.col("size") >= revisit_bytes) & (F.col("rows") > 1) & (F.col("size") * F.col("rows") > total / shards)
    hot = sizes.where(filling).select("digest", "head")
    # At most one payload for each shard can fill a shard, so this side is as small as the list of shards.
    known = F.broadcast(hot)
    revisit = F.col("head").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("head"))
    by_range = F.floor(F.conv(F.substring("digest", 1, 8), 16, 10).cast("bigint") * shards / 2**32)
    dealt = records.join(known, "digest", "left").select(
        F.when(revisit, F.pmod(F.xxhash64("page_id"), F.lit(shards))).otherwise(by_range).cast("int").alias("shard"),
        "page_id",
        "url",
        "digest",
        "size",
        F.when(revisit, F.lit(None)).otherwise(F.col("payload")).alias("payload"),
        F.when(revisit, F.col("head")).alias("refers_to"),
    )
    written = (
        dealt.repartitionById(shards, "shard")
        .sortWithinPartitions("digest", F.desc_nulls_last("page_id"), "url")
        .mapInArrow(lambda batches: _write_shard(batches, root, date, revisit_bytes, file_bytes), _FILES)
    )
    written.write.json(f"{root}/manifest")
    return read_manifest(spark, root)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The files of an archive: `file`, `shard`, `records` and compressed `bytes`."""
    return spark.read.schema(_FILES).json(f"{root}/manifest")


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The records of an archive, a row each; a payload that doesn't match its digest raises.

    Each file is read by a task of its own.
    """
    files = read_manifest(spark, root).select("file")
    return files.repartition(max(1, files.count())).mapInArrow(lambda batches: _read_files(batches, root), _RECORDS)


def _located(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root)


def _record_id(page_id: int | None, digest: str, url: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}')}>"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, record_id: str, date: str, fields: dict[str, object], block: bytes) -> bytes:
    """A whole record as a gzip member without a time stamp, so that equal records are equal bytes."""
    head = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": date, **fields}
    head |= {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


class _Files:
    """The files of one shard, written one after the other."""

    def __init__(self, root: str, date: str, file_bytes: int):
        self.store, self.root = _located(root)
        self.date, self.file_bytes = date, file_bytes
        self.out, self.count, self.done = None, 0, []

    def add(self, shard: int, record: bytes) -> None:
        if self.out and self.size + len(record) > self.file_bytes:
            self.close()
        if not self.out:
            self.name, self.shard = f"{shard:07d}-{self.count:05d}.warc.gz", shard
            self.part = f"{self.root}/.{self.name}.{uuid.uuid4().hex}"
            self.store.create_dir(self.root, recursive=True)
            self.out, self.records, self.size = self.store.open_output_stream(self.part, compression=None), 0, 0
            about = b"format: WARC File Format 1.1\r\n"
            info = {"WARC-Filename": self.name, "Content-Type": "application/warc-fields"}
            self._write(_record("warcinfo", _record_id(None, self.name, ""), self.date, info, about))
        self._write(record)
        self.records += 1

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def close(self) -> None:
        if self.out:
            self.out.close()
            self.store.move(self.part, f"{self.root}/{self.name}")
            self.done.append((self.name, self.shard, self.records, self.size))
            self.out, self.count = None, self.count + 1


def _write_shard(
    batches: Iterator[pa.RecordBatch], root: str, date: str, revisit_bytes: int, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    files = _Files(root, date, file_bytes)
    last, first_id = None, None
    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("shard", "page_id", "url", "digest", "size", "payload", "refers_to"))):
            shard, page_id, url, digest, size, payload, refers_to = (x.as_py() for x in row)
            url = " ".join((url or "").split())
            if payload is not None:
                if digest == last and size >= revisit_bytes:
                    payload, refers_to = None, first_id
                else:
                    last, first_id = digest, page_id
            fields = {
                "WARC-Target-URI": url,
                "Page-ID": page_id,
                "Payload-Length": size,
                "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
                "Content-Type": "application/http;msgtype=response",
            }
            http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
            kind = "response" if payload is not None else "revisit"
            if payload is None:
                fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                fields["Refers-To-Page-ID"] = refers_to
            files.add(shard, _record(kind, _record_id(page_id, digest, url), date, fields, http + (payload or b"")))
    files.close()
    if files.done:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*files.done)], ["file", "shard", "records", "bytes"]).cast(
            pa.schema([("file", pa.string()), ("shard", pa.int32()), ("records", pa.int64()), ("bytes", pa.int64())])
        )


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record was expected, not {line[:40]!r}")
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            head[name] = value
        block = stream.read(int(head["Content-Length"]))
        if len(block) != int(head["Content-Length"]) or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"the record {head.get('WARC-Record-ID')} is cut off")
        yield head, block


def _read_files(batches: Iterator[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    store, folder = _located(root)
    names = [x.split()[0] for x in _RECORDS.split(", ")]
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64()}
    schema = pa.schema([(x, kinds.get(x, pa.string())) for x in names])
    for batch in batches:
        for name in batch.column("file").to_pylist():
            rows = []
            with store.open_input_stream(f"{folder}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                for head, block in parse_records(stream):
                    if head["WARC-Type"] == "warcinfo":
                        continue
                    payload = block.partition(b"\r\n\r\n")[2]
                    digest = head["WARC-Payload-Digest"]
                    if head["WARC-Type"] == "response" and _digest(payload) != digest:
                        raise ValueError(f"the payload of {head['WARC-Record-ID']} in {name} doesn't match its digest")
                    ids = [int(head[k]) if k in head else None for k in ("Page-ID", "Refers-To-Page-ID")]
                    sha1 = base64.b32decode(digest.removeprefix("sha1:")).hex()
                    rows.append(
                        (ids[0], head["WARC-Target-URI"], int(head["Payload-Length"]), sha1, head["WARC-Type"], ids[1], name)
                    )
                    if len(rows) == 10_000:
                        yield _rows(rows, schema)
                        rows = []
            if rows:
                yield _rows(rows, schema)


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)


def run_archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Archive all of `pages` in the work folder, then read the archive's records back."""
    archive = new_output_dir(spark, "archive")
    write_archive(read_table(spark, root, "pages"), archive)
    return read_archive(spark, archive)
