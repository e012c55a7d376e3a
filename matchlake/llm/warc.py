"""Write web pages as WARC archives and read them back.

Records are sorted by page id and cut into shards at fixed ids, so the same pages give
the same archives.  A task writes its files under temporary names that hold the attempt;
only files that the manifest of finished tasks lists are renamed, so a lost executor or a
second attempt leaves no half file behind a final name.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.staging import stage

#: A file is closed once its compressed size reaches this.
ROLL_BYTES = 64 * 2**20
#: Ids sampled for each shard border.
SAMPLE_PER_SHARD = 32
#: WARC-Date of every record, unless the caller knows when the pages were fetched.
DATE = "2000-01-01T00:00:00Z"

MANIFEST = "file string, temporary string, records long, bytes long"
RECORDS = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def digest(payload: bytes) -> str:
    """The payload digest that WARC headers carry: SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes | None, size: int, sha1: str, first: int | None, date: str) -> bytes:
    """One record.  Without a payload it revisits page ``first``; control characters in a URL are escaped."""
    name = "" if page_id is None else page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    kind = "revisit" if payload is None else "response"
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload or b'')}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if payload is None:
        head += [f"WARC-Refers-To: <urn:page:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + (payload or b"") + b"\r\n\r\n"


def _borders(spark: SparkSession, pages: DataFrame, shards: int) -> list[int]:
    """Page ids that cut the pages into about equal shards, from the ids of lowest hash."""
    sample = pages.select("page_id").where("page_id is not null").orderBy(F.xxhash64("page_id"), "page_id")
    ids = sorted(r["page_id"] for r in sample.limit(shards * SAMPLE_PER_SHARD).collect())
    return sorted({ids[i * len(ids) // shards] for i in range(1, shards)}) if ids else []


def write_archives(pages: DataFrame, folder: str, shards: int | None = None, roll_bytes: int = ROLL_BYTES, date: str = DATE) -> DataFrame:
    """Write ``pages`` (page_id, url, html) into new WARC files in ``folder``; return the manifest.

    ``folder`` must be shared by all executors.  The payload is the html in UTF-8; null
    counts as empty.  Of equal payloads the smallest page_id is stored, the others revisit
    it.  Rows that repeat a page are stored again.  No pages give no files.
    """
    spark = pages.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    borders = _borders(spark, pages, shards)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"), F.sha1(payload).alias("sha1"))
    # Which pages repeat another is settled from ids and digests alone.
    keys = rows.select("page_id", "sha1").distinct()
    firsts = keys.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    revisits = keys.join(firsts, "sha1").where(~F.col("page_id").eqNullSafe(F.col("first"))).select("page_id", "sha1", "first")

    @F.arrow_udf("int")
    def shard_of(ids: pa.Array) -> pa.Array:
        return pa.array([0 if i is None else bisect.bisect_right(borders, i) for i in ids.to_pylist()], pa.int32())

    run = uuid.uuid4().hex[:8]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        attempt = f"{run}-{TaskContext.get().taskAttemptId()}"
        out, done, shard, number = None, [], None, 0

        def close():
            if out:
                out.close()

        repeated, first = None, None
        for batch in batches:
            for row in batch.to_pylist():
                page = row["page_id"], row["sha1"]
                if row["payload"] is None:
                    repeated, first = page, row["first"]
                    continue
                if out is None or row["shard"] != shard or done[-1]["bytes"] >= roll_bytes:
                    close()
                    number = number + 1 if row["shard"] == shard else 0
                    shard = row["shard"]
                    name = f"pages-{run}-{shard:05d}-{number:05d}.warc.gz"
                    done.append({"file": name, "temporary": f"{name}.{attempt}.tmp", "records": 0, "bytes": 0})
                    out = store.open_output_stream(f"{root}/{done[-1]['temporary']}", compression=None)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                stored = None if page == repeated else row["payload"]
                data = packer.compress(record(row["page_id"], row["url"], stored, len(row["payload"]), row["sha1"], first, date)) + packer.flush()
                out.write(data)
                done[-1]["records"] += 1
                done[-1]["bytes"] += len(data)
        close()
        yield pa.RecordBatch.from_pylist(done, pa.schema([("file", pa.string()), ("temporary", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                # A repeated attempt finds the file renamed already.
                if store.get_file_info(f"{root}/{row['temporary']}").type != fs.FileType.NotFound:
                    store.move(f"{root}/{row['temporary']}", f"{root}/{row['file']}")
            yield batch

    # A row without a payload comes just before the page that it marks as a repetition, so
    # payloads move once, to their shard.
    sorted_rows = (
        rows.withColumn("first", F.lit(None).cast("long"))
        .unionByName(revisits.withColumns({"url": F.lit(None).cast("string"), "payload": F.lit(None).cast("binary")}))
        .withColumn("shard", shard_of("page_id"))
        .repartitionById(shards, "shard").sortWithinPartitions("shard", "page_id", "sha1", F.col("payload").isNotNull(), "url")
    )
    manifest = stage(sorted_rows.mapInArrow(write, MANIFEST), "warc-manifest")
    return stage(manifest.repartition(shards, "file").mapInArrow(publish, MANIFEST), "warc-published").drop("temporary")


def parse(data: Iterator[bytes]) -> Iterator[dict]:
    """The records in the chunks of one gzip-compressed archive."""
    unpacker, text = zlib.decompressobj(31), []
    for chunk in data:
        while chunk:
            text.append(unpacker.decompress(chunk))
            chunk = b""
            if unpacker.eof:
                chunk = unpacker.unused_data
                yield _parse_record(b"".join(text))
                unpacker, text = zlib.decompressobj(31), []


def _parse_record(data: bytes) -> dict:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def page(name: str) -> int | None:
        number = fields.get(name, "<urn:page:>")[10:-1]
        return int(number) if number else None

    out = {
        "page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "refers_to": page("WARC-Refers-To"),
        "payload": None, "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
    }
    if out["record_type"] == "response":
        if digest(payload) != out["payload_digest"] or len(payload) != out["payload_bytes"]:
            raise ValueError(f"page {out['page_id']}: the payload does not match its digest")
        out["payload"] = payload
    return out


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the archives that ``manifest`` lists, digests checked."""
    wanted = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as file:
                    rows, size = [], 0
                    for row in parse(iter(lambda: file.read(2**20), b"")):
                        rows.append(row)
                        size += len(row["payload"] or b"")
                        if size > 2**24 or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows, wanted)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, wanted)

    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("file").repartition(parts, "file").mapInArrow(read, RECORDS)
