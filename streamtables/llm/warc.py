"""Web archives: writing pages as WARC records and reading them back.

Archives hold one gzip member for each record.  The reader goes through a file once,
unpacks it bit by bit, cuts records by their content length and checks their digests.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.common import stored, workers_ready
from streamtables.session import new_output_dir

BLOCK = 1 << 16
ARCHIVE_BYTES = 1 << 28  # a new archive begins beyond this size
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def digest_of(payload: bytes) -> str:
    """Base32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, url: str, payload: bytes | None, digest: str, size: int, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit with headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date),
            ("WARC-Target-URI", "".join(url.split())), ("WARC-Payload-Digest", f"sha1:{digest}"), ("WARC-Block-Digest", f"sha1:{digest_of(block)}"),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if refers_to is not None:
        head[1:1] = [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", IDENTICAL)]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress(text.encode() + block + b"\r\n\r\n") + pack.flush()


def members(source) -> Iterator[bytes]:
    """Unpacked gzip members of an open file, one after the other, read in small blocks."""
    unpack, out, rest = zlib.decompressobj(31), [], b""
    fresh = True
    while True:
        data = rest or source.read(BLOCK)
        rest = b""
        if not data:
            if not fresh:
                raise ValueError("the archive ends inside a record")
            return
        out.append(unpack.decompress(data))
        fresh = False
        if unpack.eof:
            yield b"".join(out)
            rest, unpack, out, fresh = unpack.unused_data, zlib.decompressobj(31), [], True


def parse_record(data: bytes) -> dict:
    """Headers and payload of one record; raises if its length or a digest is wrong."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = int(fields["content-length"])
    block, end = rest[:length], rest[length:]
    name = fields.get("warc-record-id", "?")
    if len(block) != length or end != b"\r\n\r\n":
        raise ValueError(f"{name}: the record does not have its content length")
    if "warc-block-digest" in fields and fields["warc-block-digest"] != f"sha1:{digest_of(block)}":
        raise ValueError(f"{name}: the block does not have its digest")
    payload, size = block, length
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        sizes = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        size = int(sizes[0]) if sizes else len(payload)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    revisit = fields["warc-type"] == "revisit"
    if digest and not revisit and digest != digest_of(payload):
        raise ValueError(f"{name}: the payload does not have its digest")
    return {"record_id": name.strip("<>"), "record_type": fields["warc-type"], "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "payload_digest": digest, "payload_bytes": size,
            "payload": None if revisit else payload}


def write_archives(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", min_payload_bytes: int = 0) -> DataFrame:
    """Write every page as a record into new archives below the shared folder; return the table of archives.

    Of pages with the same payload of at least ``min_payload_bytes``, the one with the
    smallest key is the response and the others are revisits of it.  Smaller payloads are
    always responses.  Null html counts as an empty payload, a null url as an empty one.
    Repeated rows of the response's key are responses too; a null key comes after all others.

    The returned table (path, records, bytes) lists finished archives only.  A task that
    is run again writes files of its own, so no record is lost or doubled.
    """
    spark = workers_ready(pages)
    folder = new_output_dir(spark, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(key).alias("id"), F.coalesce(F.col(url).cast("string"), F.lit("")).alias("url"),
                        F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    firsts = rows.where(F.octet_length("payload") >= min_payload_bytes).groupBy("digest").agg(
        F.min(F.struct(F.col("id").isNull().alias("unknown"), F.col("id").alias("id"))).alias("first"), F.count("*").alias("copies"))
    firsts = firsts.where("copies > 1").select("digest", F.col("first.id").alias("first_id"), F.lit(True).alias("shared"))
    rows = rows.join(firsts, "digest", "left")
    again = F.col("shared") & ~F.col("id").eqNullSafe(F.col("first_id"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    rows = rows.select(name("id").alias("id"), "url", "digest", F.octet_length("payload").alias("size"),
                       F.when(again, F.lit(None)).otherwise(F.col("payload")).alias("payload"), F.when(again, name("first_id")).alias("refers_to"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
        files.create_dir(root, recursive=True)
        out, path, records, written = None, "", 0, 0
        for batch in batches:
            for r in batch.itertuples(index=False):
                if out is None:
                    path, records, written = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = files.open_output_stream(path, compression=None)
                data = record_bytes(r.id, r.url, r.payload, base64.b32encode(r.digest).decode(), r.size, r.refers_to, date)
                out.write(data)
                records, written = records + 1, written + len(data)
                if written >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path.rpartition("/")[2]], "records": [records], "bytes": [written]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path.rpartition("/")[2]], "records": [records], "bytes": [written]})

    made = stored(rows.mapInPandas(run, "path string, records long, bytes long"), "archive-list")
    return made.withColumn("path", F.concat(F.lit(f"{folder}/"), "path"))


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of the archives in the column ``path``, each archive read by one task from front to end.

    A revisit has a null payload and the digest and size of the payload it stands for.
    A damaged archive is an error; a table without archives gives no rows.
    """
    spark = workers_ready(archives)
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                files, at = fs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
                held, size = [], 0
                with files.open_input_stream(at, compression=None) as source:
                    for data in members(source):
                        held.append(parse_record(data))
                        size += len(data)
                        if size >= 1 << 23:
                            yield pd.DataFrame(held)
                            held, size = [], 0
                if held:
                    yield pd.DataFrame(held)

    return archives.select("path").repartition(tasks).mapInPandas(run, RECORDS)


def archive_pages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages without storing a payload twice, then list every record as read from the archives."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    found = read_archives(write_archives(pages))
    page = lambda c: F.substring_index(c, ":", -1).try_cast("long")
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
