"""Web archives: write pages as WARC records, and read archives in byte ranges.

Each record is a gzip member of its own, so a reader can start at any of them.  A reading task takes a byte range of a
file, looks for the first bytes of gzip members in it, and keeps a candidate only if it unpacks to a WARC header; those
bytes also turn up inside compressed data.  A record belongs to the range in which it starts and is read to its end,
beyond the range if need be.  So one large archive is read by many tasks.

Files are opened by URI with Arrow's file systems (local or shared folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.storage import stored

# Equal payloads of at least so many bytes are stored once.
REVISIT_BYTES = 1000
FILE_BYTES = 1_000_000_000
SPLIT_BYTES = 16_000_000
# Beyond so many ranges, a task reads several.
MOST_TASKS = 20_000
_MAGIC = b"\x1f\x8b\x08"
_CHUNK = 1_000_000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_FIELDS = ("record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
                 "payload_bytes long")


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def _record(fields: dict[str, str | None], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None), f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def plan_records(pages: DataFrame, id_col: str = "page_id", url: str = "url", body: str = "html",
                 least: int = REVISIT_BYTES) -> DataFrame:
    """Rows (id, url, body, digest, refers_to): of equal long bodies all but that with the largest id refer to it.

    A null body is empty.  Repeated rows of the largest id are all stored in full.
    """
    text = F.coalesce(F.col(body).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("rank"), F.col(url).cast("string").alias("url"),
                        text.alias("body"), F.sha1(text.cast("binary")).alias("digest"))
    long = F.octet_length("body") >= least
    newest = (rows.filter(long).groupBy("digest").agg(F.max("rank").alias("newest"), F.count("*").alias("n"))
              .filter("n > 1").select(F.col("digest").alias("shared"), "newest"))
    met = rows.join(newest, (F.col("digest") == F.col("shared")) & long, "left")
    return met.select("id", "url", "body", "digest", F.when(~F.col("rank").eqNullSafe(F.col("newest")),
                                                            F.col("newest").cast("string")).alias("refers_to"))


def write_archives(records: DataFrame, folder: str, prefix: str = "urn:page:", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the rows of :func:`plan_records` under ``folder``.  Returns the finished files: (path, bytes, records).

    Each task writes files of its own under new names.  A task that fails and runs again leaves a file that is not in
    the result and that no reader looks at.
    """
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        done, out, size, count, name = [], None, 0, 0, ""
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, size, count = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                body, seen = row["body"].encode(), row["refers_to"] is not None
                head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n"
                url = "".join((row["url"] or "").split())
                packed = _record({
                    "WARC-Type": "revisit" if seen else "response",
                    "WARC-Record-ID": f"<{prefix}{row['id'] or ''}>",
                    "WARC-Date": date,
                    "WARC-Target-URI": url or None,
                    "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
                    "WARC-Refers-To": f"<{prefix}{row['refers_to']}>" if seen else None,
                    "WARC-Profile": _PROFILE if seen else None,
                    "Content-Type": "application/http; msgtype=response",
                }, head.encode() + (b"" if seen else body))
                out.write(packed)
                size, count = size + len(packed), count + 1
                if size >= file_bytes:
                    out.close()
                    done, out = [*done, (name, size, count)], None
        if out is not None:
            out.close()
            done.append((name, size, count))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{n}" for n, _, _ in done], "bytes": [b for _, b, _ in done],
                                          "records": [c for *_, c in done]},
                                         pa.schema([("path", pa.string()), ("bytes", pa.int64()), ("records", pa.int64())]))

    return stored(records.mapInArrow(write, "path string, bytes long, records long"))


def _members(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Unpacked records whose gzip member starts in the byte range."""
    size = file.size()
    data, at, place = b"", start, 0  # data[place] stands at byte ``at`` of the file

    def more(n: int) -> bool:
        nonlocal data, place
        have = at + len(data) - place
        if have >= size:
            return False
        data, place = data[place:] + file.read_at(min(n, size - have), have), 0
        return True

    more(end - start + len(_MAGIC))
    while True:
        found = data.find(_MAGIC, place)
        if found < 0 or at + found - place >= end:
            return
        at, place = at + found - place, found
        unpack, parts, fed = zlib.decompressobj(31), [], place
        try:
            while not unpack.eof:
                if fed == len(data):
                    used = fed - place
                    if not more(_CHUNK):
                        break
                    fed = used
                parts.append(unpack.decompress(data[fed : fed + _CHUNK]))
                fed = min(fed + _CHUNK, len(data))
                if len(parts) == 1 and parts[0] and not b"WARC/".startswith(parts[0][:5]) and not parts[0].startswith(b"WARC/"):
                    break
        except zlib.error:
            pass
        record = b"".join(parts)
        if unpack.eof and record.startswith(b"WARC/"):
            yield record
            length = fed - len(unpack.unused_data) - place
        else:
            length = 1
        at, place = at + length, place + length


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    block = rest[: int(fields.get("content-length", len(rest)))]
    payload, length = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = len(payload)
        for line in http.split(b"\r\n"):
            if fields.get("warc-type") == "revisit" and line.lower().startswith(b"content-length:"):
                length = int(line.split(b":")[1])
    digest = hashlib.sha1(payload).hexdigest()
    if fields.get("warc-type") == "revisit" and (told := fields.get("warc-payload-digest", "")).startswith("sha1:"):
        digest = base64.b32decode(told[5:]).hex()
    names = (fields.get(k) for k in ("warc-record-id", "warc-target-uri", "warc-refers-to"))
    return (fields.get("warc-type"), *(n and n.strip("<>") for n in names), digest, length, payload)


def read_archives(files: DataFrame, payloads: bool = False, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the files in rows (path, bytes), with their payloads if asked for.

    The digest is that of the stored payload; a revisit record, which stores none, tells that of the page it stands for.
    A damaged record is passed over, and reading goes on at the next one.
    """
    # The rows are tiny and the work behind them is not: a fixed number keeps Spark from merging them into few tasks.
    count = files.agg(F.sum(F.ceil(F.col("bytes") / split_bytes))).first()[0] or 1
    ranges = (files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)),
                                                        F.lit(split_bytes).cast("long"))).alias("start"))
              .repartition(min(int(count), MOST_TASKS), "path", "start"))
    names = [f.split()[0] for f in RECORD_FIELDS.split(", ")] + ["payload"] * payloads

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, start in zip(frame["path"], frame["start"]):
                store, name = _open(path)
                rows, held = [], 0
                with store.open_input_file(name) as file:
                    for record in _members(file, start, start + split_bytes):
                        rows.append(_parsed(record)[: len(names)])
                        held += len(record) if payloads else 300
                        if held > 16_000_000:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    return ranges.mapInPandas(read, RECORD_FIELDS + ", payload binary" * payloads)


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """The archives in a folder as rows (path, bytes), for :func:`read_archives`."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return found.select("path", F.col("length").alias("bytes"))
