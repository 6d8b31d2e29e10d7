"""Web archives: writing pages as WARC records and reading damaged archives back.

Spark's text writer makes the archives: every record ends with two line
breaks, which is the writer's separator, so archives can go to any store that
Spark writes to. A page whose payload is the same as an earlier one's becomes
a revisit record without payload.

The reader checks each record's version line, length, end and digest. Where a
check fails it searches for the next version line or gzip member that starts a
valid record, goes on there, and reports the bytes between as a gap. The
contents of a gzip member, which can hold many records, are read the same way.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecs.llm.components import checked_side
from sparkrecs.session import checkpoint_root, materialize

ARCHIVE_BYTES = 16 << 20
LEAST_BYTES = 100
_BREAK = "\r\n"
_RECORD_START = re.compile(rb"WARC/1\.\d\r\n|\x1f\x8b\x08")
_COLUMNS = (
    "archive string, position long, size long, problem string, record_id string, record_type string, "
    "refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"
)


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder in the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record per page to archives of about 16 MB in the new folder ``path``.

    ``pages`` needs page_id, url and html. Of equal payloads of at least 100
    bytes the one with the smallest page_id is a response and the others
    revisit it; shorter ones are all responses. A null html is an empty payload,
    a null url an empty address; a page without page_id is never revisited.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("bytes", F.octet_length("html")).withColumn("digest", F.sha2("html", 256))
    sizes = materialize(rows.select("page_id", "digest", "bytes"))
    first = materialize(
        sizes.where(F.col("bytes") >= LEAST_BYTES).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    )
    mean = sizes.agg(F.avg("bytes")).first()[0] or 0
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}Content-Length: "), "bytes", F.lit(2 * _BREAK))
    revisit = F.coalesce(F.col("first") < F.col("page_id"), F.lit(False))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", name("page_id")),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2("block", 256))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("block").cast("string")),
    ]
    head = [F.concat(F.lit(f"{key}: "), value, F.lit(_BREAK)) for key, value in fields]
    refers = F.when(revisit, F.concat(
        F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{_BREAK}WARC-Refers-To: "),
        name("first"), F.lit(_BREAK))).otherwise("")
    record = F.concat(F.lit(f"WARC/1.1{_BREAK}"), *head, refers, F.lit(_BREAK), "block")
    (
        rows.join(checked_side(first, 100_000), "digest", "left").withColumn("block", block).select(record.alias("value"))
        .write.option("lineSep", 2 * _BREAK).option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES // (mean + 600)))).text(path)
    )


def _member(data: memoryview, at: int) -> tuple[bytes, int] | None:
    """Contents and end of the gzip member at ``at``, or None if it is damaged."""
    unzip, out, fed = zlib.decompressobj(31), [], at
    try:
        while not unzip.eof and fed < len(data):
            out.append(unzip.decompress(data[fed : fed + 65536]))
            fed += 65536
    except zlib.error:
        return None
    return (b"".join(out), min(fed, len(data)) - len(unzip.unused_data)) if unzip.eof else None


def _record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int] | str:
    """Header fields, block and end of the record at ``at``, or what is wrong with it."""
    if not re.compile(rb"WARC/1\.\d\r\n").match(data, at):
        return "no version line"
    end = data.find(b"\r\n\r\n", at, at + (1 << 20))
    if end < 0:
        return "header without end"
    lines = (line.partition(":") for line in data[at:end].decode("utf-8", "replace").split(_BREAK)[1:])
    head = {key.strip().lower(): value.strip() for key, _, value in lines}
    if not head.get("content-length", "").isdecimal():
        return "no length"
    begin, stop = end + 4, end + 4 + int(head["content-length"])
    if data[stop : stop + 4] != b"\r\n\r\n":
        return "wrong length"
    block = data[begin:stop]
    kind, _, digest = head.get("warc-block-digest", "").lower().partition(":")
    if kind in ("sha256", "sha1", "md5"):
        own = hashlib.new(kind, block).digest()
        forms = [own.hex(), base64.b32encode(own).decode().lower().rstrip("=")]
        if len(digest.rstrip("=")) in map(len, forms) and digest.rstrip("=") not in forms:
            return "wrong digest"
    return head, block, stop + 4


def _member_records(data: bytes, at: int) -> tuple[Iterator[tuple], int] | str:
    """Records and gaps in the gzip member at ``at`` and its end, or why it has no record."""
    member = _member(memoryview(data), at)
    if member is None:
        return "damaged gzip member"
    inner = salvage(member[0], packed=False)
    start = list(islice(inner, 2))  # a gap ends at a record or with the contents
    if all(problem for _, _, problem, _, _ in start):
        return start[0][2] if start and member[0][:5] == b"WARC/" else "gzip member holds no record"
    return chain(start, inner), member[1]


def salvage(data: bytes, packed: bool = True) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """Records and gaps of one archive in order: (position, size, problem, header, block).

    problem is null for a record; a gap has the first failed check and no header.
    What a gzip member holds has the member's position. Its first row has the
    member's size and the others 0, so sizes add up to that of the archive.
    Gzip members are opened if ``packed``.
    """
    at, gap, problem = 0, None, ""
    while at < len(data):
        member = packed and data[at : at + 2] == b"\x1f\x8b"
        found = _member_records(data, at) if member else _record(data, at)
        if isinstance(found, str):
            if gap is None:
                gap, problem = at, found
            start = _RECORD_START.search(data, at + 1)
            at = start.start() if start else len(data)
            continue
        if gap is not None:
            yield gap, at - gap, problem, {}, b""
            gap = None
        end, size = found[-1], found[-1] - at
        for row in found[0] if member else [(at, size, None, *found[:2])]:
            yield at, size, *row[2:]
            size = 0
        at = end
    if gap is not None:
        yield gap, len(data) - gap, problem, {}, b""


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record and every gap of the archives in ``path``.

    A gap has a problem and no record_id; log or count those rows to see what
    was lost. A revisit carries the digest and size of the payload it stands
    for. Archives are read whole, one at a time, so they should be well below
    the memory of a task. An empty file gives no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for at, length, problem, head, block in salvage(content.as_buffer().to_pybytes()):
                    response, payload = head.get("warc-type") != "revisit", block
                    n = len(block)
                    if "application/http" in head.get("content-type", ""):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        told = re.search(rb"(?im)^content-length:\s*(\d+)", http)
                        n = len(payload) if response or not told else int(told[1])
                    digest = hashlib.sha256(payload).hexdigest() if response else head.get("warc-payload-digest", "").removeprefix("sha256:")
                    known = [head.get(f"warc-{k}") for k in ("record-id", "type", "refers-to", "target-uri")]
                    rows.append((archive, at, length, problem, *known, *((digest, n) if not problem else (None, None)), payload if payloads and not problem else None))
                    size += len(payload) * payloads
                    if size > ARCHIVE_BYTES or len(rows) > 10_000:
                        yield _rows(rows)
                        rows, size = [], 0
                if rows:
                    yield _rows(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, _COLUMNS)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in _COLUMNS.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, k in zip(zip(*rows), types)], list(names))


def archived_pages(records: DataFrame) -> DataFrame:
    """What the archives hold of each page: (page_id, payload_bytes, payload_digest, record_type, refers_to)."""
    number = lambda c: F.expr(f"try_cast(regexp_extract({c}, '<urn:page:(-?[0-9]+)>', 1) as long)")
    return records.where("problem is null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
