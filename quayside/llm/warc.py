"""Web archives (WARC): writing pages as records, and reading damaged archives record by record."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.joins import sized_broadcast

VERSION = b"WARC/1."
MEMBER = b"\x1f\x8b\x08"
END = b"\r\n\r\n"
#: Smaller payloads are stored again rather than referred to.
LEAST_REFERRED = 100
FIELDS = ("path string, offset bigint, length bigint, problem string, record_type string, record_id string, target_uri string, "
          "refers_to string, payload_digest string, payload_bytes bigint, payload binary")


def _line(name: str, value: Column) -> Column:
    """A header line; control characters in the value become %0A and the like, nulls give no line."""
    safe = F.regexp_replace(F.regexp_replace(value.cast("string"), "\r", "%0D"), "\n", "%0A")
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", payload_col: str = "html", url_col: str = "url",
                   captured_at: str = "1970-01-01T00:00:00Z", archive_bytes: int = 64 << 20) -> None:
    """Write one record per page to uncompressed archives of about `archive_bytes` in `folder`.

    Of pages with equal payloads of at least 100 bytes, those with the smallest id become
    responses; the others become revisits that hold no payload. A null payload is an empty one, a
    null id leaves the record without one. `captured_at` dates the records.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": F.sha2(F.col("payload").cast("binary"), 256), "size": F.octet_length("payload")})
    copies = (rows.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n"), F.max("size").alias("bytes"))
              .where((F.col("n") > 1) & (F.col("bytes") >= LEAST_REFERRED)).select("digest", "first_id").checkpoint())
    mean = rows.agg(F.avg("size")).first()[0] or 0
    revisit = F.col("first_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.0\r\n"), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", urn("id")), _line("WARC-Date", F.lit(captured_at)), _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Refers-To", F.when(revisit, urn("first_id"))),
        _line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _line("Content-Length", F.octet_length(head) + F.when(revisit, 0).otherwise(F.col("size"))),
        F.lit("\r\n"), head, F.when(revisit, "").otherwise(F.col("payload")), F.lit("\r\n"))
    # The line separator is the second half of the empty lines that end a record.
    (rows.join(sized_broadcast(copies, 100_000), "digest", "left").select(record.alias("value")).write
     .option("lineSep", "\r\n").option("maxRecordsPerFile", max(1, int(archive_bytes / (mean + 600)))).text(folder))


def parse_record(data: bytes, at: int) -> tuple[dict | None, int, str]:
    """The record at a version line: its fields, where it ends, and what is wrong with it."""
    stop = data.find(END, at)
    if not data.startswith(VERSION, at) or stop < 0:
        return None, at, "no version line"
    fields = dict(re.findall(r"^([A-Za-z-]+):[ \t]*(.*?)[ \t]*\r?$", data[at:stop + 1].decode("utf-8", "replace"), re.M))
    fields = {k.lower(): v for k, v in fields.items()}
    if not fields.get("content-length", "").isascii() or not fields.get("content-length", "").isdigit():
        return None, at, "no length"
    start = stop + len(END)
    end = start + int(fields["content-length"])
    if data[end:end + len(END)] != END:
        return None, at, "wrong length"
    block = data[start:end]
    kind, size = fields.get("warc-type"), len(block)
    if fields.get("content-type", "").startswith("application/http"):
        head, _, block = block.partition(END)
        size = len(block)
        if kind == "revisit" and (said := re.search(rb"(?mi)^content-length:\s*(\d+)", head)):
            size = int(said[1])
    digest = fields.get("warc-payload-digest", "")
    if kind != "revisit" and digest.startswith("sha256:") and digest[7:].lower() != hashlib.sha256(block).hexdigest():
        return None, at, "wrong digest"
    return {"record_type": kind, "record_id": fields.get("warc-record-id"), "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"), "payload_digest": digest or None, "payload_bytes": size,
            "payload": None if kind == "revisit" else block}, end + len(END), ""


def parse_member(data: bytes, at: int) -> tuple[Iterator[dict] | None, int, str]:
    """What `salvage` finds in the compressed member at `at`, where it ends, and why it holds no record."""
    inflate, parts, read = zlib.decompressobj(wbits=31), [], at
    try:
        while not inflate.eof:
            if read >= len(data):
                return None, at, "member cut off"
            parts.append(inflate.decompress(data[read:read + 65536]))
            read += 65536
    except zlib.error:
        return None, at, "broken member"
    end = min(read, len(data)) - len(inflate.unused_data)
    found = salvage(b"".join(parts))
    first = []
    for part in found:
        first.append(part)
        if "problem" not in part:
            return chain(first, found), end, ""
    return None, end, first[0]["problem"] if first else "no version line"


def salvage(data: bytes) -> Iterator[dict]:
    """The records of an archive in order, and its unreadable stretches (with a `problem`).

    After a record that fails a check, reading goes on at the next compressed member or version
    line that does hold a valid record; the bytes between are reported as one gap. All that a
    compressed member holds, gaps too, has the offset and length of the member.
    """
    at, gap, why = 0, None, ""
    while at < len(data):
        if data.startswith(MEMBER, at):
            found, end, problem = parse_member(data, at)
        else:
            record, end, problem = parse_record(data, at)
            found = record and [record]
        if found:
            if gap is not None:
                yield {"offset": gap, "length": at - gap, "problem": why}
            for part in found:
                yield {**part, "offset": at, "length": end - at}
            at, gap = end, None
            continue
        if gap is None:
            gap, why = at, problem
        nexts = [p for p in (data.find(VERSION, at + 1), data.find(MEMBER, at + 1)) if p > 0]
        at = min(nexts, default=len(data))
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": why}


def read_archives(spark: SparkSession, folder: str, batch_bytes: int = 16 << 20) -> DataFrame:
    """One row per record or gap of every file in `folder`, plain or with compressed members.

    A gap has its `offset`, `length` and `problem`; a record has a null `problem`. An archive is
    read whole by one task, so it must stay under Spark's 2 GB for a binary value.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows, size = [], 0
                for found in salvage(content):
                    rows.append({"path": path, **found})
                    # The payload, and about as much as the other fields take.
                    size += len(found.get("payload") or b"") + 1000
                    if size >= batch_bytes:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    whole, text = pa.int64(), pa.string()
    arrow = pa.schema([(f.split()[0], {"string": text, "bigint": whole, "binary": pa.binary()}[f.split()[1]]) for f in FIELDS.split(", ")])
    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(run, FIELDS)
