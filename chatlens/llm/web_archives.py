"""Write web pages as WARC archives and read them back.

A payload that was archived before is not stored again: a ``revisit`` record
refers to the ``response`` that holds it.  Long responses are split into
segments; on reading, continuation records are grouped by the record they
continue, put in order and checked against the total length before the chunked
transfer coding of the response is undone.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.tables import join_evenly

#: Smaller payloads are always stored.
LEAST_REVISIT_BYTES = 1000
#: Longer records are split into segments of so many bytes.
SEGMENT_BYTES = 16_384
#: Bytes in one chunk of a response's transfer coding.
CHUNK_BYTES = 4096
#: Records in one archive file, so that a file has at most about 16 MB.
RECORDS_PER_FILE = 1000

#: The records that describe pages.
RECORD_TYPES = ("response", "revisit", "continuation")

END = b"\r\n"
RECORD = ("record_id string, origin_id string, segment int, total_length long, record_type string, refers_to string, "
          "uri string, block binary, payload binary, payload_bytes long, payload_digest string")
RECORD_SCHEMA = pa.schema([
    ("record_id", pa.string()), ("origin_id", pa.string()), ("segment", pa.int32()), ("total_length", pa.int64()),
    ("record_type", pa.string()), ("refers_to", pa.string()), ("uri", pa.string()), ("block", pa.binary()),
    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def _head(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items() if value is not None), "", ""]
    return END.join(line.encode() for line in lines)


def _record(kind: str, record_id: str, block: bytes, date: str, **fields: object) -> bytes:
    named = {name.replace("_", "-"): value for name, value in fields.items()}
    return _head("WARC/1.1", {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": date, **named,
                              "Content-Type": "application/http; msgtype=response" if kind != "continuation" else None,
                              "Content-Length": len(block)}) + block


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, keeper: int | None, date: str) -> list[bytes]:
    """The records of one page; ``keeper`` is the page whose equal payload is stored instead."""
    record_id = f"<urn:page:{page_id}:{digest}>"
    # A line break in an address would end its field early.
    common = {"WARC_Target_URI": " ".join((url or "").split()) or None, "WARC_Payload_Digest": f"sha1:{digest}"}
    if keeper is not None:
        block = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
        return [_record("revisit", record_id, block, date, **common, WARC_Refers_To=f"<urn:page:{keeper}:{digest}>",
                        WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    chunks = [payload[at:at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    block = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Transfer-Encoding": "chunked"}) + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])
    segments = [block[at:at + SEGMENT_BYTES] for at in range(0, len(block), SEGMENT_BYTES)]
    if len(segments) == 1:
        return [_record("response", record_id, block, date, **common)]
    records = [_record("response", record_id, segments[0], date, **common, WARC_Segment_Number=1)]
    for number, segment in enumerate(segments[1:], 2):
        records.append(_record("continuation", f"{record_id[:-1]}:{number}>", segment, date, WARC_Segment_Origin_ID=record_id,
                               WARC_Segment_Number=number, WARC_Segment_Total_Length=len(block) if number == len(segments) else None))
    return records


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files under ``path``.

    Of equal payloads of at least 1000 bytes the page with the largest id holds
    the payload; a null page is empty.  ``date`` is the time of capture.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    repeated = (pages.where(F.octet_length("html") >= LEAST_REVISIT_BYTES)
                .groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies"))
                .where("copies > 1").drop("copies"))

    def records(page_ids: pa.Array, urls: pa.Array, pages: pa.Array, digests: pa.Array, keepers: pa.Array) -> pa.Array:
        rows = zip(page_ids.to_pylist(), urls.to_pylist(), pages, digests.to_pylist(), keepers.to_pylist())
        return pa.array([page_records(page_id, url, page.as_py().encode(), digest, keeper, date)
                         for page_id, url, page, digest, keeper in rows], pa.list_(pa.binary()))

    # Small pages never revisit others, so they need no join.
    large = F.octet_length("html") >= LEAST_REVISIT_BYTES
    keeper = F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    made = (join_evenly(pages.where(large), repeated, ["digest"], "page_id", "left")
            .unionByName(pages.where(~large), allowMissingColumns=True)
            .select(F.explode(F.arrow_udf(records, "array<binary>")("page_id", "url", "html", "digest", keeper)).alias("record")))
    # Each record ends with two line breaks; Spark writes its bytes as they are.
    made.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip") \
        .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_archive(content: bytes) -> Iterator[dict[str, object]]:
    """The records of one WARC file, compressed or not, each with its block's bytes."""
    if content[:2] == b"\x1f\x8b":
        parts = []
        while content:
            member = zlib.decompressobj(wbits=31)
            parts.append(member.decompress(content))
            content = member.unused_data
        content = b"".join(parts)
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        body = content.index(b"\r\n\r\n", at) + 4
        lines = content[at:body - 4].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = body + int(fields["content-length"])
        number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
        record_id = fields["warc-record-id"]
        yield {"record_id": record_id, "origin_id": fields.get("warc-segment-origin-id", record_id), "segment": number and int(number),
               "total_length": total and int(total), "record_type": fields["warc-type"], "refers_to": fields.get("warc-refers-to"),
               "uri": fields.get("warc-target-uri"), "block": content[body:at]}


def decode_response(block: bytes) -> bytes:
    """The payload of an HTTP response, without its chunked transfer coding."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    chunks, at = [], 0
    while True:
        size_end = body.index(b"\r\n", at)
        size = int(body[at:size_end].split(b";")[0], 16)
        if not size:
            return b"".join(chunks)
        chunks.append(body[size_end + 2:size_end + 2 + size])
        at = size_end + 4 + size


def describe_payload(payload: bytes) -> dict[str, object]:
    """A payload with its length and SHA-1 digest."""
    return {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}


def decode_record(record: dict[str, object]) -> dict[str, object]:
    """A parsed record with its payload instead of its block; segments keep their block."""
    if record["segment"] is not None:
        return record
    block = record.pop("block")
    if record["record_type"] == "response":
        return record | describe_payload(decode_response(block))
    length = re.search(rb"(?i)\ncontent-length: *(\d+)", block.partition(b"\r\n\r\n")[0])
    digest = re.search(r"([0-9a-f]{40})>$", record["refers_to"] or "")
    return record | {"payload_bytes": length and int(length[1]), "payload_digest": digest and digest[1]}


def join_segments(segments: list[dict], total_length: int | None) -> dict[str, object] | None:
    """The payload of a record's segments in order; None unless all are there."""
    block = b"".join(segment["block"] for segment in segments)
    complete = [segment["segment"] for segment in segments] == list(range(1, len(segments) + 1)) and len(block) == total_length
    return describe_payload(decode_response(block)) if complete else None


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            records = [decode_record(record) for record in parse_archive(content.as_py())]
            yield pa.RecordBatch.from_pylist([record for record in records if record["record_type"] in RECORD_TYPES], RECORD_SCHEMA)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per response and revisit in the gzipped WARC files under ``path``; other records are passed over.

    ``payload``, ``payload_bytes`` and ``payload_digest`` are those of the whole
    response; they are null where segments are missing or don't add up to the
    total length.  A revisit has no payload, but the length and digest of the
    one it refers to.
    """
    records = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
               .mapInArrow(_parse, RECORD))
    columns = ["record_id", "record_type", "refers_to", "uri"]
    payload = ["payload", "payload_bytes", "payload_digest"]
    # One record's segments come together.  Equal records, of repeated pages, are counted and repeated.
    split = (records.where("segment IS NOT NULL").groupBy(F.col("origin_id").alias("record_id"))
             .agg(F.min(F.when(F.col("segment") == 1, F.struct("record_type", "refers_to", "uri"))).alias("first"),
                  F.max("total_length").alias("total_length"), F.sort_array(F.collect_set(F.struct("segment", "block"))).alias("segments"),
                  F.count_if(F.col("segment") == 1).alias("copies"))
             .select("record_id", "first.*", "total_length", "segments", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1))))))

    def restore(segments: pa.Array, totals: pa.Array) -> pa.Array:
        return pa.array([join_segments(each.as_py(), total) for each, total in zip(segments, totals.to_pylist())],
                        pa.struct([(name, RECORD_SCHEMA.field(name).type) for name in payload]))

    whole = F.arrow_udf(restore, "struct<payload:binary,payload_bytes:long,payload_digest:string>")
    return (records.where("segment IS NULL").select(*columns, *payload)
            .unionByName(split.withColumn("whole", whole("segments", "total_length")).select(*columns, "whole.*")))


def page_of(record_id: str) -> F.Column:
    """The page id in a column of record ids that ``write_archives`` made."""
    return F.nullif(F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1), F.lit("")).cast("long")
