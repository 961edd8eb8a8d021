"""Write web pages as WARC archives and read archives back."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.operators.common import materialise

RECORD = "\r\n\r\n"
CRLF = "\r\n"
CHUNK_LENGTH = re.compile(rb"[0-9A-Fa-f]+")
FIELDS = {"warc-record-id": "record_id", "warc-type": "record_type",
          "warc-target-uri": "url", "warc-segment-origin-id": "origin_id",
          "warc-segment-number": "segment", "warc-segment-total-length": "total_length",
          "warc-refers-to": "refers_to"}
SCHEMA = ", ".join(f"{name} string" for name in FIELDS.values()) + ", block binary"


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary data in upper-case base 32, as WARC digests have it."""
    digest = F.sha1(data)
    # 5 hex digits are 20 bits, which are 4 digits in base 32.
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _slices(data: Column, size: int) -> Column:
    """Cut binary data into parts of ``size`` bytes; empty data has one part.

    The parts are strings only in type: their bytes stay as they are.
    """
    count = F.greatest(F.lit(1), F.ceil(F.octet_length(data) / F.lit(size))).cast("int")
    return F.transform(F.sequence(F.lit(0), count - 1),
                       lambda i: F.substring(data, i * size + 1, F.lit(size)).cast("string"))


def _chunked(payload: Column, size: int) -> Column:
    """Payload in HTTP's chunked transfer framing."""
    chunks = F.transform(
        F.filter(_slices(payload, size), lambda part: F.octet_length(part) > 0),
        lambda part: F.concat(F.hex(F.octet_length(part)), F.lit(CRLF), part, F.lit(CRLF)))
    return F.concat(F.array_join(chunks, ""), F.lit(f"0{CRLF}{CRLF}"))


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 1 << 15,
                   chunk_bytes: int = 1 << 14, file_bytes: int = 1 << 23) -> None:
    """Write one record for each page to WARC files in a new folder.

    Reads ``page_id`` (unique), ``url`` and ``html``; other columns are
    ignored.  The payload is the html in UTF-8, empty when null.  Of pages
    with equal payloads that with the smallest page_id is a ``response``
    record; the others are ``revisit`` records that refer to it and hold no
    payload.  A block of more than ``segment_bytes`` bytes is continued in
    further records.  Files are compressed and hold about ``file_bytes`` bytes of
    text; a task that reads one back holds it several times over, so raise this
    with the executors' memory.  Rows with a null page_id are not archived, since
    nothing could name their records.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    source = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"\s", "%20").alias("url"),
        payload.alias("payload"))
    keys = materialise(source.select("page_id", F.sha2("payload", 256).alias("content")))
    first = keys.groupBy("content").agg(F.min("page_id").alias("first_id"))
    revisits = keys.join(first, "content").where("page_id > first_id").select(
        F.col("page_id").alias("revisit_id"), "first_id")
    # Payloads move once: dealt by page_id, they are joined and written as they lie.
    size = source.select(F.sum(F.octet_length("payload") + 1000)).first()[0] or 0
    dealt = source.repartition(int(size // file_bytes) + 1, "page_id")
    marked = dealt.join(revisits, dealt["page_id"] == revisits["revisit_id"], "left")

    def record_id(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))

    revisit = F.col("first_id").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"
                          f"Transfer-Encoding: chunked{RECORD}"),
                    F.when(revisit, F.lit("")).otherwise(_chunked(F.col("payload"), chunk_bytes)))
    common = F.concat(
        F.lit("WARC-Target-URI: "), F.col("url"), F.lit(CRLF),
        F.when(revisit, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  f"{CRLF}WARC-Refers-To: "), record_id("first_id"), F.lit(CRLF))).otherwise(F.lit("")),
        F.lit("WARC-Payload-Digest: sha1:"), base32_sha1(F.col("payload")), F.lit(CRLF))
    blocks = marked.select(
        record_id("page_id").alias("id"), common.alias("common"),
        F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")).alias("kind"),
        http.cast("binary").alias("http"))
    cut = blocks.select("id", "common", "kind", F.octet_length("http").alias("total"),
                        _slices(F.col("http"), segment_bytes).alias("parts"))
    parts = cut.select("id", "common", "kind", "total", F.size("parts").alias("count"),
                          F.posexplode("parts").alias("place", "part"))

    def field(name: str, value: Column, when: Column) -> Column:
        return F.when(when, F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF))).otherwise(
            F.lit(""))

    segmented, later = F.col("count") > 1, F.col("place") > 0
    number = F.col("place") + 1
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Type: "),
        F.when(later, F.lit("continuation")).otherwise(F.col("kind")), F.lit(CRLF),
        F.lit("WARC-Record-ID: "),
        F.when(later, F.concat(F.expr("trim(trailing '>' from id)"), F.lit(":"), number.cast("string"), F.lit(">")))
        .otherwise(F.col("id")), F.lit(CRLF),
        F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(CRLF),
        F.when(later, F.lit("")).otherwise(F.col("common")),
        field("WARC-Segment-Origin-ID", F.col("id"), later),
        field("WARC-Segment-Number", number, segmented),
        field("WARC-Segment-Total-Length", F.col("total"), segmented & (number == F.col("count"))),
        F.lit("Content-Type: application/http; msgtype=response"), F.lit(CRLF),
        F.lit("Content-Length: "), F.octet_length("part").cast("string"), F.lit(RECORD))
    (parts.select(F.concat(header, F.col("part")).alias("value"))
     .write.option("lineSep", RECORD).text(path, compression="gzip"))


def decompressed(data: bytes) -> bytes:
    """The content of all gzip members, as far as the last one goes."""
    parts = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(wbits=31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Header fields (names in lower case) and block of each record of a file.

    Compressed files may hold one gzip member for each record.  The block is
    None when the file ends before it does; a header that is cut off is left out.
    """
    if data[:2] == b"\x1f\x8b":
        data = decompressed(data)
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.find(b"\r\n\r\n", at)
        if end < 0:
            return
        lines = data[at:end].decode("utf-8", "replace").split(CRLF)[1:]
        fields = {name.strip().lower(): value.strip()
                  for name, _, value in (line.partition(":") for line in lines)}
        start = end + 4
        at = start + int(fields.get("content-length", 0))
        yield fields, data[start:at] if at <= len(data) else None


def http_payload(block: bytes) -> bytes | None:
    """Body of an HTTP message, without chunked transfer framing; None when that
    is broken."""
    header, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in header.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        length = body[at:max(end, at)].partition(b";")[0].strip()
        if not CHUNK_LENGTH.fullmatch(length):
            return None
        size = int(length, 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder, segments still apart.

    One task parses a file and holds all of it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for fields, block in parse_records(content.as_py()):
                    rows.append((*(fields.get(name) for name in FIELDS), block))
                    held += len(block or b"")
                    if held > 1 << 23:
                        yield _record_batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _record_batch(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, SCHEMA)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * len(FIELDS) + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                      [*FIELDS.values(), "block"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the responses and revisits of the archives in a folder.

    Returns ``record_id``, ``record_type``, ``url``, ``refers_to``, ``payload``
    and ``complete``.  Records that continue another are put together by the
    origin's identifier in order of their segment numbers; ``complete`` is
    false, and the payload null, when a number is missing, the lengths do not add
    up to the stated total, or a record or its framing is cut off.  Empty archives
    give an empty table.  A revisit's payload is empty: the record that
    it refers to holds it.
    """
    records = read_records(spark, path)
    segment = F.struct(F.col("segment").cast("int").alias("number"), "record_type", "url",
                       "refers_to", F.col("total_length").cast("long").alias("total"), "block")
    grouped = (records.where("segment is not null")
               .groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
               .agg(F.sort_array(F.collect_list(segment)).alias("parts")))
    parts = F.col("parts")
    length = F.aggregate(parts, F.lit(0).cast("long"),
                         lambda total, part: total + F.octet_length(part["block"]))
    complete = ((parts[0]["number"] == 1) & (F.element_at(parts, -1)["number"] == F.size(parts))
                & (F.element_at(parts, -1)["total"] == length))
    joined = grouped.select(
        "record_id", parts[0]["record_type"].alias("record_type"), parts[0]["url"].alias("url"),
        parts[0]["refers_to"].alias("refers_to"),
        F.array_join(F.transform(parts, lambda part: part["block"].cast("string")), "")
        .cast("binary").alias("block"), F.coalesce(complete, F.lit(False)).alias("complete"))
    whole = records.where("segment is null").select(
        "record_id", "record_type", "url", "refers_to", "block", F.col("block").isNotNull().alias("complete"))

    def payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payload = [http_payload(block.as_py()) if kind != "revisit" and good else b"" if good else None
                       for kind, block, good in zip(batch.column(1).to_pylist(), batch.column(4),
                                                    batch.column(5).to_pylist())]
            columns = [*batch.columns[:4], pa.array(payload, pa.binary()), pa.array([x is not None for x in payload], pa.bool_())]
            yield pa.RecordBatch.from_arrays(
                columns, ["record_id", "record_type", "url", "refers_to", "payload", "complete"])

    return (whole.unionByName(joined).where("record_type in ('response', 'revisit')")
            .mapInArrow(payloads, "record_id string, record_type string, url string, "
                                  "refers_to string, payload binary, complete boolean"))
