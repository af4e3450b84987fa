"""Web archives: writing pages as WARC records in segments, and reading archives back.

A payload larger than a segment is split over continuation records.  The reader groups
them by the record they continue, orders them by segment number, checks the total length
and takes the chunked transfer framing off the payload.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of a record's block, at most; what is longer continues in further records.
SEGMENT = 1 << 13
#: Records of an archive file, at most.  With ``SEGMENT`` this bounds what a reading task holds.
RECORDS_PER_FILE = 1 << 14
#: Payloads of fewer bytes are always written in full.
LEAST_REVISIT = 100
#: Bytes of a transfer chunk.
TRANSFER_CHUNK = 1 << 15

_END = b"\r\n\r\n"


def _chunked(payload: bytes) -> bytes:
    """HTTP/1.1 chunked framing: length in hexadecimal, the bytes, and an empty chunk at the end."""
    parts = [payload[a : a + TRANSFER_CHUNK] for a in range(0, len(payload), TRANSFER_CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunk(body: bytes) -> bytes:
    """The payload inside chunked framing; extensions and trailers are skipped, a broken frame is an error."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        at = end + 2
        if body[at + size : at + size + 2] != b"\r\n":
            raise ValueError("chunk does not end where its length says")
        out.append(body[at : at + size])
        at += size + 2


def _record(headers: dict, block: bytes) -> bytes:
    lines = [f"{k}: {re.sub(r'[\r\n]+', ' ', str(v))}" for k, v in headers.items() if v is not None]
    return ("WARC/1.1\r\n" + "\r\n".join([*lines, f"Content-Length: {len(block)}"])).encode() + _END + block


def _records(record_id: str, target: str, payload: bytes, digest: str, refers_to: str | None) -> Iterator[bytes]:
    """The records of one page, without the blank lines that end a record."""
    about = {"WARC-Target-URI": target, "WARC-Date": "2022-12-01T00:00:00Z", "WARC-Payload-Digest": f"sha256:{digest}"}
    if refers_to is not None:
        head = b"HTTP/1.1 200 OK\r\nContent-Length: %d" % len(payload) + _END
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": record_id, "WARC-Refers-To": refers_to, **about}, head)
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked" + _END + _chunked(payload)
    parts = [block[a : a + SEGMENT] for a in range(0, len(block), SEGMENT)]
    number = 1 if len(parts) > 1 else None
    yield _record({"WARC-Type": "response", "WARC-Record-ID": record_id, "WARC-Segment-Number": number, **about}, parts[0])
    for k, part in enumerate(parts[1:], 2):
        total = len(block) if k == len(parts) else None
        own = {"WARC-Record-ID": f"{record_id[:-1]}:{k}>", "WARC-Segment-Origin-ID": record_id, "WARC-Segment-Number": k}
        yield _record({"WARC-Type": "continuation", **own, "WARC-Segment-Total-Length": total}, part)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record per page to gzip-compressed archives in the new folder ``path``.

    Of pages with equal payloads of at least 100 bytes, that with the smallest id is written as
    a response and the others as revisits that name it.  A null payload is empty.  Ids must be
    unique and not null.
    """
    payload = F.encode(F.coalesce(payload_col, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    repeated = (
        rows.where(F.octet_length("payload") >= LEAST_REVISIT)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    copies = rows.where(F.octet_length("payload") >= LEAST_REVISIT).select("id", "digest").join(repeated, "digest").where("id > first").select("id", "first")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                number, url, body, digest, first = (v.as_py() for v in row)
                refers_to = None if first is None else f"<urn:page:{first}>"
                made = list(_records(f"<urn:page:{number}>", url or "", body, digest, refers_to))
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], names=["record"])

    records = rows.join(copies, "id", "left").select("id", "url", "payload", "digest", "first").mapInArrow(run, "record binary")
    (
        records.select(F.col("record").cast("string"))
        .write.option("lineSep", _END.decode())
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record; gzip members are unpacked first."""
    while data[:2] == b"\x1f\x8b":
        parts = []
        while data:
            member = zlib.decompressobj(31)
            parts.append(member.decompress(data))
            data = member.unused_data
        data = b"".join(parts)
    at = 0
    while at < len(data):
        end = data.index(_END, at)
        version, *lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start = end + len(_END)
        length = int(headers["content-length"])
        if len(data) < start + length:
            raise ValueError(f"record at byte {at} is cut off")
        yield headers, data[start : start + length]
        at = start + length + len(_END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit: ``record_id``, ``target``, ``type``, ``refers_to``, ``declared_length`` and ``payload``.

    Segments are put together again; a record with a segment missing, or whose length differs from the
    stated total, is an error.  A revisit has no payload of its own: it is null, and
    ``declared_length`` has the length and ``digest`` the digest that its headers state.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "target", "type", "refers_to", "segment", "origin", "total", "digest", "block"]
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for h, block in parse_records(content.as_py()):
                    if h["warc-type"] not in ("response", "revisit", "continuation"):
                        continue
                    total, digest = h.get("warc-segment-total-length"), h.get("warc-payload-digest", "").rpartition(":")[2]
                    own, number = h["warc-record-id"], h.get("warc-segment-number")
                    origin = h.get("warc-segment-origin-id", own)
                    rows.append((own, h.get("warc-target-uri"), h["warc-type"], h.get("warc-refers-to"), number and int(number), origin, total and int(total), digest, block))
                    size += len(block)
                    if size > 1 << 24:
                        yield _rows(rows, names)
                        rows, size = [], 0
                yield _rows(rows, names)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, payloads = [], []
            for kind, block in zip(batch.column("type"), batch.column("block")):
                head, _, body = block.as_py().partition(_END)
                fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
                if kind.as_py() == "revisit":
                    lengths.append(int(fields.get(b"content-length", b"0")))
                    payloads.append(None)
                    continue
                payloads.append(unchunk(body) if fields.get(b"transfer-encoding", b"").lower() == b"chunked" else body)
                lengths.append(len(payloads[-1]))
            kept = [batch.column(c) for c in ("record_id", "target", "type", "refers_to", "digest")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(lengths, pa.int64()), pa.array(payloads, pa.binary())],
                names=["record_id", "target", "type", "refers_to", "digest", "declared_length", "payload"],
            )

    records = (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(parse, "record_id string, target string, type string, refers_to string, segment int, origin string, total long, digest string, block binary")
    )
    columns = ["record_id", "target", "type", "refers_to", "digest", "block"]
    whole = records.where("segment is null").select(*columns)
    joined = (
        records.where("segment is not null")
        .groupBy("origin")
        .agg(
            F.sort_array(F.collect_list(F.struct("segment", "block", "total", "target", "type", "digest"))).alias("parts"),
        )
        .withColumn("first", F.col("parts")[0])
        .withColumn("block", F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["block"])), "")))
    )
    last = F.element_at("parts", -1)
    complete = (last["segment"] == F.size("parts")) & (last["total"] == F.octet_length("block"))
    problem = F.raise_error(F.concat(F.lit("segments missing or of another total length: "), "origin")).cast("binary")
    joined = joined.select(
        F.col("origin").alias("record_id"),
        F.col("first.target").alias("target"),
        F.col("first.type").alias("type"),
        F.lit(None).cast("string").alias("refers_to"),
        F.col("first.digest").alias("digest"),
        F.when(F.coalesce(complete, F.lit(False)), F.col("block")).otherwise(problem).alias("block"),
    )
    return whole.unionByName(joined).mapInArrow(
        unpack, "record_id string, target string, type string, refers_to string, digest string, declared_length long, payload binary"
    )


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string()] * 4 + [pa.int32(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names=names)
