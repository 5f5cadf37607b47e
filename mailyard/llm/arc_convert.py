"""Legacy ARC web archives as WARC.

An ARC file begins with a record that names its version, and with it the fields of every
later header line. The last field is always the length of what follows. From these fields
each record gets what WARC asks for: an identifier, a timestamp, a type and digests.
Archives may be compressed and are read as streams.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailyard.llm.storage import stored

#: The fields of a header line, by the version that the first record states.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
_RECORDS = """record_id string, record_type string, target_uri string, ip string, warc_date string, content_type string,
    http_header binary, payload binary, payload_bytes bigint, payload_digest string"""
_READ = "record_id string, record_type string, target_uri string, refers_to_id string, http_header binary, payload_bytes bigint, payload_digest string"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20


def _stream(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _digest(payload: bytes) -> str:
    return hashlib.sha1(payload).hexdigest()


def _http_parts(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP message's header, with the blank line that ends it, and its payload; other content has no header."""
    if block.startswith(b"HTTP/") and (end := block.find(b"\r\n\r\n")) >= 0:
        return block[: end + 4], block[end + 4 :]
    return b"", block


def parse_arc(name: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC file after its first, as WARC records."""
    stream = _stream(content)
    first = stream.readline()
    if not first.startswith(b"filedesc:"):
        raise ValueError(f"{name} doesn't begin with a filedesc record")
    about = stream.read(int(first.split(b" ")[-1]))
    fields = ARC_FIELDS[about.split(b" ")[0]]
    at = len(first) + len(about)
    while line := stream.readline():
        start, at = at, at + len(line)
        if not line.strip():
            continue
        values = line.rstrip(b"\r\n").split(b" ")
        if len(values) != len(fields):
            raise ValueError(f"{name}, byte {start}: {len(values)} fields, not {len(fields)}")
        head = {k: v.decode(errors="replace") for k, v in zip(fields, values, strict=True)}
        block = stream.read(int(head["length"]))
        if len(block) != int(head["length"]):
            raise ValueError(f"{name}, byte {start}: the file ends inside a record")
        at += len(block)
        header, payload = _http_parts(block)
        when = head["date"].ljust(14, "0")
        yield {
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{start}')}>",
            "record_type": "response" if header else "resource",
            "target_uri": head["url"], "ip": head["ip"], "content_type": head["content_type"],
            "warc_date": re.sub(r"(....)(..)(..)(..)(..)(..).*", r"\1-\2-\3T\4:\5:\6Z", when),
            "http_header": header, "payload": payload, "payload_bytes": len(payload), "payload_digest": _digest(payload),
        }


def parse_warc(name: str, content: bytes) -> Iterator[dict]:
    """The records of one WARC file; length and digest are those of the full payload, also for revisits."""
    stream = _stream(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: a record begins with {line[:40]!r}")
        head = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode(errors="replace").partition(":")
            head[key.strip().lower()] = value.strip()
        block = stream.read(int(head["content-length"]))
        header, payload = _http_parts(block)
        digest, size = _digest(payload), len(payload)
        stated = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
        if head["warc-type"] == "revisit":
            digest, size = stated, int(head["x-payload-length"])
        elif digest != stated:
            raise ValueError(f"{name}: {head['warc-record-id']} doesn't have the payload that its digest states")
        yield {
            "record_id": head["warc-record-id"], "record_type": head["warc-type"], "target_uri": head["warc-target-uri"],
            "refers_to_id": head.get("warc-refers-to"), "http_header": header, "payload_bytes": size, "payload_digest": digest,
        }


def _read(spark: SparkSession, path: str, parse, ddl: str) -> DataFrame:
    arrow = to_arrow_schema(StructType.fromDDL(ddl))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for name, content in zip(files.column("path").to_pylist(), files.column("content"), strict=True):
                held, size = [], 0
                for record in parse(name.rsplit("/", 1)[-1], content.as_py()):
                    held.append(record)
                    size += len(record.get("payload", b"")) + 1000
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema=arrow)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema=arrow)

    return spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(path).select("path", "content").mapInArrow(read, ddl)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder of ARC files, with all that their WARC form needs. Damaged files fail the job."""
    return _read(spark, path, parse_arc, _RECORDS)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder of WARC files, without payloads."""
    return _read(spark, path, parse_warc, _READ)


def with_revisits(records: DataFrame, order: str, least_bytes: int = 1000) -> DataFrame:
    """``records`` with refers_to_id: of equal payloads, only the record with the highest ``order`` stays whole.

    Payloads of fewer than ``least_bytes`` bytes are never revisits. Ties go to the highest
    record_id.
    """
    large = records.where(F.col("payload_bytes") >= least_bytes)
    last = F.max(F.struct(order, "record_id")).alias("last")
    whole = large.groupBy("payload_digest").agg(last, F.count("*").alias("n")).where("n > 1")
    whole = stored(whole.select(F.col("payload_digest").alias("digest"), F.col("last.record_id").alias("whole_id")), "whole-records")
    same = (F.col("payload_digest") == F.col("digest")) & (F.col("payload_bytes") >= least_bytes)
    refers = F.when(F.col("whole_id") != F.col("record_id"), F.col("whole_id"))
    return records.join(whole, same, "left").withColumn("refers_to_id", refers).drop("digest", "whole_id")


def _warc_record(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in records:
        for at in range(0, batch.num_rows, 500):
            out = []
            for r in batch.slice(at, 500).to_pylist():
                revisit = r["refers_to_id"] is not None
                block = r["http_header"] + (b"" if revisit else r["payload"])
                http = bool(r["http_header"])
                head = {
                    "WARC-Type": "revisit" if revisit else r["record_type"], "WARC-Record-ID": r["record_id"], "WARC-Date": r["warc_date"],
                    "WARC-Target-URI": r["target_uri"], "WARC-IP-Address": r["ip"],
                    "Content-Type": "application/http; msgtype=response" if http else r["content_type"],
                    "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(r["payload_digest"])).decode(),
                    "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
                }
                if revisit:
                    head |= {"WARC-Refers-To": r["refers_to_id"], "WARC-Profile": REVISIT_PROFILE, "X-Payload-Length": r["payload_bytes"]}
                lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
                out.append(f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])


def write_warc(records: DataFrame, path: str, records_per_file: int = 10_000) -> None:
    """Write records as compressed WARC files; those with refers_to_id leave out their payload.

    Spark's text writer puts the two line ends after each record that the format asks for.
    """
    lines = records.mapInArrow(_warc_record, "record binary").select(F.col("record").cast("string"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)
