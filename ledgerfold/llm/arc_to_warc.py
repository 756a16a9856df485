"""Convert legacy ARC web archives to WARC archives, and read WARC archives back.

An ARC file starts with a version block that names the fields of its header lines; version 1 and 2 differ. Each
record is a header line and as many bytes as the line declares. The conversion keeps the captured bytes and makes
up what ARC lacks: record ids, ISO timestamps, record types and digests. Records that repeat an earlier payload
become revisits, which point to the first one instead of storing the payload again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.files import new_name, reading, writing

# Fields of a header line by format version, as the version block's third line spells them.
FIELDS = {
    1: ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    2: ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset",
        "Filename", "Archive-length"],
}
RECORDS = ("record_id string, uri string, ip string, date string, mime string, head binary, payload binary, "
           "payload_bytes long, digest string")
_PER_FILE = 256 << 20


def parse_arc(content: bytes) -> Iterator[dict]:
    """The captures of one ARC file: header fields by name, plus ``offset`` and ``block``. Gzip is recognized."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, fields = 0, FIELDS[1]
    while at < len(content):
        if content[at] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at:end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r")
        if line.startswith("filedesc:"):
            length = int(line.rsplit(" ", 1)[1])
            block = content[end + 1:end + 1 + length].decode("utf-8", "replace").split("\n")
            version = int(block[0].split(" ")[0])
            named = block[1].split() if len(block) > 1 and block[1].strip() else []
            fields = named or FIELDS[version]
        else:
            values = line.rsplit(" ", len(fields) - 1)  # only the URL may hold spaces
            if len(values) != len(fields) or not values[-1].isdigit():
                raise ValueError(f"not an ARC header line at byte {at}: {line[:200]!r}")
            length = int(values[-1])
            if end + 1 + length > len(content):
                raise ValueError(f"the record at byte {at} declares {length} bytes, which the file does not have")
            yield dict(zip(fields, values, strict=True)) | {"offset": at, "block": content[end + 1:end + 1 + length]}
        at = end + 1 + length


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The header and payload of a captured HTTP response. One cut off before its blank line has no payload."""
    head, blank, payload = block.partition(b"\r\n\r\n")
    return head + blank, payload


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_date(date: str) -> str:
    """ARC's yyyymmddhhmmss, or a leading part of it, as an ISO time in UTC."""
    full = date + "00000101000000"[len(date):]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def arc_records(arcs: DataFrame) -> DataFrame:
    """The captures in a table of ARC files (``path``, ``content``), with ids, times and digests made for WARC."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows, size = [], 0
                for found in parse_arc(content.as_py() or b""):
                    block = found["block"]
                    head, payload = split_http(block) if block.startswith(b"HTTP/") else (b"", block)
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path.as_py()}#{found['offset']}")
                    rows.append({"record_id": f"urn:uuid:{name}", "uri": found["URL"], "ip": found["IP-address"],
                                 "date": warc_date(found["Archive-date"]), "mime": found["Content-type"],
                                 "head": head, "payload": payload, "payload_bytes": len(payload),
                                 "digest": payload_digest(payload)})
                    size += len(block)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kind)

    kind = pa.schema([(n, t) for n, t in [(c, pa.string()) for c in ("record_id", "uri", "ip", "date", "mime")]
                      + [("head", pa.binary()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                         ("digest", pa.string())]])
    return arcs.select("path", "content").mapInArrow(parse, RECORDS)


def warc_record(row: dict) -> bytes:
    """One WARC record as its own gzip member. A row with ``first_id`` becomes a revisit of that record."""
    revisit = row["first_id"] is not None
    http = bool(row["head"])
    block = row["head"] + (b"" if revisit else row["payload"])
    headers = {
        "WARC-Type": "revisit" if revisit else "response" if http else "resource",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["uri"],
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "X-Payload-Length": row["payload_bytes"],
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http; msgtype=response" if http else row["mime"],
    }
    if revisit:
        headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    "WARC-Refers-To": f"<{row['first_id']}>", "WARC-Refers-To-Target-URI": row["first_uri"]}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    text = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return gzip.compress(text + block + b"\r\n\r\n", 4)


def convert(spark: SparkSession, arcs: DataFrame, folder: str, order: Column | None = None) -> DataFrame:
    """Write the captures in ``arcs`` as WARC archives under ``folder``; returns the list of archives.

    Of captures with equal payloads, empty ones included, the first by ``order`` is stored and the others revisit
    it. ``order`` is an expression over the columns of ``arc_records``; by default the earliest capture comes
    first. An empty table writes no archive. The ARC files are read twice, once for the digests alone, so that no
    copy of the payloads is stored on the way.
    """
    records = arc_records(arcs)
    order = F.struct("date", "record_id") if order is None else order
    first = records.groupBy("digest").agg(F.min(F.struct(order.alias("o"), "record_id", "uri")).alias("first"))
    first = first.select("digest", F.col("first.record_id").alias("first_id"), F.col("first.uri").alias("first_uri"))
    first.write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    repeats = F.col("first_id") != F.col("record_id")
    typed = records.join(first, "digest").select(
        *records.columns, F.when(repeats, F.col("first_id")).alias("first_id"), "first_uri")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in range(0, len(batch), 100)
                for row in batch.slice(part, 100).to_pylist())
        row = next(rows, None)
        while row is not None:
            path, size, count = new_name(folder, ".warc.gz"), 0, 0
            with writing(path) as out:
                while row is not None and size < _PER_FILE:
                    member = warc_record(row)
                    out.write(member)
                    size, count, row = size + len(member), count + 1, next(rows, None)
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count])], ["path", "n_records"])

    typed.mapInArrow(write, "path string, n_records long").write.parquet(f"{folder}/archives")
    return spark.read.parquet(f"{folder}/archives")


def read_warc(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of an open, gzipped WARC archive."""
    with gzip.GzipFile(fileobj=file) as data:
        while line := data.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {line[:100]!r}")
            headers = {}
            while (line := data.readline().decode("utf-8").rstrip("\r\n")):
                name, _, value = line.partition(": ")
                headers[name] = value
            yield headers, data.read(int(headers["Content-Length"]))
            data.read(4)


def warc_payloads(archives: DataFrame) -> DataFrame:
    """(``uri``, ``record_type``, ``payload_bytes``, ``payload_digest``, ``refers_to_uri``) of archived records.

    Stored payloads are measured again; a revisit has what its record says about the payload it stands for.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                with reading(path) as file:
                    for headers, block in read_warc(file):
                        revisit = headers["WARC-Type"] == "revisit"
                        payload = split_http(block)[1] if "msgtype" in headers["Content-Type"] else block
                        rows.append({
                            "uri": headers["WARC-Target-URI"], "record_type": headers["WARC-Type"],
                            "payload_bytes": int(headers["X-Payload-Length"]) if revisit else len(payload),
                            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
                            else payload_digest(payload), "refers_to_uri": headers.get("WARC-Refers-To-Target-URI")})
                yield pa.RecordBatch.from_pylist(rows, kind)

    kind = pa.schema([("uri", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                      ("payload_digest", pa.string()), ("refers_to_uri", pa.string())])
    return archives.repartition("path").mapInArrow(
        read, "uri string, record_type string, payload_bytes long, payload_digest string, refers_to_uri string")
