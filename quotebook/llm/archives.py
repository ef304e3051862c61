"""Convert legacy ARC web archives into WARC files, and read WARC files back.

An ARC file starts with a record that names its version, and that version's header line
says what the other records' lines hold.  A declared length ends each record.  WARC
records get identifiers, timestamps, types and digests made from the same content, so
converting a file again gives the same records.  Payloads that were archived before are
stored once: the others become revisits of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotebook.llm.ordering import ranges_for
from quotebook.llm.storage import own_name, read_file, write_file
from quotebook.operators.common import join_small, materialize

# Fields of a record's line by ARC version.
ARC_FIELDS = {
    1: ("url", "ip", "date", "type", "length"),
    2: ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
FILE_BYTES = 64 << 20   # a WARC file is closed once its records' uncompressed size passes this
PIECE_BYTES = 1 << 14    # read from a compressed file at a time
_SPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")   # the standard namespace for URLs
_BLANK = re.compile(rb"\r?\n\r?\n")
ARC_SCHEMA = ("source string, offset long, url string, ip string, date string, type string, head binary, payload binary, "
              "digest string")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """``(offset, fields of the line, content)`` of every record behind the file's description."""
    at, fields = 0, None
    while at < len(data):
        if data[at:at + 1] in b"\r\n":   # records are parted by line breaks
            at += 1
            continue
        end = data.index(b"\n", at)
        values = data[at:end].decode("latin-1").strip().split(" ")
        start = end + 1
        length = int(values[-1])
        if fields is None:
            if not values[0].startswith("filedesc:"):
                raise ValueError("an ARC file must start with its description")
            version = int(data[start:start + length].split(b" ", 1)[0])
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version}")
            fields = ARC_FIELDS[version]
        elif len(values) != len(fields):
            raise ValueError(f"a record's line at {at} has {len(values)} fields instead of {len(fields)}")
        else:
            yield at, dict(zip(fields, values)), data[start:start + length]
        if start + length > len(data):
            raise ValueError(f"the record at {at} ends early")
        at = start + length


def split_response(content: bytes, mime: str) -> tuple[bytes, bytes]:
    """HTTP head and payload; content that isn't an HTTP response gets a plain head."""
    if content.startswith(b"HTTP/") and (blank := _BLANK.search(content)):
        return content[:blank.end()], content[blank.end():]
    return f"HTTP/1.0 200 OK\r\nContent-Type: {mime}\r\n\r\n".encode(), content


def read_arc(files: DataFrame, name: str = "path", content: str = "content") -> DataFrame:
    """All records of ARC files, given as rows of a name and the file's bytes; null content has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, data in zip(*(column.to_pylist() for column in batch.columns)):
                if data and data[:2] == b"\x1f\x8b":
                    data = gzip.decompress(data)
                rows = []
                for offset, line, record in arc_records(data or b""):
                    head, payload = split_response(record, line["type"])
                    rows.append((source, offset, line["url"], line["ip"], line["date"], line["type"], head, payload, payload_digest(payload)))
                columns = zip(*rows) if rows else [[]] * 9
                kinds = [pa.string(), pa.int64(), *[pa.string()] * 4, pa.binary(), pa.binary(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = [part.split()[0] for part in ARC_SCHEMA.split(", ")]
    return files.select(F.col(name).alias("path"), F.col(content).alias("content")).mapInArrow(run, ARC_SCHEMA)


def record_id(source: str, offset: int) -> str:
    """A record's identifier, always the same for the same place in the same ARC file."""
    return f"urn:uuid:{uuid.uuid5(_SPACE, f'{source}#{offset}')}"


def warc_date(date: str) -> str:
    """``yyyyMMddHHmmss``, or a shorter beginning of it, as WARC writes it; what can't be read is 1970."""
    digits = date if re.fullmatch("[0-9]{4,14}", date) else "1970"
    digits += "19700101000000"[len(digits):]
    try:
        return datetime.strptime(digits, "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "1970-01-01T00:00:00Z"


def warc_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member of its own, so that readers can start at any record."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return gzip.compress(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def write_warc(records: DataFrame, folder: str, rank: str = "offset", least_bytes: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the records of :func:`read_arc` as WARC files in ``folder``; returns their ``name`` s.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one with the largest
    ``rank`` (a column of whole numbers; null is smallest) holds the payload and the others
    revisit it; between equal ranks the last place counts.  Shorter payloads are always stored.
    """
    place = F.struct(F.coalesce(F.col(rank).cast("long"), F.lit(-(1 << 63))).alias("rank"), "source", "offset")
    stored = (records.filter(F.length("payload") >= least_bytes).groupBy("digest")
              .agg(F.max(place).alias("first"), F.count("*").alias("many")).filter("many > 1")
              .select("digest", F.col("first.source").alias("first_source"), F.col("first.offset").alias("first_offset")))
    # The digest also binds short payloads, which never revisit; equal digests have equal lengths.
    joined = join_small(records, materialize(stored, "stored-payloads"), "digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, size = TaskContext.get().partitionId(), 0, 0
        out: list[bytes] = []

        def close() -> pa.RecordBatch:
            nonlocal number, size
            name = own_name(f"part-{part:06d}-{number:06d}.warc.gz")
            info = warc_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{record_id(name, 0)}>", "WARC-Date": warc_date(""),
                                "WARC-Filename": name, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")
            write_file(folder, name, [info, *out])
            number, size = number + 1, 0
            out.clear()
            return pa.RecordBatch.from_pydict({"name": [name]})

        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                for r in batch.slice(at, 100).to_pylist():
                    revisit = r["first_source"] is not None and (r["source"], r["offset"]) != (r["first_source"], r["first_offset"])
                    block = r["head"] if revisit else r["head"] + r["payload"]
                    out.append(warc_record({
                        "WARC-Type": "revisit" if revisit else "response",
                        "WARC-Record-ID": f"<{record_id(r['source'], r['offset'])}>",
                        "WARC-Date": warc_date(r["date"]), "WARC-Target-URI": r["url"], "WARC-IP-Address": r["ip"],
                        "WARC-Payload-Digest": f"sha1:{r['digest']}", "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
                        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
                        "WARC-Refers-To": f"<{record_id(r['first_source'], r['first_offset'])}>" if revisit else None,
                        "Content-Type": "application/http; msgtype=response"}, block))
                    size += len(block)
                    if size >= file_bytes:
                        yield close()
        if out:
            yield close()

    columns = ["source", "offset", "url", "ip", "date", "head", "payload", "digest", "first_source", "first_offset"]
    return materialize(joined.select(*columns).mapInArrow(run, "name string"), "warc-file-list")


def warc_records(data: memoryview) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(fields, block)`` of every record of a compressed WARC file."""
    at = 0
    while at < len(data):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            # What a member leaves over is copied, so it gets the file in small pieces.
            piece = data[at:at + PIECE_BYTES]
            if not piece:
                raise ValueError("a WARC file ends within a record")
            parts.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block = rest[:int(fields["Content-Length"])]
        if rest[len(block):] != b"\r\n\r\n":
            raise ValueError("a WARC record doesn't end where it should")
        yield fields, block


def read_warc(files: DataFrame, folder: str) -> DataFrame:
    """The response and revisit records of WARC files.

    Columns: ``record_id``, ``record_type``, ``refers_to`` (a record id), ``head``, ``payload`` (null for
    revisits) and ``payload_digest``; a stored payload that doesn't match its digest raises an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                for fields, block in warc_records(read_file(folder, name)):
                    if fields["WARC-Type"] not in ("response", "revisit"):
                        continue
                    head, payload = split_response(block, "")
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    stored = fields["WARC-Type"] == "response"
                    if stored and payload_digest(payload) != digest:
                        raise ValueError(f"damaged payload in {name}")
                    rows.append({"record_id": fields["WARC-Record-ID"], "record_type": fields["WARC-Type"],
                                 "refers_to": fields.get("WARC-Refers-To"), "head": head,
                                 "payload": payload if stored else None, "payload_digest": digest})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("head", pa.binary()), ("payload", pa.binary()), ("payload_digest", pa.string())])
    return files.repartition(ranges_for(files)).mapInArrow(
        run, "record_id string, record_type string, refers_to string, head binary, payload binary, payload_digest string")


def archive_summary(records: DataFrame, key_header: str) -> DataFrame:
    """One row per record, keyed by a whole number in the HTTP header ``key_header``.

    Columns: ``key``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``, the key of the
    record that holds a revisit's payload.
    """
    key = F.regexp_extract(F.col("head").cast("string"), rf"(?i)\r\n{re.escape(key_header)}: *(-?[0-9]+)", 1)
    own = materialize(records.select("record_id", "record_type", "refers_to", "payload_digest", F.length("payload").cast("long").alias("size"),
                                     F.when(key != "", key.cast("long")).alias("key")), "warc-records")
    revisited = own.filter("refers_to is not null").select(F.col("refers_to").alias("record_id")).distinct()
    held = own.join(revisited, "record_id").select(F.col("record_id").alias("refers_to"), F.col("key").alias("held_key"),
                                                   F.col("size").alias("held_size"))
    return own.join(held, "refers_to", "left").select(
        "key", F.coalesce("size", "held_size").alias("payload_bytes"), "payload_digest", "record_type", F.col("held_key").alias("refers_to"))
