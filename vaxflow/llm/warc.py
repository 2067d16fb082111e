"""Writing and reading web archives (WARC) as distributed tables.

Every record is a gzip member of its own, as the format recommends, so a
large archive can be read by many tasks.  A reading task gets a byte range.
It looks for the gzip magic number, accepts a place only if what follows
decodes to a WARC header, and from there goes member by member.  It owns the
records that start in its range and reads the last one to its end, so every
record is read once, wherever the ranges are cut.

Writers name each file anew and report it in their result.  Only files of
finished tasks are in that list, so a repeated or lost task leaves no record
twice and none half written.
"""

from __future__ import annotations

import base64
import hashlib
import re
import time
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxflow.llm.tables import read_table, stored
from vaxflow.session import new_run_folder

SPLIT_BYTES = 64 << 20
FILE_BYTES = 1 << 30
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAGIC = b"\x1f\x8b\x08"
_STEP = 1 << 16


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(name: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One gzip member; a revisit carries the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response",
              "Content-Length": str(len(block))}
    if url is not None:
        fields["WARC-Target-URI"] = urllib.parse.quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": IDENTICAL}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def decode_record(record: bytes) -> dict:
    """The fields of a record; digest and length are those of the full payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    length = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1]) if revisit else len(payload)
    return {"record_id": fields["WARC-Record-ID"][1:-1], "record_type": fields["WARC-Type"],
            "url": fields.get("WARC-Target-URI"), "refers_to": fields.get("WARC-Refers-To", "<>")[1:-1] or None,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
            "payload_bytes": length, "payload": None if revisit else payload}


class _Range:
    """A byte range of a file that can be read past its end."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self.file, self.start, self.length = file, start, end - start
        # A magic number may begin in the range's last bytes.
        self.data = bytearray(file.read_at(self.length + len(_MAGIC) - 1, start))

    def piece(self, at: int) -> memoryview:
        if at + _STEP > len(self.data):
            self.data += self.file.read_at(_STEP, self.start + len(self.data))
        return memoryview(bytes(self.data[at:at + _STEP]))

    def member(self, at: int, only_start: bool = False) -> tuple[bytes, int] | None:
        """Decode the gzip member at ``at``; None if there is no WARC record."""
        unpacker, out = zlib.decompressobj(31), []
        try:
            while not unpacker.eof:
                piece = self.piece(at)
                if not piece:
                    return None
                out.append(unpacker.decompress(piece))
                at += len(piece) - len(unpacker.unused_data)
                if len(out) == 1 and not out[0].startswith(b"WARC/1."):
                    return None
        except zlib.error:
            return None
        return b"".join(out), at

    def records(self) -> Iterator[bytes]:
        at = 0
        while True:
            self.piece(at)
            at = self.data.find(_MAGIC, at)
            if not 0 <= at < self.length:
                return
            found = self.member(at)
            if found is None:
                at += 1
            else:
                record, at = found
                yield record


def write_warc(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) under ``folder``.

    Of pages with equal payloads the one with the largest ``page_id`` is stored
    and the others refer to it, unless the payload has fewer than
    ``least_revisit_bytes`` bytes.  A NULL html is an empty payload.  Returns
    the list of files: ``path``, ``bytes`` and ``records``.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    named = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = (named.filter(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1 AND original IS NOT NULL"))
    revisits = (named.select("page_id", "digest").join(repeated, "digest").filter(~F.col("page_id").eqNullSafe(F.col("original")))
                .select(F.col("page_id").alias("revisit"), F.col("digest").alias("revisit_digest"), "original").distinct())
    rows = (named.join(revisits, F.col("page_id").eqNullSafe(F.col("revisit")) & (F.col("digest") == F.col("revisit_digest")), "left")
            .select("page_id", "url", "payload", "original"))
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, path, size, records = None, "", 0, 0
        for batch in batches:
            for page_id, url, payload, original in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    path, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{path}", compression=None)
                record = encode_record(f"urn:page:{page_id}", url, payload, None if original is None else f"urn:page:{original}", date)
                out.write(record)
                size, records = size + len(record), records + 1
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size], "records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size], "records": [records]})

    return stored(rows.mapInArrow(run, "path string, bytes long, records long"), "warc-files")


def read_warc(files: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES, payloads: bool = True) -> DataFrame:
    """The records of the ``files`` (``path``, ``bytes``) under ``folder``.

    Bytes that belong to no readable record are skipped.
    """
    starts = files.filter("bytes > 0").select("path", "bytes", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    columns = ["record_id", "record_type", "url", "refers_to", "payload_digest", "payload_bytes", *["payload"] * payloads]
    kinds = pa.schema([(c, {"payload": pa.binary(), "payload_bytes": pa.int64()}.get(c, pa.string())) for c in columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(f"{root}/{path}") as file:
                    rows, held = [], 0
                    for record in _Range(file, start, min(start + split_bytes, size)).records():
                        rows.append(decode_record(record))
                        held += len(record)
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    splits = max(1, starts.count())
    schema = ", ".join(f"{c} {'binary' if c == 'payload' else 'long' if c == 'payload_bytes' else 'string'}" for c in columns)
    return starts.repartition(splits).mapInArrow(run, schema)


def page_archive(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    folder = new_run_folder(spark, "warc")
    files = write_warc(read_table(spark, base, "pages"), folder)
    page = F.regexp_extract
    return read_warc(files, folder, payloads=False).select(
        page("record_id", r"^urn:page:(-?\d+)$", 1).try_cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", page("refers_to", r"^urn:page:(-?\d+)$", 1).try_cast("long").alias("refers_to"))
