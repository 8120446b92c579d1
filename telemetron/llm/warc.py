"""Write web pages to Zstandard-compressed WARC archives and read such archives back.

An archive starts with a skippable frame that holds a compression dictionary; then each record is a frame
of its own, so a reader needs no more memory than one record.  A page whose payload another page already
has is written as a revisit record without the payload.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.session import qualified_path

DICTIONARY_FRAME = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 65_536
#: Records that a writer holds back to train its archive's dictionary.
TRAINING_BYTES = 2 << 20
MIN_REVISIT_BYTES = 1000
READ_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, "
    "payload_digest string, payload binary, archive string"
)


class WarcError(ValueError):
    """An archive that isn't what its headers say."""


def build_record(record_id: str, uri: str, payload: bytes, size: int, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit of ``refers_to`` whose block is the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join(uri.split()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        **({"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT_PROFILE} if refers_to else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def parse_record(record: bytes) -> dict:
    """Fields of one record.  Its version, required headers, lengths and payload digest must be right."""
    head, blank, rest = record.partition(b"\r\n\r\n")
    if not blank or not head.startswith(b"WARC/1."):
        raise WarcError("not a WARC record")
    fields = _fields(head)
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys():
        raise WarcError(f"missing headers: {', '.join(sorted(missing))}")
    length = fields["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise WarcError(f"content length is {length}, the record has {len(rest) - 4} bytes")
    block = rest[:-4]
    http, _, payload = block.partition(b"\r\n\r\n") if "http" in fields.get("content-type", "") else (b"", b"", block)
    size = int(_fields(http).get("content-length", len(payload)))
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    digest = base64.b32decode(digest).hex() if digest else hashlib.sha1(payload).hexdigest()
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (size != len(payload) or digest != hashlib.sha1(payload).hexdigest()):
        raise WarcError(f"the payload of {fields['warc-record-id']} doesn't match its length and digest")
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def train_dictionary(records: list[bytes]) -> bytes | None:
    """None if the records are too few or too short to learn from."""
    pieces = [r[k : k + 4096] for r in records for k in range(0, len(r), 4096)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return None


def write_frames(out, records: Iterator[bytes]) -> int:
    """Write an archive to the binary stream ``out``; the number of records."""
    first, size, n = [], 0, 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= TRAINING_BYTES:
            break
    raw = train_dictionary(first)
    if raw:
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
    compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(raw) if raw else None)
    for source in (first, records):
        for record in source:
            out.write(compressor.compress(record))
            n += 1
    return n


def read_frames(source) -> Iterator[bytes]:
    """The records of an archive, one at a time, from a binary stream.  A cut-off frame is an error."""
    data = source.read(8)
    dictionary = None
    if len(data) == 8 and struct.unpack("<II", data)[0] == DICTIONARY_FRAME:
        raw = source.read(struct.unpack("<II", data)[1])
        if raw.startswith(FRAME_MAGIC):  # the dictionary may be compressed itself
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        dictionary, data = zstandard.ZstdCompressionDict(raw), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or source.read(READ_BYTES):
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                data = frame.unused_data
                break
            data = source.read(READ_BYTES)
            if not data:
                raise WarcError("the archive ends within a record")
        yield b"".join(parts)


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html"
) -> DataFrame:
    """Write every row of ``pages`` as a record below ``folder``, one archive a task; the archives' (archive, records).

    Of equal payloads of at least ``MIN_REVISIT_BYTES`` bytes the row with the largest id is a response and the
    others revisit it; rows that repeat this id are responses too.  A null payload is empty, a null URI too.  The
    archives of failed or repeated tasks aren't in the result, which is kept in ``folder`` as well.
    """
    spark = pages.sparkSession
    url = qualified_path(spark, folder)
    store, root = fs.FileSystem.from_uri(url)
    store.create_dir(root)
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    records = pages.select(
        F.col(id_col).alias("id"), F.col(uri_col).alias("uri"), payload.alias("payload"), F.sha1(payload).alias("digest")
    ).withColumn("size", F.length("payload"))
    copies = (
        records.filter(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy(F.col("digest").alias("shared"))
        .agg(F.max("id").alias("keeper"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
    )
    revisit = F.col("keeper").isNotNull() & ~F.col("id").eqNullSafe(F.col("keeper"))
    rows = records.join(copies, records["digest"] == copies["shared"], "left").select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).alias("id"),
        F.coalesce("uri", F.lit("")).alias("uri"),
        F.when(~revisit, F.col("payload")).otherwise(F.lit(b"")).alias("payload"),
        "size",
        "digest",
        F.when(revisit, F.concat(F.lit("urn:page:"), F.col("keeper").cast("string"))).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built = (build_record(*row.values(), date) for b in batches for i in range(b.num_rows) for row in b.slice(i, 1).to_pylist())
        first = next(built, None)
        if first is None:
            return
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        with store.open_output_stream(f"{root}/{name}") as out:
            n = write_frames(out, _after(first, built))
        yield pa.RecordBatch.from_pylist([{"archive": f"{url}/{name}", "records": n}])

    rows.mapInArrow(write, "archive string, records long").write.parquet(f"{folder}/archives")
    return spark.read.parquet(f"{folder}/archives")


def _after(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives whose locations are in the column ``archive``, one task an archive.

    ``payload_bytes`` and ``payload_digest`` (SHA-1, hex) describe the full payload, also of a revisit, whose
    ``payload`` is null.  An archive with a damaged record fails the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                store, path = fs.FileSystem.from_uri(archive)
                with store.open_input_stream(path) as source:
                    held, size = [], 0
                    for record in read_frames(source):
                        held.append(parse_record(record) | {"archive": archive})
                        size += len(record)
                        if size >= READ_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist(held, schema)

    texts = ("record_id", "record_type", "target_uri", "refers_to")
    schema = pa.schema(
        [*((name, pa.string()) for name in texts), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
         ("payload", pa.binary()), ("archive", pa.string())]
    )
    spread = archives.select("archive").repartition(max(1, archives.count()))
    return spread.mapInArrow(read, RECORD_SCHEMA)
