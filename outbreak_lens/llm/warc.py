"""Web archives (WARC 1.1) whose records are compressed one by one with a dictionary of their own kind.

A file starts with a skippable Zstandard frame that holds a dictionary built from the first
records; each record follows as a frame of its own, so one record can be read without the rest.
Pages with the same large payload are stored once: the others are revisit records, which keep
the HTTP headers and name the record that has the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from io import BufferedReader

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_lens.llm.files import new_file, new_folder, one_task_each, open_file
from outbreak_lens.llm.workers import map_batches
from outbreak_lens.operators.joins import lookup_join
from outbreak_lens.session import ensure_checkpoint_dir

#: Magic number of the skippable frame that holds a file's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: The dictionary's size, and how much of the first records it is built from.
DICTIONARY_BYTES, SAMPLE_BYTES = 1 << 16, 1 << 21
#: Smaller payloads are always stored.
LEAST_SHARED = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVED_AT = "2000-01-01T00:00:00Z"


def _record_name(page_id: int | None) -> str:
    return f"<urn:x-page:{'none' if page_id is None else page_id}>"


def _page_id(name: str) -> int | None:
    value = name.removeprefix("<urn:x-page:").removesuffix(">")
    return None if value == "none" else int(value)


def record(page_id: int | None, url: str | None, payload: bytes, stored_as: int | None) -> bytes:
    """One WARC record: a revisit of page ``stored_as`` if that is given, else a response with the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [("WARC-Type", "response" if stored_as is None else "revisit"), ("WARC-Record-ID", _record_name(page_id)),
              ("WARC-Date", ARCHIVED_AT), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if stored_as is not None:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", _record_name(stored_as))]
    block = http + payload if stored_as is None else http
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for records like these; with too few to train on, their own bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_archive(out: pa.NativeFile, records: Iterator[bytes]) -> int:
    """Write records to an open file, holding only the dictionary's samples in memory; returns their number."""
    first, size = [], 0
    for item in records:
        first.append(item)
        size += len(item)
        if size >= SAMPLE_BYTES:
            break
    dictionary = _dictionary(first)
    out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary)
    pack = zstandard.ZstdCompressor(3, dict_data=zstandard.ZstdCompressionDict(dictionary))
    n = 0
    for source in (first, records):
        for item in source:
            out.write(pack.compress(item))
            n += 1
    return n


def _fields(lines: BufferedReader) -> dict[str, str]:
    fields = {}
    while (line := lines.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    return fields


def read_archive(path: str) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Each record of an archive: its WARC fields, HTTP fields and payload."""
    with open_file(path) as file:
        frame = file.read(8)
        if int.from_bytes(frame[:4], "little") != DICTIONARY_FRAME:
            raise ValueError(f"{path} does not start with a dictionary")
        dictionary = zstandard.ZstdCompressionDict(file.read(int.from_bytes(frame[4:], "little")))
        unpack = zstandard.ZstdDecompressor(dict_data=dictionary)
        with BufferedReader(unpack.stream_reader(file, read_across_frames=True), 1 << 18) as data:
            while data.readline():
                fields = _fields(data)
                block = data.read(int(fields["Content-Length"]) + 4)[:-4]
                head, _, payload = block.partition(b"\r\n\r\n")
                http = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                yield fields, http, payload


def with_stored_page(pages: DataFrame) -> DataFrame:
    """Add ``stored_as``: the largest page_id with the same payload of LEAST_SHARED bytes or more, for the other pages."""
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.when(F.length("payload") >= LEAST_SHARED, F.sha1("payload")))
    shared = (pages.where("digest is not null").groupBy("digest")
              .agg(F.count("*").alias("copies"), F.max("page_id").alias("kept")).where("copies > 1").select("digest", "kept"))
    joined = lookup_join(pages, shared.checkpoint(), "digest", "left")
    return joined.select("page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept")).alias("stored_as"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` (page_id, url, html), one file per task; returns path and n_records of each finished file.

    A NULL html is an empty payload, a NULL url is left out.  Repeated rows are archived each; those
    with the largest page_id of a shared payload all store it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (record(*(value.as_py() for value in row)) for batch in batches for row in zip(*batch.columns))
        if (first := next(rows, None)) is None:
            return
        with new_file(folder, ".warc.zst") as (out, path):
            n = write_archive(out, (r for part in ([first], rows) for r in part))
        yield pa.record_batch({"path": [path], "n_records": pa.array([n], pa.int64())})

    columns = with_stored_page(pages).select("page_id", "url", "payload", "stored_as")
    return map_batches(columns, write, "path string, n_records long").checkpoint()


def read_archives(files: DataFrame) -> DataFrame:
    """page_id, url, payload_bytes, payload_digest, record_type and refers_to of every record in archives (path).

    Size and digest are those of the full payload: computed from it in a response, and as recorded
    in a revisit.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            rows = []
            for fields, http, payload in read_archive(path):
                kind, refers_to = fields["WARC-Type"], fields.get("WARC-Refers-To")
                digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
                if kind == "response" and hashlib.sha1(payload).digest() != digest:
                    raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {path}")
                rows.append((_page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"),
                             len(payload) if kind == "response" else int(http["Content-Length"]), digest.hex(), kind,
                             _page_id(refers_to) if refers_to else None))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=[
                "page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return map_batches(one_task_each(files.select("path")), read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, then list every record as read back from the archives."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    return read_archives(write_archives(pages, new_folder(spark, "archives")))
