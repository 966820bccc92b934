"""Web archives (WARC 1.1) compressed record by record with a shared Zstandard dictionary.

A dictionary is built from a sample of the records and stands in a skippable frame at the start of every
archive, and each record is a Zstandard frame of its own, so small pages compress well and can still be read one by one.
Pages with an equal payload are archived once; the others are revisits of that record.

Spark's text writer puts the archives on any file system that it knows, and a failed task leaves nothing behind. Between
two records it writes an empty skippable frame, which readers of Zstandard pass over.
"""

from __future__ import annotations

import hashlib
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.session import run_folder

DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
EMPTY_FRAME = b"\x50\x2a\x4d\x18\0\0\0\0"
#: The dictionary's size, and how many records of which length it is built from.
DICTIONARY_BYTES, SAMPLE_RECORDS, SAMPLE_BYTES = 1 << 16, 2000, 1 << 13
_ID = "urn:page:"


def record(page_id: str, url: str | None, payload: bytes, digest: str, first_id: str | None, date: str) -> bytes:
    """A response record, or a revisit of the record of ``first_id``, which keeps the HTTP header but not the payload."""
    uri = re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "") or _ID + quote(page_id, safe="")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first_id is None else http
    fields = {"WARC-Type": "response" if first_id is None else "revisit", "WARC-Record-ID": f"<{_ID}{quote(page_id, safe='')}>", "WARC-Date": date,
              "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http;msgtype=response",
              "Content-Length": len(block)}
    if first_id is not None:
        fields |= {"WARC-Refers-To": f"<{_ID}{quote(first_id, safe='')}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return ("WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def parse_records(archive: bytes | memoryview) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of every record of a Zstandard archive, with or without a dictionary."""
    dictionary = None
    if bytes(archive[:4]) == DICTIONARY_MAGIC:
        dictionary = bytes(archive[8:8 + int.from_bytes(archive[4:8], "little")])
        if dictionary[:4] == zstandard.FRAME_HEADER:
            dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
        dictionary = zstandard.ZstdCompressionDict(dictionary)
    reader = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(archive, read_across_frames=True), 1 << 16)
    while version := reader.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Not the start of a WARC record: {version[:40]!r}")
        fields = {}
        while (line := reader.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = reader.read(size := int(fields["content-length"]))
        if len(block) < size or reader.read(4) != b"\r\n\r\n":
            raise ValueError(f"Record {fields.get('warc-record-id')} is cut short")
        yield fields, block


def build_dictionary(pages: DataFrame) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from the first SAMPLE_BYTES of about SAMPLE_RECORDS records, twice as many at most; None if there are too few to learn from."""
    rows = pages.select("id", "url", F.expr(f"substring(encode(html, 'UTF-8'), 1, {SAMPLE_BYTES})").alias("payload"))
    every = max(1, pages.count() // SAMPLE_RECORDS)  # so that tasks send no more than the sample to the driver
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).limit(2 * SAMPLE_RECORDS)
    samples = [record(row.id, row.url, bytes(row.payload), "", None, "") for row in chosen.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8)
    except zstandard.ZstdError:
        return None


def write_archives(pages: DataFrame, folder: str, smallest: int = 100, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record of every page to ``*.warc.zst`` files in the new folder ``folder``, one file for each Spark task.

    Of pages with equal payloads of at least ``smallest`` bytes, that with the smallest id is a response and the others revisit
    it; shorter ones are all responses. A NULL payload is empty, and a page without a URL goes by its id. Rows without an id are left
    out, since a record needs one. Repeated rows give repeated records, all of the same type. An empty table gives no records.
    Other columns are ignored.
    """
    spark = pages.sparkSession
    rows = (pages.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("key"), F.col(id_col).cast("string").alias("id"), F.col(url_col).alias("url"),
                    F.coalesce(F.col(html_col), F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256)))
    large = rows.where(F.octet_length("html") >= smallest).select("key", "digest")
    firsts = large.groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first != last").drop("last")
    # The payloads themselves meet on the page's id, so a page with many copies makes no task larger.
    revisits = large.join(firsts, "digest").where("key != first").distinct()
    records = (rows.join(revisits, ["key", "digest"], "left")
               .select("id", "url", F.col("html").cast("binary").alias("payload"), "digest", F.col("first").cast("string").alias("first_id")))
    dictionary, date = build_dictionary(rows), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    shared = spark.sparkContext.broadcast(dictionary and dictionary.as_bytes())

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value and zstandard.ZstdCompressionDict(shared.value)
        compressor = zstandard.ZstdCompressor(dict_data=known)
        frames = [DICTIONARY_MAGIC + len(shared.value).to_bytes(4, "little") + shared.value] if known else []
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                columns = (column.to_pylist() for column in batch.slice(start, 256).columns)
                frames += [compressor.compress(record(*row, date)) for row in zip(*columns)]
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["value"])
                frames = []

    frames = records.mapInArrow(compress, "value binary").select(F.col("value").cast("string"))
    frames.write.option("lineSep", EMPTY_FRAME.decode()).option("compression", "none").text(folder)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in files.listStatus(hadoop.Path(folder)):
        if (path := status.getPath()).getName().endswith(".txt"):
            files.rename(path, hadoop.Path(folder, path.getName().removesuffix(".txt") + ".warc.zst"))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """``id, record_type, refers_to, url, payload_bytes, payload_digest, payload`` of every response and revisit in ``folder``.

    Digests of responses are computed from what was read, and a payload that differs from its record's digest is an error. A revisit
    has size and digest of the page it stands for, and a NULL payload; without ``payloads`` all are NULL.
    """

    def page_id(uri: str | None) -> str | None:
        return uri and unquote(uri.strip("<>").removeprefix(_ID))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                found, held = [], 0
                for fields, block in parse_records(memoryview(archive.as_buffer())):
                    if (kind := fields["warc-type"]) not in ("response", "revisit"):
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = fields["warc-payload-digest"].removeprefix("sha256:")
                    size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
                    if kind == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                        raise ValueError(f"The payload of {fields['warc-record-id']} isn't what its digest says")
                    found.append((page_id(fields["warc-record-id"]), kind, page_id(fields.get("warc-refers-to")), fields["warc-target-uri"], size, digest,
                                  payload if payloads and kind == "response" else None))
                    held += len(payload)
                    if held > 1 << 22 or len(found) == 10_000:
                        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema)
                        found, held = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema)

    schema = pa.schema([*((name, pa.string()) for name in ("id", "record_type", "refers_to", "url")), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary())])
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder).select("content")
    return archives.mapInArrow(parse, "id string, record_type string, refers_to string, url string, payload_bytes long, payload_digest string, payload binary")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the session's shared folder and list the records read back."""
    folder = run_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(spark, folder, payloads=False).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))
