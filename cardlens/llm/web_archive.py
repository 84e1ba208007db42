"""Web archives: WARC files compressed with Zstandard, one frame per record.

An archive begins with a skippable frame that holds the compression dictionary, as the
WARC-over-Zstandard convention asks, so each record can be decompressed alone. Pages
with equal payloads are stored once, as a response; the others are revisit records
that refer to it. The reader checks the headers, lengths and digests of every record.
"""

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.texts import sample_rows, settled
from cardlens.operators.joins import split_left_join
from cardlens.plans.workspace import new_work_dir

DICTIONARY_FRAME = 0x184D2A5D
READ_BYTES = 1 << 14
RECORD_ID = "urn:page:{}"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload string"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, upper case."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One record. A revisit keeps the HTTP headers, with the payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_ID.format('' if page_id is None else page_id)}>",
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "WARC-Refers-To": f"<{RECORD_ID.format(refers_to)}>" if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None) + "\r\n"
    return head.encode("utf-8") + block + b"\r\n\r\n"


def _headers(block: bytes, first: bytes) -> tuple[dict[str, str], int]:
    """Header fields after a first line that must begin with ``first``, and where the body begins."""
    end = block.find(b"\r\n\r\n")
    lines = block[:end].decode("utf-8").split("\r\n")
    if end < 0 or not lines[0].startswith(first.decode()):
        raise ValueError(f"not a header that begins with {first.decode()}: {block[:40]!r}")
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines[1:])}, end + 4


def parse_record(record: bytes) -> tuple:
    """A row of ``READ_SCHEMA``; ValueError if a header is missing or a length or digest doesn't fit."""
    head, at = _headers(record, b"WARC/1.")
    missing = {"warc-type", "warc-record-id", "content-length", "warc-payload-digest"} - head.keys()
    block, rest = record[at : at + int(head.get("content-length", -1))], record[at + int(head.get("content-length", -1)) :]
    if missing or len(block) != int(head["content-length"]) or rest != b"\r\n\r\n":
        raise ValueError(f"broken record {head.get('warc-record-id')}: missing {sorted(missing)} or wrong length")
    http, body = _headers(block, b"HTTP/")
    digest, revisit, length = head["warc-payload-digest"].removeprefix("sha1:"), head["warc-type"] == "revisit", int(http["content-length"])
    payload = None if revisit else block[body:]
    if payload is not None and (len(payload) != length or payload_digest(payload) != digest):
        raise ValueError(f"payload of record {head['warc-record-id']} doesn't match its length or digest")
    number = lambda field: int(n) if (n := head.get(field, "").strip("<>").rpartition(":")[2]) else None
    text = None if payload is None else payload.decode("utf-8", "replace")
    return number("warc-record-id"), head.get("warc-target-uri"), length, digest, head["warc-type"], number("warc-refers-to"), text


def read_archive(archive: bytes) -> Iterator[tuple]:
    """Rows of all records: the dictionary from the leading frame, then one frame per record."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary frame")
    options = {"dict_data": zstandard.ZstdCompressionDict(archive[8 : 8 + size])} if size else {}
    reader, view, at = zstandard.ZstdDecompressor(**options), memoryview(archive), 8 + size
    while at < len(view):
        frame, record = reader.decompressobj(), []
        while not frame.eof:
            # A small piece at a time: what a frame leaves over is copied.
            piece = view[at : at + READ_BYTES]
            if not len(piece):
                raise ValueError("the archive ends inside a record")
            record.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield parse_record(b"".join(record))


def train_dictionary(pages: DataFrame, html: str = "html", key: str = "page_id", rows: int = 1000, size: int = 32_768) -> bytes:
    """A compression dictionary from at most ``rows`` pages' first and last parts; empty if there is too little to learn from."""
    ends = F.concat(F.substring(html, 1, 2000), F.substring(html, -500, 500))
    samples = [r["ends"].encode("utf-8") for r in sample_rows(pages.select(key, ends.alias("ends")), key, rows).collect() if r["ends"]]
    if len(samples) < 20:
        return b""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # the samples are too alike or too short
        return b""


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, digest, refers_to`` of the pages whose payload an earlier page_id has; ``pages`` has page_id and html.

    Pages without an id are never referred to. Repeated ids with equal payloads are all responses.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = settled(pages.select("page_id", F.when(F.octet_length(payload) >= least_bytes, F.sha1(payload)).alias("digest")))
    firsts = digests.where("digest is not null").groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_rows"))
    linked = split_left_join(digests, settled(firsts.where("_rows > 1")), ["digest"])
    return linked.where("refers_to is not null and not page_id <=> refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, dictionary: bytes = b"", least_bytes: int = 0, archive_bytes: int = 16 << 20, level: int = 3) -> DataFrame:
    """Write a record for every page into archives of about ``archive_bytes`` under ``folder``; returns the archives.

    ``pages`` has page_id, url and html. ``folder`` must be on storage that all executors share.
    The result names each finished archive once (``path, records``). A task that is run again writes new
    files, and what its first run left behind is in no result.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    known = revisits(pages, least_bytes).select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "refers_to")
    rows = pages.select("page_id", "url", payload.alias("payload")).join(
        known, F.col("page_id").eqNullSafe(F.col("_page")) & (F.sha1("payload") == F.col("_digest")), "left"
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        packer, buffer, records = zstandard.ZstdCompressor(level=level, write_content_size=True, **options), io.BytesIO(), 0

        def finish() -> pd.DataFrame:
            path = f"{root}/pages-{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(path, compression=None) as out:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary + buffer.getvalue())
            return pd.DataFrame({"path": [path.rpartition("/")[2]], "records": [records]}, dtype=object)

        for batch in batches:
            for page_id, url, body, refers_to in zip(batch["page_id"], batch["url"], batch["payload"], batch["refers_to"], strict=True):
                revisit = not pd.isna(refers_to)
                record = _record(None if pd.isna(page_id) else int(page_id), url, bytes(body), int(refers_to) if revisit else None, revisit)
                buffer.write(packer.compress(record))
                records += 1
                if buffer.tell() >= archive_bytes:
                    yield finish()
                    buffer, records = io.BytesIO(), 0
        if records:
            yield finish()

    columns = rows.select("page_id", "url", "payload", "refers_to")
    return settled(columns.mapInPandas(write, "path string, records bigint"))


def read_archives(spark: SparkSession, folder: str, archives: DataFrame) -> DataFrame:
    """The records of the named archives, as ``READ_SCHEMA``; a revisit has no payload of its own."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    named = files.select("content", F.element_at(F.split("path", "/"), -1).alias("path")).join(archives.select("path"), "path", "left_semi")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in READ_SCHEMA.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                rows: list[tuple] = []
                for row in read_archive(bytes(content)):
                    rows.append(row)
                    if len(rows) == 1000:
                        yield _frame(rows, names)
                        rows = []
                yield _frame(rows, names)

    return named.select("content").mapInPandas(read, READ_SCHEMA)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names, dtype=object)


def archive_round_trip(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` as archives in the session's shared work folder and read them back.

    Null pages are empty payloads; every row gives one record.
    """
    spark = pages.sparkSession
    rows = pages.select("page_id", "url", "html")
    folder = new_work_dir(spark, "archives")
    uri = re.sub("^(file:)?/+", "file:///", folder)
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path)
    archives = write_archives(rows, uri, train_dictionary(rows), least_bytes)
    return read_archives(spark, folder, archives)
