"""Read and write web pages as WARC 1.1 archives with one gzip member per record."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    sha1,
    struct,
    unix_seconds,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rowsmith.functions.columns import column_named
from rowsmith.llm import files
from rowsmith.llm.arrays import chunk_by_weight, iter_rows
from rowsmith.llm.documents import null_to_empty
from rowsmith.llm.runtime import repartition_small_input, save_step, ship_library
from rowsmith.operators.skew import lookup_join
from rowsmith.sources.storage import publish

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**15

CAPTURE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "timestamp": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


class _Page(NamedTuple):
    page_id: int | None
    url: str
    seconds: int

    @property
    def uri(self) -> str:
        return (
            re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), self.url)
            or "about:blank"
        )

    @property
    def date(self) -> str:
        return (
            datetime.fromtimestamp(self.seconds, UTC).isoformat().replace("+00:00", "Z")
        )

    def record_id(self, digest: str) -> str:
        name = f"{self.uri} {self.seconds} {self.page_id} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def write_archives(
    pages: DataFrame,
    output_dir: str | None = None,
    time_column: str | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 2**30,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is
    stored as a response record and the others as revisit records. Ties are broken by greatest URL,
    then latest timestamp; exact duplicate rows produce identical records. Null HTML is treated as
    empty, null IDs sort lowest, a missing URL defaults to ``about:blank`` and a missing timestamp
    to the Unix epoch. Other columns are ignored, and empty input produces no archives.

    The archive list is published as ``manifest`` and excludes files left by failed tasks.
    """
    spark = pages.sparkSession
    ship_library(spark)
    timestamp = column_named(time_column) if time_column else lit(None)
    page = struct(
        col("page_id").cast("long").alias("page_id"),
        null_to_empty("url").alias("url"),
        zeroifnull(unix_seconds(timestamp.cast("timestamp"))).alias("seconds"),
    )
    payload = null_to_empty("html").cast("binary")
    payloads_df = repartition_small_input(
        pages.select(page.alias("page"), payload.alias("payload"))
    )
    payloads_df = payloads_df.withColumns(
        {"digest": sha1("payload"), "page_id": col("page.page_id")}
    )
    originals_df = (
        payloads_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    records_df = lookup_join(
        payloads_df,
        save_step(originals_df.drop("copies"), "originals"),
        "digest",
        "left",
    )
    with publish(spark, output_dir) as folder:
        write_partition = partial(
            _write_archive_files,
            folder=f"{folder}/archives",
            archive_bytes=archive_bytes,
        )
        manifest_df = records_df.mapInArrow(
            write_partition, "archive string, records long, bytes long"
        )
        return save_step(manifest_df, "manifest", folder)


def read_archives(archives: DataFrame) -> DataFrame:
    """Read response and revisit records, with their ``payload``, from the paths in ``archive``.

    Revisit records have a null payload. Files are streamed, and a corrupt file fails the job.
    """
    schema = CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(
            iter_captures(path) for (path,) in iter_rows(batches, "archive")
        )
        for chunk in chunk_by_weight(
            records, lambda record: 500 + len(record["payload"] or b""), 2**23
        ):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return distribute_archives(archives).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def distribute_archives(archives: DataFrame) -> DataFrame:
    """Repartition the archive paths so that tasks can read them in parallel."""
    ship_library(archives.sparkSession)
    return archives.select("archive").repartition(max(1, archives.count()))


def iter_captures(archive: str) -> Iterator[dict]:
    """Yield the ``CAPTURE_SCHEMA`` fields and the payload of each capture in an archive.

    Payload size and digest are computed for responses and read from the headers for revisits.
    """
    for offset, length, record in _iter_gzip_members(archive):
        header_block, _, body = record.partition(_BLANK_LINE)
        headers = _parse_headers(header_block)
        content_length = int(headers.get("content-length", -1))
        if (
            not header_block.startswith(b"WARC/")
            or body[content_length:] != _BLANK_LINE
        ):
            raise ValueError(
                f"{archive} does not have one whole record at offset {offset}"
            )
        http_header_block, _, payload = body[:content_length].partition(_BLANK_LINE)
        if headers["warc-type"] == "response":
            payload_bytes = len(payload)
            digest = hashlib.sha1(payload).hexdigest()
        elif headers["warc-type"] == "revisit":
            payload = None
            payload_bytes = _parse_int_header(
                _parse_headers(http_header_block), "content-length"
            )
            encoded_digest = headers.get("warc-payload-digest", "").removeprefix(
                "sha1:"
            )
            digest = base64.b32decode(encoded_digest).hex() or None
        else:
            continue
        yield {
            "url": headers["warc-target-uri"],
            "timestamp": headers["warc-date"],
            "archive": archive,
            "offset": offset,
            "length": length,
            "record_type": headers["warc-type"],
            "page_id": _parse_int_header(headers, "page-id"),
            "refers_to": _parse_int_header(headers, "refers-to-page-id"),
            "payload_bytes": payload_bytes,
            "payload_digest": digest,
            "payload": payload,
        }


def _write_archive_files(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows = iter_rows(batches, "page", "original", "digest", "payload")
    members = (zlib.compress(_build_record(*row), wbits=_GZIP) for row in rows)
    for first_member in members:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        bytes_written = 0
        with files.create(path) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                record_count, bytes_written = record_count + 1, bytes_written + len(
                    member
                )
                if bytes_written >= archive_bytes:
                    break
        yield pa.record_batch(
            {"archive": [path], "records": [record_count], "bytes": [bytes_written]}
        )


def _build_record(
    page_fields: dict, original_fields: dict | None, digest: str, payload: bytes
) -> bytes:
    page = _Page(**page_fields)
    original = _Page(**(original_fields or page_fields))
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if page == original else b""
    )
    headers = {
        "WARC-Type": "response" if page == original else "revisit",
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": page.date,
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page != original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": original.date,
            "Refers-To-Page-ID": original.page_id,
        }
    return _format_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _format_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(header_block: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _parse_int_header(headers: Mapping[str, str], name: str) -> int | None:
    return int(headers[name]) if name in headers else None


def _iter_gzip_members(path: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    with files.open_stream(path) as stream:
        offset, buffer = 0, b""
        while buffer := buffer or stream.read(_READ_BYTES):
            decompressor, parts, length = zlib.decompressobj(_GZIP), [], 0
            while not decompressor.eof:
                if not (buffer := buffer or stream.read(_READ_BYTES)):
                    raise ValueError(
                        f"{path} ends within the record at offset {offset}"
                    )
                parts.append(decompressor.decompress(buffer))
                length += len(buffer) - len(decompressor.unused_data)
                buffer = decompressor.unused_data
            yield offset, length, b"".join(parts)
            offset += length
