"""Write pages to WARC archives and read archives with recovery from corrupt data."""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spinledger.llm.warc_records import encode_base32, format_record, recover_records
from spinledger.llm.words import SLICE_BYTES, text_slices
from spinledger.operators.joins import join_lookup
from spinledger.sources.storage import Location
from spinledger.workspace import reliable_checkpoint

# WARC extension fields that link records to their source rows.
PAGE_FIELD = "Page-ID"
ORIGINAL_PAGE_FIELD = "Refers-To-Page-ID"

# Standard WARC profile for revisit records whose payload duplicates another record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_EMPTY_MEMBER = zlib.compress(b"", wbits=31)

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fault": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
_ENTRY_OVERHEAD_BYTES = 1024


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    records_per_file: int = 20_000,
    fetched_at: datetime | None = None,
    compression_level: int = 1,
) -> None:
    """Write one gzipped WARC record per (`page_id`, `url`, `html`) row to a new directory.

    The payload is the full HTML in UTF-8, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the row with the largest (page_id, url) becomes the
    response record and the rest become revisit records that refer to it. Nulls sort lowest, and
    rows tied on both columns are all written as responses with the same record ID.

    A null URL is written as `about:blank`, and whitespace in URLs is percent-encoded. Other
    columns are ignored. Empty input produces a directory with no records.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.make_valid_utf8("url").alias("url")
    page = F.struct(F.col("page_id").cast("long").alias("id"), url).alias("page")
    payloads = pages.select(
        page, payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    originals = (
        payloads.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    members = join_lookup(payloads, originals, ["digest"], "left").mapInArrow(
        partial(_members, date=date, level=compression_level), "member binary"
    )
    # Spark's text writer preserves raw bytes, works on any file system and commits each task once.
    writer = members.select(F.col("member").cast("string")).write
    options = {
        "lineSep": "\0",
        "compression": "none",
        "maxRecordsPerFile": records_per_file,
    }
    writer.options(**options).text(output_dir)
    target = Location(pages.sparkSession, output_dir)
    for name in target.names():
        (target / name).rename_to(target / f"{name.removesuffix('.txt')}.warc.gz")


def _members(
    batches: Iterator[pa.RecordBatch], date: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Yield gzip members without the trailing zero byte, which the writer restores as `lineSep`."""
    for batch in batches:
        for chunk in text_slices(batch["payload"]):
            records = (
                _build_page_record(date, **row) for row in batch[chunk].to_pylist()
            )
            members = (zlib.compress(record, level, wbits=31) for record in records)
            # A gzip member ends with its uncompressed size, whose last byte is zero below 16 MB.
            terminated = (
                member + _EMPTY_MEMBER if member[-1] else member for member in members
            )
            yield pa.record_batch({"member": [member[:-1] for member in terminated]})


def _build_page_record(
    date: str, page: dict, payload: bytes, digest: str, original: dict | None
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{encode_base32(bytes.fromhex(digest))}",
        PAGE_FIELD: page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if original in (None, page):
        return format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        ORIGINAL_PAGE_FIELD: original["id"],
    }
    return format_record(fields | revisit_fields, http_header)


def _target_uri(page: dict) -> str:
    return _UNSAFE_IN_URI.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _record_id(page: dict, digest: str, date: str) -> str:
    """Return a deterministic ID, so a revisit can refer to its response without coordination."""
    name = f"{page['url']} {page['id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


@dataclass(frozen=True)
class ArchiveScan:
    """Scan result with one row per record or corrupt range, located by `path`, `offset`, `length`."""

    entries: DataFrame

    @property
    def records(self) -> DataFrame:
        """Valid records, with `fields` (keyed by lowercase name), `payload_bytes` and `payload`."""
        return self.entries.where(F.isnull("fault")).drop("fault")

    @property
    def gaps(self) -> DataFrame:
        """Byte ranges with no valid record; `fault` is the error at the start of the range."""
        return self.entries.where(F.isnotnull("fault")).select(
            "path", "offset", "length", "fault"
        )

    def quarantine(self, log_path: str) -> DataFrame:
        """Scan once, append `gaps` to the Parquet table at `log_path`, and return `records`."""
        scan = ArchiveScan(reliable_checkpoint(self.entries))
        scan.gaps.write.mode("append").parquet(log_path)
        return scan.records


def read_archives(
    spark: SparkSession,
    path: str,
    with_payloads: bool = True,
    max_record_bytes: int = 1 << 29,
    streamed_from_bytes: int = 1 << 25,
) -> ArchiveScan:
    """Recover records from all plain or gzipped archives at `path`.

    Spark loads small files into memory. Files of at least `streamed_from_bytes` are streamed
    through Arrow's file systems instead and have no size limit. If only Spark can read the store,
    every file is loaded into memory and must be under 2 GB. Empty files and directories produce
    no rows.
    """
    files = spark.read.format("binaryFile").load(path)
    load_in_memory = (F.col("length") < streamed_from_bytes) | F.lit(
        not _can_stream(Location(spark, path))
    )
    streamed_files = files.where(~load_in_memory).select(
        "path", F.lit(None).cast("binary")
    )

    def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                file = (
                    pa.BufferReader(content.as_buffer())
                    if content.is_valid
                    else _open_input_file(file_path)
                )
                with file:
                    for entry in recover_records(file, max_record_bytes):
                        payload = entry.payload if with_payloads else None
                        yield vars(entry) | {"path": file_path, "payload": payload}

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(iter_entries(batches))

    archives = (
        files.where(load_in_memory).select("path", "content").union(streamed_files)
    )
    return ArchiveScan(
        archives.mapInArrow(scan_partition, from_arrow_schema(_ENTRY_SCHEMA))
    )


def _resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path (an unescaped URI) to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(path, safe="/:@"))


def _can_stream(location: Location) -> bool:
    try:
        _resolve_arrow_path(location.absolute().path)
    except (pa.ArrowException, OSError):
        return False
    return True


def _open_input_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_arrow_path(path)
    return filesystem.open_input_file(fs_path)


def _in_batches(entries: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for entry in entries:
        buffer.append(entry)
        buffer_bytes += _ENTRY_OVERHEAD_BYTES + len(entry["payload"] or b"")
        if buffer_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)
