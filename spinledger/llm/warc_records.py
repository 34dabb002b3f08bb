"""WARC (ISO 28500) record serialization and parsing, with recovery from corrupt data."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field, replace

import pyarrow as pa

from spinledger.llm.archive_bytes import (
    READ_CHUNK_BYTES,
    CorruptArchiveError,
    GzipMemberReader,
    BufferedFileReader,
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FIELD_PATTERN = re.compile(r"([!-9;-~]+):[ \t]*(.*)")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_HTTP_LENGTH = re.compile(rb"\r\ncontent-length: *([0-9]{1,18})\r\n", re.IGNORECASE)

# Header fields that the standard requires exactly once per record.
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_MAX_HEADER_BYTES = 1 << 24


def encode_base32(digest: bytes) -> str:
    """Encode a digest as unpadded Base32, as used in WARC headers."""
    return base64.b32encode(digest).decode().rstrip("=")


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting null fields and adding the block's digest and length."""
    digest = f"sha1:{encode_base32(hashlib.sha1(block).digest())}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


@dataclass(frozen=True)
class ArchiveEntry:
    """A byte range in an archive: a valid record, or a gap with its first error in `fault`.

    Field names are lowercase. For an HTTP message, the payload is the body. Revisit records have
    no payload, so their `payload_bytes` comes from the HTTP Content-Length header.
    """

    offset: int
    length: int
    fault: str | None = None
    fields: dict[str, str] = field(default_factory=dict)
    payload_bytes: int | None = None
    payload: bytes | None = None


def recover_records(
    file: pa.NativeFile | GzipMemberReader, max_record_bytes: int, zipped: bool = True
) -> Iterator[ArchiveEntry]:
    """Yield an archive's valid records and the gaps between them, in file order.

    After a validation error, the scan resumes at the next gzip member or version line that starts
    a valid record and reports the skipped bytes as one gap. Entries inside a gzip member use the
    member's byte range. Members can be any size, but records over `max_record_bytes` become gaps.

    If a multi-record member is truncated or fails its integrity check, its leading records are
    kept as long as their block digests verify, and the gap starts after them. Their header fields
    are not covered by a digest and are accepted unverified.
    """
    reader = BufferedFileReader(file)
    offset = 0
    gap = None
    while offset < reader.size:
        try:
            if zipped and reader.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                entries, length, fault = _read_gzip_member(
                    reader, offset, max_record_bytes
                )
            else:
                entries = [_parse_record(reader, offset, max_record_bytes)]
                length, fault = entries[0].length, None
        except CorruptArchiveError as error:
            gap = gap or ArchiveEntry(offset, 0, str(error))
            offset = reader.find(
                _RECORD_START_PATTERN if zipped else _VERSION_LINE,
                _MAX_START_MARKER_BYTES,
                offset + 1,
            )
            continue
        if gap:
            yield replace(gap, length=offset - gap.offset)
        yield from entries
        offset += length
        gap = ArchiveEntry(offset, 0, fault) if fault else None
    if gap:
        yield replace(gap, length=reader.size - gap.offset)


def _read_gzip_member(
    reader: BufferedFileReader, offset: int, max_record_bytes: int
) -> tuple[Iterator[ArchiveEntry], int, str | None]:
    """Return a gzip member's entries, their compressed length, and the member's error, if any."""
    member = GzipMemberReader(reader, offset)
    if member.fault:
        if not (
            verified_bytes := _verified_prefix_length(
                BufferedFileReader(member), max_record_bytes
            )
        ):
            raise CorruptArchiveError(member.fault)
        member.cut_to(verified_bytes)
    length = member.end - offset
    entries = recover_records(member, max_record_bytes, zipped=False)
    return (
        (replace(entry, offset=offset, length=length) for entry in entries),
        length,
        member.fault,
    )


def _verified_prefix_length(reader: BufferedFileReader, max_record_bytes: int) -> int:
    """Return the byte length of the leading records that can be verified.

    Each must have a valid block digest and be followed by a version line.
    """
    offset = 0
    with suppress(CorruptArchiveError):
        while True:
            record = _parse_record(reader, offset, max_record_bytes)
            algorithm = (
                record.fields.get("warc-block-digest", "").lower().partition(":")[0]
            )
            has_next = _VERSION_LINE.match(
                reader.read(offset + record.length, _MAX_START_MARKER_BYTES)
            )
            if algorithm not in _DIGEST_ALGORITHMS or not has_next:
                break
            offset += record.length
    return offset


def _parse_record(
    reader: BufferedFileReader, offset: int, max_record_bytes: int
) -> ArchiveEntry:
    fields, block_start = _parse_header(reader, offset)
    block_size = int(fields["content-length"])
    end = block_start + block_size + len(_BLANK_LINE)
    if end > reader.size:
        raise CorruptArchiveError("truncated")
    if block_size > max_record_bytes:
        raise CorruptArchiveError("oversized")
    block = reader.read(block_start, block_size)
    if reader.read(block_start + block_size, len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptArchiveError("bad_length")
    _check_digest(fields.get("warc-block-digest"), block)

    if fields["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(block)
        return ArchiveEntry(
            offset, end - offset, None, fields, length_match and int(length_match[1])
        )
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    # A valid block digest already covers the payload, and writers hash chunked bodies differently.
    if "warc-block-digest" not in fields:
        _check_digest(fields.get("warc-payload-digest"), payload)
    return ArchiveEntry(offset, end - offset, None, fields, len(payload), payload)


def _parse_header(
    reader: BufferedFileReader, offset: int
) -> tuple[dict[str, str], int]:
    """Return a record's header fields and the offset of its content block."""
    header = reader.read(offset, READ_CHUNK_BYTES)
    if not _VERSION_LINE.match(header):
        raise CorruptArchiveError("no_record_start")
    while _BLANK_LINE not in header:
        if offset + len(header) == reader.size:
            raise CorruptArchiveError("truncated")
        if len(header) >= _MAX_HEADER_BYTES:
            raise CorruptArchiveError("bad_header")
        header = reader.read(offset, 4 * len(header))
    header = header[: header.index(_BLANK_LINE)]
    lines = _LINE_FOLD_PATTERN.sub(" ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    matches = [_HEADER_FIELD_PATTERN.fullmatch(line) for line in lines]
    if not all(matches):
        raise CorruptArchiveError("bad_header")
    names = [match[1].lower() for match in matches]
    fields = dict(
        zip(names, (match[2].rstrip(" \t") for match in matches), strict=True)
    )
    has_required_fields = all(names.count(name) == 1 for name in _REQUIRED_FIELDS)
    if not (
        has_required_fields and re.fullmatch("[0-9]{1,18}", fields["content-length"])
    ):
        raise CorruptArchiveError("bad_header")
    return fields, offset + len(header) + len(_BLANK_LINE)


def _check_digest(expected_digest: str | None, content: bytes) -> None:
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if value.rstrip("=") not in (encode_base32(digest).lower(), digest.hex()):
            raise CorruptArchiveError("bad_digest")
