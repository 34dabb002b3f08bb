"""Tests for WARC round trips and corruption recovery. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter
from uuid import uuid4

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinledger.llm.warc import read_archives, write_archives
from spinledger.llm.warc_records import format_record, recover_records
from tests.llm.corpora import collect_multiset, generate_text, with_conflicting_columns


def record(number, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": 2020,
    }
    return format_record(
        fields, generate_text(number, 40).encode() if block is None else block
    )


def scan(data, max_record_bytes=1 << 20):
    return list(recover_records(pa.BufferReader(data), max_record_bytes))


def pages(spark, rows):
    schema = "page_id long, url string, html string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(2))


@settings(deadline=None, max_examples=300)
@given(
    st.booleans(), st.integers(0, 3), st.floats(0, 1), st.integers(0, 60), st.binary()
)
def test_corrupt_record_does_not_affect_other_records(
    compressed, corrupt_index, relative_offset, num_removed, inserted
):
    parts = [
        gzip.compress(record(n), mtime=0) if compressed else record(n) for n in range(4)
    ]
    offset = int(relative_offset * len(parts[corrupt_index]))
    parts[corrupt_index] = (
        parts[corrupt_index][:offset]
        + inserted
        + parts[corrupt_index][offset + num_removed :]
    )
    entries = scan(b"".join(parts))
    originals = [generate_text(n, 40).encode() for n in range(4)]
    payloads = [entry.payload for entry in entries if not entry.fault]
    assert payloads in (
        originals,
        originals[:corrupt_index] + originals[corrupt_index + 1 :],
    )
    ends = [entry.offset + entry.length for entry in entries]
    assert [0, *ends] == [entry.offset for entry in entries] + [sum(map(len, parts))]


@pytest.mark.parametrize(
    ("fault", "damaged"),
    {
        "no_record_start": b"noise \x1f\x8b\x08 WARC/1.1\r\n" * 1000,
        "bad_gzip": gzip.compress(record(1))[:-8] + bytes(8),
        "bad_header": record(1).replace(b"WARC-Date:", b"WARC-Date"),
        "bad_length": record(1, b"12345").replace(b"Length: 5", b"Length: 4"),
        "bad_digest": record(1, b"12345").replace(b"12345", b"12346"),
        "truncated": record(1, b"12345").replace(b"Length: 5", b"Length: 99999"),
        "oversized": gzip.compress(record(1, bytes(2 << 20))),
    }.items(),
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_byte_range_and_failed_check(fault, damaged):
    first, gap, last = scan(record(0) + damaged + gzip.compress(record(2)))
    assert (gap.offset, gap.length, gap.fault) == (len(record(0)), len(damaged), fault)
    assert (first.fault, last.fields["warc-record-id"]) == (None, "<urn:test:2>")


def test_reads_multi_record_gzip_member_with_record_nested_in_payload():
    entries = scan(gzip.compress(record(0, record(5)) + b"noise" + record(1, b"")))
    expected = [(None, record(5)), ("no_record_start", None), (None, b"")]
    assert [(entry.fault, entry.payload) for entry in entries] == expected


def test_single_member_gzip_archive_can_exceed_record_size_limit():
    blocks = [b"%d " % number * 300_000 for number in range(30)]
    entries = scan(gzip.compress(b"".join(map(record, range(30), blocks)), 1))
    assert [hash(entry.payload) for entry in entries] == list(map(hash, blocks))


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize(
    "then", [b"", gzip.compress(record(-1))], ids=["end", "another member"]
)
def test_truncated_gzip_member_yields_earlier_records_once(level, then):
    compressed = gzip.compress(b"".join(map(record, range(2000))), level)
    truncated = compressed[: len(compressed) // 2]
    entries = scan(truncated + then)
    payloads = [entry.payload for entry in entries if not entry.fault]
    numbers = [*range(len(payloads) - 1), -1] if then else range(len(payloads))
    assert (
        payloads == [generate_text(number, 40).encode() for number in numbers]
        and len(payloads) > 900
    )
    gaps = [entry for entry in entries if entry.fault]
    assert (gaps[0].offset, gaps[-1].offset + gaps[-1].length) == (
        entries[0].length,
        len(truncated),
    )


def test_truncated_gzip_member_drops_records_without_digest():
    records_without_digest = b"".join(map(record, range(500))).replace(
        b"WARC-Block-Digest", b"Remark"
    )
    assert [
        entry.fault for entry in scan(gzip.compress(records_without_digest)[:-100])
    ] == ["truncated"]


def test_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path, as_at_scale):
    duplicate_html = "<p>é\0\r\n\r\nWARC/1.1\r\n</p>"
    large_html = "long " * 3_500_000
    rows = [
        (1, "http://a.example/", duplicate_html),
        (None, "http://b.example/", duplicate_html),
    ]
    rows += [(7, "http://c.example/\r\nWARC-Type: x", duplicate_html)] * 2
    rows += [
        (2, None, None),
        (3, "http://d.example/", ""),
        (4, "http://e.example/", large_html),
    ]
    archive_dir = tmp_path / "web archives"
    write_archives(pages(spark, rows), str(archive_dir), records_per_file=2)

    def compute_digest(html):
        return f"sha1:{base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()}"

    expected = Counter()
    for (page_id, _, html), original_id in zip(
        rows, ["7", "7", None, None, "3", None, None]
    ):
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        payload_hash = None if original_id else payload and hash(payload)
        fields = (
            page_id and str(page_id),
            record_type,
            original_id,
            compute_digest(html or ""),
        )
        expected[*fields, len(payload), payload_hash] += 1
    field_names = ("page-id", "warc-type", "refers-to-page-id", "warc-payload-digest")
    for streaming_threshold in (0, 1 << 30):
        entries_df = read_archives(
            spark, str(archive_dir), streamed_from_bytes=streaming_threshold
        ).entries
        actual = entries_df.collect()
        assert expected == Counter(
            (
                *map(r.fields.get, field_names),
                r.payload_bytes,
                r.payload and hash(r.payload),
            )
            for r in actual
        )
    response_ids = {
        r.fields["warc-record-id"]
        for r in actual
        if r.fields["warc-type"] == "response"
    }
    assert {r.fields.get("warc-refers-to") for r in actual} - {None} <= response_ids
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Type: ") == len(rows)


def test_duplicates_below_min_revisit_bytes_remain_responses(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_archives(pages(spark, rows), str(tmp_path / "out"), min_revisit_bytes=3)
    records_df = read_archives(spark, str(tmp_path / "out")).records
    assert collect_multiset(
        records_df.where("fields['warc-type'] = 'revisit'"), "fields.page-id"
    ) == {("3",): 1}


def test_quarantine_logs_gaps_and_returns_valid_records(spark, tmp_path):
    (tmp_path / "torn.warc").write_bytes(record(0) + record(1)[:-30] + record(2))
    quarantine_path = str(tmp_path / "gaps")
    assert (
        read_archives(spark, str(tmp_path / "torn.warc"))
        .quarantine(quarantine_path)
        .count()
        == 2
    )
    (gap,) = spark.read.parquet(quarantine_path).collect()
    assert gap.path.endswith("torn.warc")
    assert gap[1:] == (len(record(0)), len(record(1)) - 30, "bad_length")


def test_archives_round_trip_on_hadoop_only_filesystem(spark, tmp_path):
    mount_table = f"store{uuid4().hex}"
    mount_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    write_archives(
        pages(spark, [(1, "u", "ab")]),
        archive_dir := f"viewfs://{mount_table}/data/out",
    )
    records_df = read_archives(spark, archive_dir, streamed_from_bytes=0).records
    assert collect_multiset(records_df, "payload") == {(b"ab",): 1}


def test_empty_input_writes_no_records(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "out"))
    assert read_archives(spark, str(tmp_path / "out")).entries.count() == 0
