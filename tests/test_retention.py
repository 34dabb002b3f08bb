"""Tests for log retention."""

from datetime import timedelta

import pyarrow.parquet as pq

from spinledger.operators.frames import create_literal_df
from spinledger.schema import ROUND_TOPIC
from spinledger.sources.retention import RetainedLog
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import crash_after_writing
from tests.support.messages import START, message, record
from tests.support.tables import make_table_df

POSITIONS_SCHEMA = (
    "consumer string, topic string, partition_id bigint, committed_offset bigint"
)


def test_trim_deletes_only_expired_consumed_records_after_crash(spark, tmp_path):
    expired = [
        record(offset, message(), partition_id=partition)
        for partition in range(3)
        for offset in range(4)
    ]
    recent = [record(90_000, message())]
    log = RetainedLog(spark, str(tmp_path / "log"))
    for label, records in {"old": expired, "young": recent}.items():
        log.append(make_table_df(spark, "round_log", records), label)
    consumer = {"consumer": "sink", "topic": ROUND_TOPIC}
    offsets = enumerate([2, 9])
    committed = [
        consumer | {"partition_id": partition, "committed_offset": offset}
        for partition, offset in offsets
    ]

    def trim():
        day = timedelta(days=1)
        return log.trim(
            create_literal_df(spark, committed, POSITIONS_SCHEMA),
            day,
            START + 1.5 * day,
        )

    with crash_after_writing("log"):
        trim()
    assert trim().isEmpty()
    retained_records = expired[2:4] + expired[8:] + recent
    assert collect_sorted_rows(log.read()) == collect_sorted_rows(
        make_table_df(spark, "round_log", retained_records)
    )
    assert log.writes()[-1].label == "young"
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 7
    )
    offset_ranges = collect_sorted_rows(
        log.partitions(), "partition_id", "start_offset", "end_offset"
    )
    assert offset_ranges == [(0, 2, 90_001), (1, 4, 4), (2, 0, 4)]
