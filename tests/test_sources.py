"""Tests for stored tables, topics, replays, the archive and the shared workspace."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from spinledger.concurrency import run_concurrently
from spinledger.operators.frames import (
    CountMismatchError,
    check_row_counts_match,
    collect_bounded,
    create_empty_df,
    create_literal_df,
)
from spinledger.schema import LOG_SCHEMA
from spinledger.sources.archive import DailyArchive
from spinledger.sources.base import Batching
from spinledger.sources.files import FileSource
from spinledger.sources.kafka import KafkaTopic, to_log_records
from spinledger.sources.key_screen import KeyBloomFilter
from spinledger.sources.replay import Replay
from spinledger.sources.storage import Location
from spinledger.sources.tables import MAX_COMMITS, AppendTable, KeyedTable
from spinledger.sources.topics import FileTopic
from spinledger.streaming.runner import start_sink
from spinledger.workspace import new_folder, reliable_checkpoint, short_lived_pins
from tests.support.compare import collect_sorted_rows
from tests.support.tables import make_table_df, ledger_row

KEY_VALUE_SCHEMA = "key string, value bigint"


def make_key_value_df(spark, **values):
    return create_literal_df(
        spark, [{"key": key, "value": v} for key, v in values.items()], KEY_VALUE_SCHEMA
    )


def test_append_is_idempotent_per_label_and_stores_commit_metadata(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    assert table.read().isEmpty() and table.last_note() == {}
    assert table.append(make_key_value_df(spark, a=1), "first", {"cursor": 1})
    assert not table.append(make_key_value_df(spark, a=2), "first", {"cursor": 2})
    assert table.append(make_key_value_df(spark), "second")
    assert collect_sorted_rows(table.read()) == [("a", 1)] and table.last_note() == {
        "cursor": 1
    }


def test_failed_append_exposes_no_partial_data(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    failing_df = spark.range(8).selectExpr(
        "'a' AS key", "IF(id < 7, id, raise_error('lost')) AS value"
    )
    with pytest.raises(SparkRuntimeException):
        table.append(failing_df, "first")
    table.append(make_key_value_df(spark, a=1), "first")
    assert collect_sorted_rows(
        FileSource(spark, str(tmp_path), KEY_VALUE_SCHEMA).read()
    ) == [("a", 1)]


def test_upserts_and_deletes_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], most_writes=2)
    table.upsert(make_key_value_df(spark, a=1, b=1, c=1), "1", note={"at": 1})
    table.upsert(
        make_key_value_df(spark, a=2, b=None), "2", delete_if=F.isnull("value")
    )
    assert (
        collect_sorted_rows(table.read()) == [("a", 2), ("c", 1)]
        and not table.superseded()
    )
    table.upsert(make_key_value_df(spark, c=0), "3")
    assert len(list(tmp_path.glob("0*"))) == 1 and table.last_note() == {"at": 1}
    assert not table.upsert(make_key_value_df(spark, a=9), "2")
    assert collect_sorted_rows(table.read()) == [("a", 2), ("c", 0)]
    assert collect_sorted_rows(
        table.read(only=make_key_value_df(spark, c=0, d=0).select("key"))
    ) == [("c", 0)]


def test_stale_version_does_not_overwrite_or_restore_key(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], version=["value"]
    )
    table.upsert(
        make_key_value_df(spark, kept=5, gone=5), "1", delete_if=F.col("key") == "gone"
    )
    table.compact()
    table.upsert(make_key_value_df(spark, kept=4, gone=4), "2")
    assert collect_sorted_rows(table.read()) == [("kept", 5)]


def publish_range(topic, start, end, label):
    df = topic.spark.range(start, end)
    key = F.expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN string(id % 100) END"
    )
    return topic.publish(df, key, F.col("id").cast("string"), ["id"], label)


@pytest.mark.usefixtures("as_at_scale")
def test_topic_assigns_contiguous_offsets_and_preserves_per_key_order(spark, tmp_path):
    assert publish_range(FileTopic(spark, str(tmp_path), "t"), 0, 500, "1") == 500
    topic = FileTopic(spark, str(tmp_path), "t")
    assert publish_range(topic, 0, 500, "1") == 0
    assert publish_range(topic, 500, 900, "2") == 400

    records = topic.read().orderBy("log_offset").collect()
    for partition in range(6):
        offsets = [row.log_offset for row in records if row.partition_id == partition]
        assert offsets == list(range(len(offsets)))
    for key in {row.msg_key for row in records} - {None}:
        partition_ids, values = zip(
            *((r.partition_id, int(r.msg_value)) for r in records if r.msg_key == key)
        )
        assert len(set(partition_ids)) == 1 and list(values) == sorted(values)
    assert len({row.partition_id for row in records if row.msg_key is None}) == 6
    with pytest.raises(ValueError, match="6 partitions"):
        publish_range(FileTopic(spark, str(tmp_path), "t", partitions=3), 0, 1, "3")


@pytest.mark.usefixtures("as_at_scale")
def test_size_limited_batches_preserve_offset_order_per_partition(
    spark, tmp_path, progress
):
    topic = FileTopic(spark, str(tmp_path), "t", partitions=2)
    consumed_rows = []
    labels = []
    publish_range(topic, 0, 400, "1")

    def collect_batch(batch_df, label):
        labels.append(label)
        consumed_rows.extend(batch_df.orderBy("log_offset").collect())

    start_sink(
        topic.stream(Batching(max_bytes=1)), collect_batch, progress
    ).awaitTermination()
    assert len(set(labels)) > 4 and len(consumed_rows) == 400
    for partition in (0, 1):
        offsets = [
            row.log_offset for row in consumed_rows if row.partition_id == partition
        ]
        assert offsets == sorted(offsets)


def test_file_source_rejects_max_rows_limit(inbox):
    with pytest.raises(ValueError, match="max_bytes"):
        inbox.source.stream(Batching(max_rows=2000))


def test_replay_emits_ordered_bounded_batches_and_is_resumable(
    spark, tmp_path, progress
):
    df = spark.range(1000).selectExpr("id * 37 % 250 AS clock")
    batches = []

    def run_replay(max_segments):
        replay = Replay(df, F.col("clock"), str(tmp_path / "replay"), segment_rows=250)
        for _ in zip(range(max_segments), replay.deliveries(), strict=False):
            query = start_sink(
                replay.stream(),
                lambda batch_df, _: batches.append(batch_df.collect()),
                progress,
            )
            query.awaitTermination()

    run_replay(1)
    run_replay(9)
    event_times = [row.clock for batch in batches for row in sorted(batch)]
    assert len(batches) == 4 and max(map(len, batches)) < 275
    assert event_times == sorted(event_times) and Counter(event_times) == dict.fromkeys(
        range(250), 4
    )


def test_overwriting_archived_day_leaves_other_partitions_unchanged(spark, tmp_path):
    def make_rounds_df(*days):
        rows = [
            ledger_row(round_time=datetime(2025, 3, day, 23, 59, 59)) for day in days
        ]
        return make_table_df(spark, "ledger_rounds", rows)

    archive = DailyArchive(spark, str(tmp_path))
    archive.write(make_rounds_df(1, 2, 3))
    other_partition_files = set(tmp_path.glob("round_day=2025-03-0[13]/*"))
    archive.write_day(make_rounds_df(1, 1, 2, 2, 3, 3), date(2025, 3, 2))
    assert set(tmp_path.glob("round_day=2025-03-0[13]/*")) == other_partition_files
    totals = archive.control_totals().orderBy("round_day").collect()
    assert [day.n_rounds for day in totals] == [1, 2, 1]
    with pytest.raises(CountMismatchError):
        check_row_counts_match(archive.read(), make_rounds_df(1, 2, 3), "the archive")


def test_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, tmp_path
):
    keys_df = spark.range(120_000).selectExpr("id", "concat('R-', xxhash64(id)) AS key")
    bloom_filter = KeyBloomFilter(spark, str(tmp_path)).build(
        keys_df.where("id < 60000"), "key"
    )
    match_counts_df = (
        bloom_filter.screen(keys_df, "key")
        .groupBy(F.expr("id < 60000"))
        .agg(F.count_if("maybe_stored"))
    )
    match_counts = dict(match_counts_df.collect())
    assert match_counts[True] == 60_000 and match_counts[False] < 360
    assert Location(spark, str(tmp_path)).size() < 60_000 * 2.5


def test_kafka_read_options_include_batching_settings(spark):
    topic = KafkaTopic(spark, "broker.example:9092", "a,b")
    options = topic.read_options(
        Batching(timedelta(seconds=60), max_rows=5000, min_rows=2000)
    )
    assert options.items() >= {
        ("subscribe", "a,b"),
        ("startingOffsets", "earliest"),
        ("maxOffsetsPerTrigger", "5000"),
        ("minOffsetsPerTrigger", "2000"),
        ("maxTriggerDelay", "60000ms"),
    }
    assert "maxOffsetsPerTrigger" not in topic.read_options()


def test_kafka_records_map_to_log_schema_with_utc_timestamps(spark):
    sent_at = datetime(2025, 3, 30, 2, 30, 0, 123456)
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records_df = to_log_records(
        spark.createDataFrame(
            [(b"k", None, "t", 1, 5, sent_at.replace(tzinfo=UTC))], schema
        )
    )
    assert records_df.dtypes == create_empty_df(spark, LOG_SCHEMA).dtypes
    assert collect_sorted_rows(records_df) == [("t", 1, 5, sent_at, b"k", None)]


def test_workspace_is_under_session_checkpoint_dir(spark):
    assert new_folder(spark, "work").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_only_checkpoints_created_within_scope_are_deleted(spark):
    def list_checkpoints():
        return set(Location(spark, spark.sparkContext.getCheckpointDir()).names())

    outer_df = reliable_checkpoint(spark.range(3))
    initial_checkpoints = list_checkpoints()
    with short_lived_pins(spark):
        scoped_dfs = run_concurrently(
            spark, [lambda: reliable_checkpoint(spark.range(2))] * 2
        )
        assert len(list_checkpoints() - initial_checkpoints) == len(scoped_dfs)
    assert list_checkpoints() <= initial_checkpoints and outer_df.count() == 3


def test_rejects_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_folder(mock_spark, "work")


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 specs"):
        collect_bounded(spark.range(4), 3, "specs")


def test_compaction_bounds_commit_count_without_rewriting_large_commit(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.seed(spark.range(40_000).selectExpr("md5(string(id)) AS key", "id AS value"))
    (large_commit_dir,), commit_counts = tmp_path.glob("0*"), set()
    for batch_id in range(200):
        table.upsert(
            make_key_value_df(spark, **{f"k{batch_id % 7}": batch_id}),
            f"run.{batch_id}",
        )
        commit_counts.add(len(list(tmp_path.glob("0*"))))
    assert (
        max(commit_counts) == MAX_COMMITS
        and large_commit_dir.exists()
        and table.holds("run.0")
    )
    latest_values = collect_sorted_rows(table.read().where("key LIKE 'k%'"), "value")
    assert latest_values == [(batch_id,) for batch_id in range(193, 200)]


def test_partial_compaction_preserves_tombstones(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], most_writes=2)
    table.seed(spark.range(9000).selectExpr("concat('k', id) AS key", "id AS value"))
    table.upsert(make_key_value_df(spark, k1=None), "1", delete_if=F.lit(True))
    table.upsert(make_key_value_df(spark, k2=0), "2")
    assert len(list(tmp_path.glob("0*"))) == 2 and table.read().count() == 8999


def test_superseded_commits_remain_readable_during_grace_period(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], reader_grace=timedelta(hours=1)
    )
    table.upsert(make_key_value_df(spark, a=1), "1")
    snapshot_df = table.read()
    table.compact()
    assert collect_sorted_rows(snapshot_df) == [("a", 1)] and table.superseded()
    Location(spark, str(max(tmp_path.glob("0*")))).stamp(0)
    table.upsert(make_key_value_df(spark, b=1), "2")
    assert not table.superseded() and collect_sorted_rows(table.read()) == [
        ("a", 1),
        ("b", 1),
    ]


def test_lagging_replay_consumer_catches_up_in_bounded_batches(
    spark, tmp_path, progress
):
    df = spark.range(1000, numPartitions=1)
    batch_sizes = []
    replay = Replay(df, F.col("id"), str(tmp_path / "replay"), segment_rows=250)
    list(replay.deliveries())
    start_sink(
        replay.stream(),
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        progress,
    ).awaitTermination()
    assert sum(batch_sizes) == 1000 and max(batch_sizes) < 275
