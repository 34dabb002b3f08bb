"""Publish rounds to a topic by bulk load, table polling or streaming file ingestion."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinledger.functions.conditions import any_of, first_matching_name
from spinledger.functions.money import finite_or_null, is_finite
from spinledger.operators.constraints import to_wire_types
from spinledger.operators.envelope import encode_envelope
from spinledger.operators.frames import check_row_counts_match
from spinledger.operators.transforms import cast_fields, filter_records, include_fields
from spinledger.schema import ROUND_COLUMNS, ROUND_FIELDS, ROUND_KEY, Field, wire_schema
from spinledger.sources.base import CATCH_UP, Batching, Topic
from spinledger.sources.files import FileSource
from spinledger.sources.tables import DeadLetters
from spinledger.streaming.runner import start_sink
from spinledger.workspace import reliable_checkpoint

logger = logging.getLogger(__name__)

# The source table's unique, increasing insert sequence number. Defines the publish order.
CURSOR = "row_seq"
NUMBERED_FIELDS = (*ROUND_FIELDS, Field(CURSOR, "int64", "bigint"))
POLL_COLUMNS = "poll_no int"

_AMOUNTS = [field.name for field in ROUND_FIELDS if field.wire_type == "double"]


@dataclass(frozen=True)
class PublishReport:
    """Counts of rows submitted, acknowledged by the topic and dead-lettered."""

    sent: int
    acked: int
    failed: int


def open_publish_dead_letters(spark: SparkSession, path: str) -> DeadLetters:
    """Open the dead-letter table for source rows that cannot be serialized as messages."""
    return DeadLetters(
        spark, path, f"{wire_schema(NUMBERED_FIELDS)}, reason string", [CURSOR]
    )


def nullify_non_finite_amounts(rounds_df: DataFrame) -> DataFrame:
    """Replace NaN and infinite amounts with null, since JSON cannot represent them."""
    return rounds_df.withColumns({name: finite_or_null(name) for name in _AMOUNTS})


def publish_rounds(
    rounds_df: DataFrame,
    topic: Topic,
    dead_letters: DeadLetters,
    label: str,
    commit_metadata: Mapping[str, Any] | None = None,
) -> PublishReport:
    """Publish rows keyed by round id, dead-lettering those with nulls or non-finite amounts."""
    reason = first_matching_name(
        {
            "null_field": any_of(F.isnull(name) for name in ROUND_COLUMNS),
            "not_finite": any_of(~is_finite(name) for name in _AMOUNTS),
        }
    )
    validated_df = rounds_df.select(CURSOR, *ROUND_COLUMNS, reason.alias("reason"))
    sent, failed = validated_df.agg(F.count("*"), F.count("reason")).first()
    dead_letters.append(
        filter_records(validated_df, F.isnull("reason"), exclude=True), label
    )
    valid_df = filter_records(validated_df, F.isnull("reason")).drop("reason")
    acked = topic.publish(
        valid_df, F.col(ROUND_KEY), encode_envelope(), [CURSOR], label, commit_metadata
    )
    report = PublishReport(sent, acked, failed)
    logger.info("published to %s: %s", topic.name, report)
    return report


def backfill_topic(ledger_df: DataFrame, topic: Topic) -> None:
    """Backfill an empty topic with one message per ledger row and verify the row counts match."""
    rounds_df = to_wire_types(ledger_df)
    topic.publish(
        rounds_df,
        F.col(ROUND_KEY),
        encode_envelope(),
        ["round_time", ROUND_KEY],
        "backfill",
    )
    check_row_counts_match(topic.read(), ledger_df, f"the topic {topic.name}")


def read_next_batch(
    source_df: DataFrame, topic: Topic, max_rows: int | None = None
) -> tuple[DataFrame, dict[str, int]] | None:
    """Return up to roughly `max_rows` rows past the topic's cursor, or None if there are none.

    Also returns the commit metadata that advances the cursor when published with the rows.
    """
    last_metadata = topic.last_note()
    pending_df = (
        source_df.where(F.col(CURSOR) > last_metadata["cursor"])
        if "cursor" in last_metadata
        else source_df
    )
    pending_count, end_cursor = pending_df.agg(F.count("*"), F.max(CURSOR)).first()
    if not pending_count:
        return None
    if max_rows and pending_count > max_rows:
        (end_cursor,) = pending_df.agg(
            F.greatest(
                F.min(CURSOR), F.percentile_approx(CURSOR, max_rows / pending_count)
            )
        ).first()
    commit_metadata = {"cursor": end_cursor, "polls": last_metadata.get("polls", 0) + 1}
    return pending_df.where(F.col(CURSOR) <= end_cursor), commit_metadata


def poll_table(source_df: DataFrame, topic: Topic, max_rows: int | None = None) -> int:
    """Publish the source table's new rows, keyed by `row_seq`, and return the row count.

    A file topic commits the cursor atomically with the records, so it gets each row exactly once.
    All fields are declared optional. A topic with `POLL_COLUMNS` also stores the poll number.
    """
    next_batch = read_next_batch(source_df, topic, max_rows)
    if next_batch is None:
        return 0
    batch_df, commit_metadata = next_batch
    # The source database may have extra columns, and narrower or decimal types.
    wire_types = {field.name: field.spark_type for field in NUMBERED_FIELDS}
    rounds_df = cast_fields(include_fields(batch_df, list(wire_types)), wire_types)
    polled_df = nullify_non_finite_amounts(rounds_df).withColumn(
        "poll_no", F.lit(commit_metadata["polls"])
    )
    key = F.col(CURSOR).cast("string")
    value = encode_envelope(optional=True)
    return topic.publish(
        polled_df,
        key,
        value,
        [CURSOR],
        f"poll.{commit_metadata['polls']}",
        commit_metadata,
    )


def start_folder_ingest(
    spark: SparkSession,
    input_dir: str,
    topic: Topic,
    progress: str,
    fields: Sequence[Field] = NUMBERED_FIELDS,
    batching: Batching = CATCH_UP,
) -> StreamingQuery:
    """Stream JSON Lines files from a directory and publish each line, keyed by round id."""
    lines_df = FileSource(spark, input_dir, wire_schema(fields), "json").stream(
        batching
    )
    value = encode_envelope(fields, optional=True)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        topic.publish(
            reliable_checkpoint(batch_df), F.col(ROUND_KEY), value, [CURSOR], label
        )

    return start_sink(lines_df, write_batch, progress, batching)
