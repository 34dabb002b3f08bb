"""Readers for the tables in a data directory, each stored at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.schema import (
    CHANGE_SCHEMA,
    ENTRY_SCHEMA,
    LOG_SCHEMA,
    ROUND_TOPIC,
    ledger_schema,
    wire_schema,
)
from spinledger.session import FILE_SETTINGS, set_if_unset
from spinledger.sources.files import FileSource

TABLE_SCHEMAS = {
    "round_log": LOG_SCHEMA,
    "ledger_rounds": ledger_schema(),
    "settled_rounds": f"row_seq bigint, {wire_schema()}, saved_at timestamp_ntz",
    "risk_store": ENTRY_SCHEMA,
    "netwin_changes": CHANGE_SCHEMA,
    "offset_commits": (
        "commit_seq bigint, consumer string, topic string, partition_id bigint, "
        "committed_offset bigint, committed_at timestamp_ntz"
    ),
    "delivery_log": (
        "send_id bigint, round_id string, worker_id bigint, status string, "
        "event_time timestamp_ntz, error_text string"
    ),
    "player_reviews": (
        "review_id bigint, player_id bigint, is_abuse boolean, reviewed_at timestamp_ntz"
    ),
    "connector_specs": (
        "spec_name string, topics string, target_format string, "
        "transforms array<struct<kind string, field_name string, arg string>>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which can be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def open_table(spark: SparkSession, data_dir: str, name: str) -> FileSource:
    """Open a table with its declared schema, applying any unset `FILE_SETTINGS` to the session."""
    set_if_unset(spark, FILE_SETTINGS)
    return FileSource(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows of a table."""
    return open_table(spark, data_dir, name).read()


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rounds in the ledger."""
    return read_table(spark, data_dir, "ledger_rounds")


def read_round_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log records from the topic for first-party rounds."""
    return read_table(spark, data_dir, "round_log").where(F.col("topic") == ROUND_TOPIC)
