"""Jobs that decode, inspect and repair the log's messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.operators.constraints import validate_records
from spinledger.operators.decode import decode_with_schema, decode_envelope
from spinledger.plans.run import JobRun
from spinledger.reports.messages import field_profile, key_audit, schema_drift
from spinledger.schema import POSITION_COLUMNS, ROUND_COLUMNS
from spinledger.sources.dataset import read_round_topic, read_table
from spinledger.sources.topics import SOURCE_POSITION_COLUMNS
from spinledger.streaming.ledger_sink import get_invalid_records
from spinledger.streaming.redrive import redrive


def envelope_strict_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every record into typed columns, or report its decoding error.

    Values of the wrong type are rejected rather than coerced, since they indicate a publisher
    change. Length and timestamp validation is left to the ledger.
    """
    decoded = decode_envelope(read_table(spark, data_dir, "round_log"))
    return decoded.select(*POSITION_COLUMNS, "error", *ROUND_COLUMNS)


def declared_payload_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the round fields from every payload, ignoring the message's embedded schema.

    This is a permissive read for analysis. Missing or wrongly typed fields become null, and the
    rest of the record remains usable.
    """
    decoded = decode_with_schema(read_round_topic(spark, data_dir))
    return decoded.where(F.isnull("error")).select(
        "partition_id", "log_offset", *ROUND_COLUMNS
    )


def schemaless_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in each topic, including their value types and when they were seen.

    No schema is assumed, so this finds the new fields, misspellings and type changes that a read
    with a declared schema ignores.
    """
    return field_profile(read_table(spark, data_dir, "round_log"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedded schema, when it appeared, and how it differs from the standard schema.

    This shows when a publisher rolled out a change and which fields the ledger would miss or
    reject. Field order is ignored when comparing schemas.
    """
    return schema_drift(read_table(spark, data_dir, "round_log"))


def record_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that aren't keyed by their round id.

    The key determines a record's partition and its risk store entry, so an incorrect key reorders
    or overwrites rounds.
    """
    return key_audit(read_round_topic(spark, data_dir)).drop("topic")


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dead letters with an invalid envelope or quoted numbers; return each outcome.

    Records that are valid after repair go to a retry topic. No values are inferred, so all others
    remain dead letters with their original bytes.
    """
    run = JobRun(spark, data_dir, "redrive")
    invalid_records = get_invalid_records(
        validate_records(read_round_topic(spark, data_dir))
    )
    retry_topic = run.topic("slot_rounds_retry", SOURCE_POSITION_COLUMNS)
    results = redrive(invalid_records, retry_topic, run.dead_letters(), "redrive")
    output_fields = ("round_id", "player_id", "bet_amount", "net_win")
    return results.select(
        "partition_id",
        "log_offset",
        F.col("reason").alias("old_fault"),
        F.col("fault").alias("new_fault"),
        *(F.when(F.isnull("fault"), F.col(name)).alias(name) for name in output_fields),
    )
