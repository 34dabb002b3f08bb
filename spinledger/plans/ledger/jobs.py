"""Jobs that load, validate and maintain the ledger."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.operators.constraints import (
    find_violations,
    to_ledger_types,
    filter_valid_rounds,
)
from spinledger.operators.decode import decode_with_schema
from spinledger.operators.frames import check_row_counts_match
from spinledger.operators.primary_key import (
    coverage_by_hour,
    resolve_key_owners,
    find_repeats,
    lookup_rounds_by_key,
)
from spinledger.plans.run import JobRun
from spinledger.schema import ROUND_FIELDS, ROUND_KEY, Field, round_fields
from spinledger.sources.archive import DailyArchive
from spinledger.sources.dataset import read_ledger, read_round_topic, read_table
from spinledger.sources.key_screen import KeyBloomFilter
from spinledger.sources.ledger import Ledger
from spinledger.streaming import ledger_offsets
from spinledger.streaming.ledger_sink import (
    LedgerWriter,
    insert_rounds,
    start_ledger_sink,
)
from spinledger.streaming.rejects import BadRecordError
from spinledger.workspace import reliable_checkpoint

logger = logging.getLogger(__name__)

LEDGER_CONSUMER = "ledger_sink"
DEVICE_KIND = Field("device_kind", "string", "string", default="unknown")


def _stream_into_ledger(run: JobRun) -> Ledger:
    log = run.log(in_order=True)
    ledger = run.continued_ledger()
    run.drain(
        log, lambda: start_ledger_sink(log, ledger, run.progress, run.dead_letters())
    )
    return ledger


def ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the existing ledger, one validated row per round; return the ledger.

    Each round's first valid record is stored, in cents, and never updated. Writes are idempotent
    across crashes and replays. Invalid or conflicting records go to the dead-letter table.
    """
    return _stream_into_ledger(JobRun(spark, data_dir, "ledger_ingest")).read()


def ledger_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the existing ledger; return the dead letters and their reasons.

    Bad messages neither block ingestion nor get lost: the dead-letter table keeps their raw bytes,
    returned here as a digest. Exact duplicates are skipped rather than dead-lettered.
    """
    run = JobRun(spark, data_dir, "ledger_dead_letters")
    _stream_into_ledger(run)
    digest = F.sha2("msg_value", 256).alias("value_sha256")
    return (
        run.dead_letters().read().select("partition_id", "log_offset", "reason", digest)
    )


def ledger_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an empty ledger in fail-fast mode; return where each partition stopped.

    Use this policy when a gap in the ledger is worse than a delay. Any invalid or duplicate record
    stops its partition, and the run is recorded as failed.
    """
    run = JobRun(spark, data_dir, "ledger_fail_fast")
    progress = ledger_offsets.open_strict_progress(spark, run.progress)
    try:
        ledger_offsets.load_until_first_error(
            read_round_topic(spark, data_dir), run.ledger(), progress
        )
    except BadRecordError as error:
        logger.error("the ledger load failed: %s", error)
    return progress.read().drop("topic", "next_offset")


def ledger_resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the crashed ledger sink's committed offsets; return per-partition counts.

    The previous sink wrote past its committed offsets, so rounds that are already stored are
    skipped. `next_offset` is committed only after the insert.
    """
    run = JobRun(spark, data_dir, "ledger_resume")
    progress = ledger_offsets.open_takeover_progress(spark, run.progress)
    ledger_offsets.resume_from_committed_offsets(
        read_round_topic(spark, data_dir),
        run.table("offset_commits"),
        LEDGER_CONSUMER,
        run.continued_ledger(),
        run.dead_letters(),
        progress,
    )
    count_columns = ["n_invalid", "n_skipped", "n_inserted"]
    return progress.read().select(
        "partition_id", "resume_offset", *count_columns, "next_offset"
    )


def ledger_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ledger table, load the existing rounds, and return its schema and counts.

    Sinks never create their target table, so this must run first. The result has one row per
    column, including the constraints that the sinks will enforce.
    """
    run = JobRun(spark, data_dir, "ledger_setup")
    insert_rounds(run.table("ledger_rounds"), run.ledger())
    # Table creation is idempotent, so this second call opens the existing table.
    return run.ledger().describe()


def ledger_add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `device_kind` to a populated ledger, then load old and new messages; return the ledger.

    Publishers use rolling upgrades, so the log contains both schema versions. Existing rows and
    old messages get the default value, while an explicit null is rejected.
    """
    run = JobRun(spark, data_dir, "ledger_add_column")
    ledger = run.ledger()
    insert_rounds(run.table("ledger_rounds"), ledger)
    ledger.add_column(DEVICE_KIND, after="game_code")
    LedgerWriter(ledger, run.dead_letters()).write(
        read_round_topic(spark, data_dir), "load"
    )
    return ledger.read()


def ledger_daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ledger by day, rewrite the last (still open) day, and return control totals.

    Writing a day overwrites only that partition. The totals are read back from the archive, so an
    auditor can verify that each day is complete.
    """
    run = JobRun(spark, data_dir, "ledger_archive")
    rounds = run.table("ledger_rounds")
    archive = DailyArchive(spark, run.path("archive"))
    archive.write(rounds)
    for day in archive.days()[-1:]:
        archive.write_day(rounds, day)
    check_row_counts_match(archive.read(), rounds, "the archive")
    return archive.control_totals()


def ledger_type_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the source table's amounts and timestamps to ledger types and report failed casts.

    This previews what the ledger would store or reject before publishing. A value that fails to
    cast becomes null and its field is listed in `bad_fields`; null inputs are not failures.
    """
    cast_columns = [
        field.name for field in ROUND_FIELDS if field.ledger_type != field.spark_type
    ]
    rounds = to_ledger_types(read_table(spark, data_dir, "settled_rounds"))
    return rounds.select("row_seq", *cast_columns, "bad_fields")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source table's violations of the ledger's not-null and length constraints.

    A sink reports only the first error in a row. This job lists all of them, one row per source row
    and field, so that they can be fixed together.
    """
    return find_violations(read_table(spark, data_dir, "settled_rounds"), "row_seq")


def primary_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged rounds with a duplicate id, classified as identical replays or conflicts.

    An id is owned by its ledger row if one exists, otherwise by its first valid record. Every other
    record with that id is listed, along with the fields that differ from the owner.
    """
    logged = reliable_checkpoint(
        filter_valid_rounds(read_round_topic(spark, data_dir)).drop(
            "msg_key", "msg_value"
        )
    )
    stored = lookup_rounds_by_key(
        read_ledger(spark, data_dir), logged.select(ROUND_KEY)
    )
    duplicates = find_repeats(logged, resolve_key_owners(logged, stored))
    is_identical = (F.col("differing") == "").alias("is_identical")
    return duplicates.select(
        "partition_id", "log_offset", ROUND_KEY, "held_by", "differing", is_identical
    )


def ledger_log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger against the log by hour to show where a sink stopped.

    Each valid round is counted once, in the hour of its first record, as stored unchanged, stored
    with different values, or missing.
    """
    logged = reliable_checkpoint(
        filter_valid_rounds(read_round_topic(spark, data_dir)).drop(
            "msg_key", "msg_value"
        )
    )
    stored = lookup_rounds_by_key(
        read_ledger(spark, data_dir), logged.select(ROUND_KEY)
    )
    return coverage_by_hour(resolve_key_owners(logged, stored))


def approx_replay_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check logged rounds against a Bloom filter of the ledger's keys to flag likely replays.

    The filter uses under two bytes per key. It has no false negatives, so only rounds flagged
    `maybe_stored` need an exact lookup.
    """
    run = JobRun(spark, data_dir, "replay_screen")
    bloom_filter = KeyBloomFilter(spark, run.path("summary")).build(
        run.table("ledger_rounds"), ROUND_KEY
    )
    decoded = decode_with_schema(
        read_round_topic(spark, data_dir), round_fields(ROUND_KEY)
    )
    incoming = decoded.where(F.isnotnull(ROUND_KEY)).select(
        "partition_id", "log_offset", ROUND_KEY
    )
    return bloom_filter.screen(reliable_checkpoint(incoming), ROUND_KEY)
