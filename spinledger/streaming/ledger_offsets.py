"""Ledger loads that track progress as one offset per partition.

A streaming checkpoint advances all partitions together. These loads need independent offsets:
one resumes from another consumer's commits, and the other halts partitions individually.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.operators.constraints import validate_records
from spinledger.operators.frames import collect_bounded, create_literal_df
from spinledger.operators.joins import join_lookup
from spinledger.operators.positions import (
    MAX_PARTITIONS,
    NEXT_OFFSET_SCHEMA,
    records_before,
    records_from,
)
from spinledger.operators.primary_key import (
    resolve_key_owners,
    find_repeats,
    get_new_rounds,
)
from spinledger.reports.consumers import latest_commits
from spinledger.schema import PARTITION_COLUMNS, POSITION_COLUMNS, ROUND_KEY
from spinledger.sources.ledger import Ledger
from spinledger.sources.tables import DeadLetters, KeyedTable
from spinledger.streaming.ledger_sink import (
    DUPLICATE_KEY,
    get_invalid_records,
    validate_and_checkpoint,
)
from spinledger.streaming.rejects import BadRecordError
from spinledger.workspace import reliable_checkpoint, unique_name


def open_takeover_progress(spark: SparkSession, path: str) -> KeyedTable:
    """Open the progress table for `resume_from_committed_offsets`.

    It holds each partition's next offset and the statistics of the last run.
    """
    stats_schema = (
        "resume_offset bigint, n_invalid bigint, n_skipped bigint, n_inserted bigint"
    )
    return KeyedTable(
        spark, path, f"{NEXT_OFFSET_SCHEMA}, {stats_schema}", PARTITION_COLUMNS
    )


def open_strict_progress(spark: SparkSession, path: str) -> KeyedTable:
    """Open the progress table for `load_until_first_error`.

    It holds each partition's next offset, and where and why the last run halted.
    """
    halt_schema = "halt_offset bigint, reason string, n_loaded bigint, n_waiting bigint"
    return KeyedTable(
        spark, path, f"{NEXT_OFFSET_SCHEMA}, {halt_schema}", PARTITION_COLUMNS
    )


def resume_from_committed_offsets(
    records: DataFrame,
    commits: DataFrame,
    consumer: str,
    ledger: Ledger,
    dead_letters: DeadLetters,
    progress: KeyedTable,
) -> None:
    """Resume from a crashed consumer's committed offsets, preferring any offsets in `progress`.

    The consumer may have written past its last commit, so rounds already in the ledger are skipped.
    """
    fields = ledger.fields()
    committed_offsets = latest_commits(commits.where(F.col("consumer") == consumer))
    start_offset = F.coalesce("next_offset", "committed_offset", "lowest").alias(
        "next_offset"
    )
    start_offsets = reliable_checkpoint(
        records.groupBy(*PARTITION_COLUMNS)
        .agg(F.min("log_offset").alias("lowest"))
        .join(committed_offsets, list(PARTITION_COLUMNS), "left")
        .join(progress.read(), list(PARTITION_COLUMNS), "left")
        .select(*PARTITION_COLUMNS, start_offset)
    )
    validated = validate_and_checkpoint(records_from(records, start_offsets), fields)
    valid_df = validated.where(F.isnull("fault"))
    existing_df = ledger.stored_among(valid_df.select(ROUND_KEY))
    new_rounds = reliable_checkpoint(
        get_new_rounds(
            resolve_key_owners(valid_df, existing_df, [field.name for field in fields])
        )
    )

    label = unique_name("takeover")
    dead_letters.append(get_invalid_records(validated), label)
    ledger.append(new_rounds)
    progress.upsert(_summarise_takeover(start_offsets, validated, new_rounds), label)


def _summarise_takeover(
    start_offsets: DataFrame, validated: DataFrame, new_rounds: DataFrame
) -> DataFrame:
    read_stats = validated.groupBy(*PARTITION_COLUMNS).agg(
        F.count("fault").alias("n_invalid"),
        F.count_if(F.isnull("fault")).alias("n_valid"),
        F.max("log_offset").alias("last_read"),
    )
    insert_counts = new_rounds.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("n_inserted")
    )
    return (
        start_offsets.withColumnRenamed("next_offset", "resume_offset")
        .join(read_stats, list(PARTITION_COLUMNS), "left")
        .join(insert_counts, list(PARTITION_COLUMNS), "left")
        .fillna(0, ["n_invalid", "n_valid", "n_inserted"])
        .withColumn("n_skipped", F.col("n_valid") - F.col("n_inserted"))
        .withColumn("next_offset", F.coalesce(F.col("last_read") + 1, "resume_offset"))
    )


def load_until_first_error(
    records: DataFrame, ledger: Ledger, progress: KeyedTable
) -> None:
    """Load each partition up to its first bad record, without skipping or coercing any records.

    Any duplicate round key also counts as a bad record. Other partitions continue loading, and
    offsets never advance past a bad record. A run that encounters one is marked as failed and
    raises `BadRecordError`.

    Each insert's end offsets are saved first as a write-ahead intent. After a crash, the next run
    can then identify its own rounds, even from a partial insert, and not treat them as duplicates.
    """
    spark = records.sparkSession
    pending_df = records_from(records, progress.read())
    validated = reliable_checkpoint(
        validate_records(pending_df, ledger.fields()).drop("msg_key", "msg_value")
    )
    existing_df = ledger.stored_among(
        validated.where(F.isnull("fault")).select(ROUND_KEY)
    )
    intent_offsets = create_literal_df(
        spark, progress.last_note().get("inserting", []), NEXT_OFFSET_SCHEMA
    )
    replayed_keys = records_before(validated, intent_offsets).select(ROUND_KEY)
    first_errors = reliable_checkpoint(
        _first_bad_records(
            validated, existing_df.join(replayed_keys, ROUND_KEY, "left_anti")
        )
    )
    joined_df = join_lookup(validated, first_errors, PARTITION_COLUMNS, "left")
    should_load = F.isnull("halt_offset") | (F.col("log_offset") < F.col("halt_offset"))
    load_stats = joined_df.groupBy(*PARTITION_COLUMNS, "halt_offset", "reason").agg(
        F.count_if(should_load).alias("n_loaded"),
        F.count_if(~should_load).alias("n_waiting"),
        F.coalesce("halt_offset", F.max("log_offset") + 1).alias("next_offset"),
    )
    load_stats = reliable_checkpoint(load_stats)

    end_offsets = collect_bounded(
        load_stats.select(*PARTITION_COLUMNS, "next_offset"),
        MAX_PARTITIONS,
        "partitions",
    )
    intent = {"state": "LOADING", "inserting": [row.asDict() for row in end_offsets]}
    progress.upsert(load_stats.limit(0), unique_name("intent"), note=intent)
    already_inserted = existing_df.join(replayed_keys, ROUND_KEY, "left_semi")
    ledger.append(
        joined_df.where(should_load).join(already_inserted, ROUND_KEY, "left_anti")
    )

    bad_record = (
        first_errors.withColumnRenamed("halt_offset", "log_offset")
        .orderBy(*PARTITION_COLUMNS)
        .first()
    )
    error = bad_record and BadRecordError(bad_record)
    metadata = (
        {"state": "FAILED", "error": str(error)} if error else {"state": "COMPLETE"}
    )
    progress.upsert(load_stats, unique_name("load"), note=metadata)
    if error:
        raise error


def _first_bad_records(validated: DataFrame, existing_df: DataFrame) -> DataFrame:
    valid_df = validated.where(F.isnull("fault"))
    key_owners = resolve_key_owners(valid_df, existing_df)
    duplicates = find_repeats(valid_df, key_owners).select(
        *POSITION_COLUMNS, F.lit(DUPLICATE_KEY)
    )
    bad_records = (
        validated.where(F.isnotnull("fault"))
        .select(*POSITION_COLUMNS, "fault")
        .union(duplicates)
    )
    return bad_records.groupBy(*PARTITION_COLUMNS).agg(
        F.min("log_offset").alias("halt_offset"),
        F.min_by("fault", "log_offset").alias("reason"),
    )
