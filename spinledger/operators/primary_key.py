"""Enforce uniqueness of the `round_id` primary key.

Each key has one owner, the `holder`: its ledger row if one exists, otherwise its first valid record
in log order. Any other record with that key is a duplicate, which is harmless if its ledger values
match the owner's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.conditions import join_matching_names
from spinledger.functions.times import HOUR, MINUTE, truncate_time
from spinledger.operators.joins import fits_broadcast, join_lookup, semi_join_keys
from spinledger.schema import LOG_ORDER, ROUND_COLUMNS, ROUND_KEY
from spinledger.workspace import reliable_checkpoint


def _non_key_columns(columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name != ROUND_KEY]


def lookup_rounds_by_key(ledger_rounds: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the ledger rounds whose `round_id` is in `keys`, which must be cheap to recompute.

    If `keys` is too large to broadcast, first join on 8-byte key hashes to find the minutes in which
    the matching rounds were played. Full rows are then shuffled only for those minutes.
    """
    if fits_broadcast(keys):
        return ledger_rounds.join(F.broadcast(keys), ROUND_KEY, "left_semi")
    key_hash = F.xxhash64(ROUND_KEY).alias("hash")
    with_minute = ledger_rounds.withColumn(
        "minute", truncate_time(F.col("round_time"), MINUTE)
    )
    matches = with_minute.select(key_hash, "minute").join(
        keys.select(key_hash).distinct(), "hash", "left_semi"
    )
    candidates = semi_join_keys(
        with_minute, reliable_checkpoint(matches.select("minute").distinct())
    ).drop("minute")
    return candidates.join(keys.distinct(), ROUND_KEY, "left_semi")


def resolve_key_owners(
    rounds: DataFrame, stored_rounds: DataFrame, columns: Sequence[str] = ROUND_COLUMNS
) -> DataFrame:
    """Return the owner of each `round_id` in the valid records.

    `held_by` is the owner's source (ledger or log) and `holder` contains its values. `first` is the
    log position of the key's first record, and `copies` is the key's record count. For a stored
    round, `is_altered` indicates whether it differs from that first record.
    """
    values = F.struct(*_non_key_columns(columns))
    earliest = F.min(
        F.struct(F.struct(*LOG_ORDER).alias("place"), values.alias("round"))
    )
    logged = rounds.groupBy(ROUND_KEY).agg(
        earliest.alias("earliest"), F.count("*").alias("copies")
    )
    return logged.join(
        stored_rounds.select(ROUND_KEY, values.alias("stored")), ROUND_KEY, "left"
    ).select(
        ROUND_KEY,
        F.when(F.isnull("stored"), "log").otherwise("ledger").alias("held_by"),
        F.coalesce("stored", "earliest.round").alias("holder"),
        F.col("earliest.place").alias("first"),
        (F.col("stored") != F.col("earliest.round")).alias("is_altered"),
        "copies",
    )


def get_new_rounds(holders: DataFrame) -> DataFrame:
    """Return the rounds to insert, each with the log position of its source record."""
    return holders.where(F.col("held_by") == "log").select(
        ROUND_KEY, "holder.*", "first.*"
    )


def find_repeats(
    rounds: DataFrame, holders: DataFrame, columns: Sequence[str] = ROUND_COLUMNS
) -> DataFrame:
    """Return duplicate (non-owner) records, with `held_by` and the `differing` field names."""
    in_ledger = F.col("held_by") == "ledger"
    owners_with_duplicates = holders.where(in_ledger | (F.col("copies") > 1))
    differing_fields = join_matching_names(
        {name: F.expr(f"{name} != holder.{name}") for name in _non_key_columns(columns)}
    )
    return (
        join_lookup(rounds, owners_with_duplicates, [ROUND_KEY])
        .where(in_ledger | (F.struct(*LOG_ORDER) != F.col("first")))
        .withColumn("differing", differing_fields)
        .drop("holder", "first", "is_altered", "copies")
    )


def find_conflicts(
    rounds: DataFrame, holders: DataFrame, columns: Sequence[str] = ROUND_COLUMNS
) -> DataFrame:
    """Return duplicates that differ from their owner. A plain replay has no candidates to join."""
    candidates = holders.where(F.col("is_altered") | (F.col("copies") > 1))
    return find_repeats(rounds, candidates, columns).where(F.col("differing") != "")


def coverage_by_hour(holders: DataFrame) -> DataFrame:
    """Count rounds that are unchanged, altered or missing in the ledger, by hour first logged."""
    hour = truncate_time(F.col("first.log_time"), HOUR).alias("log_hour")
    return holders.groupBy(hour).agg(
        F.count("*").alias("n_rounds"),
        F.count_if(~F.col("is_altered")).alias("n_stored"),
        F.count_if("is_altered").alias("n_altered"),
        F.count_if(F.col("held_by") == "log").alias("n_missing"),
    )
