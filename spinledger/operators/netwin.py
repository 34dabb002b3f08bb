"""Net win per player and game: the all-time sum of payout minus bet.

Duplicate and late records are included, and amounts are summed regardless of currency. A
positive total means that the player has won more than they bet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.functions.json_values import (
    is_object,
    parse_json_strict,
    extract_typed_value,
)
from spinledger.functions.keys import player_game_key
from spinledger.functions.money import exact_sum, in_cents, round_for_report, round_net
from spinledger.operators.decode import decode_with_schema
from spinledger.operators.envelope import is_canonical_envelope
from spinledger.operators.frames import latest_by_key, with_columns_computed_once
from spinledger.operators.ordered import OrderedGroups, running_sum
from spinledger.operators.steps import rejection_reason
from spinledger.schema import LOG_COLUMNS, LOG_ORDER, round_fields
from spinledger.workspace import reliable_checkpoint

KEY = "player_game_key"
WRAPPED_MEMBER = "NET_WIN"


def with_netwin_key(records: DataFrame, *extra_fields: str) -> DataFrame:
    """Add `player_game_key`, `round_net` and a rejection `reason` (null for valid records)."""
    fields = round_fields(
        "player_id", "game_code", "bet_amount", "net_win", *extra_fields
    )
    keyed = decode_with_schema(records, fields).withColumns(
        {KEY: player_game_key(), "round_net": round_net()}
    )
    field_error = F.when(F.isnull(KEY) | F.isnull("round_net"), "untyped_field")
    reason = F.coalesce(rejection_reason(records), "error", field_error)
    return keyed.withColumn("reason", reason).drop("error")


def keyed_rounds(records: DataFrame, *extra_fields: str) -> DataFrame:
    """Return the valid records with `player_game_key` and `round_net` added."""
    return (
        with_netwin_key(records, *extra_fields).where(F.isnull("reason")).drop("reason")
    )


def get_skipped_records(records: DataFrame) -> DataFrame:
    """Return skipped records as dead letters. Canonical messages are never skipped."""
    non_canonical = with_netwin_key(records.where(~is_canonical_envelope()))
    return non_canonical.where(F.isnotnull("reason")).select(*LOG_COLUMNS, "reason")


def netwin_totals(records: DataFrame) -> DataFrame:
    """Compute the unrounded `net_win` per key for a batch or streaming DataFrame."""
    return sum_by_key(with_netwin_key(records))


def sum_by_key(keyed: DataFrame) -> DataFrame:
    """Compute `netwin_totals` from the output of `with_netwin_key`."""
    return (
        keyed.where(F.isnull("reason"))
        .groupBy(KEY)
        .agg(F.sum("round_net").alias("net_win"))
    )


def totals_with_skipped_count(records: DataFrame) -> tuple[DataFrame, int]:
    """Compute `netwin_totals` and the number of skipped records in a single pass."""
    valid_key = F.when(F.isnull("reason"), F.col(KEY)).alias(KEY)
    totals = reliable_checkpoint(
        with_netwin_key(records)
        .groupBy(valid_key)
        .agg(F.sum("round_net").alias("net_win"), F.count("*").alias("n_records"))
    )
    (skipped_count,) = totals.where(F.isnull(KEY)).agg(F.sum("n_records")).first()
    return totals.where(F.isnotnull(KEY)).drop("n_records"), skipped_count or 0


def running_totals(records: DataFrame) -> DataFrame:
    """Return each valid record's log position, key, net amount and running total."""
    rounds = reliable_checkpoint(
        keyed_rounds(records).select(*LOG_ORDER, KEY, "round_net")
    )
    groups = OrderedGroups.of(rounds, [KEY], LOG_ORDER, many_groups=True)
    return groups.with_running(running_net=running_sum("round_net")).rows


def totals_in_cents(records: DataFrame) -> DataFrame:
    """Compute each key's exact total of amounts rounded to cents, alongside the raw total."""
    rounds = keyed_rounds(records).withColumns(
        {
            "bet_cents": in_cents(F.col("bet_amount")),
            "payout_cents": in_cents(F.col("net_win")),
        }
    )
    was_rounded = (F.col("bet_cents").cast("double") != F.col("bet_amount")) | (
        F.col("payout_cents").cast("double") != F.col("net_win")
    )
    return (
        rounds.dropna(subset=["bet_cents", "payout_cents"])
        .groupBy(KEY)
        .agg(
            F.count("*").alias("n_records"),
            exact_sum(F.col("payout_cents") - F.col("bet_cents")).alias("net_cents"),
            round_for_report(F.sum("round_net")).alias("net_raw"),
            F.count_if(was_rounded).alias("n_rounded"),
        )
    )


def duplicate_overcount(records: DataFrame) -> DataFrame:
    """Return the totals before and after deduplication for keys with duplicate rounds."""
    rounds = reliable_checkpoint(
        keyed_rounds(records, "round_id").select(
            *LOG_ORDER, "round_id", KEY, "round_net"
        )
    )
    deduplicated = (
        rounds.where(F.isnotnull("round_id"))
        .groupBy("round_id")
        .agg(F.min_by(F.struct(KEY, "round_net"), F.struct(*LOG_ORDER)).alias("first"))
        .select("first.*")
        .unionByName(rounds.where(F.isnull("round_id")).select(KEY, "round_net"))
    )
    combined = rounds.select(KEY, F.col("round_net").alias("net_all")).unionByName(
        deduplicated.withColumnRenamed("round_net", "net_once"),
        allowMissingColumns=True,
    )
    return (
        combined.groupBy(KEY)
        .agg(
            F.count("net_all").alias("n_records"),
            (F.count("net_all") - F.count("net_once")).alias("n_repeats"),
            round_for_report(F.sum("net_all")).alias("net_all"),
            round_for_report(F.zeroifnull(F.sum("net_once"))).alias("net_once"),
        )
        .where(F.col("n_repeats") > 0)
    )


def parse_changelog(changes: DataFrame) -> DataFrame:
    """Add `net_win` to a changelog of totals, and a rejection `reason` for invalid changes.

    A total is a bare JSON number or one wrapped as `{"NET_WIN": ...}`. Null deletes the key.
    """
    total = F.when(
        is_object("document"),
        F.try_variant_get("document", f"$.{WRAPPED_MEMBER}", "variant"),
    ).otherwise(F.col("document"))
    parsed = changes.withColumn("document", parse_json_strict("total_json")).withColumn(
        "total", total
    )
    reason = F.when(F.isnull(KEY), "null_key").when(
        F.isnotnull("total_json") & F.isnull("net_win"), "unreadable_total"
    )
    decoded = with_columns_computed_once(
        parsed, {"net_win": extract_typed_value("total", "double")}, changes.columns
    )
    return decoded.withColumn("reason", reason)


def get_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the valid upserts and deletes. A null `net_win` marks a delete."""
    return (
        parse_changelog(changes).where(F.isnull("reason")).drop("reason", "total_json")
    )


def latest_totals(changes: DataFrame) -> DataFrame:
    """Return the latest total for each key in a changelog, excluding deleted keys."""
    valid_changes = get_valid_changes(changes).select(KEY, "net_win", "change_seq")
    return latest_by_key(valid_changes, [KEY], ["change_seq"]).where(
        F.isnotnull("net_win")
    )


def parse_bare_total(total_json: Column | str) -> Column:
    """Parse a total that this library stored as a bare JSON number."""
    return F.try_variant_get(F.try_parse_json(total_json), "$", "double")
