"""Risk store reports: storage growth and reconciliation against the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinledger.functions.conditions import (
    any_of,
    first_matching_name,
    join_matching_names,
)
from spinledger.functions.keys import extract_keyspace
from spinledger.functions.times import HOUR, truncate_time
from spinledger.operators.constraints import to_ledger_types
from spinledger.operators.ordered import rows_through_current
from spinledger.operators.risk_entries import RISK_KEYSPACE, parse_entries
from spinledger.schema import round_fields

COMPARED_FIELDS = ("player_id", "game_code", "bet_amount", "net_win")


def _byte_length(text: Column | str) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")


def store_growth(entries: DataFrame) -> DataFrame:
    """Compute the keys and bytes added per keyspace and write hour, with running totals."""
    entry_bytes = F.aggregate(
        F.coalesce("hash_value", F.array()),
        _byte_length("store_key") + _byte_length("string_value"),
        lambda acc, x: acc + _byte_length(x.field_name) + _byte_length(x.field_text),
    )
    hourly_totals = entries.groupBy(
        extract_keyspace("store_key").alias("keyspace"),
        truncate_time(F.col("written_at"), HOUR).alias("write_hour"),
    ).agg(F.count("*").alias("n_keys"), F.sum(entry_bytes).alias("n_bytes"))
    window = rows_through_current(Window.partitionBy("keyspace").orderBy("write_hour"))
    return hourly_totals.withColumns(
        {
            "total_keys": F.sum("n_keys").over(window),
            "total_bytes": F.sum("n_bytes").over(window),
        }
    )


def reconcile(
    rounds: DataFrame, entries: DataFrame, keyspace: str = RISK_KEYSPACE
) -> DataFrame:
    """Return rounds that are missing from the ledger or the store, unreadable, or mismatched.

    The store is only expected to contain rounds played since its oldest round entry was written.
    """
    prefix = f"{keyspace}:"
    fields = round_fields(*COMPARED_FIELDS)
    round_entries = entries.where(F.col("store_key").startswith(prefix))
    parsed_entries = parse_entries(round_entries, fields).select(
        F.substr("store_key", F.lit(len(prefix) + 1)).alias("round_id"),
        any_of(F.isnull(name) for name in COMPARED_FIELDS).alias("is_unreadable"),
        *COMPARED_FIELDS,
    )
    store_rounds = to_ledger_types(parsed_entries, fields).select(
        "round_id", "is_unreadable", F.struct(*COMPARED_FIELDS).alias("entry")
    )
    ledger_rounds = rounds.select("round_id", "round_time", *COMPARED_FIELDS)
    joined = ledger_rounds.join(store_rounds, "round_id", "full")

    store_start = round_entries.agg(F.min("written_at")).scalar()
    mismatched_fields = join_matching_names(
        {name: F.expr(f"NOT {name} <=> entry.{name}") for name in COMPARED_FIELDS}
    )
    finding = first_matching_name(
        {
            "missing_in_ledger": F.isnull("round_time"),
            "missing_in_store": F.isnull("entry")
            & (F.col("round_time") >= store_start),
            "unreadable": F.col("is_unreadable"),
            "differs": F.isnotnull("entry") & (mismatched_fields != ""),
        }
    )
    return (
        joined.withColumn("finding", finding)
        .where(F.isnotnull("finding"))
        .select(
            "round_id",
            "finding",
            F.when(F.col("finding") == "differs", mismatched_fields).alias("differing"),
        )
    )
