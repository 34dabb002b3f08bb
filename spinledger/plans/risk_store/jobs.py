"""Jobs that load, query and maintain the key-value store used by risk control."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.functions.keys import prefixed_key
from spinledger.operators import risk_entries
from spinledger.operators.risk_entries import HASH_FIELDS, RISK_FIELDS, RISK_KEYSPACE
from spinledger.plans.run import JobRun
from spinledger.reports.risk_store import reconcile, store_growth
from spinledger.schema import round_fields
from spinledger.sources.dataset import read_ledger, read_table
from spinledger.sources.key_value import KeyValueTable
from spinledger.streaming.risk_sink import expire_keys, start_risk_sink

ROUND_KEYS = f"{RISK_KEYSPACE}:*"
SCAN_PATTERNS = (ROUND_KEYS, "risk:round:R-?-*", "risk:round:R-[12]3-*", "*:player_*")
TIME_TO_LIVE = timedelta(hours=24)
LARGE_PAYOUT = 100


def risk_view_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log stream into the existing store as JSON; return the entries and their origin.

    Risk control looks up individual rounds by key and needs only a subset of fields. These are
    stored as sent, and the latest record per key overwrites any existing value.
    """
    run = JobRun(spark, data_dir, "risk_strings")
    log, snapshot = run.log(), run.table("risk_store")
    store = KeyValueTable(spark, run.path("store")).restore(snapshot)
    run.drain(
        log, lambda: start_risk_sink(log, store, run.dead_letters(), run.progress)
    )

    existing_keys = snapshot.select("store_key", F.lit(True).alias("was_there"))
    origin = F.when(F.isnull("set_by"), "kept").when(F.col("was_there"), "replaced")
    entries = risk_entries.parse_string_entries(
        store.read().join(existing_keys, "store_key", "left"),
        round_fields(*RISK_FIELDS),
    )
    return entries.select(
        "store_key",
        origin.otherwise("added").alias("origin"),
        "written_at",
        *RISK_FIELDS,
    )


def risk_view_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into an empty store as hashes and return the parsed entries.

    A hash lets clients fetch a single field without parsing JSON. Only fields of the expected type
    are stored, and the latest record per key overwrites the entire hash.
    """
    run = JobRun(spark, data_dir, "risk_hashes")
    log = run.log()
    store = KeyValueTable(spark, run.path("store"))
    run.drain(
        log,
        lambda: start_risk_sink(log, store, run.dead_letters(), run.progress, "hash"),
    )
    entries = risk_entries.parse_hash_entries(store.read(), round_fields(*HASH_FIELDS))
    return entries.select(
        "store_key", F.array_size("hash_value").alias("n_fields"), *HASH_FIELDS
    )


def risk_key_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a 24-hour TTL to round entries as of the latest write; return the remaining entries.

    The store gains one key per round and would otherwise grow without bound. Entries in other
    keyspaces are retained regardless of age.
    """
    run = JobRun(spark, data_dir, "risk_expiry")
    store = KeyValueTable(spark, run.path("store")).restore(run.table("risk_store"))
    (last_write_time,) = store.read().agg(F.max("written_at")).first()
    if last_write_time is not None:
        expire_keys(store, ROUND_KEYS, TIME_TO_LIVE, as_of=last_write_time)
    hash_size = F.array_size("hash_value").alias("n_hash_fields")
    return store.read().select("store_key", "string_value", hash_size, "written_at")


def risk_key_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the store for keys matching each glob pattern in `SCAN_PATTERNS`.

    Use this to preview a pattern's matches, for example before using it for expiry. A key is listed
    once for every pattern it matches.
    """
    return risk_entries.scan_keys(
        read_table(spark, data_dir, "risk_store"), SCAN_PATTERNS
    )


def risk_hash_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up all stored hash fields for ledger rounds with a large payout.

    These are the rounds the risk team asks about. A round without a hash still gets a row, marked
    `missing`, or `wrong_type` if its entry is a string.
    """
    rounds = read_ledger(spark, data_dir).where(F.col("net_win") >= LARGE_PAYOUT)
    keys = rounds.select(prefixed_key(RISK_KEYSPACE, "round_id").alias("store_key"))
    return risk_entries.lookup_hashes(read_table(spark, data_dir, "risk_store"), keys)


def risk_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly growth in keys and bytes for each keyspace.

    The running totals show how much memory a given TTL would require.
    """
    return store_growth(read_table(spark, data_dir, "risk_store"))


def ledger_risk_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with the store and return rounds that differ or are missing from either.

    The two sinks run independently, so this is the only consistency check between them. Compares
    player, game, bet and payout, with amounts in cents.
    """
    rounds = read_ledger(spark, data_dir)
    return reconcile(rounds, read_table(spark, data_dir, "risk_store"))
