"""Streaming sink and TTL-based expiry for the risk store."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinledger.functions.times import utc_now
from spinledger.operators.risk_entries import (
    HASH_FIELDS,
    RISK_FIELDS,
    RISK_KEYSPACE,
    hash_entries,
    is_expired,
    string_entries,
)
from spinledger.sources.base import CATCH_UP, Batching, Source
from spinledger.sources.key_value import EntryTarget, KeyValueTable
from spinledger.sources.tables import DeadLetters
from spinledger.streaming.figures import observe_row_counts
from spinledger.streaming.rejects import with_dead_letter_routing
from spinledger.streaming.retry import DEFAULT_RETRY, RetryPolicy
from spinledger.streaming.runner import start_sink

logger = logging.getLogger(__name__)

# Maps each entry layout to its builder function and default fields.
LAYOUTS = {"string": (string_entries, RISK_FIELDS), "hash": (hash_entries, HASH_FIELDS)}


def start_risk_sink(
    log: Source,
    store: EntryTarget,
    skipped: DeadLetters | None,
    progress: str,
    layout: str = "string",
    keyspace: str = RISK_KEYSPACE,
    allow_list: Sequence[str] | None = None,
    batching: Batching = CATCH_UP,
    retry: RetryPolicy = DEFAULT_RETRY,
) -> StreamingQuery:
    """Upsert each round's allowed fields under `<keyspace>:<message key>`, keeping the latest.

    Records that produce no entry go to `skipped`, or fail the job if it is None. An allow-list
    that matches no round field is rejected, since it would store empty entries.
    """
    build_entries, default_fields = LAYOUTS[layout]
    entries_df = build_entries(
        log.stream(batching),
        keyspace,
        default_fields if allow_list is None else allow_list,
    )
    pruned_df = entries_df.withColumn(
        "msg_value", F.when(F.isnotnull("reason"), F.col("msg_value"))
    )
    write_batch = with_dead_letter_routing(store.upsert, skipped, retry)
    return start_sink(observe_row_counts(pruned_df), write_batch, progress, batching)


def open_expiring_store(
    spark: SparkSession,
    path: str,
    pattern: str,
    time_to_live: timedelta,
    **options: Any,
) -> KeyValueTable:
    """Open a store that drops expired entries matching `pattern` whenever the sink compacts it.

    A continuously running sink keeps the store within about twice the size of its live entries.
    """
    return KeyValueTable(
        spark,
        path,
        is_spent=lambda: is_expired(pattern, time_to_live, utc_now()),
        **options,
    )


def expire_keys(
    store: KeyValueTable, pattern: str, time_to_live: timedelta, as_of: datetime
) -> int:
    """Delete expired entries that match a wildcard pattern and return the number deleted.

    The remaining entries replace the store's contents atomically, so an interrupted run changes
    nothing. The sink can keep writing concurrently. Replaced files are then deleted if this run
    wrote them; otherwise they are listed by `store.superseded`.
    """
    expired = is_expired(pattern, time_to_live, as_of)
    expired_count = store.read().where(expired).count()
    if expired_count:
        store.compact(keep=~expired)
    store.tidy()
    logger.info("%d keys matching %s expired as of %s", expired_count, pattern, as_of)
    return expired_count
