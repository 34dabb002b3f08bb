"""Dead-letter routing and error handling for records rejected by a sink."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from spinledger.concurrency import run_concurrently
from spinledger.operators.joins import join_lookup
from spinledger.schema import LOG_COLUMNS, LOG_ORDER, POSITION_COLUMNS
from spinledger.sources.tables import DeadLetters
from spinledger.streaming.retry import NO_RETRY, RetryPolicy
from spinledger.streaming.runner import WriteBatch
from spinledger.workspace import reliable_checkpoint


class BadRecordError(ValueError):
    """Raised when a record is rejected and no dead-letter table is configured."""

    def __init__(self, record: Row):
        position = f"{record.topic}/{record.partition_id} at offset {record.log_offset}"
        super().__init__(f"{record.reason} in {position}")


def join_reject_reasons(records_df: DataFrame, reasons_df: DataFrame) -> DataFrame:
    """Build dead letters by joining records to their rejection `reason` on log position.

    Re-reading the records avoids materializing every payload when only a few are rejected.
    """
    return join_lookup(
        records_df.select(*LOG_COLUMNS), reasons_df.distinct(), POSITION_COLUMNS
    )


def reject_and_write(
    find_rejected: Callable[[], DataFrame],
    dead_letters: DeadLetters | None,
    label: str,
    write: Callable[[], object],
) -> None:
    """Run `write` while concurrently appending rejected records to `dead_letters`.

    Without a dead-letter table, any rejected record raises `BadRecordError` before the write.
    """
    if dead_letters is not None:
        actions = [lambda: dead_letters.append(find_rejected(), label), write]
        run_concurrently(dead_letters.spark, actions)
    elif (
        first_rejected := find_rejected()
        .select(*LOG_ORDER, "reason")
        .orderBy(*LOG_ORDER)
        .first()
    ):
        raise BadRecordError(first_rejected)
    else:
        write()


def with_dead_letter_routing(
    write: WriteBatch, skipped: DeadLetters | None, retry: RetryPolicy = NO_RETRY
) -> Callable[[DataFrame, str], bool]:
    """Wrap `write` so that rows with a non-null `reason` are rejected and the rest are written."""

    def route_batch(batch_df: DataFrame, label: str) -> bool:
        checkpointed_df = reliable_checkpoint(batch_df)
        is_rejected = F.isnotnull("reason")
        write_valid = partial(write, checkpointed_df.where(~is_rejected), label)
        find_rejected = partial(checkpointed_df.where, is_rejected)
        retry.run(partial(reject_and_write, find_rejected, skipped, label, write_valid))
        return True

    return route_batch
