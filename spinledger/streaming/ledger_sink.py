"""Ledger sinks that write one validated row per round, idempotently across crashes and replays."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinledger.concurrency import run_concurrently
from spinledger.functions.keys import TOPIC_PLACEHOLDER, target_name
from spinledger.operators.constraints import (
    apply_defaults,
    enforce_constraints,
    validate_records,
)
from spinledger.operators.primary_key import (
    find_conflicts,
    resolve_key_owners,
    find_repeats,
    get_new_rounds,
)
from spinledger.schema import (
    LOG_COLUMNS,
    POSITION_COLUMNS,
    ROUND_FIELDS,
    ROUND_KEY,
    Field,
)
from spinledger.sources.base import CATCH_UP, Batching, Source
from spinledger.sources.ledger import Ledger, MissingLedgerError
from spinledger.sources.tables import DeadLetters
from spinledger.sources.transformed import TransformedLog
from spinledger.streaming.figures import checkpoint_with_metrics, tallied_on_success
from spinledger.streaming.in_order import start_ordered_sink
from spinledger.streaming.rejects import reject_and_write, join_reject_reasons
from spinledger.streaming.retry import DEFAULT_RETRY, RetryPolicy
from spinledger.workspace import to_safe_name

DUPLICATE_KEY = "duplicate_key"


@dataclass(frozen=True)
class LedgerWriter:
    """Writes batches of log records to an existing ledger. Existing rows are never updated.

    Invalid records and conflicting duplicates (same key, different values) go to `dead_letters`.
    Without that table they fail the batch before anything is written. Exact duplicates are
    skipped, which makes replays idempotent, unless `skip_identical` is disabled.
    """

    ledger: Ledger
    dead_letters: DeadLetters | None = None
    skip_identical: bool = True
    retry: RetryPolicy = DEFAULT_RETRY

    def __post_init__(self) -> None:
        """Fail fast if the table is missing, rather than on the first batch."""
        self.ledger.fields()

    @tallied_on_success()
    def write(self, records: DataFrame, label: str) -> None:
        """Validate the records and insert the first valid record for each new round."""
        self.write_validated(
            records, validate_and_checkpoint(records, self.ledger.fields()), label
        )

    def write_validated(
        self, records: DataFrame, validated: DataFrame, label: str
    ) -> None:
        """Like `write`, but take the output of `validate_and_checkpoint(records)` or a subset."""
        self.retry.run(lambda: self._attempt(records, validated, label))

    @tallied_on_success()
    def _attempt(self, records: DataFrame, validated: DataFrame, label: str) -> None:
        """Attempt the write, rereading existing keys in case a previous attempt wrote some rows."""
        columns = [field.name for field in self.ledger.fields()]
        valid_df = validated.where(F.isnull("fault"))
        existing_df = self.ledger.stored_among(valid_df.select(ROUND_KEY))
        is_new = F.col("held_by") == "log"
        key_owners = checkpoint_with_metrics(
            resolve_key_owners(valid_df, existing_df, columns),
            n_written=F.count_if(is_new),
        )
        find_duplicates = find_conflicts if self.skip_identical else find_repeats

        def find_rejected() -> DataFrame:
            duplicates = find_duplicates(valid_df, key_owners, columns)
            reasons = duplicates.select(
                *POSITION_COLUMNS, F.lit(DUPLICATE_KEY).alias("reason")
            )
            return get_invalid_records(validated).unionByName(
                join_reject_reasons(records, reasons)
            )

        insert = partial(self.ledger.append, get_new_rounds(key_owners))
        reject_and_write(find_rejected, self.dead_letters, label, insert)


def validate_and_checkpoint(
    records: DataFrame, fields: Sequence[Field] = ROUND_FIELDS
) -> DataFrame:
    """Checkpoint the output of `validate_records`, keeping raw bytes only for invalid records."""
    raw_columns = {
        name: F.when(F.isnotnull("fault"), F.col(name))
        for name in ("msg_key", "msg_value")
    }
    return checkpoint_with_metrics(
        validate_records(records, fields).withColumns(raw_columns), n_rows=F.count("*")
    )


def get_invalid_records(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation, in the dead-letter schema."""
    invalid_df = validated.where(F.isnotnull("fault"))
    return invalid_df.select(*LOG_COLUMNS, F.col("fault").alias("reason"))


def start_ledger_sink(
    log: Source,
    ledger: Ledger,
    progress: str,
    dead_letters: DeadLetters | None = None,
    batching: Batching = CATCH_UP,
    retry: RetryPolicy = DEFAULT_RETRY,
) -> StreamingQuery:
    """Stream a log into an existing ledger. See `LedgerWriter` for the write semantics.

    A file backlog is processed in log order, so the `batching` size limits don't affect the result.
    """
    writer = LedgerWriter(ledger, dead_letters, retry=retry)
    return start_ordered_sink(log, writer.write, progress, batching)


def start_routing_sink(
    log: Source,
    topics: Sequence[str],
    ledgers: Mapping[str, Ledger],
    progress: str,
    name_format: str = TOPIC_PLACEHOLDER,
    dead_letters: DeadLetters | None = None,
    batching: Batching = CATCH_UP,
) -> StreamingQuery:
    """Stream several topics, routing each to the entry in `ledgers` named by `name_format`.

    Key uniqueness is enforced per ledger, so the same round can appear in more than one.
    """
    ledger_names = {name_format.replace(TOPIC_PLACEHOLDER, topic) for topic in topics}
    if missing := ledger_names - set(ledgers):
        raise MissingLedgerError(f"no ledger is given for {', '.join(sorted(missing))}")
    writers = {name: LedgerWriter(ledgers[name], dead_letters) for name in ledger_names}

    @tallied_on_success()
    def write_batch(records: DataFrame, label: str) -> None:
        validated = validate_and_checkpoint(records)

        def write_to_ledger(name: str) -> None:
            routed = validated.where(target_name(name_format) == name)
            writers[name].write_validated(
                records, routed, f"{label}.{to_safe_name(name)}"
            )

        run_concurrently(
            records.sparkSession,
            (partial(write_to_ledger, name) for name in ledger_names),
        )

    return start_ordered_sink(
        TransformedLog(log, (), topics), write_batch, progress, batching
    )


def insert_rounds(
    rounds: DataFrame, ledger: Ledger, retry: RetryPolicy = DEFAULT_RETRY
) -> None:
    """Bulk-load rows that already have the ledger's column types, skipping existing rounds.

    The load fails on duplicate input keys, not-null violations or strings over the length limit.
    """
    fields = ledger.fields()
    if duplicate := rounds.groupBy(ROUND_KEY).count().where(F.col("count") > 1).first():
        raise ValueError(
            f"{DUPLICATE_KEY}: {duplicate[ROUND_KEY]} occurs {duplicate['count']} times"
        )
    validated = enforce_constraints(apply_defaults(rounds, fields), fields)

    def append_new_rounds() -> None:
        ledger.append(
            validated.join(ledger.read().select(ROUND_KEY), ROUND_KEY, "left_anti")
        )

    retry.run(append_new_rounds)
