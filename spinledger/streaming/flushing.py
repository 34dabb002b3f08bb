"""Flush a file log on a row count or time threshold, whichever is reached first.

Spark only supports this for broker sources. For files, a watcher polls the log and starts the
sink when a flush is due.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable
from concurrent.futures import Future, wait
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinledger.schema import LOG_SCHEMA
from spinledger.sources.base import CATCH_UP, Batching, Source
from spinledger.sources.files import FileBacked
from spinledger.sources.tables import AppendTable
from spinledger.streaming.runner import start_sink

_MAX_POLL_SECONDS = 1.0


@dataclass(frozen=True)
class FlushRule:
    """Flush when `min_rows` records are pending or any record has been pending for `max_delay`."""

    min_rows: int = 2000
    max_delay: timedelta = timedelta(milliseconds=100)


class FlushWatcher:
    """Polls a growing file log and runs a sink whenever the `FlushRule` is met, until stopped.

    `start_flush` must start a query that processes the backlog within its own batch size limit,
    checkpoints and terminates. As a context manager, the watcher runs for the duration of the
    block.
    """

    def __init__(
        self,
        log: FileBacked,
        start_flush: Callable[[], StreamingQuery],
        rule: FlushRule,
    ):
        self._files = log.files()
        self._start_flush = start_flush
        self._rule = rule
        self._pause = min(rule.max_delay.total_seconds() / 4, _MAX_POLL_SECONDS)
        self._flushed: frozenset[str] = frozenset()
        self._stopping = threading.Event()
        self._ended: Future = Future()

    def __enter__(self) -> FlushWatcher:
        threading.Thread(target=self._run, name="flush watcher").start()
        return self

    def __exit__(self, *_exc_info) -> None:
        """Stop after any in-flight flush has committed. Pending records remain in the log."""
        self._stopping.set()
        self.await_end()

    def await_end(self) -> None:
        """Block until the watcher stops, re-raising its exception if it failed."""
        self._ended.result()

    def await_flushed(self) -> None:
        """Block until all records currently in the log are flushed, without forcing a flush."""
        current_files = self._listed()
        while not current_files <= self._flushed:
            if wait([self._ended], self._pause).done:
                return self.await_end()

    def _listed(self) -> frozenset[str]:
        return frozenset(self._files.read().inputFiles())

    def _run(self) -> None:
        try:
            while (current_files := self._await_due()) is not None:
                self._start_flush().awaitTermination()
                self._flushed = current_files
            self._ended.set_result(None)
        except Exception as error:
            self._ended.set_exception(error)

    def _await_due(self) -> frozenset[str] | None:
        """Block until a flush is due and return the log's files, or None if stopped first."""
        seen_files = self._flushed
        pending_rows = 0
        deadline = float("inf")
        while not self._stopping.is_set():
            current_files = self._listed()
            if new_files := current_files - seen_files:
                deadline = min(
                    deadline, time.monotonic() + self._rule.max_delay.total_seconds()
                )
                seen_files = current_files
                pending_rows = pending_rows + self._files.read(only=new_files).count()
            if pending_rows >= self._rule.min_rows or time.monotonic() >= deadline:
                return current_files
            self._stopping.wait(self._pause)
        return None


class FlushedCopy(AppendTable):
    """A copy of a log's records, each tagged with its commit's `flush_no` and `flush_reason`."""

    def __init__(self, spark: SparkSession, path: str, rule: FlushRule = FlushRule()):
        super().__init__(
            spark, path, f"{LOG_SCHEMA}, flush_no bigint, flush_reason string"
        )
        self.rule = rule

    def watch(
        self, log: Source, progress: str, batching: Batching = CATCH_UP
    ) -> FlushWatcher:
        """Return a watcher that copies a file log to this table. `batching` limits flush size."""
        batch_limits = Batching(max_bytes=batching.max_bytes)
        return FlushWatcher(
            log,
            lambda: start_sink(log.stream(batch_limits), self._flush, progress),
            self.rule,
        )

    def _flush(self, df: DataFrame, label: str) -> None:
        if row_count := df.count():
            flush_no = F.lit(self.next_sequence()).cast("bigint")
            reason = F.lit("size" if row_count >= self.rule.min_rows else "time")
            self.append(
                df.withColumns({"flush_no": flush_no, "flush_reason": reason}), label
            )
