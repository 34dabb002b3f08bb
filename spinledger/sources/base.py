"""Backend-independent interfaces for sources and topics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame


@dataclass(frozen=True)
class Batching:
    """Trigger settings and micro-batch size limits for a streaming job.

    With a `flush_interval` the job runs until stopped; without one it processes the available data
    and exits. The limits bound each batch, so a slow sink applies backpressure. File sources are
    limited by `max_bytes` and brokers by `max_rows`; both default to a few waves of tasks. A sink
    that processes in log order enforces either limit on files. With `min_rows`, broker records
    flush on size or time, whichever comes first; a `FlushWatcher` does the same for files.
    """

    flush_interval: timedelta | None = None
    max_bytes: int | None = None
    max_rows: int | None = None
    min_rows: int | None = None

    @property
    def flush_millis(self) -> int:
        """The flush interval in milliseconds."""
        return self.flush_interval // timedelta(milliseconds=1)


CATCH_UP = Batching()


class Source(Protocol):
    """A data source that supports batch and streaming reads."""

    def read(self) -> DataFrame:
        """Read all currently available rows."""

    def stream(self, batching: Batching = CATCH_UP) -> DataFrame:
        """Stream all rows, starting from the earliest."""


class Topic(Source, Protocol):
    """A named, partitioned log of keyed records."""

    name: str

    def last_note(self) -> dict[str, Any]:
        """Return the `note` metadata last published with records, or an empty dict if none."""

    def publish(
        self,
        df: DataFrame,
        key: Column,
        value: Column,
        order: Sequence[str],
        label: str,
        note: Mapping[str, Any] | None = None,
    ) -> int:
        """Append one record per row, sorted by `order` per key, and return the number written."""
