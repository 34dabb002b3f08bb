"""Cumulative metrics for streaming jobs, persisted in each job's checkpoint directory."""

from __future__ import annotations

import json
import threading
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from spinledger.sources.storage import Location
from spinledger.workspace import reliable_checkpoint

_METRICS_FILE = "figures.json"

_QUERY_METRICS: dict[str, Counter] = defaultdict(Counter)
_ACTIVE_METRICS: ContextVar[Counter | None] = ContextVar("open_tally", default=None)
_METRICS_LOCK = threading.Lock()


@contextmanager
def _collect_metrics_into(counts: Counter | None) -> Iterator[None]:
    token = _ACTIVE_METRICS.set(counts)
    try:
        yield
    finally:
        _ACTIVE_METRICS.reset(token)


def metrics_scope(query_id: str) -> AbstractContextManager:
    """Return a context that attributes `record_metrics` calls to the given streaming query."""
    return _collect_metrics_into(_QUERY_METRICS[query_id])


@contextmanager
def tallied_on_success() -> Iterator[None]:
    """Discard metrics recorded in the block if it fails, since its rows will be reprocessed."""
    counts = Counter()
    with _collect_metrics_into(None if _ACTIVE_METRICS.get() is None else counts):
        yield
    record_metrics(**counts)


def record_metrics(**counts: int) -> None:
    """Add `counts` to the metrics of the job whose batch is being written, if any."""
    if (totals := _ACTIVE_METRICS.get()) is not None:
        with _METRICS_LOCK:
            _merge_metrics(totals, counts)


def build_batch_metrics(duration_ms: int) -> dict[str, int]:
    """Return the metrics for a single batch of the given duration."""
    return {"n_batches": 1, "busy_ms": duration_ms, "max_batch_ms": duration_ms}


def _merge_metrics(totals: Counter, counts: dict[str, int]) -> None:
    for name, count in counts.items():
        totals[name] = (
            max(totals[name], count) if name.startswith("max") else totals[name] + count
        )


def observe_metrics(df: DataFrame, **counts: Column) -> DataFrame:
    """Add aggregates over a stream to its job's metrics. Each batch must be read only once."""
    return df.observe(
        "_".join(counts), *(count.alias(name) for name, count in counts.items())
    )


def observe_row_counts(df: DataFrame) -> DataFrame:
    """Count all rows of a stream as read, and those without a rejection `reason` as written."""
    return observe_metrics(
        df, n_rows=F.count("*"), n_written=F.count_if(F.isnull("reason"))
    )


def checkpoint_with_metrics(df: DataFrame, **counts: Column) -> DataFrame:
    """Checkpoint a batch and record aggregates over it as metrics in the same pass."""
    if _ACTIVE_METRICS.get() is None:
        return reliable_checkpoint(df)
    observation = Observation()
    checkpointed_df = reliable_checkpoint(
        df.observe(observation, *(count.alias(name) for name, count in counts.items()))
    )
    record_metrics(**observation.get)
    return checkpointed_df


class MetricsListener(StreamingQueryListener):
    """Accumulates metrics for each completed batch of the tracked queries.

    Each query's name must be its checkpoint path.
    """

    def __init__(self, spark: SparkSession):
        self._session = spark
        self._totals: dict[str, Counter] = {}
        self.lock = threading.RLock()

    def watch(self, progress: str) -> None:
        """Track a job, resuming from the metrics saved in its checkpoint directory `progress`."""
        file = Location(self._session, progress) / _METRICS_FILE
        with self.lock:
            self._totals[progress] = Counter(
                json.loads(file.read_text()) if file.exists() else {}
            )

    def totals(self, progress: str | None) -> Counter:
        """Return a job's cumulative metrics, which are all 0 if it never started."""
        with self.lock:
            return Counter(self._totals.get(progress, {}))

    def take(self, batch: StreamingQueryProgress) -> None:
        """Record a batch's metrics unless it has already been counted."""
        with self.lock:
            totals = self._totals.get(batch.name)
            is_new = totals is not None and batch.batchId >= totals["max_next_batch"]
            if is_new and "addBatch" in batch.durationMs:
                for observed in batch.observedMetrics.values():
                    _merge_metrics(totals, observed.asDict())
                self.take_tally(batch.name, str(batch.id), store=False)
                # A sink that splits micro-batches has already recorded metrics per sub-batch.
                batch_metrics = (
                    {}
                    if totals["n_pieces"]
                    else build_batch_metrics(batch.batchDuration)
                )
                _merge_metrics(
                    totals, batch_metrics | {"max_next_batch": batch.batchId + 1}
                )
                self._store(batch.name)

    def take_tally(self, progress: str, query_id: str, store: bool = True) -> None:
        """Drain a job's pending metrics into its totals, even while a batch is still running."""
        with self.lock:
            with _METRICS_LOCK:
                counts = dict(_QUERY_METRICS[query_id])
                _QUERY_METRICS[query_id].clear()
            _merge_metrics(self._totals[progress], counts)
            if counts and store:
                self._store(progress)

    def _store(self, progress: str) -> None:
        file = Location(self._session, progress) / _METRICS_FILE
        file.replace_text(json.dumps(self._totals[progress]))

    def onQueryProgress(self, event) -> None:
        """Record the batch immediately, since Spark only retains recent progress updates."""
        self.take(event.progress)

    def onQueryStarted(self, event) -> None:
        """No-op: query start produces no metrics."""

    def onQueryTerminated(self, event) -> None:
        """No-op: query termination produces no metrics."""
