"""A group of named streaming jobs that run, fail and restart independently."""

from __future__ import annotations

import logging
from collections.abc import Callable, Container, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinledger.operators.frames import create_literal_df
from spinledger.streaming.figures import MetricsListener

logger = logging.getLogger(__name__)

# The throughput that every sink is expected to sustain.
TARGET_ROWS_PER_SECOND = 20_000

_COUNTS = ("n_batches", "n_rows", "n_written", "busy_ms", "n_retries")
_STATUS_SCHEMA = (
    f"sink string, state string, {', '.join(f'{name} bigint' for name in _COUNTS)}, "
    "max_batch_ms bigint, n_restarts bigint, last_error string"
)


class JobFailedError(RuntimeError):
    """At least one job in a group has failed."""


@dataclass
class _Job:
    name: str
    start: Callable[[], StreamingQuery]
    figures: MetricsListener
    query: StreamingQuery | None = None
    progress: str | None = None
    failed: bool = False
    last_error: str | None = None
    restarts: int = 0

    def refresh(self) -> str:
        """Collect the query's pending metrics and any exception, and return the job state."""
        if self.query is not None:
            is_active = self.query.isActive
            for batch_progress in self.query.recentProgress:
                self.figures.take(batch_progress)
            self.figures.take_tally(self.progress, self.query.id)
            if is_active:
                return "RUNNING"
            if error := self.query.exception():
                self.fail(error)
            self.query = None
        return "FAILED" if self.failed else "STOPPED"

    def fail(self, error: Exception) -> None:
        """Mark the job as failed and record why it terminated or could not start."""
        message, _, _query_plan = str(error).partition("\n=== Streaming Query ===")
        self.failed, self.last_error = True, f"{type(error).__name__}: {message}"
        logger.warning("job %s failed with %s", self.name, self.last_error)


@contextmanager
def _scheduler_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Assign jobs started in this context to the scheduler pool `name`.

    Under fair scheduling, this prevents a busy job from starving them.
    """
    sc = spark.sparkContext
    pool_property = "spark.scheduler.pool"
    previous_pool = sc.getLocalProperty(pool_property)
    sc.setLocalProperty(pool_property, name)
    try:
        yield
    finally:
        sc.setLocalProperty(pool_property, previous_pool)


class JobGroup:
    """Manages named jobs, each defined by a function that starts it from its own checkpoint."""

    def __init__(
        self, spark: SparkSession, jobs: Mapping[str, Callable[[], StreamingQuery]]
    ):
        self._spark = spark
        self._figures = MetricsListener(spark)
        self._is_listening = False
        self._jobs = {
            name: _Job(name, start, self._figures) for name, start in jobs.items()
        }

    def start(self, *names: str) -> JobGroup:
        """Start the named jobs (default: all stopped jobs). Failures are recorded, not raised."""
        for name in names or self._names_in("STOPPED"):
            job = self._jobs[name]
            if job.refresh() == "RUNNING":
                continue
            job.restarts += job.failed
            job.failed = False
            self._listen(True)
            try:
                # The lock blocks the first batch's metrics until the listener is tracking the job.
                with _scheduler_pool(self._spark, name), self._figures.lock:
                    job.query = job.start()
                    job.progress = job.query.name
                    self._figures.watch(job.progress)
            except Exception as error:
                job.fail(error)
        return self

    def _listen(self, enabled: bool) -> None:
        if enabled != self._is_listening:
            streams, self._is_listening = self._spark.streams, enabled
            (streams.addListener if enabled else streams.removeListener)(self._figures)

    def stop(self, *names: str) -> JobGroup:
        """Stop the named jobs (default: all). An interrupted batch is replayed on restart."""
        for name in names or self._jobs:
            if query := self._jobs[name].query:
                query.stop()
        self.states()
        return self

    def restart(self, name: str) -> JobGroup:
        """Stop a job if it is running, then start it again from its checkpoint."""
        return self.stop(name).start(name)

    def wait(self) -> JobGroup:
        """Block until every job has terminated by completing, being stopped or failing."""
        return self._block(StreamingQuery.awaitTermination)

    def catch_up(self) -> JobGroup:
        """Block until every job has processed all available data or failed. Jobs keep running."""
        return self._block(StreamingQuery.processAllAvailable)

    def _block(self, await_query: Callable[[StreamingQuery], object]) -> JobGroup:
        for job in self._jobs.values():
            if job.query is not None:
                with suppress(StreamingQueryException):
                    await_query(job.query)
        self.states()
        return self

    def states(self) -> dict[str, str]:
        """Refresh and return each job's state: RUNNING, STOPPED or FAILED."""
        states = {name: job.refresh() for name, job in self._jobs.items()}
        self._listen("RUNNING" in states.values())
        return states

    def _names_in(self, target_state: str) -> list[str]:
        return [name for name, state in self.states().items() if state == target_state]

    def raise_on_failure(self, ignoring: Container[str] = ()) -> None:
        """Raise `JobFailedError` with the errors of any failed jobs not listed in `ignoring`."""
        failed = [name for name in self._names_in("FAILED") if name not in ignoring]
        if failed:
            raise JobFailedError({name: self._jobs[name].last_error for name in failed})

    def status(self, target_rate: int = TARGET_ROWS_PER_SECOND) -> DataFrame:
        """Return one row per job: state, throughput vs. `target_rate`, batch durations and errors.

        Throughput excludes idle time. `n_rows` counts the input records from the job's own topics,
        and `n_written` those it used. Row, batch and write retry counts are cumulative since the
        job's checkpoint was created.
        """
        rows = []
        for name, state in self.states().items():
            job = self._jobs[name]
            metrics = dict.fromkeys(_COUNTS, 0) | self._figures.totals(job.progress)
            failure_info = {"n_restarts": job.restarts, "last_error": job.last_error}
            rows.append({"sink": name, "state": state, **metrics, **failure_info})
        rate = F.try_divide(F.col("n_rows") * 1000, "busy_ms")
        return create_literal_df(self._spark, rows, _STATUS_SCHEMA).select(
            "sink",
            "state",
            "n_batches",
            "n_rows",
            "n_written",
            rate.alias("rows_per_second"),
            (rate / target_rate).alias("share_of_target"),
            (rate >= target_rate).alias("meets_target"),
            F.try_divide("busy_ms", "n_batches").alias("mean_batch_ms"),
            "max_batch_ms",
            "n_retries",
            "n_restarts",
            "last_error",
        )
