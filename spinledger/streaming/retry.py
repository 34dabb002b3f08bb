"""Retry writes after transient failures."""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError

from spinledger.streaming.figures import record_metrics

logger = logging.getLogger(__name__)

# Non-retryable errors: deterministic JDBC failures, and job interruption or cancellation.
_PERMANENT_ERROR_PATTERN = re.compile(
    r"SQL(IntegrityConstraintViolation|SyntaxError|Data)Exception"
    r"|(Interrupted|InterruptedIO|ClosedByInterrupt)Exception|SPARK_JOB_CANCELLED"
)


def is_transient(error: Exception) -> bool:
    """Return whether an error comes from storage or the network, not the data or query plan."""
    if isinstance(error, Py4JJavaError):
        return not _PERMANENT_ERROR_PATTERN.search(str(error))
    return isinstance(error, OSError)


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum retry count and fixed backoff for failed writes."""

    retries: int = 10
    backoff_seconds: float = 3

    def run(self, operation: Callable[[], None]) -> None:
        """Call `operation`, retrying transient errors. Re-raise once retries are exhausted."""
        for attempt in range(self.retries + 1):
            try:
                return operation()
            except Exception as error:
                if attempt == self.retries or not is_transient(error):
                    raise
                logger.warning(
                    "write failed, retry %d of %d: %s", attempt + 1, self.retries, error
                )
                record_metrics(n_retries=1)
                time.sleep(self.backoff_seconds)


DEFAULT_RETRY = RetryPolicy()
NO_RETRY = RetryPolicy(retries=0)
