"""A log source that applies configured transformation steps on read."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.operators.steps import Step, transform_messages
from spinledger.sources.base import CATCH_UP, Batching, Source


@dataclass(frozen=True)
class TransformedLog:
    """A transformed view of a log, optionally filtered by topic, that any sink can read."""

    log: Source
    steps: Sequence[Step]
    topics: Sequence[str] | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the topic filter and transformation steps to log records."""
        if self.topics is not None:
            df = df.where(F.col("topic").isin(*self.topics))
        return transform_messages(df, self.steps) if self.steps else df

    def read(self) -> DataFrame:
        """Read the transformed records as a batch."""
        return self.apply(self.log.read())

    def stream(self, batching: Batching = CATCH_UP) -> DataFrame:
        """Read the transformed records as a stream."""
        return self.apply(self.log.stream(batching))
