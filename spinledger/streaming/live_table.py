"""Materialize a streaming aggregation as an incrementally updated table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spinledger.sources.base import CATCH_UP, Batching
from spinledger.sources.tables import KeyedTable
from spinledger.streaming.runner import start_aggregate_sink


class LiveTable:
    """A streaming aggregation whose changed rows are upserted into a table stored under `home`."""

    def __init__(self, aggregate_df: DataFrame, key: Sequence[str], home: str):
        self._aggregate = aggregate_df
        self._progress = f"{home}/progress"
        schema = aggregate_df.schema.toNullable().toDDL()
        self._table = KeyedTable(
            aggregate_df.sparkSession, f"{home}/table", schema, key
        )

    @classmethod
    def from_sql(
        cls, spark: SparkSession, sql: str, key: Sequence[str], home: str
    ) -> LiveTable:
        """Create a live table from a `GROUP BY` query over named streams, grouped by `key`."""
        return cls(spark.sql(sql), key, home)

    def start(self, batching: Batching = CATCH_UP) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        return start_aggregate_sink(
            self._aggregate, self._table.upsert, self._progress, batching
        )

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        return self._table.read()
