"""Start streaming queries that commit progress only after a successful write."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spinledger.session import local_settings, set_if_unset
from spinledger.sources.base import CATCH_UP, Batching
from spinledger.streaming.figures import metrics_scope
from spinledger.workspace import short_lived_pins

# Totals never expire, so keep state on disk. Changelog checkpointing uploads only what changed.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SETTINGS_LOCK = threading.Lock()

WriteBatch = Callable[[DataFrame, str], object]


def start_sink(
    rows: DataFrame,
    write: WriteBatch,
    progress: str,
    batching: Batching = CATCH_UP,
) -> StreamingQuery:
    """Call `write(batch_df, label)` for each micro-batch of a stream.

    If the query stops between a write and its checkpoint commit, the batch is replayed with the
    same label, `<query_id>.<batch_id>`. A new `progress` directory gives a new query id and labels.
    """
    return start_writer(
        rows.writeStream.foreachBatch(_make_batch_handler(write)), progress, batching
    )


def start_aggregate_sink(
    aggregated_df: DataFrame,
    write: Callable[[DataFrame, str], bool],
    progress: str,
    batching: Batching = CATCH_UP,
) -> StreamingQuery:
    """Like `start_sink`, but for a streaming aggregation in update output mode.

    `write` must evaluate the batch once, or return False if it was already written.
    """

    def write_or_evaluate(batch_df: DataFrame, label: str) -> None:
        if not write(batch_df, label):
            # Force evaluation: aggregation state is only updated when the output is computed.
            batch_df.write.format("noop").mode("append").save()

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        _make_batch_handler(write_or_evaluate)
    )
    with _state_store_defaults(aggregated_df.sparkSession):
        return start_writer(writer, progress, batching)


def start_writer(
    writer: DataStreamWriter, progress: str, batching: Batching = CATCH_UP
) -> StreamingQuery:
    """Start a streaming write, using `progress` as both checkpoint location and query name."""
    if batching.flush_interval is None:
        writer = writer.trigger(availableNow=True)
    elif not batching.min_rows:
        writer = writer.trigger(processingTime=f"{batching.flush_millis} milliseconds")
    return writer.queryName(progress).option("checkpointLocation", progress).start()


def _make_batch_handler(write: WriteBatch) -> Callable[[DataFrame, int], None]:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with short_lived_pins(batch_df.sparkSession), metrics_scope(query_id):
            write(batch_df, f"{query_id}.{batch_id}")

    return write_batch


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults while a query starts, unless already configured."""
    with _SETTINGS_LOCK:
        applied_settings = set_if_unset(spark, STATE_SETTINGS | local_settings(spark))
        try:
            yield
        finally:
            for name in applied_settings:
                spark.conf.unset(name)
