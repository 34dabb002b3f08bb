"""Execution context for built-in jobs that run sinks over the tables in a data directory."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinledger.functions.times import second_index
from spinledger.schema import ROUND_TOPIC
from spinledger.session import shuffle_partitions
from spinledger.sources.base import CATCH_UP, Batching
from spinledger.sources.dataset import open_table, read_table, table_path
from spinledger.sources.files import FileSource, parquet_writer
from spinledger.sources.ledger import TableLedger
from spinledger.sources.replay import Replay
from spinledger.sources.storage import Location
from spinledger.sources.tables import DeadLetters
from spinledger.sources.topics import FileTopic
from spinledger.workspace import ScratchSpace, new_folder, unique_name

Feed = FileSource | Replay

SEGMENT_ROWS_SETTING = "spark.spinledger.segmentRows"
SEGMENT_ROWS_PER_TASK = 2_000_000

_ARRIVAL_TIME_COLUMNS = {
    "round_log": "log_time",
    "ledger_rounds": "round_time",
    "netwin_changes": "changed_at",
    "delivery_log": "event_time",
}


class JobRun:
    """A single job run that reads from `data_dir` and writes to a new output directory, `home`."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self.spark = spark
        self.data_dir = data_dir
        self.home = new_folder(spark, name)
        self.namespace = unique_name(name)
        self.progress = self.path("progress")
        self._replays = ScratchSpace(spark)

    def path(self, name: str) -> str:
        """Return a path under the run's output directory."""
        return f"{self.home}/{name}"

    def table(self, name: str) -> DataFrame:
        """Read a table from the data directory."""
        return read_table(self.spark, self.data_dir, name)

    def feed(
        self,
        table_name: str,
        condition: Column | None = None,
        schema: str | None = None,
        in_order: bool = False,
    ) -> Feed:
        """Open a table, or just the columns in `schema`, as a source of bounded micro-batches.

        The source yields at least two batches regardless of file layout. The table is read in
        place, batched by range if `in_order` is set and by file otherwise. In the latter case, a
        single-file table is first copied into segments, because Spark's file source can't split
        one file across batches.
        """
        base_source = open_table(self.spark, self.data_dir, table_name)
        default_segment_rows = SEGMENT_ROWS_PER_TASK * shuffle_partitions(self.spark)
        segment_rows = int(
            self.spark.conf.get(SEGMENT_ROWS_SETTING, str(default_segment_rows))
        )
        half_size = math.ceil(Location(self.spark, base_source.path).size() / 2)
        batching = Batching(
            max_bytes=min(half_size, base_source.caps(CATCH_UP).max_bytes),
            max_rows=segment_rows,
        )
        source = replace(
            base_source,
            schema=schema or base_source.schema,
            condition=condition,
            usual=batching,
        )
        if in_order or len(base_source.read().inputFiles()) > 1:
            return source
        arrival_second = second_index(F.col(_ARRIVAL_TIME_COLUMNS[table_name]))
        return Replay(
            source.read(),
            arrival_second,
            self._replays.folder(f"{table_name}_replay"),
            segment_rows,
        )

    def log(
        self, topics: Sequence[str] | None = (ROUND_TOPIC,), in_order: bool = False
    ) -> Feed:
        """Open the log as a `feed` filtered to `topics`, or unfiltered if `topics` is None."""
        condition = None if topics is None else F.col("topic").isin(*topics)
        return self.feed("round_log", condition, in_order=in_order)

    def drain(self, feed: Feed, *query_starters: Callable[[], StreamingQuery]) -> None:
        """Process an entire feed, running each query in turn to completion after every delivery."""
        for _ in feed.deliveries():
            for start_query in query_starters:
                start_query().awaitTermination()
        self.discard_replays()

    def discard_replays(self) -> None:
        """Delete the temporary replay segments created for this run's feeds."""
        self._replays.discard()

    def topic(
        self, name: str = ROUND_TOPIC, extra_columns: str | None = None
    ) -> FileTopic:
        """Return a new file-backed topic in the run's output directory."""
        return FileTopic(
            self.spark, self.path("log"), name, extra_columns=extra_columns
        )

    def ledger(self, table_name: str = ROUND_TOPIC) -> TableLedger:
        """Return a ledger for this run, creating an empty one if it doesn't exist."""
        return TableLedger.create(
            self.spark, f"{self.namespace}.{table_name}", self.path("ledger")
        )

    def continued_ledger(self) -> TableLedger:
        """Create a ledger seeded with the data directory's rounds, without copying them."""
        history_path = table_path(self.data_dir, "ledger_rounds")
        table_name = f"{self.namespace}.{ROUND_TOPIC}"
        return TableLedger.create(
            self.spark, table_name, self.path("ledger"), history_path
        )

    def dead_letters(self) -> DeadLetters:
        """Return the dead-letter table for log records that the job rejects or skips."""
        return DeadLetters(self.spark, self.path("dead_letters"))

    def export(
        self, df: DataFrame, name: str, folder_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` to a new Parquet directory, partitioned by `folder_by`, and read it back."""
        # Partition paths can't represent every string, so keep the original columns in the data.
        partition_cols = {f"by_{column}": F.col(column) for column in folder_by}
        parquet_writer(df.withColumns(partition_cols)).partitionBy(
            *partition_cols
        ).save(self.path(name))
        return FileSource(
            self.spark, self.path(name), df.schema.toNullable().toDDL()
        ).read()
