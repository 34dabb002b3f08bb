"""A sink that mirrors the log and can be reset to replay it from any point in time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spinledger.operators.frames import create_empty_df
from spinledger.operators.positions import (
    NEXT_OFFSET_SCHEMA,
    positions_at,
    records_from,
)
from spinledger.schema import LOG_SCHEMA
from spinledger.sources.base import CATCH_UP, Batching, Source
from spinledger.sources.files import FileSource
from spinledger.sources.generations import Generations
from spinledger.sources.storage import Location
from spinledger.streaming.runner import start_writer
from spinledger.workspace import unique_name


class LogMirror:
    """A Parquet replica of a log, stored under `home`.

    A reset atomically creates a new generation with its own starting offsets, output and
    checkpoint. It then deletes the previous generation if this run created it; see
    `generations.superseded` for those left by other runs.
    """

    def __init__(self, spark: SparkSession, log: Source, home: str):
        self._spark, self._log = spark, log
        self._home = Location(spark, home)
        self.generations = Generations(self._home)
        self._query: StreamingQuery | None = None

    def start(self, batching: Batching = CATCH_UP) -> StreamingQuery:
        """Copy each record exactly once, from the starting offsets set by the last reset."""
        records = self._log.stream(batching)
        generation = self.generations.current()
        if (offsets_dir := generation / "starts").exists():
            start_offsets = FileSource(
                self._spark, offsets_dir.path, NEXT_OFFSET_SCHEMA
            ).read()
            records = records_from(records, start_offsets)
        writer = records.writeStream.format("parquet").option(
            "path", (generation / "records").path
        )
        self._query = start_writer(writer, (generation / "progress").path, batching)
        return self._query

    def reset(self, start_at: datetime | None = None) -> None:
        """Stop the query and make the next `start` replay from `start_at` (default: earliest)."""
        if self._query is not None:
            self._query.stop()
        staging_dir = self._home / unique_name("_draft")
        staging_dir.make_folder()
        if start_at is not None:
            positions_at(self._log.read(), start_at).write.parquet(
                (staging_dir / "starts").path
            )
        self.generations.advance(staging_dir)

    def read(self) -> DataFrame:
        """Read the records copied since the last reset."""
        output_dir = self.generations.current() / "records"
        if not output_dir.exists():
            return create_empty_df(self._spark, LOG_SCHEMA)
        return self._spark.read.schema(LOG_SCHEMA).parquet(output_dir.path)
