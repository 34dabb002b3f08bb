"""Replay a stored table as a time-ordered stream."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.sources.base import CATCH_UP, Batching
from spinledger.sources.files import FileSource, parquet_writer
from spinledger.sources.storage import Location
from spinledger.workspace import unique_name


class Replay:
    """Replays a dump to streaming jobs in bounded segments, in ascending numeric `clock` order.

    Spark's file source reads whole files in the order they were written. A dump's files are not
    time-ordered, and a single file may be too large for a micro-batch. The rows are therefore
    partitioned by segment in one pass without a shuffle, and the segments are moved into the
    watched directory one at a time. Rows with equal `clock` values share a segment, and nulls
    come last. A stopped replay resumes from its `path`.
    """

    def __init__(self, df: DataFrame, clock: Column, path: str, segment_rows: int):
        self._rows = df
        self._watched = Location(df.sparkSession, path)
        self._waiting = self._watched / "_waiting"
        if not self._waiting.exists():
            self._file_segments(clock, _segment_boundaries(df, clock, segment_rows))

    def _file_segments(self, clock: Column, bounds: list[int]) -> None:
        cases = " ".join(
            f"WHEN _clock <= {bound} THEN '{i:06d}'" for i, bound in enumerate(bounds)
        )
        segment_sql = f"CASE {cases} ELSE '{len(bounds):06d}' END AS segment"
        staging_dir = self._watched / unique_name("_draft")
        df = self._rows.withColumn("_clock", clock).selectExpr(
            *self._rows.columns, segment_sql
        )
        parquet_writer(df).partitionBy("segment").save(staging_dir.path)
        staging_dir.rename_to(self._waiting)

    def read(self) -> DataFrame:
        """Return all rows, including those not yet delivered."""
        return self._rows

    def files(self) -> FileSource:
        """Return a file source of delivered rows. Lagging jobs read segment-sized batches."""
        spark = self._rows.sparkSession
        schema = self._rows.schema.toNullable().toDDL()
        dirs = (
            root / name
            for root in (self._watched, self._waiting)
            for name in root.names()
        )
        default_batching = Batching(
            max_bytes=max(map(Location.size, dirs), default=None)
        )
        return FileSource(spark, self._watched.path, schema, usual=default_batching)

    def stream(self, batching: Batching = CATCH_UP) -> DataFrame:
        """Stream the rows delivered so far."""
        return self.files().stream(batching)

    def deliveries(self) -> Iterator[str]:
        """Deliver one segment per iteration. Callers should let the jobs catch up in between."""
        for name in self._waiting.names():
            (self._waiting / name).rename_to(self._watched / name)
            yield name


def _segment_boundaries(
    df: DataFrame, clock: Column, segment_rows: int, num_segments: int = 2
) -> list[int]:
    """Return the inclusive upper `clock` bound of every segment except the last.

    Uses two segments by default, or more if they would exceed `segment_rows`.
    """
    quantiles = [i / num_segments for i in range(1, num_segments)]
    count, bounds = df.agg(
        F.count("*"), F.percentile_approx(clock, quantiles, 100 * num_segments)
    ).first()
    if count > num_segments * segment_rows:
        return _segment_boundaries(
            df, clock, segment_rows, math.ceil(count / segment_rows)
        )
    return bounds or [0]
