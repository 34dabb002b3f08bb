"""File I/O: Parquet writes, and batch or streaming reads with a declared schema."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol, runtime_checkable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from spinledger.session import shuffle_partitions
from spinledger.sources.base import CATCH_UP, Batching
from spinledger.sources.storage import Location

BATCH_BYTES_PER_TASK = 256 * 1024 * 1024

# Fail on records that don't match the declared schema instead of reading them as nulls.
_READ_OPTIONS = {"recursiveFileLookup": "true", "mode": "FAILFAST"}

# By default Spark ignores files over a week older than the newest, which would drop backfills.
_UNLIMITED_FILE_AGE = "10000000d"


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer whose output files can be split across many read tasks.

    A row group is the smallest unit a task can read. Messages compress so well that a
    default-sized row group would hold millions of them.
    """
    options = {
        "compression": "lz4_raw",
        "parquet.block.row.count.limit": (
            50_000 if "msg_value" in df.columns else 250_000
        ),
        "parquet.enable.dictionary#msg_value": "false",
        "parquet.enable.dictionary#key_hash": "false",
    }
    return df.write.format("parquet").options(**options)


@runtime_checkable
class FileBacked(Protocol):
    """A source backed by files."""

    def files(self) -> FileSource:
        """Return the underlying file source, covering both existing and future files."""


@dataclass(frozen=True)
class FileSource:
    """A source that reads the files at `path`, optionally filtered by `condition`.

    Files must appear atomically. `usual` holds the default batch limits for jobs that set none.
    """

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"
    condition: Column | None = None
    usual: Batching = CATCH_UP
    options: Mapping[str, str] = field(default_factory=dict)

    def files(self) -> FileSource:
        """Return this source; see `FileBacked`."""
        return self

    def read(self, only: Collection[str] | None = None) -> DataFrame:
        """Read all available files, or just the file URIs listed in `only`."""
        paths = self.path if only is None else [_escape_glob(uri) for uri in only]
        reader = self.spark.read.options(**_READ_OPTIONS, **self.options)
        return self._filtered(reader.load(paths, self.file_format, self.schema))

    def caps(self, batching: Batching) -> Batching:
        """Resolve a job's batch size limits. The result always has `max_bytes` set."""
        if batching.min_rows:
            raise ValueError(
                "Spark can't hold files back; run the sink under a FlushWatcher"
            )
        limits = batching if batching.max_bytes or batching.max_rows else self.usual
        default_max_bytes = BATCH_BYTES_PER_TASK * shuffle_partitions(self.spark)
        return Batching(
            max_bytes=limits.max_bytes or default_max_bytes, max_rows=limits.max_rows
        )

    def stream(self, batching: Batching = CATCH_UP) -> DataFrame:
        """Stream each file once, oldest first."""
        if batching.max_rows:
            raise ValueError(
                "files are taken whole, so their batches are sized by max_bytes"
            )
        return self._followed(maxBytesPerTrigger=self.caps(batching).max_bytes)

    def arrivals(self, columns: Sequence[str]) -> DataFrame:
        """Stream `columns`, plus `file_path` and `file_size`, from all pending files."""
        return self._followed().select(
            *columns, "_metadata.file_path", "_metadata.file_size"
        )

    def _followed(self, **rate_limits: int) -> DataFrame:
        reader = self.spark.readStream.options(
            **_READ_OPTIONS, **self.options, **rate_limits
        )
        reader = reader.option("maxFileAge", _UNLIMITED_FILE_AGE)
        return self._filtered(
            reader.load(self._watched(), self.file_format, self.schema)
        )

    def deliveries(self) -> Iterator[str]:
        """Yield the path once, since the files already exist; see `Replay.deliveries`."""
        yield self.path

    def _watched(self) -> str:
        if not Location(self.spark, self.path).is_file():
            return self.path
        # File streams reject a single-file path but accept a glob that matches only that file.
        parent, sep, filename = self.path.rpartition("/")
        return f"{parent}{sep}{{{filename}}}"

    def _filtered(self, df: DataFrame) -> DataFrame:
        return df if self.condition is None else df.where(self.condition)


def _escape_glob(uri: str) -> str:
    """Decode a file URI and escape glob metacharacters so it matches only that file."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))
