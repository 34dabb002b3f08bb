"""Key-value stores in which each key holds a string or a hash of string fields."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import timedelta
from itertools import chain, islice
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.operators.frames import latest_by_key
from spinledger.schema import ENTRY_SCHEMA
from spinledger.sources.tables import KeyedTable

SET_BY_TYPE = "struct<log_time timestamp_ntz, topic string, partition_id bigint, log_offset bigint>"

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_KEY_SUFFIX_CLASSES = ("01A-D", "23E-K", "45L-Q", "67RS", "89T-Z", "^0-9A-Z")


class EntryTarget(Protocol):
    """A store that a sink writes key-value entries to."""

    def upsert(self, df: DataFrame, label: str) -> bool:
        """Upsert entries. `set_by` is the log position of each entry's source record."""


class KeyValueTable(KeyedTable):
    """A key-value store backed by Parquet files.

    Each entry is versioned by its source record, and only a later record overwrites it. The
    result is therefore independent of batch order, and replays are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, **options: Any):
        schema = f"{ENTRY_SCHEMA}, set_by {SET_BY_TYPE}"
        super().__init__(spark, path, schema, ["store_key"], ["set_by"], **options)

    def restore(self, dump_df: DataFrame) -> KeyValueTable:
        """Seed a new store from a dump. Any log record takes precedence over a seeded entry."""
        self.seed(dump_df.withColumn("set_by", F.lit(None).cast(SET_BY_TYPE)))
        return self


@dataclass(frozen=True)
class KeyValueServer:
    """A key-value server, accessed from the executors over a limited number of connections.

    `connect` returns a client with `close()`, `scan_iter(match)` and `pipeline()`. A pipeline
    queues `get`, `set`, `delete`, `hset` and `expire` commands; `execute()` sends them and returns
    the responses. Each connection sends its changes in key order, to improve locality within a
    batch on disk-backed servers.

    For every key, including deleted ones, `<version_keyspace>:<key>` stores the `set_by` of its
    latest change, which is used to discard stale updates. Only one sink may write to a given key.
    """

    connect: Callable[[], Any]
    time_to_live: timedelta | None = None
    batch_rows: int = 2000
    connections: int = 6
    version_keyspace: str = "set_by"

    def upsert(
        self, df: DataFrame, label: str, delete_if: Column | None = None
    ) -> bool:
        """Apply the latest change for each key. Writes are idempotent, so `label` isn't stored."""
        ttl_seconds = self.time_to_live and int(self.time_to_live.total_seconds())
        version_prefix = f"{self.version_keyspace}:"

        def queue_change(pipeline: Any, change: tuple) -> None:
            key, version, string_value, hash_fields, is_delete = change
            if is_delete or hash_fields is not None:
                pipeline.delete(key)
            if not is_delete and hash_fields is not None:
                pipeline.hset(
                    key, mapping=dict(field.values() for field in hash_fields)
                )
            elif not is_delete:
                pipeline.set(key, string_value)
            pipeline.set(version_prefix + key, version)
            for expiring_key in (key, version_prefix + key) if ttl_seconds else ():
                pipeline.expire(expiring_key, ttl_seconds)

        def parse_version(version: str | bytes) -> list:
            return list(json.loads(version).values())

        def write_batch(client: Any, changes: list[tuple]) -> list:
            read_pipeline = client.pipeline()
            write_pipeline = client.pipeline()
            for change in changes:
                read_pipeline.get(version_prefix + change[0])
            for change, stored in zip(changes, read_pipeline.execute(), strict=True):
                version = change[1]
                if stored in (None, version) or parse_version(stored) <= parse_version(
                    version
                ):
                    queue_change(write_pipeline, change)
            write_pipeline.execute()
            return []

        is_delete = (F.lit(False) if delete_if is None else delete_if).alias(
            "is_delete"
        )
        changes_df = df.select(
            "store_key", "string_value", "hash_value", "set_by", is_delete
        )
        versioned_df = latest_by_key(changes_df, ["store_key"], ["set_by"]).select(
            F.make_valid_utf8("store_key").alias("store_key"),
            F.to_json("set_by", _MICROSECOND_TIMESTAMP_OPTIONS).alias("version"),
            F.make_valid_utf8("string_value").alias("string_value"),
            "hash_value",
            "is_delete",
        )
        sorted_df = versioned_df.coalesce(self.connections).sortWithinPartitions(
            "store_key"
        )
        self._in_batches(sorted_df, write_batch).count()
        return True

    def read_strings(self, spark: SparkSession, keyspace: str) -> DataFrame:
        """Read the `store_key` and `string_value` of every key in a string-valued keyspace."""
        batch_rows = self.batch_rows

        def fetch_entries(
            client: Any, patterns: list[tuple]
        ) -> Iterator[pa.RecordBatch]:
            keys = (
                key
                for (pattern,) in patterns
                for key in client.scan_iter(match=pattern)
            )
            while batch := list(islice(keys, batch_rows)):
                pipeline = client.pipeline()
                for key in batch:
                    pipeline.get(key)
                arrays = [
                    pa.array(values, pa.string())
                    for values in (batch, pipeline.execute())
                ]
                yield pa.record_batch(arrays, names=["store_key", "string_value"])

        # Shard the keyspace by each key's last character so that tasks can scan it in parallel.
        shards = [
            *(f"{keyspace}:*[{chars}]" for chars in _KEY_SUFFIX_CLASSES),
            f"{keyspace}:",
        ]
        ids_df = spark.range(len(shards), numPartitions=self.connections)
        patterns_df = ids_df.select(
            F.get(F.lit(shards), F.col("id").cast("int")).alias("pattern")
        )
        return (
            self._in_batches(patterns_df, fetch_entries)
            .dropna()
            .dropDuplicates(["store_key"])
        )

    def _in_batches(
        self,
        df: DataFrame,
        process_batch: Callable[[Any, list[tuple]], Iterable[pa.RecordBatch]],
    ) -> DataFrame:
        """Call `process_batch` with a client on each batch of at most `batch_rows` rows.

        Opens one connection per partition and returns the string entries from `process_batch`.
        """
        connect = self.connect
        batch_rows = self.batch_rows

        def to_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
            columns = (
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
            return zip(*columns, strict=True)

        def process_partition(
            arrow_batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = chain.from_iterable(map(to_tuples, arrow_batches))
            with closing(connect()) as client:
                while batch := list(islice(rows, batch_rows)):
                    yield from process_batch(client, batch)

        return df.mapInArrow(process_partition, "store_key string, string_value string")
