"""Kafka source and sink. Requires Spark's `spark-sql-kafka` package on the classpath."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spinledger.operators.frames import create_literal_df
from spinledger.schema import TIMESTAMP_NTZ
from spinledger.sources.base import CATCH_UP, Batching
from spinledger.sources.tables import MAX_COMMITS, AppendTable

# Tuned for throughput: a short linger for batching, LZ4 compression and leader-only acks.
PRODUCER_OPTIONS = {
    "kafka.linger.ms": "5",
    "kafka.compression.type": "lz4",
    "kafka.acks": "1",
    "kafka.enable.idempotence": "false",
}
BATCH_ROWS_PER_CORE = 1_000_000


def to_log_records(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the log schema, with timestamps in UTC."""
    since_epoch = F.unix_micros("timestamp") * F.expr("INTERVAL '0.000001' SECOND")
    return kafka_df.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("log_offset"),
        (F.lit("1970-01-01").cast(TIMESTAMP_NTZ) + since_epoch).alias("log_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. For reads, `name` may also be a comma-separated list of topics.

    Brokers don't store write labels or commit metadata. If a `journal` directory is set, both
    are recorded there after each publish, so only an interrupted publish is resent. Delivery is
    at-least-once either way.
    """

    spark: SparkSession
    servers: str
    name: str
    journal: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _sends(self) -> AppendTable:
        if self.journal is None:
            raise ValueError(
                f"the topic {self.name} needs a journal folder to keep a note"
            )
        return AppendTable(self.spark, self.journal, "records bigint", MAX_COMMITS)

    def last_note(self) -> dict[str, Any]:
        """Return the most recent commit metadata recorded in the journal."""
        return self._sends().last_note()

    def read_options(self, batching: Batching | None = None) -> dict[str, str]:
        """Build source options for a batch read, or a streaming read if `batching` is given."""
        num_cores = self.spark.sparkContext.defaultParallelism
        source_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Topics have few partitions, so split them to use every core.
            "minPartitions": str(num_cores),
        }
        if batching is not None:
            source_options["maxOffsetsPerTrigger"] = str(
                batching.max_rows or BATCH_ROWS_PER_CORE * num_cores
            )
            if batching.min_rows and batching.flush_interval:
                source_options["minOffsetsPerTrigger"] = str(batching.min_rows)
                source_options["maxTriggerDelay"] = f"{batching.flush_millis}ms"
        return {**source_options, **self.options}

    def read(self) -> DataFrame:
        """Read all records that the brokers still retain."""
        return to_log_records(
            self.spark.read.load(format="kafka", **self.read_options())
        )

    def stream(self, batching: Batching = CATCH_UP) -> DataFrame:
        """Stream the records in offset order within each partition."""
        options = self.read_options(batching)
        return to_log_records(self.spark.readStream.load(format="kafka", **options))

    def publish(
        self,
        df: DataFrame,
        key: Column,
        value: Column,
        order_by: Sequence[str],
        label: str,
        metadata: Mapping[str, Any] | None = None,
    ) -> int:
        """Publish one record per row and return the number sent.

        Kafka only guarantees ordering per producer, so each key is sent by a single task.
        """
        if self.journal and self._sends().holds(label):
            return 0
        partition_key = F.coalesce(
            key.cast("binary"), F.xxhash64(*order_by).cast("string").cast("binary")
        )
        metrics = Observation()
        self._send(
            df.repartition(partition_key)
            .sortWithinPartitions(*order_by)
            .select(
                key.cast("binary").alias("key"), value.cast("binary").alias("value")
            )
            .observe(metrics, F.count("*").alias("records"))
        )
        if self.journal:
            journal = self._sends()
            journal.append(
                create_literal_df(self.spark, [metrics.get], journal.schema),
                label,
                metadata,
            )
        return metrics.get["records"]

    def _send(self, records_df: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            **PRODUCER_OPTIONS,
            **self.options,
        }
        records_df.write.save(format="kafka", topic=self.name, **options)
