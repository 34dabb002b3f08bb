"""Config-driven sink jobs, each defined by topics, ordered steps, a target and an error policy."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinledger.functions.json_values import (
    get_object_members,
    serialize_members,
    build_json_object,
    extract_typed_value,
)
from spinledger.functions.keys import target_name
from spinledger.operators.frames import collect_bounded, create_empty_df, union_all
from spinledger.operators.steps import SpecError, apply_steps, rejection_reason
from spinledger.sources.base import CATCH_UP, Batching, Source
from spinledger.sources.jdbc import Database, JdbcLedger
from spinledger.sources.key_value import KeyValueServer, KeyValueTable
from spinledger.sources.ledger import Ledger, TableLedger
from spinledger.sources.tables import MAX_COMMITS, AppendTable, DeadLetters
from spinledger.sources.transformed import TransformedLog
from spinledger.streaming.figures import observe_metrics
from spinledger.streaming.jobs import JobGroup
from spinledger.streaming.ledger_sink import start_ledger_sink
from spinledger.streaming.rejects import with_dead_letter_routing
from spinledger.streaming.risk_sink import start_risk_sink
from spinledger.streaming.runner import start_sink
from spinledger.streaming.specs import SinkSpec
from spinledger.workspace import to_safe_name

MAX_SPECS = 1000

_OUTPUT_SCHEMA = (
    "spec_name string, target_name string, source_topic string, partition_id bigint, "
    "log_offset bigint, payload_json string"
)


def read_configs(specs_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a table of sink configurations as dicts."""
    return [
        row.asDict(recursive=True)
        for row in collect_bounded(specs_df, MAX_SPECS, "sink specs")
    ]


def parse_configs(text: str) -> list[dict[str, Any]]:
    """Parse a JSON array of sink configurations, raising `SpecError` if it is malformed."""
    try:
        configs = json.loads(text)
    except ValueError as error:
        raise SpecError(f"the configurations are not JSON: {error}") from error
    if not (
        isinstance(configs, list)
        and all(isinstance(config, dict) for config in configs)
    ):
        raise SpecError("the configurations must be a JSON array of objects")
    return configs


class PayloadFileSink(AppendTable):
    """A table of JSON payload strings, with each commit partitioned by target.

    The message key is omitted because it would leak a round id that a step has masked.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _OUTPUT_SCHEMA, MAX_COMMITS)
        self._subfolders = {"target": F.col("target_name")}


def _build_payload_rows(source_df: DataFrame, spec: SinkSpec) -> DataFrame:
    """Build the rows for `PayloadFileSink`. Rejected records carry a `reason` and their bytes."""
    df = apply_steps(source_df.withColumn("source_topic", F.col("topic")), spec.steps)
    reason = F.when(F.isnull("payload"), "no_payload").otherwise(rejection_reason(df))
    output_columns = {
        "spec_name": F.lit(spec.name),
        "target_name": target_name(spec.target_format),
        "topic": F.col("source_topic"),
        "payload_json": build_json_object(serialize_members("payload")),
        "reason": reason,
        "msg_value": F.when(reason.isNotNull(), F.col("msg_value")),
    }
    filtered_df = df if spec.diverts else df.where(F.isnotnull("payload"))
    return filtered_df.withColumns(output_columns).drop("payload")


class ConfiguredSinks:
    """A group of `jobs`, one per configuration, each with its own checkpoint and dead letters.

    All configurations are validated before any job starts. `refused` holds the error for each
    invalid one, whose job fails to start and writes nothing. File sinks skip records without a
    payload. With `connect`, risk sinks write to a `KeyValueServer` instead of a table under `home`.
    """

    def __init__(
        self,
        spark: SparkSession,
        log: Source,
        configs: Iterable[Mapping[str, Any]],
        home: str,
        batching: Batching = CATCH_UP,
        connect: Callable[[], Any] | None = None,
    ):
        self._spark = spark
        self._log = log
        self._home = home
        self._batching, self._connect = batching, connect
        self._specs: dict[str, SinkSpec] = {}
        self.refused: dict[str, SpecError] = {}
        for config in configs:
            name = config.get("spec_name") if isinstance(config, Mapping) else None
            if not isinstance(name, str) or name in self._specs | self.refused:
                raise SpecError("every configuration needs a spec_name of its own")
            try:
                self._specs[name] = SinkSpec.from_config(config)
            except SpecError as error:
                self.refused[name] = error
        names = [*self._specs, *self.refused]
        self.jobs = JobGroup(
            spark, {name: partial(self._start, name) for name in names}
        )

    @classmethod
    def from_json(
        cls, spark: SparkSession, log: Source, text: str, home: str, **options: Any
    ) -> ConfiguredSinks:
        """Create the sinks from a JSON array of configurations."""
        return cls(spark, log, parse_configs(text), home, **options)

    def _path(self, kind: str, name: str) -> str:
        return f"{self._home}/{kind}/{to_safe_name(name)}"

    def target(
        self, name: str
    ) -> PayloadFileSink | Ledger | KeyValueTable | KeyValueServer:
        """Return the target that the named job writes to."""
        spec = self._specs[name]
        path = self._path("targets", name)
        write_limits = {"batch_rows": spec.batch_rows, "connections": spec.tasks}
        if spec.sink == "files":
            return PayloadFileSink(self._spark, path)
        if spec.sink == "risk" and self._connect:
            return KeyValueServer(self._connect, **write_limits)
        if spec.sink == "risk":
            return KeyValueTable(self._spark, path)
        if spec.jdbc_url:
            return JdbcLedger(
                Database(self._spark, spec.jdbc_url, **write_limits), spec.table
            )
        return TableLedger(self._spark, spec.table)

    def dead_letters(self, name: str) -> DeadLetters:
        """Return the named job's dead-letter table."""
        return DeadLetters(self._spark, self._path("dead_letters", name))

    def _start(self, name: str) -> StreamingQuery:
        if name in self.refused:
            raise self.refused[name]
        spec = self._specs[name]
        target = self.target(name)
        checkpoint = self._path("progress", name)
        batching = spec.batching_within(self._batching)
        dead_letters = self.dead_letters(name) if spec.diverts else None
        log = TransformedLog(self._log, spec.steps, spec.topics)
        if spec.sink == "ledger":
            return start_ledger_sink(
                log, target, checkpoint, dead_letters, batching, spec.retry
            )
        if spec.sink == "risk":
            options = {"batching": batching, "retry": spec.retry}
            return start_risk_sink(
                log,
                target,
                dead_letters,
                checkpoint,
                spec.layout,
                spec.keyspace,
                **options,
            )
        source_df = TransformedLog(self._log, (), spec.topics).stream(batching)
        df = _build_payload_rows(observe_metrics(source_df, n_rows=F.count("*")), spec)
        df = observe_metrics(df, n_written=F.count_if(F.isnull("reason")))
        return start_sink(
            df,
            with_dead_letter_routing(target.append, dead_letters, spec.retry),
            checkpoint,
            batching,
        )

    def read(self) -> DataFrame:
        """Return the union of the records written by all file sinks."""
        names = [name for name, spec in self._specs.items() if spec.sink == "files"]
        output_dfs = [self.target(name).read() for name in names]
        return union_all([create_empty_df(self._spark, _OUTPUT_SCHEMA), *output_dfs])

    def field_figures(self) -> DataFrame:
        """Compute non-null count, distinct strings and numeric sum per job, target and field."""
        group_cols = ["spec_name", "target_name"]
        fields = F.explode(get_object_members(F.parse_json("payload_json"))).alias(
            "field_name", "value"
        )
        values_df = (
            self.read()
            .select(*group_cols, fields)
            .select(
                *group_cols,
                "field_name",
                (~F.is_variant_null("value")).alias("has_value"),
                extract_typed_value("value", "string").alias("text"),
                extract_typed_value("value", "double").alias("number"),
            )
        )
        return values_df.groupBy(*group_cols, "field_name").agg(
            F.count_if("has_value").alias("n_values"),
            F.count_distinct("text").alias("n_strings"),
            F.sum("number").alias("number_sum"),
        )
