"""Ingest topics with embedded schemas into typed landing tables, with no predefined fields."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinledger.concurrency import run_concurrently
from spinledger.operators.decode import decode_with_embedded_schema
from spinledger.operators.frames import (
    collect_bounded,
    create_empty_df,
    create_literal_df,
    union_all,
)
from spinledger.schema import LOG_ORDER, POSITION_COLUMNS, SPARK_TYPES
from spinledger.sources.base import CATCH_UP, Batching, Source
from spinledger.sources.storage import Location
from spinledger.sources.tables import MAX_COMMITS, AppendTable, DeadLetters
from spinledger.streaming.in_order import start_ordered_sink
from spinledger.streaming.rejects import join_reject_reasons
from spinledger.workspace import reliable_checkpoint, to_safe_name

MAX_COLUMNS = 10_000

# Maps a table's declared field names to their wire types, in order of first appearance.
Columns = Mapping[str, str]

_KNOWN_COLUMNS_SCHEMA = "topic string, known array<struct<field string, type string>>"
_PROFILE_SCHEMA = (
    "table_name string, column_name string, wire_type string, value string"
)


class LandingTables:
    """One landing table per topic under `home`, with a typed column for each declared field.

    Schemas evolve: the first valid record to declare a field adds the column and fixes its type.
    The column is null in rows that don't declare it. Invalid records and records with a conflicting
    type go to `dead_letters`. Names that Parquet doesn't support are sanitized by `to_safe_name`.
    """

    def __init__(self, spark: SparkSession, log: Source, home: str):
        self._spark, self._log = spark, log
        self._tables = Location(spark, f"{home}/tables")
        self._progress = f"{home}/progress"
        self.dead_letters = DeadLetters(spark, f"{home}/dead_letters")

    def start(self, batching: Batching = CATCH_UP) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        return start_ordered_sink(self._log, self._write, self._progress, batching)

    def columns(self) -> dict[str, Columns]:
        """Return each topic's table schema, which is stored in the same commit as its rows."""
        table_dirs = (self._tables / name for name in self._tables.names())
        metadata = (
            AppendTable(self._spark, table_dir.path, "struct<>").last_note()
            for table_dir in table_dirs
        )
        return {entry["topic"]: entry["columns"] for entry in metadata if entry}

    def read(self, topic: str) -> DataFrame:
        """Read a topic's landing table."""
        return self._table(topic, self.columns()[topic]).read()

    def _table(self, topic: str, columns: Columns) -> AppendTable:
        schema = ", ".join(
            f"`{to_safe_name(name)}` {SPARK_TYPES[wire_type]}"
            for name, wire_type in columns.items()
        )
        table_dir = self._tables / to_safe_name(topic)
        return AppendTable(self._spark, table_dir.path, schema, MAX_COMMITS)

    def _write(self, records: DataFrame, label: str) -> None:
        decoded = reliable_checkpoint(
            decode_with_embedded_schema(records).drop("msg_key", "msg_value")
        )
        schemas = self._grown_columns(decoded.where(F.isnull("error")))
        schema_rows = [
            {
                "topic": topic,
                "known": [
                    {"field": name, "type": wire_type}
                    for name, wire_type in columns.items()
                ],
            }
            for topic, columns in schemas.items()
        ]
        type_conflict = F.when(
            F.array_size(F.array_except("declared", "known")) > 0, "type_conflict"
        )
        validated = decoded.join(
            F.broadcast(
                create_literal_df(self._spark, schema_rows, _KNOWN_COLUMNS_SCHEMA)
            ),
            "topic",
            "left",
        ).withColumn("reason", F.coalesce("error", type_conflict))

        def write_topic(topic: str) -> None:
            columns = schemas[topic]
            valid_df = validated.where((F.col("topic") == topic) & F.isnull("reason"))
            typed_df = valid_df.select(
                *(
                    _extract_typed_field(name, wire_type)
                    for name, wire_type in columns.items()
                )
            )
            self._table(topic, columns).append(
                typed_df, label, {"topic": topic, "columns": columns}
            )

        def write_dead_letters() -> None:
            reasons = validated.select(*POSITION_COLUMNS, "reason").where(
                F.isnotnull("reason")
            )
            self.dead_letters.append(join_reject_reasons(records, reasons), label)

        run_concurrently(
            self._spark,
            [write_dead_letters, *(partial(write_topic, topic) for topic in schemas)],
        )

    def _grown_columns(self, valid_df: DataFrame) -> dict[str, Columns]:
        """Return the stored schema merged with any new fields for each topic in `valid_df`."""
        first_declaration = F.min(F.struct("since", "pos", "col.type")).alias("first")
        declarations = (
            valid_df.groupBy("topic", "declared")
            .agg(F.min(F.struct(*LOG_ORDER)).alias("since"))
            .select("topic", "since", F.posexplode("declared"))
            .groupBy("topic", "col.field")
            .agg(first_declaration)
            .orderBy("first")
        )
        stored_schemas = self.columns()
        merged_schemas = {}
        for topic, name, first_declaration in collect_bounded(
            declarations, MAX_COLUMNS, "declared fields"
        ):
            merged_schemas.setdefault(
                topic, dict(stored_schemas.get(topic, {}))
            ).setdefault(name, first_declaration.type)
        return merged_schemas

    def profile(self) -> DataFrame:
        """Return the wire type and the row, non-null and distinct counts per table and column."""
        value_dfs = [create_empty_df(self._spark, _PROFILE_SCHEMA)]
        for topic, columns in self.columns().items():
            structs = F.array(
                *(
                    _build_profile_struct(topic, name, wire_type)
                    for name, wire_type in columns.items()
                )
            )
            value_dfs.append(
                self._table(topic, columns).read().select(F.inline(structs))
            )
        return (
            union_all(value_dfs)
            .groupBy("table_name", "column_name", "wire_type")
            .agg(
                F.count("*").alias("n_rows"),
                F.count("value").alias("n_values"),
                F.count_distinct("value").alias("n_distinct"),
            )
        )


def _extract_typed_field(name: str, wire_type: str) -> Column:
    variant = F.try_element_at("payload", F.lit(name))
    return F.try_variant_get(variant, "$", SPARK_TYPES[wire_type]).alias(
        to_safe_name(name)
    )


def _build_profile_struct(topic: str, name: str, wire_type: str) -> Column:
    column = F.col(to_safe_name(name))
    # Adding zero normalizes -0.0 to 0.0, so the two are not counted as distinct values.
    value = column + 0.0 if wire_type == "double" else column
    return F.struct(*map(F.lit, (topic, name, wire_type)), value.cast("string")).cast(
        f"struct<{_PROFILE_SCHEMA}>"
    )
