"""Profiling reports for log messages: field types, embedded schemas and keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.functions.json_values import (
    get_object_members,
    is_string,
    json_kind,
    decode_utf8,
)
from spinledger.operators.decode import decode_with_schema, decode_key
from spinledger.operators.envelope import (
    field_declarations,
    has_standard_prefix,
    parse_message_document,
    wrap_payload,
)
from spinledger.operators.frames import with_columns_computed_once
from spinledger.operators.risk_entries import key_error_reason
from spinledger.schema import POSITION_COLUMNS, round_fields


def _occurrence_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_records"),
        F.min("log_time").alias("first_seen"),
        F.max("log_time").alias("last_seen"),
    ]


def _merged_occurrence_aggregates() -> list[Column]:
    return [
        F.sum("n_records").alias("n_records"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]


def field_profile(records: DataFrame) -> DataFrame:
    """Profile the JSON types of the root, top-level fields and payload fields for each topic.

    Nearly all messages share a few structures, so they are aggregated by structure before being
    exploded into JSON paths.
    """

    def member_types(path: str) -> Column:
        return F.map_entries(
            F.transform_values(
                get_object_members("document", path), lambda _, v: json_kind(v)
            )
        )

    def to_path_type_pairs(types_col: str, prefix: str) -> Column:
        return F.transform(
            types_col,
            lambda entry: F.array(F.concat(F.lit(prefix), entry.key), entry.value),
        )

    fallback_kind = F.when(F.isnull("msg_value"), "absent").otherwise("malformed")
    structure_counts = (
        records.withColumn("document", parse_message_document())
        .groupBy(
            "topic",
            F.coalesce(json_kind("document"), fallback_kind).alias("whole"),
            member_types("$").alias("outer"),
            member_types("$.payload").alias("inner"),
        )
        .agg(*_occurrence_aggregates())
    )
    level_paths = F.array(
        F.array(F.array(F.lit("$"), "whole")),
        to_path_type_pairs("outer", "$."),
        to_path_type_pairs("inner", "$.payload."),
    )
    path_and_type = F.col("found")
    return (
        structure_counts.withColumn(
            "found", F.explode(F.flatten(F.array_compact(level_paths)))
        )
        .groupBy(
            "topic",
            path_and_type[0].alias("json_path"),
            path_and_type[1].alias("json_kind"),
        )
        .agg(*_merged_occurrence_aggregates())
    )


def schema_drift(records: DataFrame) -> DataFrame:
    """Compare each topic's distinct embedded schemas with the expected round schema."""
    expected = field_declarations()
    entries = F.try_variant_get(
        "document", "$.schema.fields", "array<struct<field variant, type variant>>"
    )
    valid_entries = F.filter(
        entries, lambda f: is_string(f["field"]) & is_string(f["type"])
    )
    declared = F.when(
        has_standard_prefix() & F.isnotnull("document"), expected
    ).otherwise(valid_entries.cast("array<struct<field string, type string>>"))
    schemas = (
        with_columns_computed_once(
            records.withColumn("document", parse_message_document()),
            {"declared": declared},
        )
        .where(F.isnotnull("declared"))
        .groupBy("topic", "declared")
        .agg(*_occurrence_aggregates())
    )

    def join_distinct(values: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(values)), ",")

    declared_names = F.col("declared.field")
    expected_names = expected["field"]
    differences = {
        "missing_fields": F.array_except(expected_names, declared_names),
        "added_fields": F.array_except(declared_names, expected_names),
        "retyped_fields": F.array_intersect(
            F.array_except("declared", expected)["field"], expected_names
        ),
    }
    pairs = F.transform("declared", lambda f: F.concat_ws(":", f["field"], f["type"]))
    return schemas.groupBy("topic", join_distinct(pairs).alias("signature")).agg(
        *_merged_occurrence_aggregates(),
        *(F.min(join_distinct(v)).alias(name) for name, v in differences.items()),
    )


def key_audit(records: DataFrame) -> DataFrame:
    """Return records not keyed by their payload's round ID, with the reason in `finding`."""
    decoded = decode_key(decode_with_schema(records, round_fields("round_id")))
    mismatch = F.when(F.col("round_id") != F.col("key_text"), "differs")
    return decoded.select(
        *POSITION_COLUMNS,
        F.coalesce(key_error_reason(), mismatch).alias("finding"),
        "key_text",
        "round_id",
    ).where(F.isnotnull("finding"))


def with_embedded_schema(records: DataFrame) -> DataFrame:
    """Add `schema_name` and `declared` (name:type pairs) from each message's embedded schema."""
    ddl = "schema struct<name string, fields array<struct<field string, type string>>>"
    pairs = F.transform(
        "schema.fields", lambda f: F.concat_ws(":", f["field"], f["type"])
    )
    standard_envelope = F.from_json(wrap_payload(F.lit("{}")).cast("string"), ddl)
    envelope = F.when(has_standard_prefix(), standard_envelope).otherwise(
        F.from_json(decode_utf8("msg_value"), ddl)
    )
    return (
        records.withColumn("schema", envelope.schema)
        .withColumns(
            {"schema_name": F.col("schema.name"), "declared": F.array_join(pairs, ",")}
        )
        .drop("schema")
    )
