"""Configurable, stateless transform steps for a record's untyped `payload` map and `topic`."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.functions.json_values import (
    json_kind,
    serialize_members,
    build_json_object,
    extract_typed_value,
)
from spinledger.operators.decode import decode_schemaless
from spinledger.operators.envelope import (
    STANDARD_PREFIX,
    has_standard_prefix,
    parse_message_document,
    wrap_payload,
)
from spinledger.operators.frames import with_columns_computed_once
from spinledger.schema import SPARK_TYPES

Step = Callable[[DataFrame], DataFrame]
StepConfig = Mapping[str, str | None] | Step | None

REJECTION_COLUMN = "refusal"

# Pattern a value must match to be cast to each wire type.
_CAST_PATTERNS = {
    "string": ".*",
    "int64": "-?[0-9]+",
    "double": "-?[0-9]+([.][0-9]+)?",
    "boolean": "true|false",
}


class SpecError(ValueError):
    """Raised when a configuration is invalid."""


def _include(records: DataFrame, arg: str) -> DataFrame:
    included = F.map_filter("payload", lambda name, _: name.isin(arg.split(",")))
    return records.withColumn("payload", included)


def _drop(records: DataFrame, field_name: str) -> DataFrame:
    remaining = F.map_filter("payload", lambda name, _: name != field_name)
    return records.withColumn("payload", remaining)


def _rename(records: DataFrame, field_name: str, arg: str) -> DataFrame:
    source_missing = ~F.map_contains_key("payload", field_name)
    without_collision = F.map_filter(
        "payload", lambda name, _: (name != arg) | (name == field_name) | source_missing
    )
    renamed = F.transform_keys(
        without_collision,
        lambda name, _: F.when(name == field_name, arg).otherwise(name),
    )
    return records.withColumn("payload", renamed)


def _mask(records: DataFrame, field_name: str, arg: str) -> DataFrame:
    mask = F.lit(arg).cast("variant")
    masked = F.transform_values(
        "payload", lambda name, value: F.when(name == field_name, mask).otherwise(value)
    )
    return records.withColumn("payload", masked)


def _filter(records: DataFrame, field_name: str, arg: str) -> DataFrame:
    with_value = with_columns_computed_once(
        records, {"tested": F.try_element_at("payload", F.lit(field_name))}
    )
    is_match = extract_typed_value("tested", "string") == arg
    return with_value.where(is_match | rejection_reason(records).isNotNull()).drop(
        "tested"
    )


def _cast(records: DataFrame, field_name: str, arg: str) -> DataFrame:
    """Cast a field unless null, missing or already of the type. Reject the record on failure."""
    with_value = with_columns_computed_once(
        records, {"given": F.try_element_at("payload", F.lit(field_name))}
    )
    json_type = json_kind("given")
    has_type = (
        json_type == "number"
        if arg == "double"
        else extract_typed_value("given", arg).isNotNull()
    )
    skip_cast = F.isnull("given") | (json_type == "null") | has_type
    text = F.when(
        ~json_type.isin("object", "array"), F.try_variant_get("given", "$", "string")
    )
    is_castable = text.rlike(rf"(?s)\A(?:{_CAST_PATTERNS[arg]})\z")
    converted = F.when(is_castable, text.try_cast(SPARK_TYPES[arg]))
    with_cast = with_columns_computed_once(
        with_value, {"stays": skip_cast, "cast": converted.cast("variant")}
    )

    def apply_cast(name: Column, value: Column) -> Column:
        return F.coalesce(
            F.when((name == field_name) & ~F.col("stays"), F.col("cast")), value
        )

    cast_error = F.when(~F.col("stays") & F.isnull("cast"), "bad_cast")
    updates = {
        "payload": F.transform_values("payload", apply_cast),
        REJECTION_COLUMN: F.coalesce(rejection_reason(records), cast_error),
    }
    return with_cast.withColumns(updates).drop("given", "stays", "cast")


def rejection_reason(records: DataFrame) -> Column:
    """Return the rejection reason set by a step, or null. Sinks reject records that have one."""
    return (
        F.col(REJECTION_COLUMN)
        if REJECTION_COLUMN in records.columns
        else F.lit(None).cast("string")
    )


def _route(records: DataFrame, arg: str) -> DataFrame:
    return records.withColumn("topic", F.lit(arg))


# Maps each step kind to its function and required config keys.
STEP_KINDS = {
    "include": (_include, ("arg",)),
    "drop": (_drop, ("field_name",)),
    "rename": (_rename, ("field_name", "arg")),
    "mask": (_mask, ("field_name", "arg")),
    "filter": (_filter, ("field_name", "arg")),
    "cast": (_cast, ("field_name", "arg")),
    "route": (_route, ("arg",)),
}


def build_steps(configs: Iterable[StepConfig] | None) -> list[Step]:
    """Build steps from configs with `kind`, `field_name` and `arg`; raise `SpecError` if invalid.

    Any DataFrame-to-DataFrame callable can be passed in place of a config.
    """
    if not isinstance(configs, Iterable | None):
        raise SpecError("transforms must be a list of steps")
    return [
        config if callable(config) else _build_step(config or {})
        for config in configs or ()
    ]


def _build_step(config: Mapping[str, str | None]) -> Step:
    kind = config.get("kind") if isinstance(config, Mapping) else None
    if not isinstance(kind, str) or kind not in STEP_KINDS:
        raise SpecError(f"unknown kind of step: {kind!r}")
    step_fn, required_keys = STEP_KINDS[kind]
    if missing := [name for name in required_keys if config.get(name) is None]:
        raise SpecError(f"a {kind} step needs {' and '.join(missing)}")
    if not all(isinstance(config[name], str) for name in required_keys):
        raise SpecError(f"a {kind} step takes text for {' and '.join(required_keys)}")
    if kind == "cast" and config["arg"] not in SPARK_TYPES:
        raise SpecError(f"a cast step needs one of {', '.join(SPARK_TYPES)} as arg")
    return partial(step_fn, **{name: config[name] for name in required_keys})


def apply_steps(records: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Decode each record's `payload` (null if missing) and apply the steps in order."""
    return reduce(lambda df, step: step(df), steps, decode_schemaless(records))


def transform_messages(records: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply the steps to each payload and serialize it back into `msg_value` for any sink.

    Each message keeps its schema. Messages that have no payload or are rejected by a step pass
    through unchanged for the sink to reject.
    """
    schema = F.to_json(
        F.try_variant_get(parse_message_document(), "$.schema", "variant")
    )
    custom_prefix = F.concat(
        F.lit('{"schema":'), F.coalesce(schema, F.lit("null")), F.lit(',"payload":')
    )
    prefix = F.when(has_standard_prefix(), STANDARD_PREFIX).otherwise(custom_prefix)
    rewritten = wrap_payload(build_json_object(serialize_members("payload")), prefix)
    transformed = apply_steps(records, steps)
    should_rewrite = F.isnotnull("payload") & rejection_reason(transformed).isNull()
    value = F.when(should_rewrite, rewritten).otherwise(F.col("msg_value"))
    return transformed.withColumn("msg_value", value).drop("payload")
