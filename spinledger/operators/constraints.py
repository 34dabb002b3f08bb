"""Row-level ledger constraints: types, required columns, maximum lengths and defaults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.functions.conditions import (
    any_of,
    first_matching_name,
    join_matching_names,
)
from spinledger.functions.money import in_cents
from spinledger.functions.times import format_round_time, parse_round_time
from spinledger.operators.decode import decode_envelope
from spinledger.operators.frames import with_columns_computed_once
from spinledger.operators.steps import rejection_reason
from spinledger.schema import (
    MONEY,
    ROUND_COLUMNS,
    ROUND_FIELDS,
    ROUND_KEY,
    TIMESTAMP_NTZ,
    Field,
)

# All message validation errors, in the order they are checked.
FAULTS = (
    "tombstone",
    "malformed_json",
    "missing_envelope",
    "schema_mismatch",
    "type_mismatch",
    "required_field",
    "too_long",
    "bad_cast",
)

_LEDGER_TYPE_CONVERTERS = {MONEY: in_cents, TIMESTAMP_NTZ: parse_round_time}


def to_ledger_types(
    rounds: DataFrame, fields: Sequence[Field] = ROUND_FIELDS
) -> DataFrame:
    """Convert amounts to cent precision and parse timestamp strings.

    Values that fail conversion become null, and their field names are listed in `bad_fields`.
    """
    casts = {
        field.name: _LEDGER_TYPE_CONVERTERS[field.ledger_type](F.col(field.name))
        for field in fields
        if field.ledger_type in _LEDGER_TYPE_CONVERTERS
    }
    with_casts = rounds.withColumns(
        {f"_cast_{name}": value for name, value in casts.items()}
    )
    cast_failed = {
        name: F.expr(f"{name} IS NOT NULL AND _cast_{name} IS NULL") for name in casts
    }
    return with_casts.withColumn(
        "bad_fields", join_matching_names(cast_failed)
    ).selectExpr(
        *(
            f"_cast_{name} AS {name}" if name in casts else name
            for name in rounds.columns
        ),
        "bad_fields",
    )


def to_wire_types(
    rounds: DataFrame, fields: Sequence[Field] = ROUND_FIELDS
) -> DataFrame:
    """Convert back to wire types: amounts to the nearest double and timestamps to strings."""
    amount_cols = [field.name for field in fields if field.ledger_type == MONEY]
    timestamp_cols = [
        field.name for field in fields if field.ledger_type == TIMESTAMP_NTZ
    ]
    return rounds.withColumns(
        {name: F.col(name).cast("double") for name in amount_cols}
        | {name: format_round_time(F.col(name)) for name in timestamp_cols}
    )


def apply_defaults(
    rounds: DataFrame, fields: Sequence[Field] = ROUND_FIELDS
) -> DataFrame:
    """Add missing ledger columns that have a default. Existing nulls are not filled."""
    return rounds.withColumns(
        {
            field.name: F.lit(field.default).cast(field.ledger_type)
            for field in fields
            if field.default is not None and field.name not in rounds.columns
        }
    )


def _is_too_long(field: Field) -> Column:
    return F.length(field.name) > field.max_length


def _any_too_long(fields: Sequence[Field]) -> Column:
    return any_of(_is_too_long(field) for field in fields if field.max_length)


def enforce_constraints(
    rounds: DataFrame, fields: Sequence[Field] = ROUND_FIELDS
) -> DataFrame:
    """Add a lazy assertion that fails the job on a not-null or max-length violation."""
    has_null = F.expr(" OR ".join(f"{field.name} IS NULL" for field in fields))
    violation = first_matching_name(
        {"required_field": has_null, "too_long": _any_too_long(fields)}
    )
    error_message = F.concat_ws(" in round ", violation, ROUND_KEY)
    return rounds.where(F.assert_true(violation.isNull(), error_message).isNull())


def find_violations(
    rounds: DataFrame, id_col: str, fields: Sequence[Field] = ROUND_FIELDS
) -> DataFrame:
    """Return one row per not-null or max-length violation.

    The output columns are `id_col`, field_name, rule_name and text_length.
    """
    null_length = F.lit(None).cast("int")
    rules = [
        (field.name, "not_null", F.isnull(field.name), null_length) for field in fields
    ]
    rules += [
        (field.name, "max_length", _is_too_long(field), F.length(field.name))
        for field in fields
        if field.max_length
    ]
    violations = [
        F.when(
            is_violated,
            F.struct(
                F.lit(name).alias("field_name"),
                F.lit(rule).alias("rule_name"),
                length.alias("text_length"),
            ),
        )
        for name, rule, is_violated, length in rules
    ]
    invalid_rounds = rounds.where(any_of(is_violated for _, _, is_violated, _ in rules))
    return invalid_rounds.select(
        id_col, F.inline(F.array_compact(F.array(*violations)))
    )


def validate_records(
    records: DataFrame, fields: Sequence[Field] = ROUND_FIELDS
) -> DataFrame:
    """Add the ledger columns and `fault`, each record's first validation error.

    The ledger values are only valid where `fault` is null. `fields` contains the round fields
    plus any columns added to the ledger later.
    """
    added_fields = [field for field in fields if field.name not in ROUND_COLUMNS]
    converted = to_ledger_types(decode_envelope(records, added_fields), fields)
    violation = first_matching_name(
        {"too_long": _any_too_long(fields), "bad_cast": F.col("bad_fields") != ""}
    )
    fault = F.coalesce(rejection_reason(records), "error", violation)
    validated = with_columns_computed_once(converted, {"fault": fault})
    return validated.drop("error", "bad_fields")


def filter_valid_rounds(records: DataFrame) -> DataFrame:
    """Return the records that pass validation, with their ledger columns."""
    return validate_records(records).where(F.isnull("fault")).drop("fault")
