"""Stateless, row-level transforms on typed columns for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise ValueError(f"no such fields: {', '.join(missing)}")


def allowed_fields(allow_list: Sequence[str], known_fields: Sequence[str]) -> list[str]:
    """Return the known allow-listed fields. Raise if none match, rather than silently drop all."""
    allowed = [name for name in dict.fromkeys(allow_list) if name in known_fields]
    if not allowed:
        raise ValueError(
            f"the allow-list {list(allow_list)} matches none of {list(known_fields)}"
        )
    return allowed


def include_fields(rows: DataFrame, allow_list: Sequence[str]) -> DataFrame:
    """Select only the allow-listed fields."""
    return rows.select(*allowed_fields(allow_list, rows.columns))


def drop_fields(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop fields. Unknown names raise an error so that a typo can't leak a field."""
    _require_columns(rows, names)
    return rows.drop(*names)


def rename_fields(rows: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename fields using a mapping of old to new names."""
    _require_columns(rows, new_names)
    return rows.toDF(*(new_names.get(name, name) for name in rows.columns))


def mask_fields(rows: DataFrame, replacements: Mapping[str, Any]) -> DataFrame:
    """Replace fields with constant values in every row, preserving their data types."""
    _require_columns(rows, replacements)
    return rows.withColumns(
        {
            name: F.lit(replacement).cast(rows.schema[name].dataType)
            for name, replacement in replacements.items()
        }
    )


def cast_fields(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast fields to the given types. A value that can't be cast fails the job."""
    _require_columns(rows, types)

    def cast_or_raise(name: str, data_type: str) -> Column:
        cast_error = F.when(
            F.isnotnull(name),
            F.raise_error(f"{name} has a value that is no {data_type}"),
        )
        return F.coalesce(F.col(name).try_cast(data_type), cast_error)

    return rows.withColumns(
        {name: cast_or_raise(name, data_type) for name, data_type in types.items()}
    )


def holds(condition: Column) -> Column:
    """Treat a null condition as false, so that its negation is its exact complement."""
    return condition.eqNullSafe(True)


def filter_records(
    rows: DataFrame, condition: Column, exclude: bool = False
) -> DataFrame:
    """Return the records that match the condition, or all other records if `exclude` is set."""
    return rows.where(~holds(condition) if exclude else condition)


def route_records(records: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Rename topics that fully match a regex; `$1` in `replacement` is the first capture group.

    The original topic name is kept in `source_topic`.
    """
    target_topic = F.regexp_replace("topic", rf"(?s)\A(?:{pattern})\z", replacement)
    return records.withColumns({"source_topic": F.col("topic"), "topic": target_topic})
