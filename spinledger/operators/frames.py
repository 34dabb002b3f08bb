"""General-purpose DataFrame utilities."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType


def with_columns_computed_once(
    df: DataFrame, columns: Mapping[str, Column], keep_cols: Sequence[str] | None = None
) -> DataFrame:
    """Add expensive columns, evaluated once per row, and retain `keep_cols` (all by default).

    Catalyst's predicate pushdown inlines projected expressions into the filter, which would
    reparse a message for every field tested. Such filters can't be pushed through a generator,
    so the columns are emitted through a single-row generator as an optimization barrier.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    retained_cols = [
        f"`{name}`" for name in keep_cols or df.columns if name not in columns
    ]
    return df.withColumn("_computed", computed).selectExpr(
        *retained_cols, "inline(array(_computed))"
    )


def scalar_columns(df: DataFrame) -> list[str]:
    """Return the quoted names of the atomic, non-variant columns, which are safe to hash."""
    return [
        f"`{field.name.replace('`', '``')}`"
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]


def latest_by_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest changelog row for each key, as determined by `order_cols`.

    Map-side partial aggregation keeps hot keys from causing skew.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_latest")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "_latest.*")
        .select(*df.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small config or metadata DataFrame without using a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1 if rows else 0, numPartitions=1).select(F.inline(parsed))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return create_literal_df(spark, [], schema).where(F.lit(False))


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small config or metadata table, raising rather than truncating past `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows


class CountMismatchError(RuntimeError):
    """Raised when the target and source row counts differ."""


def check_row_counts_match(
    target: DataFrame, source: DataFrame, description: str
) -> None:
    """Raise `CountMismatchError` if `target` and `source` have different row counts."""
    actual, expected = target.count(), source.count()
    if actual != expected:
        raise CountMismatchError(
            f"{description} holds {actual} rows instead of {expected}"
        )
