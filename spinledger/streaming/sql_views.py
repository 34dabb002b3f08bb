"""Streaming SQL: register streams as temp views for `LiveTable.from_sql` to aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from spinledger.operators.decode import decode_with_schema
from spinledger.schema import ROUND_FIELDS, Field
from spinledger.sources.base import CATCH_UP, Batching, Source


def register_raw_stream(
    source: Source,
    name: str,
    fields: Sequence[Field] = ROUND_FIELDS,
    batching: Batching = CATCH_UP,
) -> None:
    """Register `source` as a streaming temp view with `fields` in one struct column, `payload`."""
    payload = F.when(F.isnull("error"), F.struct(*(field.name for field in fields)))
    decoded_df = decode_with_schema(source.stream(batching), fields)
    decoded_df.select(payload.alias("payload")).createOrReplaceTempView(name)


def register_derived_stream(spark: SparkSession, name: str, sql: str) -> None:
    """Register a query over other streaming views as a temp view."""
    spark.sql(sql).createOrReplaceTempView(name)
