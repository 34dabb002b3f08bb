"""Document keys and helpers for joining per-document results back to a corpus.

Ids can be null or duplicated, so rows use a composite key of id and text hash. Rows with the same
key get the same results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.operators.joins import join_lookup

KEY = ("doc_id", "text_hash")
KEY_SCHEMA = "doc_id long, text_hash long"


def key_columns() -> list[Column]:
    """Return the `KEY` columns, derived from `doc_id` and `text`."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def join_doc_results(
    docs: DataFrame, results: DataFrame, *doc_columns: Column | str, how: str = "left"
) -> DataFrame:
    """Join `results` to `docs` on `KEY`, returning `key`, `doc_columns` and the result columns."""
    keyed_docs = docs.select(F.struct(*key_columns()).alias("key"), *doc_columns)
    return join_lookup(
        keyed_docs, results.withColumn("key", F.struct(*KEY)).drop(*KEY), ["key"], how
    )


def pack_row() -> Column:
    """Pack all columns into a struct named `row` to avoid column name collisions."""
    return F.struct("*").alias("row")


def unpack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Expand the `pack_row` struct into columns. Extra columns replace any with the same name."""
    row = F.col("row")
    for name, column in extra_columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")
