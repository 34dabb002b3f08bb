"""Broadcast and salted joins for small lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from spinledger.operators.frames import scalar_columns
from spinledger.session import shuffle_partitions
from spinledger.workspace import reliable_checkpoint

BROADCAST_LIMIT_SETTING = "spark.spinledger.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

_WORD_BYTES = 8
_MIN_SUPPORT = 1e-4


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast limit. Runs a Spark job."""
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    row_size_sql = " + ".join(_size_expressions(df.schema))
    (estimated_bytes,) = df.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()
    return estimated_bytes <= int(limit)


def _size_expressions(schema: StructType, prefix: str = "") -> Iterator[str]:
    yield f"{_WORD_BYTES * (len(schema) + 1)}L"
    for field in schema:
        name = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            yield from _size_expressions(field.dataType, f"{name}.")
        elif isinstance(field.dataType, StringType | BinaryType):
            yield f"coalesce(octet_length({name}), 0)"
        elif isinstance(field.dataType, ArrayType | MapType):
            yield f"coalesce(octet_length(to_json({name})) + {_WORD_BYTES} * size({name}), 0)"


def semi_join_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of a large `table` that match `keys`, which must be cheap to read twice.

    A small enough key set is broadcast, so the table is scanned without a shuffle.
    """
    join_keys = F.broadcast(keys) if fits_broadcast(keys) else keys.distinct()
    return table.join(join_keys, keys.columns, "left_semi").select(*table.columns)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join possibly skewed `facts` to a lookup table with few rows per key.

    The lookup is checkpointed and broadcast if it is small enough. Otherwise this falls back to
    `join_salted`, which costs an extra scan of the join key columns of `facts`.
    """
    lookup = reliable_checkpoint(lookup)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    return join_salted(facts, lookup, on, how)


def join_salted(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join, salting hot keys to spread their rows across partitions.

    A key is hot if it has more rows than the average partition, so there are at most as many hot
    keys as partitions. Only the lookup rows for those keys are replicated.
    """
    num_partitions = shuffle_partitions(facts.sparkSession)
    support = max(1 / num_partitions, _MIN_SUPPORT)
    key_hash = f"xxhash64({', '.join(on)})"
    (hot_key_hashes,) = (
        facts.selectExpr(f"{key_hash} AS key").freqItems(["key"], support).first()
    )
    if not hot_key_hashes:
        return facts.join(lookup, list(on), how)

    is_hot_key = F.expr(f"{key_hash} IN ({', '.join(map(str, hot_key_hashes))})")
    num_salts = F.when(is_hot_key, num_partitions).otherwise(1)
    # Derive the salt from the row and its partition ID so that it is deterministic across task
    # retries and even exact duplicate rows are spread out.
    salt = F.hash(F.spark_partition_id(), *scalar_columns(facts))
    salted_facts = facts.withColumn("_salt", F.pmod(salt, num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")
