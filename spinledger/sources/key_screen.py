"""A Bloom filter stored as a table, so it can scale beyond a single machine.

This is a split-block filter (Putze, Sanders and Singler, 2007): each key hashes to one block of
eight 64-bit words and sets one bit per word. It is built with a `groupBy` and probed with a join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.operators.joins import join_lookup
from spinledger.sources.tables import AppendTable
from spinledger.workspace import unique_name

# 12.8 bits per key, for a false positive rate of about 0.3%.
KEYS_PER_BLOCK = 40
_WORDS = [f"word_{i}" for i in range(8)]


def _block(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bit_mask_sql(key: str, word: str) -> str:
    return f"shiftleft(1L, int(xxhash64(`{key}`, '{word}') & 63))"


class KeyBloomFilter:
    """A persisted Bloom filter over a set of keys, with no false negatives."""

    def __init__(self, spark: SparkSession, path: str):
        schema = ", ".join(f"{name} bigint" for name in ("block", *_WORDS))
        self._versions = AppendTable(spark, path, schema)

    def build(self, df: DataFrame, key: str) -> KeyBloomFilter:
        """Build the filter from the `key` column of `df`, replacing any previous version."""
        num_blocks = max(1, math.ceil(df.count() / KEYS_PER_BLOCK))
        word_aggs = [
            F.expr(f"bit_or({_bit_mask_sql(key, word)}) AS {word}") for word in _WORDS
        ]
        bloom_df = df.groupBy(_block(key, num_blocks).alias("block")).agg(*word_aggs)
        old_writes = self._versions.writes()
        self._versions.replace(
            old_writes, bloom_df, unique_name("build"), {"blocks": num_blocks}
        )
        return self

    def screen(self, df: DataFrame, key: str) -> DataFrame:
        """Add a `maybe_stored` column that is false only if the key is definitely absent."""
        bloom_df = self._versions.read()
        probe_df = df.withColumn(
            "block", _block(key, self._versions.last_note()["blocks"])
        )
        all_bits_set = F.expr(
            " AND ".join(
                f"({word} & {_bit_mask_sql(key, word)}) != 0" for word in _WORDS
            )
        )
        return join_lookup(probe_df, bloom_df, ["block"], "left").select(
            *df.columns, all_bits_set.eqNullSafe(True).alias("maybe_stored")
        )
