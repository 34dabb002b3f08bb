"""Set overlap joins, with sets represented as one row per `owner` and `item`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinledger.operators.joins import join_lookup, join_salted
from spinledger.session import shuffle_partitions
from spinledger.workspace import reliable_checkpoint

_OWNERS_PER_TILE = 256


def overlap_sizes(
    pairs: DataFrame, owner_items: DataFrame, other_items: DataFrame
) -> DataFrame:
    """Compute `overlap`, the intersection size, for each pair of `owner` and `other`.

    Their sets come from `owner_items` and `other_items` respectively. Pairs with no overlap are
    omitted. The cost scales with the owner's set, which should be the smaller of the two.
    """
    probes = reliable_checkpoint(
        join_lookup(reliable_checkpoint(pairs), owner_items, ["owner"])
    )
    matches = join_salted(
        probes, other_items.withColumnRenamed("owner", "other"), ["other", "item"]
    )
    return matches.groupBy("owner", "other").agg(F.count("*").alias("overlap"))


def overlapping_pairs(items: DataFrame, min_overlap: int) -> DataFrame:
    """Return each pair of `owner` and `other` sharing at least `min_overlap` items, exactly once.

    Items should sort by ascending frequency. Two sets that share k items must share one outside
    the k - 1 most frequent of either, so only the rarer items generate candidate pairs, and the
    most frequent are checked for those candidates alone. This is the prefix filter of Chaudhuri,
    Ganti and Kaushik (2006).
    """
    frequency_rank = F.row_number().over(
        Window.partitionBy("owner").orderBy(F.desc("item"))
    )
    item_bit = F.expr("shiftleft(1L, int(xxhash64(item) & 63))")
    owner_stats = (
        items.withColumn("place", frequency_rank)
        .where(F.col("place") <= min_overlap)
        .groupBy("owner")
        .agg(F.min("item").alias("last_rare"))
        .join(items.groupBy("owner").agg(F.count("*"), F.bit_or(item_bit)), "owner")
        .toDF("owner", "last_rare", "size", "bits")
        .where(F.col("size") >= min_overlap)
    )
    enriched = reliable_checkpoint(join_lookup(items, owner_stats, ["owner"]))
    candidates = reliable_checkpoint(
        _count_shared_rare_items(enriched.where("item <= last_rare"), min_overlap)
    )

    # Any shared item not yet counted is in the suffix (the most frequent items) of `owner`.
    unverified = candidates.where(F.col("overlap") < min_overlap).drop("overlap")
    suffix_overlaps = overlap_sizes(
        unverified, enriched.where("item > last_rare").select("owner", "item"), items
    )
    totals = (
        candidates.unionByName(suffix_overlaps)
        .groupBy("owner", "other")
        .agg(F.sum("overlap").alias("total"))
    )
    return totals.where(F.col("total") >= min_overlap).drop("total")


def _count_shared_rare_items(rare_items: DataFrame, min_overlap: int) -> DataFrame:
    """Count each pair's shared rare (prefix) items. `owner` is the side whose prefix ends first.

    The self-join is salted so that items with more owners are spread over more tasks. Each bit
    that differs between two sets' bitmaps implies an item in only one of them, so pairs that can't
    reach `min_overlap` are pruned during the join (Sandes et al., "Bitmap Filter", 2020).
    """
    num_tiles = F.least(
        F.ceil(F.count("*") / _OWNERS_PER_TILE),
        F.lit(shuffle_partitions(rare_items.sparkSession)),
    )
    tiled = join_lookup(
        rare_items, rare_items.groupBy("item").agg(num_tiles.alias("tiles")), ["item"]
    )
    sort_key = F.struct("last_rare", "owner", "size", "bits")
    salted = tiled.withColumn("tile", F.pmod(F.xxhash64("owner"), "tiles"))
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    replicated = tiled.select(
        "item", all_tiles.alias("tile"), sort_key.alias("partner")
    )
    twice_max_overlap = F.expr("size + partner.size - bit_count(bits ^ partner.bits)")
    return (
        salted.join(replicated, ["item", "tile"])
        .where((sort_key < F.col("partner")) & (twice_max_overlap >= 2 * min_overlap))
        .groupBy("owner", F.col("partner.owner").alias("other"))
        .agg(F.count("*").alias("overlap"))
    )
