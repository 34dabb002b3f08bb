"""Detect rings of accounts that repeatedly play the same game via the same agent in the same second.

A slot is an (agent, game, second) key, and two players are linked if they share enough slots.
Only sparse slots, whose size is bounded, are self-joined into player pairs. Dense slots are also
counted exactly, but players with identical sets of dense slots are collapsed into a group with
one representative, so even a bot farm of a million accounts reduces to a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.times import second_index
from spinledger.operators.components import connected_components
from spinledger.operators.joins import join_lookup
from spinledger.operators.overlaps import overlap_sizes, overlapping_pairs
from spinledger.workspace import reliable_checkpoint

MAX_SPARSE_SLOT_ROUNDS = 32


def find_lockstep_rings(
    rounds: DataFrame, min_slots: int = 5, quiet_rounds: int = MAX_SPARSE_SLOT_ROUNDS
) -> DataFrame:
    """Return `ring_id` (the ring's lowest player ID), `ring_size` and `n_links` per linked player.

    A slot is dense if it has more than `quiet_rounds` rounds. The cutoff doesn't affect the result.
    """
    player_slots = reliable_checkpoint(_shared_slot_visits(rounds))
    dense_slots = player_slots.where(F.col("slot.crowd") > quiet_rounds)
    pair_counts = _count_shared_slots(
        player_slots.where(F.col("slot.crowd") <= quiet_rounds)
    )
    if dense_slots.isEmpty():
        edges = reliable_checkpoint(
            pair_counts.where(F.col("count") >= min_slots).select("a", "b")
        )
        return _build_rings(edges, _link_counts(edges))

    groups = _FingerprintGroups(dense_slots)
    # Exclude pairs that qualify on dense slots alone: the group links already count them.
    needs_sparse_slots = F.col("overlap").between(
        min_slots - F.col("count"), min_slots - 1
    )
    edges = reliable_checkpoint(
        groups.with_overlap(pair_counts).where(needs_sparse_slots).select("a", "b")
    )
    group_edges, group_link_counts = groups.links(min_slots)
    return _build_rings(
        edges.union(group_edges), _link_counts(edges).union(group_link_counts)
    )


def _shared_slot_visits(rounds: DataFrame) -> DataFrame:
    """Return distinct (player, slot) rows for multi-player slots. Slots sort by round count."""
    slot_keys = ["agent_id", "game_code", "second"]
    second = second_index(F.col("round_time"))
    keyed_rounds = rounds.withColumn("second", second).select(*slot_keys, "player_id")
    shared_slots = (
        keyed_rounds.groupBy(*slot_keys)
        .agg(
            F.count("*").alias("crowd"),
            (F.min("player_id") < F.max("player_id")).alias("shared"),
        )
        .where("shared")
        .select(*slot_keys, F.struct("crowd", *slot_keys).alias("slot"))
    )
    return (
        join_lookup(keyed_rounds, shared_slots, slot_keys)
        .select("player_id", "slot")
        .distinct()
    )


def _count_shared_slots(sparse_slots: DataFrame) -> DataFrame:
    """Count the sparse slots shared by each pair of players `a` and `b`, where `a` < `b`."""
    pairs = (
        sparse_slots.toDF("a", "slot")
        .join(sparse_slots.toDF("b", "slot"), "slot")
        .where("a < b")
    )
    return pairs.groupBy("a", "b").count()


def _link_counts(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(a, b)) AS player_id", "1L AS n_links")


def _build_rings(edges: DataFrame, link_counts: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    )
    members = connected_components(canonical_edges).toDF("player_id", "ring_id")
    ring_sizes = members.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    degrees = link_counts.groupBy("player_id").agg(F.sum("n_links").alias("n_links"))
    rings = join_lookup(members, ring_sizes, ["ring_id"]).join(degrees, "player_id")
    return rings.select("player_id", "ring_id", "ring_size", "n_links")


class _FingerprintGroups:
    """Groups players by a 128-bit fingerprint of their set of dense slots."""

    def __init__(self, crowded: DataFrame):
        fingerprint = F.struct(
            *(F.bit_xor(F.xxhash64(F.lit(salt), "slot")) for salt in (0, 1))
        )
        players = reliable_checkpoint(
            crowded.groupBy("player_id").agg(
                fingerprint.alias("slots"), F.count("*").alias("size")
            )
        )
        group_struct = F.struct(
            "size", F.min("player_id").alias("leader"), F.count("*").alias("members")
        )
        groups = players.groupBy("slots", "size").agg(group_struct.alias("team"))
        self._players = reliable_checkpoint(
            join_lookup(players, groups, ["slots"]).select("player_id", "team")
        )
        representatives = self._players.where("player_id = team.leader").select(
            "player_id"
        )
        self._slots = reliable_checkpoint(
            join_lookup(crowded, representatives, ["player_id"]).toDF("owner", "item")
        )

    def _with_teams(self, pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = join_lookup(
                reliable_checkpoint(pairs),
                self._players.toDF(side, f"team_{side}"),
                [side],
                "left",
            )
        return pairs

    def with_overlap(self, pairs: DataFrame) -> DataFrame:
        """Add `overlap`, the number of dense slots that players `a` and `b` share."""
        both_grouped = F.isnotnull("team_a") & F.isnotnull("team_b")
        smaller, larger = (
            F.when(both_grouped, fn("team_a", "team_b")) for fn in (F.least, F.greatest)
        )
        join_keys = {"owner": smaller["leader"], "other": larger["leader"]}
        keyed_pairs = reliable_checkpoint(
            self._with_teams(pairs).withColumns(join_keys)
        )
        overlaps = overlap_sizes(
            keyed_pairs.select(*join_keys).dropna().distinct(), self._slots, self._slots
        )
        return join_lookup(keyed_pairs, overlaps, list(join_keys), "left").fillna(
            0, "overlap"
        )

    def links(self, min_slots: int) -> tuple[DataFrame, DataFrame]:
        """Return spanning edges and per-player link counts based on dense slots alone."""
        group_edges = reliable_checkpoint(
            self._with_teams(overlapping_pairs(self._slots, min_slots).toDF("a", "b"))
        )
        external_degrees = (
            group_edges.selectExpr(
                "stack(2, a, team_b.members, b, team_a.members) AS (leader, members)"
            )
            .groupBy("leader")
            .agg(F.sum("members").alias("outside"))
        )
        players = self._players.select("player_id", "team.*").where(
            F.col("size") >= min_slots
        )
        member_edges = players.where("player_id != leader").select(
            "leader", "player_id"
        )
        link_counts = join_lookup(players, external_degrees, ["leader"], "left").select(
            "player_id", F.col("members") - 1 + F.zeroifnull("outside")
        )
        return group_edges.select("a", "b").union(member_edges), link_counts
