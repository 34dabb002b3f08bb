"""Tests for the operators that handle data skew, and for the main jobs' physical plans."""

from itertools import accumulate, combinations, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from spinledger.operators.components import connected_components
from spinledger.operators.frames import create_literal_df
from spinledger.operators.joins import BROADCAST_LIMIT_SETTING, join_lookup
from spinledger.operators.netwin import netwin_totals
from spinledger.operators.ordered import (
    BLOCK,
    OrderedGroups,
    assign_row_numbers,
    previous_row,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from spinledger.operators.overlaps import overlapping_pairs
from spinledger.operators.positions import records_from
from spinledger.operators.risk_entries import scan_keys
from spinledger.plans.catalog import all_jobs
from spinledger.schema import POSITION_COLUMNS, ROUND_TOPIC
from spinledger.session import session_settings
from spinledger.sources.dataset import read_round_topic, read_table
from spinledger.workspace import reliable_checkpoint
from tests.support.compare import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_at_scale")


@pytest.fixture
def crowded(spark):
    """Return 6000 skewed rows: half share one hot key and a sixth have a null key."""
    return spark.range(6000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 = 0 THEN NULL ELSE id % 500 END AS key",
        "id AS at",
        "IF(id % 11 = 0 OR id BETWEEN 2000 AND 4500, NULL, hash(id) % 50) AS value",
    )


def max_partition_size(df) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("many_groups", [False, True])
def test_running_aggregates_match_python_reference(crowded, many_groups):
    ordered_groups = OrderedGroups.of(
        crowded, ["key"], ["at"], many_groups
    ).with_running(
        place=running_count(),
        total=running_sum("value"),
        high=running_max("value"),
        low=running_min("value"),
        before=previous_row(["at"]),
    )

    def accumulate_non_null(agg_fn, values):
        return accumulate(
            values, lambda *pair: agg_fn(set(pair) - {None}, default=None)
        )

    expected = []
    for _, group in groupby(
        crowded.orderBy("key", "at").collect(), lambda row: row.key
    ):
        _, times, values = zip(*group, strict=True)
        totals = accumulate(value or 0 for value in values)
        extremes = accumulate_non_null(max, values), accumulate_non_null(min, values)
        row_numbers = range(1, len(times) + 1)
        expected += zip(
            times, row_numbers, totals, *extremes, (None, *times[:-1]), strict=True
        )
    actual = collect_sorted_rows(
        ordered_groups.rows, "at", "place", "total", "high", "low", "before.at"
    )
    assert_same_rows(actual, expected)


def test_skewed_group_is_split_into_blocks(crowded):
    block_counts_df = (
        OrderedGroups.of(crowded, ["key"], ["at"]).blocks.groupBy(BLOCK).count()
    )
    assert max(row["count"] for row in block_counts_df.collect()) < 1200


def test_row_numbers_are_contiguous_and_ordered(crowded):
    df = crowded.selectExpr("IF(key = 0, 2L, 0L) AS lane", "at")
    numbered_df, end_offsets = assign_row_numbers(
        df, "lane", ["at"], [10, 20, 2**40], "place"
    )
    first_partition = enumerate(range(1, 6000, 2), 10)
    last_partition = enumerate(range(0, 6000, 2), 2**40)
    assert numbered_df.select("place", "at").collect() == [
        *first_partition,
        *last_partition,
    ]
    assert end_offsets == [3010, 20, 2**40 + 3000]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_distributes_hot_key_across_partitions(spark, crowded, how):
    lookup_df = spark.range(600).selectExpr("id div 2 AS key", "id AS detail")
    joined_df = join_lookup(crowded, lookup_df, ["key"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        crowded.join(lookup_df, "key", how)
    )
    assert max_partition_size(joined_df) < 3000


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, crowded
):
    def make_lookup_df(text_length):
        return spark.range(10).selectExpr(
            "id AS key", f"struct(repeat('x', {text_length})) AS text"
        )

    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        assert "Broadcast" in get_physical_plan(
            join_lookup(crowded, make_lookup_df(10), ["key"])
        )
        assert "Broadcast" not in get_physical_plan(
            join_lookup(crowded, make_lookup_df(1000), ["key"])
        )


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = Random(0).sample(range(10, 50), 40)
    pairs = [*pairwise(chain), *((99, leaf) for leaf in range(60, 70))]
    edges = [{"low": min(pair), "high": max(pair)} for pair in pairs]
    components_df = connected_components(
        create_literal_df(spark, edges, "low bigint, high bigint")
    )
    expected = [(node, 10) for node in chain] + [
        (node, 60) for node in (99, *range(60, 70))
    ]
    assert_same_rows(components_df.collect(), expected)


def test_overlapping_pairs_with_high_frequency_items(spark):
    rng = Random(0)
    item_sets = [set(rng.choices(range(12), range(1, 13), k=6)) for _ in range(900)]
    rows = [
        {"owner": owner, "item": item}
        for owner, items in enumerate(item_sets)
        for item in items
    ]
    pairs_df = overlapping_pairs(
        reliable_checkpoint(create_literal_df(spark, rows, "owner bigint, item int")), 4
    )
    expected = [
        (a, b)
        for a, b in combinations(range(900), 2)
        if len(item_sets[a] & item_sets[b]) >= 4
    ]
    assert sorted(tuple(sorted(pair)) for pair in pairs_df.collect()) == expected


def test_net_win_plan_has_one_pruned_scan_one_parse_and_one_shuffle(spark, sample_data):
    plan = get_physical_plan(netwin_totals(read_round_topic(spark, sample_data)))
    assert plan.count("Exchange") == 1 and "partial_sum" in plan
    assert plan.count("from_json(") == 1 and plan.count("parseJson(") == 1
    assert "EqualTo(topic,slot_rounds)" in plan
    assert "ReadSchema: struct<topic:string,msg_value:binary>" in plan
    assert "Python" not in plan


@pytest.mark.parametrize("job", ["top_winners_per_game", "round_audit_sample"])
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_data, job):
    plan_lines = get_physical_plan(all_jobs()[job](spark, sample_data)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


def test_key_prefix_filter_is_pushed_down_to_file_scan(spark, sample_data):
    keys_df = scan_keys(
        read_table(spark, sample_data, "risk_store"), ["risk:round:R-?-*"]
    )
    assert "StringStartsWith(store_key,risk:round:R-)" in get_physical_plan(keys_df)


@pytest.mark.parametrize("partitions", [2, 100])
def test_reading_from_offsets_uses_join_only_for_many_partitions(
    spark, awkward_data, partitions
):
    records_df = read_table(spark, awkward_data, "round_log")
    start_offset = 2**32 + 50_000
    offsets_df = spark.range(partitions).selectExpr(
        f"'{ROUND_TOPIC}' AS topic",
        "id AS partition_id",
        f"{start_offset} AS next_offset",
    )
    unread_df = records_from(records_df, offsets_df)
    assert ("Join" in get_physical_plan(unread_df)) == (partitions == 100)
    is_consumed = f"topic = '{ROUND_TOPIC}' AND partition_id < {partitions} AND log_offset < {start_offset}"
    assert collect_sorted_rows(unread_df, *POSITION_COLUMNS) == collect_sorted_rows(
        records_df.where(f"NOT ({is_consumed})"), *POSITION_COLUMNS
    )
