"""Skew-resistant running aggregates over ordered groups of any size.

A window function sorts each group in one task, and one player, game or log partition can hold a
third of all rows. This module range-partitions rows by group and sort order into evenly sized
blocks, so a large group spans many blocks. Windows are evaluated within each block, and per-block
summaries propagate the running values to later blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spinledger.operators.frames import collect_bounded, create_literal_df
from spinledger.session import shuffle_partitions
from spinledger.workspace import reliable_checkpoint

BLOCK = "_block"


def assign_blocks(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition `df` and add `BLOCK`, which is non-decreasing in each group's sort order.

    Spark resamples the range boundaries for each plan, so use the result only once or
    materialize it with `reliable_checkpoint`.
    """
    return df.repartitionByRange(*group_cols, *order_cols).withColumn(
        BLOCK, F.spark_partition_id()
    )


def repartition_by_block(blocks: DataFrame) -> DataFrame:
    """Partition by block ID for windowing. Hashing would put several blocks in one task."""
    return blocks.repartitionById(shuffle_partitions(blocks.sparkSession), F.col(BLOCK))


def rows_through_current(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rows_before_current(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class RunningAggregate:
    """Defines how a running aggregate is computed within a block and propagated across blocks."""

    inside: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative(
    aggregate: Callable[[Column | str], Column],
    value: Column | str,
    combine: Callable[[Column, Column], Column],
) -> RunningAggregate:
    return RunningAggregate(
        inside=lambda window: aggregate(value).over(rows_through_current(window)),
        summary=aggregate(value),
        carry=lambda summary, window: aggregate(summary).over(
            rows_before_current(window)
        ),
        combine=combine,
    )


def running_sum(value: Column | str) -> RunningAggregate:
    """Return the sum of `value` up to and including the current row, treating nulls as 0."""
    return _cumulative(F.sum, value, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b))


def running_count() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def running_max(value: Column | str) -> RunningAggregate:
    """Return the maximum `value` up to and including the current row."""
    return _cumulative(F.max, value, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Return the minimum `value` up to and including the current row."""
    return _cumulative(F.min, value, F.least)


def previous_row(order_cols: Sequence[str], *extra_cols: str) -> RunningAggregate:
    """Return the previous row as a struct of the given columns, or null for a group's first row."""
    row = F.struct(*order_cols, *extra_cols)
    return RunningAggregate(
        inside=lambda window: F.lag(row).over(window),
        summary=F.max(row),
        carry=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Ordered groups of rows, split into blocks that are reused across running aggregates."""

    blocks: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    many_groups: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        many_groups: bool = False,
    ) -> OrderedGroups:
        """Split `df` into blocks, reading it twice. `order_cols` must be unique within a group.

        `many_groups` only affects performance. It adds a scan of the group columns so that only
        two summaries per block are shuffled, which helps when the group count grows with the data.
        """
        if not group_cols:
            df = df.withColumn("_everything", F.lit(0))
            group_cols = ["_everything"]
        return cls(
            reliable_checkpoint(assign_blocks(df, group_cols, order_cols)),
            group_cols,
            order_cols,
            many_groups,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with the running aggregates added so far."""
        return self.blocks.drop(BLOCK, "_everything")

    def keep(self, condition: Column) -> OrderedGroups:
        """Filter and checkpoint the rows. Later running aggregates use only the matching rows."""
        return replace(self, blocks=reliable_checkpoint(self.blocks.where(condition)))

    def _at_block_edges(self) -> DataFrame:
        """Return the rows of each block's first and last group. Only these can span blocks."""
        segment_key = F.struct(*self.group, BLOCK)
        bounds = self.blocks.groupBy(BLOCK).agg(
            F.array(F.min(segment_key), F.max(segment_key)).alias("_ends")
        )
        boundary_keys = bounds.select(F.explode("_ends").alias("_edge"))
        return self.blocks.join(
            F.broadcast(boundary_keys), segment_key == F.col("_edge"), "left_semi"
        )

    def with_running(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add one column per running aggregate."""
        row_window = Window.partitionBy(*self.group, BLOCK).orderBy(*self.order)
        block_window = Window.partitionBy(*self.group).orderBy(BLOCK)
        summary_input = self._at_block_edges() if self.many_groups else self.blocks
        summaries = summary_input.groupBy(*self.group, BLOCK).agg(
            *(agg.summary.alias(name) for name, agg in aggregates.items())
        )
        carry_values = F.struct(
            *(
                agg.carry(F.col(name), block_window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        carryovers = summaries.select(
            F.struct(*self.group, BLOCK).alias("_into"),
            carry_values.alias("_carried"),
            F.lag(BLOCK).over(block_window).alias("_from"),
        ).where(F.isnotnull("_from"))

        partial_results = repartition_by_block(self.blocks).withColumns(
            {name: agg.inside(row_window) for name, agg in aggregates.items()}
        )
        # Only a block's first group can continue from an earlier block, so the broadcast holds
        # at most one row per block.
        joined = partial_results.join(
            F.broadcast(carryovers),
            F.struct(*self.group, BLOCK) == F.col("_into"),
            "left",
        )
        combined = {
            name: agg.combine(F.col(name), F.col(f"_carried.{name}"))
            for name, agg in aggregates.items()
        }
        return replace(
            self, blocks=joined.withColumns(combined).drop(*carryovers.columns)
        )


def assign_row_numbers(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    start_numbers: Sequence[int],
    output_col: str,
) -> tuple[DataFrame, list[int]]:
    """Assign consecutive row numbers within each group using a single shuffle.

    `group_col` holds an index (0, 1, ...) into `start_numbers`, which gives each group's first
    number. Returns the rows, globally sorted by `group_col` and `order_cols`, and the next
    unused number for each group.
    """
    ranked = reliable_checkpoint(
        df.repartitionByRange(group_col, *order_cols)
        .sortWithinPartitions(group_col, *order_cols)
        .withColumns(
            {BLOCK: F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    segments = ranked.groupBy(group_col, BLOCK).agg(F.min("_id"), F.count("*"))
    max_segments = len(start_numbers) + shuffle_partitions(df.sparkSession)
    next_numbers, offsets = list(start_numbers), []
    for group_id, block, first_id, row_count in sorted(
        collect_bounded(segments, max_segments, "pieces")
    ):
        offsets.append(
            {
                group_col: group_id,
                BLOCK: block,
                "_shift": next_numbers[group_id] - first_id,
            }
        )
        next_numbers[group_id] += row_count
    offset_lookup = create_literal_df(
        df.sparkSession, offsets, f"{group_col} bigint, {BLOCK} int, _shift bigint"
    )
    joined = ranked.join(F.broadcast(offset_lookup), [group_col, BLOCK])
    return (
        joined.withColumn(output_col, F.expr("_id + _shift")).drop(
            BLOCK, "_id", "_shift"
        ),
        next_numbers,
    )
