"""Mix sources according to target weights, using subset sum to meet each source's token budget.

Each source is repeated for as many full epochs as its target allows. Filling the remainder is a
subset-sum problem, solved on document counts per exact length rather than on individual documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.llm.documents import unpack_rows, pack_row
from spinledger.operators.frames import (
    collect_bounded,
    create_literal_df,
    scalar_columns,
)
from spinledger.operators.joins import join_lookup
from spinledger.operators.ordered import OrderedGroups, running_count
from spinledger.workspace import reliable_checkpoint

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

MAX_SOURCES = 200_000

# Tokens per budget reserved for the knapsack solver. The rest is allocated proportionally across
# document lengths.
_KNAPSACK_TOKENS = 1 << 14


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add `source_size`, `target` and `copies` to rows with `doc_id`, `source` and a token `size`.

    The budget is `budget_share` of all tokens, split across sources by `weights`. This is either a
    mapping or a function that builds one from the sources, sorted by code point with null last.
    Sources without a weight get no copies. Each row gets at most `max_epochs` copies, and `seed`
    determines which rows get an extra copy.

    Documents are never truncated, so a source with only a few very long ones only approximates
    its target. Null is treated as a regular source, and a null size counts as 0. All rows are
    counted, including duplicates and rows with null ids. Existing columns with the output names
    are overwritten; other columns pass through. Empty input produces empty output. Raises an error
    if there are more than `MAX_SOURCES` sources.
    """
    rows = reliable_checkpoint(
        docs.select(
            pack_row(),
            F.col("source").cast("string").alias("source"),
            F.zeroifnull("size").cast("long").alias("size"),
            _random_sort_key(docs, seed).alias("draw"),
        )
    )
    strata = OrderedGroups.of(rows.drop("row"), ["source", "size"], ["draw"])
    length_counts = reliable_checkpoint(
        strata.rows.groupBy("source", "size").agg(F.count("*").alias("n_docs"))
    )
    quotas = reliable_checkpoint(
        _compute_quotas(
            length_counts,
            _compute_source_budgets(length_counts, weights, budget_share, max_epochs),
        )
    )

    stratum_key = F.struct("source", "size")
    ranked = strata.with_running(place=running_count()).rows.withColumn(
        "cell", stratum_key
    )
    cutoff_rows = join_lookup(ranked, quotas.select("cell", "quota"), ["cell"]).where(
        "place = quota"
    )
    thresholds = quotas.join(
        cutoff_rows.select("cell", F.col("draw").alias("last_draw")), "cell", "left"
    )
    plan = join_lookup(
        rows.select("row", "draw", stratum_key.alias("cell")), thresholds, ["cell"]
    )
    copies = F.col("epochs") + F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(
        0
    )
    budget_columns = {name: F.col(name) for name in ("source_size", "target")}
    return unpack_rows(plan, **budget_columns, copies=copies)


def expand_mix(plan: DataFrame) -> DataFrame:
    """Repeat each row of a `plan_mix` result `copies` times, adding a 1-based `epoch` column."""
    epochs = F.sequence(F.lit(1), "copies")
    return plan.where("copies > 0").withColumn("epoch", F.explode(epochs))


def _random_sort_key(docs: DataFrame, seed: int) -> Column:
    """Build a seeded random sort key. Row position only breaks ties between equal hashes."""
    return F.struct(
        F.xxhash64(F.lit(seed), "doc_id").alias("by_id"),
        F.xxhash64(F.lit(seed), *scalar_columns(docs)).alias("by_content"),
        F.monotonically_increasing_id().alias("by_position"),
    )


def allocate_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: Fraction,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate a budget by weight, redistributing the excess of sources capped by `max_epochs`."""
    if budget < 0 or max_epochs < 1 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "budget and weights can't be negative, and max_epochs must be at least 1"
        )
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    # Process sources in the order they reach their cap, so a single pass is enough.
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        uncapped_target = budget * active_weights[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(max_epochs * sizes[source]))
        budget -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def _compute_source_budgets(
    length_counts: DataFrame, weights: Weights, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `source_size`, `target`, full `epochs` and remaining tokens (`rest`)."""
    totals = length_counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n_docs")))
    sizes = dict(collect_bounded(totals, MAX_SOURCES, "sources"))
    if callable(weights):
        weights = weights(sorted(sizes, key=lambda source: (source is None, source)))
    budget = Fraction(budget_share) * sum(sizes.values())
    budgets = []
    for source, target in allocate_source_targets(
        sizes, weights, budget, max_epochs
    ).items():
        epochs, remainder = divmod(round(target), max(sizes[source], 1))
        source_fields = {
            "source": source,
            "source_size": sizes[source],
            "target": float(target),
        }
        budgets.append(source_fields | {"epochs": epochs, "rest": remainder})
    schema = "source string, source_size long, target double, epochs int, rest long"
    return create_literal_df(length_counts.sparkSession, budgets, schema)


def _compute_quotas(length_counts: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return the source budget and `quota` of extra documents for each (source, size) `cell`."""
    join_condition = F.col("source").eqNullSafe(F.col("own"))
    strata = length_counts.join(
        F.broadcast(budgets.withColumnRenamed("source", "own")), join_condition
    )

    def assign_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        sizes = group["size"].to_numpy()
        counts = group["n_docs"].to_numpy()
        return group.append_column(
            "quota", [fit_budget(sizes, counts, group["rest"][0].as_py())]
        )

    quotas = strata.groupBy("source").applyInArrow(
        assign_quotas, f"{strata.schema.toDDL()}, quota long"
    )
    stratum_key = F.struct("source", "size").alias("cell")
    return quotas.select(stratum_key, "source_size", "target", "epochs", "quota")


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return the document count per size that best matches `budget`. `sizes` must be ascending."""
    base_counts = _allocate_proportionally(
        sizes, counts, max(budget - _KNAPSACK_TOKENS, 0)
    )
    return base_counts + _solve_bounded_knapsack(
        sizes, counts - base_counts, budget - int(base_counts @ sizes)
    )


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select an equal fraction of each size within `budget`, carrying remainders to smaller sizes."""
    total_tokens = int(sizes @ counts)
    carry = 0
    selected_counts = np.zeros(len(sizes), np.int64)
    for index in np.flatnonzero(sizes)[::-1]:
        size = int(sizes[index])
        count = int(counts[index])
        carry += size * count * budget
        selected_counts[index] = min(count, carry // (size * total_tokens))
        carry -= int(selected_counts[index]) * size * total_tokens
    return selected_counts


def _solve_bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return the counts whose total size is closest to `budget`. Ties go to the smaller total."""
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    items = [
        (index, count)
        for index, count in _binary_split_counts(counts)
        if 0 < sizes[index] * count <= 2 * budget
    ]
    for item_index, (index, count) in enumerate(items):
        if reachable[budget]:
            break
        weight = sizes[index] * count
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums], backpointers[new_sums] = True, item_index

    sums = np.flatnonzero(reachable)
    remaining = sums[np.abs(sums - budget).argmin()]
    selected_counts = np.zeros(len(sizes), np.int64)
    while remaining:
        index, count = items[backpointers[remaining]]
        selected_counts[index] += count
        remaining -= sizes[index] * count
    return selected_counts


def _binary_split_counts(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split each count into chunks of 1, 2, 4, ..., so any smaller count is a sum of chunks.

    Lengths are shuffled deterministically so that the first exact sum is not biased by length.
    """
    remaining, chunk_size = counts.copy(), 1
    while remaining.any():
        for index in (
            np.random.default_rng(chunk_size)
            .permutation(np.flatnonzero(remaining))
            .tolist()
        ):
            yield index, min(chunk_size, int(remaining[index]))
        remaining -= np.minimum(remaining, chunk_size)
        chunk_size *= 2
