"""Consumer lag, commit delay and stall reports based on committed offsets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.times import (
    HOUR,
    truncate_time,
    interval_literal,
    micros_between,
)
from spinledger.operators.frames import union_all
from spinledger.operators.joins import join_lookup, semi_join_keys
from spinledger.operators.ordered import (
    OrderedGroups,
    previous_row,
    running_max,
    running_min,
    running_sum,
)
from spinledger.schema import PARTITION_COLUMNS, POSITION_COLUMNS
from spinledger.workspace import reliable_checkpoint

CONSUMER_PARTITION_COLUMNS = ("consumer", *PARTITION_COLUMNS)


def latest_commits(commits: DataFrame) -> DataFrame:
    """Return each consumer's latest `committed_offset` per partition, or null if it was cleared."""
    latest_offset = F.max_by("committed_offset", "commit_seq").alias("committed_offset")
    return commits.groupBy(*CONSUMER_PARTITION_COLUMNS).agg(latest_offset)


def current_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each consumer's current lag for every partition of its subscribed topics."""
    committed_offsets = reliable_checkpoint(latest_commits(commits))
    subscriptions = committed_offsets.select("consumer", "topic").distinct()
    subscribed_records = join_lookup(
        records.select(*POSITION_COLUMNS, "log_time"), subscriptions, ["topic"]
    )
    is_unread = F.isnull("committed_offset") | (
        F.col("log_offset") >= F.col("committed_offset")
    )
    end_offset = F.max("log_offset") + 1
    return (
        join_lookup(
            subscribed_records, committed_offsets, CONSUMER_PARTITION_COLUMNS, "left"
        )
        .groupBy(*CONSUMER_PARTITION_COLUMNS, "committed_offset")
        .agg(
            end_offset.alias("end_offset"),
            (end_offset - F.coalesce("committed_offset", F.min("log_offset"))).alias(
                "offset_lag"
            ),
            F.count_if(is_unread).alias("n_unread"),
            F.min(F.when(is_unread, F.col("log_time"))).alias("oldest_unread"),
        )
    )


def _commit_history(commits: DataFrame) -> OrderedGroups:
    """Return commits with a non-null offset, with the consumer's previous commit as `before`."""
    order = ["commit_seq"]
    history = OrderedGroups.of(
        commits.where(F.isnotnull("committed_offset")),
        CONSUMER_PARTITION_COLUMNS,
        order,
    )
    return history.with_running(before=previous_row(order, "committed_offset"))


def lag_history(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the lag at each commit and how far it rewound from the previous commit.

    The log end offset at commit time is an as-of lookup. Records and commits are unioned into one
    timeline per partition, and a running max carries the highest offset forward.
    """
    rewound_by = F.greatest(
        F.col("before.committed_offset") - F.col("committed_offset"), F.lit(0)
    )
    commit_events = _commit_history(commits).rows.select(
        *CONSUMER_PARTITION_COLUMNS,
        F.col("committed_at").alias("at"),
        F.lit(True).alias("is_commit"),
        "commit_seq",
        "committed_offset",
        rewound_by.alias("rewound_by"),
    )
    record_events = records.select(
        *POSITION_COLUMNS,
        F.col("log_time").alias("at"),
        F.lit(False).alias("is_commit"),
    )
    timeline = OrderedGroups.of(
        record_events.unionByName(
            reliable_checkpoint(commit_events), allowMissingColumns=True
        ),
        PARTITION_COLUMNS,
        ["at", "is_commit", "log_offset", "commit_seq"],
    )
    end_offsets = timeline.with_running(
        end_offset=running_max(F.col("log_offset") + 1)
    ).rows
    return end_offsets.where("is_commit").select(
        "commit_seq",
        *CONSUMER_PARTITION_COLUMNS,
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("offset_lag"),
        "rewound_by",
    )


def commit_delays(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Summarize the delay until records are first committed, per consumer, topic and log hour.

    Records and commits are scanned in descending offset order with a running min of commit time.
    """
    subscriptions = commits.select("consumer", "topic").distinct()
    subscribed_records = join_lookup(
        records.select(*POSITION_COLUMNS, "log_time"), subscriptions, ["topic"]
    )
    non_null_commits = commits.where(F.isnotnull("committed_offset"))
    events = union_all(
        [
            subscribed_records.select(
                *CONSUMER_PARTITION_COLUMNS,
                (-F.col("log_offset")).alias("depth"),
                "log_time",
            ),
            non_null_commits.withColumn("depth", -F.col("committed_offset")).drop(
                "committed_offset"
            ),
        ]
    )
    # A committed offset is the next one to read, so a commit sorts after the record at that offset.
    ordered_events = OrderedGroups.of(
        events, CONSUMER_PARTITION_COLUMNS, ["depth", "commit_seq"]
    )
    delay = micros_between(F.col("log_time"), F.col("done_at"))
    return (
        ordered_events.with_running(done_at=running_min("committed_at"))
        .rows.where(F.isnotnull("log_time"))
        .groupBy(
            "consumer",
            "topic",
            truncate_time(F.col("log_time"), HOUR).alias("log_hour"),
        )
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(F.isnull("done_at")).alias("n_pending"),
            (F.avg(delay) / 1e6).alias("mean_delay_s"),
            (F.max(delay) / 1e6).alias("max_delay_s"),
        )
    )


def find_stalls(
    records: DataFrame,
    commits: DataFrame,
    stall_threshold: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Find runs of same-offset commits in which a record waited at least `stall_threshold`."""
    offset_changed = ~F.col("committed_offset").eqNullSafe(
        F.col("before.committed_offset")
    )
    run_start = running_max(F.when(offset_changed, F.col("commit_seq")))
    cutoff = F.col("ended_at") - interval_literal(stall_threshold)
    long_runs = reliable_checkpoint(
        _commit_history(commits)
        .with_running(first_commit_seq=run_start)
        .rows.groupBy(
            "first_commit_seq", *CONSUMER_PARTITION_COLUMNS, "committed_offset"
        )
        .agg(
            F.min("committed_at").alias("started_at"),
            F.max("committed_at").alias("ended_at"),
            F.count("*").alias("n_commits"),
        )
        .where(F.col("started_at") <= cutoff)
    )
    return (
        long_runs.join(_count_pending_records(records, long_runs), "first_commit_seq")
        .where(F.col("waiting_since") <= cutoff)
        .drop("waiting_since")
    )


def _count_pending_records(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the records at or after each run's committed offset that were logged by its end time.

    To avoid a range join between runs and records, records are bucketed into cells between the run
    boundaries, and the cells are aggregated using a Fenwick tree over the offset ranks.
    """
    run_bounds = runs.select(
        *PARTITION_COLUMNS,
        F.col("first_commit_seq").alias("run"),
        F.col("committed_offset").alias("log_offset"),
        F.col("ended_at").alias("log_time"),
    )
    candidate_records = semi_join_keys(
        records.select(*POSITION_COLUMNS, "log_time"),
        runs.select(*PARTITION_COLUMNS).distinct(),
    )
    points = reliable_checkpoint(
        _ranked_cells(union_all([run_bounds, candidate_records]))
    )

    # A cell counts toward a run if it has a higher rank. At the most significant bit where the
    # ranks differ, the cell then has a 1 and the run a 0, so they share exactly one tree node.
    (max_rank,) = points.agg(F.zeroifnull(F.max("rank"))).first()
    nodes = (
        points.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(max_rank.bit_length())))
        )
        .where("getbit(rank, bit) = int(run IS NULL)")
        .withColumn("node", F.expr("shiftright(rank, bit + 1)"))
    )
    prefix_sums = OrderedGroups.of(
        nodes, [*PARTITION_COLUMNS, "bit", "node"], ["due", "run", "rank"]
    ).with_running(waiting=running_sum("n_records"), since=running_min("first_time"))
    return (
        prefix_sums.rows.where(F.isnotnull("run"))
        .groupBy(F.col("run").alias("first_commit_seq"))
        .agg(F.sum("waiting").alias("n_waiting"), F.min("since").alias("waiting_since"))
    )


def _ranked_cells(points: DataFrame) -> DataFrame:
    """Aggregate records into cells by `rank` and `due`, keeping each run as a separate row.

    `rank` and `due` count the preceding runs in offset order and time order, respectively. A run
    sorts before the record at the same offset and after records with the same timestamp.
    """
    is_run = F.isnotnull("run")
    flagged_df = points.withColumns(
        {"is_record": ~is_run, "n_runs": is_run.cast("int")}
    )
    by_offset = OrderedGroups.of(
        flagged_df, PARTITION_COLUMNS, ["log_offset", "is_record", "run"]
    )
    ranked_df = reliable_checkpoint(
        by_offset.with_running(rank=running_sum("n_runs")).rows
    )
    by_time = OrderedGroups.of(
        ranked_df, PARTITION_COLUMNS, ["log_time", "run", "log_offset"]
    )
    return (
        by_time.with_running(due=running_sum("n_runs"))
        .rows.withColumns(
            {name: F.col(name) - F.col("n_runs") for name in ("rank", "due")}
        )
        .groupBy(*PARTITION_COLUMNS, "rank", "due", "run")
        .agg(
            F.count_if("is_record").alias("n_records"),
            F.min(F.when(~is_run, F.col("log_time"))).alias("first_time"),
        )
    )
