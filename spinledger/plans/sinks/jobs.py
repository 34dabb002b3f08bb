"""Jobs that run the sinks: fan-out, config-driven sinks, reset and replay, and exports."""

from __future__ import annotations

import logging
import math
from datetime import timedelta
from importlib.resources import files
from string import Template

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.functions.times import round_day
from spinledger.operators import transforms
from spinledger.operators.constraints import to_wire_types
from spinledger.operators.frames import collect_bounded, create_empty_df, union_all
from spinledger.operators.risk_entries import parse_string_entries
from spinledger.plans.run import JobRun
from spinledger.reports.audits import is_big_win
from spinledger.reports.payouts import turnover_aggregates
from spinledger.schema import (
    PARTITION_COLUMNS,
    ROUND_KEY,
    ROUND_TOPIC,
    ledger_schema,
    round_fields,
)
from spinledger.sources.base import Batching
from spinledger.sources.dataset import open_table, read_round_topic
from spinledger.sources.ledger import TableLedger
from spinledger.streaming.connectors import ConfiguredSinks, read_configs
from spinledger.streaming.fan_out import RoundPipeline, RoundSinks
from spinledger.streaming.landing import LandingTables
from spinledger.streaming.ledger_sink import start_routing_sink
from spinledger.streaming.mirror import LogMirror
from spinledger.workspace import reliable_checkpoint, to_safe_name

logger = logging.getLogger(__name__)

MAX_ROUTED_TOPICS = 1000
REPLAY_SPAN = timedelta(hours=24)
LIVE_BATCHING = Batching(flush_interval=timedelta(milliseconds=200))

# Fields to rename, drop and mask when exporting rounds to external consumers.
EXPORT_RENAMES = {"bet_amount": "stake", "net_win": "payout"}
EXPORT_DROPS = ("agent_id", "saved_at")
EXPORT_MASKS = {
    "round_id": "***",
    "player_id": 0,
    "balance_before": 0.0,
    "balance_after": 0.0,
}


def end_to_end_round_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish settled rounds to all three sinks, restarting halfway, and summarize by game.

    Counts are read back from the log and from each sink, so they show where in the pipeline rounds
    were rejected, overwritten or double-counted.
    """
    run = JobRun(spark, data_dir, "round_flow")
    settled_df = run.table("settled_rounds")
    RoundPipeline(spark, run.home, run.namespace).run(
        settled_df, max_rows=math.ceil(settled_df.count() / 2)
    )
    restarted_pipeline = RoundPipeline(spark, run.home, run.namespace)
    restarted_pipeline.run(settled_df)
    return restarted_pipeline.by_game()


def three_sink_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the log to three sinks, with a ledger failure and recovery, and summarize by player.

    Risk control must keep receiving data during a ledger outage. To simulate one, the ledger table
    is created only after the other two sinks have finished, then just its sink is restarted.
    """
    run = JobRun(spark, data_dir, "fan_out")
    log = run.log()
    sinks = RoundSinks(
        spark, log, TableLedger(spark, f"{run.namespace}.{ROUND_TOPIC}"), run.home
    )
    for _ in log.deliveries():
        sinks.jobs.start().wait()
    logger.info("without a ledger table: %s", sinks.jobs.states())
    run.ledger()
    sinks.jobs.restart("ledger").wait().raise_on_failure()
    logger.info("after the ledger's restart: %s", sinks.jobs.states())
    run.discard_replays()
    return sinks.by_player()


def connector_spec_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one sink job per stored config and return statistics for each field written.

    Adding a feed only takes a config row, with no code change. A config with an unknown or
    incomplete step is rejected and writes nothing.
    """
    run = JobRun(spark, data_dir, "configured_sinks")
    log = run.log(topics=None)
    sinks = ConfiguredSinks(
        spark, log, read_configs(run.table("connector_specs")), run.home
    )
    for _ in log.deliveries():
        sinks.jobs.start().wait().raise_on_failure(ignoring=sinks.refused)
    run.discard_replays()
    return sinks.field_figures()


def sink_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured sinks and return each one's live state, throughput and batch durations.

    Throughput is the record count of a sink's own topics divided by its batch processing time, and
    is compared with the target of 20,000 messages per second. Rejected configs show as failed.
    """
    run = JobRun(spark, data_dir, "sink_status")
    log = run.log(topics=None)
    configs = read_configs(run.table("connector_specs"))
    jobs = ConfiguredSinks(spark, log, configs, run.home, LIVE_BATCHING).jobs
    try:
        for _ in log.deliveries():
            jobs.start().catch_up()
        return jobs.status()
    finally:
        jobs.stop()
        run.discard_replays()


def spec_driven_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a ledger and two risk stores using only JSON config and return their entries.

    The configs in `sink_specs.json` serve as deployment templates. The third demonstrates a step
    that casts quoted stakes to numbers and diverts records with a non-numeric stake.
    """
    run = JobRun(spark, data_dir, "spec_sinks")
    template = Template(
        (files(__package__) / "sink_specs.json").read_text(encoding="utf-8")
    )
    log = run.log(in_order=True)
    config_json = template.substitute(ledger_table=run.ledger().name)
    sinks = ConfiguredSinks.from_json(spark, log, config_json, run.home)
    sinks.jobs.start().wait().raise_on_failure()

    output_fields = round_fields("player_id", "game_code", "bet_amount", "net_win")
    rounds = to_wire_types(sinks.target("ledger").read())
    n_json_keys = F.array_size(F.json_object_keys("string_value"))
    sink_outputs = {"ledger": (rounds, ROUND_KEY, F.lit(len(rounds.columns)))} | {
        name: (
            parse_string_entries(sinks.target(name).read(), output_fields),
            "store_key",
            n_json_keys,
        )
        for name in ("risk", "cast")
    }
    return union_all(
        df.select(
            F.lit(name).alias("spec_name"),
            F.col(key_column).alias("entry_key"),
            n_fields.alias("n_fields"),
            *(field.name for field in output_fields),
        )
        for name, (df, key_column, n_fields) in sink_outputs.items()
    )


def schema_built_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each topic into a typed table built from its message schemas and profile the columns.

    New topics and fields need no setup. Records that violate their own schema or change a column's
    type are dead-lettered.
    """
    run = JobRun(spark, data_dir, "landed_tables")
    tables = LandingTables(spark, run.log(topics=None, in_order=True), run.home)
    tables.start().awaitTermination()
    return tables.profile()


def topic_recreate_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three sinks, reset the pipeline, process the log's last day, and summarize each run.

    This is the reset used between load tests. It clears the topic, all progress and the totals,
    while the ledger and the risk store retain their data.
    """
    run = JobRun(spark, data_dir, "topic_rerun")
    records = read_round_topic(spark, data_dir)
    day = F.col("log_time").cast("date")
    (last_day,) = records.agg(F.max(day)).first()
    pipeline = RoundPipeline(spark, run.home, run.namespace)

    def run_once(run_number: int, condition: Column) -> DataFrame:
        pipeline.topic.refill(records.where(condition), "refill")
        pipeline.catch_up()
        return reliable_checkpoint(
            pipeline.sinks.by_player().select(F.lit(run_number).alias("run_no"), "*")
        )

    first_run_df = run_once(1, day < last_day)
    pipeline.reset()
    return first_run_df.union(run_once(2, day == last_day))


def topic_table_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each topic to a ledger table named after it and return daily totals per table.

    A single sink handles all topics, so small ones need no dedicated sink. Keys are scoped to each
    table, so rounds from one topic never overwrite those from another.
    """
    run = JobRun(spark, data_dir, "topic_routing")
    topics_df = run.table("round_log").select("topic").distinct()
    topics = [
        row.topic for row in collect_bounded(topics_df, MAX_ROUTED_TOPICS, "topics")
    ]
    ledgers = {topic: run.ledger(to_safe_name(topic)) for topic in topics}
    log = run.log(topics, in_order=True)
    dead_letters = run.dead_letters()
    run.drain(
        log,
        lambda: start_routing_sink(
            log, topics, ledgers, run.progress, dead_letters=dead_letters
        ),
    )

    ledger_dfs = [
        ledger.read().withColumn("table_name", F.lit(name))
        for name, ledger in ledgers.items()
    ]
    combined_df = union_all(
        [create_empty_df(spark, f"{ledger_schema()}, table_name string"), *ledger_dfs]
    )
    return combined_df.groupBy("table_name", round_day()).agg(*turnover_aggregates())


def reset_and_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the log, reset the mirror, replay the last 24 hours, and summarize each partition.

    This rebuilds a sink after a bad release. Each partition starts at its first record at or after
    the replay start time and includes all later offsets, regardless of their timestamps.
    """
    run = JobRun(spark, data_dir, "reset_and_replay")
    log = open_table(spark, data_dir, "round_log")
    mirror = LogMirror(spark, log, run.home)
    mirror.start().awaitTermination()
    (last_time,) = log.read().agg(F.max("log_time")).first()
    mirror.reset(start_at=last_time and last_time - REPLAY_SPAN)
    mirror.start().awaitTermination()
    return (
        mirror.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.min("log_offset").alias("start_offset"),
            F.max("log_offset").alias("last_offset"),
            F.count("*").alias("n_records"),
            F.zeroifnull(F.sum(F.octet_length("msg_value"))).alias("value_bytes"),
        )
    )


def masked_round_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export settled rounds for an external consumer, with fields renamed, dropped and masked.

    Masked fields are set to a constant of the same type, so the export matches the consumer's
    schema without exposing players or balances.
    """
    run = JobRun(spark, data_dir, "masked_export")
    export_df = (
        run.table("settled_rounds")
        .transform(transforms.rename_fields, EXPORT_RENAMES)
        .transform(transforms.drop_fields, EXPORT_DROPS)
        .transform(transforms.mask_fields, EXPORT_MASKS)
    )
    return run.export(export_df, "export")


def round_filter_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split settled rounds into `big_wins` and `others` feeds in a single pass.

    A big win is a jackpot or a payout of at least five times the bet. Rows where the condition is
    null go to `others`, so no rows are dropped.
    """
    run = JobRun(spark, data_dir, "filter_split")
    feed = F.when(is_big_win(), "big_wins").otherwise("others")
    feeds_df = run.export(
        run.table("settled_rounds").withColumn("feed", feed), "feeds", ["feed"]
    )
    return feeds_df.select("row_seq", "feed", "round_id", "player_id")
