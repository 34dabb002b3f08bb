"""The command line: `python -m spinledger <command>`, or the same under `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spinledger.functions.times import utc_now
from spinledger.operators.risk_entries import RISK_KEYSPACE
from spinledger.operators.steps import SpecError, build_steps
from spinledger.plans.catalog import all_jobs
from spinledger.schema import ROUND_COLUMNS, ROUND_TOPIC, SPARK_TYPES, Field
from spinledger.session import build_session
from spinledger.sources.base import Batching, Source, Topic
from spinledger.sources.dataset import TABLE_SCHEMAS
from spinledger.sources.files import FileBacked, FileSource
from spinledger.sources.jdbc import Database, JdbcLedger
from spinledger.sources.kafka import KafkaTopic
from spinledger.sources.key_value import KeyValueServer, KeyValueTable
from spinledger.sources.ledger import MissingLedgerError, TableLedger
from spinledger.sources.storage import Location
from spinledger.sources.tables import DeadLetters
from spinledger.sources.topics import DEFAULT_PARTITIONS, FileTopic, open_log
from spinledger.sources.transformed import TransformedLog
from spinledger.streaming.connectors import ConfiguredSinks, parse_configs
from spinledger.streaming.fan_out import RoundPipeline
from spinledger.streaming.flushing import FlushRule, FlushWatcher
from spinledger.streaming.jobs import JobFailedError
from spinledger.streaming.landing import LandingTables
from spinledger.streaming.ledger_sink import start_ledger_sink
from spinledger.streaming.netwin import (
    TOTALS_KEYSPACE,
    Changelog,
    ServerTotals,
    open_changelog_dead_letters,
    start_netwin_changelog,
    start_netwin_topic,
    start_store_sync,
    open_totals_store,
)
from spinledger.streaming.publisher import (
    CURSOR,
    poll_table,
    publish_rounds,
    start_folder_ingest,
    open_publish_dead_letters,
)
from spinledger.streaming.risk_sink import LAYOUTS, expire_keys, start_risk_sink
from spinledger.streaming.specs import get_topics
from spinledger.workspace import unique_name

KAFKA_SCHEME = "kafka://"

AddCommand = Callable[..., argparse.ArgumentParser]


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job over a data folder."""
    result = all_jobs()[args.job](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def create_ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a ledger table in the catalog or a database unless it exists, and describe it."""
    if args.jdbc_url:
        ledger = JdbcLedger.create(Database(spark, args.jdbc_url), args.ledger)
    else:
        ledger = TableLedger.create(spark, args.ledger, args.home, args.history)
    ledger.describe().show(truncate=False)


def add_column(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a required column with a default to a ledger, and describe the ledger."""
    default = args.default if args.type == "string" else json.loads(args.default)
    column = Field(
        args.name, args.type, SPARK_TYPES[args.type], args.max_length, default
    )
    ledger = _ledger(spark, args)
    ledger.add_column(column, args.after)
    ledger.describe().show(truncate=False)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a table of settled rounds to a topic."""
    unsent = open_publish_dead_letters(spark, args.unsent)
    label = args.label or unique_name("publish")
    print(
        publish_rounds(
            _read_settled_rounds(spark, args), _topic(spark, args), unsent, label
        )
    )


def poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the rows that a source table has gained since the last poll."""
    topic = _topic(spark, args)
    if args.jdbc_url:
        cursor = topic.last_note().get("cursor")
        source = Database(spark, args.jdbc_url).read(args.source, CURSOR, above=cursor)
    else:
        source = _read_settled_rounds(spark, args)
    print(poll_table(source, topic, args.max_rows), "rows published")


def ingest_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the rounds in a folder's new JSON-lines files."""
    start_folder_ingest(
        spark, args.folder, _topic(spark, args), args.progress
    ).awaitTermination()


def ledger_sink(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a log into an existing ledger."""
    ledger = _ledger(spark, args)
    rejects = _create_dead_letter_queue(spark, args.dead_letters)
    _run_sink(
        spark, args, partial(start_ledger_sink, ledger=ledger, dead_letters=rejects)
    )


def risk_sink(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a log into the risk store, in files or on a key-value server."""
    grace = timedelta(seconds=args.reader_grace_seconds)
    life = None if args.ttl_hours is None else timedelta(hours=args.ttl_hours)
    if args.client:
        store = KeyValueServer(args.client, life)
    elif life is None:
        store = KeyValueTable(spark, args.store, reader_grace=grace)
    else:
        store = expiring_store(
            spark, args.store, f"{args.keyspace}:*", life, reader_grace=grace
        )
    entries = {
        "layout": args.layout,
        "keyspace": args.keyspace,
        "allow_list": args.fields,
    }
    skipped = _create_dead_letter_queue(spark, args.skipped)
    _run_sink(
        spark, args, partial(start_risk_sink, store=store, skipped=skipped, **entries)
    )


def netwin(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a changelog of net win per player and game."""
    changelog = Changelog(spark, args.changelog)
    skipped = _create_dead_letter_queue(spark, args.skipped)
    _run_sink(
        spark,
        args,
        partial(start_netwin_changelog, changelog=changelog, skipped=skipped),
    )


def netwin_topic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish each changed total of net win to a topic of the log."""
    _run_sink(spark, args, partial(start_netwin_topic, topic=_topic(spark, args)))


def sync_totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a changelog of totals to a store, in files or on a key-value server."""
    if args.client:
        store = ServerTotals(KeyValueServer(args.client), args.keyspace)
    else:
        store = open_totals_store(spark, args.store)
    changes = Changelog(spark, args.changelog)
    skipped = open_changelog_dead_letters(spark, args.skipped)
    batching = Batching(_flush_interval(args))
    start_store_sync(
        changes, store, skipped, args.progress, batching
    ).awaitTermination()


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land topics as typed tables whose columns come from the messages' own schemas."""
    tables = LandingTables(spark, _log(spark, args.log, args.topics), args.home)
    tables.start(_batching(args)).awaitTermination()


def flow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish what is new in a table of settled rounds, and fill all three sinks from it."""
    whole = RoundPipeline(spark, args.home, args.namespace)
    print(whole.run(_read_settled_rounds(spark, args), args.max_rows))
    whole.sinks.jobs.status().show(truncate=False)


def reset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Begin a flow anew, with an empty topic and without progress or totals."""
    _print_obsolete_folders(
        RoundPipeline(spark, args.home, args.namespace).reset(args.empty_targets)
    )


def configured_sinks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a sink for each configuration in a JSON file."""
    configs = parse_configs(Location(spark, args.specs).read_text())
    topics = sorted({topic for config in configs for topic in get_topics(config)})
    log = _log(spark, args.log, topics)
    sinks = ConfiguredSinks(
        spark, log, configs, args.home, _batching(args), args.client
    )
    sinks.jobs.start().wait().status().show(truncate=False)
    sinks.jobs.raise_on_failure()


def expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove old entries from the risk store."""
    store = KeyValueTable(spark, args.store)
    time_to_live = timedelta(hours=args.ttl_hours)
    print(
        expire_keys(store, args.pattern, time_to_live, args.as_of or utc_now()),
        "keys expired",
    )
    _print_obsolete_folders(store.superseded())


def _print_obsolete_folders(folders: Sequence[str]) -> None:
    for folder in folders:
        print("no longer needed:", folder)


def _ledger(spark: SparkSession, args: argparse.Namespace) -> JdbcLedger | TableLedger:
    if args.jdbc_url:
        return JdbcLedger(Database(spark, args.jdbc_url), args.ledger)
    return TableLedger(spark, args.ledger)


def _create_dead_letter_queue(
    spark: SparkSession, path: str | None
) -> DeadLetters | None:
    return DeadLetters(spark, path) if path else None


def _read_settled_rounds(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return FileSource(spark, args.source, TABLE_SCHEMAS["settled_rounds"]).read()


def _topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    if args.log.startswith(KAFKA_SCHEME):
        return KafkaTopic(
            spark, args.log.removeprefix(KAFKA_SCHEME), args.topic, args.journal
        )
    return FileTopic(spark, args.log, args.topic, args.partitions)


def _log(spark: SparkSession, address: str, topics: Sequence[str]) -> Source:
    if address.startswith(KAFKA_SCHEME):
        return KafkaTopic(spark, address.removeprefix(KAFKA_SCHEME), ",".join(topics))
    return open_log(spark, address, topics)


def _run_sink(
    spark: SparkSession, args: argparse.Namespace, start: Callable[..., StreamingQuery]
) -> None:
    """Run a sink to its end, given a function that lacks only its log, progress and batching."""
    log = _log(spark, args.log, args.topics)
    batching = _batching(args)
    steps = build_steps(args.transforms)
    start = partial(start, TransformedLog(log, steps), progress=args.progress)
    if not (
        isinstance(log, FileBacked) and batching.min_rows and batching.flush_interval
    ):
        start(batching=batching).awaitTermination()
        return
    flush = partial(
        start, batching=replace(batching, flush_interval=None, min_rows=None)
    )
    with FlushWatcher(
        log, flush, FlushRule(batching.min_rows, batching.flush_interval)
    ) as watcher:
        watcher.await_end()


def _flush_interval(args: argparse.Namespace) -> timedelta | None:
    return None if args.flush_seconds is None else timedelta(seconds=args.flush_seconds)


def _batching(args: argparse.Namespace) -> Batching:
    return Batching(_flush_interval(args), args.max_bytes, args.max_rows, args.min_rows)


def _add_client_option(add_argument: Callable[..., object]) -> None:
    explanation = (
        "a function that connects to a key-value server and returns its client"
    )
    add_argument(
        "--client", type=resolve_name, metavar="MODULE:FUNCTION", help=explanation
    )


def _add_store_options(command: argparse.ArgumentParser, keyspace: str) -> None:
    target = command.add_mutually_exclusive_group(required=True)
    target.add_argument("--store", help="the store's folder")
    _add_client_option(target.add_argument)
    command.add_argument("--keyspace", default=keyspace)


def _add_sink_options(command: argparse.ArgumentParser) -> None:
    _add_log_options(command)
    command.add_argument("--topics", nargs="+", default=[ROUND_TOPIC])
    command.add_argument(
        "--transforms", type=json.loads, help="a JSON array of steps to apply"
    )
    command.add_argument(
        "--progress", required=True, help="the job's own checkpoint folder"
    )


def _add_log_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--log", required=True, help=f"a log folder or {KAFKA_SCHEME}host:port"
    )
    command.add_argument(
        "--flush-seconds", type=float, help="keep running, with this interval"
    )
    command.add_argument(
        "--max-bytes", type=int, help="cap on a batch from a log folder"
    )
    command.add_argument(
        "--max-rows", type=int, help="cap for a broker, or for the ledger"
    )
    command.add_argument(
        "--min-rows", type=int, help="flush early once this many records wait"
    )


def _add_topic_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--log", required=True, help=f"a log folder or {KAFKA_SCHEME}host:port"
    )
    _add_target_topic_options(command, ROUND_TOPIC)


def _add_target_topic_options(command: argparse.ArgumentParser, topic: str) -> None:
    command.add_argument("--topic", default=topic)
    command.add_argument("--partitions", type=int, default=DEFAULT_PARTITIONS)
    command.add_argument(
        "--journal", help="for a broker, the folder that keeps labels and cursors"
    )


def _add_publishing_commands(add: AddCommand) -> None:
    command = add(publish)
    _add_topic_options(command)
    command.add_argument(
        "--source", required=True, help="Parquet files of settled rounds"
    )
    command.add_argument(
        "--unsent", required=True, help="the folder for rows that can't be sent"
    )
    command.add_argument(
        "--label", help="names the write, so that repeating it adds nothing"
    )

    command = add(poll)
    _add_topic_options(command)
    command.add_argument(
        "--source", required=True, help="Parquet files, or a database table"
    )
    command.add_argument(
        "--jdbc-url", help="the database, if the source is a table of one"
    )
    command.add_argument(
        "--max-rows", type=int, help="publish about this many rows and stop"
    )

    command = add(ingest_folder)
    _add_topic_options(command)
    command.add_argument("--folder", required=True, help="where the files arrive")
    command.add_argument(
        "--progress", required=True, help="the job's own checkpoint folder"
    )

    command = add(flow)
    command.add_argument(
        "--source", required=True, help="Parquet files of settled rounds"
    )
    command.add_argument(
        "--home", required=True, help="the folder for the log and the sinks"
    )
    command.add_argument(
        "--namespace", default="slots", help="the ledger's catalog namespace"
    )
    command.add_argument(
        "--max-rows", type=int, help="publish about this many rows and stop"
    )

    command = add(reset)
    command.add_argument(
        "--home", required=True, help="the folder of the log and the sinks"
    )
    command.add_argument(
        "--namespace", default="slots", help="the ledger's catalog namespace"
    )
    command.add_argument(
        "--empty-targets", action="store_true", help="ledger and risk store too"
    )


def _add_sink_commands(add: AddCommand) -> None:
    command = add(ledger_sink)
    _add_sink_options(command)
    command.add_argument("--ledger", required=True, help="the table's name")
    command.add_argument(
        "--jdbc-url", help="the table's database, if it is not in the catalog"
    )
    command.add_argument(
        "--dead-letters", help="divert bad records here instead of failing"
    )

    command = add(risk_sink)
    _add_sink_options(command)
    _add_store_options(command, RISK_KEYSPACE)
    command.add_argument(
        "--skipped", help="divert unusable records here instead of failing"
    )
    command.add_argument("--layout", choices=LAYOUTS, default="string")
    command.add_argument(
        "--ttl-hours", type=float, help="let entries go once they are this old"
    )
    command.add_argument(
        "--reader-grace-seconds",
        type=float,
        default=600,
        help="how long merged files stay",
    )
    command.add_argument("--fields", nargs="+", help="the allow-list of round fields")

    command = add(netwin)
    _add_sink_options(command)
    command.add_argument("--changelog", required=True, help="the changelog's folder")
    command.add_argument("--skipped", help="the folder for records that don't count")

    command = add(netwin_topic)
    _add_sink_options(command)
    _add_target_topic_options(command, TOTALS_KEYSPACE)

    command = add(sync_totals)
    _add_store_options(command, TOTALS_KEYSPACE)
    command.add_argument("--changelog", required=True, help="the changelog's folder")
    command.add_argument(
        "--skipped", required=True, help="the folder for unreadable changes"
    )
    command.add_argument(
        "--progress", required=True, help="the job's own checkpoint folder"
    )
    command.add_argument(
        "--flush-seconds", type=float, help="keep running, with this interval"
    )

    command = add(land)
    _add_log_options(command)
    command.add_argument("--topics", nargs="+", default=[ROUND_TOPIC])
    command.add_argument(
        "--home", required=True, help="the folder for tables and progress"
    )

    command = add(configured_sinks)
    _add_log_options(command)
    _add_client_option(command.add_argument)
    command.add_argument(
        "--specs", required=True, help="a JSON array of configurations"
    )
    command.add_argument(
        "--home", required=True, help="the folder for targets and progress"
    )


def _add_other_commands(add: AddCommand) -> None:
    command = add(create_ledger)
    command.add_argument("--ledger", required=True, metavar="NAMESPACE.TABLE")
    place = command.add_mutually_exclusive_group(required=True)
    place.add_argument("--home", help="the namespace's folder")
    place.add_argument("--jdbc-url", help="the table's database")
    command.add_argument(
        "--history", help="in the catalog, a Parquet export of earlier rounds"
    )

    command = add(add_column)
    command.add_argument("--ledger", required=True, help="the table's name")
    command.add_argument(
        "--jdbc-url", help="the table's database, if it is not in the catalog"
    )
    command.add_argument("--name", required=True)
    command.add_argument("--type", choices=SPARK_TYPES, default="string")
    command.add_argument("--max-length", type=int)
    command.add_argument(
        "--default", required=True, help="the value that stored rows take"
    )
    command.add_argument(
        "--after", default=ROUND_COLUMNS[-1], help="the column that it follows"
    )

    command = add(expire)
    command.add_argument("--store", required=True, help="the store's folder")
    command.add_argument("--pattern", default=f"{RISK_KEYSPACE}:*")
    command.add_argument("--ttl-hours", type=float, default=24)
    command.add_argument(
        "--as-of", type=datetime.fromisoformat, help="a UTC time; else now"
    )

    jobs = all_jobs()
    listing = "\n".join(
        f"  {name}: {_get_docstring_summary(job)}" for name, job in jobs.items()
    )
    command = add(
        run_job,
        epilog=f"jobs:\n{listing}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    command.add_argument("job", choices=jobs, metavar="job")
    command.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    command.add_argument(
        "--out", help="a new folder for the result; else its top is shown"
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. It leaves the one to call in `command`."""
    parser = argparse.ArgumentParser(prog="spinledger")
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(function, **options) -> argparse.ArgumentParser:
        name = function.__name__.replace("_", "-")
        summary = _get_docstring_summary(function)
        command = commands.add_parser(
            name, help=summary, description=summary, **options
        )
        command.set_defaults(command=function)
        return command

    _add_publishing_commands(add)
    _add_sink_commands(add)
    _add_other_commands(add)
    return parser


def _get_docstring_summary(function) -> str:
    return inspect.getdoc(function).splitlines()[0]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, start a session and run the command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    try:
        args.command(build_session(args.master, settings), args)
    except (MissingLedgerError, JobFailedError, SpecError) as error:
        raise SystemExit(f"spinledger: {error}") from error
