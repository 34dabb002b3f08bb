"""End-to-end pipeline that fans out one topic to the ledger, risk store and running totals."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.functions.keys import game_of_key, player_of_key
from spinledger.functions.money import round_for_report, round_net
from spinledger.operators.decode import decode_with_schema
from spinledger.operators.frames import union_all
from spinledger.operators.netwin import KEY
from spinledger.operators.risk_entries import RISK_KEYSPACE, parse_string_entries
from spinledger.schema import MONEY_TOTAL, ROUND_TOPIC, round_fields
from spinledger.sources.base import CATCH_UP, Batching, Source
from spinledger.sources.generations import Generations
from spinledger.sources.key_value import KeyValueServer, KeyValueTable
from spinledger.sources.ledger import Ledger, TableLedger, validate_identifier
from spinledger.sources.storage import Location
from spinledger.sources.tables import DeadLetters
from spinledger.sources.topics import FileTopic
from spinledger.streaming.jobs import JobGroup
from spinledger.streaming.ledger_sink import start_ledger_sink
from spinledger.streaming.netwin import (
    TOTALS_KEYSPACE,
    Changelog,
    ServerTotals,
    open_changelog_dead_letters,
    start_netwin_changelog,
    start_store_sync,
)
from spinledger.streaming.publisher import (
    PublishReport,
    read_next_batch,
    publish_rounds,
    open_publish_dead_letters,
)
from spinledger.streaming.risk_sink import start_risk_sink
from spinledger.workspace import unique_name


class RoundSinks:
    """The ledger, risk and netwin sinks of a log, exposed as `jobs`.

    Each has its own target and checkpoint under `home`, so it can lag, fail and restart
    independently. Pass `risk_store` to use a store that outlives that directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        log: Source,
        ledger: Ledger,
        home: str,
        batching: Batching = CATCH_UP,
        risk_store: KeyValueTable | None = None,
    ):
        self.ledger = ledger
        self.risk_store = risk_store or KeyValueTable(spark, f"{home}/risk_store")
        self.changelog = Changelog(spark, f"{home}/netwin_changes")
        self.dead_letters = DeadLetters(spark, f"{home}/dead_letters/ledger")
        self.risk_skips = DeadLetters(spark, f"{home}/dead_letters/risk")
        job_factories = {
            "ledger": partial(
                start_ledger_sink, log, ledger, dead_letters=self.dead_letters
            ),
            "risk": partial(start_risk_sink, log, self.risk_store, self.risk_skips),
            "netwin": partial(start_netwin_changelog, log, self.changelog),
        }
        self.jobs = _build_job_group(spark, job_factories, home, batching)

    def by_player(self) -> DataFrame:
        """Return the entry count and net total per sink and player."""
        risk_df = parse_string_entries(
            self.risk_store.read(), round_fields("player_id", "bet_amount", "net_win")
        )
        entries_by_sink = {
            "ledger": self.ledger.read().select("player_id", round_net()),
            "risk": risk_df.select("player_id", round_net()),
            "netwin": self.changelog.totals().select(player_of_key(KEY), "net_win"),
        }
        return union_all(
            df.toDF("player_id", "net")
            .groupBy(F.lit(sink).alias("sink"), "player_id")
            .agg(
                F.count("*").alias("n_entries"),
                round_for_report(F.sum("net").cast("double")).alias("net"),
            )
            for sink, df in entries_by_sink.items()
        )


def build_server_sink_jobs(
    spark: SparkSession,
    log: Source,
    changelog: Source,
    server: KeyValueServer,
    home: str,
    risk_keyspace: str = RISK_KEYSPACE,
    totals_keyspace: str = TOTALS_KEYSPACE,
    batching: Batching = CATCH_UP,
) -> JobGroup:
    """Build the risk and totals jobs, which sync a log and a changelog to a key-value server.

    Their checkpoints and dead-letter tables are stored under `home`.
    """
    risk_dead_letters = DeadLetters(spark, f"{home}/dead_letters/risk")
    totals_store = ServerTotals(server, totals_keyspace)
    totals_dead_letters = open_changelog_dead_letters(
        spark, f"{home}/dead_letters/totals"
    )
    job_factories = {
        "risk": partial(
            start_risk_sink, log, server, risk_dead_letters, keyspace=risk_keyspace
        ),
        "totals": partial(
            start_store_sync, changelog, totals_store, totals_dead_letters
        ),
    }
    return _build_job_group(spark, job_factories, home, batching)


def _build_job_group(
    spark: SparkSession,
    job_factories: Mapping[str, partial],
    home: str,
    batching: Batching,
) -> JobGroup:
    jobs = {
        name: partial(factory, progress=f"{home}/progress/{name}", batching=batching)
        for name, factory in job_factories.items()
    }
    return JobGroup(spark, jobs)


class RoundPipeline:
    """A pipeline from a source table through a topic to the three sinks, stored under `home`.

    The constructor creates the topic and the ledger if they do not exist, so a new instance with
    the same `home` resumes where the previous one stopped.
    """

    def __init__(self, spark: SparkSession, home: str, namespace: str):
        self._spark = spark
        self._ledger_name = validate_identifier(f"{namespace}.{ROUND_TOPIC}")
        self._streams = Generations(Location(spark, f"{home}/stream"))
        self._ledgers = Generations(Location(spark, f"{home}/ledger"))
        self._risk_store = KeyValueTable(spark, f"{home}/risk_store")
        self._register()

    def _register(self) -> None:
        spark = self._spark
        home = self._streams.current().path
        self.topic = FileTopic(spark, f"{home}/log", ROUND_TOPIC)
        self.unsent = open_publish_dead_letters(spark, f"{home}/dead_letters/publisher")
        ledger = TableLedger.create(
            spark, self._ledger_name, self._ledgers.current().path
        )
        self.sinks = RoundSinks(
            spark, self.topic, ledger, home, risk_store=self._risk_store
        )

    def reset(self, empty_targets: bool = False) -> list[str]:
        """Stop the sinks and recreate them on an empty topic, with no checkpoints or totals.

        The ledger and the risk store keep their data unless `empty_targets` is set. Every step is
        atomic, so an interrupted reset is safe to retry. Obsolete directories written by this run
        are deleted. Those left by earlier runs are returned for the caller to clean up.
        """
        self.sinks.jobs.stop()
        self._streams.advance()
        if empty_targets:
            self._risk_store.clear()
            self._spark.sql(f"DROP TABLE IF EXISTS {self._ledger_name}")
            self._ledgers.advance()
        self._register()
        stores = (self._streams, self._ledgers, self._risk_store)
        return [folder for store in stores for folder in store.superseded()]

    def catch_up(self) -> None:
        """Run all three sinks until they have consumed the topic's backlog."""
        self.sinks.jobs.start("ledger", "risk", "netwin").wait().raise_on_failure()

    def run(
        self, settled_rounds: DataFrame, max_rows: int | None = None
    ) -> PublishReport:
        """Publish new rows, up to roughly `max_rows` if set, and wait for the sinks to catch up."""
        report = PublishReport(sent=0, acked=0, failed=0)
        if batch := read_next_batch(settled_rounds, self.topic, max_rows):
            df, metadata = batch
            report = publish_rounds(
                df, self.topic, self.unsent, unique_name("flow"), metadata
            )
        self.catch_up()
        return report

    def by_game(self) -> DataFrame:
        """Summarize the contents of the log and each sink per published game."""
        game_fields = round_fields("game_code")
        sinks = self.sinks
        combined_df = union_all(
            [
                decode_with_schema(self.topic.read(), game_fields).selectExpr(
                    "game_code", "1 AS message"
                ),
                sinks.ledger.read().select(
                    "game_code", round_net().alias("ledger_net")
                ),
                parse_string_entries(sinks.risk_store.read(), game_fields).selectExpr(
                    "game_code", "1 AS entry"
                ),
                sinks.changelog.totals().select(
                    game_of_key(KEY).alias("game_code"), "net_win"
                ),
            ]
        )
        return combined_df.groupBy("game_code").agg(
            F.count("message").alias("n_published"),
            F.count("ledger_net").alias("n_ledger"),
            F.zeroifnull(F.sum("ledger_net")).cast(MONEY_TOTAL).alias("ledger_net"),
            F.count("entry").alias("n_risk"),
            F.count("net_win").alias("n_totals"),
            F.count_if(round_for_report("net_win") > 0).alias("n_ahead"),
        )
