"""Sink job configuration, validated before any data is written."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Any

from spinledger.functions.keys import TOPIC_PLACEHOLDER
from spinledger.operators.risk_entries import RISK_KEYSPACE
from spinledger.operators.steps import SpecError, Step, build_steps
from spinledger.schema import ROUND_KEY
from spinledger.sources.base import Batching
from spinledger.sources.jdbc import DEFAULT_BATCH_ROWS, DEFAULT_CONNECTIONS
from spinledger.streaming.retry import DEFAULT_RETRY, RetryPolicy
from spinledger.streaming.risk_sink import LAYOUTS

# Settings common to all sinks, followed by those specific to each sink type.
_COMMON_SETTINGS = (
    "spec_name",
    "topics",
    "sink",
    "transforms",
    "on_error",
    "tasks",
    "batch_rows",
    "max_bytes",
    "flush_seconds",
    "retries",
    "retry_seconds",
)
SINK_SETTINGS = {
    "files": ("target_format",),
    "ledger": ("table", "key_field", "jdbc_url"),
    "risk": ("key_prefix", "layout"),
}


def get_topics(config: Mapping[str, Any]) -> list[str]:
    """Return the configured topic names, deduplicated and sorted."""
    topics = config.get("topics")
    names = topics.split(",") if isinstance(topics, str) else []
    return sorted({name.strip(" ") for name in names})


@dataclass(frozen=True)
class SinkSpec:
    """A validated sink configuration.

    An invalid record fails the job unless `diverts` is true. For database and key-value sinks,
    `tasks` limits the number of connections and `batch_rows` limits the rows per write. File sinks
    use one task per partition of the batch.
    """

    name: str
    topics: Sequence[str]
    sink: str
    steps: Sequence[Step]
    diverts: bool
    tasks: int
    batch_rows: int
    batching: Mapping[str, Any]
    retry: RetryPolicy
    target_format: str
    table: str | None
    jdbc_url: str | None
    keyspace: str
    layout: str

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> SinkSpec:
        """Parse `config`, treating null values as unset. Raise `SpecError` if it is invalid."""
        settings = _Settings(
            {name: value for name, value in config.items() if value is not None}
        )
        sink = settings.choice("sink", SINK_SETTINGS)
        if unknown_keys := set(settings.values) - {
            *_COMMON_SETTINGS,
            *SINK_SETTINGS[sink],
        }:
            raise SpecError(f"a {sink} sink takes no {', '.join(sorted(unknown_keys))}")
        if not get_topics(config) or (sink == "ledger" and not settings.text("table")):
            raise SpecError("a sink needs topics, and a ledger sink a table")
        settings.choice("key_field", [ROUND_KEY])
        prefix = settings.text("key_prefix", f"{RISK_KEYSPACE}:")
        if not prefix.endswith(":"):
            raise SpecError("key_prefix must end with a colon")
        flush_seconds = settings.number(
            "flush_seconds", None, least=0, kinds=(int, float)
        )
        batching = {
            "max_bytes": settings.number("max_bytes", None),
            "flush_interval": (
                None if flush_seconds is None else timedelta(seconds=flush_seconds)
            ),
        }
        return cls(
            name=settings.text("spec_name"),
            topics=get_topics(config),
            sink=sink,
            steps=build_steps(settings.values.get("transforms")),
            diverts=settings.choice("on_error", ["fail", "divert"]) == "divert",
            tasks=settings.number("tasks", DEFAULT_CONNECTIONS),
            batch_rows=settings.number("batch_rows", DEFAULT_BATCH_ROWS),
            batching={
                name: value for name, value in batching.items() if value is not None
            },
            retry=RetryPolicy(
                settings.number("retries", DEFAULT_RETRY.retries, least=0),
                settings.number(
                    "retry_seconds", DEFAULT_RETRY.backoff_seconds, 0, (int, float)
                ),
            ),
            target_format=settings.text("target_format", TOPIC_PLACEHOLDER),
            table=settings.text("table"),
            jdbc_url=settings.text("jdbc_url"),
            keyspace=prefix.removesuffix(":"),
            layout=settings.choice("layout", LAYOUTS),
        )

    def batching_within(self, defaults: Batching) -> Batching:
        """Return `defaults` with the configured batching overrides applied."""
        return replace(defaults, **self.batching)


@dataclass(frozen=True)
class _Settings:
    values: Mapping[str, Any]

    def text(self, name: str, default: str | None = None) -> str | None:
        """Return a setting that must be a string."""
        if not isinstance(self.values.get(name, ""), str):
            raise SpecError(f"{name} must be text")
        return self.values.get(name, default)

    def choice(self, name: str, choices: Collection[str]) -> str:
        """Return a setting that must be one of `choices`, defaulting to the first."""
        value = self.text(name, next(iter(choices)))
        if value not in choices:
            raise SpecError(f"{name} must be one of {', '.join(choices)}")
        return value

    def number(
        self, name: str, default: Any, least: int = 1, kinds: tuple = (int,)
    ) -> Any:
        """Return a numeric setting that must have a type in `kinds` and be >= `least`."""
        value = self.values.get(name)
        if value is not None and not (type(value) in kinds and value >= least):
            raise SpecError(f"{name} must be a number from {least} on")
        return default if value is None else value
