"""Schemas for rounds, log records, store entries and the changelog of totals."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"
TIMESTAMP_NTZ = "timestamp_ntz"

# Maps the type names in a message's embedded schema to Spark types.
SPARK_TYPES = {
    "string": "string",
    "int64": "bigint",
    "double": "double",
    "boolean": "boolean",
}


@dataclass(frozen=True)
class Field:
    """A non-nullable record field. It may be omitted only if it has a default."""

    name: str
    wire_type: str
    ledger_type: str
    max_length: int | None = None
    default: str | int | float | bool | None = None

    @property
    def spark_type(self) -> str:
        """The Spark type corresponding to the field's wire type."""
        return SPARK_TYPES[self.wire_type]


# The twelve fields of a settled round. `net_win` is the gross payout, including any jackpot.
ROUND_FIELDS = (
    Field("round_id", "string", "string", max_length=64),
    Field("player_id", "int64", "bigint"),
    Field("agent_id", "int64", "bigint"),
    Field("game_code", "string", "string", max_length=32),
    Field("bet_amount", "double", MONEY),
    Field("net_win", "double", MONEY),
    Field("currency", "string", "string", max_length=10),
    Field("balance_before", "double", MONEY),
    Field("balance_after", "double", MONEY),
    Field("is_free_spin", "boolean", "boolean", default=False),
    Field("jackpot_win", "double", MONEY, default=0),
    Field("round_time", "string", TIMESTAMP_NTZ),
)
ROUND_COLUMNS = tuple(field.name for field in ROUND_FIELDS)
ROUND_KEY = "round_id"
ROUND_SCHEMA_NAME = "SlotRound"
ROUND_TOPIC = "slot_rounds"

LOG_SCHEMA = (
    "topic string, partition_id bigint, log_offset bigint, log_time timestamp_ntz, "
    "msg_key binary, msg_value binary"
)
DEAD_LETTER_SCHEMA = f"{LOG_SCHEMA}, reason string"
PARTITION_COLUMNS = ("topic", "partition_id")
POSITION_COLUMNS = (*PARTITION_COLUMNS, "log_offset")
LOG_ORDER = ("log_time", *POSITION_COLUMNS)
LOG_COLUMNS = (*POSITION_COLUMNS, "log_time", "msg_key", "msg_value")

HASH_TYPE = "array<struct<field_name string, field_text string>>"
ENTRY_SCHEMA = f"store_key string, string_value string, hash_value {HASH_TYPE}, written_at timestamp_ntz"
CHANGE_SCHEMA = "change_seq bigint, player_game_key string, total_json string, changed_at timestamp_ntz"


def round_fields(*names: str) -> tuple[Field, ...]:
    """Return the named round fields in the given order."""
    fields_by_name = {field.name: field for field in ROUND_FIELDS}
    return tuple(fields_by_name[name] for name in names)


def wire_schema(fields: Iterable[Field] = ROUND_FIELDS) -> str:
    """Return the DDL schema for `fields` using the Spark equivalents of their wire types."""
    return ", ".join(f"{field.name} {field.spark_type}" for field in fields)


def ledger_schema(fields: Iterable[Field] = ROUND_FIELDS) -> str:
    """Return the DDL schema for `fields` using their ledger types."""
    return ", ".join(f"{field.name} {field.ledger_type}" for field in fields)
