"""The append-only ledger: one row per round, with amounts in cents."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import asdict
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.functions.times import round_day, utc_now
from spinledger.operators.constraints import apply_defaults
from spinledger.operators.frames import create_empty_df, union_all
from spinledger.operators.joins import semi_join_keys
from spinledger.operators.primary_key import lookup_rounds_by_key
from spinledger.schema import (
    ROUND_FIELDS,
    ROUND_KEY,
    TIMESTAMP_NTZ,
    Field,
    ledger_schema,
)
from spinledger.sources.storage import Location
from spinledger.sources.tables import MAX_COMMITS, AppendTable
from spinledger.workspace import unique_name

_DEFINITION_PROPERTY = "spinledger.definition"
_HISTORY = "history"
_IDENTIFIER_PATTERN = re.compile(r"\w+(\.\w+)*", re.ASCII)


class MissingLedgerError(LookupError):
    """Raised when the target table does not exist. Sinks never create it."""


class Ledger(Protocol):
    """The interface that a sink requires of its target table."""

    def fields(self) -> Sequence[Field]:
        """Return the columns in order. Raises `MissingLedgerError` if the table is missing."""

    def read(self) -> DataFrame:
        """Read all stored rounds."""

    def stored_among(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rounds whose `round_id` is in `keys_df`."""

    def append(self, df: DataFrame) -> None:
        """Append rounds whose keys are known to be new."""


def _sql_string_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def validate_identifier(name: str) -> str:
    """Check that a table or column name is safe to interpolate into SQL, and return it."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} may hold only letters, digits and underscores")
    return name


def _default_text(field: Field) -> str | None:
    if field.default is None or isinstance(field.default, str):
        return field.default
    return json.dumps(field.default)


def _column_ddl(field: Field) -> str:
    ddl = f"{validate_identifier(field.name)} {field.ledger_type}"
    if field.default is None:
        return ddl
    return f"{ddl} DEFAULT CAST({_sql_string_literal(_default_text(field))} AS {field.ledger_type})"


class TableLedger:
    """A ledger stored as a Parquet table in the Spark catalog.

    Parquet tables don't enforce key, length or NOT NULL constraints, and always add new columns
    last. The constraints and column order are therefore stored in a table property and enforced
    by the sinks. Inserts are partitioned by ingestion date, with a compact index for key lookups.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = validate_identifier(name)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        base_path: str,
        history_path: str | None = None,
    ) -> TableLedger:
        """Create `<namespace>.<table>` and its namespace at `base_path` if they don't exist.

        `history_path` points to a Parquet export of historical rounds, which become part of the
        ledger in place to avoid a copy. Only their keys are read, once, to build the index.
        """
        ledger = cls(spark, name)
        namespace, table = name.rsplit(".", 1)
        # The catalog would resolve a relative path against its warehouse directory.
        base_path = Location(spark, base_path).absolute().path
        table_dir = Location(spark, base_path) / table
        definition = {
            "fields": [asdict(field) for field in ROUND_FIELDS],
            "path": table_dir.path,
            "history": history_path and Location(spark, history_path).absolute().path,
        }
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_sql_string_literal(base_path)}"
        )
        table_dir.make_folder()
        if history_path and not (index := _KeyIndex(spark, table_dir.path)).writes():
            index.add(
                _read_history(spark, history_path), _HISTORY, round_day(), _HISTORY
            )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(map(_column_ddl, ROUND_FIELDS))}) "
            f"USING parquet OPTIONS (recursiveFileLookup true) LOCATION {_sql_string_literal(table_dir.path)} "
            f"TBLPROPERTIES ('{_DEFINITION_PROPERTY}' = {_sql_string_literal(json.dumps(definition))})"
        )
        return ledger

    def _definition(self) -> dict:
        if not self.spark.catalog.tableExists(self.name):
            raise MissingLedgerError(f"the ledger table {self.name} does not exist")
        property_df = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.name} ('{_DEFINITION_PROPERTY}')"
        )
        return json.loads(property_df.first()["value"])

    def fields(self) -> Sequence[Field]:
        """Return the table's columns in order."""
        return tuple(Field(**field) for field in self._definition()["fields"])

    def read(self) -> DataFrame:
        """Read all stored rounds."""
        definition = self._definition()
        fields = [Field(**field) for field in definition["fields"]]
        self.spark.catalog.refreshTable(self.name)
        rounds_df = self.spark.table(self.name)
        if definition["history"]:
            history_df = _read_history(self.spark, definition["history"])
            rounds_df = rounds_df.unionByName(apply_defaults(history_df, fields))
        return rounds_df.select(*(field.name for field in fields))

    def stored_among(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rounds whose `round_id` is in `keys_df`.

        `keys_df` must be cheap to recompute. The key index prunes the read to the parts of the
        ledger that may contain a match. New keys therefore cost only an index scan, with no
        stored rounds read or shuffled.
        """
        definition = self._definition()
        fields = [Field(**field) for field in definition["fields"]]
        candidate_parts = _KeyIndex(self.spark, definition["path"]).parts_with(keys_df)
        if not candidate_parts:
            return create_empty_df(self.spark, ledger_schema(fields))
        part_dfs = []
        if days := candidate_parts.pop(_HISTORY, None):
            history_df = _read_history(self.spark, definition["history"])
            part_dfs.append(history_df.where(_round_time_between(min(days), max(days))))
        for day, labels in candidate_parts.items():
            inserts = _DailyInserts(self.spark, definition["path"], day, fields)
            part_dfs.append(
                inserts.read([w for w in inserts.writes() if w.label in labels])
            )
        rounds_df = union_all(
            [create_empty_df(self.spark, ledger_schema(fields)), *part_dfs]
        )
        return lookup_rounds_by_key(
            rounds_df.select(*map(_stored_or_default, fields)), keys_df
        )

    def append(self, df: DataFrame) -> None:
        """Atomically append rounds whose keys are known to be new."""
        definition = self._definition()
        fields = [Field(**field) for field in definition["fields"]]
        inserts = _DailyInserts(
            self.spark, definition["path"], utc_now().date().isoformat(), fields
        )
        inserts.append(df, unique_name("insert"))

    def add_column(self, field: Field, after: str) -> None:
        """Add a required column. Existing rows get its default without being rewritten.

        This is idempotent, and rerunning it completes an interrupted schema change.
        """
        definition = self._definition()
        column_names = [existing["name"] for existing in definition["fields"]]
        if not is_column_new(field, self.fields()):
            return
        definition["fields"].insert(column_names.index(after) + 1, asdict(field))
        if field.name not in self.spark.table(self.name).columns:
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMN {_column_ddl(field)}")
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES "
            f"('{_DEFINITION_PROPERTY}' = {_sql_string_literal(json.dumps(definition))})"
        )

    def describe(self) -> DataFrame:
        """Return one row per column with its type, constraints and non-null count."""
        return describe_ledger(self)


def describe_ledger(ledger: Ledger) -> DataFrame:
    """Return one row per column with its type, constraints and non-null count."""
    rounds_df = ledger.read()
    stored_types = dict(rounds_df.dtypes)
    column_stats = [
        F.struct(
            F.lit(position).alias("column_no"),
            F.lit(field.name).alias("column_name"),
            F.lit(stored_types[field.name]).alias("data_type"),
            F.lit(field.max_length).cast("int").alias("max_length"),
            F.lit(True).alias("is_required"),
            F.lit(field.name == ROUND_KEY).alias("is_key"),
            F.lit(_default_text(field)).cast("string").alias("default_text"),
            F.count(field.name).alias("n_rows"),
        )
        for position, field in enumerate(ledger.fields(), start=1)
    ]
    return rounds_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def is_column_new(field: Field, fields: Sequence[Field]) -> bool:
    """Return whether `field` still needs to be added to `fields`.

    Raises `ValueError` if it conflicts with an existing column, or is new and has no default.
    """
    if field in fields:
        return False
    if any(existing.name == field.name for existing in fields):
        raise ValueError(f"the ledger already has another column {field.name}")
    if field.default is None:
        raise ValueError(f"{field.name} needs a default for the rows that are stored")
    return True


def _read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ledger_schema()).parquet(path)


def _round_time_between(first_day: str, last_day: str) -> Column:
    start, end = (
        F.lit(t).cast(TIMESTAMP_NTZ) for t in (first_day, f"{last_day} 23:59:59.999999")
    )
    return F.col("round_time").between(start, end)


def _stored_or_default(field: Field) -> Column:
    """Fill nulls with the column's default, since older files may predate the column."""
    return F.coalesce(field.name, F.lit(field.default).cast(field.ledger_type)).alias(
        field.name
    )


class _KeyIndex(AppendTable):
    """An index from each round's key hash to its location, using about eight bytes per round.

    For inserted rounds, `area` is the ingestion date and `part` is the insert's label. For
    historical rounds, `area` is "history" and `part` is the round's date.
    """

    def __init__(self, spark: SparkSession, ledger_path: str):
        schema = "key_hash bigint, area string, part string"
        super().__init__(spark, f"{ledger_path}/_keys", schema, MAX_COMMITS)

    def add(self, rounds_df: DataFrame, area: str, part: Column, label: str) -> None:
        """Add an index entry for each round."""
        entries_df = rounds_df.select(
            F.xxhash64(ROUND_KEY), F.lit(area), part.cast("string")
        )
        self.append(entries_df.toDF(*self.columns), label)

    def parts_with(self, keys_df: DataFrame) -> dict[str, list[str]]:
        """Return the parts that may contain any of the keys, grouped by area."""
        if not (writes := self.writes()):
            return {}
        matched_df = semi_join_keys(
            self.read(writes), keys_df.select(F.xxhash64(ROUND_KEY).alias("key_hash"))
        )
        return dict(matched_df.groupBy("area").agg(F.collect_set("part")).collect())


class _DailyInserts(AppendTable):
    """One day's inserts. Each is indexed before commit, as orphaned index entries are harmless."""

    def __init__(
        self, spark: SparkSession, ledger_path: str, day: str, fields: Sequence[Field]
    ):
        super().__init__(spark, f"{ledger_path}/{day}", ledger_schema(fields))
        self._index = _KeyIndex(spark, ledger_path)
        self._day = day

    def _before_commit(self, staging_dir: Location, label: str) -> None:
        rounds_df = self.spark.read.schema(self.schema).parquet(staging_dir.path)
        self._index.add(rounds_df, self._day, F.lit(label), label)
