"""JDBC access to relational databases, for storing the ledger and reading rounds."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.schema import (
    ROUND_FIELDS,
    ROUND_KEY,
    TIMESTAMP_NTZ,
    Field,
    round_fields,
)
from spinledger.sources.ledger import (
    MissingLedgerError,
    validate_identifier,
    describe_ledger,
    is_column_new,
)
from spinledger.workspace import reliable_checkpoint

DEFAULT_BATCH_ROWS = 2000
DEFAULT_CONNECTIONS = 6

# VARCHAR length for string columns that don't specify one.
DEFAULT_TEXT_LENGTH = 255

# Maps java.sql.Types codes to (wire type, ledger type). Other types are treated as strings.
_JDBC_TYPES = {
    -7: ("boolean", "boolean"),
    -5: ("int64", "bigint"),
    2: ("double", "decimal({},{})"),
    3: ("double", "decimal({},{})"),
    4: ("int64", "int"),
    8: ("double", "double"),
    16: ("boolean", "boolean"),
    93: ("string", TIMESTAMP_NTZ),
}
_DEFAULT_VALUE_PARSERS = {
    "string": lambda text: text.removeprefix("'").removesuffix("'").replace("''", "'"),
    "int64": int,
    "double": json.loads,
    "boolean": lambda text: text.lower() in ("true", "1"),
}


@dataclass(frozen=True)
class Database:
    """A JDBC database, with batch size and connection limits so a cluster can't overload it."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_rows: int = DEFAULT_BATCH_ROWS
    connections: int = DEFAULT_CONNECTIONS

    def read(self, table: str, split_by: str, above: int | None = None) -> DataFrame:
        """Read a table in parallel, range-partitioned on a numeric column, with filter pushdown.

        Incremental reads should pass their cursor as `above`, or all new rows end up in the last
        partition.
        """
        query = f"(SELECT MIN({split_by}) AS low, MAX({split_by}) AS high FROM {table}) bounds"
        lower, upper = (
            bound or 0 for bound in self._reader().jdbc(self.url, query).first()
        )
        if above is not None:
            lower = min(above, upper)
        df = self._reader().jdbc(
            self.url, table, split_by, lower, upper, self.connections
        )
        return _lowercase_columns(
            df if above is None else df.where(F.col(split_by) > above)
        )

    def read_shards(self, query: str, predicates: Sequence[str]) -> DataFrame:
        """Read a query's result in parallel, using one connection per predicate."""
        df = self._reader().jdbc(
            self.url, f"({query}) shards", predicates=list(predicates)
        )
        return _lowercase_columns(df)

    def insert(self, df: DataFrame, table: str) -> None:
        """Insert in batches. Connections commit separately, so a failure can leave partial data."""
        writer = df.write.options(
            batchsize=self.batch_rows, numPartitions=self.connections
        )
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def execute(self, statement: str) -> None:
        """Execute a single SQL statement that returns no rows."""
        connection = self._connect()
        try:
            connection.createStatement().executeUpdate(statement)
        finally:
            connection.close()

    def columns(self, table: str) -> list[Field]:
        """Return a table's columns in order, or an empty list if the table is not found.

        The name is tried in uppercase, in lowercase and as given.
        """
        connection = self._connect()
        try:
            metadata = connection.getMetaData()
            catalog = connection.getCatalog()
            for candidate in dict.fromkeys([table.upper(), table.lower(), table]):
                schema, _, name = candidate.rpartition(".")
                result_set, fields = (
                    metadata.getColumns(catalog, schema or None, name, None),
                    [],
                )
                while result_set.next():
                    # JDBC treats an underscore in the name as a single-character wildcard.
                    if result_set.getString("TABLE_NAME") == name:
                        fields.append(_field_from_metadata(result_set))
                if fields:
                    return fields
            return []
        finally:
            connection.close()

    @property
    def is_mysql(self) -> bool:
        """Whether the database uses the MySQL dialect rather than standard SQL."""
        return self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))

    def column_ddl(self, column: Field) -> str:
        """Return the DDL for a NOT NULL column."""
        type_overrides = {
            "string": f"VARCHAR({column.max_length or DEFAULT_TEXT_LENGTH})",
            TIMESTAMP_NTZ: "DATETIME" if self.is_mysql else "TIMESTAMP",
        }
        sql_type = type_overrides.get(column.ledger_type, column.ledger_type)
        default = (
            ""
            if column.default is None
            else f" DEFAULT {self._literal(column.default)}"
        )
        return f"{validate_identifier(column.name)} {sql_type}{default} NOT NULL"

    def _literal(self, value: str | float | bool) -> str:
        if not isinstance(value, str):
            return json.dumps(value)
        text = value.replace("\\", "\\\\") if self.is_mysql else value
        return "'" + text.replace("'", "''") + "'"

    def _reader(self):
        return self.spark.read.options(preferTimestampNTZ="true", **self.properties)

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)
        return java.sql.DriverManager.getConnection(self.url, properties)


def _lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def _field_from_metadata(metadata) -> Field:
    """Build a `Field` from the current row of a JDBC `getColumns` result set."""
    size = metadata.getInt("COLUMN_SIZE")
    wire_type, ledger_type = _JDBC_TYPES.get(
        metadata.getInt("DATA_TYPE"), ("string", "string")
    )
    ledger_type = ledger_type.format(size, metadata.getInt("DECIMAL_DIGITS"))
    default = metadata.getString("COLUMN_DEF")
    if default is not None:
        default = (
            _DEFAULT_VALUE_PARSERS[wire_type](default) if default != "NULL" else None
        )
    name = metadata.getString("COLUMN_NAME")
    max_length = size if ledger_type == "string" else None
    return Field(name.lower(), wire_type, ledger_type, max_length, default)


@dataclass(frozen=True)
class JdbcLedger:
    """A ledger stored in a database table with `round_id` as its primary key.

    A small staging table, `<table>_probe`, holds each batch's keys. Once both tables exist, a
    sink needs no CREATE or DROP privileges.
    """

    database: Database
    table: str

    @classmethod
    def create(cls, database: Database, table: str) -> JdbcLedger:
        """Create the ledger and probe tables if they don't exist."""
        ledger = cls(database, validate_identifier(table))
        if not database.columns(table):
            columns_ddl = ", ".join(map(database.column_ddl, ROUND_FIELDS))
            database.execute(
                f"CREATE TABLE {table} ({columns_ddl}, PRIMARY KEY ({ROUND_KEY}))"
            )
        ledger._probe_table()
        return ledger

    def _probe_table(self) -> str:
        probe_table, (key,) = validate_identifier(f"{self.table}_probe"), round_fields(
            ROUND_KEY
        )
        if not self.database.columns(probe_table):
            columns_ddl = f"{self.database.column_ddl(key)}, shard INT"
            self.database.execute(f"CREATE TABLE {probe_table} ({columns_ddl})")
        return probe_table

    def fields(self) -> Sequence[Field]:
        """Return the table's columns in order, from the database metadata."""
        if not (columns := self.database.columns(self.table)):
            raise MissingLedgerError(f"the ledger table {self.table} does not exist")
        return columns

    def add_column(self, column: Field, after: str) -> None:
        """Idempotently add a NOT NULL column, backfilling existing rows with its default.

        `after` applies only to the MySQL dialect; standard SQL always adds the column last.
        """
        if column.ledger_type == "string":
            column = replace(
                column, max_length=column.max_length or DEFAULT_TEXT_LENGTH
            )
        if is_column_new(column, self.fields()):
            position = (
                f" AFTER {validate_identifier(after)}" if self.database.is_mysql else ""
            )
            definition = self.database.column_ddl(column)
            self.database.execute(
                f"ALTER TABLE {self.table} ADD COLUMN {definition}{position}"
            )

    def describe(self) -> DataFrame:
        """Return one row per column with its type, constraints and non-null count."""
        return describe_ledger(self)

    def read(self) -> DataFrame:
        """Read all stored rounds."""
        column_names = [column.name for column in self.fields()]
        return self.database.read(self.table, split_by="agent_id").select(*column_names)

    def stored_among(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rounds whose `round_id` is in `keys_df`.

        The keys overwrite the previous batch's in the probe table, and the database joins them
        on the ledger's primary key, so the cost scales with batch size rather than ledger size.
        """
        select_list = ", ".join(f"kept.{column.name}" for column in self.fields())
        database = self.database
        probe_table = self._probe_table()
        shard = F.pmod(F.hash(ROUND_KEY), F.lit(database.connections)).alias("shard")
        database.execute(f"DELETE FROM {probe_table}")
        database.insert(keys_df.distinct().select(ROUND_KEY, shard), probe_table)
        matched_df = database.read_shards(
            f"SELECT {select_list}, probe.shard FROM {probe_table} probe "
            f"JOIN {self.table} kept ON kept.{ROUND_KEY} = probe.{ROUND_KEY}",
            [f"shard = {shard_id}" for shard_id in range(database.connections)],
        )
        return reliable_checkpoint(matched_df.drop("shard"))

    def append(self, df: DataFrame) -> None:
        """Insert rounds whose keys are known to be new. Never creates a missing table."""
        self.database.insert(
            df.select(*(column.name for column in self.fields())), self.table
        )
