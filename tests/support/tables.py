"""Helpers that build DataFrames, data directories and streaming file sources from dict rows."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinledger.sources.dataset import TABLE_SCHEMAS, table_path
from spinledger.sources.files import FileSource
from tests.support.by_hand import to_ledger_values
from tests.support.messages import START, make_round


def _as_arrow(name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def make_table_df(spark, name: str, rows):
    """Create a DataFrame with the named table's schema. Omitted values are null."""
    return spark.createDataFrame(_as_arrow(name, rows), TABLE_SCHEMAS[name])


def write_data_dir(folder: Path, **tables) -> str:
    """Write every table to a data directory as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(_as_arrow(name, tables.get(name, ())), table_path(folder, name))
    return str(folder)


def read_rows(data_dir, name: str) -> list[dict]:
    """Read a table from a data directory as a list of dicts."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def ledger_row(**overrides) -> dict:
    """Build a ledger row from `make_round(**overrides)`; `round_time` may be a `datetime`."""
    round_time = overrides.pop("round_time", START)
    return to_ledger_values(make_round(**overrides)) | {"round_time": round_time}


class InputFolder:
    """A source directory with the named table's schema, populated by tests one file at a time."""

    def __init__(self, spark, folder: Path, name: str = "round_log"):
        folder.mkdir(parents=True)
        self._folder = folder
        self._name = name
        self._files = 0
        self.source = FileSource(spark, str(folder), TABLE_SCHEMAS[name])

    def add(self, rows) -> None:
        """Write rows to a new file with a later modification time than all previous files."""
        self._files += 1
        temp_path = self._folder / "_draft"
        pq.write_table(_as_arrow(self._name, rows), temp_path)
        os.utime(temp_path, (self._files, self._files))
        temp_path.rename(self._folder / f"{self._files}.parquet")
