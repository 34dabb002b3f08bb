"""Fault injection helpers for testing crash recovery in streaming jobs."""

from __future__ import annotations

import re
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from spinledger.sources.tables import AppendTable


@contextmanager
def crash_after_writing(folder_name: str):
    """Fail the job immediately after it commits a write to the table in `folder_name`."""
    original_commit = AppendTable._commit

    def commit_and_crash(table, *args):
        original_commit(table, *args)
        # Ledger inserts are partitioned by day, so the path may end in a date.
        if re.search(rf"/{folder_name}(/[0-9-]+)?\Z", table.root.path):
            raise RuntimeError("staged crash")

    with patch.object(AppendTable, "_commit", commit_and_crash):
        with pytest.raises(
            (StreamingQueryException, RuntimeError), match="staged crash"
        ):
            yield


def run_with_crash(start_query, folder_name: str) -> None:
    """Crash a job after it writes to `folder_name` but before it records progress, then restart it."""
    with crash_after_writing(folder_name):
        start_query().awaitTermination()
    start_query().awaitTermination()
