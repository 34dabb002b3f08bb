"""Working space on the storage that all executors share, named by `spark.checkpoint.dir`."""

from __future__ import annotations

import atexit
import hashlib
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from spinledger.session import session_settings
from spinledger.sources.storage import Location

_SETUP_LOCK = threading.Lock()
_OWNED_FOLDERS: set[str] = set()
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """Return the shared root folder. If unset, only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        current_dir = sc.getCheckpointDir()
        root = (
            spark.conf.get("spark.checkpoint.dir", None)
            or current_dir
            or _temporary_root(spark)
        )
        if current_dir is None:
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def _temporary_root(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="spinledger-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def unique_name(prefix: str) -> str:
    """Generate a folder, table or namespace name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def to_safe_name(text: str) -> str:
    """Return a safe folder or table name. Inputs that differ, even only by case, stay distinct."""
    if re.fullmatch(r"[a-z][a-z0-9_]{0,99}", text):
        return text
    return f"x_{hashlib.sha256(text.encode()).hexdigest()}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the shared root."""
    return f"{shared_root(spark)}/{unique_name(prefix)}"


def register_owned_folder(folder: Location) -> None:
    """Mark a folder as owned. Only use this for folders this run has just named and created."""
    _OWNED_FOLDERS.add(folder.absolute().path)


def remove_if_owned(folder: Location) -> None:
    """Delete a folder only if it is registered as owned by this run."""
    path = folder.absolute().path
    if path in _OWNED_FOLDERS:
        _remove(folder.spark, path)
        _OWNED_FOLDERS.discard(path)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete `path`, which this run must have created. All shared storage deletes use this."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


class ScratchSpace:
    """Tracks temporary folders and checkpoints for later cleanup."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []

    def folder(self, prefix: str) -> str:
        """Return a new folder path that `discard` will delete."""
        self._made.append(path := new_folder(self._spark, prefix))
        return path

    def checkpoint(self, df: DataFrame) -> DataFrame:
        """Create a reliable checkpoint of `df` that `discard` will delete."""
        checkpointed_df = df.checkpoint()
        self._made.append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        return checkpointed_df

    def discard(self) -> None:
        """Delete all tracked folders and checkpoints."""
        while self._made:
            _remove(self._spark, self._made.pop())


_CHECKPOINT_OWNER: ContextVar[ScratchSpace | None] = ContextVar(
    "pin_owner", default=None
)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint, which survives executor loss."""
    shared_root(df.sparkSession)
    owner = _CHECKPOINT_OWNER.get()
    return df.checkpoint() if owner is None else owner.checkpoint(df)


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Run `reliable_checkpoint` and have Spark delete the upstream shuffle files right after.

    Otherwise they remain until the next JVM garbage collection, so a job with several large
    stages needs enough disk space for all their shuffle files at once.
    """
    with _SETUP_LOCK, session_settings(
        df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}
    ):
        # A DataFrame captures this setting when it is created.
        cleanup_enabled_df = df.select("*")
    return reliable_checkpoint(cleanup_enabled_df)


@contextmanager
def short_lived_pins(spark: SparkSession) -> Iterator[None]:
    """Delete this context's checkpoints on exit so they don't accumulate in long-running jobs."""
    scratch = ScratchSpace(spark)
    token = _CHECKPOINT_OWNER.set(scratch)
    try:
        yield
    finally:
        _CHECKPOINT_OWNER.reset(token)
        scratch.discard()
