"""SparkSession setup with defaults tuned for these jobs, which also run on any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Tuning for how file I/O is split into tasks. These settings don't affect results.
FILE_SETTINGS = {
    # Messages compress about 20x, so even a small file is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Concurrent writers avoid a sort when writing only a few output partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Share cores evenly between sinks running in the same session.
    "spark.scheduler.mode": "FAIR",
    # Remove a report's checkpoints once its DataFrame is no longer in use.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every batch reuses the same generated code, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site per column makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("spinledger")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
    set_if_unset(spark, FILE_SETTINGS | local_settings(spark))
    return spark


def local_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode overrides: one shuffle partition per core instead of the default 200."""
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return {}
    return {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Work is sized by this rather than by core count, as autoscaling clusters start with few cores.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
