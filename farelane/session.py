"""Spark session configuration and shared scratch directories."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # Dates, hours and rush hours are all defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has the min/max statistics needed for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Use the last value when a payload has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Otherwise a small cached micro-batch is written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # No stream drops late rows, so state is unbounded: keep it on disk and checkpoint only changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every update.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Settings that only take effect when a session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "farelane",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    return configure_session(builder.config(map=dict(settings or {})).getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply `JOB_SETTINGS` to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a `with` block."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The cluster's `spark.checkpoint.dir`. Only a local session may do without the setting.

    It also becomes the context's checkpoint folder, where MLlib cuts the lineage of a training run.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="farelane-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def get_application_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory under `get_shared_dir`."""
    return f"{get_shared_dir(spark)}/farelane-{spark.sparkContext.applicationId}"


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
