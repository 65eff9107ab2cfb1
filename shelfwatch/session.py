"""Spark session configuration and the shared directory for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Required for correct results, so these are also applied to caller-provided sessions.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Needed to handle skewed keys and streaming state at scale; applied unless the caller has already set them.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("shelfwatch").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings, plus any defaults that the session has not already set."""
    missing_defaults = {
        name: value
        for name, value in DEFAULT_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in (missing_defaults | REQUIRED_SETTINGS).items():
        spark.conf.set(name, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="shelfwatch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/shelfwatch-{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()
