"""Session settings the library relies on, and shared scratch folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_REQUIRED_CONF = {
    # Hours, weeks and ISO texts are all UTC; trips carry no zone of their own.
    "spark.sql.session.timeZone": "UTC",
    # A status payload repeating a key is still a JSON object; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Ingestion ids are text, also those made of digits only.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every tripgrid job assumes on a (possibly shared) session."""
    for key, value in _REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


# Settings for large inputs: adaptive execution re-plans joins and shuffle sizes at
# run time, splits skewed partitions and rebalanced writes, and merges small ones.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}


def build_session(master: str = "local[*]", app_name: str = "tripgrid", **conf: str) -> SparkSession:
    """A session with the library's settings, adaptive execution and no web UI.

    Extra settings are passed as keyword arguments with dots written as double
    underscores (``spark__sql__shuffle__partitions="8"``).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in SCALE_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the cluster's checkpoint directory.

    When the session names none (a local test run), a fresh local folder is
    created and registered, so later calls in the session share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="tripgrid-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def at_once(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps that do not need each other at the same time, and return their results.

    All of them have ended when this returns or raises an error.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]
