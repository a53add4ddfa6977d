"""Spark session setup and the shared checkpoint directory that lets intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short queries. These settings reduce the overhead of building and compiling each one.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource sizing come from ``settings`` or ``spark-submit``."""
    return (
        SparkSession.builder.appName("plumbline")
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Where none is named, a session on one machine gets a temporary folder. On a cluster that would lose data, so the
    missing setting is an error.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="plumbline-")
    if not current_dir or urlparse(shared_dir).path.rstrip("/") not in current_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique run path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that all downstream readers see the same rows and partitions."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` ahead of expensive parsing, but only if it has too few partitions to keep the cores busy."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently, so that large stages can use the cores that small stages leave idle.

    Results are returned in input order. Any exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
