"""Spark session setup and the shared checkpoint directory that jobs use to truncate lineage."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# On wide rows, codegen emits methods too large for the JVM to JIT-compile. This limit makes Spark use smaller ones.
CODEGEN_CONFIG = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_defaults_lock = threading.Lock()
_defaults_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI and tests. These settings do not affect results."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        # Jobs and micro-batches repeatedly run the same large plans, so cache their generated code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("wickline").config(
        map=defaults | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def by_default(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``defaults`` not already set on the session, until the last thread using them exits."""
    with _defaults_lock:
        applied_keys = [
            key
            for key in defaults
            if _defaults_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, defaults[key])
            _defaults_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in applied_keys:
                _defaults_ref_counts[spark, key] -= 1
                if not _defaults_ref_counts[spark, key]:
                    del _defaults_ref_counts[spark, key]
                    spark.conf.unset(key)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, which must be accessible to all executors and survive executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder on storage that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wickline-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/wickline-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that multiple downstream steps can read it without recomputing it."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    with by_default(df.sparkSession, CODEGEN_CONFIG):
        return df.checkpoint()


def get_parallelism(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, but at least one per core (the default in local mode)."""
    sc = spark.sparkContext
    default = "1" if sc.master.startswith("local") else "200"
    return max(sc.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS, default)))


def repartition_for_compute(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` for compute-intensive work that AQE would otherwise coalesce into too few tasks."""
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, one thread each, and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
