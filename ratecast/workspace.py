"""Manage intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ratecast import filesystem

# Number of narrow rows that one task can sort or aggregate without spilling.
ROWS_PER_TASK = 1_000_000

_scratch_name = ContextVar("scratch_name", default=f"scratch-{uuid.uuid4().hex}")
_setup_lock = threading.Lock()
_settings_lock = threading.Lock()

# Maps (session, config key) to the original value, followed by the override from each active context.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str]] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unnamed; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="ratecast-"))
        return configured_dir or sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str = "rows") -> str:
    """Return a unique path for an intermediate result."""
    return (
        f"{get_checkpoint_dir(spark)}/{_scratch_name.get()}/{prefix}-{uuid.uuid4().hex}"
    )


def output_path(spark: SparkSession, output: str | None) -> str:
    """Return a job's output path: ``output`` if given, otherwise a scratch path."""
    return output or scratch_path(spark, "output")


@contextmanager
def scratch_scope(spark: SparkSession, keep: bool = False) -> Iterator[None]:
    """Use a new scratch directory within the context and delete it and its contents on exit.

    If ``keep`` is set, the directory is retained so results can outlive an enclosing scope.
    """
    name = f"scratch-{uuid.uuid4().hex}"
    scratch_dir = f"{get_checkpoint_dir(spark)}/{name}"
    token = _scratch_name.set(name)
    try:
        yield
    finally:
        _scratch_name.reset(token)
        if not keep:
            filesystem.remove_temp_dir(spark, scratch_dir)


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Compute ``df`` once, write it to a scratch table and return a scan of that table.

    Unlike a cache, the table survives executor loss, and it gives the optimiser an accurate size
    for broadcast join decisions. The scan uses ``read_session`` if given.
    """
    spark = read_session or df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def transient(spark: SparkSession) -> Iterator[None]:
    """Clean up all intermediate results created within the context.

    Scratch tables are deleted on exit. Shuffle files are deleted as each table is written;
    Spark would otherwise keep them until a later garbage collection.
    """
    with scratch_scope(spark), configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        yield


def materialize_last(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``build_df`` in a :func:`transient` context and store only its final result, like :func:`materialize`."""
    path = scratch_path(spark)
    with transient(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session's configuration.

    Contexts in different threads may overlap and exit in any order. For each key, the most recently
    entered active context takes precedence, and the last one to exit restores the original value.
    """
    token = object()
    with _settings_lock:
        for key, value in settings.items():
            _conf_overrides.setdefault((spark, key), {None: spark.conf.get(key)})[
                token
            ] = value
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                overrides = _conf_overrides[spark, key]
                del overrides[token]
                spark.conf.set(key, next(reversed(overrides.values())))
                if len(overrides) == 1:
                    del _conf_overrides[spark, key]


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, truncating its lineage and preserving its partitioning."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, n_rows: float) -> int:
    """Estimate the partition count for a shuffle whose output expands to ``n_rows``, so tasks can sort in memory."""
    return max(get_shuffle_partitions(spark), math.ceil(n_rows / ROWS_PER_TASK))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Submit the Spark jobs of independent steps concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
