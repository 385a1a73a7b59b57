"""Spark session setup, shared work directories and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quayside.sources.folder import OwnedFolder, Folder

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A staging run overflows the default codegen cache, which would force recompilation in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied unless overridden by the cluster configuration or the caller.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Outputs have few partitions, so keeping their writers open avoids sorting wide rows before each write.
    _MAX_CONCURRENT_WRITERS_KEY: "12",
    # Streaming state has no TTL and would outgrow the JVM heap, so store it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("quayside").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in SESSION_DEFAULTS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let partitioned writes skip the sort in an externally built session, unless a writer limit is already set."""
    if spark.conf.get(_MAX_CONCURRENT_WRITERS_KEY, None) is None:
        spark.conf.set(
            _MAX_CONCURRENT_WRITERS_KEY, SESSION_DEFAULTS[_MAX_CONCURRENT_WRITERS_KEY]
        )


@contextmanager
def temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a `with` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def _create_work_dir(spark: SparkSession) -> OwnedFolder:
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    work_dir = Folder(spark, base_dir).draft("quayside-")
    work_dir.folder.create_for_this_process()
    return work_dir


def create_work_folder(spark: SparkSession) -> Folder:
    """Create a work directory that is accessible to all executors and deleted when this process exits.

    It is created under `spark.checkpoint.dir`, which may be left unset only in local mode.
    """
    return _create_work_dir(spark).folder


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to a work directory and read it back, so it is computed once and survives executor loss."""
    return _write_and_read_back(
        frame, create_work_folder(frame.sparkSession).child("rows")
    )


class ScratchFolder:
    """A temporary directory for a job's intermediate data, deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession):
        self._draft = _create_work_dir(spark)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_) -> None:
        self._draft.discard_except(())

    def folder(self) -> Folder:
        """Return a new, uniquely named subdirectory without creating it."""
        return self._draft.folder.child(uuid.uuid4().hex)

    def table(self, frame: DataFrame) -> DataFrame:
        """Like `materialize`, but the result is readable only until the `with` block exits."""
        return _write_and_read_back(frame, self.folder())


def _write_and_read_back(frame: DataFrame, folder: Folder) -> DataFrame:
    """Write `frame` as Parquet and read it back, eagerly cleaning up shuffle files that are no longer needed."""
    spark = frame.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        frame.write.parquet(folder.location)
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
    return spark.read.schema(frame.schema).parquet(folder.location)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before the first error is raised, so none is still writing when the caller cleans up.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def summarize_error(error: Exception) -> str:
    """Return the first two lines of an error message, omitting the stack trace or query plan that Spark appends."""
    return " ".join(line.strip() for line in str(error).strip().splitlines()[:2])
