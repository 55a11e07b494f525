"""Spark session setup, shared scratch storage, and job execution helpers."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.files import Folder

T = TypeVar("T")

# SQL settings that the jobs need in every session; see :func:`apply_defaults`.
SQL_DEFAULTS = {
    # Valid JSON may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The JVM does not JIT-compile longer methods, which halves the speed of the wide parsing projections.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compressed report bodies cost far more to parse than to read, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Additional settings for sessions created by :func:`build_session`.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A nightly run generates several hundred classes, and the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of each column expression takes ten calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library's defaults, overridden by ``settings``.

    Omit ``master`` when using ``spark-submit``. The library also works with sessions created elsewhere.
    """
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = SQL_DEFAULTS
) -> None:
    """Apply ``defaults`` for any config keys that are not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all executors reach and which outlives them.

    Only a local session may do without the setting; it gets a temporary folder until the process ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallyhouse-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, for results that outlive the job; see also :func:`staged`."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as temporary Parquet files in the shared directory and yield a DataFrame over them.

    The data is computed once, survives executor loss, and gives Spark an exact size for planning.
    Unlike unpersisting a cache, exiting the context never blocks on other jobs in the session.
    """
    with Folder(spark, get_shared_dir(spark)).temporary("staged") as staging_dir:
        rows.write.parquet(staging_dir.path)
        yield spark.read.schema(rows.schema).parquet(staging_dir.path)


@contextmanager
def catalog_entry(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Spark supports bucketing only through its catalog.

    Create the table with an explicit location so that it is external and dropping it preserves its files.
    """
    table_name = f"tallyhouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def run_in_parallel(spark: SparkSession, jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently so that short stages do not leave executors idle."""

    def run_with_active_session(job: Callable[[], T]) -> T:
        # A new thread has no active session. Without one, Spark uses the defaults for some settings and
        # fails to match cached plans.
        getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
            spark._jsparkSession
        )
        return job()

    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_active_session), job)
            for job in jobs
        ]
    return [future.result() for future in futures]
