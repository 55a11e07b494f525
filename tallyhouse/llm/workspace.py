"""Stage the intermediate tables of a multi-step job in shared storage, so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.batches import BATCH_DEFAULTS
from tallyhouse.session import SQL_DEFAULTS, apply_defaults, new_scratch_path, staged

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that stages a DataFrame in shared storage and reads it back, valid until the context exits.

    A step's shuffle files are not needed once its table is written, so Spark is configured to delete them then
    rather than at a later garbage collection. Local disks only hold one step's shuffle data at a time.
    """
    apply_defaults(spark, SQL_DEFAULTS | BATCH_DEFAULTS)
    with ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            stack.callback(spark.conf.unset, _SHUFFLE_CLEANUP_CONF)
        yield lambda df: stack.enter_context(staged(spark, df))


def write_persistent_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write and read back a table that outlives its workspace. Its files give Spark size statistics for join planning."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
