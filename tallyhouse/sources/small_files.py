"""List and read large numbers of small files on executors, without collecting the listing on the driver.

Spark's file sources keep every file's status on the driver and initialize a reader per file, which costs far more
than reading a few kilobytes. This module keeps paths in a DataFrame and opens them with Arrow inside tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal, aliased_columns

_TASKS_PER_CORE = 2
_BATCH_FILES = 10_000
_BATCH_BYTES = 4 << 20
_URI_MARKS = ":/@"
_ENTRY = "path string, length bigint, modified_ns bigint"
_ARROW_ENTRY = pa.schema(
    {"path": pa.string(), "length": pa.int64(), "modified_ns": pa.int64()}
)
# File names that Spark's file sources ignore.
_HIDDEN = re.compile(r"(?s)\..*|_[^=]*|.*\._COPYING_")


def is_reachable(root: str) -> bool:
    """Return whether Arrow can open this fully qualified directory URI. Some file systems are Hadoop-only."""
    try:
        fs, base_path = FileSystem.from_uri(quote(root, _URI_MARKS))
        return fs.get_file_info(base_path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def list_files(spark: SparkSession, root: str, depth: int) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of each non-hidden, non-empty file under ``root``.

    Directories ``depth`` levels below the root are distributed across tasks, and each is listed recursively.
    """

    def list_partition(
        max_depth: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(quote(root, _URI_MARKS))

        def walk(
            path: str,
            length: int | None,
            modified_ns: int | None,
            remaining_depth: float,
        ) -> Iterator[dict]:
            if length is not None or not remaining_depth:
                yield {"path": path, "length": length, "modified_ns": modified_ns}
                return
            for entry in fs.get_file_info(FileSelector(base_path + path)):
                if (
                    entry.size or entry.type == FileType.Directory
                ) and not _HIDDEN.fullmatch(entry.base_name):
                    yield from walk(
                        f"{path}/{entry.base_name}",
                        entry.size,
                        entry.mtime_ns,
                        remaining_depth - 1,
                    )

        entries = (
            entry
            for batch in batches
            for row in batch.to_pylist()
            for entry in walk(**row, remaining_depth=max_depth)
        )
        for chunk in batched(entries, _BATCH_FILES):
            yield pa.RecordBatch.from_pylist(list(chunk), _ARROW_ENTRY)

    root_df = spark.createDataFrame(
        spark.sparkContext.parallelize([("", None, None)], 1), _ENTRY
    )
    directories = root_df.mapInArrow(
        partial(list_partition, depth), _ENTRY
    ).repartition(_num_tasks(spark), "path")
    files = directories.mapInArrow(partial(list_partition, float("inf")), _ENTRY)
    mtime_expr = "timestamp_millis(modified_ns DIV 1000000)"
    return files.select(
        *aliased_columns(path=f"{literal(root)} || path", modificationTime=mtime_expr),
        "length",
    )


def read_files(
    files: DataFrame, context_cols: Sequence[str], path: str, root: str
) -> DataFrame:
    """Return each file's ``context_cols`` and its full decompressed text as ``body``.

    Args:
        path: Name of the column containing file paths from :func:`list_files`.
        root: Name of the column containing the root directory of the listing.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_filesystem = cache(
            lambda root_uri: FileSystem.from_uri(quote(root_uri, _URI_MARKS))
        )
        for batch in batches:
            context_batch = batch.select(list(context_cols))
            bodies = []
            buffered_bytes = 0
            for num_read, (file_path, root_uri) in enumerate(
                zip(batch[path].to_pylist(), batch[root].to_pylist()), 1
            ):
                fs, base_path = get_filesystem(root_uri)
                with fs.open_input_stream(
                    base_path + file_path.removeprefix(root_uri)
                ) as stream:
                    bodies.append(stream.read())
                buffered_bytes += len(bodies[-1])
                if buffered_bytes >= _BATCH_BYTES or num_read == len(batch):
                    yield context_batch[
                        num_read - len(bodies) : num_read
                    ].append_column("body", pa.array(bodies, pa.binary()))
                    bodies, buffered_bytes = [], 0

    repartitioned = files.select(*context_cols, path, root).repartition(
        _num_tasks(files.sparkSession), path
    )
    schema = repartitioned.select(
        *context_cols, *aliased_columns(body="binary(NULL)")
    ).schema
    return repartitioned.mapInArrow(read_partition, schema).select(
        *context_cols, *aliased_columns(body="string(body)")
    )


def _num_tasks(spark: SparkSession) -> int:
    return _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
