"""Shared streaming logic: reading an input directory, checkpointing, and writing micro-batches to tables.

Spark may reprocess a micro-batch after a restart, so every stream's batch writes
are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.files import Folder
from tallyhouse.session import apply_defaults, is_local, get_shared_dir
from tallyhouse.settings import Run
from tallyhouse.sources.landing import Landing
from tallyhouse.warehouse.spec import TableSpec
from tallyhouse.warehouse.table import Warehouse, WriteResult

FILES_PER_BATCH = 1000

# On a local disk, default checkpointing spawns several processes per file and duplicates the file system's
# checksums. Listing a few hundred directories does not justify a Spark job either.
LOCAL_DEFAULTS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and the context needed to write it."""

    rows: DataFrame
    id: int
    landing: Landing
    warehouse: Warehouse
    run: Run
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def upsert(
        self, spec: TableSpec, rows: DataFrame, **rules: Collection[str]
    ) -> WriteResult:
        return self.warehouse[spec].upsert(rows, self.started_at, **rules)


@dataclass(frozen=True)
class StreamingJob:
    """A Structured Streaming job that maintains a warehouse table.

    Attributes:
        input: Name of the landing input whose Parquet files the job reads.
        spec: Spec of the target table.
        store: Merges one micro-batch into the warehouse.
        prepare: Selects the required rows and columns. It is part of the streaming plan, so its filters and
            projections are pushed down to the scan.
    """

    input: str
    spec: TableSpec
    store: Callable[[MicroBatch], None]
    prepare: Callable[[DataFrame, Run], DataFrame] = lambda rows, run: rows

    def start(
        self,
        landing: Landing,
        warehouse: Warehouse,
        run: Run,
        *,
        inbox: str | None = None,
        every: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start a query over the files not yet processed. Checkpoints are stored under the warehouse root.

        Args:
            inbox: Source directory. Defaults to the input's directory in ``landing``.
            every: Trigger interval, such as ``"5 minutes"``. If omitted, the query stops after processing
                all available files.
        """
        if is_local(landing.spark):
            apply_defaults(landing.spark, LOCAL_DEFAULTS)
        rows = landing.stream(self.input, files_per_batch, inbox)
        return (
            self.prepare(rows, run)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{warehouse.root}/_streams/{self.spec.name}")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(
                lambda batch_df, batch_id: self.store(
                    MicroBatch(batch_df, batch_id, landing, warehouse, run)
                )
            )
            .start()
        )

    def replay(
        self, landing: Landing, warehouse: Warehouse, run: Run, n_chunks: int = 3
    ) -> None:
        """Build the table in a new warehouse by replaying all landed data through the stream.

        Rows are split by hash into ``n_chunks`` chunks and arrive unmodified, out of time order. The stream stops
        after each chunk and resumes from its checkpoint, as it would under a scheduler. Each chunk is copied with a
        separate scan, because a single partitioned write would sort each task's entire decompressed input.
        """
        history_df = landing.read(self.input)
        chunk_expr = F.pmod(
            F.xxhash64(
                *(name for name, dtype in history_df.dtypes if dtype == "bigint")
            ),
            n_chunks,
        )
        with Folder(landing.spark, get_shared_dir(landing.spark)).temporary(
            "replay"
        ) as temp_dir:
            staging_dir = temp_dir / "waiting"
            inbox = temp_dir / "inbox"
            inbox.create()
            for chunk_id in range(n_chunks):
                name = f"wave-{chunk_id}"
                history_df.filter(chunk_expr == chunk_id).write.parquet(
                    (staging_dir / name).path
                )
                if (
                    not landing.spark.read.schema(history_df.schema)
                    .parquet((staging_dir / name).path)
                    .isEmpty()
                ):
                    (staging_dir / name).move_to(inbox / name)
                    self.start(
                        landing, warehouse, run, inbox=f"{inbox.path}/*"
                    ).awaitTermination()
