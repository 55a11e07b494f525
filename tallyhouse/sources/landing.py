"""Read raw exports from the landing zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.files import Folder
from tallyhouse.operators.rows import union_by_name
from tallyhouse.session import apply_defaults
from tallyhouse.settings import ALL_DAYS, DateRange
from tallyhouse.sources.report_files import list_segment_files, list_studio_files
from tallyhouse.sources.schemas import SCHEMAS

# Inputs that may also arrive as raw files, in a directory named after the input.
_FILE_LISTINGS = {
    "store_segments": list_segment_files,
    "studio_files": list_studio_files,
}

# The column holding the requested report date for each input.
_REPORT_DATE_COLUMNS = {
    "store_segments": "processing_date",
    "ad_pages": "request_date",
    "video_reports": "window_end",
    "social_posts": "run_date",
    "social_insights": "run_date",
    "short_video_pages": "snapshot_date",
}
_UNDATED_UPDATES = ("journey_records", "studio_files")


@dataclass(frozen=True)
class Landing:
    """A landing zone with each input at ``<root>/<name>.parquet``: a file or an optionally partitioned directory.

    ``fetched_by`` excludes reports and updates fetched after that date, to reproduce an earlier run.
    """

    spark: SparkSession
    root: str
    fetched_by: date | None = None

    def __post_init__(self) -> None:
        apply_defaults(self.spark)

    def has(self, name: str) -> bool:
        """Return whether the input exists in the landing zone."""
        return self._table(name).exists() or self._has_files(name)

    def read(self, name: str, report_days: DateRange = ALL_DAYS) -> DataFrame:
        """Read an input as a batch DataFrame.

        ``report_days`` filters reports by report date and limits undated updates to those fetched on or after
        the start of the range. It does not apply to events, playbacks or listings.
        """
        df = self._read_all(name)
        fetch_range = DateRange(end=self.fetched_by)
        if self.fetched_by and "fetched_at" in df.columns:
            df = df.filter(fetch_range.covers_time("fetched_at"))
        elif self.fetched_by and "processing_date" in df.columns:
            df = df.filter(fetch_range.covers("processing_date"))
        if name in _REPORT_DATE_COLUMNS and report_days != ALL_DAYS:
            return df.filter(report_days.covers(_REPORT_DATE_COLUMNS[name]))
        if name in _UNDATED_UPDATES and report_days.start:
            return df.filter(DateRange(report_days.start).covers_time("fetched_at"))
        return df

    def stream(
        self, name: str, files_per_batch: int, source_path: str | None = None
    ) -> DataFrame:
        """Stream the input's Parquet files from ``source_path``, which defaults to its landing path."""
        table = self._table(name)
        # Spark can stream from a single file only if the path is a glob pattern.
        default_path = (
            f"{self.root}/{{{name}.parquet}}" if table.is_file() else table.path
        )
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(source_path or default_path)

    def _read_all(self, name: str) -> DataFrame:
        if not self._has_files(name):
            return self._read_table(name)
        files = _FILE_LISTINGS[name](self.spark, self._files(name).path)
        return (
            union_by_name([self._read_table(name), files])
            if self._table(name).exists()
            else files
        )

    def _read_table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._table(name).path)

    def _has_files(self, name: str) -> bool:
        return name in _FILE_LISTINGS and self._files(name).exists()

    def _table(self, name: str) -> Folder:
        return Folder(self.spark, self.root) / f"{name}.parquet"

    def _files(self, name: str) -> Folder:
        return Folder(self.spark, self.root) / name
