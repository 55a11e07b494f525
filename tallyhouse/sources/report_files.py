"""List and read store reports and studio exports delivered as raw gzip and CSV files.

Listing does not open any files. It returns one row per file, matching the input's table but with a ``file_path``
instead of the body, so jobs can apply the same filters. After filtering, small files are read whole on executors.
Larger files are read line by line or record by record, so memory usage depends on the longest record rather than
the file size. All files on file systems that only Hadoop supports are also read this way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tallyhouse.files import Folder, escape_glob
from tallyhouse.functions.sql import literal, aliased_columns
from tallyhouse.functions.text import is_not_blank
from tallyhouse.functions.times import parse_lenient_timestamp
from tallyhouse.operators.rows import filter_without_pushdown
from tallyhouse.session import checkpoint_df
from tallyhouse.sources import small_files

FILE = "file_path"
# Files up to this size are read whole. Gzip's maximum ratio of about 1000:1 bounds their decompressed size.
SMALL_FILE_BYTES = 64 << 10
# Maximum number of resolved headers (a few hundred bytes each) to broadcast when joining them to records.
BROADCAST_HEADERS = 100_000

# Columns for a file's listing root (null if Spark's file source listed it) and whether it is read whole via Arrow.
_ROOT, _IS_SMALL = "file_root", "file_is_small"
_INSTANCE_FOLDERS = {
    "report_name": "string",
    "report_position": "int",
    "processing_date": "date",
    "instance_no": "int",
}


def list_segment_files(spark: SparkSession, folder: str) -> DataFrame:
    """List gzip or plain files in ``report_name=.../report_position=.../processing_date=.../instance_no=.../``.

    The segment ID is parsed from file names like ``segment_id=<n>.tsv.gz``, falling back to a hash of the path.
    """
    partition_exprs = {
        name: _required(name, sql_type) for name, sql_type in _INSTANCE_FOLDERS.items()
    }
    return _list_report_files(
        spark,
        folder,
        "",
        len(partition_exprs),
        segment_id=_id_from_path("segment_id"),
        **partition_exprs,
    )


def list_studio_files(spark: SparkSession, folder: str) -> DataFrame:
    """List CSV files in ``channel_id=.../``, optionally nested under ``fetched_at=.../file_id=.../``.

    Without those directories, ``fetched_at`` defaults to the modification time and ``file_id`` to a hash of the path.
    """
    metadata_exprs = {
        "file_id": _id_from_path("file_id"),
        "channel_id": _required("channel_id", "string"),
        "file_name": "substring_index(path, '/', -1)",
        "fetched_at": f"coalesce({parse_lenient_timestamp(_partition_value_from_path('fetched_at'))}, modificationTime)",
    }
    return _list_report_files(spark, folder, ".csv", 1, **metadata_exprs)


def read_small_reports(
    reports: DataFrame, context_cols: Sequence[str], file_text: str = "body"
) -> DataFrame:
    """Return ``context_cols`` and ``body`` for inline reports and small files, applying ``file_text`` to the files."""
    if FILE not in reports.columns:
        return reports
    file_reports = small_files.read_files(
        reports.filter(_IS_SMALL), context_cols, FILE, _ROOT
    )
    inline_reports = reports.filter(f"{FILE} IS NULL").select(*context_cols, "body")
    return inline_reports.union(
        file_reports.select(*context_cols, *aliased_columns(body=file_text))
    )


def find_large_files(reports: DataFrame) -> DataFrame | None:
    """Return the files that need :class:`StagedRecords` instead of :func:`read_small_reports`, or ``None``."""
    if FILE not in reports.columns:
        return None
    files = reports.filter(f"NOT {_IS_SMALL}")
    return None if files.isEmpty() else files


@dataclass(frozen=True)
class StagedRecords:
    """File records, decompressed once and checkpointed to the shared directory with their order preserved."""

    files: DataFrame
    rows: DataFrame

    @classmethod
    def lines_of(cls, files: DataFrame) -> StagedRecords:
        """Stage non-blank lines. Scans each report instance's entire directory if Arrow cannot access it."""
        reader = (
            files.sparkSession.read.format("text")
            .schema("value string")
            .option("recursiveFileLookup", True)
        )
        lines = _scan_files(
            reader,
            files,
            f"IF({_ROOT} IS NULL, regexp_replace({FILE}, '/[^/]*$', ''), {FILE})",
            "value",
        )
        return cls._numbered(files, lines.filter(is_not_blank("row")))

    @classmethod
    def csv_records_of(cls, files: DataFrame, record_pattern: str) -> StagedRecords:
        """Stage raw CSV records, each trimmed to ``record_pattern``. Quoted line breaks do not end a record.

        Spark's CSV parser detects record boundaries. It uses one schema for all files, so it is given a single data
        column, and wider records are captured in the corrupt record column. A record whose only cell is a carriage
        return is treated as an empty line.
        """
        options = {
            "multiLine": True,
            "escape": '"',
            "columnNameOfCorruptRecord": "written",
            "mode": "PERMISSIVE",
        }
        reader = (
            files.sparkSession.read.format("csv")
            .schema("cell string, written string")
            .options(**options)
        )
        requoted = """IF(cell = '\\r', '', '"' || replace(rtrim('\\r', coalesce(cell, '')), '"', '""') || '"')"""
        record = f"regexp_extract(coalesce(written, {requoted}), {literal(record_pattern)}, 0)"
        return cls._numbered(
            files,
            filter_without_pushdown(
                _scan_files(reader, files, FILE, record), "row != ''"
            ),
        )

    @classmethod
    def _numbered(cls, files: DataFrame, rows: DataFrame) -> StagedRecords:
        return cls(
            files,
            checkpoint_df(rows.selectExpr("*", "monotonically_increasing_id() AS _id")),
        )

    def first_rows(self) -> DataFrame:
        """Return each file that has at least one record, with its ``first_row``."""
        return self._splits().filter("_is_first").drop("_split", "_shift", "_is_first")

    def under_headers(
        self, header: str, context_cols: Sequence[str], index_exprs: Mapping[str, str]
    ) -> DataFrame:
        """Return each data ``row`` with its ``record_no`` and its file's ``context_cols`` and column indexes.

        ``header`` is the SQL expression that splits ``first_row``. Indexes are resolved per file split, not per record.
        """
        splits = self._splits().select("*", *aliased_columns(header=header))
        splits = checkpoint_df(
            splits.select(
                FILE, "_split", "_shift", *context_cols, *aliased_columns(**index_exprs)
            )
        )
        splits = (
            splits.hint("broadcast") if splits.count() <= BROADCAST_HEADERS else splits
        )
        records = self.rows.join(splits, [FILE, "_split"], "left")
        records = records.selectExpr(
            *context_cols, *index_exprs, "int(_id + _shift) AS record_no", "row"
        )
        return filter_without_pushdown(records, "record_no > 0")

    def _splits(self) -> DataFrame:
        """Compute offsets that keep record numbers contiguous when Spark splits a large uncompressed file."""
        window = f"OVER (PARTITION BY {FILE} ORDER BY _split)"
        splits = self.rows.groupBy(FILE, "_split").agg(
            *aliased_columns(head="min_by(row, _id)", n="count(*)", last="max(_id)")
        )
        window_cols = aliased_columns(
            first_row=f"first(head) {window}", _shift=f"sum(n) {window} - 1 - last"
        )
        return self.files.join(
            splits.select(
                FILE,
                "_split",
                *window_cols,
                *aliased_columns(_is_first=f"sum(n) {window} = n"),
            ),
            FILE,
        )


def _scan_files(
    reader: DataFrameReader, files: DataFrame, path_expr: str, row: str
) -> DataFrame:
    """Scan only the paths containing ``files``. The collected list is no larger than Spark's own file index."""
    paths = files.selectExpr(path_expr).distinct().collect()
    rows = reader.option("lineSep", "\n").load(
        [escape_glob(path) for (path,) in sorted(paths)]
    )
    decoded_path = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    return rows.selectExpr(
        f"{decoded_path} AS {FILE}",
        "_metadata.file_block_start AS _split",
        f"{row} AS row",
    )


def _list_report_files(
    spark: SparkSession, folder: str, suffix: str, depth: int, **columns: str
) -> DataFrame:
    root = Folder(spark, folder).qualified()
    if small_files.is_reachable(root):
        listing = small_files.list_files(spark, root, depth).filter(
            f"endswith(path, {literal(suffix)})"
        )
        is_small = f"length <= {SMALL_FILE_BYTES} AND substring_index(path, '.', -1) IN ('gz', 'tsv', 'csv', 'txt')"
        files = checkpoint_df(
            listing.select(
                *aliased_columns(**columns, **{FILE: "path", _IS_SMALL: is_small})
            )
        )
    else:
        listing = spark.read.load(
            folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
        )
        files = listing.select(
            *aliased_columns(**columns, **{FILE: "path", _IS_SMALL: "false"})
        )
        root = None
    return files.select(
        "*",
        *aliased_columns(body="string(NULL)", **{_ROOT: f"string({literal(root)})"}),
    )


def _partition_value_from_path(name: str) -> str:
    """Build SQL that extracts the URL-decoded value of the ``name=...`` partition directory, or null if absent."""
    pattern = literal(f"(?s).*/{name}=([^/]*)/")
    raw_value = f"regexp_extract(path, {pattern})"
    return f"IF(path RLIKE {pattern}, coalesce(try_url_decode(replace({raw_value}, '+', '%2B')), {raw_value}), NULL)"


def _required(name: str, sql_type: str) -> str:
    error_expr = f"raise_error(path || ' lies in no folder {name}=<{sql_type}>')"
    return f"coalesce(try_cast({_partition_value_from_path(name)} AS {sql_type}), {error_expr})"


def _id_from_path(name: str) -> str:
    return f"coalesce(try_cast(regexp_extract(path, '/{name}=(-?[0-9]+)[./]') AS BIGINT), xxhash64(path))"
