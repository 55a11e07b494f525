"""The command line. Each command is one function, whose docstring is its help."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.files import Folder
from tallyhouse.operators.rows import create_literal_df
from tallyhouse.plans import reports
from tallyhouse.plans.analyses import ANALYSES
from tallyhouse.plans.backfill import backfill_event_counts
from tallyhouse.plans.loads import LOADS
from tallyhouse.plans.nightly import FAILED, SELECTABLE_NAMES, refresh
from tallyhouse.plans.product import analyse_product
from tallyhouse.plans.publish import publish
from tallyhouse.plans.upkeep import maintain_tables
from tallyhouse.session import build_session
from tallyhouse.settings import DateRange, Exclusions, Run
from tallyhouse.sources.landing import Landing
from tallyhouse.streaming import STREAMS
from tallyhouse.warehouse.catalog import ANALYSIS_RESULTS, quarantine_of
from tallyhouse.warehouse.changes import change_log_spec
from tallyhouse.warehouse.table import BUCKET_BYTES, PERIOD_LENGTHS, Warehouse
from tallyhouse.warehouse.versions import Retention

_FILLED = [job.spec for job in (*LOADS, *STREAMS.values())]
_CHANGE_LOGS = [change_log_spec(load.spec) for load in LOADS]
_ACCOUNTS = [
    *map(quarantine_of, _FILLED),
    *_CHANGE_LOGS,
    *filter(None, (load.record_table for load in LOADS)),
]
_TABLES = {spec.name: spec for spec in (*_FILLED, *ANALYSIS_RESULTS, *_ACCOUNTS)}
_ANALYSES = ANALYSES | {"product_analysis_run": analyse_product}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if (
        options.command is _report
        and options.newest
        and options.name != "dashboard_series"
    ):
        parser.error(
            "--newest is for dashboard_series; give other reports --order date:desc and a --limit"
        )
    if (options.days_from or options.days_to) and not (
        options.name in _TABLES and _TABLES[options.name].dated_by
    ):
        parser.error(
            "--days-from and --days-to are for stored tables that are split by date; use --where"
        )
    logging.basicConfig(
        level=logging.WARNING, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    retention = (
        None
        if options.retain_hours is None
        else Retention(timedelta(hours=options.retain_hours))
    )
    layout = {"period": options.period, "bucket_bytes": options.bucket_mb << 20}
    warehouse = Warehouse(
        build_session(options.master), options.warehouse, retention=retention, **layout
    )
    return options.command(options, warehouse)


def _refresh(options: Namespace, warehouse: Warehouse) -> int:
    """Load every source into its tables."""
    landing = Landing(warehouse.spark, options.landing)
    outcomes = refresh(landing, warehouse, _run(options), options.only, options.resume)
    for outcome in outcomes:
        print(
            f"{outcome.job:<28}{outcome.status:<14}{outcome.error or outcome.stored_rows}"
        )
    return int(any(outcome.status == FAILED for outcome in outcomes))


def _backfill(options: Namespace, warehouse: Warehouse) -> int:
    """Recompute the event counts of a long look-back in chunks."""
    landing = Landing(warehouse.spark, options.landing)
    left = backfill_event_counts(
        landing,
        warehouse,
        _run(options),
        max_chunks=options.max_chunks,
        resume=options.resume,
    )
    print(f"{left} chunks left; go on with --resume" if left else "done")
    return 0


def _stream(options: Namespace, warehouse: Warehouse) -> int:
    """Keep a live table current as files land."""
    landing = Landing(warehouse.spark, options.landing)
    STREAMS[options.table].start(
        landing, warehouse, _run(options), every=options.every
    ).awaitTermination()
    return 0


def _report(options: Namespace, warehouse: Warehouse) -> int:
    """Show or export a report or a stored table."""
    if options.name in _TABLES:
        table = warehouse[_TABLES[options.name]]
        days = DateRange(options.days_from, options.days_to)
        return _show_or_export(
            table.fetch(
                options.where, _build_sort_columns(options), options.limit, days
            ),
            options,
        )
    if options.newest:
        rows = reports.dashboard_series(warehouse, newest=True)
    elif options.name in reports.VIEWS:
        rows = reports.VIEWS[options.name](warehouse)
    else:
        rows = reports.DATED_REPORTS[options.name](warehouse, options.target_date)
    return _show_or_export(_apply_query_options(rows, options), options)


def _lookup(options: Namespace, warehouse: Warehouse) -> int:
    """Show or export the rows of given keys, without going through their table."""
    spec = _TABLES[options.name]
    if options.keys_in:
        keys = warehouse.spark.read.parquet(options.keys_in)
    elif all(len(key) == len(spec.key) for key in options.key):
        keys = create_literal_df(
            warehouse.spark, dict.fromkeys(spec.key, "string"), options.key
        )
    else:
        raise SystemExit(
            f"a key of {spec.name} is given as: --key {' '.join(spec.key).upper()}"
        )
    return _show_or_export(warehouse[spec].lookup(keys), options)


def _publish(options: Namespace, warehouse: Warehouse) -> int:
    """Write all that the dashboard shows as a new edition of JSON files."""
    playbacks = Landing(warehouse.spark, options.landing).read("video_playbacks")
    edition = publish(warehouse, playbacks, Folder(warehouse.spark, options.site))
    print(f"edition {edition.number}")
    edition.summary().show(truncate=False)
    return 0


def _upkeep(options: Namespace, warehouse: Warehouse) -> int:
    """Fold the tables' layers together, and report how much their files hold."""
    for kept in maintain_tables(
        warehouse, [_TABLES[name] for name in options.tables], options.thorough
    ):
        sizes = f"{kept.stored_rows:,} rows stored, {kept.rows_on_disk:,} on disk"
        print(
            f"{kept.table:<24}{sizes}, {len(kept.left_behind)} superseded folders of other runs"
        )
    return 0


def _analyse(options: Namespace, warehouse: Warehouse) -> int:
    """Show or export an analysis of the raw exports."""
    landing = Landing(warehouse.spark, options.landing)
    return _show_or_export(
        _apply_query_options(
            _ANALYSES[options.name](landing, warehouse, _run(options)), options
        ),
        options,
    )


def _build_sort_columns(options: Namespace) -> list[Column]:
    return [
        F.desc(name) if descending else F.asc(name)
        for name, descending in options.order
    ]


def _sort_key(text: str) -> tuple[str, bool]:
    name, _, direction = text.partition(":")
    if direction not in ("", "asc", "desc"):
        raise ArgumentTypeError(f"{text} is not COLUMN, COLUMN:asc or COLUMN:desc")
    return name, direction == "desc"


def _apply_query_options(rows: DataFrame, options: Namespace) -> DataFrame:
    rows = rows.filter(options.where)
    rows = rows.orderBy(*_build_sort_columns(options)) if options.order else rows
    return rows if options.limit is None else rows.limit(options.limit)


def _show_or_export(rows: DataFrame, options: Namespace) -> int:
    if options.output:
        rows.write.format(options.format).option("header", True).save(options.output)
    else:
        rows.show(options.rows, truncate=False)
    return 0


def _superseded(options: Namespace, warehouse: Warehouse) -> int:
    """List the folders that later writes have replaced, for a retention job to remove."""
    for folder in warehouse.superseded_folders():
        print(folder)
    return 0


def _run(options: Namespace) -> Run:
    return Run(
        target_date=options.target_date,
        lookback_days=options.lookback_days,
        report_days=DateRange(options.reports_from, options.reports_to),
        app_id=options.app_id,
        exclusions=Exclusions(
            tuple(options.cities), tuple(options.countries), tuple(options.users)
        ),
        event_pattern=options.event_pattern,
        property_groups=options.property_groups,
        log_changes=options.log_changes,
    )


def _build_parser() -> ArgumentParser:
    defaults = Run()
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    shared = ArgumentParser(add_help=False)
    shared.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    shared.add_argument(
        "--period",
        choices=PERIOD_LENGTHS,
        default="month",
        help="how new tables are split",
    )
    shared.add_argument(
        "--bucket-mb",
        type=int,
        default=BUCKET_BYTES >> 20,
        help="the size of new hash buckets",
    )
    shared.add_argument(
        "--target-date", **day, default=defaults.target_date, help="default: yesterday"
    )
    shared.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )

    loading = ArgumentParser(add_help=False, parents=[shared])
    loading.add_argument(
        "--landing", required=True, help="the folder of the raw exports"
    )
    loading.add_argument("--lookback-days", type=int, default=defaults.lookback_days)
    loading.add_argument(
        "--reports-from",
        **day,
        help="load only reports requested for this day or later",
    )
    loading.add_argument(
        "--reports-to",
        **day,
        help="load only reports requested for this day or earlier",
    )
    loading.add_argument("--app-id", help="the app's id in store reports")
    loading.add_argument(
        "--event-pattern", default=defaults.event_pattern, help="like 'app_{}_ios'"
    )
    for kind in ("cities", "countries", "users"):
        loading.add_argument(
            f"--exclude-{kind}", dest=kind, nargs="+", default=[], help="test traffic"
        )

    parser = ArgumentParser(
        "tallyhouse", description="Marketing and product analytics for a mobile app."
    )
    parser.set_defaults(
        property_groups=None,
        log_changes=False,
        retain_hours=None,
        days_from=None,
        days_to=None,
    )
    commands = parser.add_subparsers(required=True)

    def command(action, parent: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), parents=[parent], help=action.__doc__
        )
        added.set_defaults(command=action)
        return added

    nightly = command(_refresh, loading)
    backfill = command(_backfill, loading)
    nightly.add_argument(
        "--only",
        nargs="+",
        default=[],
        choices=SELECTABLE_NAMES,
        metavar="NAME",
        help="%(choices)s",
    )
    nightly.add_argument(
        "--property-groups",
        type=int,
        help="how many user property groups to store; 0 for all",
    )
    nightly.add_argument(
        "--log-changes", action="store_true", help="record inserted and changed rows"
    )
    backfill.add_argument("--max-chunks", type=int, help="stop after this many chunks")
    for resumable in (nightly, backfill):
        resumable.add_argument(
            "--resume", action="store_true", help="skip what the last attempt finished"
        )

    stream = command(_stream, loading)
    stream.add_argument("table", choices=STREAMS)
    stream.add_argument(
        "--every", help="keep running at this interval, like '5 minutes'"
    )
    stream.add_argument(
        "--retain-hours",
        type=float,
        help="remove versions that this run superseded so long ago",
    )

    report = command(_report, shared)
    analyse = command(_analyse, loading)
    lookup = command(_lookup, shared)
    readable = {
        report: [*reports.VIEWS, *reports.DATED_REPORTS, *_TABLES],
        analyse: _ANALYSES,
        lookup: _TABLES,
    }
    for reading, names in readable.items():
        reading.add_argument(
            "name", choices=names, metavar="NAME", help="one of %(choices)s"
        )
        reading.add_argument(
            "--rows", type=int, default=100, help="how many rows to show"
        )
        reading.add_argument(
            "--output", help="write all rows to this new folder instead"
        )
        reading.add_argument(
            "--format", choices=("json", "csv", "parquet"), default="json"
        )
    for selecting in (report, analyse):
        selecting.add_argument(
            "--where", default="true", help="a SQL condition on the rows"
        )
        selecting.add_argument(
            "--order", nargs="+", type=_sort_key, default=[], metavar="COLUMN[:desc]"
        )
        selecting.add_argument(
            "--limit",
            type=int,
            help="keep this many rows, after the filter and the order",
        )
    report.add_argument(
        "--newest",
        action="store_true",
        help="dashboard_series: the newest days, not the oldest",
    )
    report.add_argument(
        "--days-from",
        **day,
        help="of a stored table, open only this day and later ones",
    )
    report.add_argument(
        "--days-to",
        **day,
        help="of a stored table, open only this day and earlier ones",
    )
    keys = lookup.add_mutually_exclusive_group(required=True)
    keys.add_argument(
        "--key",
        nargs="+",
        action="append",
        metavar="VALUE",
        help="one key's values; may be repeated",
    )
    keys.add_argument(
        "--keys-in", metavar="PATH", help="a Parquet table with the key's columns"
    )

    publishing = command(_publish, shared)
    upkeep = command(_upkeep, shared)
    publishing.add_argument(
        "--landing", required=True, help="the folder that holds video_playbacks"
    )
    publishing.add_argument(
        "--site", required=True, help="the folder that the page is served from"
    )
    loaded = [load.spec.name for load in LOADS]
    upkeep.add_argument(
        "--tables",
        nargs="+",
        choices=_TABLES,
        default=loaded,
        metavar="NAME",
        help="default: all",
    )
    upkeep.add_argument(
        "--thorough",
        action="store_true",
        help="fold all layers, however few rows they hide",
    )

    command(_superseded, shared)
    return parser
