"""Aggregate app store report segments with schema drift into one row per day.

A report is delivered daily as one or more *instances*, each split into *segments*. Rows are reduced to
small *partial aggregates* in the task that parsed them. Partial aggregates from different segments can be
unioned, which lets the streaming job store them instead of the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.lists import last_index_of
from tallyhouse.functions.numbers import beyond_bigint, parse_bigint, widened
from tallyhouse.functions.sql import (
    any_of,
    first_matching_label,
    literal,
    aliased_columns,
    is_in,
    explode_rows,
    struct_of,
)
from tallyhouse.functions.text import (
    contains_ignoring_case,
    is_not_blank,
    trim_whitespace,
)
from tallyhouse.functions.times import leading_date
from tallyhouse.operators.rows import (
    latest_per_key,
    union_by_name,
    filter_without_pushdown,
)
from tallyhouse.session import checkpoint_df
from tallyhouse.settings import ALL_DAYS, DateRange
from tallyhouse.sources.delimited import parse_tsv_headers, parse_tsv_rows
from tallyhouse.warehouse.validation import SUM_OVERFLOW

INSTANCE_KEY = ("report_name", "processing_date", "instance_no")
# Wide enough that partial sums cannot overflow. A total that overflows bigint is quarantined without affecting others.
SUM_TYPE = "decimal(29,0)"

# Known header aliases for each column, in priority order.
HEADER_ALIASES = {
    "report_date": ("Date",),
    "download_type": ("Download Type",),
    "app_id": (
        "App Apple ID",
        "AppAppleId",
        "Apple Identifier",
        "Apple ID",
        "app_apple_id",
        "appAppleId",
        "App Apple Identifier",
    ),
    "units": (
        "Counts",
        "Count",
        "First Time Downloads",
        "firstTimeDownloads",
        "App Units",
        "AppUnits",
        "Units",
        "Installs",
        "Installations",
    ),
    "impressions": (
        "Impressions",
        "App Impressions",
        "Total Impressions",
        "impressions",
        "Impression Count",
    ),
    "impressions_unique": (
        "Unique Impressions",
        "Impressions Unique Device",
        "unique_impressions",
        "Unique Device Impressions",
    ),
    "page_views": (
        "Page Views",
        "App Page Views",
        "page_views",
        "Product Page Views",
        "Store Page Views",
    ),
    "page_views_unique": (
        "Unique Page Views",
        "Page Views Unique Device",
        "unique_page_views",
    ),
}

# Headers of the traffic source dimensions.
SOURCE_HEADERS = {
    "territory": ("Territory",),
    "device": ("Device",),
    "source_type": ("Source Type",),
}

# Spellings of the download type that counts as a new user.
FIRST_TIME_TYPES = (
    "First-time download",
    "firstTimeDownload",
    "First Time Download",
    "FIRST_TIME_DOWNLOAD",
    "first_time_download",
    "1",
)
_IS_COUNTED = f"download_type IS NULL OR {is_in('download_type', FIRST_TIME_TYPES)}"

# Report name substrings that match each role, in priority order.
DOWNLOADS, ENGAGEMENT = "downloads", "engagement"
REPORT_ROLES = {
    DOWNLOADS: ("App Downloads",),
    ENGAGEMENT: ("App Store Engagement", "App Engagement", "App Store Discovery"),
}

ENGAGEMENT_METRICS = (
    "impressions",
    "impressions_unique",
    "page_views",
    "page_views_unique",
)
SUM_COLUMNS = ("downloads", *ENGAGEMENT_METRICS)
# Status of an instance whose metrics for a role were written to the daily table.
WRITTEN = "written"
# Each engagement alias is identified by its index in this list, so a set of aliases fits in an integer bitmask.
_METRIC_ALIASES = [
    (metric, alias) for metric in ENGAGEMENT_METRICS for alias in HEADER_ALIASES[metric]
]
_INVALID_ALIAS_MASK = "bit_or(IF(has_junk, shiftleft(1L, alias_no), 0L))"


def resolve_aliases(
    segments: DataFrame,
    passthrough_cols: Sequence[str],
    columns: Sequence[str],
    app_id: str | None,
    **header_exprs: str,
) -> DataFrame:
    """Parse segments into one row per line, with ``row_no``, raw ``cells``, ``columns`` and ``own_app``.

    Each column takes the trimmed value of the first alias present in the segment's header, even if blank.
    It is an empty string if the row is too short and null if no alias is present. Rows without an app ID
    are attributed to the configured app. ``header_exprs`` adds columns evaluated once per ``header``.
    """
    columns, headers = (
        list(dict.fromkeys([*columns, "app_id"])),
        HEADER_ALIASES | SOURCE_HEADERS,
    )
    index_exprs = {
        name: f"coalesce({', '.join(last_index_of('header', alias) for alias in headers[name])})"
        for name in columns
    }
    value_exprs = (
        f"IF({name} IS NULL, NULL, coalesce({trim_whitespace(f'get(cells, {name})')}, '')) AS {name}"
        for name in columns
    )
    is_own_app = (
        "true" if app_id is None else is_in("coalesce(app_id, '')", ("", app_id))
    )
    return (
        parse_tsv_rows(segments, passthrough_cols, index_exprs | header_exprs)
        .selectExpr(
            *passthrough_cols,
            *header_exprs,
            "record_no AS row_no",
            "cells",
            *value_exprs,
        )
        .selectExpr("*", f"{is_own_app} AS own_app")
    )


def filter_app(df: DataFrame) -> DataFrame:
    """Keep only rows that belong to the configured app."""
    return filter_without_pushdown(df, "own_app")


def report_rows(segments: DataFrame, app_id: str | None) -> DataFrame:
    """Return all segment rows in a unified schema; see :func:`resolve_aliases`."""
    return resolve_aliases(segments, ["segment_id"], list(HEADER_ALIASES), app_id).drop(
        "cells"
    )


def header_drift(segments: DataFrame) -> DataFrame:
    """Return the date range in which each report used each header, and the column it ``feeds`` (null if unmapped).

    A known header that disappears when an unknown one appears indicates a renamed column the load no longer finds.
    """
    target_column = first_matching_label(
        {column: is_in("header", aliases) for column, aliases in HEADER_ALIASES.items()}
    )
    return (
        parse_tsv_headers(segments, ["report_name", "processing_date"])
        .selectExpr(
            "report_name",
            "processing_date",
            "explode(array_distinct(header)) AS header",
        )
        .groupBy("report_name", "header")
        .agg(
            *aliased_columns(
                first_date="min(processing_date)",
                last_date="max(processing_date)",
                segments="count(*)",
            )
        )
        .select("*", *aliased_columns(feeds=target_column))
    )


def aggregate_instances(segments: DataFrame) -> DataFrame:
    """Return each instance's ``segments`` count and lowest ``report_position`` without reading segment bodies."""
    return segments.groupBy(*INSTANCE_KEY).agg(
        *aliased_columns(report_position="min(report_position)", segments="count(*)")
    )


def select_report(instances: DataFrame) -> DataFrame:
    """Select one report per role, and its first instance on each processing date.

    Matching reports are ranked by substring priority, then position in the store's list, then name.
    The window runs over instance aggregates, only a few rows per day regardless of the segment count.
    """
    roles = explode_rows(
        {"role": literal(role), "preference": _preference_rank(role)}
        for role in REPORT_ROLES
    )
    preferred_report = "first(report_name) OVER (PARTITION BY role ORDER BY preference, report_position, report_name)"
    return (
        instances.select("*", roles)
        .filter("preference IS NOT NULL")
        .select("*", *aliased_columns(best=preferred_report))
        .filter("report_name = best")
        .groupBy("role", *INSTANCE_KEY)
        .agg(*aliased_columns(segments="sum(segments)"))
        .groupBy("role", "processing_date", "report_name")
        .agg(
            *aliased_columns(
                instance_no="min(instance_no)", segments="min_by(segments, instance_no)"
            )
        )
    )


def filter_selected_instances(
    df: DataFrame, selected_instances: DataFrame, role: str
) -> DataFrame:
    """Filter segments or partial aggregates to the instances :func:`select_report` selected for ``role``."""
    instance_keys = selected_instances.filter(f"role = {literal(role)}").select(
        *INSTANCE_KEY
    )
    return df.join(F.broadcast(instance_keys), list(INSTANCE_KEY), "left_semi")


def _preference_rank(role: str) -> str:
    ranked_substrings = enumerate(REPORT_ROLES[role])
    return first_matching_label(
        {
            rank: contains_ignoring_case("report_name", substring)
            for rank, substring in ranked_substrings
        }
    )


def _filter_by_role(segments: DataFrame, role: str) -> DataFrame:
    return segments.filter(f"{_preference_rank(role)} IS NOT NULL")


def _parse_download_lines(
    segments: DataFrame, app_id: str | None, *extra_cols: str
) -> DataFrame:
    columns = ("report_date", "download_type", "units", *extra_cols)
    rows = filter_app(
        resolve_aliases(
            _filter_by_role(segments, DOWNLOADS), INSTANCE_KEY, columns, app_id
        )
    )
    return rows.select("*", *aliased_columns(date=leading_date("report_date")))


def aggregate_downloads(
    segments: DataFrame, app_id: str | None, *group_cols: str
) -> DataFrame:
    """Aggregate first-time ``downloads`` and ``has_units`` by download report instance, data date and ``group_cols``.

    All rows count if a segment has no download type column. Non-numeric values are ignored. Rows without a valid
    date are grouped under a null ``date``, only to record that the instance was not empty.
    """
    agg_exprs = aliased_columns(
        downloads=f"coalesce(sum(IF({_IS_COUNTED}, {widened(parse_bigint('units'))}, NULL)), 0)",
        has_units="bool_or(units IS NOT NULL)",
    )
    return (
        _parse_download_lines(segments, app_id, *group_cols)
        .groupBy(*INSTANCE_KEY, "date", *group_cols)
        .agg(*agg_exprs)
    )


def _repartition_by_processing_date(df: DataFrame) -> DataFrame:
    """Shuffle once so later steps, up to the join of downloads and engagement, can reuse the partitioning."""
    return df.repartition("processing_date")


def _latest_day_totals(partial_aggs: DataFrame) -> DataFrame:
    agg_exprs = aliased_columns(
        downloads="sum(downloads)", has_units="bool_or(has_units)"
    )
    return latest_per_key(
        _repartition_by_processing_date(partial_aggs)
        .groupBy(*INSTANCE_KEY, "date")
        .agg(*agg_exprs),
        INSTANCE_KEY,
        ["date"],
    )


def first_time_downloads(partial_aggs: DataFrame) -> DataFrame:
    """Return each instance's downloads on its latest data date, if that date has units. Bigint overflow yields null."""
    valid_totals = _latest_day_totals(partial_aggs).filter(
        "date IS NOT NULL AND has_units"
    )
    return valid_totals.selectExpr(
        *INSTANCE_KEY, "date", "try_cast(downloads AS BIGINT) AS downloads"
    )


def latest_date_rows(df: DataFrame) -> DataFrame:
    """Return all rows for each instance's latest ``date``. Each task drops older dates before the shuffle."""
    date_rank = (
        f"rank() OVER (PARTITION BY {', '.join(INSTANCE_KEY)} ORDER BY date DESC)"
    )
    return (
        df.select("*", *aliased_columns(_age=date_rank)).filter("_age = 1").drop("_age")
    )


def download_types(segments: DataFrame, app_id: str | None) -> DataFrame:
    """List the download types on each counted instance's latest date, to detect unrecognized spellings."""
    type_counts = (
        filter_without_pushdown(
            _parse_download_lines(segments, app_id), "date IS NOT NULL"
        )
        .groupBy(*INSTANCE_KEY, "date", "download_type")
        .agg(
            *aliased_columns(
                line_count="count(*)", has_units="bool_or(units IS NOT NULL)"
            )
        )
    )
    return (
        latest_date_rows(type_counts)
        .select(
            "*",
            *aliased_columns(
                counted=f"bool_or(has_units) OVER (PARTITION BY {', '.join(INSTANCE_KEY)})"
            ),
        )
        .filter("counted AND download_type IS NOT NULL")
        .select(
            *INSTANCE_KEY,
            "download_type",
            "line_count",
            *aliased_columns(first_time=is_in("download_type", FIRST_TIME_TYPES)),
        )
    )


def aggregate_engagement(
    segments: DataFrame, app_id: str | None, *group_cols: str
) -> DataFrame:
    """Aggregate ``total`` and ``has_junk`` by engagement report instance, ``layout``, ``alias_no`` and ``group_cols``.

    ``layout`` is a bitmask of the aliases present in a header. Every alias is summed, because the one to
    use is only known once the whole instance has been read. Rows whose header has no known alias are
    grouped under ``alias_no`` -1.
    """
    alias_structs = ", ".join(
        f"struct({alias_no} AS alias_no, {last_index_of('header', alias)} AS place)"
        for alias_no, (_, alias) in enumerate(_METRIC_ALIASES)
    )
    aliases = f"filter(array({alias_structs}), found -> found.place IS NOT NULL)"
    layout = "aggregate(aliases, 0L, (bits, a) -> bits | shiftleft(1L, a.alias_no))"
    rows = resolve_aliases(
        _filter_by_role(segments, ENGAGEMENT),
        INSTANCE_KEY,
        group_cols,
        app_id,
        aliases=aliases,
        layout=layout,
    )
    cells = (
        filter_app(rows)
        .selectExpr(
            *INSTANCE_KEY, *group_cols, "layout", "cells", "inline_outer(aliases)"
        )
        .selectExpr(
            *INSTANCE_KEY,
            *group_cols,
            "layout",
            "coalesce(alias_no, -1) AS alias_no",
            "get(cells, place) AS cell",
        )
        .selectExpr("*", f"{widened(parse_bigint('cell'))} AS number")
    )
    return cells.groupBy(*INSTANCE_KEY, *group_cols, "layout", "alias_no").agg(
        *aliased_columns(
            total="coalesce(sum(number), 0)",
            has_junk=f"count_if(number IS NULL AND {is_not_blank('cell')}) > 0",
        )
    )


def engagement_totals(partial_aggs: DataFrame) -> DataFrame:
    """Sum each instance's impressions and page views across all dates. A sum is null only on bigint overflow.

    A single malformed value invalidates its alias for the whole instance; each segment then falls back to
    the next alias in its header.
    """
    cast_exprs = (
        f"try_cast({metric} AS BIGINT) AS {metric}" for metric in ENGAGEMENT_METRICS
    )
    return _engagement_sums(partial_aggs).selectExpr(*INSTANCE_KEY, *cast_exprs)


def _engagement_sums(partial_aggs: DataFrame) -> DataFrame:
    alias_totals = (
        _repartition_by_processing_date(partial_aggs)
        .select(
            "*",
            *aliased_columns(
                spoiled=f"{_INVALID_ALIAS_MASK} OVER (PARTITION BY {', '.join(INSTANCE_KEY)})"
            ),
        )
        .groupBy(*INSTANCE_KEY, "layout", "alias_no", "spoiled")
        .agg(*aliased_columns(total="sum(total)"))
    )

    def get_first_valid_alias_total(metric: str) -> str:
        is_metric_alias = is_in(
            "alias_no",
            (
                alias_no
                for alias_no, (alias_metric, _) in enumerate(_METRIC_ALIASES)
                if alias_metric == metric
            ),
        )
        return f"min_by(total, IF({is_metric_alias} AND spoiled & shiftleft(1L, alias_no) = 0, alias_no, NULL))"

    return (
        alias_totals.groupBy(*INSTANCE_KEY, "layout")
        .agg(
            *aliased_columns(
                **{
                    metric: get_first_valid_alias_total(metric)
                    for metric in ENGAGEMENT_METRICS
                }
            )
        )
        .groupBy(*INSTANCE_KEY)
        .agg(
            *aliased_columns(
                **{
                    metric: f"coalesce(sum({metric}), 0)"
                    for metric in ENGAGEMENT_METRICS
                }
            )
        )
    )


def build_instance_records(
    instance_listing: DataFrame, downloads: DataFrame, engagement: DataFrame
) -> DataFrame:
    """Build a status record for every instance from the partial aggregates of the selected instances.

    ``as_downloads`` and ``as_engagement`` are null if the instance's report was not selected for that role,
    otherwise ``written`` or the reason it was skipped. ``date`` is the data date that its processing date
    writes to. The five sums are exact.

    Args:
        instance_listing: The output of :func:`select_report`, plus any other instances to track, with a null role.
    """
    role_flags = {
        f"is_{role}": f"bool_or(role <=> {literal(role)})" for role in REPORT_ROLES
    }
    agg_exprs = aliased_columns(
        day="max(date)",
        has_units="bool_or(has_units)",
        **{name: f"max({name})" for name in SUM_COLUMNS},
    )
    combined = _repartition_by_processing_date(
        union_by_name(
            [
                instance_listing,
                _latest_day_totals(downloads),
                _engagement_sums(engagement),
            ]
        )
    )
    instances = combined.groupBy(*INSTANCE_KEY).agg(
        *aliased_columns(**role_flags), *agg_exprs
    )
    with_date = instances.select(
        "*",
        *aliased_columns(
            date="max(IF(has_units, day, NULL)) OVER (PARTITION BY processing_date)"
        ),
    )

    def build_status_expr(role: str, **skip_conditions: str) -> str:
        is_selected_report = (
            f"bool_or(is_{role}) OVER (PARTITION BY processing_date, report_name)"
        )
        return first_matching_label(
            {
                None: f"NOT {is_selected_report}",
                "other_instance": f"NOT is_{role}",
                **skip_conditions,
            },
            WRITTEN,
        )

    status_cols = aliased_columns(
        as_downloads=build_status_expr(
            DOWNLOADS,
            no_lines="downloads IS NULL",
            no_date="day IS NULL",
            no_count_column="NOT has_units",
        ),
        as_engagement=build_status_expr(
            ENGAGEMENT, no_lines="impressions IS NULL", no_downloads="date IS NULL"
        ),
    )
    return with_date.select(*INSTANCE_KEY, *status_cols, "date", *SUM_COLUMNS)


def daily_figures(records: DataFrame) -> DataFrame:
    """Aggregate :func:`build_instance_records` output to one row per data date. Sums that overflow bigint become 0.

    Downloads come from the latest processing date that wrote to the data date. Engagement comes from the latest one
    with engagement data, or is null. Those dates are returned as ``downloads_processed`` and ``engagement_processed``.
    """
    written_dates = {
        role: f"IF(as_{role} = {literal(WRITTEN)}, processing_date, NULL)"
        for role in REPORT_ROLES
    }

    def get_latest_value(role: str, metric: str) -> str:
        return (
            f"max_by(coalesce(try_cast({metric} AS BIGINT), 0), {written_dates[role]})"
        )

    agg_exprs = aliased_columns(
        downloads=get_latest_value(DOWNLOADS, "downloads"),
        redownloads="0L",
        **{
            metric: get_latest_value(ENGAGEMENT, metric)
            for metric in ENGAGEMENT_METRICS
        },
        **{
            f"{role}_processed": f"max({date_expr})"
            for role, date_expr in written_dates.items()
        },
    )
    return records.filter("date IS NOT NULL").groupBy("date").agg(*agg_exprs)


def overflowing_sums(records: DataFrame) -> DataFrame:
    """Return a quarantine row, with the instance key and exact value, for each sum that overflows bigint."""
    unpivoted_sums = explode_rows(
        {"record_no": literal(record_no), "metric": literal(name), "sum": name}
        for record_no, name in enumerate(SUM_COLUMNS, 1)
    )
    quarantine_cols = aliased_columns(
        date="processing_date",
        source_id="xxhash64(report_name, instance_no)",
        reason=literal(SUM_OVERFLOW),
        payload=f"to_json({struct_of([*INSTANCE_KEY, 'metric', 'sum'])})",
    )
    return (
        records.select(*INSTANCE_KEY, unpivoted_sums)
        .filter(beyond_bigint("sum"))
        .select("record_no", *quarantine_cols)
    )


def _list_instances(segments: DataFrame) -> DataFrame:
    instances = aggregate_instances(segments)
    return checkpoint_df(
        union_by_name([select_report(instances), instances]).select(
            "role", *INSTANCE_KEY
        )
    )


def read_instances(
    segments: DataFrame, app_id: str | None, processed: DateRange = ALL_DAYS
) -> DataFrame:
    """Run :func:`build_instance_records` for the processing dates in ``processed``.

    Reports are selected across all segments, so a date on which the usual report is missing never falls back
    to a different one. Only the selected instances are parsed.
    """
    instance_listing, segments_in_range = (
        df.filter(processed.covers("processing_date"))
        for df in (_list_instances(segments), segments)
    )
    return build_instance_records(
        instance_listing,
        aggregate_downloads(
            filter_selected_instances(segments_in_range, instance_listing, DOWNLOADS),
            app_id,
        ),
        aggregate_engagement(
            filter_selected_instances(segments_in_range, instance_listing, ENGAGEMENT),
            app_id,
        ),
    )


def audit_instances(
    records: DataFrame, segments: DataFrame, app_id: str | None
) -> DataFrame:
    """Return one row per recorded instance and role, with its ``outcome``, target ``date`` and segment statistics.

    Overwrites are derived from the full set of records, regardless of the order they were created in. Row counts
    and sums are computed here for all instances, including those the load did not need to parse.
    """
    instance_totals = union_by_name(
        [
            _latest_day_totals(aggregate_downloads(segments, app_id)).filter(
                "date IS NOT NULL AND has_units"
            ),
            _engagement_sums(aggregate_engagement(segments, app_id)),
        ]
    )
    rows = resolve_aliases(segments, INSTANCE_KEY, (), app_id).select(
        *INSTANCE_KEY, "own_app"
    )
    agg_exprs = aliased_columns(
        own_lines="count_if(own_app)",
        overflow=f"bool_or({any_of(map(beyond_bigint, SUM_COLUMNS))})",
    )
    instance_stats = (
        union_by_name([rows, instance_totals]).groupBy(*INSTANCE_KEY).agg(*agg_exprs)
    )

    status_by_role = {role: f"as_{role}" for role in REPORT_ROLES}
    status_by_role["none"] = (
        f"IF(coalesce({', '.join(status_by_role.values())}) IS NULL, 'other_report', NULL)"
    )
    roles = explode_rows(
        {
            "role": literal(role),
            "verdict": status,
            "date": f"IF({status} = {literal(WRITTEN)}, date, NULL)",
        }
        for role, status in status_by_role.items()
    )
    is_latest = "processing_date = max(processing_date) OVER (PARTITION BY role, date)"
    return (
        records.select(*INSTANCE_KEY, roles)
        .filter("verdict IS NOT NULL")
        .join(instance_stats, list(INSTANCE_KEY), "left")
        .select(
            "role",
            *INSTANCE_KEY,
            *aliased_columns(
                own_lines="coalesce(own_lines, 0)",
                outcome=f"IF(date IS NULL, verdict, IF({is_latest}, 'stored', 'overwritten'))",
                date="date",
                overflow="overflow IS TRUE",
            ),
        )
    )


def traffic_sources(segments: DataFrame, app_id: str | None) -> DataFrame:
    """Break down :func:`daily_figures` impressions, page views and downloads by territory, device and source type.

    Each segment is parsed once into partial aggregates by source, which determine both the instances used and the
    breakdown. If a daily total is 0 because of bigint overflow, its breakdown values are 0 too.
    """
    instance_listing = _list_instances(segments)
    downloads, engagement = (
        filter_selected_instances(segments, instance_listing, role)
        for role in REPORT_ROLES
    )
    downloads = checkpoint_df(
        aggregate_downloads(downloads, app_id, "download_type", *SOURCE_HEADERS)
    )
    engagement = checkpoint_df(
        aggregate_engagement(engagement, app_id, *SOURCE_HEADERS)
    )
    daily_metrics = daily_figures(
        build_instance_records(instance_listing, downloads, engagement)
    )

    latest_dates = daily_metrics.selectExpr(
        "date", "downloads_processed AS processing_date"
    )
    latest_downloads = downloads.filter(_IS_COUNTED).join(
        latest_dates, ["date", "processing_date"]
    )
    invalid_aliases = engagement.groupBy("processing_date").agg(
        *aliased_columns(spoiled=_INVALID_ALIAS_MASK)
    )
    latest_dates = daily_metrics.selectExpr(
        "date", "engagement_processed AS processing_date"
    ).join(invalid_aliases, "processing_date")

    def get_first_valid_alias_total(metric: str) -> str:
        metric_mask = sum(
            1 << alias_no
            for alias_no, (alias_metric, _) in enumerate(_METRIC_ALIASES)
            if alias_metric == metric
        )
        valid_mask = f"(layout & ~spoiled & {metric_mask})"
        return f"IF(shiftleft(1L, alias_no) = {valid_mask} & -{valid_mask}, total, 0)"

    engagement_exprs = {
        metric: get_first_valid_alias_total(metric)
        for metric in ("impressions", "page_views")
    }
    latest_engagement = engagement.join(latest_dates, "processing_date").select(
        "date", *SOURCE_HEADERS, *aliased_columns(**engagement_exprs)
    )
    source_cols = aliased_columns(
        **{
            name: f"coalesce(nullif({name}, ''), '(unknown)')"
            for name in SOURCE_HEADERS
        }
    )
    agg_exprs = {
        metric: f"coalesce(sum({metric}), 0)"
        for metric in (*engagement_exprs, "downloads")
    }
    cast_exprs = {
        metric: f"IF({beyond_bigint(f'sum({metric}) OVER (PARTITION BY date)')}, 0, try_cast({metric} AS BIGINT))"
        for metric in agg_exprs
    }
    breakdown = (
        union_by_name([latest_engagement, latest_downloads])
        .groupBy("date", *source_cols)
        .agg(*aliased_columns(**agg_exprs))
    )
    return breakdown.select("date", *SOURCE_HEADERS, *aliased_columns(**cast_exprs))
