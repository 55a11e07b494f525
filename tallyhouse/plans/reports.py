"""Reports over the warehouse tables, also exposed as named SQL views."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import literal, aliased_columns
from tallyhouse.models.response import download_response
from tallyhouse.operators import (
    behavior,
    content,
    dashboard,
    overview,
    paid,
    short_video,
    studio,
)
from tallyhouse.operators.events import activity_from_counts
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans.loads import LOADS
from tallyhouse.settings import ALL_DAYS, DateRange
from tallyhouse.warehouse import catalog
from tallyhouse.warehouse.changes import change_log_spec, count_net_changes
from tallyhouse.warehouse.spec import TableSpec
from tallyhouse.warehouse.table import Warehouse

Report = Callable[[Warehouse], DataFrame]


def _make_report(
    operator: Callable[..., DataFrame], *inputs: TableSpec | Report
) -> Report:
    """Build a report that applies ``operator`` to warehouse tables and other reports."""

    def read(warehouse: Warehouse) -> DataFrame:
        return operator(
            *(
                warehouse[i].read() if isinstance(i, TableSpec) else i(warehouse)
                for i in inputs
            )
        )

    return read


daily_activity = _make_report(activity_from_counts, catalog.EVENT_COUNTS)
paid_rows = _make_report(
    paid.paid_rows,
    catalog.SEARCH_KEYWORDS,
    catalog.GOOGLE_CAMPAIGNS,
    catalog.META_CAMPAIGNS,
    catalog.REDDIT_CAMPAIGNS,
)
daily_summary = _make_report(
    overview.daily_summary,
    catalog.STORE_DAILY,
    catalog.CHANNEL_DAILY,
    daily_activity,
    catalog.META_CAMPAIGNS,
    catalog.GOOGLE_CAMPAIGNS,
)


def dashboard_series(
    warehouse: Warehouse,
    newest: bool = False,
    limit: int = 90,
    days: DateRange = ALL_DAYS,
) -> DataFrame:
    """Return the main chart series for the first ``limit`` app store dates in ``days``, or the last if ``newest``.

    Video views use the channel table's own first or last ``limit`` dates. All three tables are pruned to the
    partitions around those dates, so the query cost does not grow with their history.
    """
    df = warehouse[catalog.STORE_DAILY].fetch(
        order=[F.desc("date") if newest else "date"], limit=limit, days=days
    )
    chart_range = DateRange(*df.agg(F.min("date"), F.max("date")).first())
    return dashboard.build_chart_series(
        df,
        activity_from_counts(warehouse[catalog.EVENT_COUNTS].read(chart_range)),
        warehouse[catalog.CHANNEL_DAILY].daily_totals(
            {"video_views": "sum(views)"}, limit, newest, days
        ),
    )


def dashboard_keywords(
    warehouse: Warehouse, order: Sequence[Column | str] = (), limit: int = 50
) -> DataFrame:
    """Return the top daily keyword rows, ranked by impressions by default."""
    sort_keys = [*(order or [F.desc("impressions")]), "date", "keyword"]
    top_keywords_df = warehouse[catalog.SEARCH_KEYWORDS].fetch(
        order=sort_keys, limit=limit
    )
    return dashboard.rank_keyword_days(top_keywords_df, sort_keys)


def dashboard_videos(
    warehouse: Warehouse, order: Sequence[Column | str] = (), limit: int = 10
) -> DataFrame:
    """Return the top catalog videos per channel, ranked by views by default."""
    sort_keys = [*(order or [F.desc("views")]), "video_id"]
    return dashboard.get_top_videos(
        warehouse[catalog.VIDEO_CATALOG].read(), sort_keys, limit
    )


# Maps each daily source, excluding the paid channels, to the table whose dates determine its freshness.
DAILY_SOURCES = {
    "store": catalog.STORE_DAILY,
    "events": catalog.EVENT_COUNTS,
    "video": catalog.CHANNEL_DAILY,
    "page": catalog.PAGE_DAILY,
    "short_video": catalog.SHORT_VIDEO_ACCOUNTS,
}


def source_freshness(warehouse: Warehouse, target_date: date) -> DataFrame:
    """Report the stored, missing and pending dates for each daily source and paid channel."""
    tables = {source: warehouse[spec].read() for source, spec in DAILY_SOURCES.items()}
    return overview.compute_freshness(tables, paid_rows(warehouse), target_date)


def churn_by_funnel_stage(
    warehouse: Warehouse, target_date: date, active_days: int = 7
) -> DataFrame:
    """Summarize churn by funnel stage. Users seen in the ``active_days`` up to ``target_date`` count as active."""
    active_since = DateRange.trailing(target_date, active_days).start
    return behavior.churn_by_stage(
        warehouse[catalog.USER_BEHAVIOR].read(), active_since
    )


def nightly_changes(warehouse: Warehouse, target_date: date) -> DataFrame:
    """Count inserted, changed and unchanged rows per load, based on the change logs for ``target_date``."""
    days = DateRange(target_date, target_date)
    changes_df = count_net_changes(
        union_by_name(
            warehouse[change_log_spec(load.spec)].read(days) for load in LOADS
        )
    )
    table_sizes_df = union_by_name(
        warehouse[load.spec]
        .read()
        .agg(
            *aliased_columns(
                job=literal(load.name),
                table_name=literal(load.spec.name),
                stored_rows="count(*)",
            )
        )
        for load in LOADS
    )
    counts_df = table_sizes_df.join(changes_df, "table_name", "left").fillna(0)
    unchanged = aliased_columns(unchanged="stored_rows - inserted - changed")
    return counts_df.select("job", "inserted", "changed", *unchanged, "stored_rows")


# Reports that also take an as-of date.
DATED_REPORTS = {
    "source_freshness": source_freshness,
    "churn_by_funnel_stage": churn_by_funnel_stage,
    "nightly_changes": nightly_changes,
}

VIEWS: dict[str, Report] = {
    "daily_summary": daily_summary,
    "daily_activity": daily_activity,
    "dashboard_series": dashboard_series,
    "dashboard_keywords": dashboard_keywords,
    "dashboard_videos": dashboard_videos,
    "daily_metrics": _make_report(paid.daily_metrics, paid_rows),
    "spend_by_channel": _make_report(paid.spend_by_channel, paid_rows),
    "campaign_efficiency": _make_report(paid.campaign_efficiency, paid_rows),
    "keyword_efficiency": _make_report(
        paid.keyword_efficiency, catalog.SEARCH_KEYWORDS
    ),
    "paid_organic_daily": _make_report(
        overview.paid_organic_daily, catalog.STORE_DAILY, catalog.SEARCH_KEYWORDS
    ),
    "paid_organic_total": _make_report(
        overview.paid_organic_total, catalog.STORE_DAILY, catalog.SEARCH_KEYWORDS
    ),
    "weekly_rollup": _make_report(
        overview.weekly_rollup, catalog.STORE_DAILY, daily_activity
    ),
    "acquisition_funnel": _make_report(
        overview.acquisition_funnel,
        paid_rows,
        catalog.STORE_DAILY,
        daily_activity,
        catalog.USER_BEHAVIOR,
    ),
    "download_response_model": _make_report(
        download_response, catalog.STORE_DAILY, paid_rows
    ),
    "video_ctr_tiers": _make_report(studio.video_ctr_tiers, catalog.STUDIO_VIDEO_STATS),
    "studio_reconciliation": _make_report(
        studio.reconcile_exports, catalog.STUDIO_TOTALS, catalog.STUDIO_CHART
    ),
    "short_video_gains": _make_report(
        short_video.snapshot_gains, catalog.SHORT_VIDEO_INSIGHTS
    ),
    "post_engagement_by_type": _make_report(
        content.engagement_by_type, catalog.POST_INSIGHTS, catalog.SHORT_VIDEO_INSIGHTS
    ),
}


def create_views(warehouse: Warehouse, names: Iterable[str] = VIEWS) -> None:
    """Register the named reports as Spark SQL temp views. The views reflect the tables as of this call."""
    for name in names:
        VIEWS[name](warehouse).createOrReplaceTempView(name)
