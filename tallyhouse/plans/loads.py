"""The nineteen load jobs. Each transforms landing data into one batch and upserts it into one warehouse table.

All loads are idempotent: rerunning one, or restarting it after an interruption, produces the same table. Reports
with overlapping dates are merged using each table's precedence rules, so date ranges can be loaded in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import literal
from tallyhouse.operators import (
    ads,
    behavior,
    events,
    journey,
    short_video,
    social,
    store,
    studio,
    video,
)
from tallyhouse.session import run_in_parallel, staged
from tallyhouse.settings import Run
from tallyhouse.sources.ad_networks import (
    APPLE,
    GOOGLE,
    META,
    NETWORKS,
    REDDIT,
    AdNetwork,
)
from tallyhouse.sources.event_shards import FINAL, INTRADAY, select_latest_shard, shards
from tallyhouse.sources.landing import Landing
from tallyhouse.warehouse import catalog
from tallyhouse.warehouse.merge import resolve_key_conflicts
from tallyhouse.warehouse.spec import TableSpec
from tallyhouse.warehouse.table import Warehouse, WriteResult
from tallyhouse.warehouse.validation import refused

# Default top-N limits on the user property groups stored per run, for a single shard and for a date range.
PROPERTY_GROUPS_PER_SHARD = 500
PROPERTY_GROUPS_PER_RANGE = 1000


@dataclass(frozen=True)
class Load:
    """A load job, invoked as ``load(landing, warehouse, run)``.

    Attributes:
        source: The source group that the load belongs to.
        inputs: Names of the required landing inputs.
        read: Returns the records in scope for the run.
        to_batch: Transforms the records into target table rows. Defaults to the identity function.
        to_quarantine: Selects the invalid records, for sources that can produce them.
        record_table: Table that stores the records themselves, for loads that audit all of their input.
        faulty_input: Reads invalid records directly from the inputs, where that is cheaper than staging the records.
        unsent_if_null: Columns where an incoming null preserves the existing value.
    """

    source: str
    spec: TableSpec
    inputs: tuple[str, ...]
    read: Callable[[Landing, Run], DataFrame]
    to_batch: Callable[[DataFrame], DataFrame] = lambda records: records
    to_quarantine: Callable[[DataFrame], DataFrame] | None = None
    record_table: TableSpec | None = None
    faulty_input: Callable[[Landing, Run], DataFrame] | None = None
    unsent_if_null: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.spec.name}_load"

    def batch(self, landing: Landing, run: Run) -> DataFrame:
        """Return the rows that the run would insert into an empty table, without writing them."""
        return resolve_key_conflicts(
            self.to_batch(self.read(landing, run)), self.spec
        ).drop(*self.spec.hidden_columns)

    def __call__(self, landing: Landing, warehouse: Warehouse, run: Run) -> WriteResult:
        change_log_date = run.target_date if run.log_changes else None
        upsert = partial(
            warehouse[self.spec].upsert,
            unsent_if_null=self.unsent_if_null,
            log_under=change_log_date,
        )
        spark = warehouse.spark
        quarantine = warehouse[catalog.quarantine_of(self.spec)]

        def write_all(records: DataFrame) -> WriteResult:
            writes = [lambda: upsert(self.to_batch(records), run.started_at)]
            if self.to_quarantine:
                writes.append(
                    lambda: quarantine.upsert(
                        self.to_quarantine(records), run.started_at
                    )
                )
            elif self.faulty_input:
                writes.append(
                    lambda: quarantine.upsert(
                        self.faulty_input(landing, run), run.started_at
                    )
                )
            if self.record_table:
                writes.append(
                    lambda: warehouse[self.record_table].upsert(records, run.started_at)
                )
            return run_in_parallel(spark, writes)[0]

        if not (self.to_quarantine or self.record_table):
            return write_all(self.read(landing, run))
        with staged(spark, self.read(landing, run)) as staged_df:
            return write_all(staged_df)


def visible_events(landing: Landing, run: Run) -> DataFrame:
    """Return the events that had landed as of the run."""
    events_df = landing.read("app_events")
    return (
        events_df.filter(f"landed_at < {literal(run.landed_before)}")
        if run.landed_before
        else events_df
    )


def counted_events(landing: Landing, run: Run) -> DataFrame:
    """Return the final shards in the lookback window, or the latest shard of either kind for a one-day lookback."""
    df = visible_events(landing, run)
    return (
        select_latest_shard(df, run.target_date)
        if run.lookback_days == 1
        else shards(df, FINAL, run.recent_days)
    )


def _read_property_groups(landing: Landing, run: Run) -> DataFrame:
    default_limit = (
        PROPERTY_GROUPS_PER_SHARD
        if run.lookback_days == 1
        else PROPERTY_GROUPS_PER_RANGE
    )
    limit = (
        default_limit if run.property_groups is None else run.property_groups or None
    )
    return events.user_property_counts(counted_events(landing, run), limit)


def _read_profiles(landing: Landing, run: Run) -> DataFrame:
    intraday_df = shards(visible_events(landing, run), INTRADAY)
    recent_df = intraday_df.filter(run.profile_days.covers_micros("event_timestamp"))
    filtered_df = events.exclude_traffic(recent_df, run.exclusions)
    profiles_df = behavior.user_behavior(
        filtered_df, behavior.event_counters_for_pattern(run.event_pattern)
    )
    status_df = behavior.with_churn_status(
        behavior.with_funnel_stage(profiles_df), active_since=run.profile_days.start
    )
    return status_df.selectExpr("*", f"{literal(run.target_date)} AS target_date")


def read_ad_records(
    landing: Landing, run: Run, networks: Sequence[AdNetwork] = NETWORKS
) -> DataFrame:
    """Parse and validate the records in the run's responses from ``networks`` in a single pass."""
    pages_df = landing.read("ad_pages", run.report_days)
    if any(network.listed_parents_only for network in networks):
        pages_df = ads.filter_by_listed_parents(pages_df, landing.read("ad_parents"))
    return ads.parse_ad_records(pages_df, networks)


def _make_ad_load(
    spec: TableSpec, network: AdNetwork, transform: Callable[[DataFrame], DataFrame]
) -> Load:
    return Load(
        "ads",
        spec,
        ("ad_pages", "ad_parents") if network.listed_parents_only else ("ad_pages",),
        partial(read_ad_records, networks=[network]),
        to_batch=lambda records: transform(ads.get_latest_records(records)),
        to_quarantine=(
            ads.refused_keywords
            if network.adds_up
            else partial(refused, source_id="response_id")
        ),
    )


def _make_simple_load(
    source: str,
    spec: TableSpec,
    inputs: tuple[str, ...],
    operator: Callable[..., DataFrame],
    **load_kwargs,
) -> Load:
    """Build a load that gets its records by passing the inputs to ``operator`` as positional arguments."""

    def read(landing: Landing, run: Run) -> DataFrame:
        return operator(*(landing.read(name, run.report_days) for name in inputs))

    return Load(source, spec, inputs, read, **load_kwargs)


def _read_store_instances(landing: Landing, run: Run) -> DataFrame:
    return store.read_instances(
        landing.read("store_segments"), run.app_id, run.report_days
    )


def _read_journey_records(landing: Landing, run: Run) -> DataFrame:
    return landing.read("journey_records", run.report_days)


def _apply_post_operator(
    operator: Callable[..., DataFrame], landing: Landing, run: Run
) -> DataFrame:
    listings_df, responses_df = (
        landing.read(name, run.report_days) for name in _POST_INPUTS
    )
    return operator(listings_df, responses_df, run.lookback_days)


_EVENT_INPUTS = ("app_events",)
_VIDEO_INPUTS = ("video_reports", "video_snippets")
_POST_INPUTS = ("social_posts", "social_insights")
_SHORT_VIDEO_INPUTS = ("short_video_pages",)
_STUDIO_INPUTS = ("studio_files",)

event_counts = Load(
    "events",
    catalog.EVENT_COUNTS,
    _EVENT_INPUTS,
    counted_events,
    events.daily_event_counts,
)
user_properties = Load(
    "events", catalog.USER_PROPERTIES, _EVENT_INPUTS, _read_property_groups
)
user_behavior = Load("events", catalog.USER_BEHAVIOR, _EVENT_INPUTS, _read_profiles)
user_journey = Load(
    "journey",
    catalog.USER_JOURNEY,
    ("journey_records",),
    _read_journey_records,
    to_batch=journey.flatten_journey,
    faulty_input=lambda landing, run: journey.get_invalid_records(
        _read_journey_records(landing, run)
    ),
)
store_daily = Load(
    "store",
    catalog.STORE_DAILY,
    ("store_segments",),
    _read_store_instances,
    to_batch=store.daily_figures,
    to_quarantine=store.overflowing_sums,
    record_table=catalog.STORE_INSTANCES,
    unsent_if_null=store.ENGAGEMENT_METRICS,
)
search_keywords = _make_ad_load(catalog.SEARCH_KEYWORDS, APPLE, ads.search_keywords)
google_campaigns = _make_ad_load(catalog.GOOGLE_CAMPAIGNS, GOOGLE, ads.google_campaigns)
meta_campaigns = _make_ad_load(catalog.META_CAMPAIGNS, META, ads.meta_campaigns)
reddit_campaigns = _make_ad_load(catalog.REDDIT_CAMPAIGNS, REDDIT, ads.reddit_campaigns)
channel_daily = _make_simple_load(
    "video", catalog.CHANNEL_DAILY, ("video_reports",), video.channel_with_impressions
)
video_catalog = _make_simple_load(
    "video", catalog.VIDEO_CATALOG, _VIDEO_INPUTS, video.video_catalog
)
video_snapshots = _make_simple_load(
    "video", catalog.VIDEO_SNAPSHOTS, _VIDEO_INPUTS, video.video_window_snapshot
)
page_daily = _make_simple_load(
    "social", catalog.PAGE_DAILY, ("social_insights",), social.page_daily
)
post_insights = Load(
    "social",
    catalog.POST_INSIGHTS,
    _POST_INPUTS,
    partial(_apply_post_operator, social.social_posts),
    faulty_input=partial(_apply_post_operator, social.overflowing_sums),
)
short_video_accounts = _make_simple_load(
    "short_video",
    catalog.SHORT_VIDEO_ACCOUNTS,
    _SHORT_VIDEO_INPUTS,
    short_video.account_snapshot,
)
short_video_insights = _make_simple_load(
    "short_video",
    catalog.SHORT_VIDEO_INSIGHTS,
    _SHORT_VIDEO_INPUTS,
    short_video.short_video_snapshot,
)
studio_totals = _make_simple_load(
    "studio", catalog.STUDIO_TOTALS, _STUDIO_INPUTS, studio.studio_totals
)
studio_chart = _make_simple_load(
    "studio", catalog.STUDIO_CHART, _STUDIO_INPUTS, studio.studio_chart
)
studio_video_stats = _make_simple_load(
    "studio",
    catalog.STUDIO_VIDEO_STATS,
    _STUDIO_INPUTS,
    studio.video_stat_records,
    to_batch=studio.studio_video_stats,
    to_quarantine=partial(refused, source_id="file_id"),
)

LOADS = (
    *(event_counts, user_properties, user_behavior, user_journey, store_daily),
    *(search_keywords, google_campaigns, meta_campaigns, reddit_campaigns),
    *(channel_daily, video_catalog, video_snapshots, page_daily, post_insights),
    *(
        short_video_accounts,
        short_video_insights,
        studio_totals,
        studio_chart,
        studio_video_stats,
    ),
)
