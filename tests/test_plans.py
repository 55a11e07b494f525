"""Check physical plans for the properties that keep the jobs fast on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse import Landing
from tallyhouse.operators.ads import filter_by_listed_parents
from tallyhouse.plans import loads
from tallyhouse.plans.analyses import check_campaign_batches
from tallyhouse.queries import ads, events, store, users, video
from tallyhouse.queries.sample import LATEST_NIGHTLY_RUN, create_warehouse
from tallyhouse.session import new_scratch_path, get_shared_dir, staged
from tests.builders import make_ad_page
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def large(spark, data_root):
    """Return the sample data with automatic broadcast joins disabled, to simulate plans for large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    session.conf.set("spark.sql.debug.maxToStringFields", "500")
    return Landing(session, str(data_root / "sf0.001"))


@pytest.fixture
def plan(large):
    return lambda query: get_physical_plan(query(large.spark, large.root))


@pytest.mark.parametrize("load", loads.LOADS, ids=lambda load: load.name)
def test_loads_run_in_jvm_and_parse_each_body_once(large, load):
    plan_text = get_physical_plan(load.batch(large, LATEST_NIGHTLY_RUN))
    assert not re.search(
        "Python|CartesianProduct|NestedLoop|SinglePartition", plan_text
    )
    assert plan_text.count("parseJson(") <= plan_text.count("FileScan")
    assert not re.search(r"Filter .*(regexp_extract|parseJson)", plan_text)
    # Only the selected store report instances (one row per day) are broadcast regardless of size.
    assert "BroadcastExchange" not in plan_text or load is loads.store_daily


def test_widest_numeric_table_loads_without_codegen_fallback(spark, data_root):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.fallback", "false")
    assert loads.studio_video_stats.batch(
        Landing(session, str(data_root / "sf0.001")), LATEST_NIGHTLY_RUN
    ).collect()


def test_scans_use_predicate_pushdown_and_column_pruning(large, plan):
    counts_plan = get_physical_plan(loads.event_counts.batch(large, LATEST_NIGHTLY_RUN))
    assert (
        "EqualTo(shard_kind,final), GreaterThanOrEqual(shard_date,2025-04-01)"
        in counts_plan
    )
    assert "user_properties" not in counts_plan and "geo" not in counts_plan
    assert "GreaterThanOrEqual(event_timestamp," in get_physical_plan(
        loads.user_behavior.batch(large, LATEST_NIGHTLY_RUN)
    )
    assert "GreaterThanOrEqual(viewed_at," in plan(video.video_window_totals)
    assert "geo:struct<city:string,country:string>" in plan(
        events.excluded_traffic_report
    )
    assert "body" not in plan(store.store_report_choice)


@pytest.mark.parametrize(
    "query",
    [
        users.session_depth,
        users.ordered_activation_funnel,
        users.rolling_active_users,
        users.cohort_retention,
    ],
)
def test_sequence_queries_scan_events_once_without_joins(plan, query):
    plan_text = plan(query)
    assert plan_text.count("FileScan") == 1 and "Join" not in plan_text


def test_ad_networks_share_one_scan_and_deduplicate_before_shuffle(plan):
    plan_text = plan(ads.daily_metrics)
    assert plan_text.count("ad_pages.parquet") == 1
    assert re.search(r"WindowGroupLimit .*, 1, Partial", plan_text)


def test_heavy_users_are_counted_in_one_parallel_scan(large):
    heavy_users_df = events.approx_heavy_users(large.spark, large.root)
    assert heavy_users_df.collect()
    assert "Coalesce " not in get_physical_plan(
        heavy_users_df
    ) and "ReusedExchange" in get_physical_plan(heavy_users_df)


def test_profiles_do_not_collect_event_names_per_device(large):
    assert "collect_set(event_name" not in get_physical_plan(
        loads.user_behavior.batch(large, LATEST_NIGHTLY_RUN)
    )


def test_store_reports_are_selected_once_and_scanned_once_per_role(large):
    assert (
        get_physical_plan(loads.store_daily.batch(large, LATEST_NIGHTLY_RUN)).count(
            "FileScan"
        )
        == 2
    )


def listed_pages(landing):
    return filter_by_listed_parents(
        landing.read("ad_pages"), landing.read("ad_parents")
    )


def checked_batches(landing):
    return check_campaign_batches(
        landing, create_warehouse(landing.spark), LATEST_NIGHTLY_RUN
    )


@pytest.mark.parametrize("join", [listed_pages, checked_batches])
def test_joins_split_skewed_partitions(spark, land, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100")
    for _ in range(4):
        pages = [
            make_ad_page(network, [{"campaign_name": "hot"}])
            for network in ["apple", "meta"] * 50
        ]
        root = land(ad_pages=pages, ad_parents=[{"network": "apple", "id": "p1"}]).root

    joined_df = join(Landing(session, root))
    assert len(joined_df.collect()) >= 200
    final_plan = get_physical_plan(joined_df).partition("Initial Plan")[0]
    assert (
        final_plan.count("SortMergeJoin")
        == final_plan.count("SortMergeJoin(skew=true)")
        > 0
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_staged_data_is_written_to_shared_dir_and_removed_on_exit(spark):
    with pytest.raises(KeyboardInterrupt), staged(
        spark, spark.range(1, numPartitions=1)
    ) as staged_df:
        (file,) = (Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles())
        assert file.is_relative_to(get_shared_dir(spark))
        raise KeyboardInterrupt
    assert not file.parent.exists() and file.parent.parent.exists()


def test_cluster_does_not_fall_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
