"""Publications are complete, sorted and snapshot-consistent; a failed publish leaves the previous one intact."""

import json
from pathlib import Path

import pytest

from tallyhouse import Landing, cli
from tallyhouse.files import Folder
from tallyhouse.plans import loads, publish
from tallyhouse.plans.publish import DATASETS, SOURCE_TABLES, get_latest_publication
from tallyhouse.queries.sample import (
    LATEST_NIGHTLY_RUN,
    FULL_HISTORY_RUN,
    create_loaded_warehouse,
)
from tallyhouse.warehouse.catalog import STORE_DAILY
from tests.builders import make_store_segments
from tests.support import assert_same_rows, connect_duckdb, rows
from tests.test_queries_against_sql import QUERIES


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return Landing(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def edition(spark, sample, tmp_path_factory):
    warehouse = create_loaded_warehouse(
        spark,
        sample.root,
        *(load for load in loads.LOADS if load.spec in SOURCE_TABLES)
    )
    loads.event_counts(sample, warehouse, FULL_HISTORY_RUN)
    site = Folder(spark, tmp_path_factory.mktemp("site"))
    publish.publish(warehouse, sample.read("video_playbacks"), site)
    return get_latest_publication(site)


def read_published_dataset(publication, dataset):
    files = (
        Path(publication.site.path, file)
        for file in publication.contents[dataset]["files"]
    )
    return [json.loads(line) for file in files for line in file.open()]


@pytest.mark.parametrize("dataset", DATASETS)
def test_published_files_contain_all_rows_and_columns(sample, edition, dataset):
    assert_same_rows(
        edition.read(dataset), connect_duckdb(sample.root), QUERIES[dataset][1]
    )
    assert {tuple(row) for row in read_published_dataset(edition, dataset)} == {
        tuple(edition.contents[dataset]["columns"])
    }


def test_series_are_sorted_by_date_and_leaderboards_by_rank(edition):
    series = {
        "dashboard_series": ["date"],
        "paid_organic_daily": ["date"],
        "weekly_rollup": ["week_start"],
    }
    leaderboards = {
        "dashboard_keywords": ["rank"],
        "dashboard_videos": ["channel_id", "rank"],
    }
    for dataset, sort_columns in (series | leaderboards).items():
        sort_keys = [
            [row[name] for name in sort_columns]
            for row in read_published_dataset(edition, dataset)
        ]
        assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)
    checkpoints = [
        row["checkpoint"]
        for row in read_published_dataset(edition, "audience_retention")
    ]
    assert checkpoints[:8] == 2 * ["start", "30s", "60s", "end"]


def test_publication_uses_consistent_snapshot_and_survives_failed_run(
    spark, land, warehouse, tmp_path, monkeypatch
):
    def upsert_then_rollup(snapshot, weekly_rollup=publish.VIEWS["weekly_rollup"]):
        restated_df = (
            warehouse[STORE_DAILY].read().selectExpr("date", "9L AS downloads")
        )
        warehouse[STORE_DAILY].upsert(restated_df, LATEST_NIGHTLY_RUN.started_at)
        return weekly_rollup(snapshot)

    def get_published_state():
        latest = get_latest_publication(site)
        totals = dict(rows(latest.summary(), "dataset", "total"))
        return latest.number, totals["weekly_rollup"], totals["download_attribution"]

    landing = land(
        store_segments=make_store_segments("04-20", 50, 5, 3), video_playbacks=[]
    )
    site = Folder(spark, tmp_path / "site")
    loads.store_daily(landing, warehouse, LATEST_NIGHTLY_RUN)
    command = [
        "publish",
        "--warehouse",
        warehouse.root,
        "--landing",
        landing.root,
        "--site",
        site.path,
    ]
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    assert get_latest_publication(site) is None

    with monkeypatch.context() as patch:
        patch.setitem(publish.VIEWS, "weekly_rollup", upsert_then_rollup)
        assert cli.main(command) == 0 and get_published_state() == (1, 3, 3)
        patch.setitem(
            publish.VIEWS,
            "weekly_rollup",
            lambda _: spark.range(1).filter("assert_true(id < 0) IS NULL"),
        )
        with pytest.raises(Exception, match="is not true"):
            cli.main(command)
    assert get_published_state() == (1, 3, 3)
    assert cli.main(command) == 0 and get_published_state() == (2, 9, 9)
