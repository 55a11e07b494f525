"""Tests for the nightly run, the reports built on its tables, and the CLI."""

import json
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from tallyhouse import Landing, Run, Warehouse, cli
from tallyhouse.operators.behavior import APP_EVENTS
from tallyhouse.plans import reports
from tallyhouse.plans.analyses import ANALYSES
from tallyhouse.plans.loads import LOADS
from tallyhouse.plans.nightly import refresh, select_loads
from tallyhouse.queries import overview, users
from tallyhouse.queries.sample import LATEST_NIGHTLY_RUN, FULL_HISTORY_RUN
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.warehouse.catalog import ANALYSIS_RESULTS
from tests.builders import (
    make_ad_page,
    day,
    make_event,
    make_store_segments,
    make_studio_file,
)
from tests.support import assert_same_rows, connect_duckdb, rows
from tests.test_queries_against_sql import QUERIES

RUN = Run(target_date=day("04-30"))


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return Landing(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def filled(spark, sample, tmp_path_factory):
    """Return a warehouse populated by a nightly run, with event counts backfilled for the full history."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("filled")))
    refresh(sample, warehouse, FULL_HISTORY_RUN, only=["event_counts_load"])
    assert {
        outcome.status for outcome in refresh(sample, warehouse, LATEST_NIGHTLY_RUN)
    } == {"loaded"}
    return warehouse


def test_nightly_run_is_idempotent(sample, filled):
    rows_before = [rows(filled[load.spec].read()) for load in LOADS]
    rerun = Run(
        LATEST_NIGHTLY_RUN.target_date,
        app_id=LATEST_NIGHTLY_RUN.app_id,
        exclusions=LATEST_NIGHTLY_RUN.exclusions,
    )
    outcomes = refresh(sample, filled, replace(rerun, log_changes=True))
    assert [rows(filled[load.spec].read()) for load in LOADS] == rows_before
    assert [outcome.stored_rows for outcome in outcomes] == list(map(len, rows_before))
    assert rows(
        reports.nightly_changes(filled, rerun.target_date), "inserted", "changed"
    ) == len(LOADS) * [(0, 0)]


def test_change_log_matches_diff_of_consecutive_runs(spark, sample, tmp_path):
    connection = connect_duckdb(sample.root)
    connection.sql("SET TimeZone = 'UTC'")
    cutoff_filters = {
        "app_events": "landed_at < '2025-04-30 02:00:00'",
        "store_segments": "processing_date < '2025-05-01'",
    }
    for name in SCHEMAS:
        condition = (
            "fetched_at < '2025-05-01'"
            if "fetched_at" in SCHEMAS[name]
            else cutoff_filters.get(name, "true")
        )
        connection.sql(f"FROM {name} WHERE {condition}").write_parquet(
            str(tmp_path / f"{name}.parquet")
        )
    nightly_runs = (
        Landing(spark, str(tmp_path)),
        replace(LATEST_NIGHTLY_RUN, target_date=day("04-29")),
    ), (sample, LATEST_NIGHTLY_RUN)

    def diff_batches(load):
        batches = (
            load.batch(*run_args).drop(*load.spec.unlogged).collect()
            for run_args in nightly_runs
        )
        old, new = (
            {tuple(row[name] for name in load.spec.key): row for row in batch}
            for batch in batches
        )
        changed = sum(old[key] != new[key] for key in old.keys() & new.keys())
        return (
            load.name,
            len(new.keys() - old.keys()),
            changed,
            len(old) - changed,
            len(old | new),
        )

    changes = rows(overview.warehouse_change_log(spark, sample.root))
    assert changes == sorted(
        run_in_parallel(spark, [partial(diff_batches, load) for load in LOADS])
    )
    assert all(sum(column) > 0 for column in list(zip(*changes))[1:])


@pytest.mark.parametrize("name", sorted(reports.VIEWS.keys() & QUERIES.keys()))
def test_warehouse_views_match_reference_sql(spark, sample, filled, name):
    reports.create_views(filled, [name])
    assert_same_rows(
        spark.sql(f"SELECT * FROM {name}"),
        connect_duckdb(sample.root),
        QUERIES[name][1],
    )


@pytest.mark.parametrize("name", sorted(reports.DATED_REPORTS.keys() & QUERIES.keys()))
def test_dated_reports_match_reference_sql(sample, filled, name):
    report = reports.DATED_REPORTS[name](filled, LATEST_NIGHTLY_RUN.target_date)
    assert_same_rows(report, connect_duckdb(sample.root), QUERIES[name][1])


@pytest.mark.parametrize("name", sorted(ANALYSES.keys() & QUERIES.keys()))
def test_analyses_match_reference_sql(sample, filled, name):
    assert_same_rows(
        ANALYSES[name](sample, filled, LATEST_NIGHTLY_RUN),
        connect_duckdb(sample.root),
        QUERIES[name][1],
    )


def test_summary_is_sorted_and_dashboard_series_can_return_latest_days(filled):
    dates = [row.date for row in reports.daily_summary(filled).collect()]
    assert dates == sorted(dates)
    series_dates = [
        date for (date,) in rows(reports.dashboard_series(filled, limit=1000), "date")
    ]
    latest_rows = rows(
        reports.dashboard_series(filled, newest=True, limit=2), "date", "last_updated"
    )
    assert latest_rows == [(date, series_dates[-1]) for date in series_dates[-2:]]


def test_failed_source_is_isolated_and_retried_on_resume(land, warehouse):
    def run_refresh(**options):
        outcomes = refresh(
            landing,
            warehouse,
            RUN,
            ["event_counts_load", "journey", "store"],
            **options,
        )
        return [
            (outcome.status, outcome.stored_rows, bool(outcome.error))
            for outcome in outcomes
        ]

    landing = land(app_events=[make_event("a")], journey_records=[])
    (export_file,) = Path(landing.root, "journey_records.parquet").iterdir()
    original_bytes = export_file.read_bytes()
    # Simulate a corrupt input file.
    export_file.write_bytes(b"not Parquet")
    assert run_refresh() == [
        ("loaded", 1, False),
        ("failed", None, True),
        ("no_input", 0, False),
    ]

    export_file.write_bytes(original_bytes)
    assert run_refresh(resume=True) == [
        ("done_earlier", 1, False),
        ("loaded", 0, False),
        ("no_input", 0, False),
    ]
    assert run_refresh()[0] == ("loaded", 1, False)


def test_loads_are_selected_by_source_or_name():
    assert len(select_loads()) == 19
    assert [load.name for load in select_loads(["store", "page_daily_load"])] == [
        "store_daily_load",
        "page_daily_load",
    ]
    with pytest.raises(ValueError, match="unknown"):
        select_loads(["stor"])


def test_cli_refreshes_warehouse_and_exports_report(
    land, warehouse, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: warehouse.spark)
    landing = land(
        ad_pages=[
            make_ad_page("meta", [{"spend": spend}], requested=f"04-2{spend}")
            for spend in "12"
        ],
        studio_files=[make_studio_file("Totals.csv", "Date\n2025-01")],
    )
    warehouse_args = ["--warehouse", warehouse.root]
    refresh_args = [
        "refresh",
        *warehouse_args,
        "--landing",
        landing.root,
        "--only",
        "meta_campaigns_load",
    ]
    assert cli.main([*refresh_args, "--reports-from", "2025-04-22"]) == 0
    assert capsys.readouterr().out.split() == ["meta_campaigns_load", "loaded", "1"]

    assert (
        cli.main(
            [
                "report",
                "spend_by_channel",
                *warehouse_args,
                "--where",
                "spend > 0",
                "--output",
                f"{tmp_path}/o",
            ]
        )
        == 0
    )
    exported_rows = [
        json.loads(line) for part in tmp_path.glob("o/*.json") for line in part.open()
    ]
    assert exported_rows == [{"channel": "meta", "spend": 2, "share_pct": 100}]


@pytest.fixture
def exported(warehouse, tmp_path_factory, monkeypatch):
    """Provide a function that runs a CLI command on the warehouse and returns the exported rows in order."""
    monkeypatch.setattr(cli, "build_session", lambda master: warehouse.spark)

    def run_command(*args):
        output = tmp_path_factory.mktemp("export") / "rows"
        assert (
            cli.main([*args, "--warehouse", warehouse.root, "--output", str(output)])
            == 0
        )
        return [
            json.loads(line)
            for part in sorted(output.glob("*.json"))
            for line in part.open()
        ]

    return run_command


def test_report_supports_where_order_limit_and_newest_options(
    land, warehouse, exported
):
    dates = [day("01-01") + timedelta(days=n) for n in range(92)]
    segments = [
        segment
        for n, date in enumerate(dates)
        for segment in make_store_segments(f"{date:%m-%d}", n % 2, 0, n % 3)
    ]
    refresh(land(store_segments=segments), warehouse, RUN, ["store"])

    query_args = (
        "--where",
        "date > '2025-01-03'",
        "--order",
        "downloads:desc",
        "impressions",
        "--limit",
        "2",
    )
    assert [row["date"] for row in exported("report", "store_daily", *query_args)] == [
        "2025-01-09",
        "2025-01-15",
    ]
    latest_rows = exported(
        "report", "dashboard_series", "--newest", "--order", "date:desc"
    )
    assert [row["date"] for row in latest_rows] == [str(date) for date in dates[:1:-1]]
    with pytest.raises(SystemExit):
        exported("report", "store_daily", "--newest")


def test_cli_queries_table_by_key_or_date_range(
    spark, land, warehouse, tmp_path, exported
):
    events = [
        make_event("a", name, timestamp)
        for name in ("login", "otp")
        for timestamp in ("03-31 10:00", "04-20 10:00")
    ]
    refresh(
        land(app_events=events),
        warehouse,
        replace(RUN, lookback_days=None),
        ["event_counts_load"],
    )
    spark.sql("SELECT DATE'2025-04-20' AS date, 'otp' AS event_name").write.parquet(
        f"{tmp_path}/keys"
    )

    def fetch_keys(command, *args):
        return sorted(
            (row["date"], row["event_name"])
            for row in exported(command, "event_counts", *args)
        )

    assert fetch_keys(
        "lookup", "--key", "2025-03-31", "otp", "--key", "2025-03-30", "otp"
    ) == [("2025-03-31", "otp")]
    assert fetch_keys("lookup", "--keys-in", f"{tmp_path}/keys") == [
        ("2025-04-20", "otp")
    ]
    assert fetch_keys("report", "--days-from", "2025-04-01", "--limit", "1") == [
        ("2025-04-20", "login")
    ]
    with pytest.raises(SystemExit, match="--key DATE EVENT_NAME"):
        fetch_keys("lookup", "--key", "otp")


def test_custom_event_name_pattern_produces_same_analyses(
    spark, sample, warehouse, tmp_path, exported
):
    # The prefix also changes how these names sort relative to the other event names.
    name_mapping = {name: f"A_{name}" for name in APP_EVENTS.values()}
    sample.read("app_events").replace(name_mapping, subset="event_name").write.parquet(
        f"{tmp_path}/app_events.parquet"
    )
    cli_args = (
        "--landing",
        str(tmp_path),
        "--event-pattern",
        "A_{}",
        "--target-date",
        "2025-04-30",
    )

    report = {
        row["event_name"]: row
        for row in exported("analyse", "product_analysis_run", *cli_args)
    }
    for spec in ANALYSIS_RESULTS:
        expected = rows(getattr(users, spec.name)(spark, sample.root))
        assert (
            rows(warehouse[spec].read(), *spec.columns)
            == list(map(pytest.approx, expected))
            != []
        )
    assert {name: row["spelled_name"] for name, row in report.items()} == name_mapping
    for step in exported("analyse", "ordered_activation_funnel", *cli_args):
        assert report[step["event_name"]]["funnel_users"] == step["users"] > 0
