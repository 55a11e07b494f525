"""Tests that table maintenance bounds storage, preserves rows, and removes only folders written by its own run."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.files import Folder
from tallyhouse.plans.upkeep import maintain_tables
from tallyhouse.queries.overview import warehouse_upkeep_run
from tallyhouse.queries.overview_sql import NIGHTLY_STORED_TOTALS
from tallyhouse.warehouse.versions import Retention
from tests.support import assert_same_rows, connect_duckdb, rows
from tests.test_warehouse import (
    FIRST,
    MARCH,
    SECOND,
    SPEC,
    list_table_files,
    make_pages_batch,
)


@pytest.fixture
def retaining(warehouse):
    """Return a warehouse that retains all superseded versions until maintenance runs."""
    return replace(warehouse, retention=Retention(timedelta.max))


def populate_warehouse(warehouse):
    """Write 2,005 current rows in two partitions, 2,000 superseded rows, and 10 rows shadowed by a delta layer."""
    table, spark = warehouse[SPEC], warehouse.spark
    table.upsert(
        make_pages_batch(spark, range(2_000), 1).union(
            make_pages_batch(spark, range(5), 1, MARCH)
        ),
        FIRST,
    )
    for hits, num_rows in ((2, 2_000), (3, 10)):
        table.upsert(make_pages_batch(spark, range(num_rows), hits), SECOND)
    return rows(table.read())


def sizes(warehouse, **options):
    (result,) = maintain_tables(warehouse, [SPEC], **options)
    return (
        result.stored_rows,
        result.rows_on_disk,
        result.folded_periods,
        len(result.left_behind),
    )


def test_maintenance_vacuums_superseded_versions_and_compacts_when_thorough(retaining):
    assert sizes(retaining, thorough=True) == (0, 0, 0, 0)
    expected_rows = populate_warehouse(retaining)
    assert sizes(retaining, grace=timedelta(hours=1)) == (2_005, 4_015, 0, 1)
    assert sizes(retaining) == (2_005, 2_015, 0, 0)
    assert sizes(retaining, thorough=True) == (2_005, 2_005, 1, 0)
    assert sizes(retaining, thorough=True) == (2_005, 2_005, 0, 0)
    assert rows(retaining[SPEC].read()) == expected_rows


def test_folders_from_other_runs_are_reported_but_not_removed(
    warehouse, retaining, monkeypatch, capsys
):
    table = warehouse[SPEC]
    # Simulate an interrupted write: a version folder with no commit marker.
    Path(table.folder.path, "version=1").mkdir(parents=True)
    expected_rows = populate_warehouse(warehouse)
    files_before = list_table_files(table)
    (result,) = maintain_tables(retaining, [SPEC], thorough=True)
    folders = ("version=1", "version=2/period=2025-04", "version=3", "version=4-1")
    assert result.left_behind == tuple(
        f"{table.folder.path}/{name}" for name in folders
    )
    assert (
        files_before < list_table_files(table) and rows(table.read()) == expected_rows
    )

    monkeypatch.setattr(cli, "build_session", lambda master: warehouse.spark)
    assert cli.main(["upkeep", "--warehouse", warehouse.root, "--thorough"]) == 0
    assert len(
        capsys.readouterr().out.splitlines()
    ) == 19 and files_before < list_table_files(table)


def test_interrupted_vacuum_preserves_table_and_completes_on_retry(
    retaining, monkeypatch
):
    def remove_then_interrupt(folder, remove=Folder.remove):
        if folder.exists():
            remove(folder)
            raise KeyboardInterrupt

    expected_rows = populate_warehouse(retaining)
    interruptions = 0
    monkeypatch.setattr(Folder, "remove", remove_then_interrupt)
    while retaining[SPEC].rows_on_disk() > len(expected_rows):
        with pytest.raises(KeyboardInterrupt):
            sizes(retaining, thorough=True)
        assert rows(retaining[SPEC].read()) == expected_rows
        interruptions += 1
    assert interruptions == 5 and sizes(retaining, thorough=True) == (
        2_005,
        2_005,
        0,
        0,
    )


@pytest.mark.parametrize("has_rows", [True, False])
def test_five_nightly_runs_match_reference_sql_with_bounded_storage(
    spark, data_root, land, has_rows
):
    data_dir = (
        str(data_root / "sf0.01")
        if has_rows
        else land(app_events=[], journey_records=[]).root
    )
    report_df = warehouse_upkeep_run(spark, data_dir)
    assert_same_rows(
        report_df.drop("rows_on_disk"), connect_duckdb(data_dir), NIGHTLY_STORED_TOTALS
    )
    max_rows_expr = "stored_rows * IF(run_date = '2025-05-01', 1, 2)"
    assert (
        report_df.filter(
            f"rows_on_disk BETWEEN stored_rows AND {max_rows_expr}"
        ).count()
        == 15
    )
