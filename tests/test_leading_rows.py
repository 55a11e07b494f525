"""Partition pruning: fetching a table's oldest or newest rows scans only its earliest or latest periods."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse import DateRange, Warehouse
from tallyhouse.operators.rows import create_literal_df
from tests.test_warehouse import FIRST, SPEC

VISITS = [
    (date(2025, month, day), page, month)
    for month in range(1, 13)
    for day in (1, 28)
    for page in "ab"
]


@pytest.fixture(scope="module")
def year(spark, tmp_path_factory):
    """Return a table with twelve months of data, four rows per month."""
    table = Warehouse(spark, str(tmp_path_factory.mktemp("year")))[SPEC]
    table.upsert(
        create_literal_df(
            spark, {"date": "date", "page": "string", "hits": "bigint"}, VISITS
        ),
        FIRST,
    )
    return table


def count_periods_scanned(table, predicate, order_by, limit, **options):
    """Return the number of periods a fetch scans, after asserting that its rows match a full-table sort."""
    fetched_df = table.fetch(predicate, order_by, limit, **options)
    assert (
        fetched_df.collect()
        == table.read(**options)
        .filter(predicate)
        .orderBy(*order_by, *SPEC.key)
        .limit(limit)
        .collect()
    )
    return len(fetched_df.inputFiles())


def test_order_by_date_stops_scanning_once_limit_is_reached(year):
    assert [
        count_periods_scanned(year, "true", [F.desc("date")], limit)
        for limit in (0, 4, 5, 13, 99)
    ] == [0, 1, 3, 7, 12]
    assert (
        count_periods_scanned(year, "true", ["DATE", F.desc("page")], 3)
        == count_periods_scanned(year, "true", [], 3)
        == 1
    )


def test_only_rows_matching_filter_count_toward_limit(year):
    assert count_periods_scanned(year, "page = 'a'", [F.desc("date")], 3) == 3
    assert count_periods_scanned(year, "hits = 1", [F.desc("date")], 1) == 12
    assert count_periods_scanned(year, "date < '2025-06-01'", [F.desc("date")], 4) == 1
    assert (
        count_periods_scanned(
            year, "true", ["date"], 3, days=DateRange(date(2025, 3, 2))
        )
        == 3
    )


def test_other_sort_order_or_nondeterministic_filter_scans_all_periods(year):
    for order_by in (["hits", "date"], [F.dayofmonth("date")], [F.desc("page")]):
        assert count_periods_scanned(year, "true", order_by, 1) == 12
    assert count_periods_scanned(year, "rand(1) < 2", ["date"], 1) == 12


def test_daily_totals_limit_applies_to_days_not_rows(year, warehouse):
    latest_df = year.daily_totals({"hits": "sum(hits)"}, 3, newest=True)
    assert latest_df.collect() == [
        (date(2025, 12, 28), 24),
        (date(2025, 12, 1), 24),
        (date(2025, 11, 28), 22),
    ]
    assert len(latest_df.inputFiles()) == 3
    assert warehouse[SPEC].daily_totals({"n": "count(*)"}, 3).collect() == []
    with pytest.raises(ValueError, match="not split by date"):
        warehouse[replace(SPEC, dated_by=None)].daily_totals({"n": "count(*)"}, 3)
