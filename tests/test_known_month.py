"""Tests for the overview operators against a 30-day dataset with known totals, starting on 6 February 2026."""

from collections import Counter
from datetime import date, timedelta

import pytest

from tallyhouse.operators import dashboard, overview
from tallyhouse.operators.rows import create_literal_df
from tests.support import rows

# Daily metric values, ten days per line.
SERIES = {
    "impressions": (
        3,
        6,
        2,
        8,
        6,
        2425,
        821,
        19,
        80,
        116,
        1399,
        466,
        29,
        25,
        72,
        74,
        35,
        33,
        32,
        22,
        21,
        25,
        19,
        9,
        34,
        16,
        13,
        9,
        28,
        48,
    ),
    "paid": (
        0,
        0,
        0,
        0,
        6,
        2425,
        821,
        19,
        80,
        116,
        1399,
        466,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
    ),
    "page_views": (
        0,
        2,
        0,
        2,
        2,
        10,
        4,
        2,
        8,
        4,
        10,
        8,
        2,
        2,
        24,
        37,
        1,
        1,
        0,
        5,
        3,
        1,
        2,
        0,
        4,
        1,
        1,
        5,
        17,
        19,
    ),
    "downloads": (
        0,
        0,
        0,
        0,
        1,
        4,
        2,
        2,
        1,
        0,
        1,
        1,
        2,
        3,
        3,
        0,
        0,
        1,
        0,
        0,
        1,
        0,
        0,
        1,
        1,
        1,
        0,
        2,
        1,
        1,
    ),
    "sessions": (
        0,
        0,
        0,
        0,
        1,
        2,
        12,
        0,
        0,
        0,
        0,
        3,
        25,
        6,
        10,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        19,
        0,
        0,
        0,
        0,
        5,
    ),
    "video_views": (
        7,
        4,
        16,
        31,
        8,
        31,
        37,
        34,
        7,
        17,
        40,
        51,
        55,
        40,
        127,
        56,
        51,
        11,
        12,
        7,
        5,
        14,
        5,
        1,
        11,
        18,
        10,
        9,
        8,
        15,
    ),
}
# Taps and installs per keyword, and click-through rate (percent) per video, for the same month.
KEYWORD_TAPS = (3, 3, 3, 2, 3, 2, 3, 1, 1, 6, 1, 1, 0, 0)
KEYWORD_INSTALLS = (0, 0, 0, 1, 1, 0, 0, 0, 1, 0, 0, 0, 0, 0)
CLICK_RATES = (14.44, 0.97, 3.80, 2.28, 8.33, 5.09, 0.68, 2.01, 0.81, 0.72)


@pytest.fixture(scope="module")
def month(spark):
    """Return a function that selects ``date`` and the given columns or SQL expressions from the daily metrics."""
    dates = [date(2026, 2, 6) + timedelta(days=n) for n in range(30)]
    daily_rows = list(zip(dates, *SERIES.values(), strict=True))
    daily_df = create_literal_df(
        spark, {"date": "date"} | dict.fromkeys(SERIES, "bigint"), daily_rows
    )
    return lambda *columns: daily_df.selectExpr("date", *columns)


def test_chart_and_funnel_totals(month):
    store_df = month("impressions", "page_views", "downloads")
    activity_df = month("sessions", "0L AS active_devices")
    chart_df = dashboard.build_chart_series(store_df, activity_df, month("video_views"))
    assert rows(chart_df, *(f"sum({name})" for name in SERIES if name != "paid")) == [
        (5895, 177, 29, 83, 738)
    ]
    funnel_df = overview.acquisition_funnel(
        month("paid AS impressions"),
        store_df,
        activity_df,
        month("0 AS total_day_span"),
    )
    assert [total for _, _, total in rows(funnel_df)] == [5332, 5895, 177, 29, 83, 0]


def test_paid_and_organic_attribution(month):
    assert rows(
        overview.paid_organic_total(month("impressions"), month("paid AS impressions"))
    ) == [(5895, 5332, 563)]
    search_df, video_df = (
        month(expression).filter("date = '2026-02-11'")
        for expression in ("3L AS installs", "1L AS video_installs")
    )
    downloads_by_source = rows(
        overview.download_attribution(month("downloads"), search_df, video_df)
    )
    assert downloads_by_source == [("organic", 25), ("search_ads", 3), ("video", 1)]


def test_weekly_rollup(month):
    weeks = rows(overview.weekly_rollup(month("downloads"), month("sessions")))
    assert [week[-2:] for week in weeks] == [
        (0, 0),
        (11, 15),
        (10, 44),
        (3, 19),
        (5, 5),
    ]


def test_keyword_outcomes_and_video_tiers(spark):
    keywords_df = create_literal_df(
        spark,
        {"taps": "bigint", "installs": "bigint"},
        list(zip(KEYWORD_TAPS, KEYWORD_INSTALLS)),
    )
    placeholder_columns = (
        "date(NULL) AS date",
        "'' AS keyword",
        "1L AS impressions",
        "0BD AS spend",
        "0BD AS cpt",
    )
    outcomes = rows(
        dashboard.rank_keyword_days(
            keywords_df.selectExpr("*", *placeholder_columns), ["taps"]
        ),
        "outcome",
    )
    assert Counter(outcome for (outcome,) in outcomes) == {
        "Install": 3,
        "Taps only": 9,
        "No taps": 2,
    }
    videos_df = create_literal_df(
        spark, {"ctr": "decimal(6,2)"}, [[rate] for rate in CLICK_RATES]
    )
    assert Counter(tier for (tier,) in rows(videos_df, dashboard.ctr_tier("ctr"))) == {
        "high": 3,
        "medium": 3,
        "low": 4,
    }
