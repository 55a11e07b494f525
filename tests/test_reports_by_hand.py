"""Report tests on small inputs with hand-computed results, covering ties, nulls, lower bounds and boundary values."""

from decimal import Decimal

import pytest

from tallyhouse.queries import ads, events, overview, social, store, users, video
from tallyhouse.sources.schemas import SCHEMAS
from tests.builders import (
    make_ad_page,
    day,
    make_event,
    make_insight,
    keyword,
    utc_timestamp,
    make_playback,
    post,
    response,
    segment,
    snippet,
    make_store_segments,
    make_studio_file,
    naive_timestamp,
    make_video_report,
    write_inputs,
)
from tests.support import rows

LISTED_PARENTS = [
    {"network": network, "id": parent}
    for network in ("apple", "reddit")
    for parent in ("p1", "p2")
]


@pytest.fixture
def answer(spark, land):
    """``answer(query, input_name=[row, ...])`` runs the query and returns its rows. Other inputs default to empty."""
    return lambda query, **inputs: rows(
        query(spark, land(**dict.fromkeys(SCHEMAS, []) | inputs).root)
    )


def google(name, date, **metrics):
    record = {
        "campaign": {"name": name, "status": "ENABLED"},
        "segments": {"date": f"2025-{date}"},
        "metrics": metrics,
    }
    return make_ad_page("google", [record], requested=date)


def make_short_video_response(endpoint, data, date="04-20", account="t1", **overrides):
    return response(
        {"data": data},
        endpoint=endpoint,
        account_id=account,
        snapshot_date=day(date),
        **overrides,
    )


@pytest.fixture(scope="module")
def week(spark, tmp_path_factory):
    """Query runner with store data for April 21, 22 and 24 (Mon, Tue, Thu). Each other source has a date outside these."""
    impression_columns = (
        "day videoThumbnailImpressions videoThumbnailImpressionsClickRate"
    )
    inputs = {
        "store_segments": [
            *make_store_segments("04-21", 101, 10, 4),
            *make_store_segments("04-22", 20, 3, 1),
            *make_store_segments("04-24", 0, 0, 2),
        ],
        "app_events": [
            *(
                make_event(user, "session_start", "04-21 10:00")
                for user in ("a", "a", None)
            ),
            *(
                make_event(user, "app_open", "04-21 10:00")
                for user in ("a", "a", "A", None)
            ),
            *(
                make_event("a", "session_start", ts)
                for ts in ("04-23 10:00", "04-24 10:00")
            ),
            make_event("a", "Session_Start", "04-26 10:00"),
            make_event("a", "session_start", event_date="20250431"),
            *(
                make_event("seven", at=ts, kind="intraday")
                for ts in ("04-10 23:59", "04-17 00:00")
            ),
            *(
                make_event("six", at=ts, kind="intraday")
                for ts in ("04-10 00:00", "04-16 23:59")
            ),
        ],
        "video_reports": [
            make_video_report("channel", "day views", "2025-04-21 5", "2025-04-25 9"),
            make_video_report("channel", "day views", "2025-04-21 6", channel="c2"),
            make_video_report(
                "impressions", impression_columns, "2025-04-21 300 0.0101"
            ),
            make_video_report(
                "impressions", impression_columns, "2025-04-21 100 0.0103", channel="c2"
            ),
        ],
        "ad_parents": LISTED_PARENTS,
        "ad_pages": [
            make_ad_page(
                "apple",
                [keyword("tea", 30, installs=2), keyword("cup", 1)],
                requested="04-21",
            ),
            make_ad_page("apple", [keyword("tea", 70, installs=4)], requested="04-22"),
            make_ad_page(
                "apple", [keyword("tea", 500, installs=50)], requested="04-23"
            ),
            make_ad_page(
                "meta",
                [{"campaign_name": name, "spend": "1.005"} for name in "ab"],
                requested="04-21",
            ),
            make_ad_page(
                "meta", [{"spend": "9", "impressions": "7"}], requested="05-02"
            ),
            google("g", "04-22", cost_micros=500_000, impressions=2),
        ],
        "video_playbacks": [
            *2 * [make_playback(at="04-22 23:59:59", led_to_install=True)],
            make_playback(at="04-24 00:00", led_to_install=True),
            make_playback(at="04-23 00:00", led_to_install=True),
            make_playback(at="04-21 10:00"),
        ],
    }
    folder = tmp_path_factory.mktemp("week")
    write_inputs(folder, dict.fromkeys(SCHEMAS, []) | inputs)
    return lambda query: rows(query(spark, str(folder)))


def test_daily_summary(week):
    assert week(overview.daily_summary) == [
        (day("04-21"), 101, 10, 4, 11, 400, Decimal("1.02"), 3, Decimal("2.02"), 0),
        (day("04-22"), 20, 3, 1, 0, 0, 0, 0, 0, Decimal("0.50")),
        (day("04-23"), 0, 0, 0, 0, 0, 0, 1, 0, 0),
        (day("04-24"), 0, 0, 2, 0, 0, 0, 1, 0, 0),
        (day("04-25"), 0, 0, 0, 9, 0, 0, 0, 0, 0),
    ]


def test_dashboard_series(week):
    assert week(overview.dashboard_series) == [
        (day("04-21"), "Apr 21", 101, 2, 10, 4, 3, 2, 11, day("04-24")),
        (day("04-22"), "Apr 22", 20, Decimal("0.4"), 3, 1, 0, 0, 0, day("04-24")),
        (day("04-24"), "Apr 24", 0, 0, 0, 2, 1, 0, 0, day("04-24")),
    ]


def test_organic_is_clamped_to_zero_per_day_or_on_total(week):
    expected_daily = [
        (day("04-21"), 101, 31, 70),
        (day("04-22"), 20, 70, 0),
        (day("04-24"), 0, 0, 0),
    ]
    assert week(overview.paid_organic_daily) == expected_daily
    assert week(overview.paid_organic_total) == [(121, 101, 20)]


def test_download_attribution(week):
    assert week(overview.download_attribution) == [
        ("organic", 0),
        ("search_ads", 6),
        ("video", 2),
    ]


def test_weekly_rollup(week):
    assert week(overview.weekly_rollup) == [
        (day("04-15"), day("04-21"), day("04-21"), 1, 4, 3),
        (day("04-22"), day("04-22"), day("04-24"), 2, 3, 1),
    ]


def test_acquisition_funnel(week):
    assert [total for _, _, total in week(overview.acquisition_funnel)] == [
        610,
        121,
        13,
        7,
        4,
        1,
    ]


def test_source_freshness(week):
    assert week(overview.source_freshness) == [
        ("apple", day("04-21"), day("04-23"), 3, 0, 7),
        ("events", day("04-21"), day("04-26"), 4, 2, 4),
        ("google", day("04-22"), day("04-22"), 1, 0, 8),
        ("meta", day("04-21"), day("05-02"), 2, 10, -2),
        *(
            (source, None, None, 0, None, None)
            for source in ("page", "reddit", "short_video")
        ),
        ("store", day("04-21"), day("04-24"), 3, 1, 6),
        ("video", day("04-21"), day("04-25"), 2, 3, 5),
    ]


def test_daily_activity_and_session_events(week):
    expected_activity = [
        (day("04-21"), 3, 2),
        (day("04-23"), 1, 0),
        (day("04-24"), 1, 0),
        (day("04-26"), 0, 0),
    ]
    assert week(events.daily_activity) == expected_activity
    assert week(events.session_event_counts) == [
        (day("04-21"), "app_open", 4, 2),
        (day("04-21"), "session_start", 3, 1),
        (day("04-23"), "session_start", 1, 1),
        (day("04-24"), "session_start", 1, 1),
    ]


def test_dashboard_keywords(answer):
    top_keywords = [
        keyword("b", 2000, 3, "1204.5", "401.5", 1),
        keyword("a", 1, taps=1),
        keyword("Z", 1),
    ]
    pages = [
        make_ad_page("apple", top_keywords),
        make_ad_page(
            "apple", [keyword(f"{n:02}", 1) for n in range(60)], requested="04-21"
        ),
    ]
    result = answer(
        overview.dashboard_keywords, ad_pages=pages, ad_parents=LISTED_PARENTS
    )
    assert [row[2:] for row in result[:3]] == [
        ("b", 2000, 3, 1, "Install", 100, "$1204.50", "$401.50", True),
        ("Z", 1, 0, 0, "No taps", Decimal("0.1"), "—", "—", True),
        ("a", 1, 1, 0, "Taps only", Decimal("0.1"), "—", "—", True),
    ]
    assert [(row[0], row[2], row[-1]) for row in result[3:]] == [
        (n + 4, f"{n:02}", n < 7) for n in range(47)
    ]


def test_dashboard_videos(answer):
    video_ids = "abcdefghijkl"
    ranking = make_video_report(
        "top_videos",
        "video views",
        *(f"{video_id} {9 if video_id == 'l' else 5}" for video_id in video_ids),
    )
    dated_snippet = snippet("l", None, "04-22 02:00") | {
        "snippet": {"published_at": "2025-03-09T00:30:00Z"}
    }
    snippets = [
        dated_snippet,
        *(snippet(video_id, video_id.upper()) for video_id in video_ids[1:]),
    ]
    assert answer(
        overview.dashboard_videos, video_reports=[ranking], video_snippets=snippets
    ) == [
        ("c1", 1, "l", "", 9, 0, 0, "low", "Mar 9"),
        *(
            ("c1", rank, video_id, video_id.upper(), 5, 0, 0, "low", "—")
            for rank, video_id in enumerate("bcdefghij", 2)
        ),
    ]


def test_cohorts_and_rolling_windows(answer):
    visits = {
        "a": ["03-01 23:59", "03-02 00:00", "03-02 09:00"],
        "b": ["03-01 00:00", "03-08 10:00"],
    }
    visits |= {
        "c": ["03-09 10:00", "03-31 10:00", "04-01 10:00"],
        None: ["03-05 10:00"],
    }
    app_events = [make_event(user, at=ts) for user in visits for ts in visits[user]]
    assert answer(users.cohort_retention, app_events=app_events) == [
        *(
            (day("03-01"), 0, 2, 2, 2, 1),
            (day("03-01"), 1, 2, 1, 2, 1),
            (day("03-01"), 7, 2, 1, 1, 0.5),
        ),
        *((day("03-09"), day_no, 1, 1, 1, 1) for day_no in (0, 22, 23)),
    ]
    assert answer(users.rolling_active_users) == [
        *((day("03-01"), 2, 2, 2), (day("03-02"), 1, 2, 2), (day("03-08"), 1, 2, 2)),
        *((day("03-09"), 1, 2, 3), (day("03-31"), 1, 1, 3), (day("04-01"), 1, 1, 2)),
    ]


def test_churn_by_funnel_stage(answer):
    event_args = [
        ("in", "otp", "04-24 00:00"),
        ("out", "otp", "04-23 23:59"),
        ("bounced", "OTP", "04-30 10:00"),
    ]
    assert answer(
        users.churn_by_funnel_stage,
        app_events=[make_event(*args, kind="intraday") for args in event_args],
    ) == [
        (1, "Bounced", 1, 1, 0, 3, 0),
        (2, "Onboarding Only", 0, 0, 0, 2, None),
        (3, "Reached Login", 0, 0, 0, 2, None),
        (4, "Reached OTP", 2, 1, 1, 2, 0.5),
        (5, "Health Profile Done", 0, 0, 0, 0, None),
        (6, "Fully Activated", 0, 0, 0, 0, None),
    ]


def test_excluded_traffic_uses_first_matching_reason(answer):
    app_events = [
        *(
            make_event("QA-DEVICE-01", city="Rackfield"),
            make_event(None, city="Rackfield"),
        ),
        *(
            make_event("a", geo={"country": "Testmark"}),
            make_event("a", geo=None),
            make_event(None),
        ),
        *(make_event("a", city="rackfield"), make_event("a", city="")),
    ]
    report = [
        row[2:] for row in answer(events.excluded_traffic_report, app_events=app_events)
    ]
    assert report == [
        *(
            ("kept", 2, 1),
            ("listed_city", 1, 0),
            ("listed_country", 1, 1),
            ("listed_user", 1, 1),
        ),
        ("null_field", 2, 1),
    ]


def test_shard_reconciliation_treats_null_user_ids_as_equal(answer):
    app_events = [
        *2 * [make_event(None)],
        make_event(None, kind="intraday"),
        make_event("a"),
        make_event("A", kind="intraday"),
    ]
    app_events.append(make_event("a", kind="intraday", shard_date=day("04-21")))
    reconciled = answer(events.intraday_final_reconciliation, app_events=app_events)
    assert reconciled == [(day("04-20"), 3, 2, 1, 1, 1), (day("04-21"), 0, 1, 0, 0, 1)]


def test_event_landing_at_run_start_is_deferred_to_next_run(answer):
    landing_times = ("04-20 01:00", "04-21 01:59:59", "04-21 02:00", "04-25 12:00")
    delays = answer(
        events.event_landing_delays,
        app_events=[
            make_event("a", landed_at=utc_timestamp(ts)) for ts in landing_times
        ],
    )
    assert delays == [(1, 2, 0.5), (2, 1, 0.75), (6, 1, 1)]


def test_keyword_rates_use_summed_metrics_and_duplicates_are_ranked_separately(answer):
    pages = [
        make_ad_page(
            "apple",
            [
                keyword("tea", 5, 1, "3"),
                keyword("tea", 5, 2),
                keyword("Tea", 5),
                keyword("idle"),
            ],
        ),
        make_ad_page(
            "apple",
            [keyword("tea", 30, 1, "1", installs=8)],
            parent="p2",
            requested="04-21",
        ),
    ]
    assert answer(
        ads.keyword_efficiency, ad_pages=pages, ad_parents=LISTED_PARENTS
    ) == [
        ("Tea", 1, 5, 0, 0, 0, 0, None, None, "No taps"),
        ("idle", 1, 0, 0, 0, 0, None, None, None, "No taps"),
        ("tea", 2, 40, 4, 8, 4, 0.1, 1, 0.5, "Install"),
    ]
    ranked = [
        (row[0], row[2], row[3], row[5])
        for row in answer(ads.top_keywords_per_campaign)
    ]
    assert ranked[:4] == [
        ("p1", 1, "Tea", 0),
        ("p1", 2, "tea", 1),
        ("p1", 3, "tea", 2),
        ("p1", 4, "idle", 0),
    ]
    assert ranked[4:] == [("p2", 1, "tea", 1)]


def test_top_keywords_are_limited_to_1000_per_campaign(answer):
    page = make_ad_page("apple", [keyword(f"{n:04}", 1) for n in reversed(range(1001))])
    top_keywords = answer(
        ads.top_keywords_per_campaign, ad_pages=[page], ad_parents=LISTED_PARENTS
    )
    assert [row[2:4] for row in top_keywords] == [
        (n + 1, f"{n:04}") for n in range(1000)
    ]


def test_campaign_efficiency(answer):
    pages = [
        google("g", "04-19", impressions=100, clicks=10, cost_micros=1_000_000),
        google("g", "04-21", impressions=300, clicks=10, cost_micros=4_000_000),
        make_ad_page("meta", [{"spend": "2"}]),
        make_ad_page(
            "reddit",
            [
                {
                    "date": "2025-04-18",
                    "campaign_id": 7,
                    "impressions": 8,
                    "spend": 1,
                    "ecpm": 3,
                }
            ],
        ),
    ]
    assert answer(
        ads.campaign_efficiency, ad_pages=pages, ad_parents=LISTED_PARENTS
    ) == [
        ("google", "g", day("04-19"), day("04-21"), 400, 20, 5, 0.05, 0.25, 12.5),
        ("meta", "(unknown)", day("04-20"), day("04-20"), 0, 0, 2, None, None, None),
        ("reddit", "7", day("04-18"), day("04-18"), 8, 0, 1, 0, None, 125),
    ]


def test_ad_page_audit(answer):
    # Two of these test bodies are deliberately malformed.
    bodies = [None, '{"data":[{}', {}, {"data": None}, {"data": "x"}, [], [{}, None, 7]]
    pages = [
        *(make_ad_page("other", body) for body in bodies),
        make_ad_page("other", [{}], status=500),
    ]
    audit = answer(
        ads.ad_page_audit, ad_pages=[*pages, make_ad_page("google", {"data": [{}]})]
    )
    assert audit == [
        ("google", day("04-20"), 1, 0, 0, 1, 0, 0),
        ("other", day("04-20"), 8, 1, 2, 4, 1, 3),
    ]


def test_download_types_and_header_drift(answer):
    lines = [
        "2025-04-20| 1 |2",
        "2025-04-20|1|2",
        "2025-04-20||2",
        "2025-04-19|Old|2",
        "2025-04-21|Other|2|9",
    ]
    segments = [
        segment("Date|Download Type|Counts|Apple ID", *lines),
        segment("Date|Counts", "2025-04-20|1"),
        segment(
            "Date|Download Type|Tally", "2025-04-21|Redownload|1", processed="04-22"
        ),
    ]
    download_types = answer(store.store_download_types, store_segments=segments)
    assert [row[1:] for row in download_types] == [
        (day("04-21"), 1, "", 1, False),
        (day("04-21"), 1, "1", 2, True),
    ]
    assert [row[1:] for row in answer(store.store_header_drift)] == [
        ("Apple ID", day("04-21"), day("04-21"), 1, "app_id"),
        ("Counts", day("04-21"), day("04-21"), 2, "units"),
        ("Date", day("04-21"), day("04-22"), 3, "report_date"),
        ("Download Type", day("04-21"), day("04-22"), 2, "download_type"),
        ("Tally", day("04-22"), day("04-22"), 1, None),
    ]


def test_store_traffic_sources_use_last_written_instances(answer):
    restated_lines = [
        "2025-04-20|1|3|DE",
        "2025-04-20|1|n/a| ",
        "2025-04-20|Redownload|9|FR",
        "2025-04-19|1|9|DE",
    ]
    segments = [
        segment("Date|Counts|Territory", "2025-04-20|50|US"),
        segment(
            "Date|Download Type|Counts|Territory", *restated_lines, processed="04-22"
        ),
        segment(
            "Territory|Device|Impressions|App Impressions",
            "DE||70|7",
            "de|iPad|junk|2",
            name="App Engagement",
        ),
    ]
    assert [
        row[1:] for row in answer(store.store_traffic_sources, store_segments=segments)
    ] == [
        ("(unknown)", "(unknown)", "(unknown)", 0, 0, 0),
        ("DE", "(unknown)", "(unknown)", 7, 0, 3),
        ("de", "iPad", "(unknown)", 2, 0, 0),
    ]


def test_playback_reports(answer):
    playbacks = [
        *2
        * [
            make_playback(
                at="04-01 00:00", seconds=30, length=20, viewer_age=18, liked=True
            )
        ],
        make_playback(
            at="04-30 23:59:59", seconds=60, length=0, viewer_age=24, commented=True
        ),
        make_playback(seconds=3, length=60, viewer_age=25),
        make_playback(seconds=-1, length=60, viewer_age=17),
        make_playback(at="05-01 00:00", seconds=29, viewer_age=65),
        make_playback("untimed"),
    ]
    assert answer(video.video_window_totals, video_playbacks=playbacks) == [
        ("untimed", 1, 0, 0, 0, None, None),
        ("v1", 4, 1, 1, Decimal("1.6"), 31, 77.5),
    ]
    retention = [row[1:] for row in answer(video.audience_retention)]
    assert retention == [
        ("30s", 4, 2, 50),
        ("60s", 4, 1, 25),
        ("end", 4, 1, 25),
        ("start", 4, 4, 100),
    ]
    assert answer(video.audience_age_bands) == [
        *(
            ("18-24", 2, 50),
            ("25-34", 1, 25),
            ("35-44", 0, 0),
            ("45-54", 0, 0),
            ("55-64", 0, 0),
            ("65+", 1, 25),
        ),
    ]


def test_studio_reports(answer):
    csv_prefix = "Content,Views,Impressions,Impressions click-through rate (%)\n,9,9,9\nTotal,9,9,9\n"
    files = [
        make_studio_file(
            "Table data.csv",
            csv_prefix + "a,1,10,4.995\nb,2,,4.99\nc,3,30,2\nd,,,1.99\ne,,,",
        ),
        make_studio_file("Totals.csv", "Date,Engaged views\n01,5\n02,5\n03,0"),
        make_studio_file(
            "Chart data.csv", "Date,Content,Engaged views\n01,a,2\n01,b,3\n02,a,7\n,a,1"
        ),
    ]
    tiers = [row[1:] for row in answer(video.video_ctr_tiers, studio_files=files)]
    assert tiers == [("high", 1, 1, 10), ("low", 2, 0, 0), ("medium", 2, 5, 30)]
    assert [row[1:] for row in answer(video.studio_reconciliation)] == [
        ("", None, 1, 1, None, "no_total"),
        ("01", 5, 5, 2, 0, "equal"),
        ("02", 5, 7, 1, -2, "different"),
        ("03", 0, None, 0, None, "no_chart"),
    ]


def test_recent_posts(answer):
    posts = [post("facebook", f"{n:02}") for n in range(55)]
    posts += [
        post("facebook", "west", "2025-04-19T04:00:00-0700"),
        post("facebook", "undated", "soon"),
    ]
    videos = [
        {"id": f"{n:02}", "create_time": 1_745_000_000 + n} for n in range(61)
    ] + [{"create_time": 2_000_000_000}]
    pages = [make_short_video_response("videos", {"videos": videos})]
    result = answer(social.recent_posts, social_posts=posts, short_video_pages=pages)
    assert result[0] == ("facebook", "a1", 1, "west", naive_timestamp("04-19 11:00"))
    assert [row[2:4] for row in result[1:50]] == [(n + 2, f"{n:02}") for n in range(49)]
    assert [row[2:4] for row in result[50:]] == [
        (rank, f"{61 - rank:02}") for rank in range(1, 61)
    ]


def test_post_engagement_by_type(answer):
    posts = [post("instagram", str(likes), like_count=likes) for likes in (1, 2, 5, 40)]
    pages = [
        make_short_video_response(
            "videos",
            {"videos": [{"id": "v", "view_count": 90, "like_count": 90}]},
            "04-19",
        ),
        make_short_video_response(
            "videos",
            {
                "videos": [
                    {"id": "v", "like_count": 2, "share_count": 1},
                    {"like_count": 99},
                ]
            },
        ),
    ]
    insights = [make_insight("media", "40", [{"name": "views", "value": 96}])]
    by_type = answer(
        social.post_engagement_by_type,
        social_posts=posts,
        social_insights=insights,
        short_video_pages=pages,
    )
    assert by_type == [
        ("instagram", "image", 4, 96, 48, 0.5, 3.5),
        ("tiktok", "video", 1, 0, 3, None, 3),
    ]


def test_short_video_accounts_take_all_fields_from_latest_valid_response(answer):
    pages = [
        make_short_video_response(
            "profile", {"user": {"follower_count": 5, "video_count": 4}}
        ),
        make_short_video_response(
            "profile", {"user": {"follower_count": "7.9", "likes_count": "many"}}
        ),
        make_short_video_response(
            "profile", {"user": {"follower_count": 99}}, status=500
        ),
        make_short_video_response("profile", {}, "04-21"),
    ]
    accounts = answer(social.short_video_accounts_load, short_video_pages=pages)
    assert accounts == [("t1", day("04-20"), 7, 0, 0), ("t1", day("04-21"), 0, 0, 0)]


def test_stored_table_reads_break_ties_by_key_and_number_rows_across_partitions(
    spark, land
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    active_days = {
        "b": (18, 19),
        "é": (20, 20, 20),
        "a": (18, 20),
        "Z": (19, 20),
        "c": (18, 19, 19),
        "d": (20,),
    }
    app_events = [
        make_event(user, at=f"04-{n} 10:00", kind="intraday")
        for user in active_days
        for n in active_days[user]
    ]
    event_days = [
        ("session_start", 21),
        ("otp", 21),
        ("otp", 21),
        ("session_start", 20),
        ("Otp", 21),
        ("otp", 20),
    ]
    app_events += [make_event("a", name, f"04-{n} 10:00") for name, n in event_days]
    landing = land(
        app_events=app_events,
        store_segments=make_store_segments("04-19", 0, 0, 7)
        + make_store_segments("04-20", 0, 0, 3),
    )

    expected_profiles = [("c", 3), ("Z", 2), ("a", 2), ("b", 2), ("é", 3), ("d", 1)]
    expected_counts = [
        (21, "otp", 2),
        (20, "otp", 1),
        (20, "session_start", 1),
        (21, "Otp", 1),
        (21, "session_start", 1),
    ]
    result_df = overview.stored_table_reads(session, landing.root)
    assert rows(result_df, "request", "row_no", "day(date)", "name", "value") == [
        *(
            ("event_counts", row_no, *row)
            for row_no, row in enumerate(expected_counts, 1)
        ),
        *(("newest_store_days", 1, 20, None, 3), ("newest_store_days", 2, 19, None, 7)),
        *(
            ("profiles", row_no, None, *row)
            for row_no, row in enumerate(expected_profiles, 1)
        ),
        *(
            ("sessions", 1, 20, "session_start", 1),
            ("sessions", 2, 21, "session_start", 1),
        ),
    ]
