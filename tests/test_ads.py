"""Tests for ad network loads and data quality checks."""

from decimal import Decimal

import pytest

from tallyhouse import DateRange, Run
from tallyhouse.operators import ads
from tallyhouse.plans import loads
from tallyhouse.plans.analyses import check_campaign_batches
from tallyhouse.warehouse.catalog import META_CAMPAIGNS, SEARCH_KEYWORDS, quarantine_of
from tests.builders import make_ad_page, day, keyword
from tests.support import rows


def campaign(name, spend="1", **extra_fields):
    return {"campaign_name": name, "spend": spend, **extra_fields}


def test_keyword_metrics_are_summed_across_campaigns_but_not_fetches(land):
    landing = land(
        ad_parents=[
            {"network": "apple", "id": parent} for parent in ("p1", "p1", "p2")
        ],
        ad_pages=[
            make_ad_page(
                "apple",
                [
                    keyword("tea", taps=90),
                    keyword("kept", taps=4, spend="1", cpt="9.995"),
                ],
            ),
            make_ad_page(
                "apple",
                [
                    *[keyword("tea", taps=1, spend="0.50")] * 2,
                    keyword("kept", spend="n/a"),
                ],
            ),
            make_ad_page(
                "apple",
                [keyword("tea", taps=6), {"metadata": {"keywordText": "no total"}}],
                parent="p2",
            ),
            make_ad_page("apple", [keyword("tea", taps=1000)], parent="unlisted"),
        ],
    )
    assert rows(
        loads.search_keywords.batch(landing, Run()), "keyword", "taps", "spend", "cpt"
    ) == [
        ("kept", 4, 1, 10),
        ("tea", 8, 1, Decimal("0.13")),
    ]


def test_google_keeps_enabled_campaigns_for_requested_date(land):
    def make_record(name, status="ENABLED", date="2025-04-20"):
        metrics = {"cost_micros": 2_675_000, "conversions": 2.9}
        return {
            "campaign": {"name": name, "status": status},
            "segments": {"date": date},
            "metrics": metrics,
        }

    records = [
        make_record(None),
        make_record("paused", status="PAUSED"),
        make_record("early", date="2025-04-19"),
    ]
    batch_df = loads.google_campaigns.batch(
        land(ad_pages=[make_ad_page("google", records)]), Run()
    )
    assert rows(batch_df) == [(day("04-20"), "", 0, 0, Decimal("2.68"), 2)]


def test_nested_reddit_record_ignores_top_level_fields(land):
    records = [
        {
            "clicks": 9,
            "attributes": {"date": "", "date_start": "2025-04-18", "campaign_id": 12},
        },
        {"date": "2025-04-19", "campaign_id": "12", "clicks": "3", "ecpc": "0.12345"},
    ]
    parents = [{"network": "reddit", "id": "", "account_id": "p1"}]
    batch_df = loads.reddit_campaigns.batch(
        land(ad_pages=[make_ad_page("reddit", records)], ad_parents=parents), Run()
    )
    assert rows(batch_df, "date", "campaign_id", "clicks", "cpc") == [
        (day("04-18"), "12", 0, 0),
        (day("04-19"), "12", 3, Decimal("0.1235")),
    ]


def test_invalid_input_is_quarantined_once_and_never_overwrites_valid_metrics(
    land, warehouse
):
    invalid_records = [
        campaign("a", "12d"),
        campaign("a", "99999999.995"),
        campaign("a", date_start=""),
    ]
    pages = [
        make_ad_page("meta", [campaign("a", "1"), campaign("a", "2")]),
        make_ad_page("meta", invalid_records, fetched="04-22 02:00"),
        make_ad_page("meta", [campaign("a", "3")], status=500),
        # Synthetic truncated response body.
        make_ad_page("meta", '{"data":[{"campaign_name":"a","spend":"4"},'),
    ]
    landing = land(ad_pages=pages)
    for _ in range(2):
        loads.meta_campaigns(landing, warehouse, Run())

    assert rows(warehouse[META_CAMPAIGNS].read(), "campaign", "spend") == [("a", 2)]
    assert rows(
        warehouse[quarantine_of(META_CAMPAIGNS)].read(),
        "record_no",
        "reason",
        "payload",
    ) == [
        (0, "failed", pages[2]["body"]),
        (0, "unreadable", pages[3]["body"]),
        (1, "bad_number", '{"campaign_name":"a","spend":"12d"}'),
        (2, "overflow", '{"campaign_name":"a","spend":"99999999.995"}'),
        (3, "bad_date", '{"date_start":"","campaign_name":"a","spend":"1"}'),
    ]


def test_run_can_be_limited_to_one_request_date(land):
    landing = land(
        ad_pages=[
            make_ad_page("meta", [campaign("a")], requested=date)
            for date in ("04-19", "04-20")
        ]
    )
    run = Run(report_days=DateRange(day("04-20"), day("04-20")))
    assert rows(loads.meta_campaigns.batch(landing, run), "date") == [(day("04-20"),)]


def test_restatements_compare_first_and_latest_metrics_per_item(land):
    landing = land(
        ad_parents=[{"network": "apple", "id": "p1"}],
        ad_pages=[
            make_ad_page(
                "meta",
                [campaign("moved", "7"), campaign("same", "1")],
                fetched="04-23 02:00",
            ),
            make_ad_page(
                "meta",
                [campaign("moved", "5"), campaign("same", "1"), campaign("once", "10")],
            ),
            make_ad_page("meta", [campaign("moved", "n/a")], fetched="04-24 02:00"),
            make_ad_page(
                "apple", [keyword("tea", spend="1"), keyword("tea", spend="2")]
            ),
            make_ad_page("apple", [keyword("tea", spend="3")], fetched="04-22 02:00"),
        ],
    )
    assert rows(
        ads.restatements(loads.read_ad_records(landing, Run())).drop("date")
    ) == [
        ("apple", 1, 0, 3, 3),
        ("meta", 3, 1, 16, 18),
    ]


def test_only_changes_between_fetches_count_as_restatements(land):
    def make_conversion_records(count):
        base_record = {
            "campaign": {"status": "ENABLED"},
            "segments": {"date": "2025-04-20"},
        }
        return [base_record | {"metrics": {"conversions": count}}]

    def make_daily_fetches(network, *versions):
        return [
            make_ad_page(network, records, fetched=f"04-2{i} 02:00")
            for i, records in enumerate(versions, 1)
        ]

    duplicate_key_page = make_ad_page(
        "meta", [campaign("a", "1"), campaign("a", "9")], requested="04-18"
    )
    account_pages = [
        make_ad_page("meta", [campaign("a", spend)], parent=spend, requested="04-19")
        for spend in "34"
    ]
    pages = [
        *(duplicate_key_page, *account_pages),
        *make_daily_fetches(
            "apple", [keyword("tea", installs=1)], [keyword("tea", installs=4)]
        ),
        *make_daily_fetches(
            "google", make_conversion_records(1), make_conversion_records(2)
        ),
        *make_daily_fetches(
            "meta", *([campaign("reverted", spend)] for spend in "565")
        ),
    ]
    landing = land(ad_parents=[{"network": "apple", "id": "p1"}], ad_pages=pages)
    assert rows(ads.restatements(loads.read_ad_records(landing, Run()))) == [
        (day("04-18"), "meta", 1, 0, 9, 9),
        (day("04-19"), "meta", 1, 0, 4, 4),
        (day("04-20"), "apple", 1, 1, 0, 0),
        (day("04-20"), "google", 1, 1, 0, 0),
        (day("04-20"), "meta", 1, 1, 5, 5),
    ]


@pytest.mark.parametrize("written", ["%s", '"%s"'])
def test_json_numbers_and_numeric_strings_are_parsed_at_full_precision(land, written):
    numeric_fields = [
        ("clicks", "9007199254740993e0"),
        ("spend", "2.674999999999999999e0"),
        ("spend", "2.674" + "9" * 40),
        ("clicks", "0.99999999999999999999"),
        ("clicks", "199999999999999999999E-20"),
        ("clicks", "1e400"),
    ]
    records_json = ", ".join(
        f'{{"campaign_name": "\\" 1e5, ", "{name}": {written % text} }}'
        for name, text in numeric_fields
    )
    # The second response body is synthetic and deliberately malformed.
    landing = land(
        ad_pages=[
            make_ad_page("meta", f'{{"data": [{records_json}]}}'),
            make_ad_page("meta", "{1e5: 1}"),
        ],
        ad_parents=[],
    )
    parsed_rows = rows(
        loads.read_ad_records(landing, Run()),
        "record_no",
        "item",
        "clicks",
        "spend",
        "reject_reason",
    )
    assert {item for _, item, *_ in parsed_rows[1:]} == {'" 1e5, '}
    assert [row[2:] for row in parsed_rows] == [
        *(
            (0, 0, "unreadable"),
            (9007199254740993, 0, None),
            (0, Decimal("2.67"), None),
            (0, Decimal("2.67"), None),
        ),
        *((0, 0, None), (1, 0, None), (0, 0, "overflow")),
    ]


def test_stores_valid_keywords_and_quarantines_overflows_and_non_objects(
    land, warehouse
):
    records = [
        keyword("huge", 2**63 - 1),
        keyword("huge", 1),
        keyword("sound", 7),
        None,
        5,
    ]
    landing = land(
        ad_pages=[make_ad_page("apple", records)],
        ad_parents=[{"network": "apple", "id": "p1"}],
    )
    loads.search_keywords(landing, warehouse, Run())
    assert rows(warehouse[SEARCH_KEYWORDS].read(), "keyword", "impressions") == [
        ("sound", 7)
    ]
    assert rows(
        warehouse[quarantine_of(SEARCH_KEYWORDS)].read(),
        "record_no",
        "reason",
        "payload",
    ) == [
        (2, "sum_overflow", '{"date":"2025-04-20","item":"huge"}'),
        (4, "not_an_object", None),
        (5, "not_an_object", None),
    ]


def test_batch_check_flags_all_otherwise_valid_duplicates_within_a_fetch(
    land, warehouse
):
    pages = [
        make_ad_page(
            "meta", [campaign("twin"), campaign("single"), campaign("single", "n/a")]
        ),
        make_ad_page("meta", [campaign("twin")]),
        make_ad_page("meta", [campaign("twin")], fetched="04-22 02:00"),
    ]
    validation_df = check_campaign_batches(land(ad_pages=pages), warehouse, Run())
    assert [
        row[2:]
        for row in rows(
            validation_df, "response_id", "record_no", "reject_reason", "batch_ok"
        )
    ] == [
        ("duplicate_key", False),
        (None, False),
        ("bad_number", False),
        ("duplicate_key", False),
        (None, True),
    ]
    assert warehouse[quarantine_of(META_CAMPAIGNS)].read().count() == 3
