"""DuckDB SQL for :mod:`.ads`."""

from tallyhouse.queries.common_sql import (
    JSON_BODY,
    json_field,
    divide_half_up,
    is_blank,
    is_number,
    json_list,
    json_records,
    latest,
    strict_number,
    count_if,
    total,
    parse_date,
)

_MONEY = "DECIMAL(10,2)"
_UNIT_COST = "DECIMAL(10,4)"
_RECORD_ORDER = ("fetched_at", "response_id", "pos")

KEYWORD_OUTCOME = "CASE WHEN installs > 0 THEN 'Install' WHEN taps > 0 THEN 'Taps only' ELSE 'No taps' END"


def _records(network: str, json_path: str, parent_id_expr: str | None = None) -> str:
    pages = f"ad_pages WHERE network = '{network}'"
    if parent_id_expr:
        pages += f" AND parent_id IN (SELECT {parent_id_expr} FROM ad_parents WHERE network = '{network}')"
    return json_records(pages, json_path)


_KEYWORD_RECORDS = f"""
    SELECT * FROM (
        SELECT parent_id, request_date AS date, fetched_at, response_id, pos,
            coalesce({json_field("metadata.keywordText")}, '(unknown)') AS keyword,
            {strict_number(json_field("total.impressions"))} AS impressions, {strict_number(json_field("total.taps"))} AS taps,
            {strict_number(json_field("total.installs"))} AS installs,
            {strict_number(json_field("total.localSpend.amount"), _MONEY)} AS spend,
            {strict_number(json_field("total.avgCPT.amount"), _MONEY)} AS cpt
        FROM ({_records("apple", "data.reportingDataResponse.row", "id")})
        WHERE json_type(r, '$.total') = 'OBJECT'
    ) WHERE COLUMNS(*) IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY parent_id, date, keyword ORDER BY fetched_at DESC, response_id DESC) = 1
"""

_META_HAS_INVALID_METRIC = " OR ".join(
    f"NOT ({is_blank(json_field(metric))} OR {is_number(json_field(metric))})"
    for metric in ("impressions", "clicks", "spend", "reach", "cpm")
)
_META_RECORDS = f"""
    SELECT {parse_date(f"coalesce({json_field('date_start')}, request_date::VARCHAR)")} AS date,
        coalesce({json_field("campaign_name")}, '(unknown)') AS campaign,
        {strict_number(json_field("impressions"))} AS impressions, {strict_number(json_field("clicks"))} AS clicks,
        {strict_number(json_field("spend"), _MONEY)} AS spend, {strict_number(json_field("reach"))} AS reach,
        {strict_number(json_field("cpm"), _MONEY)} AS cpm, {_META_HAS_INVALID_METRIC} AS junk,
        parent_id, request_date, fetched_at, response_id, pos
    FROM ({_records("meta", "data")})
"""

SEARCH_KEYWORDS_LOAD = f"""
    SELECT date, keyword, {total("impressions")} AS impressions, {total("taps")} AS taps,
        {total("installs")} AS installs, sum(spend)::DECIMAL(18,2) AS spend,
        if(count(*) = 1, min(cpt), coalesce({divide_half_up("sum(spend) * 100", "sum(taps) * 100", 18, 2)}, 0))
            ::DECIMAL(18,2) AS cpt
    FROM ({_KEYWORD_RECORDS}) GROUP BY date, keyword
"""

TOP_KEYWORDS_PER_CAMPAIGN = f"""
    SELECT parent_id AS campaign_id, date,
        (row_number() OVER (PARTITION BY parent_id, date ORDER BY impressions DESC, keyword, pos))::INT
            AS rank,
        keyword, impressions, taps, installs, spend
    FROM ({_KEYWORD_RECORDS}) QUALIFY rank <= 1000
"""

GOOGLE_CAMPAIGNS_LOAD = f"""
    SELECT date, campaign, impressions, clicks, spend, conversions FROM (
        SELECT request_date AS date, coalesce({json_field("campaign.name")}, '') AS campaign,
            {strict_number(json_field("metrics.impressions"))} AS impressions,
            {strict_number(json_field("metrics.clicks"))} AS clicks,
            try_cast({strict_number(json_field("metrics.cost_micros"), "DECIMAL(30,9)")} * 0.000001 AS {_MONEY}) AS spend,
            {strict_number(json_field("metrics.conversions"))} AS conversions, fetched_at, response_id, pos
        FROM ({_records("google", "results")})
        WHERE {json_field("campaign.status")} = 'ENABLED' AND {json_field("segments.date")} = request_date::VARCHAR
    ) WHERE COLUMNS(*) IS NOT NULL {latest("date, campaign", *_RECORD_ORDER)}
"""

META_CAMPAIGNS_LOAD = f"""
    SELECT date, campaign, impressions, clicks, spend, reach, cpm FROM ({_META_RECORDS})
    WHERE COLUMNS(*) IS NOT NULL {latest("date, campaign", *_RECORD_ORDER)}
"""

REDDIT_CAMPAIGNS_LOAD = f"""
    SELECT * EXCLUDE (fetched_at, response_id, pos) FROM (
        SELECT {parse_date(f"coalesce(nullif({json_field('date')}, ''), {json_field('date_start')})")} AS date,
            coalesce({json_field("campaign_id")}, '') AS campaign_id,
            coalesce({json_field("campaign_name")}, '') AS campaign_name,
            {strict_number(json_field("impressions"))} AS impressions, {strict_number(json_field("clicks"))} AS clicks,
            {strict_number(json_field("spend"), _MONEY)} AS spend_usd, {strict_number(json_field("ecpm"), _UNIT_COST)} AS cpm,
            {strict_number(json_field("ecpc"), _UNIT_COST)} AS cpc, fetched_at, response_id, pos
        FROM (
            SELECT * REPLACE (if(json_type(r, '$.attributes') = 'OBJECT', r -> '$.attributes', r) AS r)
            FROM ({_records("reddit", "data", "coalesce(nullif(id, ''), nullif(account_id, ''))")})
        )
    ) WHERE COLUMNS(*) IS NOT NULL {latest("date, campaign_id", *_RECORD_ORDER)}
"""

CAMPAIGN_BATCH_VALIDATION = f"""
    WITH faults AS (
        SELECT *,
            CASE
                WHEN date IS NULL THEN 'bad_date'
                WHEN junk THEN 'bad_number'
                WHEN list_count([impressions, clicks, spend, reach, cpm]) < 5 THEN 'overflow'
            END AS fault
        FROM ({_META_RECORDS})
    ),
    reasons AS (
        SELECT *, coalesce(fault, CASE WHEN count(*) OVER twins > 1 THEN 'duplicate_key' END) AS reject_reason
        FROM faults WINDOW twins AS (PARTITION BY parent_id, request_date, fetched_at, date, campaign, fault)
    )
    SELECT response_id, pos::INT AS record_no, date, campaign,
        CASE WHEN reject_reason IS NULL THEN spend END AS spend, reject_reason,
        count(reject_reason) OVER (PARTITION BY parent_id, request_date, fetched_at) = 0 AS batch_ok
    FROM reasons
"""

AD_PAGE_AUDIT = f"""
    SELECT network, request_date, count(*) AS responses, {count_if("class = 'failed'")} AS failed,
        {count_if("class = 'unreadable'")} AS unreadable, {count_if("class = 'empty'")} AS empty,
        {count_if("class = 'records'")} AS with_records, {total("if(class = 'records', size, 0)")} AS records
    FROM (
        SELECT network, request_date,
            len(CASE network
                WHEN 'apple' THEN {json_list(JSON_BODY, "data.reportingDataResponse.row")}
                WHEN 'google' THEN {json_list(JSON_BODY, "results")}
                ELSE {json_list(JSON_BODY, "data")}
            END) AS size,
            CASE
                WHEN http_status != 200 THEN 'failed'
                WHEN json_valid(body) IS NOT TRUE THEN 'unreadable'
                WHEN size > 0 THEN 'records' ELSE 'empty'
            END AS class
        FROM ad_pages
    ) GROUP BY network, request_date
"""

_PAID_ROWS = f"""
    SELECT 'apple' AS channel, date, keyword AS item, impressions, taps AS clicks, spend, installs
    FROM ({SEARCH_KEYWORDS_LOAD})
    UNION ALL SELECT 'google', date, campaign, impressions, clicks, spend, NULL FROM ({GOOGLE_CAMPAIGNS_LOAD})
    UNION ALL SELECT 'meta', date, campaign, impressions, clicks, spend, NULL FROM ({META_CAMPAIGNS_LOAD})
    UNION ALL
    SELECT 'reddit', date, campaign_id, impressions, clicks, spend_usd, NULL FROM ({REDDIT_CAMPAIGNS_LOAD})
"""
_PAID_TOTALS = f"""
    {total("impressions")} AS impressions, {total("clicks")} AS clicks, sum(spend)::DECIMAL(18,2) AS spend
"""

DAILY_METRICS = f"""
    SELECT date, channel, {_PAID_TOTALS}, sum(installs)::BIGINT AS installs FROM ({_PAID_ROWS}) GROUP BY ALL
"""

SPEND_BY_CHANNEL = f"""
    SELECT *, 100 * spend::DOUBLE / nullif(sum(spend) OVER (), 0) AS share_pct FROM (
        SELECT channel, coalesce(sum(spend), 0)::DECIMAL(18,2) AS spend
        FROM (SELECT unnest(['apple', 'google', 'meta', 'reddit']) AS channel)
        LEFT JOIN ({DAILY_METRICS}) USING (channel) GROUP BY channel
    )
"""

KEYWORD_EFFICIENCY = f"""
    SELECT *, taps / nullif(impressions, 0) AS tap_rate, spend::DOUBLE / nullif(taps, 0) AS cost_per_tap,
        spend::DOUBLE / nullif(installs, 0) AS cost_per_install, {KEYWORD_OUTCOME} AS outcome
    FROM (
        SELECT keyword, count(*) AS days, {total("impressions")} AS impressions, {total("taps")} AS taps,
            {total("installs")} AS installs, sum(spend)::DECIMAL(18,2) AS spend
        FROM ({SEARCH_KEYWORDS_LOAD}) GROUP BY keyword
    )
"""

CAMPAIGN_EFFICIENCY = f"""
    SELECT *, clicks / nullif(impressions, 0) AS click_rate,
        spend::DOUBLE / nullif(clicks, 0) AS cost_per_click,
        1000 * spend::DOUBLE / nullif(impressions, 0) AS cost_per_thousand
    FROM (
        SELECT channel, item AS campaign, min(date) AS first_date, max(date) AS last_date, {_PAID_TOTALS}
        FROM ({_PAID_ROWS}) WHERE channel != 'apple' GROUP BY ALL
    )
"""
