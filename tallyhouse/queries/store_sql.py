"""DuckDB SQL for :mod:`.store`. Only header aliases, metric names and download types are shared with the Spark job."""

from tallyhouse.operators.store import (
    ENGAGEMENT_METRICS,
    FIRST_TIME_TYPES,
    HEADER_ALIASES,
)
from tallyhouse.queries.common_sql import (
    cell,
    is_blank,
    total,
    trim,
    try_cast_number,
    parse_date,
)

_INSTANCE_KEY = "report_name, processing_date, instance_no"


def _cell_by_header(header_expr: str) -> str:
    """Build SQL for a header's trimmed cell: empty if the row is too short, null if the header is missing."""
    trimmed_cell = trim(cell("header", "cells", header_expr))
    return f"CASE WHEN list_contains(header, {header_expr}) THEN coalesce({trimmed_cell}, '') END"


def _first_matching_alias(column: str, condition: str = "true") -> str:
    aliases = list(HEADER_ALIASES[column])
    return f"list_filter({aliases}, lambda name: list_contains(header, name) AND {condition})[1]"


def _try_sum_bigint(value: str) -> str:
    return f"try_cast(coalesce(sum({value}), 0) AS BIGINT)"


def _engagement_total(metric: str) -> str:
    alias = _first_matching_alias(
        metric, "NOT list_contains(coalesce(names, []), name)"
    )
    return f"{_try_sum_bigint(try_cast_number(cell('header', 'cells', alias)))} AS {metric}"


_SEGMENTS = f"""
    SELECT *, list_transform(string_split(lines[1], chr(9)), lambda name: {trim("name")}) AS header
    FROM (
        SELECT *, list_filter(string_split(body, chr(10)), lambda line: NOT {is_blank("line")}) AS lines
        FROM store_segments
    )
"""

_LINES = f"""
    SELECT *, coalesce(app_id, '') IN ('', '70042') AS own_app FROM (
        SELECT *, {", ".join(f"{_cell_by_header(_first_matching_alias(column))} AS {column}" for column in HEADER_ALIASES)}
        FROM (
            SELECT segment_id, {_INSTANCE_KEY}, header, string_split(unnest(lines[2:]), chr(9)) AS cells,
                generate_subscripts(lines[2:], 1)::INT AS row_no
            FROM ({_SEGMENTS})
        )
    )
"""

_LATEST_DAY_LINES = f"""
    SELECT * FROM (
        SELECT *, {parse_date("left(report_date, 10)")} AS date FROM ({_LINES})
        WHERE own_app AND report_name ILIKE '%App Downloads%'
        QUALIFY date = max(date) OVER (PARTITION BY {_INSTANCE_KEY})
    ) QUALIFY count(units) OVER (PARTITION BY {_INSTANCE_KEY}) > 0
"""

STORE_REPORT_ROWS = (
    f"SELECT segment_id, row_no, {', '.join(HEADER_ALIASES)}, own_app FROM ({_LINES})"
)

STORE_REPORT_CHOICE = """
    WITH chosen AS (
        SELECT role, report_name
        FROM store_segments JOIN (
            VALUES ('downloads', 1, '%App Downloads%'), ('engagement', 1, '%App Store Engagement%'),
                ('engagement', 2, '%App Engagement%'), ('engagement', 3, '%App Store Discovery%')
        ) AS wanted(role, priority, pattern) ON report_name ILIKE pattern
        QUALIFY row_number() OVER (PARTITION BY role ORDER BY priority, report_position, report_name) = 1
    )
    SELECT role, processing_date, report_name, instance_no, count(*) AS segments
    FROM store_segments JOIN chosen USING (report_name)
    GROUP BY role, processing_date, report_name, instance_no
    QUALIFY instance_no = min(instance_no) OVER (PARTITION BY role, processing_date)
"""

STORE_INSTANCE_DOWNLOADS = f"""
    SELECT {_INSTANCE_KEY}, date,
        {_try_sum_bigint(f"if(download_type IS NULL OR download_type IN {FIRST_TIME_TYPES}, {try_cast_number('units')}, 0)")}
            AS downloads
    FROM ({_LATEST_DAY_LINES}) GROUP BY ALL
"""

STORE_DOWNLOAD_TYPES = f"""
    SELECT {_INSTANCE_KEY}, download_type, count(*) AS line_count,
        download_type IN {FIRST_TIME_TYPES} AS first_time
    FROM ({_LATEST_DAY_LINES}) WHERE download_type IS NOT NULL GROUP BY ALL
"""

_LINES_AND_INVALID_ALIASES = f"""
    lines AS (
        SELECT {_INSTANCE_KEY}, header, cells FROM ({_LINES})
        WHERE own_app AND regexp_matches(lower(report_name), 'app (store )?engagement|app store discovery')
    ),
    spoiled AS (
        SELECT {_INSTANCE_KEY}, list(DISTINCT name) AS names
        FROM (SELECT *, {_cell_by_header("name")} AS text FROM (SELECT *, unnest(header) AS name FROM lines))
        WHERE text != '' AND {try_cast_number("text")} IS NULL GROUP BY ALL
    )
"""

STORE_INSTANCE_ENGAGEMENT = f"""
    WITH {_LINES_AND_INVALID_ALIASES}
    SELECT {_INSTANCE_KEY}, {", ".join(map(_engagement_total, ENGAGEMENT_METRICS))}
    FROM lines LEFT JOIN spoiled USING ({_INSTANCE_KEY}) GROUP BY {_INSTANCE_KEY}
"""

_LATEST_ENGAGEMENT = ", ".join(
    f"coalesce(arg_max(coalesce({metric}, 0), engagement.processing_date), 0) AS {metric}"
    for metric in ENGAGEMENT_METRICS
)

STORE_DAILY_LOAD = f"""
    WITH choice AS ({STORE_REPORT_CHOICE}),
    downloads AS (
        SELECT * FROM ({STORE_INSTANCE_DOWNLOADS}) JOIN choice USING ({_INSTANCE_KEY}) WHERE role = 'downloads'
    ),
    engagement AS (
        SELECT * FROM ({STORE_INSTANCE_ENGAGEMENT}) JOIN choice USING ({_INSTANCE_KEY}) WHERE role = 'engagement'
    )
    SELECT date, {_LATEST_ENGAGEMENT},
        arg_max(coalesce(downloads, 0), processing_date) AS downloads, 0::BIGINT AS redownloads
    FROM downloads LEFT JOIN engagement USING (processing_date) GROUP BY date
"""

STORE_INSTANCE_AUDIT = f"""
    WITH choice AS ({STORE_REPORT_CHOICE}), downloads AS ({STORE_INSTANCE_DOWNLOADS}),
    instances AS (
        SELECT coalesce(role, 'none') AS role, {_INSTANCE_KEY}, instance_no = chosen_no AS is_chosen
        FROM (SELECT DISTINCT {_INSTANCE_KEY} FROM store_segments)
        LEFT JOIN (SELECT * RENAME (instance_no AS chosen_no) FROM choice) USING (report_name, processing_date)
    ),
    lines AS (
        SELECT {_INSTANCE_KEY}, count(*) AS n_lines, count({parse_date("left(report_date, 10)")}) AS n_dated
        FROM ({_LINES}) WHERE own_app GROUP BY ALL
    ),
    writes AS (SELECT processing_date, date FROM downloads JOIN choice USING ({_INSTANCE_KEY}) WHERE role = 'downloads'),
    too_large AS (
        SELECT {_INSTANCE_KEY}, true AS overflows FROM downloads WHERE downloads IS NULL
        UNION SELECT {_INSTANCE_KEY}, true FROM ({STORE_INSTANCE_ENGAGEMENT})
        WHERE {" OR ".join(f"{metric} IS NULL" for metric in ENGAGEMENT_METRICS)}
    ),
    judged AS (
        SELECT *, CASE
            WHEN role = 'none' THEN 'other_report' WHEN NOT is_chosen THEN 'other_instance'
            WHEN n_lines IS NULL THEN 'no_lines' WHEN role = 'downloads' AND n_dated = 0 THEN 'no_date'
            WHEN date IS NULL THEN if(role = 'downloads', 'no_count_column', 'no_downloads')
        END AS reason
        FROM instances LEFT JOIN lines USING ({_INSTANCE_KEY}) LEFT JOIN too_large USING ({_INSTANCE_KEY})
        LEFT JOIN writes USING (processing_date)
    )
    SELECT role, {_INSTANCE_KEY}, coalesce(n_lines, 0) AS own_lines,
        coalesce(reason, if(EXISTS (
            FROM judged AS later
            WHERE later.reason IS NULL AND later.role = judged.role AND later.date = judged.date
                AND later.processing_date > judged.processing_date
        ), 'overwritten', 'stored')) AS outcome,
        if(reason IS NULL, date, NULL) AS date, overflows IS TRUE AS overflow
    FROM judged
"""

_SOURCE_COLUMNS = ", ".join(
    f"coalesce(nullif({_cell_by_header(repr(header))}, ''), '(unknown)') AS {header.lower().replace(' ', '_')}"
    for header in ("Territory", "Device", "Source Type")
)

STORE_TRAFFIC_SOURCES = f"""
    WITH {_LINES_AND_INVALID_ALIASES}, choice AS ({STORE_REPORT_CHOICE}),
    writes AS (
        SELECT {_INSTANCE_KEY}, date FROM ({STORE_INSTANCE_DOWNLOADS}) JOIN choice USING ({_INSTANCE_KEY})
        WHERE role = 'downloads'
    ),
    last_downloads AS (FROM writes QUALIFY processing_date = max(processing_date) OVER (PARTITION BY date)),
    last_engagement AS (
        SELECT {_INSTANCE_KEY}, date
        FROM choice SEMI JOIN lines USING ({_INSTANCE_KEY})
        JOIN (SELECT processing_date, date FROM writes) USING (processing_date)
        WHERE role = 'engagement' QUALIFY processing_date = max(processing_date) OVER (PARTITION BY date)
    ),
    parts AS (
        SELECT date, {_SOURCE_COLUMNS}, {total(try_cast_number("units"))} AS downloads
        FROM ({_LATEST_DAY_LINES}) JOIN last_downloads USING ({_INSTANCE_KEY}, date)
        WHERE download_type IS NULL OR download_type IN {FIRST_TIME_TYPES} GROUP BY 1, 2, 3, 4
        UNION ALL BY NAME
        SELECT date, {_SOURCE_COLUMNS}, {_engagement_total("impressions")}, {_engagement_total("page_views")}
        FROM lines JOIN last_engagement USING ({_INSTANCE_KEY}) LEFT JOIN spoiled USING ({_INSTANCE_KEY}) GROUP BY 1, 2, 3, 4
    )
    SELECT date, territory, device, source_type,
        {", ".join(f"{total(metric)} AS {metric}" for metric in ("impressions", "page_views", "downloads"))}
    FROM parts GROUP BY 1, 2, 3, 4
"""

STORE_HEADER_DRIFT = f"""
    SELECT report_name, name AS header, min(processing_date) AS first_date, max(processing_date) AS last_date,
        count(DISTINCT segment_id) AS segments,
        CASE {" ".join(f"WHEN name IN {list(aliases)} THEN '{column}'" for column, aliases in HEADER_ALIASES.items())}
        END AS feeds
    FROM (SELECT *, unnest(header) AS name FROM ({_SEGMENTS})) GROUP BY report_name, name
"""
