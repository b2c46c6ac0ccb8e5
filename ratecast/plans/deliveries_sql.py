"""DuckDB reference queries for the jobs in ``deliveries``."""

from ratecast.plans.neighbours_sql import build_neighbour_ctes

WHITESPACE_PATTERN = r"[\p{Z}\t-\r\x1c-\x1f\x85]"

_JSON_STRING_TYPES = "('VARCHAR', 'NULL')"
_JSON_INTEGER_TYPES = "('BIGINT', 'UBIGINT', 'NULL')"
_JSON_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')"
_JSON_OBJECT_TYPES = "('OBJECT', 'NULL')"


def _parse_csv_sql(feed: str, n_fields: int) -> str:
    return rf"""
SELECT *, string_split(regexp_replace(line, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g'), ',') AS cells,
       CASE WHEN line = first(line) OVER (ORDER BY line_no) THEN 'header'
            WHEN len(cells) <> {n_fields} THEN 'field_count'
            WHEN NOT (regexp_full_match(cells[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                      AND isfinite(try_cast(cells[3] AS DOUBLE))) THEN 'bad_rating'
            ELSE 'good' END AS status,
       cells[1] AS user_id, cells[2] AS business_id
FROM csv_lines WHERE feed = '{feed}'
"""


def _parse_json_sql(feed: str, also: str = "true", **field_types: str) -> str:
    type_checks = " AND ".join(
        f"coalesce(json_type(doc, '$.{field}'), 'NULL') IN {allowed_types}"
        for field, allowed_types in field_types.items()
    )
    return f"""
SELECT *, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
               WHEN {type_checks} AND {also} THEN 'good' ELSE 'wrong_type' END AS status,
       doc ->> '$.user_id' AS user_id, doc ->> '$.business_id' AS business_id
FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS doc FROM json_lines WHERE feed = '{feed}')
"""


_PARSED_LINES_BY_FEED = {
    "ratings": _parse_csv_sql("ratings", 3),
    "candidates": _parse_csv_sql("candidates", 2),
    "businesses": _parse_json_sql(
        "businesses",
        business_id=_JSON_STRING_TYPES,
        stars=_JSON_NUMBER_TYPES,
        review_count=_JSON_INTEGER_TYPES,
        is_open=_JSON_INTEGER_TYPES,
        city=_JSON_STRING_TYPES,
        state=_JSON_STRING_TYPES,
        attributes=_JSON_OBJECT_TYPES,
    ),
    "users": _parse_json_sql(
        "users",
        user_id=_JSON_STRING_TYPES,
        review_count=_JSON_INTEGER_TYPES,
        average_stars=_JSON_NUMBER_TYPES,
    ),
    "tips": _parse_json_sql(
        "tips",
        business_id=_JSON_STRING_TYPES,
        user_id=_JSON_STRING_TYPES,
        text=_JSON_STRING_TYPES,
    ),
    "checkins": _parse_json_sql(
        "checkins",
        also=f"len(list_filter(json_type(doc, '$.time.*'), lambda kind: kind NOT IN {_JSON_INTEGER_TYPES})) = 0",
        business_id=_JSON_STRING_TYPES,
        time=_JSON_OBJECT_TYPES,
    ),
}

READ_RATINGS = f"""
SELECT user_id, business_id, try_cast(cells[3] AS DOUBLE) AS rating FROM ({_PARSED_LINES_BY_FEED["ratings"]}) WHERE status = 'good'
"""

READ_CANDIDATES = f"""SELECT user_id, business_id FROM ({_PARSED_LINES_BY_FEED["candidates"]}) WHERE status = 'good'"""

PARSED_BUSINESSES = f"""
SELECT line_no, business_id, try_cast(doc ->> '$.stars' AS DOUBLE) AS stars,
       try_cast(doc ->> '$.review_count' AS BIGINT) AS review_count, try_cast(doc ->> '$.is_open' AS INT) AS is_open,
       doc ->> '$.city' AS city, doc ->> '$.state' AS state,
       json_keys(doc, '$.attributes') AS names, json_extract_string(doc, '$.attributes.*') AS contents
FROM ({_PARSED_LINES_BY_FEED["businesses"]}) WHERE status = 'good'
"""

READ_BUSINESSES = f"""
SELECT business_id, stars, review_count, is_open, city, state,
       unnest(CASE WHEN len(names) > 0 THEN names ELSE [NULL] END) AS attribute, unnest(contents) AS attribute_value
FROM ({PARSED_BUSINESSES})
"""

READ_USERS = f"""
SELECT user_id, try_cast(doc ->> '$.review_count' AS BIGINT) AS review_count,
       try_cast(doc ->> '$.average_stars' AS DOUBLE) AS average_stars
FROM ({_PARSED_LINES_BY_FEED["users"]}) WHERE status = 'good'
"""

READ_TIPS = f"""SELECT business_id, user_id, doc ->> '$.text' AS text FROM ({_PARSED_LINES_BY_FEED["tips"]}) WHERE status = 'good'"""

READ_CHECKINS = f"""
SELECT business_id, unnest(CASE WHEN len(slots) > 0 THEN slots ELSE [NULL] END) AS slot,
       try_cast(unnest(json_extract_string(doc, '$.time.*')) AS BIGINT) AS n
FROM (SELECT *, json_keys(doc, '$.time') AS slots FROM ({_PARSED_LINES_BY_FEED["checkins"]}) WHERE status = 'good')
"""

BAD_LINES = " UNION ALL ".join(
    f"SELECT feed, line_no, status AS reason, line FROM ({parsed_lines_sql}) WHERE status NOT IN ('good', 'header')"
    for parsed_lines_sql in _PARSED_LINES_BY_FEED.values()
)

DELIVERY_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{feed}' AS feed, count(*) AS n_lines, count(*) FILTER (status = 'header') AS n_headers,
       count(*) FILTER (status = 'good') AS n_stored, count(*) FILTER (status NOT IN ('good', 'header')) AS n_bad,
       count(DISTINCT user_id) FILTER (status = 'good' AND '{feed}' NOT IN ('businesses', 'checkins')) AS n_users,
       count(DISTINCT business_id) FILTER (status = 'good' AND '{feed}' <> 'users') AS n_businesses
FROM ({parsed_lines_sql})""" for feed, parsed_lines_sql in _PARSED_LINES_BY_FEED.items()
)

_PARSED_PAIR_RATINGS = f"SELECT user_id, business_id, avg(rating) AS rating FROM ({READ_RATINGS}) GROUP BY ALL"

PREDICT_CF_FROM_FILES = f"""{build_neighbour_ctes(f"({READ_CANDIDATES})", _PARSED_PAIR_RATINGS)}
SELECT user_id, business_id, cf_score AS prediction FROM scored
"""
