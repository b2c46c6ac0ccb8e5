"""DuckDB reference queries for the exact results of ``diagnostics``."""

from ratecast.functions.text import NEGATIVE_WORDS, POSITIVE_WORDS
from ratecast.operators.features import FEATURES
from ratecast.plans.features_sql import (
    CANDIDATE_FEATURES,
    CHECKIN_TOTALS,
    CURRENT_BUSINESSES,
    SCORED_TIPS,
    TOKENS,
    TRAINING_FEATURES,
)
from ratecast.plans.ratings_sql import PAIR_RATINGS, IS_VALID_RATING


def _missing_key_sql(key: str, table: str) -> str:
    return f"{key} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)"


def _audit_table_sql(table: str, *id_cols: str, rated: bool = False) -> str:
    ids_not_null = " AND ".join(f"{key} IS NOT NULL" for key in id_cols)
    is_unknown_user, is_unknown_business = (
        (
            f"{key} IS NOT NULL AND {_missing_key_sql(key, profile_table)}"
            if key in id_cols
            else "false"
        )
        for key, profile_table in [
            ("user_id", "user_profiles"),
            ("business_id", "businesses"),
        ]
    )
    is_invalid_rating = (
        "rating IS NULL OR isnan(rating) OR rating < 1 OR rating > 5"
        if rated
        else "false"
    )
    return f"""
SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) FILTER (NOT ({ids_not_null})) AS n_null_id,
       count(*) FILTER ({ids_not_null}) - count(DISTINCT ({", ".join(id_cols)})) FILTER ({ids_not_null}) AS n_repeated,
       count(*) FILTER ({is_unknown_user}) AS n_unknown_user, count(*) FILTER ({is_unknown_business}) AS n_unknown_business,
       count(*) FILTER ({is_invalid_rating}) AS n_bad_rating
FROM {table}
"""


INPUT_AUDIT = " UNION ALL ".join(
    [
        _audit_table_sql("ratings", "user_id", "business_id", rated=True),
        _audit_table_sql("validation_ratings", "user_id", "business_id", rated=True),
        _audit_table_sql("candidates", "user_id", "business_id"),
        _audit_table_sql("tips", "user_id", "business_id"),
        _audit_table_sql("user_profiles", "user_id"),
        _audit_table_sql("businesses", "business_id"),
        _audit_table_sql("checkins", "business_id"),
    ]
)

FEATURE_COVERAGE = " UNION ALL ".join(
    f"""
SELECT '{dataset}' AS dataset, '{lookup}' AS lookup, n_rows, n_missing, n_missing / nullif(n_rows, 0) AS missing_share
FROM (SELECT count(*) AS n_rows, count(*) FILTER ({key} IS NULL OR {_missing_key_sql(key, table)}) AS n_missing FROM {source_sql})"""
    for dataset, source_sql in [
        ("training", f"ratings WHERE {IS_VALID_RATING}"),
        ("candidates", "candidates"),
    ]
    for lookup, key, table in [
        ("user_profile", "user_id", "user_profiles"),
        ("user_sentiment", "user_id", "tips"),
        ("business_profile", "business_id", "businesses"),
        ("item_sentiment", "business_id", "tips"),
        ("checkins", "business_id", f"({CHECKIN_TOTALS})"),
    ]
)

_FEATURE_VALUES = f"""unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}]::DOUBLE[]) AS x"""

FEATURE_STATISTICS = f"""
SELECT feature, min(x) AS min_value, max(x) AS max_value, avg(x) AS training_mean, stddev_pop(x) AS training_stddev,
       CASE WHEN min(x) < max(x) AND min(rating) < max(rating) THEN corr(x, rating) END AS rating_correlation,
       any_value(candidate_mean) AS candidate_mean
FROM (SELECT unnest({list(FEATURES)}) AS feature)
LEFT JOIN (SELECT {_FEATURE_VALUES}, rating FROM ({TRAINING_FEATURES})) USING (feature)
LEFT JOIN (SELECT feature, avg(x) AS candidate_mean
           FROM (SELECT {_FEATURE_VALUES} FROM ({CANDIDATE_FEATURES})) GROUP BY feature) USING (feature)
GROUP BY feature
"""

ATTRIBUTE_RATING_EFFECTS = f"""
WITH profiles AS ({CURRENT_BUSINESSES}),
known AS (SELECT rating, attributes FROM ratings JOIN profiles USING (business_id) WHERE {IS_VALID_RATING}),
held AS (
    SELECT attribute, count(*) AS n_businesses
    FROM (SELECT unnest(map_keys(attributes)) AS attribute, unnest(map_values(attributes)) AS content FROM profiles)
    WHERE content = 'True' GROUP BY ALL)
SELECT attribute, n_businesses, count(rating) FILTER (attributes[attribute] = 'True') AS n_ratings,
       avg(rating) FILTER (attributes[attribute] = 'True') AS mean_with,
       avg(rating) FILTER (attributes[attribute] IS DISTINCT FROM 'True') AS mean_without
FROM held LEFT JOIN known ON true GROUP BY 1, 2
"""

TIP_TOKEN_COUNTS = f"""
SELECT token, count(*) AS n_occurrences, count(DISTINCT line_no) AS n_tips,
       (token IN {POSITIVE_WORDS})::INT - (token IN {NEGATIVE_WORDS})::INT AS polarity
FROM (SELECT line_no, unnest({TOKENS}) AS token FROM tips) GROUP BY token
"""

SENTIMENT_BY_RATING = f"""
SELECT score, count(*) AS n_tips, count(rating) AS n_matched, avg(rating) AS mean_rating
FROM ({SCORED_TIPS}) LEFT JOIN ({PAIR_RATINGS}) USING (user_id, business_id) GROUP BY score
"""
