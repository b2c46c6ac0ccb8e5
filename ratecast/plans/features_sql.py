"""DuckDB reference queries for the ``features`` jobs."""

from ratecast.functions.text import NEGATIVE_WORDS, POSITIVE_WORDS
from ratecast.operators.profiles import ATTRIBUTE_FLAGS
from ratecast.plans.deliveries_sql import PARSED_BUSINESSES, WHITESPACE_PATTERN
from ratecast.plans.ratings_sql import IS_VALID_RATING

TOKENS = f"list_filter(string_split_regex(lower(coalesce(text, '')), '{WHITESPACE_PATTERN}+'), lambda piece: piece <> '')"

_FLAGS = ", ".join(
    f"(attributes['{attribute}'] IS NOT DISTINCT FROM 'True')::INT AS {flag}"
    for flag, attribute in ATTRIBUTE_FLAGS.items()
)

CURRENT_BUSINESSES = """
SELECT * FROM businesses WHERE business_id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
"""

USER_PROFILE = """
SELECT user_id, coalesce(review_count, 0) AS user_review_count, coalesce(average_stars, 0) AS user_average_stars
FROM user_profiles WHERE user_id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)
"""

BUSINESS_PROFILE = (
    f"SELECT business_id, stars, review_count FROM ({CURRENT_BUSINESSES})"
)

BUSINESS_FLAGS = f"SELECT business_id, {_FLAGS} FROM ({CURRENT_BUSINESSES})"

CATEGORY_DICTIONARY = """
SELECT field, category, (row_number() OVER (PARTITION BY field ORDER BY category) - 1)::INT AS code
FROM (SELECT 'city' AS field, coalesce(city, '') AS category FROM businesses
      UNION SELECT 'state', coalesce(state, '') FROM businesses)
"""

_PLACE_CODES = "coalesce(c.code, -1) AS city_code, coalesce(s.code, -1) AS state_code"
_PLACE_JOINS = f"""
LEFT JOIN ({CATEGORY_DICTIONARY}) c ON c.field = 'city' AND c.category = coalesce(city, '')
LEFT JOIN ({CATEGORY_DICTIONARY}) s ON s.field = 'state' AND s.category = coalesce(state, '')
"""

BUSINESS_FEATURES = f"""
SELECT business_id, coalesce(stars, 0) AS item_stars, coalesce(review_count, 0) AS item_review_count,
       coalesce(is_open, 0) AS is_open, {_PLACE_CODES}, {_FLAGS}
FROM ({CURRENT_BUSINESSES}) {_PLACE_JOINS}
"""

ENCODED_PLACES = f"SELECT line_no, business_id, {_PLACE_CODES} FROM ({PARSED_BUSINESSES}) {_PLACE_JOINS}"

TIP_TOKENS = f"""
SELECT line_no, generate_subscripts(tokens, 1)::INT AS token_position, unnest(tokens) AS token
FROM (SELECT line_no, {TOKENS} AS tokens FROM tips)
"""

SCORED_TIPS = f"""
SELECT *, (len(list_filter(tokens, lambda token: token IN {POSITIVE_WORDS}))
           - len(list_filter(tokens, lambda token: token IN {NEGATIVE_WORDS})))::INT AS score
FROM (SELECT *, {TOKENS} AS tokens FROM tips)
"""

TIP_SENTIMENT = f"SELECT line_no, business_id, user_id, len(tokens)::INT AS n_tokens, score FROM ({SCORED_TIPS})"

ITEM_SENTIMENT = f"""
SELECT business_id, count(*) AS n_tips, avg(score) AS sentiment
FROM ({SCORED_TIPS}) WHERE business_id IS NOT NULL GROUP BY ALL
"""

USER_SENTIMENT = f"""
SELECT user_id, count(*) AS n_tips, avg(score) AS sentiment FROM ({SCORED_TIPS}) WHERE user_id IS NOT NULL GROUP BY ALL
"""

CHECKIN_SLOTS = """
SELECT business_id, unnest(map_keys(time_slots)) AS slot, unnest(map_values(time_slots)) AS n FROM checkins
"""

CHECKIN_TOTALS = f"""
SELECT business_id, count(*) AS n_slots, sum(n)::BIGINT AS checkins
FROM ({CHECKIN_SLOTS}) WHERE business_id IS NOT NULL AND n IS NOT NULL GROUP BY ALL
"""

_FEATURE_COLUMNS = f"""
coalesce(user_review_count, 0) AS user_review_count, coalesce(user_average_stars, 0) AS user_average_stars,
coalesce(by_user.sentiment, 0) AS user_sentiment, coalesce(item_stars, 0) AS item_stars,
coalesce(item_review_count, 0) AS item_review_count, coalesce(is_open, 0) AS is_open,
coalesce(city_code, -1) AS city_code, coalesce(state_code, -1) AS state_code,
{", ".join(f"coalesce({flag}, 0) AS {flag}" for flag in ATTRIBUTE_FLAGS)},
coalesce(by_business.sentiment, 0) AS item_sentiment, coalesce(visits.checkins, 0) AS checkins
"""
_FEATURE_JOINS = f"""
LEFT JOIN ({USER_PROFILE}) USING (user_id)
LEFT JOIN ({USER_SENTIMENT}) by_user USING (user_id)
LEFT JOIN ({BUSINESS_FEATURES}) USING (business_id)
LEFT JOIN ({ITEM_SENTIMENT}) by_business USING (business_id)
LEFT JOIN ({CHECKIN_TOTALS}) visits USING (business_id)
"""

TRAINING_FEATURES = f"SELECT user_id, business_id, {_FEATURE_COLUMNS}, rating FROM ratings {_FEATURE_JOINS} WHERE {IS_VALID_RATING}"

CANDIDATE_FEATURES = f"SELECT line_no, user_id, business_id, {_FEATURE_COLUMNS} FROM candidates {_FEATURE_JOINS}"
