"""DuckDB reference queries for the ``maintenance`` jobs, using full recomputation instead of incremental merges."""

from ratecast.plans.deliveries_sql import PARSED_BUSINESSES
from ratecast.plans.features_sql import CATEGORY_DICTIONARY, CURRENT_BUSINESSES
from ratecast.plans.neighbours_sql import (
    ITEM_PEARSON,
    build_neighbour_ctes,
    build_similarity_sql,
)
from ratecast.plans.ratings_sql import PAIR_RATINGS, IS_VALID_RATING

MERGED_RATINGS = f"""
SELECT user_id, business_id, coalesce(winner.rating, base.rating) AS rating, update_id,
       CASE WHEN update_id IS NULL THEN 'kept' WHEN base.rating IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM ({PAIR_RATINGS}) base FULL JOIN (
    SELECT * FROM rating_updates WHERE {IS_VALID_RATING}
    QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY rated_at DESC NULLS LAST, update_id DESC) = 1
) winner USING (user_id, business_id)
"""

MERGED_PROFILES = f"""
WITH versions AS (
    SELECT 0 AS delivered, line_no, business_id, stars, review_count, is_open, city, state,
           coalesce(cardinality(attributes), 0)::INT AS n_attributes
    FROM ({CURRENT_BUSINESSES})
    UNION ALL
    SELECT 1, line_no, business_id, stars, review_count, is_open, city, state, coalesce(len(names), 0)::INT
    FROM ({PARSED_BUSINESSES}) WHERE business_id IS NOT NULL)
SELECT * EXCLUDE (delivered, line_no),
       CASE WHEN delivered = 0 THEN 'kept'
            WHEN min(delivered) OVER (PARTITION BY business_id) = 0 THEN 'updated' ELSE 'inserted' END AS origin
FROM versions QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY delivered DESC, line_no DESC) = 1
"""

EXTENDED_DICTIONARY = f"""
WITH known AS ({CATEGORY_DICTIONARY}),
delivered AS ({PARSED_BUSINESSES}),
entries AS (
    SELECT field, category, false AS is_new FROM known
    UNION ALL SELECT 'city', coalesce(city, ''), true FROM delivered
    UNION ALL SELECT 'state', coalesce(state, ''), true FROM delivered)
SELECT field, category, (row_number() OVER (PARTITION BY field ORDER BY is_new, category) - 1)::INT AS code, is_new
FROM (SELECT field, category, bool_and(is_new) AS is_new FROM entries GROUP BY ALL)
"""

REFRESHED_SIMILARITIES = f"""
SELECT fresh.*, stale.weight AS old_weight
FROM ({build_similarity_sql(MERGED_RATINGS)}) fresh LEFT JOIN ({ITEM_PEARSON}) stale USING (business_id, neighbour_id)
"""

_CANDIDATE_PAIRS = "(SELECT DISTINCT user_id, business_id FROM candidates WHERE user_id IS NOT NULL AND business_id IS NOT NULL)"

REFRESHED_PREDICTIONS = f"""
SELECT user_id, business_id, stale.branch AS old_branch, stale.cf_score AS old_score, fresh.branch, fresh.cf_score
FROM ({build_neighbour_ctes(_CANDIDATE_PAIRS)} SELECT * FROM scored) stale
JOIN ({build_neighbour_ctes(_CANDIDATE_PAIRS, MERGED_RATINGS)} SELECT * FROM scored) fresh USING (user_id, business_id)
"""
