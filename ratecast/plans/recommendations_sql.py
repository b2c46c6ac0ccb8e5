"""DuckDB reference queries for the ``recommendations`` jobs that do not need a trained model."""

from ratecast.plans.features_sql import CURRENT_BUSINESSES
from ratecast.plans.neighbours_sql import SIMILAR_BUSINESSES, build_neighbour_ctes
from ratecast.plans.ratings_sql import PAIR_RATINGS, IS_VALID_RATING

PROPOSED_CANDIDATES = f"""
WITH proposed AS (
    SELECT user_id, neighbour_id AS business_id, count(*) AS n_sources, round(sum(weight), 9) AS affinity
    FROM ({PAIR_RATINGS}) JOIN ({SIMILAR_BUSINESSES}) USING (business_id) WHERE rating >= 4 GROUP BY 1, 2)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY affinity DESC, business_id)::INT AS list_rank,
       business_id, n_sources, affinity
FROM proposed ANTI JOIN ({PAIR_RATINGS}) USING (user_id, business_id) QUALIFY list_rank <= 10
"""

TOP_CF_RECOMMENDATIONS = f"""{build_neighbour_ctes(f"(SELECT user_id, business_id FROM ({PROPOSED_CANDIDATES}))")}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(cf_score, 6) DESC, business_id)::INT AS list_rank,
       business_id, cf_score
FROM scored QUALIFY list_rank <= 5
"""

LIST_QUALITY = f"""
WITH rated AS ({PAIR_RATINGS}),
users AS (SELECT DISTINCT user_id FROM rated),
catalogue AS (SELECT business_id, count(*) AS n_raters FROM rated GROUP BY 1),
lists AS (
    SELECT 'cf' AS recommender, user_id, business_id FROM ({TOP_CF_RECOMMENDATIONS})
    UNION ALL
    SELECT 'popular', user_id, business_id FROM users CROSS JOIN catalogue ANTI JOIN rated USING (user_id, business_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n_raters DESC, business_id) <= 5),
targets AS (
    SELECT user_id, list(business_id) AS wanted
    FROM (SELECT user_id, business_id FROM validation_ratings WHERE {IS_VALID_RATING} GROUP BY 1, 2 HAVING avg(rating) >= 4)
    SEMI JOIN users USING (user_id) ANTI JOIN rated USING (user_id, business_id) GROUP BY 1),
recommenders AS (SELECT unnest(['cf', 'popular']) AS recommender),
outcomes AS (
    SELECT recommender, wanted, offered, len(list_intersect(wanted, coalesce(offered, []))) AS hits
    FROM recommenders CROSS JOIN targets LEFT JOIN (
        SELECT recommender, user_id, list(business_id) AS offered FROM lists GROUP BY 1, 2
    ) USING (recommender, user_id))
SELECT r.recommender, count(wanted) AS n_users, count(offered) AS n_served, coalesce(sum(hits), 0)::BIGINT AS n_hits,
       avg((hits > 0)::INT) AS hit_rate, avg(hits / len(wanted)) AS recall,
       (SELECT count(DISTINCT business_id) FROM lists WHERE lists.recommender = r.recommender)
           / (SELECT nullif(count(*), 0) FROM catalogue) AS coverage
FROM recommenders r LEFT JOIN outcomes USING (recommender) GROUP BY r.recommender
"""

CITY_TOP_BUSINESSES = f"""
WITH eligible AS (
    SELECT coalesce(state, '') AS state, coalesce(city, '') AS city, business_id,
           count(*) AS n_raters, avg(rating) AS mean_rating
    FROM ({PAIR_RATINGS}) JOIN ({CURRENT_BUSINESSES}) USING (business_id)
    WHERE is_open = 1 GROUP BY 1, 2, 3 HAVING count(*) >= 3)
SELECT state, city, row_number() OVER (
           PARTITION BY state, city ORDER BY round(mean_rating, 9) DESC, n_raters DESC, business_id)::INT AS list_rank,
       business_id, n_raters, mean_rating
FROM eligible QUALIFY list_rank <= 10
"""
