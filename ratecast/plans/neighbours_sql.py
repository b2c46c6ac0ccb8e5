"""DuckDB reference queries for the ``neighbours`` jobs, using plain self-joins without pruning."""

from ratecast.plans.ratings_sql import PAIR_RATINGS


def build_neighbour_ctes(
    candidates: str = "candidates",
    pairs: str = PAIR_RATINGS,
    k: int = 15,
    min_common: int = 3,
) -> str:
    """Build a ``WITH`` clause whose final CTE, ``scored``, adds ``branch`` and ``cf_score`` to ``candidates``."""
    return f"""
WITH pairs AS ({pairs}),
asked AS (SELECT * FROM {candidates}),
raters AS (SELECT user_id, count(*) AS n_rated, avg(rating) AS user_mean FROM pairs GROUP BY ALL),
rated AS (SELECT business_id, count(*) AS n_raters, avg(rating) AS business_mean FROM pairs GROUP BY ALL),
centred AS (SELECT user_id, business_id, rating - business_mean AS d FROM pairs JOIN rated USING (business_id)),
co_rated AS (
    SELECT a.business_id, b.business_id AS neighbour_id, count(*) AS n_common,
           CASE WHEN sum(a.d * a.d) >= 1e-20 AND sum(b.d * b.d) >= 1e-20
                THEN round(sum(a.d * b.d) / sqrt(sum(a.d * a.d) * sum(b.d * b.d)), 9) END AS pearson
    FROM centred a JOIN centred b USING (user_id) GROUP BY 1, 2),
history AS (
    SELECT user_id, t.business_id, p.business_id AS neighbour_id, p.rating
    FROM (SELECT DISTINCT user_id, business_id FROM asked SEMI JOIN rated USING (business_id)) t
    JOIN pairs p USING (user_id)),
weighted AS (
    SELECT h.*,
           CASE WHEN coalesce(n_common, 0) < {min_common} THEN 'mean_gap'
                WHEN pearson IS NULL THEN 'dropped' ELSE 'pearson' END AS basis,
           CASE WHEN n_common >= {min_common} THEN pearson
                ELSE round((5 - abs(t.business_mean - n.business_mean)) / 5, 9) END AS weight
    FROM history h
    JOIN rated t ON t.business_id = h.business_id
    JOIN rated n ON n.business_id = h.neighbour_id
    LEFT JOIN co_rated c ON c.business_id = h.business_id AND c.neighbour_id = h.neighbour_id),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, business_id ORDER BY weight DESC, neighbour_id)::INT
              AS neighbour_rank
    FROM weighted WHERE weight IS NOT NULL QUALIFY neighbour_rank <= {k}),
averaged AS (
    SELECT user_id, business_id, sum(weight * rating) / nullif(sum(abs(weight)), 0) AS average FROM kept GROUP BY ALL),
branched AS (
    SELECT asked.*,
           CASE WHEN user_mean IS NULL AND business_mean IS NULL THEN 'cold_both'
                WHEN business_mean IS NULL THEN 'cold_item'
                WHEN user_mean IS NULL THEN 'cold_user' ELSE 'warm' END AS warmth,
           CASE warmth WHEN 'cold_both' THEN 3.75 WHEN 'cold_item' THEN user_mean
                       WHEN 'cold_user' THEN business_mean END AS fallback
    FROM asked LEFT JOIN raters USING (user_id) LEFT JOIN rated USING (business_id)),
scored AS (
    SELECT branched.* EXCLUDE (warmth, fallback),
           CASE WHEN warmth <> 'warm' THEN warmth WHEN average IS NULL THEN 'no_weight' ELSE 'neighbours' END AS branch,
           coalesce(fallback, average, 3.5) AS cf_score
    FROM branched LEFT JOIN averaged USING (user_id, business_id))
"""


def build_similarity_sql(pairs: str) -> str:
    """Build the item similarity query for ratings with one row per (user, business) pair."""
    return f"""{build_neighbour_ctes(pairs=pairs)}
SELECT business_id, neighbour_id, n_common, pearson AS weight
FROM co_rated WHERE n_common >= 3 AND business_id < neighbour_id
"""


PREDICT_CF = f"{build_neighbour_ctes()} SELECT * FROM scored"

COLD_START = f"{build_neighbour_ctes()} SELECT line_no, user_id, business_id, warmth AS branch, fallback FROM branched"

CANDIDATE_HISTORY = f"{build_neighbour_ctes()} SELECT * FROM history"

NEIGHBOUR_WEIGHTS = f"{build_neighbour_ctes()} SELECT * FROM weighted"

TOP_NEIGHBOURS = f"""{build_neighbour_ctes()}
SELECT user_id, business_id, neighbour_rank, neighbour_id, rating, weight,
       weight * rating / nullif(sum(abs(weight)) OVER (PARTITION BY user_id, business_id), 0) AS contribution
FROM kept
"""

CO_RATERS = f"""{build_neighbour_ctes()}
SELECT DISTINCT business_id, neighbour_id, coalesce(n_common, 0) AS n_common
FROM history LEFT JOIN co_rated USING (business_id, neighbour_id)
"""

ITEM_PEARSON = build_similarity_sql(PAIR_RATINGS)

SIMILAR_BUSINESSES = f"""{build_neighbour_ctes()}
SELECT business_id,
       row_number() OVER (PARTITION BY business_id ORDER BY pearson DESC, neighbour_id)::INT AS neighbour_rank,
       neighbour_id, n_common, pearson AS weight
FROM co_rated WHERE n_common >= 3 AND pearson > 0 AND business_id <> neighbour_id QUALIFY neighbour_rank <= 15
"""

SHARED_AUDIENCES = f"""{build_neighbour_ctes()}
SELECT c.business_id, neighbour_id, n_common, n_common / (a.n_raters + b.n_raters - n_common) AS overlap
FROM co_rated c JOIN rated a ON a.business_id = c.business_id JOIN rated b ON b.business_id = neighbour_id
WHERE c.business_id < neighbour_id AND n_common >= 3 AND 4 * n_common >= a.n_raters + b.n_raters - n_common
"""
