"""DuckDB reference queries for the ``ratings`` jobs."""

IS_VALID_RATING = "user_id IS NOT NULL AND business_id IS NOT NULL AND isfinite(rating)"

PAIR_RATINGS = f"SELECT user_id, business_id, avg(rating) AS rating FROM ratings WHERE {IS_VALID_RATING} GROUP BY ALL"

ITEM_MEANS = f"""
SELECT business_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM ratings WHERE {IS_VALID_RATING} GROUP BY ALL
"""

USER_MEANS = f"""
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM ratings WHERE {IS_VALID_RATING} GROUP BY ALL
"""

ITEM_RATING_LISTS = f"""
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY user_id, rating) AS list_position,
       user_id, rating, count(*) OVER (PARTITION BY business_id) AS list_size
FROM ratings WHERE {IS_VALID_RATING}
"""

USER_RATING_LISTS = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY business_id, rating) AS list_position,
       business_id, rating, count(*) OVER (PARTITION BY user_id) AS list_size
FROM ratings WHERE {IS_VALID_RATING}
"""

RATING_SPLITS = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({PAIR_RATINGS}),
peeled AS (
    SELECT user_id, business_id, false AS is_settled FROM pairs
    UNION ALL
    SELECT user_id, business_id, all_dense FROM (
        SELECT *, bool_and(is_dense) OVER () AS all_dense FROM (
            SELECT user_id, business_id,
                   count(*) OVER (PARTITION BY user_id) >= 5
                       AND count(*) OVER (PARTITION BY business_id) >= 5 AS is_dense
            FROM peeled WHERE NOT is_settled))
    WHERE is_dense),
core AS (
    SELECT user_id, business_id,
           row_number() OVER (PARTITION BY user_id ORDER BY md5(user_id || ',' || business_id), business_id)
               <= count(*) OVER (PARTITION BY user_id) // 4 AS is_held_out
    FROM peeled WHERE is_settled)
SELECT user_id, business_id, rating,
       CASE is_held_out WHEN true THEN 'validation' WHEN false THEN 'training' ELSE 'sparse' END AS split
FROM pairs LEFT JOIN core USING (user_id, business_id)
"""

_BIAS_ITERATION_CTES = ",".join(
    f"""
business_{iteration} AS MATERIALIZED (
    SELECT business_id, count(*) AS n_pairs, sum(residual - u.bias) / (10 + count(*)) AS bias
    FROM centred JOIN user_{iteration - 1} u USING (user_id) GROUP BY business_id),
user_{iteration} AS MATERIALIZED (
    SELECT user_id, count(*) AS n_pairs, sum(residual - b.bias) / (15 + count(*)) AS bias
    FROM centred JOIN business_{iteration} b USING (business_id) GROUP BY user_id)"""
    for iteration in range(1, 11)
)

BASELINE_BIASES = f"""
WITH centred AS MATERIALIZED (
    SELECT user_id, business_id, rating - avg(rating) OVER () AS residual FROM ({PAIR_RATINGS})),
user_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS bias FROM centred), {_BIAS_ITERATION_CTES}
SELECT 'business' AS side, business_id AS entity_id, n_pairs, bias FROM business_10
UNION ALL SELECT 'user', user_id, n_pairs, bias FROM user_10
"""
