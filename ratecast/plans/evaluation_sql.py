"""DuckDB reference queries for the ``evaluation`` jobs that do not need a trained model."""

from ratecast.plans.neighbours_sql import build_neighbour_ctes
from ratecast.plans.ratings_sql import PAIR_RATINGS, IS_VALID_RATING

_VALIDATION_RATINGS = f"(SELECT * FROM validation_ratings WHERE {IS_VALID_RATING})"
_VALIDATION_PAIRS = f"(SELECT user_id, business_id, avg(rating) AS rating FROM {_VALIDATION_RATINGS} GROUP BY ALL)"
_RMSE = "sqrt(avg((cf_score - rating) ** 2))"

CF_RMSE = f"""{build_neighbour_ctes(_VALIDATION_RATINGS)}
SELECT coalesce(branch, 'all') AS branch, count(*) AS n, {_RMSE} AS rmse, avg(abs(cf_score - rating)) AS mae
FROM scored GROUP BY ROLLUP (scored.branch)
"""

CF_ERROR_BANDS = f"""{build_neighbour_ctes(_VALIDATION_RATINGS)}
SELECT band::INT AS band, count(miss) AS n, count(*) FILTER (miss > 0) AS n_too_high,
       count(miss) / nullif((SELECT count(*) FROM scored), 0) AS share
FROM range(5) bands(band)
LEFT JOIN (SELECT round(cf_score - rating, 6) AS miss FROM scored) ON band = least(floor(abs(miss)), 4)
GROUP BY band
"""


def _activity_band_sql(count_col: str) -> str:
    return f"list_max(list_filter([0, 1, 3, 15, 100], lambda edge: edge <= coalesce({count_col}, 0)))"


CF_ERROR_BY_ACTIVITY = f"""{build_neighbour_ctes(_VALIDATION_RATINGS)}
SELECT {_activity_band_sql("n_rated")} AS user_band, {_activity_band_sql("n_raters")} AS business_band, count(*) AS n, {_RMSE} AS rmse
FROM scored LEFT JOIN raters USING (user_id) LEFT JOIN rated USING (business_id) GROUP BY 1, 2
"""

CF_RANKING_QUALITY = f"""{build_neighbour_ctes(_VALIDATION_PAIRS)},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(cf_score, 6) DESC, business_id) AS given,
           row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS best
    FROM scored),
gains AS (
    SELECT user_id, count(*) AS n_pairs, arg_min(business_id, given) AS top_business_id,
           sum(rating / log2(given + 1)) FILTER (given <= 10) AS gain,
           sum(rating / log2(best + 1)) FILTER (best <= 10) AS ideal
    FROM placed GROUP BY user_id)
SELECT user_id, n_pairs, top_business_id, CASE WHEN ideal > 0 THEN gain / ideal END AS ndcg
FROM gains WHERE n_pairs >= 2
"""

_SWEEP_RESULTS = " UNION ALL ".join(
    f"""({build_neighbour_ctes(_VALIDATION_RATINGS, k=k, min_common=min_common)}
SELECT {k} AS k, {min_common} AS min_common, count(*) AS n, {_RMSE} AS rmse FROM scored)"""
    for k in (5, 10, 15, 20, 50)
    for min_common in (2, 3, 5)
)

CF_PARAMETER_SWEEP = f"""
SELECT *, row_number() OVER (ORDER BY round(rmse, 9), k, min_common) = 1 AS is_best FROM ({_SWEEP_RESULTS})
"""

_PAIRS_WITH_FOLD = f"SELECT *, ('0x' || md5(user_id || ',' || business_id)[:8])::BIGINT % 5 AS fold FROM ({PAIR_RATINGS})"

CF_CROSS_VALIDATION = " UNION ALL ".join(
    f"""({build_neighbour_ctes(f"({_PAIRS_WITH_FOLD} WHERE fold = {fold})", f"{_PAIRS_WITH_FOLD} WHERE fold <> {fold}")}
SELECT fold::INT AS fold, count(*) AS n, count(*) FILTER (branch LIKE 'cold%') AS n_cold, {_RMSE} AS rmse
FROM scored GROUP BY 1)"""
    for fold in range(5)
)
