"""DuckDB reference queries for the ``streams`` output tables after all input has been processed."""

from ratecast.plans import features_sql
from ratecast.plans.maintenance_sql import MERGED_RATINGS
from ratecast.plans.neighbours_sql import build_neighbour_ctes
from ratecast.plans.ratings_sql import IS_VALID_RATING

CHECKIN_TOTALS = f"SELECT business_id, checkins FROM ({features_sql.CHECKIN_TOTALS})"

SENTIMENT_BY_SIDE = f"""
SELECT 'business' AS side, business_id AS entity_id, n_tips, sentiment FROM ({features_sql.ITEM_SENTIMENT})
UNION ALL SELECT 'user', user_id, n_tips, sentiment FROM ({features_sql.USER_SENTIMENT})
"""

MONTHLY_SENTIMENT = f"""
SELECT business_id, date_trunc('month', posted_at)::DATE AS month_start,
       count(*) AS n_tips, count(*) FILTER (score < 0) AS n_negative, avg(score) AS sentiment
FROM ({features_sql.SCORED_TIPS}) WHERE business_id IS NOT NULL AND posted_at IS NOT NULL GROUP BY 1, 2
"""

CURRENT_ITEM_MEANS = f"""
SELECT business_id, count(*) AS n_raters, avg(rating) AS mean_rating FROM ({MERGED_RATINGS}) GROUP BY ALL
"""

_DATED_UPDATES = f"(SELECT DISTINCT * FROM rating_updates WHERE {IS_VALID_RATING} AND rated_at IS NOT NULL)"

DAILY_PREDICTION_ERROR = f"""{build_neighbour_ctes(_DATED_UPDATES)}
SELECT rated_at::DATE AS rated_on, count(*) AS n, avg(rating) AS mean_rating, avg(cf_score) AS mean_score,
       sqrt(avg((cf_score - rating) ** 2)) AS rmse
FROM scored GROUP BY 1
"""
