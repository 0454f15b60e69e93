"""DuckDB SQL reference queries for :mod:`forkcast.plans.evaluation`, except those requiring ALS."""

from forkcast.plans.shared_sql import (
    CONTENT_CTES,
    CONTENT_BY_CITY_CTES,
    CONTENT_SCORE_CTES,
    ERROR_METRICS,
    MAE,
    PROFILE_AUDIT_CTE,
    RATING_CTES,
    RMSE,
    hash_bucket_sql,
    catalog_ctes,
    ratings,
)

_IS_NOT_LATEST = """review_id <> first(review_id) OVER (
    PARTITION BY user_id ORDER BY date DESC NULLS LAST, review_id DESC)"""

CONTENT_ERRORS = f"WITH {CONTENT_CTES} SELECT {ERROR_METRICS} FROM scored"

SIGNED_SUM_ERRORS = f"""
    WITH {CONTENT_CTES}, {PROFILE_AUDIT_CTE}
    SELECT {ERROR_METRICS} FROM scored JOIN audit USING (user_id) WHERE signed_sum <> 0"""

CONTENT_ERRORS_BY_CITY = f"""
    WITH {CONTENT_BY_CITY_CTES},
    cities AS (
        SELECT city, n_restaurants, count(DISTINCT user_id) AS n_users
        FROM (SELECT DISTINCT city, n_restaurants FROM rarity) LEFT JOIN ratings USING (city)
        GROUP BY ALL)
    SELECT city, n_restaurants, n_users, {ERROR_METRICS}
    FROM cities LEFT JOIN scored USING (city) GROUP BY city, n_restaurants, n_users"""

LATEST_REVIEW_ERRORS = f"""
    WITH {catalog_ctes()}, {ratings("labels", split=_IS_NOT_LATEST)}, {CONTENT_SCORE_CTES}
    SELECT {ERROR_METRICS} FROM (SELECT DISTINCT user_id, error FROM scored)"""

ERROR_BREAKDOWN = f"""
    WITH {CONTENT_CTES},
    bands AS (
        SELECT user_id, CASE
            WHEN count(*) >= 20 THEN '20+' WHEN count(*) >= 10 THEN '10-19'
            WHEN count(*) >= 5 THEN '5-9' ELSE '1-4' END AS history
        FROM ratings WHERE is_training GROUP BY user_id)
    SELECT history, rating, count(*) AS n, avg(prediction) AS mean_prediction,
        {RMSE} AS rmse, {MAE} AS mae
    FROM scored JOIN bands USING (user_id) GROUP BY history, rating"""

LIKE_THRESHOLD_ERRORS = f"""
    WITH {CONTENT_CTES},
    trials AS (SELECT (i // 5 + 1)::INT AS like_above, (i % 5)::INT AS fold FROM range(20) t(i)),
    training AS (
        SELECT *, {hash_bucket_sql("fold")} % 5 AS own_fold, row_number() OVER () AS row_id
        FROM ratings WHERE is_training),
    weights AS (
        SELECT like_above, fold, user_id, category,
            sum(if(rating > like_above, 1, -1) * unit_weight) AS weight
        FROM training JOIN labels USING (business_id) JOIN trials ON fold <> own_fold GROUP BY ALL),
    norms AS (
        SELECT like_above, fold, user_id, sqrt(sum(weight * weight)) AS norm
        FROM weights GROUP BY ALL HAVING norm >= 1e-9),
    validated AS (
        SELECT like_above, fold,
            3 + 2 * sum(coalesce(weight, 0) * idf) / (norm * restaurant_norm) - rating AS error
        FROM (SELECT *, own_fold AS fold FROM training) JOIN norms USING (user_id, fold)
        JOIN restaurant_norms USING (business_id) JOIN vectors USING (business_id)
        LEFT JOIN weights USING (like_above, fold, user_id, category)
        GROUP BY like_above, fold, row_id, rating, norm, restaurant_norm)
    SELECT *, avg(rmse) OVER (PARTITION BY like_above) AS cv_rmse FROM (
        SELECT like_above, fold::INT AS fold, count(error) AS n, sqrt(avg(error * error)) AS rmse
        FROM trials LEFT JOIN validated USING (like_above, fold) GROUP BY ALL)"""

CONTENT_RANKING_METRICS = f"""
    WITH {CONTENT_CTES},
    training AS (FROM ratings WHERE is_training),
    relevant AS (
        SELECT DISTINCT user_id, business_id
        FROM ratings ANTI JOIN training USING (user_id, business_id)
        WHERE rating > 2 AND user_id IN (SELECT user_id FROM user_norms)),
    top_ten AS (
        SELECT user_id, business_id, row_number() OVER (
            PARTITION BY user_id ORDER BY round(prediction, 6) DESC, business_id) AS rank
        FROM predictions ANTI JOIN training USING (user_id, business_id) QUALIFY rank <= 10),
    ideal AS (
        SELECT depth, sum(1 / log2(depth + 1)) OVER (ORDER BY depth) AS best_gain
        FROM range(1, 11) t(depth)),
    users AS (
        SELECT count(*) AS n_relevant, least(count(*), 10) AS depth, count(rank) AS hits,
            coalesce(sum(1 / log2(rank + 1)), 0) AS gain
        FROM relevant LEFT JOIN top_ten USING (user_id, business_id) GROUP BY user_id)
    SELECT count(*) AS n_users, avg(hits / 10) AS precision_at_10,
        avg(hits / n_relevant) AS recall_at_10, avg(gain / best_gain) AS ndcg_at_10,
        avg((hits > 0)::INT) AS hit_rate
    FROM users JOIN ideal USING (depth)"""

BASELINE_ERRORS = f"""
    WITH {RATING_CTES},
    means AS (
        SELECT rating, is_training,
            avg(rating) FILTER (is_training) OVER () AS overall,
            avg(rating) FILTER (is_training) OVER (PARTITION BY user_id) AS by_user,
            avg(rating) FILTER (is_training) OVER (PARTITION BY business_id) AS by_restaurant
        FROM ratings),
    held_out AS (FROM means WHERE NOT is_training)
    SELECT 'global_mean' AS baseline, {ERROR_METRICS}
    FROM (SELECT overall - rating AS error FROM held_out)
    UNION ALL SELECT 'user_mean', {ERROR_METRICS}
    FROM (SELECT coalesce(by_user, overall) - rating AS error FROM held_out)
    UNION ALL SELECT 'restaurant_mean', {ERROR_METRICS}
    FROM (SELECT coalesce(by_restaurant, overall) - rating AS error FROM held_out)"""

COLD_STARTS = f"""
    WITH {RATING_CTES},
    statuses(status, user_known, restaurant_known) AS (
        VALUES ('scorable', true, true), ('cold_user', false, true),
            ('cold_restaurant', true, false), ('cold_both', false, false)),
    held_out AS (
        SELECT *, user_id IN (SELECT user_id FROM ratings WHERE is_training) AS user_known,
            business_id IN (SELECT business_id FROM ratings WHERE is_training) AS restaurant_known
        FROM ratings WHERE NOT is_training)
    SELECT status, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
        count(DISTINCT business_id) AS n_restaurants
    FROM statuses LEFT JOIN held_out USING (user_known, restaurant_known) GROUP BY status"""
