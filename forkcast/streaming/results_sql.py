"""DuckDB reference queries for the streaming results after all input has been processed."""

from forkcast.plans.shared_sql import (
    CONTENT_CTES,
    MAE,
    RATING_CTES,
    RMSE,
    apply_changes_sql,
    snap_to_zero_sql,
)
from forkcast.sources.json_lines_sql import ACCEPTED_REVIEW_LINES

_WEEK_MICROS = "604800000000"

INGESTED_REVIEWS = f"""
    SELECT * FROM ({ACCEPTED_REVIEW_LINES})
    QUALIFY line_id = max(line_id) OVER (PARTITION BY review_id)"""

BUSINESS_STATS = f"""
    SELECT business_id, count(*) AS n_reviews, avg(stars) AS mean_stars
    FROM (SELECT DISTINCT * FROM {apply_changes_sql("reviews", "review_changes", "review_id")})
    WHERE business_id IS NOT NULL AND stars BETWEEN 1 AND 5 GROUP BY business_id"""

TRENDING_RESTAURANTS = f"""
    WITH counted AS (
        SELECT DISTINCT review_id, city, business_id, reviews.stars,
            floor(epoch_us(date) / {_WEEK_MICROS})::BIGINT AS week
        FROM reviews JOIN businesses USING (business_id)
        WHERE date IS NOT NULL AND reviews.stars BETWEEN 1 AND 5
            AND city IS NOT NULL AND contains(categories, 'Restaurants')),
    windowed AS (SELECT *, unnest(range(week - 3, week + 1)) AS first_week FROM counted)
    SELECT make_timestamptz(first_week * {_WEEK_MICROS}) AS window_start, city, row_number() OVER (
            PARTITION BY first_week, city ORDER BY count(*) DESC, business_id)::INT AS rank,
        business_id, count(*) AS n_reviews, avg(stars) AS mean_stars
    FROM windowed GROUP BY first_week, city, business_id QUALIFY rank <= 10"""

ACTIVE_USERS = f"""
    WITH {RATING_CTES}
    SELECT user_id, count(*) AS n_ratings, count(DISTINCT business_id) AS n_restaurants,
        list(date ORDER BY date NULLS LAST)[5] AS active_since, max(date) AS last_rated
    FROM ratings GROUP BY user_id"""

RUNNING_PROFILES = f"""
    WITH {CONTENT_CTES}
    SELECT user_id, category, count(*) FILTER (rating > 2) AS n_likes,
        count(*) FILTER (rating <= 2) AS n_dislikes,
        {snap_to_zero_sql("sum(if(rating > 2, 1, -1) * unit_weight)")} AS weight
    FROM all_ratings JOIN labels USING (business_id) GROUP BY user_id, category"""

SCORED_REQUESTS = f"""
    WITH {CONTENT_CTES}
    SELECT request_id, user_id, business_id, prediction
    FROM (SELECT DISTINCT * FROM score_requests)
    LEFT JOIN predictions USING (user_id, business_id)"""

MONTHLY_ERRORS = f"""
    WITH {CONTENT_CTES}
    SELECT date_trunc('month', make_timestamp(epoch_us(date)))::DATE AS month_start, count(*) AS n,
        {snap_to_zero_sql("avg(error)")} AS bias, {MAE} AS mae, {RMSE} AS rmse
    FROM scored WHERE date IS NOT NULL GROUP BY month_start"""

REQUEST_FEEDBACK = """
    SELECT DISTINCT request_id, review_id, user_id, business_id, floor(stars)::INT AS rating,
        (epoch_us(date) - epoch_us(requested_at)) // 1000000 AS delay_seconds
    FROM score_requests JOIN reviews USING (user_id, business_id)
    WHERE stars BETWEEN 1 AND 5
        AND epoch_us(date) - epoch_us(requested_at) BETWEEN 0 AND 2592000000000"""
