"""DuckDB reference queries for :mod:`forkcast.plans.preparation`."""

from forkcast.plans.shared_sql import CONTENT_CTES, RATING_CTES, hash_bucket_sql

_INDEXES = """
    restaurant_index AS (
        SELECT *, row_number() OVER (ORDER BY business_id)::INT - 1 AS business_idx
        FROM restaurants),
    user_index AS (
        SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id)::INT - 1 AS user_idx,
            count(*) AS n_ratings
        FROM all_ratings GROUP BY user_id)"""

_INDEXED_RATINGS = """
    SELECT review_id, user_id, business_id, user_idx, business_idx, rating
    FROM ratings JOIN user_index USING (user_id) JOIN restaurant_index USING (business_id)"""

RESTAURANT_CATALOG = f"""
    WITH {RATING_CTES}, {_INDEXES}
    SELECT business_id, business_idx, name, review_count, stars AS business_rating, categories
    FROM restaurant_index"""

USER_INDEX = f"WITH {RATING_CTES}, {_INDEXES} SELECT *, n_ratings >= 5 AS is_active FROM user_index"

ALS_RATINGS = f"WITH {RATING_CTES}, {_INDEXES} {_INDEXED_RATINGS}"

CONTENT_RATINGS = f"WITH {CONTENT_CTES}, {_INDEXES} {_INDEXED_RATINGS}"

TRAIN_TEST_SPLIT = f"""
    WITH {RATING_CTES}
    SELECT review_id, user_id, business_id, rating, if(is_training, 'train', 'test') AS split,
        if(is_training, {hash_bucket_sql("fold")} % 5, NULL)::INT AS fold
    FROM ratings"""

SEEN_RESTAURANTS = f"""
    WITH {RATING_CTES}
    SELECT user_id, list_sort(list(DISTINCT business_id)) AS seen, count(*) AS n_ratings,
        (SELECT count(*) FROM restaurants) - count(DISTINCT business_id) AS n_unseen
    FROM ratings GROUP BY user_id"""
