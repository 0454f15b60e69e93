"""DuckDB SQL reference queries for :mod:`forkcast.plans.content`."""

from forkcast.plans.shared_sql import CONTENT_CTES, CONTENT_BY_CITY_CTES, RATING_CTES

TOP_USER_DETAILS = """
    SELECT user_id, rank, business_id, name, prediction, review_count,
        stars AS business_rating, categories
    FROM lists JOIN top_users USING (city, user_id) JOIN restaurants USING (business_id)
    WHERE rank <= 10"""

_CATEGORY_MIX = """
    SELECT user_id, category, count(*) AS n,
        row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category)::INT AS rank
    FROM (FROM lists WHERE rank <= 20) JOIN pieces USING (business_id)
    WHERE category <> 'Restaurants' GROUP BY user_id, category"""

_FAN_COUNTS = """
    fans AS (
        SELECT business_id, count(DISTINCT user_id) AS n_fans
        FROM all_ratings WHERE rating > 2 GROUP BY ALL)"""

_POPULARITY_RANK = """
    row_number() OVER (PARTITION BY user_id ORDER BY n_fans DESC, business_id)::INT AS rank"""

HOLDOUT_PREDICTIONS = f"""
    WITH {CONTENT_CTES} SELECT review_id, user_id, business_id, rating, prediction FROM scored"""

TOP_USER_RECOMMENDATIONS = f"WITH {CONTENT_CTES} {TOP_USER_DETAILS}"

TOP_USER_CATEGORY_MIX = f"""
    WITH {CONTENT_CTES} SELECT * FROM ({_CATEGORY_MIX}) SEMI JOIN top_users USING (user_id)"""

TOP_USER_RANKING = f"""
    WITH {CONTENT_CTES}
    SELECT user_id, business_id, rank, prediction FROM lists JOIN top_users USING (city, user_id)"""

TOP_USER_RECOMMENDATIONS_BY_CITY = f"""
    WITH {CONTENT_BY_CITY_CTES}
    SELECT city, rank, user_id, business_id, prediction
    FROM lists JOIN top_users USING (city, user_id) WHERE rank <= 10"""

ALL_USER_RECOMMENDATIONS = f"""
    WITH {CONTENT_CTES} SELECT user_id, rank, business_id, prediction FROM lists WHERE rank <= 10"""

ALL_CITY_RECOMMENDATIONS = f"""
    WITH {CONTENT_BY_CITY_CTES}
    SELECT city, user_id, rank, business_id, prediction FROM lists WHERE rank <= 10"""

SERVED_REQUESTS = f"""
    WITH {CONTENT_CTES}
    SELECT request_id, rank, user_id, business_id, prediction, name, stars AS business_rating
    FROM (SELECT DISTINCT * FROM recommendation_requests)
    JOIN lists USING (user_id) JOIN restaurants USING (business_id)
    WHERE rank <= coalesce(top_k, 10)"""

SERVED_WITH_FALLBACK = f"""
    WITH personal AS (WITH {CONTENT_CTES} SELECT user_id, rank, business_id FROM lists),
    popular AS (
        WITH {RATING_CTES}, {_FAN_COUNTS},
        unserved AS (
            SELECT user_id, list(DISTINCT business_id) AS seen
            FROM recommendation_requests ANTI JOIN personal USING (user_id)
            LEFT JOIN all_ratings USING (user_id) GROUP BY ALL)
        SELECT user_id, {_POPULARITY_RANK}, business_id
        FROM unserved JOIN fans ON NOT list_contains(seen, business_id))
    SELECT request_id, rank, user_id, business_id, source
    FROM (SELECT DISTINCT * FROM recommendation_requests)
    JOIN (SELECT *, 'content' AS source FROM personal UNION ALL SELECT *, 'popular' FROM popular)
    USING (user_id)
    WHERE rank <= coalesce(top_k, 10)"""

CATEGORY_MIX = f"WITH {CONTENT_CTES} {_CATEGORY_MIX}"

EXPLANATIONS = f"""
    WITH {CONTENT_CTES}
    SELECT user_id, business_id, category, rank, coalesce(weight, 0) AS profile_weight, idf,
        2 * coalesce(weight, 0) * idf / (user_norm * restaurant_norm) AS contribution
    FROM lists JOIN vectors USING (business_id)
    JOIN user_norms USING (user_id) JOIN restaurant_norms USING (business_id)
    LEFT JOIN (FROM profiles WHERE abs(weight) > 1e-9) USING (user_id, category)
    WHERE rank <= 10"""

EXPOSURE = f"""
    WITH {CONTENT_CTES},
    rated AS (
        SELECT business_id, count(rating) AS n_ratings
        FROM (SELECT DISTINCT business_id FROM labels) LEFT JOIN ratings USING (business_id)
        GROUP BY ALL)
    SELECT business_id, n_ratings, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first,
        avg(rank) AS mean_rank,
        count(rank) / (SELECT nullif(count(DISTINCT user_id), 0) FROM lists) AS list_share
    FROM rated LEFT JOIN (FROM lists WHERE rank <= 10) USING (business_id)
    GROUP BY business_id, n_ratings"""

AUDIENCES = f"""
    WITH {CONTENT_CTES}
    SELECT business_id, row_number() OVER (
            PARTITION BY business_id ORDER BY round(prediction, 6) DESC, user_id)::INT AS rank,
        user_id, prediction
    FROM unseen QUALIFY rank <= 10"""

POPULARITY_RECOMMENDATIONS = f"""
    WITH {RATING_CTES}, {_FAN_COUNTS},
    newcomers AS (
        SELECT user_id, list(DISTINCT business_id) AS seen
        FROM recommendation_requests ANTI JOIN ratings USING (user_id)
        LEFT JOIN all_ratings USING (user_id) WHERE user_id IS NOT NULL GROUP BY ALL)
    SELECT user_id, {_POPULARITY_RANK}, business_id, n_fans
    FROM newcomers JOIN fans ON NOT list_contains(seen, business_id) QUALIFY rank <= 10"""
