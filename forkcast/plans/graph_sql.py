"""DuckDB reference queries for :mod:`forkcast.plans.graph`."""

from forkcast.plans.shared_sql import RATING_CTES, snap_to_zero_sql


def _bias_iteration_sql(iteration: int) -> str:
    return f"""
    restaurants_{iteration} AS MATERIALIZED (
        SELECT business_id, count(*) AS n_train, sum(excess - bias) / (count(*) + 5) AS bias
        FROM training JOIN users_{iteration - 1} USING (user_id) GROUP BY business_id),
    users_{iteration} AS MATERIALIZED (
        SELECT user_id, count(*) AS n_train, sum(excess - bias) / (count(*) + 5) AS bias
        FROM training JOIN restaurants_{iteration} USING (business_id) GROUP BY user_id)"""


RATING_K_CORE = f"""
    WITH RECURSIVE {RATING_CTES},
    pruned AS (
        SELECT 0 AS step, user_id, business_id, rating, true AS stays, false AS settled
        FROM all_ratings
        UNION ALL
        SELECT *, bool_and(stays) OVER () FROM (
            SELECT step + 1, user_id, business_id, rating,
                count(*) OVER (PARTITION BY user_id) >= 5
                    AND count(*) OVER (PARTITION BY business_id) >= 5 AS stays
            FROM (FROM pruned WHERE stays AND NOT settled)))
    SELECT user_id, business_id, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM pruned WHERE settled GROUP BY ALL"""

CONNECTED_COMPONENTS = f"""
    WITH RECURSIVE {RATING_CTES},
    spread AS (
        SELECT DISTINCT user_id, business_id, business_id AS component, false AS settled
        FROM ratings
        UNION ALL
        SELECT user_id, business_id, lowest, bool_and(lowest = component) OVER () FROM (
            SELECT *, least(
                min(component) OVER (PARTITION BY user_id),
                min(component) OVER (PARTITION BY business_id)) AS lowest
            FROM spread WHERE NOT settled)),
    nodes AS (
        SELECT 'user' AS side, user_id AS id, component FROM spread WHERE settled
        UNION SELECT 'restaurant', business_id, component FROM spread WHERE settled)
    SELECT *, count(*) FILTER (side = 'user') OVER (PARTITION BY component) AS n_users,
        count(*) FILTER (side = 'restaurant') OVER (PARTITION BY component) AS n_restaurants
    FROM nodes"""

RANDOM_WALK_SCORES = f"""
    WITH RECURSIVE {RATING_CTES},
    likes AS (
        SELECT DISTINCT 'u' || user_id AS a, 'r' || business_id AS b FROM ratings WHERE rating > 2),
    links AS (FROM likes UNION ALL SELECT b, a FROM likes),
    moves AS MATERIALIZED (
        SELECT a, b, 0.85::DOUBLE / count(*) OVER (PARTITION BY a) AS share FROM links
        UNION ALL SELECT DISTINCT a, (SELECT 'u' || user_id FROM top_users), 0.15 FROM links),
    walk AS (
        SELECT 0 AS step, 'u' || user_id AS a, 1::DOUBLE AS mass FROM top_users
        UNION ALL
        SELECT step + 1, b, sum(mass * share) FROM walk JOIN moves USING (a)
        WHERE step < 20 GROUP BY step, b),
    reached AS (
        SELECT (SELECT user_id FROM top_users) AS user_id, a[2:] AS business_id, mass AS score
        FROM walk WHERE step = 20 AND a[1] = 'r')
    SELECT * FROM reached ANTI JOIN ratings USING (user_id, business_id)"""

BIASES = f"""
    WITH {RATING_CTES},
    training AS MATERIALIZED (
        SELECT *, rating - avg(rating) OVER () AS excess FROM ratings WHERE is_training),
    users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM training),
    {", ".join(_bias_iteration_sql(iteration) for iteration in range(1, 11))}
    SELECT side, id, n_train, {snap_to_zero_sql("bias")} AS bias,
        (SELECT avg(rating) FROM training) AS global_mean
    FROM (SELECT 'user', * FROM users_10 UNION ALL SELECT 'restaurant', * FROM restaurants_10)
        AS fitted(side, id, n_train, bias)"""
