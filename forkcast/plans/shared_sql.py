"""Shared common table expressions (CTEs) for the DuckDB reference queries."""

DEFAULT_CITY_FILTER = "city = 'Montréal'"
ALL_CITIES_FILTER = "city IS NOT NULL"
LEADING_WHITESPACE_PATTERN = r"^[\s\p{Z}\x{0B}\x{85}]+"


def hash_bucket_sql(salt: str, key: str = "review_id") -> str:
    """Return SQL that casts the first eight hex digits of the salted key's MD5 to an integer."""
    return f"('0x' || md5('{salt}:' || {key})[:8])::BIGINT"


def snap_to_zero_sql(expr: str) -> str:
    """Return SQL that evaluates to ``expr``, or to 0 if it is within 1e-9 of zero."""
    return f"CASE WHEN abs({expr}) <= 1e-9 THEN 0 ELSE {expr} END"


def apply_changes_sql(table: str, change_table: str, key: str) -> str:
    """Return a subquery that applies the latest change per key and includes its ``change_id``."""
    return f"""(
        SELECT *, NULL::BIGINT AS change_id FROM {table} ANTI JOIN {change_table} USING ({key})
        UNION ALL BY NAME
        SELECT * EXCLUDE (changed_at, is_deleted) FROM {change_table}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY changed_at DESC, change_id DESC) = 1
            AND NOT is_deleted)"""


def catalog_ctes(
    businesses: str = "businesses", cities: str = DEFAULT_CITY_FILTER
) -> str:
    """Return the CTEs ``restaurants``, ``pieces`` (raw labels), ``labels`` and ``rarity`` (IDF)."""
    return f"""
    restaurants AS (
        SELECT * FROM {businesses}
        WHERE {cities} AND review_count > 5 AND contains(categories, 'Restaurants')),
    pieces AS (
        SELECT city, business_id, regexp_replace(piece, '{LEADING_WHITESPACE_PATTERN}', '') AS category
        FROM (SELECT *, unnest(string_split(categories, ',')) AS piece FROM restaurants)),
    labels AS (
        SELECT *, 1 / sqrt(count(*) OVER (PARTITION BY business_id)) AS unit_weight
        FROM (SELECT DISTINCT * FROM pieces WHERE category <> 'Restaurants')),
    rarity AS (
        SELECT *, log10(n_restaurants / df) AS idf
        FROM (SELECT city, category, count(*) AS df FROM labels GROUP BY ALL)
        JOIN (SELECT city, count(DISTINCT business_id) AS n_restaurants FROM labels GROUP BY ALL)
        USING (city))"""


def ratings(
    businesses: str,
    reviews: str = "reviews",
    split: str = f"{hash_bucket_sql('42')} % 100 < 80",
) -> str:
    """Return the CTEs ``all_ratings``, ``ratings`` and ``top_users`` for a table of businesses."""
    return f"""
    all_ratings AS (
        SELECT city, review_id, user_id, business_id, floor(stars)::INT AS rating, date
        FROM {reviews} JOIN (SELECT DISTINCT city, business_id FROM {businesses}) USING (business_id)
        WHERE user_id IS NOT NULL AND stars BETWEEN 1 AND 5),
    ratings AS (
        SELECT *, {split} AS is_training FROM all_ratings
        QUALIFY count(*) OVER (PARTITION BY city, user_id) >= 5),
    top_users AS (
        SELECT city, user_id FROM ratings GROUP BY city, user_id
        QUALIFY row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, user_id) = 1)"""


# CTEs for user profiles, user and restaurant norms, predictions for every pair, scored holdout
# ratings, and each user's ranked list of unrated restaurants.
CONTENT_SCORE_CTES = """
    profiles AS (
        SELECT city, user_id, category, sum(if(rating > 2, 1, -1) * unit_weight) AS weight
        FROM ratings JOIN labels USING (city, business_id) WHERE is_training GROUP BY ALL),
    user_norms AS (
        SELECT city, user_id, sqrt(sum(weight * weight)) AS user_norm
        FROM profiles GROUP BY ALL HAVING user_norm >= 1e-9),
    vectors AS (
        SELECT * FROM labels JOIN rarity USING (city, category)
        WHERE business_id IN (SELECT business_id FROM ratings)),
    restaurant_norms AS (
        SELECT city, business_id, sqrt(sum(idf * idf)) AS restaurant_norm
        FROM vectors GROUP BY ALL HAVING restaurant_norm >= 1e-9),
    products AS (
        SELECT city, user_id, business_id, sum(weight * idf) AS product
        FROM profiles JOIN vectors USING (city, category) GROUP BY ALL),
    predictions AS (
        SELECT city, user_id, business_id,
            3 + 2 * coalesce(product, 0) / (user_norm * restaurant_norm) AS prediction
        FROM user_norms JOIN restaurant_norms USING (city)
        LEFT JOIN products USING (city, user_id, business_id)),
    scored AS (
        SELECT *, prediction - rating AS error
        FROM ratings JOIN predictions USING (city, user_id, business_id) WHERE NOT is_training),
    unseen AS (SELECT * FROM predictions ANTI JOIN ratings USING (user_id, business_id)),
    lists AS (
        SELECT *, row_number() OVER (
            PARTITION BY city, user_id ORDER BY round(prediction, 6) DESC, business_id)::INT AS rank
        FROM unseen)"""

RATING_CTES = f"{catalog_ctes()}, {ratings('restaurants')}"
CONTENT_CTES = f"{catalog_ctes()}, {ratings('labels')}, {CONTENT_SCORE_CTES}"
CONTENT_BY_CITY_CTES = f"{catalog_ctes(cities=ALL_CITIES_FILTER)}, {ratings('labels')}, {CONTENT_SCORE_CTES}"

RMSE = snap_to_zero_sql("sqrt(avg(error * error))")
MAE = snap_to_zero_sql("avg(abs(error))")
ERROR_METRICS = f"count(error) AS n, {RMSE} AS rmse, {MAE} AS mae"

PROFILE_AUDIT_CTE = f"""
    audit AS (
        SELECT user_id,
            {snap_to_zero_sql("sqrt(sum(weight * weight))")} AS norm,
            {snap_to_zero_sql("sum(if(category = last_label, 0, weight))")} AS signed_sum
        FROM (SELECT *, (SELECT max(category) FROM labels) AS last_label FROM profiles)
        GROUP BY user_id)"""
