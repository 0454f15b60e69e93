"""DuckDB reference queries for :mod:`forkcast.plans.quality`."""

from forkcast.plans.shared_sql import DEFAULT_CITY_FILTER, catalog_ctes

REVIEW_RULE_VIOLATIONS = """
    WITH rules(rule, blocking) AS (
        VALUES ('null_user', true), ('null_business', true), ('unknown_business', true),
            ('null_stars', true), ('stars_out_of_range', true), ('fractional_stars', false),
            ('extra_copy', false)),
    faults(rule, review_id) AS (
        SELECT 'null_user', review_id FROM reviews WHERE user_id IS NULL
        UNION ALL SELECT 'null_business', review_id FROM reviews WHERE business_id IS NULL
        UNION ALL SELECT 'unknown_business', review_id
            FROM reviews ANTI JOIN businesses USING (business_id) WHERE business_id IS NOT NULL
        UNION ALL SELECT 'null_stars', review_id FROM reviews WHERE stars IS NULL
        UNION ALL SELECT 'stars_out_of_range', review_id
            FROM reviews WHERE isnan(stars) OR stars NOT BETWEEN 1 AND 5
        UNION ALL SELECT 'fractional_stars', review_id
            FROM reviews WHERE stars BETWEEN 1 AND 5 AND stars <> floor(stars)
        UNION ALL SELECT 'extra_copy', review_id
            FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id) > 1)
    SELECT rule, blocking, count(review_id) AS n_rows, count(DISTINCT review_id) AS n_reviews
    FROM rules LEFT JOIN faults USING (rule) GROUP BY ALL"""

PREPARATION_FUNNEL = f"""
    WITH {catalog_ctes()},
    kept(stage, business_id) AS (
        SELECT 'listed', business_id FROM businesses
        UNION SELECT 'city', business_id FROM businesses WHERE {DEFAULT_CITY_FILTER}
        UNION SELECT 'established', business_id
            FROM businesses WHERE {DEFAULT_CITY_FILTER} AND review_count > 5
        UNION SELECT 'restaurant', business_id FROM restaurants
        UNION SELECT 'labelled', business_id FROM labels),
    usable AS (SELECT * FROM reviews WHERE user_id IS NOT NULL AND stars BETWEEN 1 AND 5),
    filtered AS (SELECT stage, business_id, user_id FROM kept LEFT JOIN usable USING (business_id)),
    active AS (
        SELECT if(stage = 'restaurant', 'als_active', 'content_active'), business_id, user_id
        FROM filtered WHERE stage IN ('restaurant', 'labelled')
        QUALIFY count(user_id) OVER (PARTITION BY stage, user_id) >= 5),
    stages(stage) AS (
        VALUES ('listed'), ('city'), ('established'), ('restaurant'), ('labelled'),
            ('als_active'), ('content_active'))
    SELECT stage, count(DISTINCT business_id) AS n_businesses, count(user_id) AS n_reviews,
        count(DISTINCT user_id) AS n_users
    FROM stages LEFT JOIN (FROM filtered UNION ALL FROM active) USING (stage) GROUP BY stage"""

RECOUNTED_BUSINESSES = """
    WITH counted AS (
        SELECT DISTINCT review_id, business_id, stars AS given
        FROM reviews WHERE stars BETWEEN 1 AND 5),
    stats AS (
        SELECT business_id, review_count AS stored_count, count(review_id) AS log_count,
            stars AS stored_stars, avg(given) AS log_stars
        FROM businesses LEFT JOIN counted USING (business_id) GROUP BY ALL)
    SELECT *, CASE
        WHEN stored_count > 5 AND log_count <= 5 THEN 'wrongly_in'
        WHEN log_count > 5 AND coalesce(stored_count, 0) <= 5 THEN 'wrongly_out'
        ELSE 'agrees' END AS verdict
    FROM stats"""
