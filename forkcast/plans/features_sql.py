"""DuckDB reference queries for :mod:`forkcast.plans.features`."""

from forkcast.plans.shared_sql import (
    CONTENT_CTES,
    PROFILE_AUDIT_CTE,
    catalog_ctes,
    snap_to_zero_sql,
)

_DENSE_PROFILES = f"""
    SELECT user_id, category, {snap_to_zero_sql("coalesce(weight, 0)")} AS weight
    FROM user_norms JOIN rarity USING (city) LEFT JOIN profiles USING (user_id, category)"""

CATEGORY_IDF = (
    f"WITH {catalog_ctes()} SELECT category, df, n_restaurants, idf FROM rarity"
)

MULTI_HOT_VECTORS = f"""
    WITH {catalog_ctes()},
    held AS (SELECT city, business_id, list(category) AS own FROM labels GROUP BY ALL)
    SELECT business_id, list(list_contains(own, category)::INT ORDER BY category) AS flags,
        len(own)::INT AS n_labels, sqrt(len(own)) AS norm
    FROM held JOIN rarity USING (city) GROUP BY business_id, own"""

RESTAURANT_VECTORS = f"""
    WITH {CONTENT_CTES}
    SELECT business_id, category, unit_weight, unit_weight * idf AS idf_weight FROM vectors"""

TASTE_PROFILES = f"""
    WITH {CONTENT_CTES} SELECT user_id, category, weight FROM profiles WHERE abs(weight) > 1e-9"""

AUDITED_PROFILES = f"""
    WITH {CONTENT_CTES}, {PROFILE_AUDIT_CTE}
    SELECT *, norm <> 0 AS kept_by_norm, signed_sum <> 0 AS kept_by_signed_sum FROM audit"""

REQUESTED_PROFILES = f"""
    WITH {CONTENT_CTES} {_DENSE_PROFILES}
    WHERE user_id IN (SELECT user_id FROM recommendation_requests)"""

TOP_USER_PROFILE = f"""
    WITH {CONTENT_CTES} {_DENSE_PROFILES} WHERE user_id IN (SELECT user_id FROM top_users)"""
