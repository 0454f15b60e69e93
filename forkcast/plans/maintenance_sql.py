"""DuckDB reference queries for :mod:`forkcast.plans.maintenance`, computed as full rebuilds."""

from forkcast.plans.shared_sql import (
    CONTENT_SCORE_CTES,
    catalog_ctes,
    apply_changes_sql,
    ratings,
)

_UPDATED_REVIEWS = apply_changes_sql("reviews", "review_changes", "review_id")
_UPDATED_BUSINESSES = apply_changes_sql("businesses", "business_changes", "business_id")


def _user_rating_counts_sql(reviews: str) -> str:
    return f"""
        WITH {catalog_ctes()}, {ratings("restaurants", reviews)}
        SELECT user_id, count(*) AS n FROM all_ratings GROUP BY user_id"""


def _profiles_sql(reviews: str) -> str:
    return f"""
        WITH {catalog_ctes()}, {ratings("labels", reviews)}, {CONTENT_SCORE_CTES}
        SELECT * FROM profiles WHERE abs(weight) > 1e-9"""


def _top_ten_sql(businesses: str, reviews: str) -> str:
    return f"""
        WITH {catalog_ctes(businesses)}, {ratings("labels", reviews)}, {CONTENT_SCORE_CTES}
        SELECT user_id, business_id, rank FROM lists WHERE rank <= 10"""


MERGED_REVIEWS = f"""
    SELECT DISTINCT review_id, user_id, business_id, stars, date,
        length(text)::INT AS text_length, change_id
    FROM {_UPDATED_REVIEWS}"""

MERGED_BUSINESSES = f"""
    WITH {catalog_ctes(_UPDATED_BUSINESSES)}
    SELECT business_id, name, city, stars, review_count, categories, change_id,
        business_id IN (SELECT business_id FROM restaurants) AS in_catalog
    FROM {_UPDATED_BUSINESSES}"""

EXTENDED_USER_INDEX = f"""
    WITH known AS ({_user_rating_counts_sql("reviews")}),
    arriving AS ({_user_rating_counts_sql(f"(FROM {_UPDATED_REVIEWS} WHERE change_id IS NOT NULL)")}),
    everyone AS (
        SELECT *, false AS is_new FROM known
        UNION ALL SELECT *, true FROM arriving ANTI JOIN known USING (user_id))
    SELECT user_id, row_number() OVER (ORDER BY is_new, n DESC, user_id)::INT - 1 AS user_idx,
        is_new
    FROM everyone"""

IDF_DRIFT = f"""
    WITH earlier AS (WITH {catalog_ctes()} FROM rarity),
    later AS (WITH {catalog_ctes(_UPDATED_BUSINESSES)} FROM rarity)
    SELECT category, coalesce(earlier.df, 0) AS old_df, coalesce(later.df, 0) AS new_df,
        earlier.idf AS old_idf, later.idf AS new_idf
    FROM earlier FULL JOIN later USING (category)"""

CHANGED_PROFILE_WEIGHTS = f"""
    WITH earlier AS ({_profiles_sql("reviews")}), later AS ({_profiles_sql(_UPDATED_REVIEWS)})
    SELECT user_id, category, coalesce(earlier.weight, 0) AS old_weight,
        coalesce(later.weight, 0) AS new_weight
    FROM earlier FULL JOIN later USING (user_id, category)
    WHERE abs(new_weight - old_weight) > 1e-9"""

RECOMMENDATION_CHURN = f"""
    SELECT user_id, count(o.rank)::INT AS n_old, count(n.rank)::INT AS n_new,
        count(o.rank + n.rank)::INT AS n_kept,
        (count(*) FILTER (o.rank <> n.rank))::INT AS n_moved,
        coalesce(list(business_id ORDER BY n.rank) FILTER (o.rank IS NULL), []) AS entered,
        coalesce(list(business_id ORDER BY o.rank) FILTER (n.rank IS NULL), []) AS dropped,
        1 - n_kept / greatest(n_old, n_new) AS churn
    FROM ({_top_ten_sql("businesses", "reviews")}) o
    FULL JOIN ({_top_ten_sql(_UPDATED_BUSINESSES, _UPDATED_REVIEWS)}) n USING (user_id, business_id)
    GROUP BY user_id"""
