"""DuckDB reference queries for the exact results of :mod:`forkcast.plans.similarity`."""

from forkcast.plans.shared_sql import RATING_CTES, catalog_ctes

_RANK = """row_number() OVER (
    PARTITION BY business_id ORDER BY round(similarity, 6) DESC, similar_id)::INT AS rank"""

SIMILAR_BY_CATEGORY = f"""
    WITH {catalog_ctes()},
    shares AS (
        SELECT business_id, category,
            idf / sqrt(sum(idf * idf) OVER (PARTITION BY business_id)) AS share
        FROM labels JOIN rarity USING (category) WHERE idf > 0),
    pairs AS (
        SELECT a.business_id, b.business_id AS similar_id, sum(a.share * b.share) AS similarity
        FROM shares a JOIN shares b USING (category)
        WHERE a.business_id <> b.business_id GROUP BY ALL)
    SELECT business_id, {_RANK}, similar_id, similarity FROM pairs QUALIFY rank <= 10"""

SIMILAR_BY_FANS = f"""
    WITH {RATING_CTES},
    fans AS (
        SELECT *, count(*) OVER (PARTITION BY business_id) AS n_fans
        FROM (SELECT DISTINCT user_id, business_id FROM all_ratings WHERE rating > 2)),
    pairs AS (
        SELECT a.business_id, b.business_id AS similar_id, count(*) AS n_shared,
            count(*) / sqrt(any_value(a.n_fans * b.n_fans)) AS similarity
        FROM fans a JOIN fans b USING (user_id) WHERE a.business_id <> b.business_id GROUP BY ALL)
    SELECT business_id, {_RANK}, similar_id, n_shared, similarity FROM pairs QUALIFY rank <= 10"""
