"""DuckDB reference queries for the raw lines that :mod:`forkcast.sources.json_lines` accepts."""


def _json_objects_sql(table: str, key: str) -> str:
    return f"""(
        SELECT * FROM (SELECT line_id, TRY_CAST(raw_line AS JSON) AS line FROM {table})
        WHERE json_type(line) = 'OBJECT' AND (line ->> '{key}') IS NOT NULL
            AND coalesce(json_type(line, 'stars'), 'NULL')
                IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))"""


ACCEPTED_BUSINESS_LINES = f"""
    SELECT line ->> 'business_id' AS business_id, line ->> 'name' AS name, line ->> 'city' AS city,
        TRY_CAST(line ->> 'stars' AS DOUBLE) AS stars,
        TRY_CAST(line ->> 'review_count' AS BIGINT) AS review_count,
        line ->> 'categories' AS categories
    FROM {_json_objects_sql("business_lines", "business_id")}
    WHERE coalesce(json_type(line, 'review_count'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')"""

ACCEPTED_REVIEW_LINES = rf"""
    SELECT line ->> 'review_id' AS review_id, line_id, line ->> 'user_id' AS user_id,
        line ->> 'business_id' AS business_id, TRY_CAST(line ->> 'stars' AS DOUBLE) AS stars,
        CASE WHEN regexp_full_match(line ->> 'date', '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime((line ->> 'date') || '+00', '%Y-%m-%d %H:%M:%S%z') END AS date
    FROM {_json_objects_sql("review_lines", "review_id")}"""
