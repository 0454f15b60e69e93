"""Data quality checks on raw tables: invalid reviews, filter drop-off and stale business stats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, size, when

from forkcast.functions.labels import extract_category_labels
from forkcast.functions.ratings import has_valid_stars
from forkcast.models.ratings import select_valid_ratings
from forkcast.operators.joins import lookup_join
from forkcast.operators.literals import literal_rows
from forkcast.operators.materialize import materialize
from forkcast.settings import MAX_RATING, DEFAULT_MARKET, MIN_RATING, Market
from forkcast.sources.store import publish
from forkcast.sources.tables import read_table

_STARS_IN_RANGE = f"stars BETWEEN {MIN_RATING} AND {MAX_RATING}"

# Rules that quarantine a review, mapped to the SQL predicate that detects each violation.
BLOCKING_RULES = {
    "null_user": "user_id IS NULL",
    "null_business": "business_id IS NULL",
    "unknown_business": "is_unlisted",
    "null_stars": "stars IS NULL",
    "stars_out_of_range": f"NOT ({_STARS_IN_RANGE})",
}

# Catalog filter stages, in the order they are applied.
CATALOG_STAGES = ("listed", "city", "established", "restaurant", "labelled")
# Each model's user activity filter, mapped to its upstream catalog stage.
ACTIVITY_STAGES = {"als_active": "restaurant", "content_active": "labelled"}
_STAGE_PREDICATES = {
    stage: f"depth >= {depth}" for depth, stage in enumerate(CATALOG_STAGES)
}


def validate_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split reviews into ``clean`` and ``quarantine`` tables and count violations per rule.

    Each quarantined row lists the blocking rules it violates. Fractional stars and duplicate
    reviews are counted but stay in ``clean``, because the models can still use them.
    """
    reviews = read_table(spark, data_dir, "reviews")
    referenced_ids = (
        reviews.filter("business_id IS NOT NULL").select("business_id").distinct()
    )
    unmatched_ids = referenced_ids.join(
        read_table(spark, data_dir, "businesses"), "business_id", "anti"
    )
    violations_sql = ", ".join(
        f"IF({predicate}, '{rule}', NULL)" for rule, predicate in BLOCKING_RULES.items()
    )
    validated_df = lookup_join(
        reviews, unmatched_ids, ["business_id"], "left", ["true AS is_unlisted"]
    )
    validated_df = validated_df.selectExpr(
        *reviews.columns, f"array_compact(array({violations_sql})) AS rules"
    )
    validated_df = materialize(validated_df, as_table=True)
    store = publish(
        spark,
        output_dir,
        {
            "clean": validated_df.filter("size(rules) = 0").drop("rules"),
            "quarantine": validated_df.filter("size(rules) > 0"),
        },
    )
    stored_reviews = store.read("quarantine").unionByName(
        store.read("clean"), allowMissingColumns=True
    )
    return _count_rule_violations(stored_reviews)


def preparation_funnel(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Count the businesses, reviews and users remaining after each filter stage, for both models.

    All stages are counted from a single scan of the reviews table.
    """
    businesses = materialize(
        _with_funnel_depth(read_table(spark, data_dir, "businesses"), market)
    )
    ratings = select_valid_ratings(read_table(spark, data_dir, "reviews")).drop(
        "review_id", "rating"
    )
    ratings = materialize(lookup_join(ratings, businesses, ["business_id"]))
    users = materialize(_count_user_ratings_by_stage(ratings, market))

    stages = [*CATALOG_STAGES, *ACTIVITY_STAGES]
    user_counts = (
        users.unpivot([], stages, "stage", "n")
        .groupBy("stage")
        .agg(expr("sum(n) AS n_reviews"), expr("count_if(n > 0) AS n_users"))
    )
    return (
        literal_rows(spark, [(stage,) for stage in stages], "stage string")
        .join(_count_businesses_by_stage(businesses, ratings, users), "stage", "left")
        .join(user_counts, "stage", "left")
        .fillna(0)
    )


def refresh_business_stats(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Recompute each business's review count and average rating.

    Flag businesses whose stored count puts them on the wrong side of the catalog threshold.
    """
    review_stats = (
        read_table(spark, data_dir, "reviews")
        .filter(has_valid_stars())
        .select("review_id", "business_id", "stars")
        .distinct()
        .groupBy("business_id")
        .agg(expr("count(*) AS log_count"), expr("avg(stars) AS log_stars"))
    )
    businesses = read_table(spark, data_dir, "businesses")
    stored_meets_threshold = (
        f"coalesce(review_count >= {market.min_review_count}, false)"
    )
    actual_meets_threshold = f"log_count >= {market.min_review_count}"
    return (
        businesses.join(review_stats, "business_id", "left")
        .fillna({"log_count": 0})
        .selectExpr(
            "business_id",
            "review_count AS stored_count",
            "log_count",
            "stars AS stored_stars",
            "log_stars",
            f"""CASE WHEN {stored_meets_threshold} = ({actual_meets_threshold}) THEN 'agrees'
                     WHEN {stored_meets_threshold} THEN 'wrongly_in'
                     ELSE 'wrongly_out' END AS verdict""",
        )
    )


def _count_rule_violations(validated_df: DataFrame) -> DataFrame:
    """Count the rows and reviews that violate each rule.

    Rows that share a review ID are duplicates, so each ID is evaluated once.
    """
    count_exprs = {
        rule: f"IF(array_contains(rules, '{rule}'), count, 0)"
        for rule in BLOCKING_RULES
    }
    count_exprs["fractional_stars"] = (
        f"IF({_STARS_IN_RANGE} AND stars % 1 <> 0, count, 0)"
    )
    count_exprs["extra_copy"] = "count - 1"
    totals_sql = ", ".join(
        f"('{rule}', {rule in BLOCKING_RULES}, coalesce(sum({count_expr}), 0), count_if({count_expr} > 0))"
        for rule, count_expr in count_exprs.items()
    )
    review_counts = validated_df.groupBy("review_id", "stars", "rules").count()
    report = review_counts.selectExpr(f"array({totals_sql}) AS totals").selectExpr(
        "inline(totals)"
    )
    return report.toDF("rule", "blocking", "n_rows", "n_reviews")


def _with_funnel_depth(businesses: DataFrame, market: Market) -> DataFrame:
    """Compute each business's ``depth``: how many catalog filters it passes before failing one."""
    filters = (
        col("city") == market.city,
        expr(f"review_count >= {market.min_review_count}"),
        col("categories").contains(market.anchor),
        size(extract_category_labels("categories", market.anchor)) > 0,
    )
    depth = lit(0)
    for predicate in reversed(filters):
        depth = when(predicate, depth + 1).otherwise(0)
    return businesses.select("business_id", depth.alias("depth"))


def _count_user_ratings_by_stage(ratings: DataFrame, market: Market) -> DataFrame:
    """Count each user's ratings remaining at each stage, with one column per stage."""
    catalog_aggs = (
        expr(f"count_if({predicate}) AS {stage}")
        for stage, predicate in _STAGE_PREDICATES.items()
    )
    activity_exprs = (
        f"IF({catalog_stage} >= {market.min_user_ratings}, {catalog_stage}, 0) AS {stage}"
        for stage, catalog_stage in ACTIVITY_STAGES.items()
    )
    return (
        ratings.groupBy("user_id").agg(*catalog_aggs).selectExpr("*", *activity_exprs)
    )


def _count_businesses_by_stage(
    businesses: DataFrame, ratings: DataFrame, users: DataFrame
) -> DataFrame:
    """Count businesses per stage. Activity stages count only those rated by an active user."""
    catalog_flags = businesses.selectExpr(
        *(f"{predicate} AS {stage}" for stage, predicate in _STAGE_PREDICATES.items())
    )
    activity_aggs = (
        expr(f"bool_or({stage} > 0 AND {_STAGE_PREDICATES[catalog_stage]}) AS {stage}")
        for stage, catalog_stage in ACTIVITY_STAGES.items()
    )
    activity_flags = (
        lookup_join(ratings, users, ["user_id"])
        .groupBy("business_id")
        .agg(*activity_aggs)
    )
    return (
        catalog_flags.unpivot([], list(CATALOG_STAGES), "stage", "kept")
        .union(activity_flags.unpivot([], list(ACTIVITY_STAGES), "stage", "kept"))
        .groupBy("stage")
        .agg(expr("count_if(kept) AS n_businesses"))
    )
