"""Map each query that has an exact result to its reference DuckDB SQL."""

from forkcast.plans import (
    content,
    content_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    graph,
    graph_sql,
    maintenance,
    maintenance_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    similarity,
    similarity_sql,
)
from forkcast.streaming import results_sql, reviews, serving, users

BATCH_QUERIES = {
    preparation.restaurant_catalog: preparation_sql.RESTAURANT_CATALOG,
    preparation.user_index: preparation_sql.USER_INDEX,
    preparation.prepare_als_ratings: preparation_sql.ALS_RATINGS,
    preparation.prepare_content_ratings: preparation_sql.CONTENT_RATINGS,
    preparation.train_test_split: preparation_sql.TRAIN_TEST_SPLIT,
    preparation.user_seen_restaurants: preparation_sql.SEEN_RESTAURANTS,
    quality.validate_reviews: quality_sql.REVIEW_RULE_VIOLATIONS,
    quality.preparation_funnel: quality_sql.PREPARATION_FUNNEL,
    quality.refresh_business_stats: quality_sql.RECOUNTED_BUSINESSES,
    features.category_idf: features_sql.CATEGORY_IDF,
    features.category_multi_hot: features_sql.MULTI_HOT_VECTORS,
    features.weighted_restaurant_vectors: features_sql.RESTAURANT_VECTORS,
    features.user_taste_profiles: features_sql.TASTE_PROFILES,
    features.degenerate_profile_audit: features_sql.AUDITED_PROFILES,
    features.export_user_profiles: features_sql.REQUESTED_PROFILES,
    features.top_user_profile: features_sql.TOP_USER_PROFILE,
    content.content_holdout_predictions: content_sql.HOLDOUT_PREDICTIONS,
    content.content_recommend_top_user: content_sql.TOP_USER_RECOMMENDATIONS,
    content.top_user_category_mix: content_sql.TOP_USER_CATEGORY_MIX,
    content.content_rank_all_candidates: content_sql.TOP_USER_RANKING,
    content.content_recommend_by_city: content_sql.TOP_USER_RECOMMENDATIONS_BY_CITY,
    content.content_recommend_all_users: content_sql.ALL_USER_RECOMMENDATIONS,
    content.content_recommend_all_cities: content_sql.ALL_CITY_RECOMMENDATIONS,
    content.content_serve_requests: content_sql.SERVED_REQUESTS,
    content.serve_requests_with_fallback: content_sql.SERVED_WITH_FALLBACK,
    content.recommended_category_mix: content_sql.CATEGORY_MIX,
    content.explain_recommendations: content_sql.EXPLANATIONS,
    content.recommendation_exposure: content_sql.EXPOSURE,
    content.restaurant_audience: content_sql.AUDIENCES,
    content.popular_fallback: content_sql.POPULARITY_RECOMMENDATIONS,
    evaluation.content_evaluate: evaluation_sql.CONTENT_ERRORS,
    evaluation.content_evaluate_signed_sum: evaluation_sql.SIGNED_SUM_ERRORS,
    evaluation.content_evaluate_by_city: evaluation_sql.CONTENT_ERRORS_BY_CITY,
    evaluation.content_evaluate_latest_review: evaluation_sql.LATEST_REVIEW_ERRORS,
    evaluation.content_error_breakdown: evaluation_sql.ERROR_BREAKDOWN,
    evaluation.content_cross_validate: evaluation_sql.LIKE_THRESHOLD_ERRORS,
    evaluation.content_ranking_metrics: evaluation_sql.CONTENT_RANKING_METRICS,
    evaluation.baseline_evaluate: evaluation_sql.BASELINE_ERRORS,
    evaluation.cold_start_report: evaluation_sql.COLD_STARTS,
    similarity.similar_restaurants_by_category: similarity_sql.SIMILAR_BY_CATEGORY,
    similarity.similar_restaurants_by_fans: similarity_sql.SIMILAR_BY_FANS,
    graph.rating_core: graph_sql.RATING_K_CORE,
    graph.rating_graph_components: graph_sql.CONNECTED_COMPONENTS,
    graph.random_walk_recommend: graph_sql.RANDOM_WALK_SCORES,
    graph.bias_baseline: graph_sql.BIASES,
    maintenance.merge_review_changes: maintenance_sql.MERGED_REVIEWS,
    maintenance.merge_business_changes: maintenance_sql.MERGED_BUSINESSES,
    maintenance.extend_user_index: maintenance_sql.EXTENDED_USER_INDEX,
    maintenance.refresh_category_idf: maintenance_sql.IDF_DRIFT,
    maintenance.refresh_profiles_after_changes: maintenance_sql.CHANGED_PROFILE_WEIGHTS,
    maintenance.recommendation_churn: maintenance_sql.RECOMMENDATION_CHURN,
}

STREAMING_QUERIES = {
    reviews.stream_review_ingest: results_sql.INGESTED_REVIEWS,
    reviews.stream_business_stats: results_sql.BUSINESS_STATS,
    reviews.stream_trending_restaurants: results_sql.TRENDING_RESTAURANTS,
    users.stream_active_users: results_sql.ACTIVE_USERS,
    users.stream_taste_profiles: results_sql.RUNNING_PROFILES,
    serving.stream_score_requests: results_sql.SCORED_REQUESTS,
    serving.stream_error_monitor: results_sql.MONTHLY_ERRORS,
    serving.stream_request_feedback: results_sql.REQUEST_FEEDBACK,
}
