"""User scoring and recommendation queries over the ratings in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cowatch.jobs import maintenance, publishing
from cowatch.operators import diversity, scoring, user_lists
from cowatch.operators.events import get_latest_ratings
from cowatch.runtime import new_scratch_path
from cowatch.sources.tables import load, table_path


def _load_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_ratings(load(spark, data_dir, "ratings"))


def score_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's scores for all items that co-occur with an item they rated."""
    return publishing.publish_scores(
        spark, table_path(data_dir, "ratings"), new_scratch_path(spark, "scores")
    )


def score_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all candidate items for the requested users only, using the co-occurrence matrix of all users."""
    return scoring.Scorer.of_ratings(
        _load_current_ratings(spark, data_dir), load(spark, data_dir, "score_requests")
    ).scores()


def top_unseen_per_user(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Publish the top `k` unseen titles for each user."""
    ratings_path = table_path(data_dir, "ratings")
    movies_path = table_path(data_dir, "movies")
    return publishing.publish_user_lists(
        spark, ratings_path, movies_path, new_scratch_path(spark, "lists"), k
    )


def approx_top_unseen(
    spark: SparkSession, data_dir: str, recall: float = 0.9, neighbors: int = 50
) -> DataFrame:
    """Approximate each user's top ten unseen items, using as few item neighbors as the target `recall` allows."""
    return user_lists.estimate_top_unseen(
        _load_current_ratings(spark, data_dir), recall=recall, neighbors=neighbors
    )


def pruned_model_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a model pruned to 20 neighbors per item and generate recommendations from it."""
    return publishing.publish_pruned_model(
        spark, table_path(data_dir, "ratings"), new_scratch_path(spark, "model")
    )


def recommend_with_popular_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items to each requested user, padding short personalized lists with popular items."""
    return user_lists.with_popular_fallback(
        _load_current_ratings(spark, data_dir), load(spark, data_dir, "score_requests")
    )


def diversified_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items per user, balancing relevance and diversity."""
    return diversity.diversified(_load_current_ratings(spark, data_dir))


def best_users_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, find the ten highest-scoring users who have not rated it."""
    return user_lists.top_users_per_item(_load_current_ratings(spark, data_dir))


def rerank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each user's requested candidate items by score."""
    return user_lists.rerank(
        _load_current_ratings(spark, data_dir), load(spark, data_dir, "score_requests")
    )


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each requested rating from the user's ratings of co-occurring items."""
    return scoring.predict_ratings(
        _load_current_ratings(spark, data_dir), load(spark, data_dir, "score_requests")
    )


def refresh_recommendations(
    spark: SparkSession, data_dir: str, since: date = date(2024, 12, 1)
) -> DataFrame:
    """Write the recommendations as of the start of `since`, refresh them, and return the changes."""
    paths = (
        table_path(data_dir, "ratings"),
        new_scratch_path(spark, "lists"),
        new_scratch_path(spark, "changes"),
    )
    maintenance.refresh_lists(spark, *paths, label=since.isoformat(), before=since)
    return maintenance.refresh_lists(spark, *paths, label="current")
