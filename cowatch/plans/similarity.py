"""Item and user similarity queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cowatch.jobs import publishing
from cowatch.operators import (
    bundles,
    item_similarity,
    nearest_sets,
    sessions,
    set_similarity,
)
from cowatch.operators.events import get_latest_ratings, get_distinct_views
from cowatch.runtime import new_scratch_path
from cowatch.sources.tables import load, table_path


def _load_distinct_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_distinct_views(load(spark, data_dir, "interactions"))


def related_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten most co-watched titles for each item."""
    interactions_path = table_path(data_dir, "interactions")
    movies_path = table_path(data_dir, "movies")
    return publishing.publish_related_titles(
        spark, interactions_path, movies_path, new_scratch_path(spark, "related")
    )


def item_cosine_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's ten nearest neighbors by cosine similarity of their rating vectors."""
    return item_similarity.cosine_neighbors(
        get_latest_ratings(load(spark, data_dir, "ratings"))
    )


def item_loglikelihood_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's top ten co-occurring items by log-likelihood ratio, which corrects for popularity."""
    return item_similarity.loglikelihood_neighbors(
        _load_distinct_views(spark, data_dir)
    )


def item_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine item-to-item association rules with support, confidence and lift."""
    return bundles.mine_association_rules(_load_distinct_views(spark, data_dir))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two to four items with a minimum support of 20 users."""
    return bundles.mine_frequent_itemsets(_load_distinct_views(spark, data_dir))


def next_item_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, find the five items most often watched immediately after it."""
    return sessions.top_next_items(load(spark, data_dir, "interactions"))


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's ten nearest neighbors by Jaccard similarity of their rated items."""
    return nearest_sets.nearest_users(
        get_distinct_views(load(spark, data_dir, "ratings"))
    )


def approx_similar_items(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Find item pairs whose Jaccard similarity meets `threshold`, among items with at least five viewers."""
    pairs_df = set_similarity.find_similar_sets(
        _load_distinct_views(spark, data_dir), "item_id", 5, threshold
    )
    return pairs_df.toDF("item_a", "item_b", "jaccard")


def approx_similar_viewers(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find user pairs whose Jaccard similarity meets `threshold`, among users with at least ten items."""
    pairs_df = set_similarity.find_similar_sets(
        _load_distinct_views(spark, data_dir), "user_id", 10, threshold
    )
    return pairs_df.toDF("user_a", "user_b", "jaccard")
