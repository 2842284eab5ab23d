"""Queries that analyse the item graph of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cowatch.operators import graph
from cowatch.operators.events import (
    USER_ITEM_KEY,
    get_latest_ratings,
    get_distinct_views,
    get_user_history,
    count_views,
)
from cowatch.sources.tables import load


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each watched item in the co-occurrence graph."""
    return graph.pagerank(count_views(load(spark, data_dir, "interactions")))


def history_random_walk(
    spark: SparkSession, data_dir: str, owner: int | None = None
) -> DataFrame:
    """Score items by personalised PageRank from the history of `owner` (default: the smallest user ID)."""
    history = get_user_history(load(spark, data_dir, "histories"), owner)
    return graph.personalized_pagerank(
        count_views(load(spark, data_dir, "interactions")), history
    )


def item_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of rated items; recommendations never cross components."""
    return graph.find_item_components(
        get_distinct_views(load(spark, data_dir, "ratings"))
    )


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of items that are rated by the same users."""
    return graph.detect_communities(
        get_distinct_views(load(spark, data_dir, "ratings"))
    )


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core of the ratings, in which every user and item has at least five ratings."""
    return graph.compute_k_core(
        get_latest_ratings(load(spark, data_dir, "ratings")).select(
            *USER_ITEM_KEY, "rating"
        )
    )
