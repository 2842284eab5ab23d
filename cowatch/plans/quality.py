"""Offline evaluation of the all-user score on the ratings in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cowatch.operators import evaluation
from cowatch.operators.events import get_latest_ratings
from cowatch.operators.user_lists import top_unseen
from cowatch.sources.tables import load


def leave_last_out_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate, MRR and NDCG with each user's last rated item held out."""
    return evaluation.evaluate_ranking(
        get_latest_ratings(load(spark, data_dir, "ratings"))
    )


def tune_neighborhood_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model size and hit rate for 5, 20, 50 and 100 neighbours per item."""
    return evaluation.evaluate_neighborhood_sizes(
        get_latest_ratings(load(spark, data_dir, "ratings"))
    )


def backtest_by_time(
    spark: SparkSession, data_dir: str, day: date = date(2024, 10, 1)
) -> DataFrame:
    """Evaluate recommendations as of `day` against the items that users subsequently rated."""
    return evaluation.backtest(load(spark, data_dir, "ratings"), day)


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often each item is recommended with how often it is rated, to show popularity bias."""
    ratings = get_latest_ratings(load(spark, data_dir, "ratings"))
    return evaluation.compute_item_exposure(ratings, top_unseen(ratings))


def neighbor_drift(
    spark: SparkSession, data_dir: str, since: date = date(2024, 10, 1)
) -> DataFrame:
    """Measure the drift in each item's related titles since a given date, to decide how often to rebuild them."""
    return evaluation.compute_neighbor_drift(
        load(spark, data_dir, "interactions"), since
    )
