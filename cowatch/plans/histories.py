"""Recommendations for the input histories in a data directory.

Single-history queries take a user ID as `owner`, which defaults to the smallest ID.
"""

from pyspark.sql import DataFrame, SparkSession

from cowatch.jobs import publishing
from cowatch.operators import history_lists
from cowatch.operators.events import get_latest_titles, get_user_history
from cowatch.runtime import new_scratch_path
from cowatch.sources.tables import load, table_path


def _load_inputs(
    spark: SparkSession, data_dir: str, owner: int | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    history = get_user_history(load(spark, data_dir, "histories"), owner)
    return (
        load(spark, data_dir, "interactions"),
        history,
        get_latest_titles(load(spark, data_dir, "movies")),
    )


def recommend_for_history(
    spark: SparkSession, data_dir: str, owner: int | None = None, k: int = 10
) -> DataFrame:
    """Return the top `k` unseen titles for one history, without building the matrix."""
    return history_lists.recommend(*_load_inputs(spark, data_dir, owner), k)


def rank_all_items_for_history(
    spark: SparkSession, data_dir: str, owner: int | None = None
) -> DataFrame:
    """Rank all watched items that are not in the selected history, and include their titles."""
    return history_lists.rank_unseen_items(*_load_inputs(spark, data_dir, owner))


def recommend_for_histories(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Write the top `k` unseen titles for every history."""
    input_paths = (
        table_path(data_dir, name) for name in ("interactions", "histories", "movies")
    )
    return publishing.publish_history_lists(
        spark, *input_paths, new_scratch_path(spark, "lists"), k
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three history items that contribute most to each recommendation."""
    return history_lists.explain(
        load(spark, data_dir, "interactions"), load(spark, data_dir, "histories")
    )


def compare_normalizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each history's top ten items under row and column normalisation."""
    events = load(spark, data_dir, "interactions")
    histories = load(spark, data_dir, "histories")
    return history_lists.normalization_agreement(events, histories)
