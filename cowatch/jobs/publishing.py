"""Jobs that read Parquet tables and write a new table of counts, weights, scores or recommendations.

Each job validates its input schemas and fails fast if the output already exists.
With `text_items`, item ids are opaque strings in all inputs and outputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.operators import (
    activity,
    audits,
    history_lists,
    item_similarity,
    matrix,
    user_lists,
)
from cowatch.operators.events import get_latest_ratings, get_latest_titles, count_views
from cowatch.operators.pruning import top_k_unseen_pruned
from cowatch.operators.ranking import attach_titles
from cowatch.operators.scoring import Scorer
from cowatch.runtime import materialize, producing
from cowatch.sources.folders import require_absent
from cowatch.sources.tables import (
    MOVIES_SCHEMA,
    USER_ITEM_SCHEMA,
    RATINGS_SCHEMA,
    SCORES_SCHEMA,
    TIMED_VIEWS_SCHEMA,
    read_table,
    write_table,
)


class UnsoundScores(ValueError):
    """Raised when stored scores don't reconcile with their source ratings."""


def publish_counts(
    spark: SparkSession, log: str, output: str, text_items: bool = False
) -> DataFrame:
    """Write the co-occurrence matrix of a log as (row_item, col_item, n)."""
    with producing(spark, output):
        return write_table(
            matrix.build_cooccurrence(
                count_views(read_table(spark, log, USER_ITEM_SCHEMA, text_items))
            ),
            output,
        )


def publish_weights(
    spark: SparkSession, log: str, output: str, text_items: bool = False
) -> DataFrame:
    """Write the column-normalised co-occurrence matrix of a log, the model used for the all-user score."""
    with producing(spark, output):
        return write_table(
            matrix.compute_column_weights(
                count_views(read_table(spark, log, USER_ITEM_SCHEMA, text_items))
            ),
            output,
        )


def publish_scores(
    spark: SparkSession, ratings: str, output: str, text_items: bool = False
) -> DataFrame:
    """Write the all-user score for every user and candidate item, including items already rated."""
    with producing(spark, output):
        latest_ratings = get_latest_ratings(
            read_table(spark, ratings, RATINGS_SCHEMA, text_items)
        )
        return write_table(Scorer.of_ratings(latest_ratings).scores(), output)


def check_scores(
    spark: SparkSession, scores: str, ratings: str, strict: bool = False
) -> DataFrame:
    """Check for each user that the sum of their stored all-user scores matches the sum of their ratings.

    With `strict`, the job fails unless every user passes, so it can serve as a quality gate before publishing.
    """
    latest_ratings = get_latest_ratings(read_table(spark, ratings, RATINGS_SCHEMA))
    results = audits.validate_score_sums(
        read_table(spark, scores, SCORES_SCHEMA), latest_ratings
    )
    if strict:
        results = materialize(results)
        if failure_counts := sorted(
            results.filter(F.col("verdict") != "sound")
            .groupBy("verdict")
            .count()
            .collect()
        ):
            raise UnsoundScores(
                f"{scores}: "
                + ", ".join(f"{count} x {verdict}" for verdict, count in failure_counts)
            )
    return results


def publish_user_lists(
    spark: SparkSession,
    ratings: str,
    movies: str,
    output: str,
    k: int = 10,
    text_items: bool = False,
) -> DataFrame:
    """Write the top `k` unseen titles for each user with ratings."""
    with producing(spark, output):
        catalog = get_latest_titles(
            read_table(spark, movies, MOVIES_SCHEMA, text_items)
        )
        recommendations = user_lists.top_unseen(
            get_latest_ratings(read_table(spark, ratings, RATINGS_SCHEMA, text_items)),
            k,
        )
        return write_table(attach_titles(recommendations, catalog), output)


def publish_history_lists(
    spark: SparkSession,
    log: str,
    histories: str,
    movies: str,
    output: str,
    k: int = 10,
    text_items: bool = False,
) -> DataFrame:
    """Write the top `k` unseen titles for each history in a caller-supplied batch."""
    with producing(spark, output):
        catalog = get_latest_titles(
            read_table(spark, movies, MOVIES_SCHEMA, text_items)
        )
        views = read_table(spark, log, USER_ITEM_SCHEMA, text_items)
        history_ratings = read_table(spark, histories, RATINGS_SCHEMA, text_items)
        return write_table(
            history_lists.recommend_batch(views, history_ratings, catalog, k), output
        )


def publish_related_titles(
    spark: SparkSession,
    log: str,
    movies: str,
    output: str,
    k: int = 10,
    text_items: bool = False,
) -> DataFrame:
    """Write the top `k` co-watched titles for each item."""
    with producing(spark, output):
        catalog = get_latest_titles(
            read_table(spark, movies, MOVIES_SCHEMA, text_items)
        )
        views = count_views(read_table(spark, log, USER_ITEM_SCHEMA, text_items))
        return write_table(
            item_similarity.find_related_items(views, catalog, k), output
        )


def publish_pruned_model(
    spark: SparkSession, ratings: str, model: str, neighbors: int = 20, k: int = 10
) -> DataFrame:
    """Write a pruned model of each item's top neighbours, and return the resulting recommendations."""
    require_absent(spark, model)
    latest_ratings = get_latest_ratings(read_table(spark, ratings, RATINGS_SCHEMA))
    weights = write_table(
        item_similarity.top_k_neighbors(latest_ratings, neighbors).drop("rank"), model
    )
    return top_k_unseen_pruned(Scorer(latest_ratings, weights), k)


def publish_audience_sketches(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Write a mergeable sketch of each item's viewers per month, and return the estimated audience sizes."""
    with producing(spark, output):
        sketches = write_table(
            activity.build_audience_sketches(
                read_table(spark, log, TIMED_VIEWS_SCHEMA)
            ),
            output,
        )
    return activity.estimate_audience_sizes(sketches)
