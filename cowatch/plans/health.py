"""Data quality, coverage and skew checks to run on a data directory before a job."""

from pyspark.sql import DataFrame, SparkSession

from cowatch.jobs import publishing, text_files
from cowatch.operators import activity, audits
from cowatch.operators.events import get_latest_titles, count_views
from cowatch.runtime import new_scratch_path
from cowatch.sources import layouts
from cowatch.sources.lines import filter_valid_lines
from cowatch.sources.tables import load, load_stage, table_path


def validate_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed rating lines and how strict and lenient parsing would handle each."""
    return text_files.check_rating_lines(
        load(spark, data_dir, "rating_lines"), new_scratch_path(spark, "faults")
    )


def audit_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and asymmetric cells in the archived count matrix."""
    return audits.find_inconsistent_counts(
        filter_valid_lines(layouts.parse_counts(load_stage(spark, data_dir, "counts")))
    )


def audit_stored_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each column of the archived weight matrix has its diagonal cell and sums to 1."""
    return audits.validate_weight_columns(
        filter_valid_lines(
            layouts.parse_weights(load_stage(spark, data_dir, "weights"))
        )
    )


def audit_stored_scores(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Reconcile each user's stored score total with their rating total; with `strict`, fail on any mismatch."""
    scores_path = table_path(data_dir, "stored_scores")
    ratings_path = table_path(data_dir, "ratings")
    return publishing.check_scores(spark, scores_path, ratings_path, strict)


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List watched items without a title, and catalogue items with no views."""
    return audits.find_catalog_gaps(
        load(spark, data_dir, "interactions"),
        get_latest_titles(load(spark, data_dir, "movies")),
    )


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each input history the viewing log covers, to identify lists that can't be personalised."""
    return audits.compute_history_coverage(
        load(spark, data_dir, "interactions"), load(spark, data_dir, "histories")
    )


def user_pair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by the number of pairs they contribute to the co-occurrence matrix."""
    return activity.rank_users_by_pair_count(
        count_views(load(spark, data_dir, "interactions"))
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of user activity and item popularity."""
    return activity.estimate_activity_quantiles(
        count_views(load(spark, data_dir, "interactions"))
    )


def approx_item_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's distinct viewers per month and overall, from stored sketches."""
    log_path = table_path(data_dir, "interactions")
    return publishing.publish_audience_sketches(
        spark, log_path, new_scratch_path(spark, "sketches")
    )
