"""Queries that build and maintain the co-occurrence matrix of a data directory and its variants."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cowatch.jobs import maintenance, publishing, text_files
from cowatch.operators import matrix, sessions
from cowatch.operators.events import count_views
from cowatch.runtime import new_scratch_path
from cowatch.sources.tables import load, table_path


def cooccurrence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the co-occurrence counts of the full viewing log."""
    return publishing.publish_counts(
        spark, table_path(data_dir, "interactions"), new_scratch_path(spark, "counts")
    )


def column_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the column-normalised matrix of the viewing log."""
    return publishing.publish_weights(
        spark, table_path(data_dir, "interactions"), new_scratch_path(spark, "weights")
    )


def item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watched item's popularity and co-occurrence total, the denominator of both normalisations."""
    return matrix.compute_item_totals(
        count_views(load(spark, data_dir, "interactions"))
    )


def export_sorted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the co-occurrence counts of the ratings as sorted text, and return the numbered lines."""
    return text_files.export_counts(
        spark, table_path(data_dir, "ratings"), new_scratch_path(spark, "counts")
    )


def merge_cooccurrence_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matrix without the latest day, merge that day incrementally, and report the added counts."""
    log_path = table_path(data_dir, "interactions")
    matrix_path = new_scratch_path(spark, "counts")
    latest_date = maintenance.get_latest_log_date(load(spark, data_dir, "interactions"))
    maintenance.merge_log_days(
        spark, log_path, matrix_path, through=latest_date - timedelta(days=1)
    )
    return maintenance.merge_log_days(spark, log_path, matrix_path, through=latest_date)


def expire_old_cooccurrence(
    spark: SparkSession, data_dir: str, retention_days: int = 180
) -> DataFrame:
    """Write the full matrix, apply the retention period, and return the cells whose counts decreased."""
    log_path = table_path(data_dir, "interactions")
    matrix_path = new_scratch_path(spark, "counts")
    maintenance.merge_log_days(spark, log_path, matrix_path)
    return maintenance.expire_log_days(spark, log_path, matrix_path, retention_days)


def erase_users_from_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full matrix, apply user erasure requests, and return the cells whose counts decreased."""
    log_path = table_path(data_dir, "interactions")
    matrix_path = new_scratch_path(spark, "counts")
    maintenance.merge_log_days(spark, log_path, matrix_path)
    return maintenance.erase_users(
        spark, log_path, matrix_path, table_path(data_dir, "erasure_requests")
    )


def merge_duplicate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full matrix, then merge items that have the same normalised catalogue title."""
    matrix_path = new_scratch_path(spark, "counts")
    maintenance.merge_log_days(spark, table_path(data_dir, "interactions"), matrix_path)
    return maintenance.merge_duplicates(
        spark, table_path(data_dir, "movies"), matrix_path
    )


def capped_cooccurrence(
    spark: SparkSession, data_dir: str, items_per_user: int = 25
) -> DataFrame:
    """Count co-occurrence over each user's most recent items to limit the influence of crawlers and shared accounts."""
    return matrix.build_recent_cooccurrence(
        load(spark, data_dir, "interactions"), items_per_user
    )


def decayed_cooccurrence(
    spark: SparkSession, data_dir: str, half_life_days: float = 90.0
) -> DataFrame:
    """Build item weights with exponential time decay applied to views."""
    return matrix.compute_decayed_weights(
        load(spark, data_dir, "interactions"), half_life_days
    )


def session_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often two items are watched in the same session."""
    return sessions.count_session_cooccurrence(load(spark, data_dir, "interactions"))


def approx_strong_weights(
    spark: SparkSession,
    data_dir: str,
    least_weight: float = 0.02,
    tolerance: float = 0.01,
) -> DataFrame:
    """Estimate the large column weights, each to within `tolerance`, at a cost linear in the number of events."""
    return matrix.estimate_column_weights(
        count_views(load(spark, data_dir, "interactions")), least_weight, tolerance
    )
