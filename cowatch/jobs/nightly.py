"""Nightly maintenance of a model folder, which stores the matrix in `counts` and the related titles in `related`."""

import logging
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.jobs.maintenance import DAILY_LOG_SCHEMA, get_latest_log_date
from cowatch.jobs.stored_matrix import StoredMatrix
from cowatch.operators.events import get_latest_titles
from cowatch.operators.item_similarity import related_from_counts
from cowatch.runtime import temporary_steps
from cowatch.sources.keyed_table import KeyedTable
from cowatch.sources.tables import ERASURE_REQUESTS_SCHEMA, MOVIES_SCHEMA, read_table

RELATED_TITLES_SCHEMA = {
    "item_id": "bigint",
    "rank": "int",
    "related_item": "bigint",
    "n": "bigint",
    "weight": "double",
    "title": "string",
}


def open_related_titles_table(spark: SparkSession, model: str) -> KeyedTable:
    """Open the table of published related titles in a model folder."""
    return KeyedTable(
        spark, f"{model}/related", RELATED_TITLES_SCHEMA, ["item_id", "rank"]
    )


def _warn_stale_folder(folder: str) -> None:
    logging.getLogger(__name__).warning(
        "outdated, may hold counts of erased users, and should be removed: %s", folder
    )


def run_night(
    spark: SparkSession,
    log: str,
    erasure_requests: str,
    movies: str,
    model: str,
    day: date | None = None,
    retention_days: int = 180,
    k: int = 10,
    *,
    retire: Callable[[str], None] = _warn_stale_folder,
) -> DataFrame:
    """Update a stored model through `day` (default: the latest log date) and publish each item's related titles.

    A single commit adds new log days, expires days outside the retention window and applies erasure
    requests made on or before `day`; the first run builds the matrix. The log is never modified. The job
    is idempotent: rerunning completes an interrupted run and is a no-op for a completed day.

    After an erasure, the current version contains no data from the erased users. Each older version's folder
    is then passed to `retire` for the model's owner to delete; the default callback only logs a warning.
    """
    events = read_table(spark, log, DAILY_LOG_SCHEMA)
    catalog = get_latest_titles(read_table(spark, movies, MOVIES_SCHEMA))
    matrix = StoredMatrix(spark, f"{model}/counts")
    related_table = open_related_titles_table(spark, model)
    day = day or get_latest_log_date(events)
    users_to_erase = read_table(
        spark, erasure_requests, ERASURE_REQUESTS_SCHEMA
    ).filter(F.col("requested_on") <= str(day))
    retention_start = day - timedelta(days=retention_days - 1)
    coverage = matrix.coverage
    with temporary_steps(spark):
        if coverage is None or day >= coverage.last:
            matrix.move(
                events,
                max(retention_start, coverage.first) if coverage else retention_start,
                day,
                users_to_erase,
                report=False,
            )
        # The matrix is symmetric and stored by row. Transposing it lets most cells be filtered out before the shuffle.
        counts = matrix.table.read().toDF("col_item", "row_item", "n")
        related_table.replace(
            matrix.coverage.label(), related_from_counts(counts, catalog, k)
        )
    if matrix.coverage.has_erasures():
        for table in (matrix.table, related_table):
            for folder in table.superseded(keep_previous=False):
                retire(folder)
    return related_table.read()
