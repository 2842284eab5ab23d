"""Jobs that update stored tables incrementally instead of rebuilding them.

The tables are `KeyedTable`s, so a failed job leaves the last committed version readable, and
reruns are idempotent.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.jobs.stored_matrix import StoredMatrix
from cowatch.operators.evaluation import filter_rated_before
from cowatch.operators.events import (
    USER_ITEM_KEY,
    get_latest_ratings,
    get_latest_titles,
    find_duplicate_items,
    drop_incomplete_events,
    keep_latest_per_key,
)
from cowatch.operators.matrix import CELL_KEY
from cowatch.operators.user_lists import diff_lists, top_unseen
from cowatch.runtime import materialize
from cowatch.sources import folders
from cowatch.sources.keyed_table import KeyedTable
from cowatch.sources.tables import (
    MOVIES_SCHEMA,
    USER_ITEM_SCHEMA,
    RATINGS_SCHEMA,
    TIMED_RATINGS_SCHEMA,
    read_table,
    write_if_absent,
)

DAILY_LOG_SCHEMA = {**USER_ITEM_SCHEMA, "logged_on": "date"}


def open_rating_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a stored table of the latest rating per user and item."""
    return KeyedTable(
        spark, path, {**USER_ITEM_SCHEMA, **RATINGS_SCHEMA}, USER_ITEM_KEY
    )


def open_recommendation_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a stored table of recommendation lists."""
    return KeyedTable(spark, path, {**USER_ITEM_SCHEMA, "rank": "int"}, USER_ITEM_KEY)


def get_latest_log_date(log: DataFrame) -> date:
    """Return the latest `logged_on` date among complete events, or 1900-01-01 if there are none."""
    return drop_incomplete_events(log).agg(F.max("logged_on")).first()[0] or date(
        1900, 1, 1
    )


def _to_before_after_counts(changes: DataFrame) -> DataFrame:
    return changes.select(
        *CELL_KEY,
        (F.col("n") - F.col("change")).alias("n_before"),
        F.col("n").alias("n_after"),
    )


def merge_log_days(
    spark: SparkSession, log: str, matrix: str, through: date | None = None
) -> DataFrame:
    """Merge new log days into a stored co-occurrence matrix, creating it on the first run.

    Days up to and including `through` (default: the latest) are merged and must be complete. The log must
    still contain the days already in the matrix. Returns the matrix, with this run's delta per cell in `added`.
    """
    events = read_table(spark, log, DAILY_LOG_SCHEMA)
    stored_matrix = StoredMatrix(spark, matrix)
    start_date, end_date, *_ = stored_matrix.coverage or (date.min, date.min)
    changes = stored_matrix.move(
        events, start_date, max(end_date, through or get_latest_log_date(events))
    ).drop("n")
    recent_cells, older_cells = stored_matrix.table.read_by_age()
    cells = recent_cells.join(changes, CELL_KEY, "left").unionByName(
        older_cells, allowMissingColumns=True
    )
    return cells.select(*CELL_KEY, "n", F.zeroifnull("change").alias("added"))


def expire_log_days(
    spark: SparkSession, log: str, matrix: str, retention_days: int = 180
) -> DataFrame:
    """Remove all but the last `retention_days` log days from a stored co-occurrence matrix.

    Run this before the expired days are deleted from the log. Returns (row_item, col_item, n_before, n_after)
    for the cells that this run decremented or deleted.
    """
    stored_matrix = StoredMatrix(spark, matrix, must_exist=True)
    start_date, end_date, *_ = stored_matrix.coverage
    start_date = max(start_date, end_date - timedelta(days=retention_days - 1))
    return _to_before_after_counts(
        stored_matrix.move(
            read_table(spark, log, DAILY_LOG_SCHEMA), start_date, end_date
        )
    )


def erase_users(spark: SparkSession, log: str, matrix: str, users: str) -> DataFrame:
    """Remove all views by the users in the `users` table from a stored co-occurrence matrix.

    Run this while their rows are still in the log. Erased user ids are stored with the matrix, so later
    updates never add or subtract their views again, whether or not the log retains their rows. Older versions
    still contain their counts until the owner deletes the folders that the table lists as `superseded`.
    Returns the changed cells in the same format as `expire_log_days`.
    """
    stored_matrix = StoredMatrix(spark, matrix, must_exist=True)
    users_to_erase = read_table(spark, users, {"user_id": "bigint"})
    start_date, end_date, *_ = stored_matrix.coverage
    return _to_before_after_counts(
        stored_matrix.move(
            read_table(spark, log, DAILY_LOG_SCHEMA),
            start_date,
            end_date,
            users_to_erase,
        )
    )


def merge_duplicates(spark: SparkSession, movies: str, matrix: str) -> DataFrame:
    """Merge items with duplicate catalogue titles in a stored matrix, and return the matrix.

    The log isn't read. The id mapping is stored with the matrix, and later updates apply it to the log rows.
    """
    stored_matrix = StoredMatrix(spark, matrix, must_exist=True)
    stored_matrix.replace_items(
        find_duplicate_items(
            get_latest_titles(read_table(spark, movies, MOVIES_SCHEMA))
        )
    )
    return stored_matrix.table.read()


def replaced_items(spark: SparkSession, matrix: str) -> DataFrame:
    """Return the (item_id, new_item_id) mapping of the items merged in a stored matrix."""
    return StoredMatrix(spark, matrix, must_exist=True).listed("replaced")


def _register_commit_label(
    table: KeyedTable, label: str, df: DataFrame, *settings: object
) -> bool:
    """Record the input fingerprint for `label` and return True if it is uncommitted. Raise if reused for other input."""
    is_pending = not table.has(label)
    path = f"{table.path}/inputs/{label}"
    checksum = df.agg(
        F.count("*"), F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(28)"))
    ).first()
    fingerprint = " ".join(map(str, (*checksum, *settings)))
    if not folders.exists(table.spark, path):
        folders.write_file_atomically(table.spark, path, fingerprint)
    elif folders.read_file(table.spark, path) != fingerprint:
        raise FileExistsError(
            f"the label {label!r} of {table.path} was already used for other input"
        )
    return is_pending


def merge_rating_batch(
    spark: SparkSession, batch: str, table: str, quarantine: str, label: str
) -> DataFrame:
    """Upsert a batch of ratings into the table of current ratings, and return that table.

    The row with the highest `seq` is kept per user and item, so batches can arrive out of order or be replayed.
    Rows with a null user or item id are quarantined. Reusing a `label` for a different batch raises an error.
    """
    batch_df = read_table(spark, batch, RATINGS_SCHEMA)
    rating_table = open_rating_table(spark, table)
    if _register_commit_label(rating_table, label, batch_df):
        write_if_absent(
            batch_df.filter(F.isnull("user_id") | F.isnull("item_id")),
            f"{quarantine}/batch={label}",
        )
        updates = materialize(
            keep_latest_per_key(drop_incomplete_events(batch_df), USER_ITEM_KEY, "seq")
        )
        existing = rating_table.read(near=updates).join(
            updates, USER_ITEM_KEY, "left_semi"
        )
        existing = existing.select(*USER_ITEM_KEY, F.col("seq").alias("stored_seq"))
        is_newer = F.isnull("stored_seq") | (F.col("seq") > F.col("stored_seq"))
        rating_table.merge(
            label, updates.join(existing, USER_ITEM_KEY, "left").filter(is_newer)
        )
    return rating_table.read()


def refresh_lists(
    spark: SparkSession,
    ratings: str,
    lists: str,
    changes: str,
    label: str,
    before: date | None = None,
    k: int = 10,
) -> DataFrame:
    """Refresh the stored recommendation lists of all users, writing only the changed entries.

    If `before` is set, only ratings before that date are used. The diff is written under `changes`, in one
    folder per label, and returned. Reusing a `label` with different ratings or settings raises an error.
    """
    events = read_table(
        spark, ratings, RATINGS_SCHEMA if before is None else TIMED_RATINGS_SCHEMA
    )
    table = open_recommendation_table(spark, lists)
    filtered_events = events if before is None else filter_rated_before(events, before)
    _register_commit_label(table, label, filtered_events, k)
    new_lists = top_unseen(get_latest_ratings(filtered_events), k)
    diff = write_if_absent(
        diff_lists(table.read(before=label), new_lists), f"{changes}/refresh={label}"
    )
    table.merge(
        label, diff.withColumnRenamed("new_rank", "rank"), delete_if=F.isnull("rank")
    )
    return diff
