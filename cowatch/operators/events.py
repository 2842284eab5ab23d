"""Aggregate raw events into one row per user and item, the input format for all other operators.

Events are deduplicated here, before any join, so a row repeated a million times costs no more
downstream than a row that occurs once.
"""

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.functions.numeric import finite_or_null
from cowatch.functions.text import strip_padding
from cowatch.operators.joins import lookup_join
from cowatch.runtime import materialize

USER_ITEM_KEY = ["user_id", "item_id"]


def drop_incomplete_events(events: DataFrame, *extra_required_cols: str) -> DataFrame:
    """Drop events with a null in user_id, item_id or any of `extra_required_cols`."""
    for column in (*USER_ITEM_KEY, *extra_required_cols):
        events = events.filter(F.isnotnull(column))
    return events


def to_interactions(
    events: DataFrame, user_col: str = "user_id", item_col: str = "item_id"
) -> DataFrame:
    """Convert an event log to implicit feedback: (user_id, item_id), including duplicates."""
    return drop_incomplete_events(
        events.select(
            F.col(user_col).alias("user_id"), F.col(item_col).alias("item_id")
        )
    )


def keep_latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the greatest `order_by` per key, breaking ties by the remaining columns, descending."""
    value_cols = [column for column in df.columns if column not in (*keys, order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(order_by, *value_cols)).alias("_last")
    )
    return latest.select(*keys, "_last.*").select(df.columns)


def count_views(log: DataFrame) -> DataFrame:
    """Return the materialized user-item matrix A: (user_id, item_id, n), where n is the pair's row count."""
    return materialize(
        drop_incomplete_events(log).groupBy(USER_ITEM_KEY).agg(F.count("*").alias("n"))
    )


def get_distinct_views(log: DataFrame) -> DataFrame:
    """Return the distinct (user_id, item_id) pairs, materialized."""
    return materialize(to_interactions(log).distinct())


def get_latest_ratings(ratings: DataFrame, order_by: str = "seq") -> DataFrame:
    """Return each pair's row count and latest rating, materialized: (user_id, item_id, n, seq, rating).

    `order_by` must be unique within each pair. A latest rating that isn't a finite number becomes null.
    """
    grouped = drop_incomplete_events(ratings).groupBy(USER_ITEM_KEY)
    latest_rating = finite_or_null(F.max_by("rating", order_by))
    return materialize(
        grouped.agg(
            F.count("*").alias("n"),
            F.max(order_by).alias("seq"),
            latest_rating.alias("rating"),
        )
    )


def get_latest_titles(movies: DataFrame) -> DataFrame:
    """Return (item_id, title) from each item's latest catalogue entry."""
    entries = movies.filter(F.isnotnull("item_id")).select("seq", "item_id", "title")
    return keep_latest_per_key(entries, ["item_id"], "seq").drop("seq")


def find_duplicate_items(catalog: DataFrame) -> DataFrame:
    """Return (item_id, new_item_id), mapping each duplicate to the smallest id with the same normalized title.

    Titles are normalized by stripping padding and lowercasing ASCII letters. Empty titles never match.
    """
    normalized_title = F.translate(
        strip_padding(F.col("title")), string.ascii_uppercase, string.ascii_lowercase
    )
    titles = catalog.select("item_id", normalized_title.alias("name")).filter(
        F.col("name") != ""
    )
    canonical_ids = titles.groupBy("name").agg(F.min("item_id").alias("new_item_id"))
    return (
        lookup_join(titles, canonical_ids, "name")
        .filter(F.col("item_id") != F.col("new_item_id"))
        .drop("name")
    )


def get_user_history(histories: DataFrame, user_id: int | None = None) -> DataFrame:
    """Return one user's (item_id, rating), materialized. Defaults to the smallest user id."""
    if user_id is None:
        user_id = histories.agg(F.min("user_id")).first()[0]
    return get_latest_ratings(histories.filter(F.col("user_id") == user_id)).select(
        "item_id", "rating"
    )


def get_distinct_users(df: DataFrame) -> DataFrame:
    """Return the distinct non-null user ids."""
    return df.select("user_id").filter(F.isnotnull("user_id")).distinct()


def to_set_memberships(views: DataFrame, owner_col: str) -> DataFrame:
    """Convert distinct pairs to (owner, member): items per user if `owner_col` is user_id, users per item if item_id."""
    (member_col,) = set(USER_ITEM_KEY) - {owner_col}
    return views.select(owner_col, member_col).toDF("owner", "member")


def count_by_key(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Return the row count for each value of `key`, in a column named `count_col`."""
    return df.groupBy(key).agg(F.count("*").alias(count_col))


def build_user_profiles(ratings: DataFrame) -> DataFrame:
    """Return (user_id, items): each user's sorted (item_id, rating) entries, including duplicates.

    This one-row-per-user schema is required by the profile files; no computation depends on it.
    Identical entries are shuffled as a single entry and a count. The output is range-partitioned
    by user, so sorting by user needs no additional shuffle.
    """
    entry = F.struct("item_id", "rating").alias("entry")
    entry_counts = (
        drop_incomplete_events(ratings)
        .groupBy("user_id", entry)
        .agg(F.count("*").cast("int").alias("copies"))
    )
    sorted_counts = F.sort_array(F.collect_list(F.struct("entry", "copies")))
    entries = F.flatten(
        F.transform(sorted_counts, lambda x: F.array_repeat(x.entry, x.copies))
    )
    return (
        entry_counts.repartitionByRange("user_id")
        .groupBy("user_id")
        .agg(entries.alias("items"))
    )
