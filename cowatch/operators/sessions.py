"""Session-based operators. To handle skew from shared accounts, a user's rows are never sorted in a single task."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cowatch.functions.times import time_bucket
from cowatch.operators.events import USER_ITEM_KEY, drop_incomplete_events
from cowatch.operators.joins import lookup_join
from cowatch.operators.matrix import build_basket_cooccurrence
from cowatch.operators.ordering import top_n_per_group
from cowatch.runtime import materialize

SESSION_GAP = timedelta(minutes=30)
GAPS_PER_TIME_BUCKET = 8


def session_items(events: DataFrame, session_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return distinct (user_id, session, item_id) rows; inactivity longer than `session_gap` starts a new session.

    Events are grouped into time buckets of length `session_gap`, so no session boundary falls inside a
    bucket. The window then runs over a user's buckets instead of their rows, which bounds its size by
    the time range.
    """
    bucket = time_bucket(F.col("viewed_at"), session_gap).alias("slot")
    item_buckets = drop_incomplete_events(events, "viewed_at").groupBy(
        *USER_ITEM_KEY, bucket
    )
    item_buckets = materialize(
        item_buckets.agg(
            F.min("viewed_at").alias("start"), F.max("viewed_at").alias("end")
        )
    )
    buckets = item_buckets.groupBy("user_id", "slot").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    buckets = buckets.withColumn(
        "after_pause",
        F.col("start") - F.lag("end").over(user_window) > F.lit(session_gap),
    )
    sessions = buckets.select(
        "user_id", "slot", F.count_if("after_pause").over(user_window).alias("session")
    )
    return (
        lookup_join(item_buckets, sessions, ["user_id", "slot"])
        .select("user_id", "session", "item_id")
        .distinct()
    )


def count_session_cooccurrence(
    events: DataFrame, session_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return (row_item, col_item, n), where n is the number of sessions that contain both items."""
    return build_basket_cooccurrence(
        materialize(session_items(events, session_gap)), ("user_id", "session")
    )


def count_transitions(
    events: DataFrame, session_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return (item_id, next_item, n): how often a view of one item directly follows a view of another.

    Views are partitioned by user and time bucket before sorting. Views in the last `session_gap` of a
    bucket are replicated into the next bucket, where they can only be the source of a transition.
    """
    viewed_at = F.col("viewed_at")
    bucket_size = session_gap * GAPS_PER_TIME_BUCKET
    bucket = time_bucket(viewed_at, bucket_size)
    end_bucket = time_bucket(viewed_at + F.lit(session_gap), bucket_size)
    views = (
        drop_incomplete_events(events, "viewed_at")
        .select(*USER_ITEM_KEY, viewed_at)
        .distinct()
    )
    window = Window.partitionBy("user_id", "stretch").orderBy(viewed_at, "item_id")
    lagged_views = views.withColumn(
        "stretch", F.explode(F.sequence(bucket, end_bucket))
    ).select(
        F.lag("item_id").over(window).alias("previous"),
        "item_id",
        (
            (F.col("stretch") == bucket)
            & (viewed_at - F.lag(viewed_at).over(window) <= F.lit(session_gap))
        ).alias("follows"),
    )
    transitions = lagged_views.filter(
        F.col("follows") & (F.col("previous") != F.col("item_id"))
    )
    return (
        transitions.groupBy("previous", "item_id")
        .count()
        .toDF("item_id", "next_item", "n")
    )


def top_next_items(
    events: DataFrame, k: int = 5, session_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return (item_id, rank, next_item, n, probability): the `k` most frequent successors of each item."""
    counts = materialize(count_transitions(events, session_gap))
    top_k = top_n_per_group(counts, ["item_id"], [F.desc("n"), "next_item"], k)
    top_k = top_k.join(
        counts.groupBy("item_id").agg(F.sum("n").alias("total")), "item_id"
    )
    return top_k.select(
        "item_id",
        "rank",
        "next_item",
        "n",
        (F.col("n") / F.col("total")).alias("probability"),
    )
