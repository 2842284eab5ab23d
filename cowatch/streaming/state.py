"""Streaming jobs that maintain the recommender's inputs: user profiles and the co-occurrence matrix.

A user's events co-occur however far apart they arrive, so all (user, item) counts are retained. They are
stored in a table with one row per pair rather than in one state value per user, which would grow too large
for a shared account. Each batch reads only its users' buckets and writes only what it changes.
"""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from cowatch.functions.numeric import finite_or_null
from cowatch.jobs.stored_matrix import apply_count_deltas, open_count_table
from cowatch.operators.events import (
    USER_ITEM_KEY,
    drop_incomplete_events,
    get_distinct_users,
)
from cowatch.operators.joins import lookup_join
from cowatch.operators.matrix import compute_cooccurrence_delta
from cowatch.runtime import materialize
from cowatch.sources.keyed_table import KeyedTable
from cowatch.sources.tables import USER_ITEM_SCHEMA, RATINGS_SCHEMA
from cowatch.streaming.batches import AVAILABLE_NOW, TriggerConfig

PROFILES_SCHEMA = {
    "user_id": "bigint",
    "items": "array<struct<item_id:bigint,rating:double>>",
    "row_count": "bigint",
    "last_seq": "bigint",
}


def _group_with_stored_rows(
    table: KeyedTable, batch: DataFrame, label: str
) -> GroupedData:
    """Union the batch rows (flagged `is_new`) with their users' previously stored rows and group by (user, item)."""
    incoming_df = (
        drop_incomplete_events(batch).withColumn("n", F.lit(1)).select(*table.columns)
    )
    existing_df = lookup_join(
        table.read(before=label, near=incoming_df),
        get_distinct_users(incoming_df),
        "user_id",
        "left_semi",
    )
    return (
        existing_df.withColumn("is_new", F.lit(False))
        .union(incoming_df.withColumn("is_new", F.lit(True)))
        .groupBy(USER_ITEM_KEY)
    )


def upsert_views(
    spark: SparkSession, path: str, batch: DataFrame, label: str
) -> DataFrame:
    """Upsert a batch into the stored view counts and return (user_id, item_id, before, after) for its users."""
    table = KeyedTable(spark, path, {**USER_ITEM_SCHEMA, "n": "bigint"}, USER_ITEM_KEY)
    previous_count = F.sum("n") - F.count_if("is_new")
    views_df = materialize(
        _group_with_stored_rows(table, batch, label).agg(
            previous_count.alias("before"), F.sum("n").alias("after")
        )
    )
    table.merge(
        label,
        views_df.filter(F.col("before") != F.col("after")).withColumnRenamed(
            "after", "n"
        ),
    )
    return views_df


def upsert_ratings(
    spark: SparkSession, path: str, batch: DataFrame, label: str
) -> DataFrame:
    """Upsert a batch into the stored latest ratings (see `get_latest_ratings`) and return all of them for its users."""
    table = KeyedTable(spark, path, {**RATINGS_SCHEMA, "n": "bigint"}, USER_ITEM_KEY)
    ratings_df = materialize(
        _group_with_stored_rows(table, batch, label).agg(
            F.sum("n").alias("n"),
            F.max("seq").alias("seq"),
            finite_or_null(F.max_by("rating", "seq")).alias("rating"),
            F.bool_or("is_new").alias("is_new"),
        )
    )
    table.merge(label, ratings_df.filter("is_new"))
    return ratings_df.drop("is_new")


def stream_profiles(
    spark: SparkSession, folder: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain each user's list of latest ratings from a stream of ratings that may arrive out of order."""
    profiles_table = KeyedTable(
        spark, f"{output}/profiles", PROFILES_SCHEMA, ["user_id"]
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        ratings_by_user = upsert_ratings(
            spark, f"{output}/ratings", batch, label
        ).groupBy("user_id")
        items = F.sort_array(F.collect_list(F.struct("item_id", "rating")))
        profiles_table.merge(
            label,
            ratings_by_user.agg(items, F.sum("n"), F.max("seq")).toDF(*PROFILES_SCHEMA),
        )

    pace.apply(pace.watch(spark, folder, RATINGS_SCHEMA), process_batch, output)
    return profiles_table.read()


def stream_cooccurrence_counts(
    spark: SparkSession, folder: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Incrementally maintain the co-occurrence matrix over all ratings or views received so far."""
    counts_table = open_count_table(spark, f"{output}/counts")

    def process_batch(batch: DataFrame, label: str) -> None:
        deltas_df = compute_cooccurrence_delta(
            upsert_views(spark, f"{output}/views", batch, label)
        )
        counts_table.merge(label, apply_count_deltas(counts_table, deltas_df))

    pace.apply(pace.watch(spark, folder, USER_ITEM_SCHEMA), process_batch, output)
    return counts_table.read()
