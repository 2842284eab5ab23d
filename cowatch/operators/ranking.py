"""Build recommendation lists from scores: exclude seen items, rank, backfill and attach titles.

Ties are always broken by the smaller item id, so results don't depend on partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cowatch.functions.numeric import round_score
from cowatch.operators.events import USER_ITEM_KEY
from cowatch.operators.joins import JoinKeys, lookup_join
from cowatch.operators.ordering import (
    SortOrder,
    top_n_per_group,
    top_n_rows,
    with_row_number,
)

LIST_COLUMNS = ["user_id", "rank", "item_id", "score"]
STRETCH = 10_000


def ranking_key(score: Column, rounded: bool) -> Column:
    """Return the sort key used to rank a score."""
    return round_score(score) if rounded else score


def score_desc_order(rounded: bool = False) -> SortOrder:
    """Return the ranking order: score descending (to nine decimals if `rounded`), then item id."""
    return [ranking_key(F.col("score"), rounded).desc(), "item_id"]


def exclude_seen(
    scores: DataFrame, seen: DataFrame, join_keys: JoinKeys = "item_id"
) -> DataFrame:
    """Remove rows whose key appears in `seen`, regardless of its rating."""
    return scores.join(seen.select(join_keys), join_keys, "left_anti")


def flag_seen(
    scores: DataFrame, seen: DataFrame, join_keys: JoinKeys = "item_id"
) -> DataFrame:
    """Add a boolean `seen` column marking rows whose key appears in `seen`, which must have unique keys."""
    return scores.join(
        seen.select(join_keys).withColumn("seen", F.lit(True)), join_keys, "left"
    ).fillna({"seen": False})


def attach_titles(
    df: DataFrame, catalog: DataFrame, item_col: str = "item_id"
) -> DataFrame:
    """Add each item's `title` from the catalog, defaulting to an empty string."""
    titles = catalog.select(F.col("item_id").alias(item_col), "title")
    return lookup_join(df, titles, item_col).select(
        *df.columns, F.coalesce("title", F.lit("")).alias("title")
    )


def sort_by_score(scores: DataFrame) -> DataFrame:
    """Rank all scores for a single viewing history, as (rank, item_id, score)."""
    return with_row_number(scores, score_desc_order()).select(
        "rank", "item_id", "score"
    )


def top_k(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` scores for a single viewing history, as (rank, item_id, score)."""
    return top_n_rows(scores, score_desc_order(), k).select("rank", "item_id", "score")


def top_k_per_user(scores: DataFrame, k: int = 10, rounded: bool = True) -> DataFrame:
    """Return each user's top `k` scores, as (user_id, rank, item_id, score)."""
    return top_n_per_group(scores, ["user_id"], score_desc_order(rounded), k).select(
        LIST_COLUMNS
    )


def with_unseen_ranks(scores: DataFrame, seen: DataFrame, k: int = 10) -> DataFrame:
    """Return one (user_id, item_id, score) per pair, with `rank` set for each user's top `k` items not in `seen`.

    Scores are shuffled once, by user. Each user has at most one score per catalog item.
    """
    seen_flags = seen.select(*USER_ITEM_KEY, F.lit(True).alias("seen"))
    pairs = (
        scores.unionByName(seen_flags, allowMissingColumns=True)
        .repartition("user_id")
        .groupBy(USER_ITEM_KEY)
    )
    pairs = pairs.agg(
        F.max("score").alias("score"), F.isnull(F.max("seen")).alias("unseen")
    )
    position = F.row_number().over(
        Window.partitionBy("user_id").orderBy(
            F.desc("unseen"), *score_desc_order(rounded=True)
        )
    )
    ranked = pairs.filter(F.isnotnull("score")).withColumn("place", position)
    return ranked.select(
        *USER_ITEM_KEY,
        "score",
        F.when(F.col("unseen") & (F.col("place") <= k), F.col("place")).alias("rank"),
    )


def filter_positive_scores(
    recommendations: DataFrame, rounded: bool = True
) -> DataFrame:
    """Keep only recommendations with a positive score."""
    return recommendations.filter(ranking_key(F.col("score"), rounded) > 0)


def queue_heads(users: DataFrame, queue: DataFrame) -> DataFrame:
    """Return (user_id, item_id, place) for the first `depth` items of a shared ranked list, per user.

    `queue` is (item_id, place), numbered from 1. This avoids a cross join with the full queue, and a
    large `depth` is split into chunks that are distributed across tasks.
    """
    chunk_start = F.col("first")
    depth = F.col("depth")
    chunks = users.select(
        "user_id",
        depth,
        F.explode(F.sequence(F.lit(1), depth, F.lit(STRETCH))).alias("first"),
    )
    chunks = chunks.repartition(
        users.sparkSession.sparkContext.defaultParallelism, "user_id", chunk_start
    )
    position = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + STRETCH - 1, depth))
    ).alias("place")
    return lookup_join(
        chunks.select("user_id", position), queue, "place", "inner"
    ).select(*USER_ITEM_KEY, "place")
