"""Recommendations for the users in a ratings table, ranked by the all-user score.

`ratings` is always the output of `cowatch.operators.events.get_latest_ratings`.
"""

import math
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.operators.events import (
    USER_ITEM_KEY,
    get_distinct_views,
    count_by_key,
    get_distinct_users,
)
from cowatch.operators.joins import lookup_join
from cowatch.operators.matrix import CELL_KEY
from cowatch.operators.ordering import (
    top_n_per_group,
    with_row_number,
    with_row_number_per_group,
)
from cowatch.operators.pruning import BOUND_SAFETY_FACTOR, top_k_unseen_pruned
from cowatch.operators.ranking import (
    score_desc_order,
    exclude_seen,
    flag_seen,
    filter_positive_scores,
    queue_heads,
)
from cowatch.operators.scoring import Scorer
from cowatch.runtime import materialize


def top_unseen(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return (user_id, rank, item_id, score): the `k` highest-scoring items that each user hasn't rated."""
    return top_k_unseen_pruned(Scorer.of_ratings(ratings), k)


def estimate_top_unseen(
    ratings: DataFrame, k: int = 10, recall: float = 0.9, neighbors: int = 50
) -> DataFrame:
    """Approximate `top_unseen` using each rated item's top `neighbors` neighbours, adding more where needed.

    The largest weight truncated from each column bounds the score error. A user's list is accepted
    once no unlisted item can outscore its top `recall` fraction. The remaining users, such as those
    who have rated all of the top neighbours, are retried with eight times as many neighbours.
    """
    scorer = Scorer.of_ratings(ratings)
    required_rank = max(math.ceil(recall * k), 1)
    results = []
    while True:
        top_weights = top_n_per_group(
            scorer.weights, ["col_item"], [F.desc("weight"), "row_item"], neighbors + 1
        )
        top_weights = materialize(top_weights)
        cutoffs = top_weights.filter(F.col("rank") > neighbors).select(
            F.col("col_item").alias("item_id"), "weight"
        )
        error_bound = F.sum(F.abs(F.zeroifnull("rating")) * F.col("weight")).alias(
            "doubt"
        )
        error_bounds = (
            lookup_join(scorer.profiles, cutoffs, "item_id", "inner")
            .groupBy("user_id")
            .agg(error_bound)
        )
        truncated_scorer = replace(
            scorer, weights=top_weights.filter(F.col("rank") <= neighbors)
        )
        ranked = materialize(truncated_scorer.lists(k + 1, rounded=False))
        boundary_scores = (
            ranked.groupBy("user_id")
            .pivot("rank", [required_rank, k + 1])
            .max("score")
            .toDF("user_id", "sure", "next")
        )
        upper_bound = F.greatest("next", F.lit(0.0)) + F.col("doubt")
        meets_recall = (F.zeroifnull("sure") > 0) & (
            F.col("sure") * BOUND_SAFETY_FACTOR >= upper_bound
        )
        retry_users = materialize(
            error_bounds.join(boundary_scores, "user_id", "left")
            .filter(~meets_recall)
            .select("user_id")
        )
        results.append(
            ranked.filter(F.col("rank") <= k).join(retry_users, "user_id", "left_anti")
        )
        if retry_users.isEmpty():
            return reduce(DataFrame.union, results)
        scorer = scorer.for_users(retry_users)
        neighbors = 8 * neighbors


def top_users_per_item(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return (item_id, rank, user_id, score): for each item, the `k` highest-scoring users who haven't rated it.

    This is `top_unseen` transposed: an item's matrix row acts as its profile, and each item's raters
    act as a matrix column.
    """
    scorer = Scorer.of_ratings(ratings)
    transposed = Scorer(
        profiles=scorer.weights.select(*CELL_KEY, "weight").toDF(
            *USER_ITEM_KEY, "rating"
        ),
        weights=scorer.profiles.select(*USER_ITEM_KEY, F.zeroifnull("rating")).toDF(
            *CELL_KEY, "weight"
        ),
        excluded=ratings.select("item_id", "user_id").toDF(*USER_ITEM_KEY),
    )
    return top_k_unseen_pruned(transposed, k).toDF(
        "item_id", "rank", "user_id", "score"
    )


def rerank(ratings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Deduplicate and rank each user's candidate items, returning (user_id, item_id, rank, score, seen).

    A candidate that co-occurs with none of the user's items scores 0.
    """
    pairs = get_distinct_views(candidates)
    scores = pairs.join(
        Scorer.of_ratings(ratings).scores_of(pairs), USER_ITEM_KEY, "left"
    ).fillna({"score": 0.0})
    ranked = with_row_number_per_group(
        flag_seen(scores, ratings, USER_ITEM_KEY),
        "user_id",
        score_desc_order(rounded=True),
    )
    return ranked.select(*USER_ITEM_KEY, F.col("rank").cast("int"), "score", "seen")


def rank_by_popularity(views: DataFrame) -> DataFrame:
    """Return (item_id, place): all items ranked by descending number of distinct users."""
    return with_row_number(
        count_by_key(views, "item_id", "users"), [F.desc("users"), "item_id"], "place"
    ).drop("users")


def with_popular_fallback(
    ratings: DataFrame, target_users: DataFrame, k: int = 10
) -> DataFrame:
    """Return (user_id, rank, item_id, source): `k` unrated items per target user, including cold-start users.

    Items with a positive score rank first, with source 'personal'; 'popular' items fill the remaining ranks.
    """
    personal = materialize(
        filter_positive_scores(
            top_k_unseen_pruned(Scorer.of_ratings(ratings, target_users), k)
        )
    )
    fallback_users = get_distinct_users(target_users).join(
        personal.filter(F.col("rank") == k), "user_id", "left_anti"
    )
    fallback_users = fallback_users.join(
        count_by_key(ratings, "user_id", "rated"), "user_id", "left"
    )
    top_popular = queue_heads(
        fallback_users.withColumn("depth", F.zeroifnull("rated") + k),
        rank_by_popularity(ratings),
    )
    popular = exclude_seen(
        top_popular,
        ratings.select(USER_ITEM_KEY).union(personal.select(USER_ITEM_KEY)),
        USER_ITEM_KEY,
    )
    candidates = popular.withColumn("source", F.lit("popular")).union(
        personal.select(*USER_ITEM_KEY, "rank", F.lit("personal"))
    )
    recommendations = top_n_per_group(
        candidates, ["user_id"], [F.col("source") == "popular", "place"], k
    )
    return recommendations.select("user_id", "rank", "item_id", "source")


def diff_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return (user_id, item_id, change_kind, old_rank, new_rank) for each added, removed or moved recommendation."""
    before = old.select(*USER_ITEM_KEY, "rank").toDF(*USER_ITEM_KEY, "old_rank")
    after = new.select(*USER_ITEM_KEY, "rank")
    ranks = before.join(after.toDF(*USER_ITEM_KEY, "new_rank"), USER_ITEM_KEY, "full")
    change_kind = (
        F.when(F.isnull("old_rank"), "added")
        .when(F.isnull("new_rank"), "removed")
        .otherwise("moved")
    )
    changed = ranks.filter(~F.equal_null("old_rank", "new_rank"))
    return changed.select(
        *USER_ITEM_KEY, change_kind.alias("change_kind"), "old_rank", "new_rank"
    )
