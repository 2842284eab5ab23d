"""Exact top-k recommendations with pruning for very popular items.

An item seen by a third of all users co-occurs with most of the catalog, so exhaustively scoring
those users costs O(users * items). Their top k can be found, and proven exact, from the largest
entries in that item's column, as in Fagin's threshold algorithm.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cowatch.operators.events import count_by_key, get_distinct_users
from cowatch.operators.joins import estimate_key_counts, lookup_join
from cowatch.operators.ordering import top_n_per_group, top_n_rows
from cowatch.operators.ranking import ranking_key, queue_heads, top_k_per_user
from cowatch.operators.scoring import Scorer
from cowatch.runtime import materialize

# Cell count above which a matrix column is considered long.
LONG_COLUMN = 4_000
# Below this many terms in long columns, exhaustive scoring is faster than pruning.
LEAST_TERMS_TO_PRUNE = 200_000_000
# Each attempt considers k + margin cells per long column and as many candidates per user.
# Attempts continue until every list is proven exact or no column exceeds that depth.
MARGINS = tuple(4 * 10**power for power in range(1, 9))
# Number of items the first attempt tries as zero-score padding, and its growth factor per retry.
FIRST_PADDING, PADDING_GROWTH = 1_000, 16
# Generating up to this many padding rows is cheaper than another attempt.
CHEAP_PADDING_ROWS = 2_000_000
# Allows for floating-point error when comparing a score with an upper bound.
BOUND_SAFETY_FACTOR = 1 + 1e-9


def top_k_unseen_pruned(scorer: Scorer, k: int = 10, rounded: bool = True) -> DataFrame:
    """Return the same result as `scorer.lists(k, rounded)`, pruning work that cannot affect it.

    Ratings or weights may be negative, but not both.
    """
    exact_lists, remaining_scorer = prune_long_columns(scorer, k, rounded)
    return reduce(
        DataFrame.unionByName, exact_lists, remaining_scorer.lists(k, rounded)
    )


def top_k_with_zero_scores(
    scorer: Scorer, users: DataFrame, items: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` unseen `items` for each of the distinct `users`, scoring items with no terms as 0.

    Scores are compared unrounded, and the full set of zero scores is never generated. Ties are broken by
    the smaller id, so a user with at most b seen or negatively scored items needs only the b + k smallest
    ids. A negative rating for a very popular item makes b huge, so only a prefix of those ids is tried,
    and it is extended only for users whose list could still change.
    """
    results, remaining_scorer = prune_long_columns(scorer, k, rounded=False)
    for top_k_df in results:
        users = users.join(top_k_df, "user_id", "left_anti")
    users = materialize(_with_required_depth(users, remaining_scorer, k))
    depth = F.col("depth")
    padding_limit = max(FIRST_PADDING, k)
    while True:
        pending_rows, max_depth = (
            users.filter(depth > padding_limit)
            .agg(F.zeroifnull(F.sum(depth)), F.max(depth))
            .first()
        )
        is_last_attempt = pending_rows <= CHEAP_PADDING_ROWS
        padding_items = top_n_rows(
            items.select("item_id"),
            ["item_id"],
            max_depth if is_last_attempt and max_depth else padding_limit,
            "place",
        )
        if is_last_attempt:
            return reduce(
                DataFrame.unionByName,
                results,
                remaining_scorer.lists(k, False, queue_heads(users, padding_items)),
            )
        padding_pairs = queue_heads(
            users.withColumn("depth", F.least(depth, F.lit(padding_limit))),
            padding_items,
        )
        top_k_df = materialize(remaining_scorer.lists(k, False, padding_pairs))
        kth_rows = lookup_join(
            top_k_df.filter(F.col("rank") == k), padding_items, "item_id"
        )
        resolved_users = kth_rows.filter(
            (F.col("score") > 0)
            | ((F.col("score") == 0) & (F.col("place") <= padding_limit))
        )
        users = materialize(
            users.filter(depth > padding_limit).join(
                resolved_users, "user_id", "left_anti"
            )
        )
        results.append(top_k_df.join(users, "user_id", "left_anti"))
        remaining_scorer = remaining_scorer.for_few_users(users)
        padding_limit = padding_limit * PADDING_GROWTH


def _with_required_depth(users: DataFrame, scorer: Scorer, k: int) -> DataFrame:
    """Return (user_id, depth), where the `depth` smallest ids must include `k` unseen items scoring at least 0."""
    column_sizes = count_by_key(
        scorer.weights, "col_item", "blocked"
    ).withColumnRenamed("col_item", "item_id")
    negative_ratings = lookup_join(
        scorer.profiles.filter(F.col("rating") < 0), column_sizes, "item_id", "inner"
    )
    blocked_counts = negative_ratings.select("user_id", "blocked").union(
        scorer.seen.select("user_id", F.lit(1))
    )
    counts = blocked_counts.unionByName(
        users.select("user_id", F.lit(k).alias("listed")), allowMissingColumns=True
    )
    return (
        counts.groupBy("user_id")
        .agg((F.zeroifnull(F.sum("blocked")) + F.max("listed")).alias("depth"))
        .dropna()
    )


def prune_long_columns(
    scorer: Scorer, k: int, rounded: bool
) -> tuple[list[DataFrame], Scorer]:
    """Return the top-k lists proven exact from the long columns' top cells, and a scorer for the remaining users."""
    exact_lists = []
    for margin in MARGINS:
        if scorer.product.work <= LEAST_TERMS_TO_PRUNE:
            break
        ratings = scorer.profiles.withColumnRenamed("item_id", "col_item")
        column_counts = estimate_key_counts(
            "col_item", raters=ratings, cells=scorer.weights
        )
        long_columns = materialize(
            column_counts.filter(F.col("cells") > max(LONG_COLUMN, k + margin))
        )
        if (
            long_columns.agg(F.sum(F.col("raters") * F.col("cells"))).first()[0] or 0
        ) <= LEAST_TERMS_TO_PRUNE:
            break
        exact_lists.append(
            _provably_exact_lists(scorer, long_columns, k, k + margin, rounded)
        )
        scorer = scorer.for_users(get_distinct_users(exact_lists[-1]), "left_anti")
    return exact_lists, scorer


def _provably_exact_lists(
    scorer: Scorer, long_columns: DataFrame, k: int, depth: int, rounded: bool
) -> DataFrame:
    """Return the materialized top-k lists that the top `depth` cells of each long column prove exact.

    Each cell of a long column is at most the column's floor plus its own excess over that floor. A user's
    score is therefore bounded by their score over the excess weights plus a slack that is constant across
    items. The top `depth` candidates by this upper bound are rescored exactly. A list is exact if its
    k-th score exceeds the upper bound of every pruned item.
    """
    top_cells = _top_cells_per_column(scorer, long_columns, depth)
    floors = top_cells.select(F.col("col_item").alias("item_id"), "floor").distinct()
    slack = F.sum(F.greatest("rating", F.lit(0.0)) * F.col("floor")).alias("slack")
    users = materialize(
        lookup_join(scorer.profiles, floors, "item_id", "inner")
        .groupBy("user_id")
        .agg(slack)
    )
    scorer = scorer.for_few_users(users)

    short_column_weights = lookup_join(
        scorer.weights, long_columns, "col_item", "left_anti"
    )
    bound_scorer = replace(
        scorer, weights=short_column_weights.unionByName(top_cells.drop("floor"))
    )
    candidates = materialize(bound_scorer.lists(depth, rounded=False))
    top_k_df = materialize(top_k_per_user(scorer.scores_of(candidates), k, rounded))

    cutoffs = candidates.filter(F.col("rank") == depth).select(
        "user_id", F.col("score").alias("cut")
    )
    kth_rows = (
        top_k_df.filter(F.col("rank") == k)
        .join(users, "user_id")
        .join(cutoffs, "user_id", "left")
    )
    upper_bound = (F.col("slack") + F.greatest("cut", F.lit(0.0))) * BOUND_SAFETY_FACTOR
    resolved_users = kth_rows.filter(
        ranking_key(F.col("score"), rounded) > ranking_key(upper_bound, rounded)
    )
    return materialize(
        top_k_df.join(resolved_users.select("user_id"), "user_id", "left_semi")
    )


def _top_cells_per_column(
    scorer: Scorer, long_columns: DataFrame, depth: int
) -> DataFrame:
    """Return the `depth` highest-contributing cells of each long column, with their excess as the weight.

    A column's `floor` is the smallest contribution per unit of rating among those cells, clamped to at
    least 0. The excess is the portion of a cell's weight above that floor.
    """
    cells = lookup_join(scorer.weights, long_columns, "col_item", "left_semi")
    cells = cells.withColumn(
        "gain", F.greatest(F.col("weight") / scorer.divisor, F.lit(0.0))
    )
    top_cells = top_n_per_group(
        cells, ["col_item"], [F.desc("gain"), "row_item"], depth
    )
    top_cells = top_cells.withColumn(
        "floor", F.min("gain").over(Window.partitionBy("col_item"))
    )
    excess = (F.col("gain") - F.col("floor")) * scorer.divisor
    return materialize(
        top_cells.withColumn("weight", excess).select(*scorer.weights.columns, "floor")
    )
