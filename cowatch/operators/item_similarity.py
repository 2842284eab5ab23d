"""Item nearest neighbors by co-occurrence, cosine similarity of ratings, or log-likelihood ratio."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.functions.numeric import excess_overlap, log_likelihood_ratio, round_score
from cowatch.operators.events import USER_ITEM_KEY, get_distinct_users
from cowatch.operators.heavy_users import CountMatrix
from cowatch.operators.hubs import Hubs
from cowatch.operators.joins import lookup_join, tiled_join
from cowatch.operators.matrix import (
    CELL_KEY,
    cast_counts_to_double,
    compute_column_totals,
    compute_cross_counts,
    compute_item_normalizers,
    with_weights,
)
from cowatch.operators.nearest_sets import find_nearest_sets
from cowatch.operators.ordering import top_n_per_group
from cowatch.operators.pruning import top_k_unseen_pruned
from cowatch.operators.ranking import attach_titles
from cowatch.operators.scoring import Scorer
from cowatch.runtime import materialize


def top_k_neighbors(views: DataFrame, k: int) -> DataFrame:
    """Return (row_item, col_item, rank, weight): the `k` largest off-diagonal cells in each column of C.

    Ties go to the smaller item id. Weights are normalized over the full matrix. A column of C equals the
    scores for a profile made of the item's users, so heavy users can be pruned the same way as popular items.
    """
    views = cast_counts_to_double(views.select(*USER_ITEM_KEY, "n"))
    if not CountMatrix(views).has_heavy_users:
        top_cells = _top_k_cells(compute_cross_counts(views, views, best=k + 1), k)
        return with_weights(top_cells, compute_item_normalizers(views)).drop("n")
    transposed = views.select("item_id", "user_id", "n")
    totals = materialize(compute_item_normalizers(views))
    diagonal = totals.select("item_id", "item_id").toDF(*USER_ITEM_KEY)
    scorer = Scorer(
        transposed.toDF(*USER_ITEM_KEY, "rating"),
        transposed.toDF(*CELL_KEY, "weight"),
        excluded=diagonal,
    )
    top_cells = top_k_unseen_pruned(scorer, k, rounded=False).toDF(
        "col_item", "rank", "row_item", "n"
    )
    return with_weights(top_cells, totals).select(*CELL_KEY, "rank", "weight")


def _top_k_cells(counts: DataFrame, k: int) -> DataFrame:
    off_diagonal = counts.filter(F.col("row_item") != F.col("col_item"))
    return top_n_per_group(off_diagonal, ["col_item"], [F.desc("n"), "row_item"], k)


def related_from_counts(
    counts: DataFrame, catalog: DataFrame, k: int = 10
) -> DataFrame:
    """Return (item_id, rank, related_item, n, weight, title) like `find_related_items`, but from a stored matrix."""
    related = with_weights(_top_k_cells(counts, k), compute_column_totals(counts))
    related = related.withColumnsRenamed(
        {"col_item": "item_id", "row_item": "related_item"}
    )
    return attach_titles(
        related.select("item_id", "rank", "related_item", "n", "weight"),
        catalog,
        "related_item",
    )


def find_related_items(views: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Return (item_id, rank, related_item, weight, title): the `k` items most often co-viewed with each item."""
    related = top_k_neighbors(views, k).select("col_item", "rank", "row_item", "weight")
    return attach_titles(
        related.toDF("item_id", "rank", "related_item", "weight"),
        catalog,
        "related_item",
    )


def cosine_neighbors(
    ratings: DataFrame, k: int = 10, min_common_users: int = 2
) -> DataFrame:
    """Return (item_id, rank, neighbor_item, common_users, cosine) from the uncentered output of `get_latest_ratings`.

    A neighbor needs a positive cosine and at least `min_common_users` users with a non-zero rating of both
    items. If that minimum is above one, the largest hub user is excluded from the self-join and only
    contributes to pairs generated by other users.
    """
    value = F.col("value")
    nonzero_ratings = ratings.filter(F.col("rating") != 0).select(
        *USER_ITEM_KEY, F.col("rating").alias("value")
    )
    top_hub = Hubs.among(nonzero_ratings, "user_id", most=min(min_common_users - 1, 1))
    item_aggs = F.sqrt(F.sum(value * value)).alias("length"), F.max(
        F.when(top_hub.is_hub, value)
    ).alias("hub_rating")
    non_hub_ratings = materialize(
        lookup_join(
            nonzero_ratings.filter(~top_hub.is_hub),
            nonzero_ratings.groupBy("item_id").agg(*item_aggs),
            "item_id",
        )
    )

    neighbor_ratings = non_hub_ratings.toDF(
        "user_id",
        "neighbor_item",
        "neighbor_value",
        "neighbor_length",
        "neighbor_hub_rating",
    )
    pairs = tiled_join(non_hub_ratings, neighbor_ratings, "user_id").groupBy(
        "item_id", "neighbor_item"
    )
    passthrough_aggs = (
        F.first(name).alias(name)
        for name in ("length", "hub_rating", "neighbor_length", "neighbor_hub_rating")
    )
    pairs = pairs.agg(
        F.sum(value * F.col("neighbor_value")).alias("value"),
        F.count("*").alias("terms"),
        *passthrough_aggs
    )
    hub_term = F.col("hub_rating") * F.col("neighbor_hub_rating")
    common_users = F.col("terms") + hub_term.isNotNull().cast("int")
    cosine = (value + F.zeroifnull(hub_term)) / (
        F.col("length") * F.col("neighbor_length")
    )
    candidates = pairs.filter(
        (F.col("item_id") != F.col("neighbor_item"))
        & (common_users >= min_common_users)
        & (cosine > 0)
    )
    candidates = candidates.select(
        "item_id",
        "neighbor_item",
        common_users.alias("common_users"),
        cosine.alias("cosine"),
    )
    top_neighbors = top_n_per_group(
        candidates,
        ["item_id"],
        [round_score(F.col("cosine")).desc(), "neighbor_item"],
        k,
    )
    return top_neighbors.select(
        "item_id", "rank", "neighbor_item", "common_users", "cosine"
    )


def loglikelihood_neighbors(
    views: DataFrame, k: int = 10, min_llr: float = 3.84
) -> DataFrame:
    """Return (item_id, rank, neighbor_item, common_users, llr): each item's top `k` neighbors by log-likelihood ratio.

    Only overlaps larger than expected by chance count. The default threshold is the chi-squared 95% critical value.
    """
    user_count = F.lit(get_distinct_users(views).count())

    def compute_llr(*counts: Column) -> Column:
        return F.when(
            excess_overlap(*counts, user_count) > 0,
            log_likelihood_ratio(*counts, user_count),
        )

    top_neighbors = find_nearest_sets(views, "item_id", k, compute_llr).toDF(
        "item_id", "rank", "neighbor_item", "common_users", "llr"
    )
    return top_neighbors.filter(F.col("llr") >= min_llr)
