"""The item-by-item co-occurrence matrix C, with its totals, normalization and variants.

`views` always refers to the materialized matrix A from `cowatch.operators.events`: one row per user and
item. Matrices are sparse tables with one row per non-zero cell (row_item, col_item).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.functions.numeric import uniform_hash
from cowatch.functions.times import decay_factor
from cowatch.operators.events import USER_ITEM_KEY, drop_incomplete_events, count_views
from cowatch.operators.joins import JoinKeys, normalize_keys, lookup_join
from cowatch.operators.ordering import top_n_per_group
from cowatch.operators.products import SparseProduct
from cowatch.runtime import materialize

CELL_KEY = ["row_item", "col_item"]


def compute_cross_counts(
    row_views: DataFrame,
    column_views: DataFrame,
    basket_keys: JoinKeys = "user_id",
    best: int | None = None,
) -> DataFrame:
    """Return (row_item, col_item, n): the products of two view matrices' counts, summed over users.

    If `best` is set, only the largest cells of each column are guaranteed to be returned.
    """

    def to_operand(views: DataFrame, item_col: str) -> DataFrame:
        return views.select(
            *normalize_keys(basket_keys),
            F.col("item_id").alias(item_col),
            F.col("n").alias("value")
        )

    cells = SparseProduct(
        to_operand(column_views, "col_item"),
        to_operand(row_views, "row_item"),
        basket_keys,
    ).cells(best=best)
    return cells.select(*CELL_KEY, F.col("value").alias("n"))


def cast_counts_to_double(views: DataFrame) -> DataFrame:
    """Cast `n` to double. Where only ratios matter, this avoids 64-bit overflow from a huge shared account."""
    return views.withColumn("n", F.col("n").cast("double"))


def _filter_views_by_items(views: DataFrame, items: DataFrame | None) -> DataFrame:
    if items is None:
        return views
    return materialize(
        lookup_join(
            views.select(*USER_ITEM_KEY, "n"),
            items.select("item_id").distinct(),
            "item_id",
            "left_semi",
        )
    )


def build_cooccurrence(
    views: DataFrame, column_items: DataFrame | None = None
) -> DataFrame:
    """Return C as (row_item, col_item, n), optionally restricted to the columns for `column_items`."""
    return compute_cross_counts(views, _filter_views_by_items(views, column_items))


def compute_column_weights(
    views: DataFrame, column_items: DataFrame | None = None
) -> DataFrame:
    """Return `build_cooccurrence` as (row_item, col_item, weight), normalized so that each column sums to 1."""
    return normalize_columns(
        build_cooccurrence(cast_counts_to_double(views), column_items),
        compute_item_normalizers(views),
    )


def build_basket_cooccurrence(
    basket_items: DataFrame, basket_keys: JoinKeys = "user_id"
) -> DataFrame:
    """Count the baskets that contain both items of each pair, given distinct (basket, item_id) rows."""
    binary_views = basket_items.withColumn("n", F.lit(1).cast("bigint"))
    return compute_cross_counts(binary_views, binary_views, basket_keys)


def build_profile_cooccurrence(profiles: DataFrame) -> DataFrame:
    """Build C from rating lists. Each list is counted separately, even if a user has several.

    The generated list ids are materialized before use, so a task retry can't assign different ones.
    """
    rating_lists = profiles.select(
        F.monotonically_increasing_id().alias("user_id"), "items"
    )
    return build_cooccurrence(
        count_views(
            materialize(
                rating_lists.select(
                    "user_id", F.explode("items.item_id").alias("item_id")
                )
            )
        )
    )


def compute_row_totals(counts: DataFrame) -> DataFrame:
    """Return (item_id, total): the sum of each row, including the diagonal."""
    return counts.groupBy(F.col("row_item").alias("item_id")).agg(
        F.sum("n").alias("total")
    )


def compute_column_totals(counts: DataFrame) -> DataFrame:
    """Return (item_id, total): the sum of each column, as a double because it is used as a divisor."""
    return counts.groupBy(F.col("col_item").alias("item_id")).agg(
        F.sum(F.col("n") * 1.0).alias("total")
    )


def with_user_activity(views: DataFrame) -> DataFrame:
    """Add `activity`, the user's total number of log rows."""
    return lookup_join(
        views, views.groupBy("user_id").agg(F.sum("n").alias("activity")), "user_id"
    )


def compute_item_totals(views: DataFrame) -> DataFrame:
    """Return (item_id, view_count, viewers, self_count, total) without building C.

    `self_count` is C[i,i] and `total` is T[i], which equals the sum of A[u,i] times u's activity.
    """
    n = F.col("n")
    by_item = with_user_activity(views).groupBy("item_id")
    return by_item.agg(
        F.sum(n).alias("view_count"),
        F.count("*").alias("viewers"),
        F.sum(n * n).alias("self_count"),
        F.sum(n * F.col("activity")).alias("total"),
    )


def compute_item_normalizers(views: DataFrame) -> DataFrame:
    """Return (item_id, total): T as a double."""
    return compute_item_totals(cast_counts_to_double(views)).select("item_id", "total")


def with_weights(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Add `weight`: each count divided by its column total, or null if that total is 0."""
    cells = lookup_join(
        counts, totals.select(F.col("item_id").alias("col_item"), "total"), "col_item"
    )
    return cells.select(*counts.columns, F.try_divide("n", "total").alias("weight"))


def normalize_columns(counts: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Return (row_item, col_item, weight) as computed by `with_weights`.

    Pass `totals` when `counts` holds only part of the matrix. Without it, `counts` is read twice.
    """
    return with_weights(
        counts, compute_column_totals(counts) if totals is None else totals
    ).select(*CELL_KEY, "weight")


def compute_cooccurrence_delta(views: DataFrame) -> DataFrame:
    """Return (row_item, col_item, change): the change in C when A goes from `before` to `after`.

    `views` is (user_id, item_id, before, after) and includes all items of every user with a changed row.
    With D = after - before, the change is after' D + D' before, so the cost scales with the changed
    entries rather than the size of the matrix.
    """
    before, after = F.col("before"), F.col("after")

    def stack_matrices(*count_cols: Column) -> DataFrame:
        return views.select(
            *USER_ITEM_KEY, F.posexplode(F.array(*count_cols)).alias("part", "n")
        ).filter(F.col("n") != 0)

    cells = compute_cross_counts(
        stack_matrices(after, after - before),
        stack_matrices(after - before, before),
        ["user_id", "part"],
    )
    return cells.filter(F.col("n") != 0).select(*CELL_KEY, F.col("n").alias("change"))


def build_recent_cooccurrence(events: DataFrame, items_per_user: int) -> DataFrame:
    """Count the users who have both items among their most recent ones, so that no single user dominates.

    Items with no timestamp rank as oldest; ties are broken by the smaller item id.
    """
    latest = (
        drop_incomplete_events(events)
        .groupBy(USER_ITEM_KEY)
        .agg(F.max("viewed_at").alias("viewed_at"))
    )
    recent = top_n_per_group(
        latest, ["user_id"], [F.desc_nulls_last("viewed_at"), "item_id"], items_per_user
    )
    return build_basket_cooccurrence(materialize(recent.select(USER_ITEM_KEY)))


def compute_decayed_weights(events: DataFrame, half_life_days: float) -> DataFrame:
    """Return (row_item, col_item, strength, weight), with views decayed by their age as of the latest event date."""
    dated_events = drop_incomplete_events(events, "viewed_at").select(
        *USER_ITEM_KEY, F.col("viewed_at").cast("date").alias("day")
    )
    age_days = F.datediff(F.lit(dated_events.agg(F.max("day")).first()[0]), "day")
    views = materialize(
        dated_events.groupBy(USER_ITEM_KEY).agg(
            F.sum(decay_factor(age_days, half_life_days)).alias("n")
        )
    )
    return with_weights(
        build_cooccurrence(views), compute_item_normalizers(views)
    ).withColumnRenamed("n", "strength")


def estimate_column_weights(
    views: DataFrame, min_weight: float, tolerance: float, seed: int = 0
) -> DataFrame:
    """Approximate `compute_column_weights` for weights of at least `min_weight`.

    The cost is linear in the number of events, regardless of how active individual users are.

    A weight is a weighted mean, over users, of the row item's share of the user's views. Shares of
    at least `tolerance` are used unchanged. Smaller ones are stochastically rounded to `tolerance` or
    zero, without bias. This leaves at most about 1 / `tolerance` row items per user, and keeps the
    error of every share, and hence of every weight, below `tolerance`.
    """
    with_activity = materialize(with_user_activity(views))
    totals = with_activity.groupBy("item_id").agg(
        F.sum(F.col("n").cast("double") * F.col("activity")).alias("total")
    )
    threshold = F.col("activity") * tolerance
    sampled = with_activity.filter(
        F.col("n") > threshold * uniform_hash(*USER_ITEM_KEY, F.lit(seed))
    ).withColumn("n", F.greatest("n", threshold))
    weights = normalize_columns(compute_cross_counts(sampled, views), totals).filter(
        F.col("weight") >= min_weight
    )
    return weights.withColumn("weight", F.least("weight", F.lit(1.0)))
