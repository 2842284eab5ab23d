"""Score every item against a single history, given as (item_id, rating) with one row per item.

Null ratings contribute nothing to a score.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.functions.numeric import safe_divide
from cowatch.operators.events import to_interactions
from cowatch.operators.joins import lookup_join
from cowatch.operators.matrix import CELL_KEY


def compute_history_sums(log: DataFrame, history: DataFrame) -> DataFrame:
    """Return (item_id, raw_score, total), i.e. the product C h and the totals T, without building C.

    Since C = A'A, both can be computed in two passes over the log: a sum per user, then a sum per item.
    """
    views = to_interactions(log)
    user_sums = (
        lookup_join(views, history, "item_id")
        .groupBy("user_id")
        .agg(
            F.sum(F.zeroifnull("rating")).alias("overlap"),
            F.count("*").cast("double").alias("activity"),
        )
    )
    by_item = lookup_join(views, user_sums, "user_id").groupBy("item_id")
    return by_item.agg(
        F.sum("overlap").alias("raw_score"), F.sum("activity").alias("total")
    )


def compute_history_sum_deltas(views: DataFrame, history: DataFrame) -> DataFrame:
    """Return (item_id, raw_score_change, total_change): the deltas to `compute_history_sums` from updated view counts.

    `views` is (user_id, item_id, before, after) and must include all items of every affected user.
    """
    old_count = F.col("before").cast("double")
    count_delta = (F.col("after") - F.col("before")).cast("double")
    factors = {"raw_score": F.zeroifnull("rating"), "total": F.lit(1.0)}
    user_aggs, item_aggs = [], []
    for name, factor in factors.items():
        user_aggs += [
            F.sum(old_count * factor).alias(f"old_{name}"),
            F.sum(count_delta * factor).alias(f"new_{name}"),
        ]
        sum_delta = count_delta * F.col(f"old_{name}") + F.col("after") * F.col(
            f"new_{name}"
        )
        item_aggs.append(F.sum(sum_delta).alias(f"{name}_change"))
    user_sums = (
        lookup_join(views, history, "item_id").groupBy("user_id").agg(*user_aggs)
    )
    return lookup_join(views, user_sums, "user_id").groupBy("item_id").agg(*item_aggs)


def compute_history_scores(log: DataFrame, history: DataFrame) -> DataFrame:
    """Return (item_id, score) for every logged item. Items that co-occur with no history item score 0."""
    return normalize_rows(compute_history_sums(log, history)).select("item_id", "score")


def multiply_by_history(counts: DataFrame, history: DataFrame) -> DataFrame:
    """Return (row_item, col_item, n, product): each count times its column item's rating, or 0 if unrated."""
    cells = lookup_join(
        counts, history.withColumnRenamed("item_id", "col_item"), "col_item"
    )
    return cells.select(
        *CELL_KEY, "n", (F.col("n") * F.zeroifnull("rating")).alias("product")
    )


def sum_rows(products: DataFrame) -> DataFrame:
    """Return (item_id, total, raw_score): the counts and products from `multiply_by_history`, summed per row item."""
    by_row_item = products.groupBy(F.col("row_item").alias("item_id"))
    return by_row_item.agg(
        F.sum("n").alias("total"), F.sum("product").alias("raw_score")
    )


def normalize_rows(raw_scores: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Add `score`: `raw_score` divided by the item's `total`, which is looked up in `totals` if given."""
    with_totals = (
        raw_scores
        if totals is None
        else raw_scores.drop("total").join(totals.select("item_id", "total"), "item_id")
    )
    return with_totals.withColumn(
        "score", safe_divide(F.col("raw_score"), F.col("total"))
    )


def score_history_from_counts(counts: DataFrame, history: DataFrame) -> DataFrame:
    """Return (item_id, total, raw_score, score) from a stored matrix, which need not be symmetric."""
    return normalize_rows(sum_rows(multiply_by_history(counts, history)))
