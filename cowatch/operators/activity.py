"""User and item activity statistics for sizing a run, and popularity rankings for cold-start users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.functions.times import month_label, week_start
from cowatch.operators.events import USER_ITEM_KEY, count_by_key, drop_incomplete_events
from cowatch.operators.ordering import top_n_per_group, with_row_number
from cowatch.runtime import materialize

# A sketch has 2^14 registers: 8 KB at most, and a standard error of 0.8%.
SKETCH_PRECISION = 14
# Bounds the rank error of an approximate quantile to 1/10,000 of the number of values.
QUANTILE_ACCURACY = 10_000


def compute_user_activity(views: DataFrame) -> DataFrame:
    """Return (user_id, view_count, item_count)."""
    return views.groupBy("user_id").agg(
        F.sum("n").alias("view_count"), F.count("*").alias("item_count")
    )


def rank_users_by_pair_count(views: DataFrame) -> DataFrame:
    """Rank users by the number of pairs they add to the co-occurrence matrix (their view count squared).

    Returns (user_id, rank, view_count, item_count, pairs, share, running_share).
    """
    pairs = F.col("pairs")
    users = materialize(
        compute_user_activity(views).withColumn(
            "pairs", F.col("view_count") * F.col("view_count")
        )
    )
    total_pairs = F.lit(users.agg(F.sum(pairs.cast("double"))).first()[0]).cast(
        "double"
    )
    ranked = with_row_number(users, [pairs.desc(), "user_id"], so_far=pairs)
    share_cols = [
        (pairs / total_pairs).alias("share"),
        (F.col("so_far") / total_pairs).alias("running_share"),
    ]
    return ranked.select(
        "user_id", "rank", "view_count", "item_count", pairs, *share_cols
    )


def estimate_activity_quantiles(
    views: DataFrame, per_mille: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Return (measure, per_mille, estimate) for views per user, items per user and users per item."""
    users = compute_user_activity(views).toDF(
        "user_id", "views_per_user", "items_per_user"
    )
    items = count_by_key(views, "item_id", "users_per_item")
    values = users.unpivot("user_id", None, "measure", "value").union(
        items.unpivot("item_id", None, "measure", "value")
    )
    estimates = F.percentile_approx(
        "value", [level / 1000 for level in per_mille], QUANTILE_ACCURACY
    )
    quantiles = values.groupBy("measure").agg(
        F.map_from_arrays(F.lit(list(per_mille)), estimates).alias("points")
    )
    return quantiles.select(
        "measure", F.explode("points").alias("per_mille", "estimate")
    )


def build_audience_sketches(view_log: DataFrame) -> DataFrame:
    """Return (item_id, period, sketch): a HyperLogLog sketch of each item's viewers per calendar month."""
    by_month = drop_incomplete_events(view_log, "viewed_at").groupBy(
        "item_id", month_label(F.col("viewed_at")).alias("period")
    )
    return by_month.agg(F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch"))


def estimate_audience_sizes(sketches: DataFrame) -> DataFrame:
    """Return (item_id, period, viewers) for each sketch, plus each item's merged sketches as period 'all'."""
    overall = sketches.groupBy("item_id").agg(
        F.lit("all").alias("period"), F.hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(overall).select(
        "item_id", "period", F.hll_sketch_estimate("sketch").alias("viewers")
    )


def count_weekly_viewers(view_log: DataFrame) -> DataFrame:
    """Count distinct viewers as (week_start, item_id, viewers). Accepts batch or streaming input."""
    views = drop_incomplete_events(view_log, "viewed_at").select(
        week_start(F.col("viewed_at")).alias("week_start"), *USER_ITEM_KEY
    )
    return (
        views.dropDuplicates()
        .groupBy("week_start", "item_id")
        .agg(F.count("*").alias("viewers"))
    )


def rank_weekly_top_items(weekly_viewers: DataFrame, k: int = 10) -> DataFrame:
    """Return (week_start, rank, item_id, viewers): the `k` most watched items of each week."""
    top_items = top_n_per_group(
        weekly_viewers, ["week_start"], [F.desc("viewers"), "item_id"], k
    )
    return top_items.select("week_start", "rank", "item_id", "viewers")
