"""The co-occurrence matrix C and its totals, computed from per-user view lists.

A list contains both items of all its user's pairs, so counting them needs no join. Pairs are shuffled to buckets by
row item, summed and matched with their totals, and the sums are shuffled to buckets by column item. Both shuffles use
compressed blocks. Bucket size is bounded, so larger inputs use more buckets, and a hot item is split across several.
"""

import math

from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cowatch.operators import pair_blocks
from cowatch.operators.joins import LEAST_TERMS_PER_TASK, PROBED_SHARE, explode_arrays
from cowatch.runtime import MOST_ROWS_PER_TASK, materialize, choose_task_count

# Target terms per bucket, and maximum buckets per task. A task holds one bucket in memory at a time.
TERMS_PER_BUCKET, BUCKETS_PER_TASK = 600_000, 16
# An item is hot ("wide") if its terms exceed this fraction of a bucket. Only the hottest ones are sent to tasks.
WIDE_SHARE, MOST_WIDE_ITEMS = 1 / 4, 100_000
# Above this many terms per view, the cost of repartitioning the lists to balance the tasks is negligible.
MANY_TERMS_PER_VIEW = 100
MIN_VIEWS_PER_TASK = 30_000

# Pickle `pair_blocks` by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(pair_blocks)


def collect_view_lists(views: DataFrame) -> DataFrame:
    """Collect views into one row per user, with arrays `item_id` and `n`. Expects materialized views without heavy users."""
    num_rows = views.count()
    num_tasks = max(
        choose_task_count(views.sparkSession, num_rows, MIN_VIEWS_PER_TASK),
        math.ceil(num_rows / MOST_ROWS_PER_TASK),
    )
    sorted_views = F.sort_array(F.collect_list(F.struct("item_id", "n"))).alias(
        "_views"
    )
    view_lists = (
        views.repartition(num_tasks, "user_id").groupBy("user_id").agg(sorted_views)
    )
    return materialize(view_lists.select("user_id", "_views.item_id", "_views.n"))


def item_total_contributions(view_lists: DataFrame) -> DataFrame:
    """Return (item_id, total) for each view from `collect_view_lists`: its contribution to the item's total."""
    with_activity = view_lists.withColumn(
        "activity", F.aggregate("n", F.lit(0.0), lambda acc, x: acc + x)
    )
    return explode_arrays(with_activity, ["item_id", "n"]).select(
        "item_id", (F.col("n") * F.col("activity")).alias("total")
    )


def compute_cells_by_column(
    view_lists: DataFrame, totals: DataFrame, column_items: DataFrame
) -> DataFrame:
    """Return (row_item, col_item, weight, divisor) for the columns of `column_items`, clustered by column.

    `view_lists` must have bigint ids and double counts. `divisor` is the row item's total from `totals`.
    """
    length = F.size("item_id").cast("double")
    num_views, num_terms = view_lists.agg(
        F.zeroifnull(F.sum(length)), F.zeroifnull(F.sum(length * length))
    ).first()
    min_buckets = math.ceil(num_terms / TERMS_PER_BUCKET)
    num_tasks = max(
        choose_task_count(view_lists.sparkSession, num_terms, LEAST_TERMS_PER_TASK),
        math.ceil(min_buckets / BUCKETS_PER_TASK),
    )
    partitioner = pair_blocks.BucketPartitioner(
        max(num_tasks, min_buckets),
        _estimate_wide_item_splits(view_lists) if min_buckets > 1 else {},
    )
    if num_terms > MANY_TERMS_PER_VIEW * num_views:
        view_lists = view_lists.repartition(num_tasks, "user_id")

    def group_by_bucket(blocks: DataFrame, items: DataFrame) -> GroupedData:
        blocks = blocks.union(
            items.mapInArrow(partitioner.of_items, pair_blocks.BLOCK_SCHEMA)
        )
        return blocks.repartitionById(num_tasks, "_bucket").groupBy("_bucket")

    row_buckets = group_by_bucket(
        view_lists.mapInArrow(partitioner.terms, pair_blocks.BLOCK_SCHEMA),
        totals.select("total", "item_id"),
    )
    sums = row_buckets.applyInArrow(
        lambda blocks: partitioner.rows(blocks), pair_blocks.BLOCK_SCHEMA
    )
    return group_by_bucket(sums, column_items.select("item_id")).applyInArrow(
        pair_blocks.wanted_columns, pair_blocks.CELL_SCHEMA
    )


def _estimate_wide_item_splits(view_lists: DataFrame) -> dict[int, int]:
    """Estimate the number of buckets for each hot item from a sample. This only affects partitioning, never the result."""
    views = view_lists.withColumn("terms", F.size("item_id")).select(
        F.explode("item_id").alias("item_id"), "terms"
    )
    num_splits = F.ceil(
        F.sum("terms") / (PROBED_SHARE * WIDE_SHARE * TERMS_PER_BUCKET)
    ).alias("parts")
    hot_items = (
        views.sample(PROBED_SHARE, seed=0)
        .groupBy("item_id")
        .agg(num_splits)
        .filter("parts > 1")
    )
    return dict(hot_items.orderBy(F.desc("parts"), "item_id").take(MOST_WIDE_ITEMS))
