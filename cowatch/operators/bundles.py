"""Association rule and frequent itemset mining over co-watched items.

`views` must hold materialized, distinct (user, item) pairs. With a minimum support of n viewers, the n - 1
largest accounts (hubs) cannot reach it alone. They are excluded from the joins and counted using bitmasks.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cowatch.operators.events import USER_ITEM_KEY, get_distinct_users
from cowatch.operators.hubs import Hubs, count_shared_hubs
from cowatch.operators.joins import explode_buckets, lookup_join
from cowatch.operators.products import count_shared_keys
from cowatch.runtime import materialize, choose_task_count

LEAST_PAIRS_PER_TASK = 100_000
MOST_PAIRS_PER_TASK = 1_500_000
# Suffix generation is split across tasks for baskets with more items than this.
TAILS_PER_TASK = 1_000


class _ItemsetMiner:
    """Mines item pairs and itemsets from the frequent items and the views of non-hub users."""

    def __init__(self, views: DataFrame, min_viewers: int):
        hubs = Hubs.among(views, "user_id", most=min_viewers - 1)
        items = views.groupBy("item_id").agg(F.count("*").alias("viewers"), hubs.mask)
        self._items = materialize(items.filter(F.col("viewers") >= min_viewers))
        self._ordinary = views.select(USER_ITEM_KEY).filter(~hubs.is_hub)
        self._least_viewers = min_viewers
        self._least_ordinary = min_viewers - len(hubs.ids)

    def pairs(self) -> DataFrame:
        """Return frequent (set_id, item_id) pairs, with the `viewers` of set_id and the `common` viewers of both."""
        frequent_views = materialize(
            lookup_join(self._ordinary, self._items, "item_id", "left_semi")
        )
        pairs = count_shared_keys(
            frequent_views.toDF("user_id", "set_id"), frequent_views, "user_id"
        )
        pairs = pairs.filter(F.col("terms") >= self._least_ordinary)
        pairs = lookup_join(
            pairs, self._items.toDF("item_id", "item_viewers", "item_hubs"), "item_id"
        )
        pairs = lookup_join(
            pairs, self._items.withColumnRenamed("item_id", "set_id"), "set_id"
        )
        common_viewers = F.col("terms") + count_shared_hubs("hubs", "item_hubs")
        return pairs.withColumn("common", common_viewers).filter(
            common_viewers >= self._least_viewers
        )

    def sets(self, max_size: int) -> DataFrame:
        """Return (item_ids, viewers) for the frequent itemsets of 2 to `max_size` items.

        As in parallel FP-growth (Li et al., 2008), an itemset is counted in the partition that holds the
        suffixes of its least frequent item, so no itemset size needs its own shuffle. As in Apriori,
        only frequent itemsets that differ in just their last item are combined.
        """
        suffixes = self._tails()
        prefix_cols = ["item_1"]
        results = []
        while True:
            item_cols = [*prefix_cols, last_col := f"item_{len(prefix_cols) + 1}"]
            candidates = suffixes.select(
                *prefix_cols,
                "user_id",
                "copies",
                "hubs",
                F.inline("tail").alias(last_col, "last_hubs"),
            )
            candidates = candidates.withColumn(
                "hubs", F.col("hubs").bitwiseAND(F.col("last_hubs"))
            )
            itemsets = candidates.groupBy(*item_cols, "hubs").agg(
                (F.sum("copies") + F.bit_count("hubs")).alias("viewers")
            )
            itemsets = itemsets.filter(F.col("viewers") >= self._least_viewers)
            results.append(
                itemsets.select(
                    F.sort_array(F.array(item_cols)).alias("item_ids"), "viewers"
                )
            )
            if len(item_cols) >= max_size:
                return reduce(DataFrame.union, results)
            viewers = F.sum("copies").over(Window.partitionBy(item_cols)) + F.bit_count(
                "hubs"
            )
            frequent = candidates.withColumn("viewers", viewers).filter(
                F.col("viewers") >= self._least_viewers
            )
            entries = F.sort_array(F.collect_list(F.struct(last_col, "hubs"))).alias(
                "entries"
            )
            baskets = frequent.groupBy(*prefix_cols, "user_id", "copies").agg(entries)
            exploded = baskets.select("*", F.posexplode("entries").alias("at", "head"))
            suffixes = exploded.select(
                *prefix_cols,
                "user_id",
                "copies",
                "head.*",
                _slice_after("entries").alias("tail"),
            )
            prefix_cols = item_cols

    def _tails(self) -> DataFrame:
        """Return each watched `item_1` with the suffix (`tail`) of its user's more popular items, partitioned by `item_1`.

        Identical suffixes are merged into one row and counted in `copies`, so very popular items have few rows.
        """
        sorted_items = F.sort_array(
            F.collect_list(F.struct("viewers", "item_id", "hubs"))
        ).alias("all")
        by_user = (
            lookup_join(self._ordinary, self._items, "item_id", "inner")
            .repartition("user_id")
            .groupBy("user_id")
        )
        baskets = (
            by_user.agg(sorted_items)
            .select("user_id", "all.item_id", "all.hubs")
            .toDF("user_id", "items", "masks")
        )
        size, position = F.size("items"), F.col("at")
        baskets = materialize(baskets.filter(size > 1))
        num_pairs, max_basket_size = baskets.agg(
            F.zeroifnull(F.sum(size / 2 * size)), F.zeroifnull(F.max(size))
        ).first()
        num_tasks = choose_task_count(
            baskets.sparkSession, num_pairs, LEAST_PAIRS_PER_TASK
        )
        num_tasks = max(num_tasks, math.ceil(num_pairs / MOST_PAIRS_PER_TASK))

        splits = baskets.filter(size <= TAILS_PER_TASK).withColumn("part", F.lit(0))
        num_splits = F.ceil(size / TAILS_PER_TASK).cast("int")
        if max_basket_size > TAILS_PER_TASK:
            large_baskets = baskets.filter(size > TAILS_PER_TASK).withColumn(
                "part", explode_buckets(num_splits)
            )
            splits = splits.union(
                large_baskets.repartition(num_tasks, "user_id", "part")
            )
        exploded = splits.withColumn(
            "at", F.explode(F.sequence("part", size - 1, num_splits))
        ).filter(position < size - 1)
        suffixes = exploded.select(
            "user_id",
            F.col("items")[position],
            F.col("masks")[position],
            _slice_after("items"),
            _slice_after("masks"),
        )
        group_cols = ["item_1", "hubs", "items", "masks"]
        suffixes = suffixes.toDF("user_id", *group_cols).groupBy(group_cols)
        suffixes = suffixes.agg(
            F.min("user_id").alias("user_id"), F.count("*").alias("copies")
        )
        # Packing the columns into one struct keeps the rows identical for every itemset size, so Spark reuses one shuffle.
        suffixes = suffixes.select(
            "item_1", F.array(F.struct(suffixes.columns[1:])).alias("rest")
        )
        suffixes = suffixes.repartition(num_tasks, "item_1").select(
            "item_1", F.inline("rest")
        )
        return suffixes.withColumn("tail", F.arrays_zip("items", "masks"))


def _slice_after(array_col: str) -> Column:
    """Return the elements of an array after the zero-based position in column `at`."""
    return F.slice(array_col, F.col("at") + 2, F.size(array_col))


def mine_association_rules(
    views: DataFrame, min_common_viewers: int = 5, min_confidence: float = 0.1
) -> DataFrame:
    """Return (if_item, then_item, common_users, support, confidence, lift) over distinct viewers."""
    common_viewers = F.col("common")
    total_users = F.lit(float(get_distinct_users(views).count()))
    confidence = common_viewers / F.col("viewers")
    pairs = _ItemsetMiner(views, min_common_viewers).pairs()
    return pairs.filter(
        (F.col("set_id") != F.col("item_id")) & (confidence >= min_confidence)
    ).select(
        F.col("set_id").alias("if_item"),
        F.col("item_id").alias("then_item"),
        common_viewers.alias("common_users"),
        (common_viewers / total_users).alias("support"),
        confidence.alias("confidence"),
        (
            common_viewers
            * total_users
            / (F.col("viewers").cast("double") * F.col("item_viewers"))
        ).alias("lift"),
    )


def mine_frequent_itemsets(
    views: DataFrame, min_viewers: int = 20, max_size: int = 4
) -> DataFrame:
    """Return (item_ids, set_size, viewers) for all itemsets of 2 to `max_size` items with at least `min_viewers`."""
    itemsets = _ItemsetMiner(views, min_viewers).sets(max_size)
    return itemsets.select("item_ids", F.size("item_ids").alias("set_size"), "viewers")
