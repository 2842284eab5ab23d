"""Repeated joins for iterative algorithms, in which the static side is partitioned only once.

The partitioned copy is cached. It derives from a materialized table, so Spark can recompute any
partitions lost to an executor failure.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.functions.numeric import bucket
from cowatch.operators.joins import explode_buckets
from cowatch.runtime import materialize, choose_task_count

LEAST_ROWS_PER_TASK = 60_000
# Broadcast an item table if it holds at most this many numeric values (about 40 MB).
MOST_BROADCAST_NUMBERS = 5_000_000

JoinFn = Callable[[DataFrame], DataFrame]


@contextmanager
def resident_lookup(rows: DataFrame, on: str) -> Iterator[tuple[DataFrame, JoinFn]]:
    """Yield `rows` cached and partitioned by `on`, and a function that joins them to a lookup table with unique keys.

    Subsequent joins shuffle only the lookup table. A hot key, one with more than half a task's share
    of the rows, is salted and its lookup row replicated per salt. There are at most twice as many hot
    keys as tasks, so they can be broadcast.
    """
    key_counts = rows.groupBy(on).count()
    total_rows, max_key_count = key_counts.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    num_partitions = max(
        choose_task_count(rows.sparkSession, total_rows, LEAST_ROWS_PER_TASK), 2
    )
    skew_threshold = max(total_rows / num_partitions, LEAST_ROWS_PER_TASK) / 2
    hot_keys = None
    if max_key_count > skew_threshold:
        hot_keys = materialize(
            key_counts.select(
                on, F.ceil(F.col("count") / skew_threshold).alias("_salts")
            ).filter("_salts > 1")
        )
    join_keys = [on] if hot_keys is None else [on, "_salt"]
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        if hot_keys is None:
            return df
        return df.join(F.broadcast(hot_keys), on, "left").select(
            *df.columns, salt.alias("_salt")
        )

    def join_lookup(lookup_df: DataFrame) -> DataFrame:
        return cached_df.join(
            add_salt(lookup_df, explode_buckets(num_salts)).hint("merge"), join_keys
        ).drop("_salt")

    cached_df = (
        add_salt(rows, bucket(num_salts, *rows.columns))
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(join_keys)
    )
    try:
        cached_df.persist().count()
        yield cached_df, join_lookup
    finally:
        cached_df.unpersist()


@contextmanager
def resident_links(
    links: DataFrame, items: int, width: int = 1, home: str = "user_id"
) -> Iterator[tuple[JoinFn, JoinFn]]:
    """Yield two functions that join `links` to a lookup table: one on item_id and one on the partition key `home`.

    Item tables have at most `items` rows of `width` numeric values. If small enough, they are broadcast
    to the links partitioned by `home`, so a pass from items to users and back takes a single shuffle.
    For a larger catalog, a second copy of the links is cached, partitioned by item.
    """
    with resident_lookup(links, home) as (cached_links, join_on_partition_key):
        if items * (width + 1) <= MOST_BROADCAST_NUMBERS:
            yield lambda lookup_df: cached_links.join(
                F.broadcast(lookup_df), "item_id"
            ), join_on_partition_key
        else:
            with resident_lookup(links, "item_id") as (_, join_on_item):
                yield join_on_item, join_on_partition_key
