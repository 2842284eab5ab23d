"""Locality clustering of ids that link to the same keys, such as users who rate the same items.

When ids are hash-partitioned, the data for a key is shuffled once per link. When a cluster is co-located,
it is shuffled once per cluster. Clustering only affects partitioning, never results.
"""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cowatch.functions.numeric import bucket
from cowatch.operators.joins import (
    JoinKeys,
    JoinTiling,
    normalize_keys,
    lookup_join,
    explode_arrays,
)
from cowatch.operators.ordering import top_n_per_group
from cowatch.runtime import materialize

# Keys with at least this many links are too common to indicate which ids belong together.
HOT_KEY_LINK_THRESHOLD = 1_000
# Number of an id's most frequent non-hot keys that vote on its cluster.
NUM_VOTES = 6
# Clusters with more links than this are split.
MOST_LINKS_PER_CIRCLE = 30_000
# Clustering is only worthwhile if a join would shuffle at least this many values in total, and this many per link.
LEAST_NUMBERS = 8_000_000
LEAST_NUMBERS_PER_LINK = 24
# Approximate limit on the values a task sorts, which keeps the sort in memory.
MAX_VALUES_PER_TASK = 8_000_000


def find_locality_clusters(
    links: DataFrame, id_col: str, keys: JoinKeys, size: float
) -> DataFrame:
    """Return each id's cluster (`_circle`) and link count (`_links`), materialized, given about `size` links.

    Runs one round of label propagation. Each id proposes its most frequent key as a label, each key takes
    the most common proposal among its ids, and each id takes the most common label among its keys.
    """
    hashed = links.select(
        id_col,
        F.shiftrightunsigned(F.xxhash64(*normalize_keys(keys)), 32).alias("_key"),
    )
    shared_links = top_n_per_group(
        hashed, ["_key"], [id_col], HOT_KEY_LINK_THRESHOLD, "_place"
    )
    shared_links = shared_links.withColumn(
        "_ids", F.max("_place").over(Window.partitionBy("_key"))
    )
    popularity_key = F.shiftleft(F.col("_ids").cast("bigint"), 32) + F.col("_key")
    shared_links = shared_links.filter(
        F.col("_ids").between(2, HOT_KEY_LINK_THRESHOLD - 1)
    ).select(id_col, popularity_key.alias("_key"))
    votes = top_n_per_group(
        shared_links, [id_col], [F.desc("_key")], NUM_VOTES, "_place"
    )
    votes = votes.withColumn(
        "_proposal", F.max("_key").over(Window.partitionBy(id_col))
    )
    votes = votes.select(
        id_col,
        F.mode("_proposal", True).over(Window.partitionBy("_key")).alias("_vote"),
    )

    votes_and_counts = votes.unionByName(
        links.groupBy(id_col).agg(F.count("*").alias("_links")),
        allowMissingColumns=True,
    )
    label = F.coalesce(F.mode("_vote", True), F.xxhash64(id_col)).alias("_circle")
    assignments = materialize(
        votes_and_counts.repartition(id_col)
        .groupBy(id_col)
        .agg(label, F.max("_links").alias("_links"))
    )
    max_links = max(
        1,
        min(
            MOST_LINKS_PER_CIRCLE,
            size / (4 * links.sparkSession.sparkContext.defaultParallelism),
        ),
    )
    split_counts = (
        assignments.groupBy("_circle")
        .agg(F.ceil(F.sum("_links") / max_links).alias("_parts"))
        .filter("_parts > 1")
    )
    cluster_id = F.xxhash64("_circle", bucket(F.col("_parts"), id_col)).alias("_circle")
    return materialize(
        lookup_join(assignments, split_counts, "_circle").select(
            id_col, cluster_id, "_links"
        )
    )


def with_locality_clusters(
    df: DataFrame, clusters: DataFrame, id_col: str
) -> DataFrame:
    """Add the columns from `find_locality_clusters` to `df`. Unmatched ids get a singleton cluster."""
    return lookup_join(df, clusters, id_col).withColumn(
        "_circle", F.coalesce("_circle", F.xxhash64(id_col))
    )


def should_cluster(tiling: JoinTiling, width: float) -> bool:
    """Return whether clustering is worthwhile for a join whose right rows are about `width` numeric values wide."""
    return tiling.terms * width >= max(
        LEAST_NUMBERS, LEAST_NUMBERS_PER_LINK * tiling.left_rows
    )


def partition_pieces_by_cluster(
    tiling: JoinTiling,
    id_col: str,
    width: float,
    extra: DataFrame | None = None,
    split: bool = False,
) -> DataFrame:
    """Return `tiling.pieces()` partitioned by `_circle`, co-locating all pieces with the same left `id_col`.

    The `extra` rows, which have all left columns except the join keys, are partitioned with them. With `split`,
    an id too large for any cluster is spread across tasks instead. Compact columns are only returned in `_packed`.
    """
    if not should_cluster(tiling, width):
        pieces = tiling.pieces().drop(*tiling.compact)
        pieces = (
            pieces
            if extra is None
            else pieces.unionByName(extra, allowMissingColumns=True)
        )
        return pieces.withColumn("_circle", F.col(id_col)).repartition("_circle")

    payload_cols = tiling.left.drop(*tiling.keys).columns
    clusters = find_locality_clusters(tiling.left, id_col, tiling.on, tiling.left_rows)
    left = with_locality_clusters(tiling.left, clusters, id_col)
    if split:
        tile_hash = F.when(
            F.col("_links") > MOST_LINKS_PER_CIRCLE, F.xxhash64(*tiling.keys)
        )
        left = left.withColumn("_circle", F.coalesce(tile_hash, "_circle"))
    left = left.repartition(tiling.tasks, *tiling.keys).groupBy(*tiling.keys, "_circle")
    left = left.agg(F.collect_list(F.struct(payload_cols)).alias("_sharers"))
    cluster_pieces = replace(tiling, left=left).pieces().drop(*tiling.compact)
    if extra is not None:
        clustered_extra = with_locality_clusters(extra, clusters, id_col).withColumn(
            "_sharers", F.array(F.struct(payload_cols))
        )
        cluster_pieces = cluster_pieces.unionByName(
            clustered_extra.drop("_links", *payload_cols), allowMissingColumns=True
        )
    # The shuffle size is a poor estimate of the exploded size, so Spark must not coalesce these partitions.
    num_tasks = max(tiling.tasks, math.ceil(tiling.terms * width / MAX_VALUES_PER_TASK))
    return cluster_pieces.repartition(num_tasks, "_circle").select(
        *cluster_pieces.drop("_sharers").columns, F.inline("_sharers")
    )


def clustered_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, id_col: str, width: float
) -> DataFrame:
    """Return the same rows as `tiled_join`, for right rows that are about `width` numeric values wide.

    In a large join, rows with the same left `id_col` are contiguous, unless that id has very many rows.
    Partial aggregation can then reduce them before the next shuffle.
    """
    tiling = JoinTiling.of(left, right, on)
    if should_cluster(tiling, width):
        pieces = (
            partition_pieces_by_cluster(tiling, id_col, width, split=True)
            .drop("_circle")
            .sortWithinPartitions(id_col)
        )
    else:
        pieces = tiling.pieces()
    return explode_arrays(pieces, right.drop(*tiling.on).columns)
